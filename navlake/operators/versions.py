"""Differences between versions of the NAV table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navlake.schemas import PARTITION_COLUMNS


def partition_changes(runs: DataFrame, partitions: DataFrame) -> DataFrame:
    """(version, job, rewritten, dropped, added): what each run did to the partitions of the version it started from.

    ``runs`` has version, base_version and job, ``partitions`` the partitions (version, keys, folder)
    current in each version.  Null keys equal each other.  The counts are null
    when one of the two versions is unknown or has no partition.

    Every partition meets only its own entry in the other version, so the runs are compared in
    parallel however large the table is.
    """
    sides = runs.select(
        F.col("version").alias("run"),
        F.inline(F.array(*[F.struct(F.lit(new).alias("new"), F.col(v).alias("version")) for new, v in ((True, "version"), (False, "base_version"))])),
    )
    folder = lambda new: F.max(F.when(F.col("new") == new, F.col("folder")))
    matched = sides.join(partitions, "version").groupBy("run", *PARTITION_COLUMNS).agg(folder(True).alias("now"), folder(False).alias("before"))
    counts = matched.groupBy("run").agg(
        F.count_if(F.col("now") != F.col("before")).alias("rewritten"),
        F.count_if(F.col("now").isNull()).alias("dropped"),
        F.count_if(F.col("before").isNull()).alias("added"),
        (F.count("now") * F.count("before") > 0).alias("both"),
    )
    found = runs.join(counts, runs["version"] == counts["run"], "left")
    return found.select("version", "job", *[F.when(F.col("both"), F.col(c)).alias(c) for c in ("rewritten", "dropped", "added")])
