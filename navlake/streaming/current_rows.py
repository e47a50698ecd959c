"""A table of current rows, one per key, that micro-batches keep up to date.

Each batch appends the rows it changed, tagged with the batch id, to a log; a key's
current row is the one from its latest batch.  Every so many
batches the log is folded into a snapshot that holds each key once, and a new
log begins, so readers never read more than a snapshot and the batches since.

Writes are idempotent per batch id (a replayed batch writes rows with the same
id and values, or the same snapshot again), so readers stay correct after a crash.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navlake.fs import finished_folders, path_exists, remove_folder

#: Snapshots of a run that stay for readers which have begun to read them.
KEPT_SNAPSHOTS = 10


@dataclass
class CurrentRows:
    """Rows kept under ``path``, one for each value of ``keys``.

    ``fold_every`` is the number of batches between snapshots.  With 1 each
    batch upserts the table by key; with None the log is never folded, which
    suits rows that are written once and do not change.
    """

    path: str
    keys: Sequence[str]
    fold_every: int | None = 100
    _made: list[str] = field(default_factory=list)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows that a batch has changed."""
        spark = rows.sparkSession
        changed = rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
        last, paths = self._stored(spark, before=batch_id)
        if self.fold_every is None or batch_id - last < self.fold_every:
            changed.write.mode("append").parquet(self._log_path(last))
            return
        if paths:
            changed = changed.unionByName(spark.read.schema(changed.schema).parquet(*paths))
        self._made.append(f"{self.path}/snapshots/{batch_id}-{uuid.uuid4().hex[:12]}")
        self._latest(changed).write.parquet(self._made[-1])
        if len(self._made) > KEPT_SNAPSHOTS:
            remove_folder(spark, self._made.pop(0))

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The current row of every key, or that before batch ``before``."""
        _, paths = self._stored(spark, before)
        log = spark.read.parquet(*paths)
        return self._latest(log if before is None else log.where(F.col("batch_id") < before)).drop("batch_id")

    def _log_path(self, last: int) -> str:
        """The log of the batches that follow batch ``last``."""
        return f"{self.path}/log/{last + 1}"

    def _stored(self, spark: SparkSession, before: int | None = None) -> tuple[int, list[str]]:
        """The last batch of the newest snapshot (-1 without one), and the folders that hold the current rows."""
        snapshots = [(int(name.split("-")[0]), name) for name in finished_folders(spark, f"{self.path}/snapshots")]
        last, name = max((s for s in snapshots if before is None or s[0] < before), default=(-1, None))
        log = self._log_path(last)
        return last, [f"{self.path}/snapshots/{name}"] * (name is not None) + [log] * path_exists(spark, log)

    def _latest(self, log: DataFrame) -> DataFrame:
        """Each key's row from the latest batch that changed it."""
        values = [c for c in log.columns if c not in self.keys]
        latest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
        return latest.select(*self.keys, *[F.col(f"v.{c}").alias(c) for c in values])
