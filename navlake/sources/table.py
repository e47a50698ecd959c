"""The NAV table and the error topic's file copy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from navlake.schemas import PARTITION_COLUMNS, RECORD_SCHEMA, TABLE_SCHEMA


def read_nav_table(spark: SparkSession, path: str) -> DataFrame:
    """The NAV table at ``path`` with its 14 columns and fixed types.

    Works both for a partitioned folder (partition values are decoded from
    the directory names and cast to the table's types, never inferred) and
    for a flat Parquet file holding all 14 columns.
    """
    return spark.read.schema(TABLE_SCHEMA).parquet(path)


def read_table_folder(spark: SparkSession, path: str, schema: T.StructType = TABLE_SCHEMA) -> DataFrame:
    """The rows of the partitioned folder at ``path``, in the columns of ``schema``.

    Each row takes its family and date parts from its file's path.  Spark's own discovery of
    partitions takes a time that grows with the square of their number, and the table has one for each family and
    day.  Filters on these columns still leave out the files of other partitions.
    """
    stored = T.StructType([f for f in schema if f.name not in PARTITION_COLUMNS])
    files = spark.read.schema(stored).option("recursiveFileLookup", True).parquet(path)
    folders = F.split(F.col("_metadata.file_path"), "/")

    def of_folder(column: str) -> Column:
        folder = F.element_at(folders, PARTITION_COLUMNS.index(column) - len(PARTITION_COLUMNS) - 1)
        text = F.substring(folder, len(column) + 2, 2**31 - 1)
        for _ in ("path", "folder name"):  # both are escaped
            text = F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
        return F.nullif(text, F.lit("__HIVE_DEFAULT_PARTITION__")).cast(schema[column].dataType).alias(column)

    return files.select(*[of_folder(c) if c in PARTITION_COLUMNS else F.col(c) for c in schema.names])


def in_few_tasks(table: DataFrame) -> DataFrame:
    """All rows of a partitioned table, read by as many tasks as write it.

    The table has a small file for each family and day.  Dealt out a few at a time, as for a
    lookup, they would make more tasks than a driver can start while the files are read.
    The session then also lists a table's folders in as many tasks, where Spark would start one for each folder.
    """
    spark = table.sparkSession
    tasks = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", tasks)
    return table.coalesce(int(tasks))


def read_whole_table(spark: SparkSession, path: str, schema: T.StructType = TABLE_SCHEMA) -> DataFrame:
    """The NAV table in the partitioned folder at ``path``, read in few tasks."""
    return in_few_tasks(read_table_folder(spark, path, schema))


def read_error_records(spark: SparkSession, path: str) -> DataFrame:
    """Error-topic records stored with the topic source's seven columns."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)
