"""The input topic, live or as files of topic-shaped records."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from navlake.schemas import INPUT_TOPIC, RECORD_SCHEMA


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Records stored as Parquet with the topic source's seven columns (batch)."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def in_many_tasks(records: DataFrame) -> DataFrame:
    """The records dealt out to all tasks.

    Messages are small on disk and slow to validate, and one task would read and validate all those of a file.
    """
    tasks = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return records.repartition(tasks, "partition", "offset")


def read_record_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: str | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Records as a stream from a folder of Parquet files.

    The schema is fixed, never inferred.  ``file_glob`` restricts the folder
    to matching file names.  Files are processed once each, tracked in the
    query checkpoint; the per-trigger limits change batching only.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(path)


@dataclass(frozen=True)
class TopicSettings:
    """Connection settings of a topic source or sink."""

    brokers: str
    topic: str = INPUT_TOPIC
    group: str = "navlake"
    starting_offsets: str = "earliest"
    max_partition_fetch_bytes: int | None = 100_000
    max_offsets_per_trigger: int | None = None
    extra: dict[str, str] = field(default_factory=dict)


def topic_source_options(s: TopicSettings) -> dict[str, str]:
    """Options of the streaming topic source for these settings.

    Deserializers, offset reset and auto-commit are owned by the source and
    must not be passed; progress lives in the query's checkpoint.
    """
    opts = {
        "kafka.bootstrap.servers": s.brokers,
        "subscribe": s.topic,
        "startingOffsets": s.starting_offsets,
        "groupIdPrefix": s.group,
        "failOnDataLoss": "true",
    }
    if s.max_partition_fetch_bytes:
        opts["kafka.max.partition.fetch.bytes"] = str(s.max_partition_fetch_bytes)
    if s.max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(s.max_offsets_per_trigger)
    opts.update(s.extra)
    return opts


def read_topic_stream(spark: SparkSession, s: TopicSettings) -> DataFrame:
    """The live input topic as a stream of records with the fixed seven columns."""
    return spark.readStream.format("kafka").options(**topic_source_options(s)).load()
