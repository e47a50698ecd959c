"""Messages sent to the topics that their rows name, with their keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from navlake.sources.feed import TopicSettings

MESSAGE_COLUMNS = ("key", "value", "topic")


def write_messages(messages: DataFrame, path: str) -> None:
    """Offline topics: append ``(key, value, topic)`` rows to a folder with one sub-folder for each topic."""
    messages.select(*MESSAGE_COLUMNS).write.mode("append").partitionBy("topic").parquet(path)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """The messages of all offline topics under ``path``."""
    return spark.read.schema("key string, value string, topic string").parquet(path).select(*MESSAGE_COLUMNS)


def publish_messages(messages: DataFrame, settings: TopicSettings) -> None:
    """Send ``(key, value, topic)`` rows to the brokers; messages of one key keep to one topic partition."""
    options = {"kafka.bootstrap.servers": settings.brokers, **settings.extra}
    messages.select(*MESSAGE_COLUMNS).write.format("kafka").options(**options).save()
