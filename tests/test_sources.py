"""Topic source options and the fixed record schema."""

from navlake.schemas import QUOTE_COLUMNS, QUOTE_KEYS, RECORD_SCHEMA
from navlake.functions.names import sanitized_names
from navlake.sources.feed import TopicSettings, topic_source_options


def test_topic_options_carry_settings_and_no_consumer_overrides():
    opts = topic_source_options(
        TopicSettings(brokers="b1:9092,b2:9092", topic="mf_nav_in", group="nav", starting_offsets="earliest",
                      max_partition_fetch_bytes=100_000, max_offsets_per_trigger=5000)
    )
    assert opts["kafka.bootstrap.servers"] == "b1:9092,b2:9092"
    assert opts["subscribe"] == "mf_nav_in"
    assert opts["startingOffsets"] == "earliest"
    assert opts["kafka.max.partition.fetch.bytes"] == "100000"
    assert opts["maxOffsetsPerTrigger"] == "5000"
    forbidden = {"kafka.key.deserializer", "kafka.value.deserializer", "kafka.auto.offset.reset", "kafka.enable.auto.commit"}
    assert not forbidden & set(opts)


def test_record_schema_is_the_topic_sources():
    assert [f.name for f in RECORD_SCHEMA.fields] == [
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType"
    ]


def test_table_columns_are_the_cleaned_quote_keys():
    assert tuple(sanitized_names(QUOTE_KEYS)) == QUOTE_COLUMNS
