"""Tables kept as a folder of several files, read as streams."""

import shutil

import pytest

from navlake import tables
from navlake.plans import streams


@pytest.fixture(scope="module")
def both_ways(spark, small_dir, tmp_path_factory):
    """The same records as one file for each table, and as a folder of files for each table."""
    one, many = tmp_path_factory.mktemp("one"), tmp_path_factory.mktemp("many")
    for table in (tables.FEED, tables.REJECTS):
        shutil.copy(tables.table_path(small_dir, table), one)
        spark.read.parquet(tables.table_path(small_dir, table)).repartition(3).write.parquet(tables.table_path(str(many), table))
    return str(one), str(many)


def _same_rows(spark, both_ways, query):
    one, many = (sorted(map(repr, query(spark, folder).collect())) for folder in both_ways)
    assert one and one == many


def test_throughput_of_a_feed_in_several_files(spark, both_ways):
    _same_rows(spark, both_ways, streams.feed_throughput_windows)


def test_reasons_of_an_error_topic_in_several_files(spark, both_ways):
    _same_rows(spark, both_ways, streams.stream_error_reason_counts)


def test_family_days_of_a_feed_in_several_files(spark, both_ways):
    _same_rows(spark, both_ways, streams.stream_family_day_counts)


def test_latest_navs_of_a_feed_in_several_files(spark, both_ways):
    _same_rows(spark, both_ways, streams.stream_latest_nav_state)


def test_distinct_quotes_of_a_feed_in_several_files(spark, both_ways):
    _same_rows(spark, both_ways, streams.stream_quote_dedup)


def test_reject_rates_of_a_feed_in_several_files(spark, both_ways):
    _same_rows(spark, both_ways, streams.stream_reject_rate_windows)


def test_ingest_of_a_feed_in_several_files(spark, both_ways):
    _same_rows(spark, both_ways, streams.nav_stream_ingest)
