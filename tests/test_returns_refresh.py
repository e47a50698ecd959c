"""The refreshed returns table against returns computed at once over all quotes."""

import tempfile

import pytest
from pyspark.sql import functions as F

from navlake import tables
from navlake.operators.timeseries import daily_nav, returns_of
from navlake.schemas import RECORD_SCHEMA
from navlake.streaming.returns import ReturnsTable, latest_quotes

_COLUMNS = ["Scheme_Code", "Date", "prev_date", "nav", "prev_nav", "ret"]


def _whole(landed, feed):
    """Returns over the stored quotes with those of the feed in their place."""
    news = latest_quotes(feed)
    kept = daily_nav(landed).join(news, ["Scheme_Code", "Date"], "left_anti")
    merged = kept.unionByName(news.where("nav IS NOT NULL").select("Scheme_Code", "Date", "nav"))
    return sorted(map(tuple, returns_of(merged).select(*_COLUMNS).collect()))


@pytest.mark.parametrize("batches,order,fold_every", [(1, "offset", 100), (4, "timestamp", 2), (5, "key", 1)])
def test_equals_one_computation_however_the_feed_is_split(spark, small_dir, batches, order, fold_every):
    landed, feed = tables.landed(spark, small_dir), tables.feed(spark, small_dir)
    returns = ReturnsTable(tempfile.mkdtemp(prefix="navlake-returns-"), fold_every)
    returns.create(landed)
    parts = feed.withColumn("part", F.pmod(F.xxhash64(order), F.lit(batches))).persist()
    for k in range(batches):
        returns.refresh(parts.where(F.col("part") == k).drop("part"), k)
    returns.refresh(parts.where(F.col("part") == batches - 1).drop("part"), batches - 1)  # a repeated batch
    assert sorted(map(tuple, returns.read(spark).collect())) == _whole(landed, feed)


def _record(offset, *quotes):
    """A made-up feed record; quotes are (day in March 2024, nav)."""
    payload = ",".join(f'{{"Scheme Code":7,"Net Asset Value":"{nav}","Date":"{day:02d}-Mar-2024"}}' for day, nav in quotes)
    return (None, f'{{"body":{{"payload":[{payload}]}}}}'.encode(), "t", 0, offset, None, 0)


def test_only_touched_returns_are_written(spark):
    feed = lambda *rows: spark.createDataFrame(rows, RECORD_SCHEMA)
    path = tempfile.mkdtemp(prefix="navlake-returns-")
    returns = ReturnsTable(path)
    returns.create(spark.createDataFrame([], "Scheme_Code int, Date date, Net_Asset_Value string"))
    returns.refresh(feed(_record(1, *[(day, day) for day in (1, 4, 5, 8, 11)])), 0)
    returns.refresh(feed(_record(2, (6, 20))), 1)  # late: the returns of the 6th and of the 8th
    returns.refresh(feed(_record(3, (4, "N.A."))), 2)  # takes the 4th out: its return and that of the 5th
    returns.refresh(feed(_record(4, (11, 11))), 3)  # nothing new
    written = spark.read.parquet(f"{path}/returns/log/0").groupBy("batch_id").agg(F.sort_array(F.collect_list(F.dayofmonth("Date"))))
    assert dict(map(tuple, written.collect())) == {0: [4, 5, 8, 11], 1: [6, 8], 2: [4, 5]}
    assert [(r.Date.day, r.prev_date.day) for r in sorted(returns.read(spark).collect())] == [(5, 1), (6, 5), (8, 6), (11, 8)]
