"""The streaming ingest and monitors on a file source, checked against batch results."""

import datetime as dt
import json
import os
import re
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest

from navlake import tables
from navlake.operators.validate import classify_records
from navlake.plans.feed_reports import late_quotes
from navlake.schemas import TABLE_COLUMNS
from navlake.sources.feed import read_record_stream
from navlake.sources.table import read_nav_table
from navlake.streaming import monitors
from tests import brute_force


def _split(data_dir, folder, n, prefix="part"):
    """Write the feed as ``n`` Parquet files in arrival order; return their paths."""
    t = pq.read_table(f"{data_dir}/nav_feed.parquet").sort_by([("timestamp", "ascending"), ("offset", "ascending")])
    step = -(-t.num_rows // n)
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(n):
        p = f"{folder}/{prefix}-{i:03d}.parquet"
        pq.write_table(t.slice(i * step, step), p)
        paths.append(p)
    return paths


def _table(spark, s, cols=TABLE_COLUMNS):
    return Counter(tuple(r) for r in read_nav_table(spark, s.table_path).select(*cols).collect())


class Crash(RuntimeError):
    pass


def _stream(spark, data_dir):
    return classify_records(read_record_stream(spark, data_dir, max_files_per_trigger=1, file_glob="nav_feed.parquet"))


def _run(spark, agg, keys):
    work = tempfile.mkdtemp(prefix="navlake-monitor-")
    monitors.run_monitor(agg, f"{work}/out", f"{work}/ckpt", keys)
    return monitors.read_current(spark, f"{work}/out", keys)


def test_monitors_equal_batch_aggregates(spark, odd_dir):
    batch = classify_records(tables.feed(spark, odd_dir))

    def rows(df):
        return Counter(tuple(r) for r in df.collect())

    got = _run(spark, monitors.window_counts(_stream(spark, odd_dir), "1 hour"), ["window"])
    assert rows(got) == rows(monitors.window_counts(batch, "1 hour"))
    got = _run(spark, monitors.latest_nav_state(_stream(spark, odd_dir)), ["Scheme_Code"])
    assert rows(got) == rows(monitors.latest_nav_state(batch))
    keys = ["Mutual_Fund_Family", "Date"]
    got = _run(spark, monitors.family_day_counts(_stream(spark, odd_dir)), keys)
    assert rows(got.select(*keys, "quotes")) == rows(monitors.family_day_counts(batch))
    got = _run(spark, monitors.distinct_quotes(_stream(spark, odd_dir)), list(monitors.QUOTE_FIELDS))
    assert rows(got) == rows(monitors.distinct_quotes(batch))


def _quotes_one_by_one(spark, data_dir):
    """(record, position, quote) of every accepted quote, parsed record by record."""
    for r in tables.feed(spark, data_dir).collect():
        text = None if r.value is None else bytes(r.value).decode("utf-8", "replace")
        for pos, quote in enumerate(brute_force.classify(text)[1] or []):
            yield r, pos, tuple(quote)


def _monitored(spark, data_dir, build, keys, fold_every):
    """Run a monitor over five files, stopped after three; return its output folder."""
    work = tempfile.mkdtemp(prefix="navlake-monitor-")
    staged = _split(data_dir, f"{work}/staged", 5)
    os.makedirs(f"{work}/source")
    for arrived in (staged[:3], staged[3:]):
        for path in arrived:
            os.rename(path, f"{work}/source/{os.path.basename(path)}")
        stream = classify_records(read_record_stream(spark, f"{work}/source", max_files_per_trigger=1))
        monitors.run_monitor(build(stream), f"{work}/out", f"{work}/ckpt", keys, fold_every)
    return f"{work}/out"


def test_latest_nav_table_is_upserted_by_scheme(spark, small_dir):
    out = _monitored(spark, small_dir, monitors.latest_nav_state, ["Scheme_Code"], 1)
    best = {}
    for r, pos, q in _quotes_one_by_one(spark, small_dir):
        code, nav, date = q[0], q[4], q[9]
        try:
            day = dt.datetime.strptime(date or "", "%d-%b-%Y").date()
        except ValueError:
            continue
        if code and re.fullmatch(r"\d+(\.\d+)?", nav or "") and float(nav) > 0:
            rank = (day, r.timestamp, r.partition, r.offset, pos, float(nav))
            best[code] = max(best.get(code, rank), rank)
    got = [tuple(r) for r in monitors.read_current(spark, out, ["Scheme_Code"]).collect()]
    assert sorted(got) == sorted((code, rank[0], rank[-1]) for code, rank in best.items())
    assert not os.path.exists(f"{out}/log")
    for snapshot in os.listdir(f"{out}/snapshots"):
        codes = [r.Scheme_Code for r in spark.read.parquet(f"{out}/snapshots/{snapshot}").collect()]
        assert len(codes) == len(set(codes))


def test_each_distinct_quote_is_written_once(spark, small_dir):
    out = _monitored(spark, small_dir, monitors.distinct_quotes, list(monitors.QUOTE_FIELDS), None)
    first, seen = {}, 0
    for r, _, q in _quotes_one_by_one(spark, small_dir):
        first[q] = min(first.get(q, r.timestamp), r.timestamp)
        seen += 1
    written = Counter(tuple(r)[:-1] for r in spark.read.parquet(f"{out}/log/0").collect())
    assert written == Counter((*q, at) for q, at in first.items())
    assert seen > len(first)


def test_folded_counts_stay_right_over_files_and_a_restart(spark, small_dir):
    out = _monitored(spark, small_dir, lambda s: monitors.window_counts(s, "1 hour"), ["window"], 2)
    want = Counter(r.timestamp.replace(minute=0, second=0, microsecond=0) for r in tables.feed(spark, small_dir).collect())
    got = {r.window.start: r.records for r in monitors.read_current(spark, out, ["window"]).collect()}
    assert got == dict(want)
    assert len(os.listdir(f"{out}/snapshots")) == 2


def test_late_alerts_stream_equals_report(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="navlake-alerts-")
    alerts = late_quotes(_stream(spark, odd_dir))
    q = alerts.writeStream.format("parquet").option("path", f"{work}/out").option(
        "checkpointLocation", f"{work}/ckpt"
    ).trigger(availableNow=True).start()
    q.awaitTermination()
    got = Counter(tuple(r) for r in spark.read.schema(alerts.schema).parquet(f"{work}/out").collect())
    want = Counter(tuple(r) for r in late_quotes(classify_records(tables.feed(spark, odd_dir))).collect())
    assert got == want


def test_feed_record_read_delivers_every_record_once(spark, odd_dir):
    from navlake.plans.streams import feed_record_read

    got = Counter(tuple(r) for r in feed_record_read(spark, odd_dir).collect())
    want = Counter(tuple(r) for r in tables.feed(spark, odd_dir).collect())
    assert got == want
