"""Multiset comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("nav_feed", "nav_landed", "nav_rejects", "nav_trackers", "nav_runs", "nav_run_partitions")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral_value() else str(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _coarse(v):
    if isinstance(v, float):
        return ("f", float(f"{v:.6g}"))
    if v is None:
        return ("0",)
    return ("v", repr(v))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def diff(spark_df, con: duckdb.DuckDBPyConnection, sql: str, limit: int = 5):
    """Return (n_spark, n_sql, rows only in spark, rows only in sql).

    Exact match first; rows left over are paired after sorting and compared
    with a relative tolerance of 1e-9 on floats (summation order differs).
    """
    got = normalise(tuple(r) for r in spark_df.collect())
    want = normalise(con.sql(sql).fetchall())
    only_got = sorted((got - want).elements(), key=lambda r: tuple(_coarse(v) for v in r))
    only_want = sorted((want - got).elements(), key=lambda r: tuple(_coarse(v) for v in r))
    if len(only_got) == len(only_want) and all(
        len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)) for a, b in zip(only_got, only_want)
    ):
        only_got, only_want = [], []
    return sum(got.values()), sum(want.values()), only_got[:limit], only_want[:limit]
