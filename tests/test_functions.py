"""Column functions: dates, names, envelopes, ISINs, prices."""

import datetime as dt
import json

import pytest

from navlake.functions.dates import parse_quote_date, utc_date
from navlake.functions.envelope import build_envelope, envelope_fields, envelope_stages, format_clock
from navlake.functions.isin import isin_check_ok, isin_well_formed
from navlake.functions.names import ColumnNameCollision, sanitize_columns, sanitize_name, sanitized_names
from navlake.functions.prices import price_decimal, usable_nav


def _one(spark, value, expr, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("y")).first().y


@pytest.mark.parametrize(
    "text,want",
    [
        ("14-Jul-2022", dt.date(2022, 7, 14)),
        ("14-JUL-2022", dt.date(2022, 7, 14)),
        ("29-Feb-2020", dt.date(2020, 2, 29)),
        ("29-Feb-2021", None),
        ("31-Feb-2022", None),
        ("2022-07-14", None),
        ("4-Jul-2022", None),
        ("14-July-2022", None),
        ("14-Jul-22", None),
        ("14-Jul-2022 x", None),
        (" 14-Jul-2022", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_quote_date(spark, text, want):
    assert _one(spark, text, parse_quote_date("x")) == want


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        ts = dt.datetime(2024, 4, 1, 23, 30, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(ts,)], "t timestamp")
        assert df.select(utc_date("t").alias("d")).first().d == dt.date(2024, 4, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_sanitize_names():
    assert sanitize_name("ISIN Div Payout/ISIN Growth") == "ISIN_Div_Payout_ISIN_Growth"
    assert sanitize_name("Prix é/x") == "Prix_x"
    assert sanitize_name("_a__b ") == "_a__b_"
    with pytest.raises(ColumnNameCollision):
        sanitized_names(["a b", "a/b"])


def test_sanitize_columns_one_projection(spark):
    df = spark.createDataFrame([(1, 2)], "`Scheme Code` int, `Net Asset Value` int")
    assert sanitize_columns(df).columns == ["Scheme_Code", "Net_Asset_Value"]


def test_envelope_is_byte_exact(spark):
    clock = dt.datetime(2022, 7, 14, 13, 23, 31, 597000)
    df = spark.createDataFrame([("error_data", "exception")], "d string, r string")
    got = df.select(build_envelope("d", "r", clock=clock, source="fixture").alias("e")).first().e
    assert got == (
        '{"metaData":{"time":"2022-07-14T13:23:31.597","source":"fixture"},'
        '"body":{"data":"error_data","exception":"exception"}}'
    )


def test_envelope_round_trip_keeps_text_and_nulls(spark):
    # Made-up rejected messages: quotes, escapes, non-ASCII and a null.
    texts = ['{"body":', 'a "quoted" \\ back\nslash é', None]
    df = spark.createDataFrame([(t, "malformed_json") for t in texts], "d string, r string")
    env = df.select(build_envelope("d", "r", clock=dt.datetime(2024, 1, 1)).alias("text"))
    for row, original in zip(env.collect(), texts):
        parsed = json.loads(row.text)
        assert list(parsed) == ["metaData", "body"]
        assert parsed["body"]["data"] == original
    unwrapped = env
    for stage in envelope_stages("text"):
        unwrapped = unwrapped.withColumns(stage)
    got = [r.data for r in unwrapped.select(envelope_fields()["data"].alias("data")).collect()]
    assert got == texts


def test_format_clock_is_utc():
    t = dt.datetime(2024, 1, 1, 5, 30, 0, 123456, tzinfo=dt.timezone(dt.timedelta(hours=5, minutes=30)))
    assert format_clock(t) == "2024-01-01T00:00:00.123"


@pytest.mark.parametrize(
    "isin,shape,ok",
    [
        ("US0378331005", True, True),
        ("INE009A01021", True, True),
        ("US0378331004", True, False),
        ("us0378331005", False, False),
        ("US037833100", False, False),
        ("US03783310055", False, False),
    ],
)
def test_isin(spark, isin, shape, ok):
    df = spark.createDataFrame([(isin,)], "x string")
    r = df.select(isin_well_formed("x").alias("a"), isin_check_ok("x").alias("b")).first()
    assert (r.a, r.b) == (shape, ok)


@pytest.mark.parametrize(
    "text,nav",
    [("10.5", 10.5), ("0", None), ("0.0", None), ("N.A.", None), ("", None), (" 1", None), ("-1", None), ("1e3", None), ("5.", 5.0), (".5", 0.5)],
)
def test_usable_nav(spark, text, nav):
    assert _one(spark, text, usable_nav("x")) == nav


@pytest.mark.parametrize(
    "text,want",
    [("10.12345", "10.1235"), ("-10.12345", "-10.1235"), ("7", "7.0000"), ("N.A.", None), ("", None), ("1 ", None), ("1.2.3", None)],
)
def test_price_decimal(spark, text, want):
    got = _one(spark, text, price_decimal("x"))
    assert (None if got is None else str(got)) == want
