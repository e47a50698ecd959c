"""Category filling and NAV anomaly scoring."""

import datetime as dt

from pyspark.sql import functions as F

from navlake import tables
from navlake.operators.models import fill_categories, nav_anomaly_scores, scheme_labels
from navlake.schemas import QUOTE_COLUMNS, TABLE_SCHEMA


def test_category_fill_predicts_training_labels(spark, small_dir):
    t = tables.landed(spark, small_dir)
    pred = fill_categories(t)
    labels = scheme_labels(t)
    train_labels = {r.label for r in labels.where(F.col("Scheme_Code") % 5 != 0).collect()}
    rows = pred.collect()
    codes = {r.Scheme_Code for r in rows}
    held = {r.Scheme_Code for r in labels.where(F.col("Scheme_Code") % 5 == 0).collect()}
    unlabelled = {r.Scheme_Code for r in t.where("Scheme_Code <> 0").select("Scheme_Code").distinct().collect()} - {
        r.Scheme_Code for r in labels.collect()
    }
    assert codes == held | unlabelled
    assert {r.predicted_category for r in rows} <= train_labels


def test_category_fill_is_mostly_right(spark, data_root):
    t = tables.landed(spark, f"{data_root}/sf0.1")
    labels = scheme_labels(t)
    learned = labels.where(F.col("Scheme_Code") % 5 != 0).select("label").distinct()
    held = labels.where(F.col("Scheme_Code") % 5 == 0).join(learned, "label", "left_semi")
    rows = fill_categories(t).join(held, "Scheme_Code").collect()
    assert len(rows) == held.count() and sum(r.predicted_category == r.label for r in rows) >= 0.8 * len(rows)


def test_anomaly_flags_a_planted_jump(spark):
    # Made-up history: a scheme moving 0.1% a day, then two new quotes.
    start = dt.date(2023, 1, 2)
    hist = []
    nav = 100.0
    for i in range(60):
        d = start + dt.timedelta(days=i)
        nav *= 1.001 if i % 2 else 0.9995
        hist.append((7, "S", None, None, f"{nav:.4f}", "Open Ended Schemes", "Income", None, None, d, "F",
                     d.year, d.month, d.day))
    table = spark.createDataFrame(hist, TABLE_SCHEMA)
    last = start + dt.timedelta(days=59)
    quotes = spark.createDataFrame(
        [
            (0, 1, 0, 7, "S", None, None, f"{nav * 1.0008:.4f}", None, None, None, None,
             (last + dt.timedelta(days=1)).strftime("%d-%b-%Y"), "F"),
            (0, 2, 0, 7, "S", None, None, f"{nav * 1.5:.4f}", None, None, None, None,
             (last + dt.timedelta(days=1)).strftime("%d-%b-%Y"), "F"),
        ],
        "partition int, offset long, pos int, " + ", ".join(
            f"{c} {'int' if c == 'Scheme_Code' else 'string'}" for c in QUOTE_COLUMNS
        ),
    )
    got = {r.offset: r.is_anomaly for r in nav_anomaly_scores(table, quotes).collect()}
    assert got == {1: False, 2: True}
