"""Past valuations that late or revised quotes have changed since.

A quote counts for a valuation once both its date and its arrival are past: from the later of
the two days on.  So what was known on an evening and what is known today are both running
maxima over a scheme's days, and they can differ only between the days on which one of them changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navlake.functions.dates import utc_date


def restated_valuations(quotes: DataFrame, first_date: dt.date) -> DataFrame:
    """Valuation dates and schemes whose newest NAV, as published that evening (UTC), is not today's.

    ``quotes`` holds usable quotes: Scheme_Code, Date, nav, timestamp, partition, offset, pos.  Valuation dates are
    the quotes' dates from ``first_date`` on.  The newest quote has the latest date and, of those, arrived last.
    """
    known_on = F.greatest("Date", utc_date("timestamp"))
    newest = F.max(F.struct("Date", "timestamp", "partition", "offset", "pos", "nav"))
    days = quotes.groupBy("Scheme_Code", "Date", known_on.alias("known_on")).agg(newest.alias("quote")).checkpoint()
    dates = days.where(F.col("Date") >= F.lit(first_date)).select(F.col("Date").alias("valuation_date")).distinct()

    none = F.lit(None).cast(days.schema["quote"].dataType)
    dated = days.select("Scheme_Code", F.col("Date").alias("day"), F.col("quote").alias("current"), none.alias("published"))
    arrived = days.select("Scheme_Code", F.col("known_on").alias("day"), none.alias("current"), F.col("quote").alias("published"))
    changes = dated.union(arrived).groupBy("Scheme_Code", "day").agg(F.max("current").alias("current"), F.max("published").alias("published"))

    by_day = Window.partitionBy("Scheme_Code").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    states = changes.select(
        "Scheme_Code",
        F.greatest("day", F.lit(first_date)).alias("start"),
        F.date_sub(F.lead("day").over(by_day), 1).alias("end"),
        F.max("current").over(so_far).alias("current"),
        F.max("published").over(so_far).alias("published"),
    )
    seen = lambda state: F.struct(F.col(f"{state}.Date"), F.col(f"{state}.nav"))
    restated = states.where((F.col("start") <= F.col("end")) & (F.col("published").isNull() | (seen("current") != seen("published"))))
    return (
        restated.withColumn("valuation_date", F.explode(F.sequence("start", "end")))
        .join(dates, "valuation_date")
        .select(
            "valuation_date",
            "Scheme_Code",
            F.col("published.Date").alias("published_date"),
            F.col("published.nav").alias("published_nav"),
            F.col("current.Date").alias("current_date"),
            F.col("current.nav").alias("current_nav"),
        )
    )
