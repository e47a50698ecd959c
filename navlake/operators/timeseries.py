"""Per-scheme NAV series: usable quotes, daily NAV, returns and calendars.

A *usable* quote has a non-zero scheme code, a date and a NAV that is a plain
decimal number above 0.  Where usable rows share (scheme, date) the day's
NAV is the largest of them, so a series has at most one point per calendar
day: a window partitioned by scheme holds at most a few thousand rows no
matter how large the table grows, and no single scheme can skew a stage.

The *market calendar* is the set of dates with any usable quote.  Its size
is bounded by the number of calendar days in the data (about 250 a year), so
it is safe to broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navlake.functions.prices import usable_nav


def usable_rows(table: DataFrame, *extra: str) -> DataFrame:
    """Usable rows with their ``nav`` (double) and the requested extra columns."""
    return table.select("Scheme_Code", "Date", usable_nav("Net_Asset_Value").alias("nav"), *extra).where(
        (F.col("Scheme_Code") != 0) & F.col("Date").isNotNull() & F.col("nav").isNotNull()
    )


def daily_nav(table: DataFrame) -> DataFrame:
    """One row per (Scheme_Code, Date) with a usable quote: the day's largest NAV."""
    return usable_rows(table).groupBy("Scheme_Code", "Date").agg(F.max("nav").alias("nav"))


def daily_nav_and_category(table: DataFrame) -> DataFrame:
    """Daily NAV plus the smallest non-null category of the day's usable rows.

    One scan and one shuffle serve both, instead of joining two aggregations.
    """
    return usable_rows(table, "Scheme_Category").groupBy("Scheme_Code", "Date").agg(
        F.max("nav").alias("nav"), F.min("Scheme_Category").alias("Scheme_Category")
    )


def indexed_calendar(table: DataFrame) -> DataFrame:
    """The market calendar with a dense 0-based day index (checkpointed).

    The calendar has one row per market day, so the global ordering window
    runs over a few thousand rows only.
    """
    w = Window.orderBy("Date")
    cal = usable_rows(table).select("Date").distinct()
    return cal.withColumn("day_idx", F.row_number().over(w) - 1).checkpoint()


def _by_scheme() -> Window:
    return Window.partitionBy("Scheme_Code").orderBy("Date")


def daily_returns(table: DataFrame, with_category: bool = False) -> DataFrame:
    """Each scheme's return from one usable day to its next.

    With ``with_category`` the rows also carry the scheme's category on the
    return's date (NULL when its usable rows that day have none).
    """
    return returns_of(daily_nav_and_category(table), "Scheme_Category") if with_category else returns_of(daily_nav(table))


def returns_of(daily: DataFrame, *extra: str) -> DataFrame:
    """Returns of a series that has one ``nav`` for each scheme and date, with ``extra`` columns of it."""
    w = _by_scheme()
    before = [F.lag(c).over(w).alias(name) for c, name in (("Date", "prev_date"), ("nav", "prev_nav"))]
    rows = daily.select("Scheme_Code", "Date", before[0], "nav", before[1], *extra)
    return rows.where(F.col("prev_date").isNotNull()).withColumn("ret", F.col("nav") / F.col("prev_nav") - 1)


def rolling_average(table: DataFrame, window_days: int = 20) -> DataFrame:
    """Moving average of NAV over each usable day and up to ``window_days - 1`` before it."""
    w = _by_scheme().rowsBetween(-(window_days - 1), 0)
    return daily_nav(table).select(
        "Scheme_Code",
        "Date",
        "nav",
        F.avg("nav").over(w).alias(f"avg_{window_days}"),
        F.count("nav").over(w).cast("int").alias("n_obs"),
    )


def categorised_returns(table: DataFrame) -> DataFrame:
    """Daily returns of days on which the scheme has a category, with that category."""
    return daily_returns(table, with_category=True).where(F.col("Scheme_Category").isNotNull())


def asof_calendar(table: DataFrame) -> DataFrame:
    """Each scheme's NAV on every market day of its life, carried forward.

    A quote is laid over the market days up to the scheme's next one.  So only quotes are sorted, and the
    many filled days leave a task as they are made.
    """
    cal = F.broadcast(indexed_calendar(table))
    d = daily_nav(table).join(cal, "Date")
    until = F.coalesce(F.lead("day_idx").over(_by_scheme()) - 1, F.col("day_idx"))
    quotes = d.select("Scheme_Code", F.col("Date").alias("source_date"), "nav", F.sequence("day_idx", until).alias("days"))
    filled = quotes.select("Scheme_Code", "source_date", "nav", F.explode("days").alias("day_idx")).join(cal, "day_idx")
    return filled.select("Scheme_Code", "Date", "source_date", "nav", (F.col("source_date") != F.col("Date")).alias("filled"))


def quote_gaps(table: DataFrame) -> DataFrame:
    """Stretches of market days without a usable quote between two quoted days."""
    cal = F.broadcast(indexed_calendar(table))
    w = _by_scheme()
    d = daily_nav(table).select("Scheme_Code", "Date", F.lag("Date").over(w).alias("prev_date"))
    with_idx = d.join(cal, "Date").join(
        cal.select(F.col("Date").alias("prev_date"), F.col("day_idx").alias("prev_idx")), "prev_date"
    )
    gaps = with_idx.where(F.col("day_idx") - F.col("prev_idx") > 1)
    start = cal.select(F.col("day_idx").alias("start_idx"), F.col("Date").alias("gap_start"))
    end = cal.select(F.col("day_idx").alias("end_idx"), F.col("Date").alias("gap_end"))
    return (
        gaps.withColumns({"start_idx": F.col("prev_idx") + 1, "end_idx": F.col("day_idx") - 1})
        .join(start, "start_idx")
        .join(end, "end_idx")
        .select("Scheme_Code", "gap_start", "gap_end", (F.col("end_idx") - F.col("start_idx") + 1).cast("int").alias("missing_days"))
    )


def _months_back(t: Column, months: int) -> Column:
    # add_months keeps the day number, clamped to the target month's last day.
    return F.add_months(t, -months)


PERIODS = (("ret_1m", 1), ("ret_3m", 3), ("ret_1y", 12))


def report_date_of(d: DataFrame, report_date: dt.date | None) -> dt.date | None:
    """The given report date, or the latest date of the daily series (one scalar job)."""
    if report_date is not None:
        return report_date
    return d.agg(F.max("Date").alias("T")).first().T


def period_returns(
    table: DataFrame, report_date: dt.date | None = None, daily: DataFrame | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Trailing 1-month, 3-month and 1-year returns of schemes quoted on the report date.

    Once the report date T is known, one aggregation over the daily series
    finds each scheme's NAV on T and its latest NAV on or before every base
    date.  ``daily`` may pass a daily series already computed from ``table``
    (with extra columns to ``keep`` from T's row).
    """
    d = daily if daily is not None else daily_nav(table)
    t = report_date_of(d, report_date)
    if t is None:
        return d.select("Scheme_Code", "nav", *[F.lit(None).cast("double").alias(n) for n, _ in PERIODS], *keep).limit(0)
    t_lit = F.lit(t).cast("date")
    on_t = F.col("Date") == t_lit
    aggs = [F.max_by("nav", F.when(on_t, F.col("Date"))).alias("nav")]
    aggs += [F.max_by(k, F.when(on_t, F.col("Date"))).alias(k) for k in keep]
    aggs += [
        F.max_by("nav", F.when(F.col("Date") <= _months_back(t_lit, m), F.col("Date"))).alias(f"base_{name}")
        for name, m in PERIODS
    ]
    per_scheme = (
        d.where(F.col("Date") <= t_lit)
        .groupBy("Scheme_Code")
        .agg(F.max(on_t).alias("quoted_on_t"), *aggs)
        .where("quoted_on_t")
    )
    return per_scheme.select(
        "Scheme_Code",
        "nav",
        *[(F.col("nav") / F.col(f"base_{name}") - 1).alias(name) for name, _ in PERIODS],
        *keep,
    )


def risk_profiles(table: DataFrame) -> DataFrame:
    """Per scheme, the spread of its daily returns and its deepest fall from a peak.

    All steps are by scheme, so the series is shuffled once.
    """
    w = _by_scheme()
    so_far, all_days = w.rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy("Scheme_Code")
    at_peak = F.when(F.col("nav") == F.col("peak"), F.col("Date"))
    falls = (
        daily_nav(table)
        .withColumns({"ret": F.col("nav") / F.lag("nav").over(w) - 1, "peak": F.max("nav").over(so_far)})
        .withColumns({"fall": F.col("nav") / F.col("peak") - 1, "peak_date": F.last(at_peak, ignorenulls=True).over(so_far)})
        .withColumn("worst", F.min(F.struct("fall", "Date", "peak", "peak_date")).over(all_days))
    )
    recovered = (F.col("Date") > F.col("worst.Date")) & (F.col("nav") >= F.col("worst.peak"))
    profiles = falls.groupBy("Scheme_Code").agg(
        F.count("ret").alias("returns"),
        F.stddev_samp("ret").alias("volatility"),
        F.min("worst").alias("worst"),
        F.min(F.when(recovered, F.col("Date"))).alias("recovery"),
    )
    if_fell = lambda c: F.when(F.col("worst.fall") < 0, F.col(c))
    return profiles.select(
        "Scheme_Code",
        "returns",
        "volatility",
        F.col("worst.fall").alias("max_drawdown"),
        if_fell("worst.peak_date").alias("peak_date"),
        if_fell("worst.Date").alias("trough_date"),
        if_fell("recovery").alias("recovery_date"),
    )


def savings_plans(table: DataFrame, amount: float = 1000.0) -> DataFrame:
    """Per scheme, what ``amount`` invested on the first usable day of every month is worth on the last usable day.

    A scheme's instalments number at most one a month, so its list of them is short.
    """
    d = daily_nav(table)
    last = Window.partitionBy("Scheme_Code")
    months = d.withColumns({"end": F.max("Date").over(last), "end_nav": F.max_by("nav", "Date").over(last)}).groupBy(
        "Scheme_Code", F.trunc("Date", "month").alias("month")
    )
    first = months.agg(F.min("Date").alias("Date"), F.min_by("nav", "Date").alias("nav"), F.min("end").alias("end"), F.min("end_nav").alias("end_nav"))
    years = F.date_diff("end", "Date") / F.lit(365.0)
    plans = first.where("Date < end").groupBy("Scheme_Code").agg(
        F.count("*").alias("instalments"),
        F.sum(F.lit(float(amount)) / F.col("nav")).alias("units"),
        F.min("end_nav").alias("end_nav"),
        F.sort_array(F.collect_list(years), asc=False).alias("years"),
    )
    plans = plans.withColumn("value", F.col("units") * F.col("end_nav"))
    rate = F.when(F.col("years")[0] >= 1, yearly_rate("years", F.col("value") / F.lit(float(amount))))
    return plans.select(
        "Scheme_Code", "instalments", (F.col("instalments") * F.lit(float(amount))).alias("invested"), "units", "value", rate.alias("annual_return")
    )


def yearly_rate(years: str, worth: Column, steps: int = 60) -> Column:
    """The yearly rate at which payments of 1, made ``years`` ago (longest first), are ``worth`` so much.

    With x the logarithm of 1 + rate, log(sum(exp(years * x))) is convex and rises with x.  Newton's
    method started above the root therefore falls towards it without ever passing it, however large the loss.
    """
    goal = F.log(worth)

    def step(state: Column, _: Column) -> Column:
        x = state["x"]
        sums = F.aggregate(
            years,
            F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("slope")),
            lambda s, t: F.struct((s["total"] + F.exp(t * x)).alias("total"), (s["slope"] + t * F.exp(t * x)).alias("slope")),
        )
        moved = F.transform(F.array(sums), lambda s: x - (F.log(s["total"]) - goal) * s["total"] / s["slope"])[0]
        new = F.transform(F.array(moved), lambda m: F.struct(m.alias("x"), (F.abs(m - x) <= 1e-15 * (1 + F.abs(m))).alias("done")))[0]
        return F.when(state["done"], state).otherwise(new)

    start = F.struct((goal / F.col(years)[0]).alias("x"), F.lit(False).alias("done"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step, lambda s: F.expm1(s["x"]))
