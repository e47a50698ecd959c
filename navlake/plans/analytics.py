"""Fund analytics over the NAV table's usable daily series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from navlake import tables
from navlake.functions.prices import usable_nav
from navlake.operators import timeseries as ts
from navlake.operators.peers import benchmark_fits, equal_weight_index, quartile_moves
from navlake.operators.similar_series import correlated_schemes


def daily_nav_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scheme's return from one usable day to the next."""
    return ts.daily_returns(tables.landed(spark, data_dir)).select(
        "Scheme_Code", "Date", "prev_date", "nav", "prev_nav", "ret"
    )


def rolling_nav_average(spark: SparkSession, data_dir: str, window_days: int = 20) -> DataFrame:
    """NAV smoothed over each scheme's last 20 usable days."""
    return ts.rolling_average(tables.landed(spark, data_dir), window_days)


def nav_asof_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scheme's NAV on every market day of its life, carried forward."""
    return ts.asof_calendar(tables.landed(spark, data_dir))


def quote_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of market days without a usable quote inside a scheme's life."""
    return ts.quote_gaps(tables.landed(spark, data_dir))


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market day, schemes and families with a usable quote."""
    u = ts.usable_rows(tables.landed(spark, data_dir), "Mutual_Fund_Family")
    return u.groupBy("Date").agg(
        F.count_distinct("Scheme_Code").alias("schemes"),
        F.count_distinct("Mutual_Fund_Family").alias("families"),
    )


def family_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per family and day: rows, schemes quoted and the NAV range."""
    t = tables.landed(spark, data_dir).where(F.col("Date").isNotNull())
    nav = usable_nav("Net_Asset_Value")
    code_ok = F.col("Scheme_Code") != 0
    usable = code_ok & nav.isNotNull()
    return t.groupBy("Mutual_Fund_Family", "Date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.when(usable, F.col("Scheme_Code"))).alias("schemes"),
        F.min(F.when(usable, nav)).alias("min_nav"),
        F.max(F.when(usable, nav)).alias("max_nav"),
        F.count_if(code_ok & nav.isNull()).alias("bad_nav"),
    )


def nav_jump_outliers(spark: SparkSession, data_dir: str, threshold: float = 0.2) -> DataFrame:
    """Day-over-day moves larger than ``threshold`` in absolute return."""
    r = ts.daily_returns(tables.landed(spark, data_dir))
    return r.where(F.abs("ret") > threshold).select("Scheme_Code", "Date", "prev_date", "prev_nav", "nav", "ret")


def latest_nav_per_scheme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scheme's latest usable NAV and its date."""
    d = ts.daily_nav(tables.landed(spark, data_dir))
    return d.groupBy("Scheme_Code").agg(F.max("Date").alias("last_date"), F.max_by("nav", "Date").alias("nav"))


def daily_nav_snapshot(spark: SparkSession, data_dir: str, date: dt.date = dt.date(2023, 6, 30)) -> DataFrame:
    """Every scheme's NAV on one date; schemes without a usable quote are absent."""
    t = tables.landed(spark, data_dir).where(F.col("Date") == F.lit(date).cast("date"))
    return ts.daily_nav(t).select("Scheme_Code", "nav")


def month_end_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scheme's NAV on its last usable day of every month."""
    d = ts.daily_nav(tables.landed(spark, data_dir))
    return d.groupBy("Scheme_Code", F.year("Date").alias("year"), F.month("Date").alias("month")).agg(
        F.max("Date").alias("month_end_date"), F.max_by("nav", "Date").alias("nav")
    )


def scheme_lifecycle(spark: SparkSession, data_dir: str, active_days: int = 14) -> DataFrame:
    """Each scheme's first and last usable day, quote days and activity."""
    t = tables.landed(spark, data_dir)
    d = ts.daily_nav(t)
    life = d.groupBy("Scheme_Code").agg(
        F.min("Date").alias("first_date"), F.max("Date").alias("last_date"), F.count(F.lit(1)).alias("quote_days")
    )
    # The table's latest usable date comes from the same daily series, so
    # both branches share one scan and one shuffle.
    latest = F.broadcast(life.agg(F.max("last_date").alias("T")))
    return life.crossJoin(latest).select(
        "Scheme_Code",
        "first_date",
        "last_date",
        "quote_days",
        (F.col("last_date") >= F.date_sub("T", active_days)).alias("active"),
    )


def scheme_period_returns(spark: SparkSession, data_dir: str, report_date: dt.date | None = None) -> DataFrame:
    """Trailing 1-month, 3-month and 1-year returns on the report date."""
    return ts.period_returns(tables.landed(spark, data_dir), report_date)


def top_schemes_by_return(
    spark: SparkSession, data_dir: str, report_date: dt.date | None = None, top: int = 10
) -> DataFrame:
    """The ten best schemes of each category by trailing one-year return."""
    t = tables.landed(spark, data_dir)
    daily = ts.daily_nav_and_category(t)
    ranked = ts.period_returns(t, report_date, daily=daily, keep=("Scheme_Category",)).where(
        F.col("ret_1y").isNotNull() & F.col("Scheme_Category").isNotNull()
    )
    w = Window.partitionBy("Scheme_Category").orderBy(F.col("ret_1y").desc(), F.col("Scheme_Code").asc())
    return (
        ranked.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("Scheme_Category", "rank", "Scheme_Code", "ret_1y")
    )


def category_daily_median_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median daily return per category and day.

    A group holds one return per scheme of the category on that day, so the
    exact percentile's buffer is bounded by the category's size.
    """
    r = ts.categorised_returns(tables.landed(spark, data_dir))
    return r.groupBy("Scheme_Category", "Date").agg(
        F.count(F.lit(1)).alias("schemes"), F.percentile("ret", 0.5).alias("median_ret")
    )


def category_equal_weight_index(spark: SparkSession, data_dir: str, base: float = 100.0) -> DataFrame:
    """Equal-weighted index per category, chained from mean daily returns."""
    return equal_weight_index(tables.landed(spark, data_dir), base)


def scheme_benchmark_fit(spark: SparkSession, data_dir: str, least_returns: int = 20) -> DataFrame:
    """How strongly each scheme follows its category's index, what it earned beyond that, and how far it strays."""
    return benchmark_fits(tables.landed(spark, data_dir), least_returns)


def category_rank_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How schemes move between quartiles of their category's returns from one quarter to the next."""
    return quartile_moves(tables.landed(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """5th, 50th and 95th percentile of daily returns per category (rank error 1/accuracy)."""
    r = ts.categorised_returns(tables.landed(spark, data_dir))
    q = F.percentile_approx("ret", [0.05, 0.5, 0.95], accuracy)
    return r.groupBy("Scheme_Category").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "Scheme_Category", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95")
    )


def scheme_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility of each scheme and its deepest fall, with the dates of peak, trough and recovery."""
    return ts.risk_profiles(tables.landed(spark, data_dir))


def sip_returns(spark: SparkSession, data_dir: str, amount: float = 1000.0) -> DataFrame:
    """What a monthly savings plan in each scheme would have earned."""
    return ts.savings_plans(tables.landed(spark, data_dir), amount)


def scheme_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of schemes in a category that are likely duplicates, such as trackers of one index."""
    return correlated_schemes(spark.read.parquet(tables.table_path(data_dir, tables.TRACKERS)))


# Reference SQL (DuckDB, tables as views under their names) stating what the
# queries above return; tests compare each query with its statement.
_USABLE_DAILY = r"""
u AS (
  SELECT Scheme_Code, Date, TRY_CAST(Net_Asset_Value AS DOUBLE) AS nav, Mutual_Fund_Family, Scheme_Category
  FROM nav_landed
  WHERE Scheme_Code <> 0 AND Date IS NOT NULL
    AND regexp_full_match(Net_Asset_Value, '([0-9]+\.?[0-9]*|\.[0-9]+)')
    AND TRY_CAST(Net_Asset_Value AS DOUBLE) > 0
),
d AS (SELECT Scheme_Code, Date, max(nav) AS nav FROM u GROUP BY Scheme_Code, Date)"""

_RETURNS = _USABLE_DAILY + r""",
r AS (
  SELECT Scheme_Code, Date,
         lag(Date) OVER (PARTITION BY Scheme_Code ORDER BY Date) AS prev_date,
         nav, lag(nav) OVER (PARTITION BY Scheme_Code ORDER BY Date) AS prev_nav
  FROM d
),
ret AS (SELECT *, nav / prev_nav - 1 AS ret FROM r WHERE prev_date IS NOT NULL),
cat AS (
  SELECT Scheme_Code, Date, min(Scheme_Category) AS Scheme_Category
  FROM u WHERE Scheme_Category IS NOT NULL GROUP BY Scheme_Code, Date
),
cret AS (SELECT ret.*, cat.Scheme_Category FROM ret JOIN cat USING (Scheme_Code, Date))"""

DAILY_NAV_RETURNS_SQL = "WITH " + _RETURNS + "\nSELECT Scheme_Code, Date, prev_date, nav, prev_nav, ret FROM ret"

NAV_JUMP_OUTLIERS_SQL = (
    "WITH " + _RETURNS + "\nSELECT Scheme_Code, Date, prev_date, prev_nav, nav, ret FROM ret WHERE abs(ret) > 0.2"
)

ROLLING_NAV_AVERAGE_SQL = "WITH " + _USABLE_DAILY + r"""
SELECT Scheme_Code, Date, nav,
       avg(nav) OVER w AS avg_20,
       CAST(count(nav) OVER w AS INTEGER) AS n_obs
FROM d
WINDOW w AS (PARTITION BY Scheme_Code ORDER BY Date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"""

NAV_ASOF_CALENDAR_SQL = "WITH " + _USABLE_DAILY + r""",
cal AS (SELECT DISTINCT Date FROM u),
life AS (SELECT Scheme_Code, min(Date) AS f, max(Date) AS l FROM d GROUP BY Scheme_Code),
grid AS (SELECT life.Scheme_Code, cal.Date FROM life JOIN cal ON cal.Date BETWEEN life.f AND life.l)
SELECT g.Scheme_Code, g.Date,
       (SELECT max(x.Date) FROM d x WHERE x.Scheme_Code = g.Scheme_Code AND x.Date <= g.Date) AS source_date,
       (SELECT arg_max(x.nav, x.Date) FROM d x WHERE x.Scheme_Code = g.Scheme_Code AND x.Date <= g.Date) AS nav,
       (SELECT max(x.Date) FROM d x WHERE x.Scheme_Code = g.Scheme_Code AND x.Date <= g.Date) <> g.Date AS filled
FROM grid g"""

QUOTE_GAP_REPORT_SQL = "WITH " + _USABLE_DAILY + r""",
cal AS (SELECT Date, row_number() OVER (ORDER BY Date) AS i FROM (SELECT DISTINCT Date FROM u)),
p AS (SELECT Scheme_Code, Date, lag(Date) OVER (PARTITION BY Scheme_Code ORDER BY Date) AS prev FROM d)
SELECT p.Scheme_Code, s.Date AS gap_start, e.Date AS gap_end, CAST(c1.i - c0.i - 1 AS INTEGER) AS missing_days
FROM p JOIN cal c1 ON c1.Date = p.Date JOIN cal c0 ON c0.Date = p.prev
JOIN cal s ON s.i = c0.i + 1 JOIN cal e ON e.i = c1.i - 1
WHERE c1.i - c0.i > 1"""

CALENDAR_COVERAGE_SQL = "WITH " + _USABLE_DAILY + r"""
SELECT Date, count(DISTINCT Scheme_Code) AS schemes, count(DISTINCT Mutual_Fund_Family) AS families
FROM u GROUP BY Date"""

FAMILY_DAILY_SUMMARY_SQL = r"""
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(Net_Asset_Value, '([0-9]+\.?[0-9]*|\.[0-9]+)')
                  AND TRY_CAST(Net_Asset_Value AS DOUBLE) > 0
             THEN TRY_CAST(Net_Asset_Value AS DOUBLE) END AS nav
  FROM nav_landed WHERE Date IS NOT NULL
)
SELECT Mutual_Fund_Family, Date, count(*) AS rows,
       count(DISTINCT CASE WHEN Scheme_Code <> 0 AND nav IS NOT NULL THEN Scheme_Code END) AS schemes,
       min(CASE WHEN Scheme_Code <> 0 THEN nav END) AS min_nav,
       max(CASE WHEN Scheme_Code <> 0 THEN nav END) AS max_nav,
       count(*) FILTER (WHERE Scheme_Code <> 0 AND nav IS NULL) AS bad_nav
FROM t GROUP BY Mutual_Fund_Family, Date"""

LATEST_NAV_PER_SCHEME_SQL = "WITH " + _USABLE_DAILY + r"""
SELECT Scheme_Code, max(Date) AS last_date, arg_max(nav, Date) AS nav FROM d GROUP BY Scheme_Code"""

DAILY_NAV_SNAPSHOT_SQL = "WITH " + _USABLE_DAILY + r"""
SELECT Scheme_Code, nav FROM d WHERE Date = DATE '2023-06-30'"""

MONTH_END_NAV_SQL = "WITH " + _USABLE_DAILY + r"""
SELECT Scheme_Code, CAST(year(Date) AS INTEGER) AS year, CAST(month(Date) AS INTEGER) AS month,
       max(Date) AS month_end_date, arg_max(nav, Date) AS nav
FROM d GROUP BY Scheme_Code, year(Date), month(Date)"""

SCHEME_LIFECYCLE_SQL = "WITH " + _USABLE_DAILY + r""",
t AS (SELECT max(Date) AS T FROM d)
SELECT Scheme_Code, min(Date) AS first_date, max(Date) AS last_date, count(*) AS quote_days,
       max(Date) >= (SELECT T FROM t) - INTERVAL 14 DAY AS active
FROM d GROUP BY Scheme_Code"""

_PERIODS = "WITH " + _USABLE_DAILY + r""",
t AS (SELECT max(Date) AS T FROM d),
b AS (
  SELECT T,
         CAST(T - INTERVAL 1 MONTH AS DATE) AS b1,
         CAST(T - INTERVAL 3 MONTH AS DATE) AS b3,
         CAST(T - INTERVAL 12 MONTH AS DATE) AS b12
  FROM t
),
on_t AS (SELECT d.Scheme_Code, d.nav FROM d, b WHERE d.Date = b.T),
base AS (
  SELECT d.Scheme_Code,
         arg_max(d.nav, d.Date) FILTER (WHERE d.Date <= b.b1) AS n1,
         arg_max(d.nav, d.Date) FILTER (WHERE d.Date <= b.b3) AS n3,
         arg_max(d.nav, d.Date) FILTER (WHERE d.Date <= b.b12) AS n12
  FROM d, b GROUP BY d.Scheme_Code
),
pr AS (
  SELECT on_t.Scheme_Code, on_t.nav, on_t.nav / base.n1 - 1 AS ret_1m, on_t.nav / base.n3 - 1 AS ret_3m,
         on_t.nav / base.n12 - 1 AS ret_1y
  FROM on_t LEFT JOIN base USING (Scheme_Code)
)"""

SCHEME_PERIOD_RETURNS_SQL = _PERIODS + "\nSELECT Scheme_Code, nav, ret_1m, ret_3m, ret_1y FROM pr"

TOP_SCHEMES_BY_RETURN_SQL = _PERIODS + r""",
c AS (
  SELECT u.Scheme_Code, min(u.Scheme_Category) AS Scheme_Category
  FROM u, b WHERE u.Date = b.T AND u.Scheme_Category IS NOT NULL GROUP BY u.Scheme_Code
),
ranked AS (
  SELECT c.Scheme_Category, pr.Scheme_Code, pr.ret_1y,
         row_number() OVER (PARTITION BY c.Scheme_Category ORDER BY pr.ret_1y DESC, pr.Scheme_Code) AS rank
  FROM pr JOIN c USING (Scheme_Code) WHERE pr.ret_1y IS NOT NULL
)
SELECT Scheme_Category, CAST(rank AS INTEGER) AS rank, Scheme_Code, ret_1y FROM ranked WHERE rank <= 10"""

CATEGORY_DAILY_MEDIAN_RETURN_SQL = "WITH " + _RETURNS + r"""
SELECT Scheme_Category, Date, count(*) AS schemes, median(ret) AS median_ret FROM cret GROUP BY Scheme_Category, Date"""

CATEGORY_EQUAL_WEIGHT_INDEX_SQL = "WITH " + _RETURNS + r""",
m AS (SELECT Scheme_Category, Date, count(*) AS schemes, avg(ret) AS mean_ret FROM cret GROUP BY Scheme_Category, Date)
SELECT Scheme_Category, Date, schemes, mean_ret,
       100 * exp(sum(ln(1 + mean_ret)) OVER (PARTITION BY Scheme_Category ORDER BY Date
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS index_value
FROM m"""


SCHEME_RISK_PROFILE_SQL = "WITH " + _RETURNS + r""",
f AS (SELECT Scheme_Code, Date, nav, max(nav) OVER (PARTITION BY Scheme_Code ORDER BY Date) AS peak FROM d),
t AS (SELECT Scheme_Code, min(nav / peak - 1) AS fall, arg_min(Date, (nav / peak - 1, Date)) AS trough FROM f GROUP BY Scheme_Code),
k AS (SELECT t.*, (SELECT peak FROM f WHERE f.Scheme_Code = t.Scheme_Code AND f.Date = t.trough) AS peak FROM t),
v AS (SELECT Scheme_Code, count(*) AS returns, stddev_samp(ret) AS volatility FROM ret GROUP BY Scheme_Code)
SELECT k.Scheme_Code, coalesce(v.returns, 0) AS returns, v.volatility, k.fall AS max_drawdown,
       CASE WHEN fall < 0 THEN (SELECT max(Date) FROM d WHERE d.Scheme_Code = k.Scheme_Code AND Date < trough AND nav = peak) END AS peak_date,
       CASE WHEN fall < 0 THEN trough END AS trough_date,
       CASE WHEN fall < 0 THEN (SELECT min(Date) FROM d WHERE d.Scheme_Code = k.Scheme_Code AND Date > trough AND nav >= peak) END AS recovery_date
FROM k LEFT JOIN v USING (Scheme_Code)"""

# All pairs of a category, which the query finds without comparing them all.
SCHEME_RETURN_CORRELATION_SQL = "WITH " + _RETURNS.replace("nav_landed", "nav_trackers").replace("Mutual_Fund_Family, ", "") + r""",
c AS (
  SELECT Scheme_Code, first(Scheme_Category ORDER BY n DESC, Scheme_Category) AS category
  FROM (SELECT Scheme_Code, Scheme_Category, count(*) AS n FROM nav_trackers WHERE Scheme_Category IS NOT NULL GROUP BY ALL)
  GROUP BY Scheme_Code
)
SELECT ca.category AS Scheme_Category, a.Scheme_Code AS code_a, b.Scheme_Code AS code_b, count(*) AS n, corr(a.ret, b.ret) AS correlation
FROM ret a JOIN ret b ON a.Date = b.Date AND a.prev_date = b.prev_date AND a.Scheme_Code < b.Scheme_Code
JOIN c ca ON ca.Scheme_Code = a.Scheme_Code JOIN c cb ON cb.Scheme_Code = b.Scheme_Code AND ca.category = cb.category
GROUP BY ALL
HAVING count(*) >= 20 AND min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret) AND corr(a.ret, b.ret) >= 0.99"""

_USUAL_CATEGORY = r""",
uc AS (
  SELECT Scheme_Code, first(Scheme_Category ORDER BY n DESC, Scheme_Category) AS category
  FROM (SELECT Scheme_Code, Scheme_Category, count(*) AS n FROM nav_landed WHERE Scheme_Category IS NOT NULL GROUP BY ALL)
  GROUP BY Scheme_Code
)"""

CATEGORY_RANK_PERSISTENCE_SQL = "WITH " + _USABLE_DAILY + _USUAL_CATEGORY + r""",
e AS (SELECT Scheme_Code, CAST(date_trunc('quarter', Date) AS DATE) AS q, arg_max(nav, Date) AS nav FROM d GROUP BY ALL),
qr AS (SELECT b.Scheme_Code, b.q, b.nav / a.nav - 1 AS ret FROM e a JOIN e b ON a.Scheme_Code = b.Scheme_Code AND b.q = a.q + INTERVAL 3 MONTH),
k AS (
  SELECT uc.category, qr.q, qr.Scheme_Code,
         1 + (4 * (row_number() OVER (PARTITION BY uc.category, qr.q ORDER BY qr.ret DESC, qr.Scheme_Code) - 1))
             // count(*) OVER (PARTITION BY uc.category, qr.q) AS quartile
  FROM qr JOIN uc USING (Scheme_Code)
)
SELECT a.category AS Scheme_Category, a.q AS quarter_start, a.quartile, b.quartile AS next_quartile, count(*) AS schemes
FROM k a LEFT JOIN k b ON a.Scheme_Code = b.Scheme_Code AND b.q = a.q + INTERVAL 3 MONTH
WHERE a.q < (SELECT max(q) FROM qr)
GROUP BY ALL"""

SCHEME_BENCHMARK_FIT_SQL = "WITH " + _RETURNS + _USUAL_CATEGORY + r""",
m AS (SELECT Scheme_Category, Date, avg(ret) AS mean_ret FROM cret GROUP BY ALL),
i AS (SELECT Scheme_Category, Date, 100 * exp(sum(ln(1 + mean_ret)) OVER (PARTITION BY Scheme_Category ORDER BY Date)) AS level FROM m),
p1 AS (
  SELECT ret.*, uc.category, coalesce(i.level, 100) AS level
  FROM ret JOIN uc USING (Scheme_Code) ASOF LEFT JOIN i ON i.Scheme_Category = uc.category AND ret.Date >= i.Date
),
p AS (
  SELECT p1.Scheme_Code, p1.category, p1.ret, p1.level / coalesce(i.level, 100) - 1 AS peer
  FROM p1 ASOF LEFT JOIN i ON i.Scheme_Category = p1.category AND p1.prev_date >= i.Date
)
SELECT Scheme_Code, category AS Scheme_Category, count(*) AS returns,
       CASE WHEN min(peer) < max(peer) THEN round(regr_slope(ret, peer), 9) END AS beta,
       CASE WHEN min(peer) < max(peer) THEN round(regr_intercept(ret, peer), 9) END AS alpha,
       CASE WHEN min(peer) < max(peer) AND min(ret) < max(ret) THEN round(corr(ret, peer) ** 2, 9) END AS r_squared,
       round(stddev_samp(ret - peer), 9) AS tracking_error
FROM p GROUP BY ALL HAVING count(*) >= 20"""
