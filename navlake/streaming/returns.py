"""Daily returns kept current while quotes arrive.

Two tables are kept: the NAV of every scheme and date with the arrival that gave it, and the
returns between a scheme's dates.  A batch of quotes first takes over the NAVs that it
brings later news of.  The returns of the schemes concerned are then compared with the stored ones,
and only those that differ are written: a late quote changes the return of its own date and that of
the scheme's next one, and a quote without a usable NAV takes its date out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navlake.functions.dates import parse_quote_date
from navlake.functions.prices import usable_nav
from navlake.operators.timeseries import daily_nav, returns_of
from navlake.operators.validate import accepted_quotes, classify_records
from navlake.streaming.current_rows import CurrentRows

_KEYS = ("Scheme_Code", "Date")
_VALUES = ("prev_date", "nav", "prev_nav", "ret")
_ARRIVAL = "struct<timestamp:timestamp,partition:int,offset:bigint,pos:int>"


@dataclass
class ReturnsTable:
    """A returns table and what it is derived from, stored under ``path``."""

    path: str
    fold_every: int = 100

    def __post_init__(self) -> None:
        self._navs = CurrentRows(f"{self.path}/navs", _KEYS, self.fold_every)
        self._returns = CurrentRows(f"{self.path}/returns", _KEYS, self.fold_every)

    def create(self, table: DataFrame) -> None:
        """Start from the quotes of a NAV table, which any arriving quote of the same scheme and date replaces."""
        navs = daily_nav(table).withColumn("arrival", F.lit(None).cast(_ARRIVAL)).checkpoint()
        self._navs.write(navs, -1)
        self._returns.write(returns_of(navs).select(*_KEYS, *_VALUES), -1)

    def read(self, spark: SparkSession) -> DataFrame:
        """(Scheme_Code, Date, prev_date, nav, prev_nav, ret) as of the last batch."""
        return self._returns.read(spark).where("nav IS NOT NULL").select(*_KEYS, *_VALUES)

    def refresh(self, records: DataFrame, batch_id: int) -> None:
        """Take in a batch of feed records.  Repeating the latest batch changes nothing."""
        spark = records.sparkSession
        news = latest_quotes(records).checkpoint()
        schemes = news.select("Scheme_Code").distinct().checkpoint()
        of_schemes = lambda rows: rows.join(schemes, "Scheme_Code", "left_semi")
        known = of_schemes(self._navs.read(spark, before=batch_id))
        newest = known.unionByName(news).groupBy(*_KEYS).agg(F.max(F.struct("arrival", "nav")).alias("q"))
        newest = newest.select(*_KEYS, "q.nav", "q.arrival").checkpoint()
        now = returns_of(newest.where("nav IS NOT NULL")).select(*_KEYS, F.struct(*_VALUES).alias("now"))
        stored = of_schemes(self._returns.read(spark, before=batch_id)).select(*_KEYS, F.struct(*_VALUES).alias("stored"))
        compared = now.join(stored, list(_KEYS), "full")
        gone = F.struct(*[F.lit(None).cast(t).alias(c) for c, t in zip(_VALUES, ("date", "double", "double", "double"))])
        compared = compared.select(*_KEYS, F.coalesce("now", gone).alias("now"), F.coalesce("stored", gone).alias("stored"))
        self._returns.write(compared.where(~F.col("now").eqNullSafe(F.col("stored"))).select(*_KEYS, "now.*"), batch_id)
        self._navs.write(newest.join(news.select(*_KEYS), list(_KEYS), "left_semi"), batch_id)


def latest_quotes(records: DataFrame) -> DataFrame:
    """(Scheme_Code, Date, nav, arrival) of the last quote of each scheme and date; nav is null if it is not usable."""
    quotes = accepted_quotes(classify_records(records), id_columns=("timestamp", "partition", "offset"))
    arrival = F.struct("timestamp", "partition", "offset", "pos").cast(_ARRIVAL)
    quotes = quotes.select(
        "Scheme_Code", parse_quote_date("Date").alias("Date"), usable_nav("Net_Asset_Value").alias("nav"), arrival.alias("arrival")
    ).where("Scheme_Code != 0 AND Date IS NOT NULL")
    last = quotes.groupBy(*_KEYS).agg(F.max(F.struct("arrival", "nav")).alias("q"))
    return last.select(*_KEYS, "q.nav", "q.arrival")


def run_refresh(records: DataFrame, returns: ReturnsTable, checkpoint: str, available_now: bool = True, interval: str = "10 seconds"):
    """Keep ``returns`` current with a stream of feed records; returns the running or finished query."""
    writer = records.writeStream.foreachBatch(returns.refresh).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query
