"""Feed messages rebuilt from the NAV table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navlake.schemas import INPUT_TOPIC, QUOTE_COLUMNS, QUOTE_DATE_FORMAT, QUOTE_KEYS

_GROUP = ("Mutual_Fund_Family", "Date")
_ORDER = tuple(c for c in QUOTE_COLUMNS if c not in _GROUP)


def feed_messages(
    table: DataFrame, time: str, source: str, quotes_per_message: int = 12, topic: str = INPUT_TOPIC
) -> DataFrame:
    """(key, value, topic): every row of ``table`` as a quote, packed into messages of one family and date.

    The key is the family; an empty family counts as none.  A group's quotes fill its messages in the order of their columns,
    and only the last may hold fewer than ``quotes_per_message``.  Repeated rows stay repeated.

    A family's undated quotes form one group that grows with the table.  So places are first dealt to the
    schemes of a group, from their counts, and then within each scheme.
    """
    family = F.when(F.col("Mutual_Fund_Family") != "", F.col("Mutual_Fund_Family"))
    quotes = table.select(*_ORDER, "Date", family.alias("Mutual_Fund_Family"))
    counts = quotes.groupBy(*_GROUP, "Scheme_Code").agg(F.count("*").alias("n"))
    before = Window.partitionBy(*_GROUP).orderBy("Scheme_Code").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*[F.col(c).alias(f"_{c}") for c in (*_GROUP, "Scheme_Code")], F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))

    within = Window.partitionBy(*_GROUP, "Scheme_Code").orderBy(*_ORDER[1:])
    placed = quotes.withColumn("place", F.row_number().over(within) - 1)
    same = [placed[c].eqNullSafe(starts[f"_{c}"]) for c in (*_GROUP, "Scheme_Code")]
    placed = placed.join(starts, same).withColumn("place", F.col("start") + F.col("place"))

    wire = {"Date": F.date_format("Date", QUOTE_DATE_FORMAT)}
    quote = F.struct(*[wire.get(column, F.col(column)).alias(key) for key, column in zip(QUOTE_KEYS, QUOTE_COLUMNS)])
    message = F.floor(F.col("place") / quotes_per_message)
    packed = placed.groupBy(*_GROUP, message.alias("message")).agg(F.sort_array(F.collect_list(F.struct("place", quote.alias("quote")))).alias("quotes"))
    body = F.struct(
        F.struct(F.lit(time).alias("time"), F.lit(source).alias("source")).alias("metadata"),
        F.struct(F.col("quotes.quote").alias("payload")).alias("body"),
    )
    value = F.to_json(body, {"ignoreNullFields": "false"})
    return packed.select(F.col("Mutual_Fund_Family").alias("key"), value.alias("value"), F.lit(topic).alias("topic"))
