"""Model-backed queries: category filling and NAV anomaly scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from navlake import tables
from navlake.operators.models import fill_categories, nav_anomaly_scores
from navlake.operators.validate import accepted_quotes, classify_records


def category_fill_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted category for held-out and unlabelled scheme codes."""
    return fill_categories(tables.landed(spark, data_dir))


def nav_anomaly_model(spark: SparkSession, data_dir: str, threshold: float = 6.0) -> DataFrame:
    """Each accepted feed quote scored against its scheme's stored NAV behaviour."""
    quotes = accepted_quotes(classify_records(tables.feed(spark, data_dir)))
    return nav_anomaly_scores(tables.landed(spark, data_dir), quotes, threshold)
