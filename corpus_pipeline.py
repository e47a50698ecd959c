"""From raw documents to a training mix, stage by stage.

Each stage works on all that the one before it kept.  Its result is written as
Parquet to the shared checkpoint folder and read again, so a lost executor or a
failed stage costs no more than that stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from navlake.llm.decontamination import without_leaks
from navlake.llm.mixing import mixed_documents
from navlake.llm.near_duplicates import one_of_each_group
from navlake.llm.quality_rules import kept_documents
from navlake.llm.substring_dedup import without_repeats
from navlake.tables import table_path
from navlake.workspace import fresh_dir


def _whole_texts(spark: SparkSession) -> None:
    """Let the session send Python workers a thousand texts at a time: they are large rows, and the usual ten thousand need large executors."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1_000)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the base rules or the learned rules reject."""
    _whole_texts(spark)
    return kept_documents(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    _whole_texts(spark)
    return one_of_each_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of fifty words that an earlier document holds."""
    _whole_texts(spark)
    return without_repeats(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    _whole_texts(spark)
    return without_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and sample the documents so that sources reach their target weights."""
    _whole_texts(spark)
    return mixed_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark leaks", benchmark_leaks),
    ("source mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = fresh_dir(spark, f"pipeline-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
