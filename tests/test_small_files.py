"""The table's many small files are cheap to write and to read."""

import glob
import os
import re

import pyarrow.parquet as pq
import pytest
from navlake.plans.streams import nav_table_register


def test_named_table_is_read_in_few_tasks_and_still_pruned(spark, small_dir):
    table = nav_table_register(spark, small_dir)
    assert table.rdd.getNumPartitions() <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    plan = spark._jvm.PythonSQLUtils.explainString(table.where("Year = 2023")._jdf.queryExecution(), "formatted")
    assert "Year" in re.search(r"PartitionFilters: \[([^\]]*)\]", plan).group(1)


def _folders(path) -> set[str]:
    return {os.path.relpath(os.path.dirname(f), path) for f in glob.glob(f"{path}/**/*.parquet", recursive=True)}


def test_named_table_is_listed_in_few_tasks(spark, small_dir):
    conf = nav_table_register(spark, small_dir).sparkSession.conf
    assert conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism") == conf.get("spark.sql.shuffle.partitions")
