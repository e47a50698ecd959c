"""Physical plan properties that matter at scale."""

import re
import tempfile


from navlake import tables
from navlake.operators.validate import accepted_quotes, classify_records, rejected_records
from navlake.plans import analytics


def _plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_message_parsed_once_whatever_the_consumer(spark, small_dir):
    c = classify_records(tables.feed(spark, small_dir))
    for df in (accepted_quotes(c), rejected_records(c), c.groupBy("reason").count(), c.where("n_quotes > 1")):
        assert _plan(df).count("parseJson") == 1


def test_validation_runs_no_python(spark, small_dir):
    plan = _plan(accepted_quotes(classify_records(tables.feed(spark, small_dir))))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_only_quotes_are_sorted_to_fill_a_calendar(spark, small_dir):
    above, fill, below = _plan(analytics.nav_asof_calendar(spark, small_dir)).partition("Generate")
    assert fill and "Sort" in below and "Sort" not in above and "Window" not in above
