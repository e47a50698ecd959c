"""Correlated schemes against all pairs of a category."""

import pytest
from navlake.operators.timeseries import daily_returns
from navlake.plans.analytics import SCHEME_RETURN_CORRELATION_SQL, scheme_return_correlation
from tests.compare import duck


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_finds_nearly_all_pairs_and_no_others(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    want = {tuple(r[:4]): r[4] for r in duck(data_dir).sql(SCHEME_RETURN_CORRELATION_SQL).fetchall()}
    got = {tuple(r[:4]): r[4] for r in scheme_return_correlation(spark, data_dir).collect()}
    assert set(got) <= set(want) and len(got) >= 0.95 * len(want)
    assert all(abs(got[pair] - want[pair]) < 1e-9 for pair in got)
