"""Forecast scoring jobs against their DuckDB statements."""

import pytest

from compare import assert_frames_match, duck

from barloom.plans import evaluation as P

NAMES = sorted(n[:-4].lower() for n in dir(P) if n.endswith("_SQL") and not n.startswith("_"))


@pytest.mark.parametrize("name", NAMES)
def test_matches_oracle(spark, sf001, name):
    sql = getattr(P, name.upper() + "_SQL")
    assert_frames_match(getattr(P, name)(spark, sf001).toPandas(), duck(sf001).execute(sql).df())


@pytest.mark.parametrize("name", ["regression_metrics", "direction_report", "prediction_coverage"])
def test_odd_tables(spark, odd_dir, name):
    sql = getattr(P, name.upper() + "_SQL")
    assert_frames_match(getattr(P, name)(spark, odd_dir).toPandas(), duck(odd_dir).execute(sql).df())
