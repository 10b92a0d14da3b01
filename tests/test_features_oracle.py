"""Feature, close-dataset and split jobs against their DuckDB statements."""

import pytest

from compare import assert_frames_match, duck

from barloom.plans import features as P

NAMES = ["previous_bar", "daily_lags", "weekly_lags", "calendar_gap_days", "fourier_time",
         "model_features", "close_dataset", "training_dataset", "tier_projection",
         "holdout_split", "validation_tail", "rolling_origin_folds"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_oracle(spark, sf001, name):
    job = getattr(P, name)
    sql = getattr(P, name.upper() + "_SQL")
    assert_frames_match(job(spark, sf001).toPandas(), duck(sf001).execute(sql).df())
