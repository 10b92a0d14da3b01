"""Silver bars, marts and symbol jobs against their DuckDB statements."""

import pytest

from compare import assert_frames_match, duck

from barloom.operators import marts, silver, symbols
from barloom.plans import bars

CASES = [
    (bars.silver_daily_bars, silver.SILVER_DAILY_BARS_SQL),
    (bars.silver_weekly_bars, silver.SILVER_WEEKLY_BARS_SQL),
    (bars.bar_validation_report, silver.BAR_VALIDATION_REPORT_SQL),
    (bars.fetch_batch_profile, silver.FETCH_BATCH_PROFILE_SQL),
    (bars.daily_mart, marts.DAILY_MART_SQL),
    (bars.weekly_bar_view, marts.WEEKLY_BAR_VIEW_SQL),
    (bars.weekly_mart, marts.WEEKLY_MART_SQL),
    (bars.table_profile, marts.TABLE_PROFILE_SQL),
    (bars.normalize_symbols, symbols.NORMALIZE_SYMBOLS_SQL),
    (bars.missing_symbols, symbols.MISSING_SYMBOLS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, sf001, job, sql):
    assert_frames_match(job(spark, sf001).toPandas(), duck(sf001).execute(sql).df())


@pytest.mark.parametrize("job,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_odd_tables(spark, odd_dir, job, sql):
    assert_frames_match(job(spark, odd_dir).toPandas(), duck(odd_dir).execute(sql).df())
