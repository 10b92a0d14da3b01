"""Intraday jobs against their DuckDB statements.

The landed intraday tables are dirty in every symbol, so the completeness
gate leaves nothing downstream; the jobs are also checked on a copy the test
cleans (nulls dropped, repeated timestamps kept once) so the profile logic
sees real rows.
"""

import os
import tempfile

import duckdb
import pytest

from compare import assert_frames_match, duck

from barloom.plans import intraday as P

NAMES = sorted(n[:-4].lower() for n in dir(P) if n.endswith("_SQL") and not n.startswith("_"))


@pytest.fixture(scope="module")
def clean_dir():
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "intraday_bars.parquet")
    out = tempfile.mkdtemp(prefix="barloom-intraday-")
    duckdb.sql(f"""COPY (SELECT * FROM '{src}' WHERE open IS NOT NULL AND high IS NOT NULL
        AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY close) = 1)
        TO '{out}/intraday_bars.parquet' (FORMAT parquet)""")
    return out


@pytest.mark.parametrize("name", NAMES)
def test_landed_tables(spark, sf001, name):
    sql = getattr(P, name.upper() + "_SQL")
    assert_frames_match(getattr(P, name)(spark, sf001).toPandas(), duck(sf001).execute(sql).df())


@pytest.mark.parametrize("name", NAMES)
def test_cleaned_bars(spark, clean_dir, name):
    sql = getattr(P, name.upper() + "_SQL")
    actual = getattr(P, name)(spark, clean_dir).toPandas()
    assert len(actual) > 0
    assert_frames_match(actual, duck(clean_dir).execute(sql).df())
