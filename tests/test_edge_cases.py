"""Hand-worked cases on small frames built here."""

import datetime as dt
import re

from pyspark.sql import Row

from barloom.operators import features as feat
from barloom.operators import silver
from barloom.operators.fills import (fill_bars, fill_for_store, fill_weekday_grid,
                                     synthetic_run_counter)
from barloom.functions.calendar import entity_key, weekly_available_date

T = dt.datetime


def test_latest_batch_wins_after_upper_casing(spark):
    rows = [Row(symbol="abc", date=T(2024, 1, 2), open=1.0, high=2.0, low=0.5, close=10.0,
                volume=5.0, _source="x", _interval="1d", _ingested_at=T(2024, 1, 3)),
            Row(symbol="ABC", date=T(2024, 1, 2), open=1.0, high=2.0, low=0.5, close=11.0,
                volume=5.0, _source="x", _interval="1d", _ingested_at=T(2024, 1, 4))]
    out = silver.silver_bars(spark.createDataFrame(rows)).collect()
    assert [(r.symbol, r.close) for r in out] == [("ABC", 11.0)]


def test_batch_with_bad_rows_is_rejected(spark):
    base = dict(symbol="A", open=1.0, high=2.0, close=1.5, volume=5.0, _source="x",
                _interval="1d")
    rows = [Row(date=T(2024, 1, 2), low=0.0, _ingested_at=T(2024, 1, 9), **base),
            Row(date=T(2024, 1, 3), low=3.0, _ingested_at=T(2024, 1, 9), **base),
            Row(date=T(2024, 1, 4), low=0.5, _ingested_at=T(2024, 1, 10),
                **{**base, "volume": 0.0, "close": 9.0})]
    df = spark.createDataFrame(rows)
    out = silver.silver_bars(df).collect()
    assert [(r.date, r.close, r.volume) for r in out] == [(T(2024, 1, 4), 9.0, 0)]
    rules = {(r.rule, r.failures) for r in silver.rejected_batches(df).collect()}
    assert rules == {("positive_low", 1), ("high_ge_low", 1)}


def test_calendar_gap_days(spark):
    days = [T(2024, 1, 4), T(2024, 1, 5), T(2024, 1, 8), T(2024, 1, 11)]
    df = spark.createDataFrame([Row(symbol="A", date=d, close=1.0) for d in days])
    out = feat.calendar_gap_days(df).orderBy("date").collect()
    assert [r.calendar_gap_days for r in out] == [0, 0, 2, 2]


def test_weekly_available_date_is_monday_after_friday(spark):
    df = spark.createDataFrame([Row(d=T(2024, 1, 1)), Row(d=T(2024, 1, 5)), Row(d=T(2024, 1, 7))])
    out = df.select(weekly_available_date("d").alias("a")).collect()
    assert [r.a for r in out] == [T(2024, 1, 8), T(2024, 1, 8), T(2024, 1, 15)]


def test_entity_key(spark):
    df = spark.createDataFrame([Row(symbol="ABC", date=T(2024, 1, 2))])
    assert df.select(entity_key("symbol", "date").alias("k")).first().k == \
        "ABC|2024-01-02T00:00:00.000000Z"


def test_weekday_fill_forward_then_back(spark):
    df = spark.createDataFrame([Row(s="A", ds=T(2024, 1, 5), y=10.0),
                                Row(s="A", ds=T(2024, 1, 6), y=99.0),
                                Row(s="A", ds=T(2024, 1, 9), y=12.0)])
    out = fill_weekday_grid(df, "s", "ds", ["y"]).orderBy("ds").collect()
    assert [(r.ds, r.y) for r in out] == [(T(2024, 1, 5), 10.0), (T(2024, 1, 8), 10.0),
                                          (T(2024, 1, 9), 12.0)]


def test_bars_are_dealt_out_by_symbol_and_nothing_else(spark):
    fetches = spark.createDataFrame([], "symbol string, date timestamp_ntz, open double, high double, low double, "
                                        "close double, volume double, _ingested_at timestamp")
    closes = feat.close_dataset(silver.silver_bars(fetches), T(2024, 1, 2))
    plan = closes._jdf.queryExecution().executedPlan().toString()
    # Batch times are the small list of rejected batches.
    assert set(re.findall(r"hashpartitioning\(([^)]*?), \d+\)", re.sub(r"#\d+", "", plan))) == {"symbol", "_ingested_at"}
    assert "SortMergeJoin" not in plan


def test_synthetic_run_counter(spark):
    df = spark.createDataFrame([Row(s="A", ds=T(2024, 1, 5), y=1.0, g=0),
                                Row(s="A", ds=T(2024, 1, 10), y=2.0, g=4)])
    filled = fill_weekday_grid(df, "s", "ds", ["y"], real_flag="real")
    out = synthetic_run_counter(filled, "s", "ds", "real", "g", "gap").orderBy("ds").collect()
    assert [r.gap for r in out] == [0, 1, 2, 2]


def test_bars_stamped_on_sunday_are_filled_as_mondays(spark):
    # Friday 5, Monday 8 and Wednesday 10 January at the exchange's midnight in UTC.
    stamps = {"A.DE": [T(2024, 1, 4, 23), T(2024, 1, 7, 23), T(2024, 1, 9, 23)],
              "A.IS": [T(2024, 1, 4, 21), T(2024, 1, 7, 21), T(2024, 1, 9, 21)],
              "A": [T(2024, 1, 5, 5), T(2024, 1, 8, 5), T(2024, 1, 10, 5)]}
    bars = spark.createDataFrame(
        [(s, d, *[float(i)] * 4, i, 0, d) for s, days in stamps.items() for i, d in enumerate(days, 1)],
        "symbol string, date timestamp_ntz, open double, high double, low double, close double, "
        "volume long, calendar_gap_days int, created_timestamp timestamp_ntz")
    filled = fill_bars(bars).orderBy("date").collect()
    stored = fill_for_store(bars, T(2024, 1, 11)).orderBy("date").collect()
    for symbol, (friday, monday, wednesday) in stamps.items():
        assert [(r.date, r.close, r.synthetic) for r in filled if r.symbol == symbol] == [
            (T(2024, 1, 5), 1.0, False), (T(2024, 1, 8), 2.0, False), (T(2024, 1, 9), 2.0, True),
            (T(2024, 1, 10), 3.0, False)]
        assert [(r.date, r.close, r.synthetic) for r in stored if r.symbol == symbol] == [
            (friday, 1.0, False), (monday, 2.0, False), (T(2024, 1, 9), 2.0, True),
            (wednesday, 3.0, False)]


def test_weekly_asof_is_inclusive(spark):
    daily = spark.createDataFrame([Row(symbol="A", date=T(2024, 1, 5), x=1.0),
                                   Row(symbol="A", date=T(2024, 1, 8), x=2.0)])
    weekly = spark.createDataFrame([Row(symbol="A", available_date=T(2024, 1, 8), w=7.0)])
    out = feat.weekly_asof_join(daily, weekly).orderBy("date").collect()
    assert [r.w for r in out] == [None, 7.0]
