"""Silver loads, bar versions, weekly reconciliation and the watch-list report. All bars are made up."""

import datetime as dt

import pytest
from compare import assert_frames_match, duck

from barloom.operators import silver
from barloom.operators.symbols import watchlist_report
from barloom.plans import bars
from barloom.sources import store as st

D = dt.datetime
SCHEMA = ("symbol string, date timestamp_ntz, open double, high double, low double, close double, "
          "volume double, _ingested_at timestamp")


def bar(day, close, batch, symbol="A", low=0.5):
    return symbol, D(2024, 1, day), 1.0, 99.0, low, close, 5.0, D(2024, 2, batch)


def test_versions_open_only_on_change(spark):
    rows = [bar(2, 10.0, 1), bar(2, 10.0, 2), bar(2, 11.0, 3), bar(2, 10.0, 4), bar(3, 7.0, 2), bar(2, 0.0, 5)]
    got = silver.bar_versions(spark.createDataFrame(rows, SCHEMA)).orderBy("date", "version").collect()
    assert [(r.date.day, r.version, r.close, r.valid_from.day, r.valid_to and r.valid_to.day) for r in got] == [
        (2, 1, 10.0, 1, 3), (2, 2, 11.0, 3, 4), (2, 3, 10.0, 4, None), (3, 1, 7.0, 2, None)]


def test_versions_give_the_table_as_it_was_known(spark, sf0001):
    fetches = bars.landed.read_bar_fetches(spark, sf0001)
    versions = silver.bar_versions(fetches)
    middle = fetches.selectExpr("timestamp_micros(approx_percentile(unix_micros(_ingested_at), 0.5)) AS t").first().t
    for known, then in ((versions.where("valid_to IS NULL"), fetches),
                        (versions.where((versions.valid_from <= middle) & (versions.valid_to.isNull() | (versions.valid_to > middle))),
                         fetches.where(fetches._ingested_at <= middle))):
        assert_frames_match(known.select(silver.BAR_COLUMNS).toPandas(),
                            silver.silver_bars(then).select(silver.BAR_COLUMNS).toPandas())


@pytest.mark.parametrize("name", ["bar_version_history", "reconcile_weekly_bars"])
def test_matches_sql(spark, sf001, name):
    sql = getattr(silver, f"{name.upper()}_SQL")
    assert_frames_match(getattr(bars, name)(spark, sf001).toPandas(), duck(sf001).execute(sql).df())


def test_loads_gather_counts_and_rejected_batches(spark, tmp_path):
    root = str(tmp_path)
    first = [bar(2, 10.0, 1), bar(2, 10.0, 1), bar(3, 11.0, 2, low=0.0)]
    table = bars.write_silver(spark.createDataFrame(first, SCHEMA), root)
    assert [(r.date.day, r.close) for r in table.collect()] == [(2, 10.0)]
    # The next load no longer holds batch 2, but brings another bad one.
    bars.write_silver(spark.createDataFrame([bar(4, 12.0, 3), bar(5, -1.0, 4)], SCHEMA), root)
    rejected = st.read_current(spark, f"{root}/quarantine").collect()
    assert {(r._ingested_at.day, r.rule) for r in rejected} == {(2, "positive_low"), (4, "positive_close")}
    loads = [spark.read.parquet(st.snapshot_path(f"{root}/loads", v)).first() for v in (1, 2)]
    assert [tuple(r)[1:] for r in loads] == [(3, 1, 1), (2, 1, 0)]


def test_weeks_are_compared_value_by_value(spark):
    schema = "symbol string, date timestamp_ntz, open double, high double, low double, close double, volume long"
    daily = [("A", D(2024, 1, 7, 22), 1.0, 3.0, 1.0, 2.0, 10), ("A", D(2024, 1, 9, 22), 2.0, 4.0, 0.5, 3.0, 20),
             ("A", D(2024, 1, 14, 22), 5.0, 5.0, 5.0, 5.0, 1)]  # times of an exchange east of UTC
    weekly = [("A", D(2024, 1, 7, 22), 1.0, 4.0, 0.5, 2.5, 31), ("B", D(2024, 1, 8), 1.0, 1.0, 1.0, 1.0, 1)]
    got = silver.reconcile_weeks(spark.createDataFrame(daily, schema), spark.createDataFrame(weekly, schema))
    assert {(r.symbol, r.week_start.day): (r.days, r.status, r.mismatches) for r in got.collect()} == {
        ("A", 8): (2, "differs", ["close", "volume"]), ("A", 15): (1, "daily_only", []), ("B", 8): (0, "weekly_only", [])}


def test_watchlist_report_keeps_unknown_symbols(spark):
    wanted = spark.createDataFrame([("x", " abc.de\t"), ("x", "ABC.DE"), ("x", "new"), ("y", "abc.de"), ("y", " ")],
                                   "list_name string, raw_symbol string")
    signals = spark.createDataFrame(
        [("ABC.DE", D(2024, 1, 2), 5.0, "Common Up"), ("ABC.DE", D(2024, 1, 3), 6.0, "None")],
        "symbol string, date timestamp_ntz, close double, Gap_Type string")
    screen = spark.createDataFrame([("ABC.DE", "excluded")], "symbol string, status string")
    known = (D(2024, 1, 3), 6.0, D(2024, 1, 2), "Common Up", "excluded")
    assert {tuple(r) for r in watchlist_report(wanted, signals, screen).collect()} == {
        ("x", "ABC.DE", *known), ("y", "ABC.DE", *known), ("x", "NEW.IS", None, None, None, None, None)}
