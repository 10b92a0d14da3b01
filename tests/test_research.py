"""Gap research jobs against brute-force pandas versions of the same rules."""

import datetime as dt
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barloom.operators import events, indicators, portfolio, stats
from barloom.plans import research
from compare import assert_frames_match


@pytest.fixture(scope="module")
def frame(spark, sf001):
    return research.signal_frame(spark, sf001)


@pytest.fixture(scope="module")
def pframe(frame):
    return frame.toPandas().sort_values(["symbol", "date"]).reset_index(drop=True)


def test_first_hit_and_chain_on_made_up_bars(spark):
    # Made-up bars: ties at the level, a null level and an event on the last bar.
    bars = spark.createDataFrame(
        [("A", i, float(lo), float(hi)) for i, (lo, hi) in enumerate(
            [(5, 6), (4, 7), (5, 5), (3, 8), (5, 9), (6, 6), (2, 3), (7, 7)])],
        "symbol string, rn long, low double, high double")
    ev = spark.createDataFrame(
        [("A", 0, "down", 4.0), ("A", 1, "up", 8.0), ("A", 2, "down", None),
         ("A", 4, "down", 2.0), ("A", 7, "down", 9.0), ("A", 5, "up", 100.0)],
        "symbol string, rn long, side string, level double")
    got = {(r.rn, r.side): r.hit_rn for r in events.first_hit(ev, bars, block=2).collect()}
    assert got == {(0, "down"): 1, (1, "up"): 3, (2, "down"): None, (4, "down"): 6,
                   (7, "down"): None, (5, "up"): None}
    chain = spark.createDataFrame(
        [("A", 0, 3), ("A", 2, 5), ("A", 3, 4), ("A", 4, None), ("A", 9, 10)],
        "symbol string, rn long, exit_rn long")
    kept = sorted(r.rn for r in events.accept_chain(chain, ["symbol"]).collect())
    assert kept == [0, 4]


@pytest.fixture(scope="module")
def panel_pd(frame):
    return portfolio.align_panel(frame).toPandas()


def test_panel_fills_each_column_its_own_way(spark):
    # Made-up bars: B starts a day after A and misses the third day.
    days = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    columns = ("open", "high", "low", "close", "volume", "atr")
    rows = [("A", day, *[float(i + 1)] * 6, "None") for i, day in enumerate(days)] + [("B", days[1], *[7.0] * 6, "Common Up")]
    table = spark.createDataFrame(rows, "symbol string, date timestamp_ntz, " + ", ".join(f"{c} double" for c in columns)
                                  + ", Gap_Type string")
    panel = {(r.symbol, r.date.day): (r.close, r.atr, r.volume, r.Gap_Type)
             for r in portfolio.align_panel(table).collect()}
    assert panel == {("A", 1): (1.0, 1.0, 1.0, "None"), ("A", 2): (2.0, 2.0, 2.0, "None"), ("A", 3): (3.0, 3.0, 3.0, "None"),
                     ("B", 1): (None, 7.0, 0.0, "None"), ("B", 2): (7.0, 7.0, 7.0, "Common Up"),
                     ("B", 3): (7.0, 7.0, 0.0, "None")}


def test_returns_moments_and_benchmark_match_pandas(frame, panel_pd):
    rets = portfolio.bar_returns(portfolio.align_panel(frame))
    rp = rets.toPandas()
    prices = panel_pd.set_index(["date", "symbol"])["close"].unstack().sort_index()
    r = (prices / prices.shift() - 1).iloc[1:].fillna(0.0)
    train_end = r.index[int(np.floor(0.7 * len(r)))]
    want = r.stack(future_stack=True).rename("ret").reset_index()
    want["is_train"] = want["date"] <= train_end
    assert_frames_match(rp, want, key=["symbol", "date"])

    tr = r.loc[:train_end]
    cov = tr.cov()
    cov.index.name, cov.columns.name = "a", "b"
    got = portfolio.return_moments(rets).toPandas()
    w = cov.stack().rename("cov").reset_index()
    w["mean_a"] = w["a"].map(tr.mean())
    w["periods_per_year"] = 252.0 * r.groupby(r.index.date).size().median()
    assert_frames_match(got, w, key=["a", "b"], rtol=1e-7, atol=1e-12)

    bench = portfolio.weighted_benchmark(rets).toPandas()
    wr = r.mean(axis=1)
    value = 100000.0 * (1 + wr).cumprod()
    want_b = pd.DataFrame({"date": wr.index, "r": wr.values, "value": value.values})
    assert_frames_match(bench, want_b, key=["date"], rtol=1e-9)

    dd = portfolio.drawdown(portfolio.weighted_benchmark(rets)).toPandas()[["date", "drawdown"]]
    want_dd = pd.DataFrame({"date": value.index, "drawdown": (value / value.cummax() - 1).values})
    assert_frames_match(dd, want_dd, key=["date"])
    assert (dd["drawdown"] <= 1e-12).all()

    monthly = portfolio.monthly_returns(portfolio.weighted_benchmark(rets)).toPandas()
    by_month = (1 + wr).groupby(wr.index.to_period("M")).prod() - 1
    want_m = pd.DataFrame({"month_end": [p.end_time.date() for p in by_month.index],
                           "ret": by_month.values})
    assert_frames_match(monthly, want_m, key=["month_end"])


def test_performance_stats_on_made_up_curve(spark):
    # Made-up value curve over four days, split on the third.
    days = [dt.datetime(2024, 1, d) for d in (1, 2, 3, 4)]
    values = [100000.0, 110000.0, 99000.0, 108900.0]
    curve = spark.createDataFrame([("x", d, v) for d, v in zip(days, values)],
                                  "name string, date timestamp_ntz, value double")
    got = portfolio.performance_stats(curve, days[2], 252.0).collect()[0]
    steps = pd.Series(values).pct_change().dropna()
    assert got.final_value == pytest.approx(108900.0)
    assert got.total_return == pytest.approx(0.089)
    assert got.max_drawdown == pytest.approx(99000.0 / 110000.0 - 1)
    assert got.sharpe == pytest.approx(steps.mean() / steps.std() * np.sqrt(252))
    assert got.test_return == pytest.approx(0.1)
    assert got.test_sharpe is None


def test_feature_histogram_matches_numpy(spark):
    # Made-up values: a constant feature, a null and the maximum on a bin edge.
    rows = [(float(i), 3.0, None if i == 4 else float(i % 7)) for i in range(61)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = stats.equal_width_histogram(df, ["a", "b", "c"], 30).toPandas()
    want = []
    for f, vals in (("a", [r[0] for r in rows]), ("b", [r[1] for r in rows]),
                    ("c", [r[2] for r in rows if r[2] is not None])):
        v = np.array(vals)
        lo, hi = v.min(), v.max()
        if lo == hi:
            bins = np.ones(len(v), dtype=int)
        else:
            bins = np.minimum(np.floor((v - lo) / ((hi - lo) / 30)).astype(int) + 1, 30)
        for b, n in zip(*np.unique(bins, return_counts=True)):
            want.append((f, int(b), lo + (b - 1) * (hi - lo) / 30, int(n)))
    want = pd.DataFrame(want, columns=["feature", "bin", "lower", "count"])
    assert_frames_match(got, want, key=["feature", "bin"])


def test_trade_ledger_has_no_overlaps_and_equity_adds_up(spark, sf001):
    sized = research._sized(spark, sf001)
    from barloom.operators import trading
    ledger = trading.trade_ledger(sized).toPandas()
    assert len(ledger) > 0
    for _, g in ledger.groupby(["symbol", "strategy"]):
        g = g.sort_values("entry_rn")
        closed = g["exit_reason"] != "open"
        assert (g["entry_rn"].iloc[1:].to_numpy() > g["close_rn"].iloc[:-1].to_numpy()).all()
        assert closed.iloc[:-1].all()
    eq = trading.equity_curve(trading.trade_ledger(sized), sized).toPandas()
    last = eq.sort_values("date").groupby("strategy").tail(1).set_index("strategy")["value"]
    closed = ledger[ledger["exit_reason"] != "open"].groupby("strategy")["pnl"].sum()
    opened = ledger[ledger["exit_reason"] == "open"]
    for strat, v in last.items():
        extra = opened[opened["strategy"] == strat]["pnl"].sum()
        assert v == pytest.approx(100000.0 + closed.get(strat, 0.0) + extra, rel=1e-9)


def test_strategy_performance_ends_on_the_equity_curves(spark, sf0001):
    got = research.strategy_performance(spark, sf0001).toPandas().set_index("name")
    sized = research._sized(spark, sf0001)
    from barloom.operators import trading
    eq = trading.equity_curve(trading.trade_ledger(sized), sized).toPandas()
    last = eq.sort_values("date").groupby("strategy")["value"].last()
    assert "optimized_benchmark" in got.index
    for strat, v in last.items():
        assert got.loc[strat, "final_value"] == pytest.approx(v, rel=1e-12)
        assert got.loc[strat, "total_return"] == pytest.approx(v / 100000.0 - 1, rel=1e-9, abs=1e-12)
        assert got.loc[strat, "max_drawdown"] <= 1e-12


def test_moments_and_frontier_in_blocks_match_numpy(spark, monkeypatch):
    # Made-up returns of seven symbols; blocks of three make several on each side of the matrix.
    monkeypatch.setattr(portfolio, "BLOCK_SYMBOLS", 3)
    r = np.random.default_rng(4).normal(0.001, 0.01, (50, 7))
    days = [dt.datetime(2024, 1, 1) + dt.timedelta(days=i) for i in range(50)]
    rets = spark.createDataFrame([(f"S{s}", day, float(r[t, s]), t < 40) for t, day in enumerate(days) for s in range(7)],
                                 "symbol string, date timestamp_ntz, ret double, is_train boolean")
    moments = portfolio.return_moments(rets).cache()
    got = moments.toPandas().pivot(index="a", columns="b", values="cov")
    cov, mean = np.cov(r[:40].T), r[:40].mean(axis=0)
    assert got.shape == (7, 7) and np.allclose(got.to_numpy(), cov, rtol=1e-9, atol=1e-15)

    frontier = portfolio.portfolio_frontier(spark, moments, trials=30).toPandas().sort_values("trial")
    w = portfolio.trial_weights(42, np.arange(30), 7)
    assert frontier["trial"].tolist() == list(range(30))
    assert np.allclose(frontier["bar_return"], w @ mean)
    assert np.allclose(frontier["bar_volatility"], np.sqrt(np.einsum("ij,jk,ik->i", w, cov, w)))


def test_a_part_of_the_covariance_holds_its_returns_once():
    # Made-up returns of two blocks of symbols, which come in eight pieces.
    r = np.random.default_rng(5).normal(0.0, 0.01, (160, 10000))

    def pieces():
        for at in range(0, 160, 20):
            yield pa.record_batch({
                "name": [f"S{s:03}" for s in range(at, at + 20)], "block": [s % 2 for s in range(20)],
                "rets": pa.ListArray.from_arrays(np.arange(0, 200001, 10000, dtype="int32"), r[at:at + 20].ravel()),
                "row": [0] * 20, "column": [1] * 20})

    tracemalloc.start()
    found = sum(len(part) for part in portfolio.block_covariances(pieces()))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 2 * 80 * 80 and peak < 1.5 * r.nbytes


def test_equal_trials_tie_on_a_single_symbol(spark):
    # Made-up moments: with one symbol every trial is the same portfolio.
    moments = spark.createDataFrame([("A", "A", 0.1217, 0.2706, 252.0)],
                                    "a string, b string, mean_a double, cov double, periods_per_year double")
    got = portfolio.portfolio_frontier(spark, moments, trials=200)
    assert got.select("sharpe").distinct().count() == 1


def test_signals_are_stored_by_column_with_the_range_of_all_bars(spark, tmp_path):
    days = [dt.datetime(2024, 1, 1) + dt.timedelta(days=i) for i in range(60)]
    # Made-up prices that go up and down.
    prices = [100.0 + 7 * (i % 5) - 3 * (i % 3) for i in range(60)]
    bars = spark.createDataFrame(
        [("A", day, p, p + 2, p - 2, p + 1, 1000.0 + i, days[-1]) for i, (day, p) in enumerate(zip(days, prices))],
        "symbol string, date timestamp_ntz, open double, high double, low double, close double, volume double, "
        "_ingested_at timestamp")
    bars.write.parquet(f"{tmp_path}/bar_fetches.parquet")
    frame = research.signal_frame(spark, str(tmp_path))
    assert frame.inputFiles(), "readers of a few columns would read all of them"
    ranges = {r.date: r.atr for r in indicators.true_range_atr(bars).collect()}
    kept = {r.date: r.atr for r in frame.collect()}
    assert set(kept) == set(days[49:]) and all(ranges[d] == atr for d, atr in kept.items())


def test_a_benchmark_of_known_size_makes_its_returns_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(symbol):
        seen.add(1)
        return True

    # Made-up returns of two symbols at three times.
    rets = spark.createDataFrame([(s, dt.datetime(2024, 1, d), 0.01 * d) for s in "AB" for d in (1, 2, 3)],
                                 "symbol string, date timestamp_ntz, ret double")
    counted = rets.where(F.udf(count, "boolean").asNondeterministic()("symbol"))
    curve = portfolio.weighted_benchmark(counted, symbols=2).orderBy("date").collect()
    assert [round(row.r, 12) for row in curve] == [0.01, 0.02, 0.03]
    assert seen.value == 6
