"""Gap research jobs: gap fills, strategy signals, panel returns, portfolio and trades.

All jobs start from the gap signal table of the daily silver bars, with each
bar's gap size, Common-gap target and ATR attached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.operators import gaps, indicators, portfolio, stats, strategies, trading
from barloom.plans import bars as bar_jobs
from barloom.session import materialize
from barloom.sources.store import fresh_store_root


def signal_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Gap signal rows with ``gap_pct``, ``target`` and ``atr``.

    Stored: every research job branches from it several times, and reads few of its columns.
    """
    ranged = indicators.true_range_atr(bar_jobs._bars(spark, folder))
    feats = indicators.indicator_features(ranged, bar_jobs.default_as_of(spark, folder), carried=("atr",))
    signals = gaps.with_gap_targets(gaps.gap_signals(feats))
    return _stored(signals.select(*[c for c in signals.columns if c != "atr"], "atr"), "signals")


def gap_fill_events(spark: SparkSession, folder: str) -> DataFrame:
    """For each Common gap, whether and when a later bar revisits the prior bar's price."""
    return strategies.gap_fill_events(signal_frame(spark, folder))


def gap_fill_report(spark: SparkSession, folder: str) -> DataFrame:
    return strategies.gap_fill_report(gap_fill_events(spark, folder))


def target_exits(spark: SparkSession, folder: str) -> DataFrame:
    """Taken Common-gap target trades, one live per symbol and side."""
    return strategies.target_exits(signal_frame(spark, folder))


def trade_signals(spark: SparkSession, folder: str) -> DataFrame:
    out = strategies.trade_signals(signal_frame(spark, folder))
    flag_cols = [c for c in out.columns if c.endswith("_entry") or c.endswith("_exit")]
    return out.select("symbol", "date", "Gap_Type", "gap_pct", *flag_cols)


def signal_report(spark: SparkSession, folder: str) -> DataFrame:
    return strategies.signal_report(strategies.trade_signals(signal_frame(spark, folder)))


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet, for wide or long tables that a checkpoint would store many times larger."""
    root = fresh_store_root(df.sparkSession, name)
    df.write.parquet(root)
    return df.sparkSession.read.parquet(root)


def _panel(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.align_panel(signal_frame(spark, folder))


def align_panel(spark: SparkSession, folder: str) -> DataFrame:
    """All symbols on the union of bar times, filled per column."""
    return _panel(spark, folder).select("symbol", "date", "close", "volume", "Gap_Type")


def _returns(frame: DataFrame) -> DataFrame:
    return portfolio.bar_returns(portfolio.align_panel(frame), times=portfolio.calendar(frame))


def bar_returns(spark: SparkSession, folder: str) -> DataFrame:
    return _returns(signal_frame(spark, folder))


def _return_times(frame: DataFrame) -> DataFrame:
    """The times that have returns, from the signals, which are far fewer than the returns."""
    return portfolio.return_times(portfolio.calendar(frame))


def _moments(frame: DataFrame) -> DataFrame:
    return portfolio.return_moments(_returns(frame), times=_return_times(frame))


def return_moments(spark: SparkSession, folder: str) -> DataFrame:
    return _moments(signal_frame(spark, folder))


def _equal_benchmark(frame: DataFrame) -> DataFrame:
    return portfolio.weighted_benchmark(_returns(frame), symbols=frame.select("symbol").distinct().count())


def _benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return _equal_benchmark(signal_frame(spark, folder))


def _benchmark_stats(frame: DataFrame, curves: DataFrame) -> DataFrame:
    """Statistics of named curves, overall and from the training cutoff on."""
    times = materialize(_return_times(frame))
    split = times.where(~F.col("is_train")).agg(F.min("date")).first()[0]
    return portfolio.performance_stats(curves, split, portfolio.periods_per_year(times).first()[0])


def weighted_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-weight capital curve rebalanced every bar."""
    return _benchmark(spark, folder).select("date", "value")


def drawdown(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.drawdown(_benchmark(spark, folder)).select("date", "drawdown")


def performance_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of the benchmark curve, overall and from the training cutoff on."""
    frame = signal_frame(spark, folder)
    return _benchmark_stats(frame, _equal_benchmark(frame).select(
        F.lit("weighted_benchmark").alias("name"), "date", "value"))


def monthly_returns(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.monthly_returns(_benchmark(spark, folder))


def _frontier(spark: SparkSession, frame: DataFrame, trials: int = 20000, seed: int = 42):
    moments = _stored(_moments(frame), "moments")
    return moments, materialize(portfolio.portfolio_frontier(spark, moments, trials, seed))


def portfolio_frontier(spark: SparkSession, folder: str, trials: int = 20000, seed: int = 42,
                       top: int = 10) -> DataFrame:
    """The ``top`` highest-Sharpe random weight vectors of the training returns."""
    _, frontier = _frontier(spark, signal_frame(spark, folder), trials, seed)
    return frontier.orderBy(F.col("sharpe").desc_nulls_last(), "trial").limit(top)


def _sized_and_weights(spark: SparkSession, frame: DataFrame):
    weights = materialize(portfolio.best_weights(spark, *_frontier(spark, frame)))
    return _stored(trading.position_sizes(strategies.trade_signals(frame), weights), "sized"), weights


def _sized(spark: SparkSession, folder: str) -> DataFrame:
    return _sized_and_weights(spark, signal_frame(spark, folder))[0]


def atr_position_size(spark: SparkSession, folder: str) -> DataFrame:
    """Stop, take-profit, leverage and shares on each entry bar."""
    sized = _sized(spark, folder)
    return sized.where(F.col("long_entry") | F.col("short_entry")).select(
        "symbol", "date", "long_entry", "short_entry", "weight", "stop_distance", "stop_pct",
        "tp_pct", "leverage", "shares")


def trade_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return trading.trade_ledger(_sized(spark, folder))


def ledger_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Trades, wins, total profit and mean return per symbol and strategy."""
    return trading.ledger_summary(trade_ledger(spark, folder))


def equity_curve(spark: SparkSession, folder: str) -> DataFrame:
    sized = _sized(spark, folder)
    return trading.equity_curve(trading.trade_ledger(sized), sized)


def feature_histogram(spark: SparkSession, folder: str, bins: int = 30) -> DataFrame:
    """Equal-width histograms of the seven indicators."""
    feats = bar_jobs.indicator_features(spark, folder)
    return stats.equal_width_histogram(feats, indicators.INDICATORS, bins)


def strategy_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Performance of every strategy's equity curve and of the optimised-weight benchmark.

    Each curve gets its final value, total return, worst drawdown and
    annualised Sharpe, overall and from the training cutoff on; the benchmark
    compounds the panel returns with the best frontier weights.
    """
    frame = signal_frame(spark, folder)
    sized, weights = _sized_and_weights(spark, frame)
    curves = trading.equity_curve(trading.trade_ledger(sized), sized).select(
        F.col("strategy").alias("name"), "date", "value")
    bench = portfolio.weighted_benchmark(_returns(frame), weights).select(
        F.lit("optimized_benchmark").alias("name"), "date", "value")
    return _benchmark_stats(frame, curves.unionByName(bench))
