"""Panel alignment, returns, covariance, benchmark curves and their statistics.

The research universe is kept long (one row per symbol and time); nothing is
pivoted to a column per symbol.  Time-ordered scans over the whole calendar
(running product, running maximum) are done in two levels: a window per
calendar year, then a prefix over the per-year totals, so no single task
holds the whole curve.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

FFILL = ["open", "high", "low", "close", "RSI", "SMA_Short", "SMA_Long", "ADX"]


def calendar(frame: DataFrame, time: str = "date") -> DataFrame:
    """Distinct bar times over all symbols."""
    return frame.select(time).distinct()


def calendar_index(cal: DataFrame, time: str = "date") -> DataFrame:
    """0-based position of each calendar time (the calendar is one row per time)."""
    return cal.withColumn("t_idx", F.row_number().over(Window.orderBy(time)) - 1)


def align_panel(frame: DataFrame, key: str = "symbol", time: str = "date") -> DataFrame:
    """Every symbol on every calendar time, filled per column.

    Prices and indicators fill forward from the symbol's latest earlier bar
    (null before its first), ``atr`` forward then backward, ``volume`` and
    ``gap_pct`` become 0 and ``Gap_Type`` the string None where the symbol has
    no bar.  The result has symbols x calendar rows by definition.  Columns are
    filled on the bars themselves; then each bar is repeated for the times up to
    the symbol's next one, so only bars are shuffled.
    """
    # As many parts as a shuffle may have: the rows become more after it, and later steps keep its parts.
    parts = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cal = calendar_index(calendar(frame, time), time)
    last = cal.count() - 1
    cols = [c for c in FFILL + ["atr", "volume", "gap_pct", "Gap_Type", "target"]
            if c in frame.columns]
    order = Window.partitionBy(key).orderBy(time)
    fwd = order.rowsBetween(Window.unboundedPreceding, 0)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    # The latest value so far; before the first one, the next that comes.
    filled = {c: F.last(c, ignorenulls=True).over(fwd) for c in FFILL if c in cols}
    if "atr" in cols:
        filled["atr"] = F.coalesce(F.last("atr", ignorenulls=True).over(fwd),
                                   F.first("atr", ignorenulls=True).over(after))
    bars = frame.select(key, time, *cols).join(F.broadcast(cal), time).repartition(parts, key).select(
        key, "t_idx", *[filled.get(c, F.col(c)).alias(c) for c in cols],
        F.when(F.lag("t_idx").over(order).isNull(), 0).otherwise(F.col("t_idx")).alias("__from"),
        F.greatest("t_idx", F.coalesce(F.lead("t_idx").over(order) - 1, F.lit(last))).alias("__to"))
    rows = bars.withColumn("__at", F.explode(F.sequence("__from", "__to")))
    here, begun = F.col("__at") == F.col("t_idx"), F.col("__at") >= F.col("t_idx")
    absent = {"volume": F.lit(0.0), "gap_pct": F.lit(0.0), "Gap_Type": F.lit("None")}
    return rows.select(
        key, "__at", here.alias("has_bar"),
        *[F.when(begun, F.col(c)).alias(c) for c in FFILL if c in cols],
        *[F.coalesce(F.when(here, F.col(c)), value).alias(c) for c, value in absent.items() if c in cols],
        *([F.when(here, F.col("target")).alias("target")] if "target" in cols else []),
        *([F.col("atr")] if "atr" in cols else [])) \
        .join(F.broadcast(cal.withColumnRenamed("t_idx", "__at")), "__at").select(
            key, time, "has_bar", *[c for c in FFILL if c in cols],
            *[c for c in (*absent, "target", "atr") if c in cols])


def bar_returns(panel: DataFrame, train_fraction: float = 0.7, key: str = "symbol",
                time: str = "date", times: DataFrame | None = None) -> DataFrame:
    """Close-to-close return per symbol on the aligned panel, with the training cutoff.

    The first calendar time is dropped and missing returns become 0.  With n
    remaining times, the time at 0-based index i is training when
    ``i <= floor(train_fraction * n)``.  ``times`` are the panel's calendar, where
    the caller has them already.
    """
    w = Window.partitionBy(key).orderBy(time)
    rets = panel.select(key, time, F.coalesce(
        F.try_divide(F.col("close"), F.lag("close").over(w)) - 1, F.lit(0.0)).alias("ret"))
    cal = return_times(calendar(panel, time) if times is None else times, train_fraction, time)
    return rets.join(F.broadcast(cal), time).select(key, time, "ret", "is_train")


def return_times(times: DataFrame, train_fraction: float = 0.7, time: str = "date") -> DataFrame:
    """The times of a calendar that have returns, all but the first, and whether they are for training."""
    cal = calendar_index(times, time)
    cutoff = int(np.floor(train_fraction * (cal.count() - 1)))
    return cal.where(F.col("t_idx") >= 1).select(time, ((F.col("t_idx") - 1) <= F.lit(cutoff)).alias("is_train"))


def periods_per_year(rets: DataFrame, time: str = "date") -> DataFrame:
    """252 times the median number of calendar times per calendar day (one row)."""
    per_day = (rets.select(time).distinct()
                   .groupBy(F.to_date(time).alias("d")).agg(F.count(F.lit(1)).alias("bars")))
    return per_day.agg((F.lit(252.0) * F.median("bars")).alias("periods_per_year"))


#: Returns on each side of a block of the covariance matrix (64 MB), and symbols at most.
BLOCK_VALUES, BLOCK_SYMBOLS = 1 << 23, 1024

MOMENTS_SCHEMA = "a string, b string, mean_a double, cov double"


def block_covariances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Means and covariances between the symbols of two blocks, ``row`` and ``column``, or within one.

    Only the centred returns are kept, as they came in; each pair of pieces gives its part of the
    covariance matrix, which is passed on at once.
    """
    pieces, n = {}, 0
    for batch in batches:
        row, column, n = batch["row"][0].as_py(), batch["column"][0].as_py(), len(batch["rets"][0])
        for block in {row, column}:
            mine = pc.indices_nonzero(pc.equal(batch["block"], block)).to_numpy()
            if len(mine):
                x = batch["rets"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), n)[mine]
                mean = x.mean(axis=1)
                x -= mean[:, None]
                pieces.setdefault(block, []).append((batch["name"].take(pa.array(mine)), mean, x))
        del batch

    def pairs(a, mean, b, cov) -> pa.RecordBatch:
        at = np.repeat(np.arange(len(a)), len(b))
        return pa.record_batch({
            "a": a.take(pa.array(at)), "b": b.take(pa.array(np.tile(np.arange(len(b)), len(a)))),
            "mean_a": mean[at], "cov": pa.array(cov.ravel(), mask=np.full(cov.size, n < 2))})

    for i, (a, mean_a, x) in enumerate(pieces.get(row, [])):
        for b, mean_b, y in pieces[row][i:] if row == column else pieces.get(column, []):
            cov = x @ y.T / max(n - 1, 1)
            yield pairs(a, mean_a, b, cov)
            if x is not y:
                yield pairs(b, mean_b, a, cov.T)


def return_moments(rets: DataFrame, key: str = "symbol", time: str = "date",
                   times: DataFrame | None = None) -> DataFrame:
    """Training mean per symbol and sample covariance of every ordered symbol pair.

    On the aligned panel all symbols share all training times, so each symbol is
    one vector of returns.  Symbols are cut into blocks of bounded size; each pair
    of blocks is one matrix product, which gives that part of the covariance
    matrix whole.  ``times`` are those of the returns, where the caller has them already.
    """
    from barloom.session import materialize

    series = materialize(rets.where("is_train").groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(time, "ret"))).alias("rows")).select(
            F.col(key).alias("name"), F.transform("rows", lambda r: r["ret"]).alias("rets")))
    size = series.agg(F.count(F.lit(1)).alias("symbols"), F.max(F.size("rets")).alias("times")).first()
    side = max(1, min(BLOCK_SYMBOLS, BLOCK_VALUES // (size["times"] or 1)))
    blocks = -(-size["symbols"] // side) or 1
    mine = F.pmod(F.xxhash64("name"), F.lit(blocks)).cast("int")
    dealt = series.withColumn("block", mine).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
            "*", F.least("block", "other").alias("row"), F.greatest("block", "other").alias("column"))

    ppy = periods_per_year(rets if times is None else times, time).first()[0]
    return dealt.groupBy("row", "column").applyInArrow(block_covariances, MOMENTS_SCHEMA).withColumn(
        "periods_per_year", F.lit(ppy).cast("double"))


def weighted_benchmark(rets: DataFrame, weights: DataFrame | None = None, capital: float = 100000.0,
                       key: str = "symbol", time: str = "date", symbols: int | None = None) -> DataFrame:
    """Capital compounded by the weighted return of each time, rebalanced every bar.

    ``weights`` is ``(key, weight)``; by default every symbol weighs equally. ``symbols`` is
    their number, where the caller knows it; counting them makes all returns once more.
    Returns ``(time, r, value)``.
    """
    from barloom.session import materialize

    if weights is None:
        symbols = rets.select(key).distinct().count() if symbols is None else symbols
        weighted = rets.withColumn("weight", F.lit(1.0 / max(symbols, 1)))
    else:
        weighted = rets.join(F.broadcast(weights), key)
    # One row per time, read twice below.
    per_time = materialize(weighted.groupBy(time).agg(F.sum(F.col("weight") * F.col("ret")).alias("r")))
    growth = running(per_time, time, (1 + F.col("r")), "product", "g")
    return growth.select(time, "r", (F.lit(capital) * F.col("g")).alias("value"))


def running(df: DataFrame, time: str, value, how: str, out: str) -> DataFrame:
    """Running product or maximum of ``value`` over ``time``, computed year by year."""
    agg = {"product": F.product, "max": F.max}[how]
    combine = {"product": lambda a, b: a * b, "max": lambda a, b: F.greatest(a, b)}[how]
    neutral = {"product": F.lit(1.0), "max": F.lit(None).cast("double")}[how]
    base = df.withColumn("__v", value).withColumn("__y", F.year(time))
    local = base.withColumn("__loc", agg("__v").over(
        Window.partitionBy("__y").orderBy(time).rowsBetween(Window.unboundedPreceding, 0)))
    years = base.groupBy("__y").agg(agg("__v").alias("__tot"))
    years = years.withColumn("__prior", agg("__tot").over(
        Window.orderBy("__y").rowsBetween(Window.unboundedPreceding, -1)))
    joined = local.join(F.broadcast(years.select("__y", "__prior")), "__y")
    res = F.coalesce(combine(F.col("__prior"), F.col("__loc")), F.col("__loc")) \
        if how == "product" else combine(F.coalesce("__prior", neutral), F.col("__loc"))
    return joined.withColumn(out, res).drop("__v", "__y", "__loc", "__prior")


def drawdown(curve: DataFrame, time: str = "date", value: str = "value",
             group: list[str] | None = None) -> DataFrame:
    """Value over its running maximum, minus 1."""
    if group:
        w = Window.partitionBy(*group).orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
        return curve.withColumn("drawdown", F.col(value) / F.max(value).over(w) - 1)
    peak = running(curve, time, F.col(value), "max", "__peak")
    return peak.withColumn("drawdown", F.col(value) / F.col("__peak") - 1).drop("__peak")


def performance_stats(curves: DataFrame, split_time, ppy: float, capital: float = 100000.0,
                      time: str = "date") -> DataFrame:
    """Final value, returns, worst drawdown and annualised Sharpe per named curve.

    ``curves`` is ``(name, time, value)``; ``split_time`` is the first test
    time and ``ppy`` the number of periods per year.
    """
    w = Window.partitionBy("name").orderBy(time)
    dd = drawdown(curves, time, "value", ["name"])
    steps = dd.withColumn("step", F.col("value") / F.lag("value").over(w) - 1)
    test = steps.where(F.col(time) >= F.lit(split_time))
    test_steps = test.withColumn("tstep", F.when(
        F.lag(time).over(w).isNotNull(), F.col("step")))
    overall = steps.groupBy("name").agg(
        F.max_by("value", time).alias("final_value"),
        F.min("drawdown").alias("max_drawdown"),
        F.avg("step").alias("m"), F.stddev_samp("step").alias("s"))
    tail = test_steps.groupBy("name").agg(
        F.max_by("value", time).alias("t_last"), F.min_by("value", time).alias("t_first"),
        F.count(F.lit(1)).alias("t_n"),
        F.avg("tstep").alias("tm"), F.stddev_samp("tstep").alias("ts"))
    root = F.sqrt(F.lit(float(ppy)))
    return (overall.join(tail, "name", "left")
                   .select("name", "final_value",
                           (F.col("final_value") / capital - 1).alias("total_return"),
                           "max_drawdown",
                           F.when(F.col("s") > 0, F.col("m") / F.col("s") * root).alias("sharpe"),
                           F.when(F.col("t_n") > 1, F.col("t_last") / F.col("t_first") - 1)
                           .alias("test_return"),
                           F.when(F.col("ts") > 0, F.col("tm") / F.col("ts") * root)
                           .alias("test_sharpe")))


def monthly_returns(per_time: DataFrame, time: str = "date", ret: str = "r") -> DataFrame:
    """Per-time returns compounded per calendar month, labelled by the month's last day."""
    return (per_time.groupBy(F.last_day(time).alias("month_end"))
                    .agg((F.product(1 + F.col(ret)) - 1).alias("ret")))


def _uniform(seed: int, trial: np.ndarray, s_idx: np.ndarray) -> np.ndarray:
    """Deterministic uniforms in (0, 1) from a splitmix64 hash of (seed, trial, symbol)."""
    with np.errstate(over="ignore"):
        z = (np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15)
             + trial.astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9)
             + s_idx.astype(np.uint64) * np.uint64(0x94D049BB133111EB))
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        z = z ^ (z >> np.uint64(31))
    return ((z >> np.uint64(11)).astype(np.float64) + 0.5) / float(2 ** 53)


def raw_weights(seed: int, trials: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Weights (trials x symbols) before they are divided by each trial's sum."""
    t, s = np.repeat(trials, len(symbols)), np.tile(symbols, len(trials))
    return -np.log(_uniform(seed, t, s)).reshape(len(trials), len(symbols))


def trial_weights(seed: int, trials: np.ndarray, n_sym: int) -> np.ndarray:
    """Long-only weights that sum to 1, uniform over the simplex (normalised -ln u)."""
    e = raw_weights(seed, trials, np.arange(n_sym))
    return e / e.sum(axis=1, keepdims=True)


def symbol_index(moments: DataFrame) -> DataFrame:
    """``symbol`` and its 0-based place in order of name."""
    return moments.select(F.col("a").alias("symbol")).distinct().withColumn(
        "s_idx", F.row_number().over(Window.orderBy("symbol")) - 1)


def portfolio_frontier(spark, moments: DataFrame, trials: int = 20000, seed: int = 42,
                       risk_free: float = 0.0) -> DataFrame:
    """Score random long-only weight vectors by return, volatility and Sharpe.

    Weights come from a hash of (seed, trial, symbol), so every task can make
    those that it needs.  The covariance matrix ``C`` is cut into blocks of
    ``BLOCK_SYMBOLS`` squared; each block gives its part of ``w'Cw`` for all
    trials, and the parts are summed by trial.  Returns ``(trial, bar_return,
    bar_volatility, sharpe, annualized_return, annualized_volatility)``.
    """
    idx = F.broadcast(symbol_index(moments))
    side, step = BLOCK_SYMBOLS, 1000
    symbols = idx.count()
    whole = symbols <= side  # one block holds all weights, which are divided first so that equal trials tie
    first = moments.select("periods_per_year").first()
    ppy = first[0] if first else None
    # The matrix is symmetric: blocks below the diagonal equal those above it.
    cells = moments.join(idx.toDF("a", "i"), "a").join(idx.toDF("b", "j"), "b").select(
        "i", "j", "mean_a", "cov", F.floor(F.col("i") / side).alias("row"),
        F.floor(F.col("j") / side).alias("column")).where("row <= column")

    def score(cells: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cov = None
        for cell in cells:
            if cov is None:
                row, column = cell["row"][0].as_py(), cell["column"][0].as_py()
                rows, columns = (np.arange(k * side, min((k + 1) * side, symbols)) for k in (row, column))
                cov, mean = np.zeros((len(rows), len(columns))), np.zeros(len(rows))
            at = cell["i"].to_numpy() - rows[0]
            cov[at, cell["j"].to_numpy() - columns[0]] = np.nan_to_num(cell["cov"].to_numpy(zero_copy_only=False))
            mean[at] = cell["mean_a"].to_numpy(zero_copy_only=False)
        diagonal = row == column
        for start in range(0, trials, step):
            t = np.arange(start, min(start + step, trials))
            left = trial_weights(seed, t, len(rows)) if whole else raw_weights(seed, t, rows)
            right = left if diagonal else raw_weights(seed, t, columns)
            yield pa.record_batch({
                "trial": t, "total": left.sum(axis=1) * diagonal, "gain": left @ mean * diagonal,
                "variance": (left @ cov * right).sum(axis=1) * (1 if diagonal else 2)})

    scored = cells.groupBy("row", "column").applyInArrow(
        score, "trial long, total double, gain double, variance double").groupBy("trial").agg(
            (F.sum("gain") / F.sum("total")).alias("bar_return"),
            (F.sqrt(F.greatest(F.sum("variance"), F.lit(0.0))) / F.sum("total")).alias("bar_volatility"))
    sharpe = F.when(F.col("bar_volatility") > 0, (F.col("bar_return") - risk_free) / F.col("bar_volatility"))
    return scored.select(
        "*", sharpe.alias("sharpe"), (F.col("bar_return") * F.lit(ppy)).alias("annualized_return"),
        (F.col("bar_volatility") * F.sqrt(F.lit(ppy))).alias("annualized_volatility"))


def best_weights(spark, moments: DataFrame, frontier: DataFrame, seed: int = 42) -> DataFrame:
    """``(symbol, weight)`` of the highest-Sharpe trial (lowest trial number on ties)."""
    best = frontier.where(F.col("sharpe").isNotNull()).orderBy(
        F.col("sharpe").desc(), "trial").limit(1).select("trial")
    idx = symbol_index(moments)
    n_sym = idx.count()
    schema = StructType([StructField("s_idx", LongType()), StructField("weight", DoubleType())])

    def expand(batches):
        for pdf in batches:
            for t in pdf["trial"].to_numpy():
                w = trial_weights(seed, np.array([t]), n_sym)[0]
                yield pd.DataFrame({"s_idx": np.arange(n_sym), "weight": w})

    return best.mapInPandas(expand, schema).join(idx, "s_idx").select("symbol", "weight")

