"""Technical indicators per symbol over daily bars.

Window indicators (moving averages, prior range, true range) are built-in
window aggregates over one ``Window.partitionBy(symbol).orderBy(date)`` spec,
so they share a single shuffle and sort.  RSI and ADX are Wilder recurrences
(each value depends on the previous one) that no window frame can express;
they run in one grouped pandas pass per symbol, placed after the window
stage so the grouping reuses its partitioning instead of shuffling again.
A group is one symbol's daily history, whose size is bounded by the number of
trading days, not by the data volume.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from barloom.functions.numeric import all_finite


@dataclass(frozen=True)
class IndicatorParams:
    short_window: int = 20
    long_window: int = 50
    volume_window: int = 20
    range_window: int = 20
    wilder_period: int = 14
    atr_window: int = 14
    atr_min_bars: int = 3


INDICATORS = ["RSI", "SMA_Short", "SMA_Long", "Vol_SMA", "Range_high", "Range_low", "ADX"]


def series_window(key: str = "symbol", time: str = "date") -> Window:
    return Window.partitionBy(key).orderBy(time)


def full_mean(col: str, n: int, w: Window) -> Column:
    """Mean over this row and the n-1 before; null until n rows exist."""
    frame = w.rowsBetween(1 - n, 0)
    return F.when(F.count(col).over(frame) == n, F.avg(col).over(frame))


def moving_averages(bars: DataFrame, p: IndicatorParams = IndicatorParams(),
                    key: str = "symbol", time: str = "date") -> DataFrame:
    w = series_window(key, time)
    return (bars.withColumn("SMA_Short", full_mean("close", p.short_window, w))
                .withColumn("SMA_Long", full_mean("close", p.long_window, w))
                .withColumn("Vol_SMA", full_mean("volume", p.volume_window, w)))


def prior_range(bars: DataFrame, p: IndicatorParams = IndicatorParams(),
                key: str = "symbol", time: str = "date") -> DataFrame:
    """Highest high and lowest low of the n bars before this one."""
    n = p.range_window
    frame = series_window(key, time).rowsBetween(-n, -1)
    full = F.count("high").over(frame) == n
    return (bars.withColumn("Range_high", F.when(full, F.max("high").over(frame)))
                .withColumn("Range_low", F.when(full, F.min("low").over(frame))))


def true_range_atr(bars: DataFrame, p: IndicatorParams = IndicatorParams(),
                   key: str = "symbol", time: str = "date") -> DataFrame:
    """True range (terms with a missing previous close skipped) and its simple mean."""
    w = series_window(key, time)
    prev_close = F.lag("close").over(w)
    tr = F.greatest(F.abs(F.col("high") - F.col("low")),
                    F.abs(F.col("high") - prev_close),
                    F.abs(F.col("low") - prev_close))
    frame = w.rowsBetween(1 - p.atr_window, 0)
    out = bars.withColumn("tr", tr)
    return out.withColumn("atr", F.when(F.count("tr").over(frame) >= p.atr_min_bars,
                                        F.avg("tr").over(frame)))


def _wilder(seed: float, values: np.ndarray, period: int) -> np.ndarray:
    """Wilder smoothing y_t = ((period-1) y_{t-1} + x_t) / period seeded at ``seed``."""
    s = pd.Series(np.concatenate([[seed], values]), dtype="float64")
    return s.ewm(alpha=1.0 / period, adjust=False).mean().to_numpy()


def rsi_values(close: np.ndarray, period: int = 14) -> np.ndarray:
    """Wilder RSI; NaN before bar ``period``."""
    n = len(close)
    out = np.full(n, np.nan)
    if n <= period:
        return out
    change = np.diff(close)
    gain = np.maximum(change, 0.0)
    loss = np.maximum(-change, 0.0)
    g = _wilder(gain[:period].mean(), gain[period:], period)
    l_ = _wilder(loss[:period].mean(), loss[period:], period)
    total = g + l_
    with np.errstate(invalid="ignore", divide="ignore"):
        rsi = np.where(total == 0, 0.0, 100.0 * g / total)
    out[period:] = rsi
    return out


def adx_values(high: np.ndarray, low: np.ndarray, close: np.ndarray,
               period: int = 14) -> np.ndarray:
    """Wilder ADX; NaN before bar ``2 * period - 1``."""
    n = len(close)
    out = np.full(n, np.nan)
    first_adx = 2 * period - 1
    if n <= first_adx:
        return out
    up = high[1:] - high[:-1]
    down = low[:-1] - low[1:]
    plus_dm = np.where((up > down) & (up > 0), up, 0.0)
    minus_dm = np.where((down > up) & (down > 0), down, 0.0)
    tr = np.maximum.reduce([high[1:] - low[1:], np.abs(high[1:] - close[:-1]),
                            np.abs(low[1:] - close[:-1])])
    seed_n = period - 1  # bars 1 .. period-1
    sp = _wilder(plus_dm[:seed_n].sum() / period, plus_dm[seed_n:], period)
    sm = _wilder(minus_dm[:seed_n].sum() / period, minus_dm[seed_n:], period)
    st = _wilder(tr[:seed_n].sum() / period, tr[seed_n:], period)
    # element k of sp/sm/st is bar period-1+k; DI and DX from bar `period` on.
    with np.errstate(invalid="ignore", divide="ignore"):
        di_p = np.where(st == 0, 0.0, 100.0 * sp / st)
        di_m = np.where(st == 0, 0.0, 100.0 * sm / st)
        denom = di_p + di_m
        dx = np.where(denom == 0, 0.0, 100.0 * np.abs(di_p - di_m) / denom)
    dx = dx[1:]  # bars period .. n-1
    adx = _wilder(dx[:period].mean(), dx[period:], period)
    out[first_adx:] = adx
    return out


def wilder_indicators(bars: DataFrame, period: int = 14, key: str = "symbol",
                      time: str = "date") -> DataFrame:
    """Append RSI and ADX per symbol in one grouped pandas pass.

    All input columns pass through, so the result needs no join back.
    """
    schema = StructType(list(bars.schema.fields) + [
        StructField("RSI", DoubleType()), StructField("ADX", DoubleType())])

    def per_symbol(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(time, kind="mergesort").reset_index(drop=True)
        close = pdf["close"].to_numpy(dtype="float64")
        pdf["RSI"] = rsi_values(close, period)
        pdf["ADX"] = adx_values(pdf["high"].to_numpy(dtype="float64"),
                                pdf["low"].to_numpy(dtype="float64"), close, period)
        return pdf

    return bars.groupBy(key).applyInPandas(per_symbol, schema)


def rsi_column(bars: DataFrame, period: int = 14) -> DataFrame:
    return wilder_indicators(bars.select("symbol", "date", "high", "low", "close"),
                             period).select("symbol", "date", "RSI")


def adx_column(bars: DataFrame, period: int = 14) -> DataFrame:
    return wilder_indicators(bars.select("symbol", "date", "high", "low", "close"),
                             period).select("symbol", "date", "ADX")


def indicator_features(silver: DataFrame, as_of, p: IndicatorParams = IndicatorParams(),
                       carried: tuple[str, ...] = ()) -> DataFrame:
    """Bars with target close and the seven indicators, warm-up rows dropped.

    ``as_of`` is the audit time stamped on every row, passed in so that runs
    repeat exactly.  Columns of ``silver`` named in ``carried`` are kept as they are.
    """
    bars = silver.select("symbol", "date", "open", "high", "low", "close",
                         F.col("volume").cast("double").alias("volume"), *carried)
    bars = prior_range(moving_averages(bars, p), p)
    bars = wilder_indicators(bars, p.wilder_period)
    out = bars.where(all_finite(INDICATORS))
    return out.select(
        "symbol", "date", F.lit(as_of).cast("timestamp").alias("created_timestamp"),
        "open", "high", "low", "close", "volume",
        F.col("close").alias("target_close"), *INDICATORS, *carried)
