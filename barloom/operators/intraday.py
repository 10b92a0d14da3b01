"""Intraday bar quality, liquidity, candle shape, volume split and swing pivots.

Per-symbol statistics are grouped aggregates (partial aggregation before the
shuffle); per-bar features share one ``Window.partitionBy(symbol).orderBy(date)``
spec, so they are computed in a single sorted pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OHLCV = ["open", "high", "low", "close", "volume"]


@dataclass(frozen=True)
class IntradayParams:
    volume_window: int = 48
    volume_min_bars: int = 8
    pivot_left: int = 3
    pivot_right: int = 3
    atr_window: int = 14
    atr_min_bars: int = 3
    high_ratio: float = 1.5
    up_position: float = 0.65
    down_position: float = 0.35
    flat_position: float = 0.5


def _w(key: str = "symbol", time: str = "date") -> Window:
    return Window.partitionBy(key).orderBy(time)


def completeness_report(bars: DataFrame) -> DataFrame:
    """Per symbol: rows, repeated timestamps and nulls per price column."""
    return bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - F.count_distinct("date")).alias("repeated_timestamps"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in OHLCV])


def complete_symbols(bars: DataFrame) -> DataFrame:
    """All rows of symbols with no null price or volume and no repeated timestamp."""
    report = completeness_report(bars)
    bad = report.where((F.col("repeated_timestamps") > 0)
                       | (F.greatest(*[F.col(f"null_{c}") for c in OHLCV]) > 0)).select("symbol")
    return bars.join(bad, "symbol", "left_anti")


def liquidity_summary(bars: DataFrame) -> DataFrame:
    """Per symbol: bars, span, last close, mean volume and mean notional."""
    return bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first"),
        F.max("date").alias("last"),
        F.max_by("close", "date").alias("last_close"),
        F.avg("volume").alias("mean_volume"),
        F.avg(F.col("close") * F.col("volume")).alias("mean_notional"))


def top_liquid_symbols(summary: DataFrame, k: int = 5) -> DataFrame:
    """The k most liquid symbols: rows, then notional, then volume (desc), then name."""
    order = [F.col("rows").desc(), F.col("mean_notional").desc(),
             F.col("mean_volume").desc(), F.col("symbol").asc()]
    top = summary.orderBy(*order).limit(k)
    return top.select("symbol", F.row_number().over(Window.orderBy(*order)).alias("rank"))


def _share(num: Column, rng: Column) -> Column:
    return F.when(rng != 0, num / rng)


def candle_shape(bars: DataFrame) -> DataFrame:
    rng = F.col("high") - F.col("low")
    body_top = F.greatest("open", "close")
    body_bottom = F.least("open", "close")
    return bars.select(
        "symbol", "date",
        _share(F.abs(F.col("close") - F.col("open")), rng).alias("body_pct"),
        _share(F.col("high") - body_top, rng).alias("upper_wick_pct"),
        _share(body_bottom - F.col("low"), rng).alias("lower_wick_pct"),
        (F.col("close") > F.col("open")).alias("bullish"),
        (F.col("close") < F.col("open")).alias("bearish"))


def buy_position(p: IntradayParams = IntradayParams()) -> Column:
    """Where the close sits in the bar's range, clipped to 0..1; fixed shares at zero range."""
    rng = F.col("high") - F.col("low")
    raw = (F.col("close") - F.col("low")) / rng
    clipped = F.when(raw.isNotNull(), F.least(F.greatest(raw, F.lit(0.0)), F.lit(1.0)))
    flat = (F.when(F.col("close") > F.col("open"), p.up_position)
             .when(F.col("close") < F.col("open"), p.down_position)
             .otherwise(p.flat_position))
    return F.when(rng == 0, flat).otherwise(clipped)


def with_buy_sell(bars: DataFrame, p: IntradayParams = IntradayParams()) -> DataFrame:
    buy = F.col("volume") * buy_position(p)
    return (bars.withColumn("buy_volume", buy)
                .withColumn("sell_volume", F.col("volume") - F.col("buy_volume"))
                .withColumn("typical_price", (F.col("high") + F.col("low") + F.col("close")) / 3))


def buy_sell_volume(bars: DataFrame, p: IntradayParams = IntradayParams()) -> DataFrame:
    return with_buy_sell(bars, p).select("symbol", "date", "buy_volume", "sell_volume",
                                         "typical_price")


def vol_ratio_column(w: Window, p: IntradayParams = IntradayParams()) -> Column:
    frame = w.rowsBetween(1 - p.volume_window, 0)
    mean = F.avg("volume").over(frame)
    enough = F.count(F.lit(1)).over(frame) >= p.volume_min_bars
    return F.when(enough & (mean != 0), F.col("volume") / mean)


def pivot_columns(w: Window, p: IntradayParams = IntradayParams()) -> list[Column]:
    """pivot_high, pivot_low: extreme of a centred window with all bars present."""
    frame = w.rowsBetween(-p.pivot_left, p.pivot_right)
    full = F.count(F.lit(1)).over(frame) == p.pivot_left + p.pivot_right + 1
    return [
        (full & (F.col("high") == F.max("high").over(frame))).alias("pivot_high"),
        (full & (F.col("low") == F.min("low").over(frame))).alias("pivot_low"),
        F.lead("date", p.pivot_right).over(w).alias("confirmed_at"),
    ]


def atr_columns(w: Window, p: IntradayParams = IntradayParams()) -> list[Column]:
    prev_close = F.lag("close").over(w)
    tr = F.greatest(F.abs(F.col("high") - F.col("low")), F.abs(F.col("high") - prev_close),
                    F.abs(F.col("low") - prev_close))
    return [tr.alias("tr")]


def relative_volume(bars: DataFrame, p: IntradayParams = IntradayParams()) -> DataFrame:
    return bars.select("symbol", "date", vol_ratio_column(_w(), p).alias("vol_ratio"))


def swing_pivots(bars: DataFrame, p: IntradayParams = IntradayParams()) -> DataFrame:
    return bars.select("symbol", "date", *pivot_columns(_w(), p))


def volume_features(bars: DataFrame, p: IntradayParams = IntradayParams()) -> DataFrame:
    """Per bar: pivots, volume ratio, true range and ATR in one sorted pass."""
    w = _w()
    first = bars.select("*", *pivot_columns(w, p), vol_ratio_column(w, p).alias("vol_ratio"),
                        *atr_columns(w, p))
    frame = w.rowsBetween(1 - p.atr_window, 0)
    return first.withColumn("atr", F.when(F.count("tr").over(frame) >= p.atr_min_bars,
                                          F.avg("tr").over(frame)))


def volume_feature_summary(bars: DataFrame, p: IntradayParams = IntradayParams()) -> DataFrame:
    f = volume_features(bars, p)
    return f.groupBy("symbol").agg(
        F.count_if("pivot_high").alias("pivot_highs"),
        F.count_if("pivot_low").alias("pivot_lows"),
        F.avg("vol_ratio").alias("mean_vol_ratio"),
        F.max("vol_ratio").alias("max_vol_ratio"),
        F.count_if(F.col("vol_ratio") >= p.high_ratio).alias("high_ratio_bars"),
        F.avg("atr").alias("mean_atr"))


def one_clean_bar(bars: DataFrame) -> DataFrame:
    """Complete bars only, one per symbol and time, so that a few bad bars don't cost a symbol.

    Null and NaN both count as missing. Of several complete bars the one with the highest close
    stays whole; ties go to the highest high, then low, open and volume.
    """
    order = ["close", "high", "low", "open", "volume"]
    best = bars.dropna(subset=order).groupBy("symbol", "date").agg(F.max(F.struct(*order)).alias("b"))
    return best.select("symbol", "date", *[f"b.{c}" for c in ("open", "high", "low", "close", "volume")])
