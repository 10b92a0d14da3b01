"""Price-gap flags, gap type labels and gap targets.

All steps are column expressions over one per-symbol window, so they stay in
whole-stage code generation and reuse the partitioning of the indicator stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FLAGS = ["gap_up", "gap_down", "exhaustion_gap_up", "exhaustion_gap_down", "high_vol",
         "extreme_vol", "breakout_up", "breakout_down", "consolidation", "uptrend",
         "downtrend", "overbought", "oversold"]

# Gap labels in matching order (first match wins); NO_GAP marks rows without one.
GAP_TYPES = ["Breakaway Up", "Breakaway Down", "Exhaustion Up", "Exhaustion Down",
             "Runaway Up", "Runaway Down", "Common Up", "Common Down"]
NO_GAP = "None"


@dataclass(frozen=True)
class GapParams:
    high_volume: float = 1.5
    extreme_volume: float = 2.0
    consolidation_adx: float = 25.0
    overbought_rsi: float = 70.0
    oversold_rsi: float = 30.0


def _w(key: str = "symbol", time: str = "date") -> Window:
    return Window.partitionBy(key).orderBy(time)


def gap_conditions(features: DataFrame, p: GapParams = GapParams(),
                   key: str = "symbol", time: str = "date") -> DataFrame:
    """Append the 13 flags; a comparison with a missing value is false."""
    w = _w(key, time)
    prev_high = F.lag("high").over(w)
    prev_low = F.lag("low").over(w)
    prev_close = F.lag("close").over(w)
    c = F.col
    rules = {
        "gap_up": c("low") > prev_high,
        "gap_down": c("high") < prev_low,
        "exhaustion_gap_up": c("open") > prev_close,
        "exhaustion_gap_down": c("open") < prev_close,
        "high_vol": c("volume") > p.high_volume * c("Vol_SMA"),
        "extreme_vol": c("volume") > p.extreme_volume * c("Vol_SMA"),
        "breakout_up": c("low") > c("Range_high"),
        "breakout_down": c("high") < c("Range_low"),
        "consolidation": c("ADX") < p.consolidation_adx,
        "uptrend": c("SMA_Short") > c("SMA_Long"),
        "downtrend": c("SMA_Short") < c("SMA_Long"),
        "overbought": c("RSI") > p.overbought_rsi,
        "oversold": c("RSI") < p.oversold_rsi,
    }
    return features.select("*", *[F.coalesce(rules[f], F.lit(False)).alias(f) for f in FLAGS])


def gap_classify(flagged: DataFrame, key: str = "symbol", time: str = "date") -> DataFrame:
    """Append ``Gap_Type``: the first matching label, else the string None."""
    missing = [f for f in FLAGS if f not in flagged.columns]
    if missing:
        raise ValueError(f"gap flags missing: {missing}")
    c = F.col
    prev_cons = F.coalesce(F.lag("consolidation").over(_w(key, time)), F.lit(False))
    label = (
        F.when(c("gap_up") & c("breakout_up") & c("high_vol") & prev_cons, "Breakaway Up")
        .when(c("gap_down") & c("breakout_down") & c("high_vol") & prev_cons, "Breakaway Down")
        .when(c("exhaustion_gap_up") & c("uptrend") & c("overbought") & c("extreme_vol")
              & ~c("consolidation"), "Exhaustion Up")
        .when(c("exhaustion_gap_down") & c("downtrend") & c("oversold") & c("extreme_vol")
              & ~c("consolidation"), "Exhaustion Down")
        .when(c("gap_up") & c("uptrend") & ~c("breakout_up") & ~c("overbought")
              & ~c("consolidation"), "Runaway Up")
        .when(c("gap_down") & c("downtrend") & ~c("breakout_down") & ~c("oversold")
              & ~c("consolidation"), "Runaway Down")
        .when(c("gap_up") & ~c("breakout_up") & ~c("high_vol"), "Common Up")
        .when(c("gap_down") & ~c("breakout_down") & ~c("high_vol"), "Common Down")
        .otherwise(NO_GAP)
    )
    return flagged.withColumn("Gap_Type", label)


def gap_signals(features: DataFrame, p: GapParams = GapParams()) -> DataFrame:
    """Indicator features, the 13 flags and the gap label."""
    return gap_classify(gap_conditions(features, p))


def gap_type_counts(signals: DataFrame) -> DataFrame:
    """Label counts per symbol and overall (symbol null)."""
    return (signals.groupingSets([["symbol", "Gap_Type"], ["Gap_Type"]], "symbol", "Gap_Type")
            .agg(F.count(F.lit(1)).alias("n")))


def with_gap_targets(signals: DataFrame, key: str = "symbol", time: str = "date") -> DataFrame:
    """Append ``gap_pct`` and the price a Common gap must revisit to fill."""
    w = _w(key, time)
    prev_close = F.lag("close").over(w)
    target = (F.when(F.col("Gap_Type") == "Common Up", F.lag("high").over(w))
               .when(F.col("Gap_Type") == "Common Down", F.lag("low").over(w)))
    return signals.select("*", (F.try_divide(F.col("open"), prev_close) - 1).alias("gap_pct"),
                          target.alias("target"))


def gap_targets(signals: DataFrame, key: str = "symbol", time: str = "date") -> DataFrame:
    """Gap size and the price a Common gap must revisit to fill."""
    return with_gap_targets(signals, key, time).select(key, time, "Gap_Type", "gap_pct", "target")
