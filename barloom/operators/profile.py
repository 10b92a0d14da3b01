"""Volume profiles: volume by price bin per symbol, point of control, value area.

Bin width is per symbol (``price_bucket_size``); bars are binned by typical
price with round-half-even and aggregated per ``(symbol, bin)``.  The bin
table has one row per price level, far fewer than bars, so the per-symbol
windows over bins (share, ranking, value area) stay small even for a symbol
holding a large share of the bars.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.operators.intraday import IntradayParams, with_buy_sell
from barloom.operators.stats import exact_median


@dataclass(frozen=True)
class ProfileParams:
    close_share: float = 0.0025
    min_size: float = 0.001
    fallback_size: float = 0.01
    value_area: float = 0.70
    top_bins: int = 5


def price_bucket_size(bars: DataFrame, p: ProfileParams = ProfileParams(),
                      keys: list[str] | None = None) -> DataFrame:
    """Per group: the smaller positive of 0.25% of median close and half the median range."""
    keys = keys or ["symbol"]
    med_close = exact_median(bars, keys, "close", "med_close")
    ranges = bars.select(*keys, (F.col("high") - F.col("low")).alias("rng")).where("rng != 0")
    med_range = exact_median(ranges, keys, "rng", "med_range")
    groups = bars.select(*keys).distinct()
    j = groups.join(med_close, keys, "left").join(med_range, keys, "left")
    a = F.col("med_close") * p.close_share
    b = F.col("med_range") / 2
    a_ok = F.coalesce(a > 0, F.lit(False))
    b_ok = F.coalesce(b > 0, F.lit(False))
    smaller = (F.when(a_ok & b_ok, F.least(a, b)).when(a_ok, a).when(b_ok, b))
    size = F.when(smaller.isNull(), F.lit(p.fallback_size)).otherwise(
        F.greatest(smaller, F.lit(p.min_size)))
    return j.select(*keys, size.alias("bucket_size"))


def binned_bars(bars: DataFrame, sizes: DataFrame, ip: IntradayParams = IntradayParams(),
                keys: list[str] | None = None) -> DataFrame:
    """Bars with buy/sell volume and their price bin (typical price / size, half-even)."""
    keys = keys or ["symbol"]
    # One size row per symbol; adaptive execution broadcasts it while it is small.
    b = with_buy_sell(bars, ip).join(sizes, keys)
    return b.withColumn("bin", F.bround(F.col("typical_price") / F.col("bucket_size"), 0)
                        .cast("bigint"))


def volume_profile(binned: DataFrame, keys: list[str] | None = None) -> DataFrame:
    keys = keys or ["symbol"]
    agg = binned.groupBy(*keys, "bin").agg(
        F.first("bucket_size").alias("bucket_size"),
        F.sum("volume").alias("volume"),
        F.sum("buy_volume").alias("buy_volume"),
        F.sum("sell_volume").alias("sell_volume"),
        F.count(F.lit(1)).alias("bars"))
    total = F.sum("volume").over(Window.partitionBy(*keys))
    return agg.select(
        *keys, "bin", (F.col("bin") * F.col("bucket_size")).alias("price"),
        "volume", "buy_volume", "sell_volume", "bars",
        (F.col("buy_volume") - F.col("sell_volume")).alias("delta"),
        F.when(total != 0, F.col("volume") / total).alias("share"),
        F.when(F.col("volume") != 0, (F.col("buy_volume") - F.col("sell_volume")) / F.col("volume"))
         .alias("delta_ratio"))


def value_area(profile: DataFrame, p: ProfileParams = ProfileParams(),
               keys: list[str] | None = None) -> DataFrame:
    """POC and value-area flags: bins by falling volume (ties to the lower price)."""
    keys = keys or ["symbol"]
    w = Window.partitionBy(*keys).orderBy(F.col("volume").desc(), F.col("price").asc())
    before = F.coalesce(F.sum("share").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0.0))
    return profile.select(*keys, "bin", (F.row_number().over(w) == 1).alias("is_poc"),
                          (before <= p.value_area).alias("in_value_area"))


def volume_profile_summary(profile: DataFrame, area: DataFrame,
                           keys: list[str] | None = None) -> DataFrame:
    keys = keys or ["symbol"]
    j = profile.join(area, keys + ["bin"])
    return j.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("bins"),
        F.sum("volume").alias("volume"),
        F.max(F.when(F.col("is_poc"), F.col("price"))).alias("poc_price"),
        F.count_if(F.col("delta") > 0).alias("positive_bins"),
        F.count_if(F.col("delta") < 0).alias("negative_bins"),
        F.count_if("in_value_area").alias("value_area_bins"))


def top_price_bins(profile: DataFrame, k: int = 5, keys: list[str] | None = None) -> DataFrame:
    keys = keys or ["symbol"]
    w = Window.partitionBy(*keys).orderBy(F.col("volume").desc(), F.col("bin").asc())
    ranked = profile.select(*keys, "bin", F.row_number().over(w).alias("rank"), "volume")
    return ranked.where(F.col("rank") <= k)


def attach_volume_profile(binned: DataFrame, profile: DataFrame, area: DataFrame,
                          keys: list[str] | None = None) -> DataFrame:
    keys = keys or ["symbol"]
    prof = profile.select(*keys, "bin", "share", "delta_ratio").join(area, keys + ["bin"])
    return binned.select(*keys, "date", "bin").join(prof, keys + ["bin"], "left").select(
        *keys, "date", "bin", "share", "delta_ratio", "in_value_area", "is_poc")
