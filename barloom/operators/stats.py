"""Exact order statistics that scale with skewed groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, keys: list[str], value: str, out: str = "median") -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values when even).

    Instead of gathering every value of a group into one task (as the
    ``percentile`` aggregate does), values are first counted per distinct
    value with a partial aggregate, then located by a running count over the
    distinct values.  A group holding a third of all rows therefore costs one
    row per distinct value, not one per input row.  Nulls are ignored.
    """
    counts = (df.where(F.col(value).isNotNull())
                .groupBy(*keys, F.col(value).alias("__v")).agg(F.count(F.lit(1)).alias("__c")))
    w = Window.partitionBy(*keys).orderBy("__v").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    ranked = (counts.withColumn("__cum", F.sum("__c").over(w))
                    .withColumn("__n", F.sum("__c").over(whole)))
    lo = F.floor((F.col("__n") + 1) / 2)
    hi = F.floor(F.col("__n") / 2) + 1
    prev = F.col("__cum") - F.col("__c")
    agg = ranked.groupBy(*keys).agg(
        F.max(F.when((prev < lo) & (lo <= F.col("__cum")), F.col("__v"))).alias("__lo"),
        F.max(F.when((prev < hi) & (hi <= F.col("__cum")), F.col("__v"))).alias("__hi"))
    return agg.select(*keys, ((F.col("__lo") + F.col("__hi")) / 2).alias(out))


def equal_width_histogram(df: DataFrame, features: list[str], bins: int = 30) -> DataFrame:
    """Counts of each feature's non-null values in ``bins`` equal-width bins.

    Bins span the feature's min to max; the max falls in the last bin and a
    constant feature puts every value in bin 1.  The per-feature ranges are
    one row per feature, so joining them back is a broadcast of a bounded
    table.  Returns ``(feature, bin, lower, count)`` for non-empty bins.
    """
    long = df.unpivot([], features, "feature", "value").where(
        F.col("value").isNotNull() & ~F.isnan("value"))
    ranges = long.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    raw = F.floor((F.col("value") - F.col("lo")) / width).cast("int") + 1
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(raw, F.lit(bins)))
    binned = long.join(F.broadcast(ranges), "feature").select("feature", b.alias("bin"), "lo", "hi")
    return binned.groupBy("feature", "bin").agg(
        F.first(F.col("lo") + (F.col("bin") - 1) * (F.col("hi") - F.col("lo")) / bins).alias("lower"),
        F.count(F.lit(1)).alias("count"))
