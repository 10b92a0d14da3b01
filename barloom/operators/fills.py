"""Weekday-grid gap filling for per-symbol daily series.

One operator covers the variants the pipeline needs:

- ``fill_weekday_grid``: per series, a Monday-Friday grid from the first to the
  last day (weekend rows dropped first); value columns fill forward, then
  backward before the first value.
- a synthetic-run counter: the nth synthetic row of a run gets ``n``, the real
  row after a run gets the run length, other real rows keep a given gap value
  (or 0).

Columns are filled on the rows themselves; then each row is repeated for the
weekdays up to the next one, so a series is neither joined with its grid nor
shuffled again.  Back-fill uses the first non-null value of the whole series
instead of an unbounded-following frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.calendar import day_start, fourier_terms, is_weekday, trading_day


def fill_weekday_grid(df: DataFrame, key: str, time: str, value_cols: list[str],
                      backfill: bool = True, real_flag: str | None = None) -> DataFrame:
    """Put each series on its weekday grid and fill ``value_cols`` forward then backward.

    ``time`` must hold day-start timestamps.  Columns not in ``value_cols``
    stay null on synthetic rows.  With ``real_flag`` a boolean column marks the
    rows that came from the input.
    """
    order = Window.partitionBy(key).orderBy(time)
    w = order.rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(key)
    fills = {}
    for c in value_cols:
        ff = F.last(c, ignorenulls=True).over(w)
        fills[c] = F.coalesce(ff, F.first(c, ignorenulls=True).over(whole)) if backfill else ff
    day = F.to_date(time)
    rows = df.where(is_weekday(time)).select(
        *[fills.get(c, F.col(c)).alias(c) for c in df.columns],
        F.greatest(day, F.date_sub(F.lead(day).over(order), 1)).alias("__to"))
    days = rows.withColumn("__day", F.explode(F.sequence(day, "__to"))).withColumn("__real", F.col("__day") == day)
    own = [c for c in df.columns if c not in (key, time, *fills)]
    return days.where(is_weekday("__day")).select(
        key, F.col("__day").cast("timestamp_ntz").alias(time),
        *[(F.when(F.col("__real"), F.col(c)) if c in own else F.col(c)).alias(c)
          for c in df.columns if c not in (key, time)],
        *([F.col("__real").alias(real_flag)] if real_flag else []))


def synthetic_run_counter(df: DataFrame, key: str, time: str, real_col: str,
                          base_gap_col: str | None, out_col: str) -> DataFrame:
    """Gap counter over a filled series.

    Synthetic rows count their position in the run (1, 2, ...); the real row
    after a run gets the run length; other real rows keep ``base_gap_col``
    (0 when null or when no base column is given).
    """
    w = Window.partitionBy(key).orderBy(time)
    idx = F.row_number().over(w)
    with_idx = df.withColumn("__i", idx)
    prev_real = F.last(F.when(F.col(real_col), F.col("__i")), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, -1))
    with_idx = with_idx.withColumn("__pr", F.coalesce(prev_real, F.lit(0)))
    base = F.coalesce(F.col(base_gap_col).cast("int"), F.lit(0)) if base_gap_col else F.lit(0)
    run_len = F.col("__i") - F.col("__pr") - 1
    counter = (F.when(~F.col(real_col), F.col("__i") - F.col("__pr"))
                .when((run_len > 0) & (F.col("__pr") > 0), run_len)
                .otherwise(base))
    return with_idx.withColumn(out_col, counter.cast("int")).drop("__i", "__pr")


def fill_for_store(features: DataFrame, as_of, key: str = "symbol", time: str = "date") -> DataFrame:
    """Gap-fill model features onto the weekday grid before storing.

    Rows are keyed by the exchange's trading day (latest bar of a day wins); all feature
    columns fill forward then backward; ``calendar_gap_days`` becomes the
    synthetic-run counter; Fourier terms are recomputed for every grid day;
    ``synthetic`` marks filled rows and the audit time is restamped.
    """
    value_cols = [c for c in features.columns
                  if c not in (key, time, "created_timestamp", "calendar_gap_days")]
    by_day = (features.withColumn("__day", trading_day(key, time))
              .groupBy(key, "__day").agg(F.max_by(F.struct(*features.columns), time).alias("r"))
              .select(key, F.col("__day").alias("__grid_day"),
                      *[F.col("r")[c].alias(c) for c in features.columns if c != key]))
    by_day = by_day.withColumnRenamed(time, "__orig_time").withColumnRenamed("__grid_day", time)
    filled = fill_weekday_grid(by_day, key, time, value_cols, real_flag="__is_real")
    counted = synthetic_run_counter(filled, key, time, "__is_real", "calendar_gap_days",
                                    "calendar_gap_days")
    fourier_cols = [c for c in value_cols if "_sin_" in c or "_cos_" in c]
    harmonics = tuple(sorted({int(c.rsplit("_", 1)[1]) for c in fourier_cols})) or (1, 2)
    out = counted.drop(*fourier_cols).select("*", *fourier_terms(time, harmonics))
    out = out.withColumn(time, F.coalesce(F.col("__orig_time"), F.col(time)))
    out = out.withColumn("created_timestamp", F.lit(as_of).cast("timestamp"))
    out = out.withColumn("synthetic", ~F.col("__is_real"))
    return out.select(key, time, "created_timestamp", "synthetic",
                      *[c for c in features.columns
                        if c not in (key, time, "created_timestamp")])


def fill_for_training(frame: DataFrame, feature_cols: list[str], key: str = "unique_id",
                      time: str = "ds") -> DataFrame:
    """Gap-fill a training frame: null ``y`` marks synthetic rows, features carry forward.

    Fourier terms are carried forward like every other feature (stale on
    synthetic days), the gap counter is rebuilt, and rows with a non-finite
    value drop.
    """
    from barloom.functions.numeric import all_finite

    base = frame.select(key, F.col(time).alias(time), "y", *feature_cols)
    rows = base.withColumn(time, day_start(time))
    filled = fill_weekday_grid(rows, key, time, ["y"] + [c for c in feature_cols
                                                         if c != "calendar_gap_days"],
                               real_flag="__is_real")
    out = filled
    if "calendar_gap_days" in feature_cols:
        out = synthetic_run_counter(out, key, time, "__is_real", "calendar_gap_days",
                                    "calendar_gap_days")
    out = out.withColumn("synthetic", ~F.col("__is_real")).drop("__is_real")
    return out.where(all_finite(["y"] + feature_cols))


def fill_bars(silver: DataFrame, key: str = "symbol", time: str = "date") -> DataFrame:
    """Fill raw daily OHLCV on the weekday grid of trading days before lags are taken.

    The counter sees missing weekdays only, so a normal Monday is 0.
    """
    by_day = (silver.withColumn("__day", trading_day(key, time))
              .groupBy(key, "__day").agg(F.max_by(F.struct("open", "high", "low", "close",
                                                             F.col("volume").cast("double")
                                                             .alias("volume")), time).alias("r"))
              .select(key, F.col("__day").alias(time),
                      *[F.col("r")[c].alias(c) for c in ["open", "high", "low", "close", "volume"]]))
    filled = fill_weekday_grid(by_day, key, time, ["open", "high", "low", "close", "volume"],
                               real_flag="__is_real")
    counted = synthetic_run_counter(filled, key, time, "__is_real", None, "missing_weekdays")
    return counted.withColumn("synthetic", ~F.col("__is_real")).drop("__is_real")
