"""Model features per symbol and bar: previous bar, lags, calendar terms, weekly as-of.

All per-symbol steps use ``Window.partitionBy(symbol)`` with an explicit time
order; the weekly as-of join is a union of daily and weekly rows ordered by
time with weekly rows first on ties, carrying the newest weekly payload
forward.  No step joins on symbol alone, so there is no per-symbol product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.calendar import (day_start, fourier_columns, fourier_terms,
                                        weekly_available_date)
from barloom.functions.numeric import all_finite

PREVIOUS_BAR = ["prev_open", "prev_high", "prev_low", "prev_volume"]
DAILY_LAG_FIELDS = ["open", "high", "low", "volume"]
WEEKLY_LAG_FIELDS = ["open", "high", "low", "close", "volume"]
LAGS = (1, 2, 3, 4)
DAILY_LAGS = [f"daily_{c}_lag_{k}" for c in DAILY_LAG_FIELDS for k in LAGS]
WEEKLY_LAGS = [f"weekly_{c}_lag_{k}" for c in WEEKLY_LAG_FIELDS for k in LAGS]
FOURIER = fourier_columns((1, 2))
FOURIER_1 = fourier_columns((1,))
TIER1 = PREVIOUS_BAR
TIER2 = PREVIOUS_BAR + ["calendar_gap_days"] + FOURIER
MODEL_FEATURES = PREVIOUS_BAR + ["calendar_gap_days"] + FOURIER + DAILY_LAGS + WEEKLY_LAGS

# Feature tiers: which model features each named tier feeds to a forecaster.
TIERS = {
    "tier1": TIER1,
    "tier2": TIER2,
    "tier3": TIER2,
    "tier4": TIER2,
    "tier5": DAILY_LAGS + WEEKLY_LAGS,
    "tier6": ["weekly_close_lag_1", "calendar_gap_days"] + FOURIER,
}


def tier_columns(tier: str) -> list[str]:
    if tier not in TIERS:
        raise ValueError(f"unknown feature tier {tier!r}; known: {sorted(TIERS)}")
    return list(TIERS[tier])


def _w(key: str = "symbol", time: str = "date") -> Window:
    return Window.partitionBy(key).orderBy(time)


def previous_bar(bars: DataFrame, key: str = "symbol", time: str = "date") -> DataFrame:
    """Previous row's open, high, low, volume and this row's close as target."""
    w = _w(key, time)
    return bars.select(
        key, time,
        *[F.lag(F.col(c).cast("double")).over(w).alias(f"prev_{c}")
          for c in ["open", "high", "low", "volume"]],
        F.col("close").alias("target_close"))


def daily_lag_columns(w: Window) -> list:
    return [F.lag(F.col(c).cast("double"), k).over(w).alias(f"daily_{c}_lag_{k}")
            for c in DAILY_LAG_FIELDS for k in LAGS]


def daily_lags(bars: DataFrame, key: str = "symbol", time: str = "date") -> DataFrame:
    return bars.select(key, time, *daily_lag_columns(_w(key, time)))


def calendar_gap_column(w: Window, time: str = "date"):
    """Calendar days skipped since the previous distinct trading day (0 first)."""
    day = F.to_date(time)
    prev_day = F.lag(day).over(w)
    prev_distinct = F.last(F.when(prev_day != day, prev_day), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, 0))
    gap = F.greatest(F.datediff(day, prev_distinct) - 1, F.lit(0))
    return F.coalesce(gap, F.lit(0)).cast("int")


def calendar_gap_days(bars: DataFrame, key: str = "symbol", time: str = "date") -> DataFrame:
    w = _w(key, time)
    return bars.select(key, time, calendar_gap_column(w, time).alias("calendar_gap_days"))


def fourier_time(bars: DataFrame, key: str = "symbol", time: str = "date") -> DataFrame:
    return bars.select(key, time, *fourier_terms(time))


def weekly_lags(weekly: DataFrame, key: str = "symbol", time: str = "date") -> DataFrame:
    """Weekly lags (lag k is k-1 rows back) stamped with their availability date."""
    clean = weekly.where(all_finite(WEEKLY_LAG_FIELDS))
    w = _w(key, time)
    lagged = clean.select(
        key, time,
        *[F.lag(F.col(c).cast("double"), k - 1).over(w).alias(f"weekly_{c}_lag_{k}")
          for c in WEEKLY_LAG_FIELDS for k in LAGS])
    lagged = lagged.where(all_finite(WEEKLY_LAGS))
    return lagged.select(key, weekly_available_date(time).alias("available_date"), *WEEKLY_LAGS)


def weekly_asof_join(daily: DataFrame, weekly: DataFrame, key: str = "symbol",
                     time: str = "date", weekly_time: str = "available_date") -> DataFrame:
    """Attach the newest weekly row with ``available_date <= date`` (inclusive).

    Daily and weekly rows are unioned and ordered by time, weekly first on
    ties; the newest weekly payload is carried forward to each daily row.
    Daily rows before any weekly row get nulls.
    """
    payload = [c for c in weekly.columns if c not in (key, weekly_time)]
    d_cols = [c for c in daily.columns if c not in (key, time)]
    d = daily.select(key, F.col(time).alias("__t"), F.lit(1).alias("__side"),
                     F.struct(*[F.col(c) for c in d_cols]).alias("__d"),
                     F.lit(None).cast(weekly.select(F.struct(*payload)).schema[0].dataType)
                     .alias("__w"))
    wk = weekly.select(key, F.col(weekly_time).alias("__t"), F.lit(0).alias("__side"),
                       F.lit(None).cast(daily.select(F.struct(*d_cols)).schema[0].dataType)
                       .alias("__d"),
                       F.struct(*payload).alias("__w"))
    w = (Window.partitionBy(key).orderBy("__t", "__side")
         .rowsBetween(Window.unboundedPreceding, 0))
    both = d.unionByName(wk).withColumn("__cur", F.last("__w", ignorenulls=True).over(w))
    out = both.where(F.col("__side") == 1)
    return out.select(key, F.col("__t").alias(time),
                      *[F.col("__d")[c].alias(c) for c in d_cols],
                      *[F.col("__cur")[c].alias(c) for c in payload])


def daily_feature_frame(silver: DataFrame, key: str = "symbol", time: str = "date") -> DataFrame:
    """Previous bar, calendar gap days, Fourier terms and daily lags in one window pass."""
    w = _w(key, time)
    return silver.select(
        key, time,
        *[F.lag(F.col(c).cast("double")).over(w).alias(f"prev_{c}")
          for c in ["open", "high", "low", "volume"]],
        calendar_gap_column(w, time).alias("calendar_gap_days"),
        *fourier_terms(time),
        *daily_lag_columns(w))


def model_features(silver: DataFrame, weekly_silver: DataFrame, as_of,
                   complete_only: bool = True) -> DataFrame:
    """The 53-feature table; with ``complete_only`` rows with a non-finite feature drop."""
    daily = daily_feature_frame(silver)
    joined = weekly_asof_join(daily, weekly_lags(weekly_silver))
    out = joined.select("symbol", "date",
                        F.lit(as_of).cast("timestamp").alias("created_timestamp"),
                        *MODEL_FEATURES)
    return out.where(all_finite(MODEL_FEATURES)) if complete_only else out


def close_dataset(silver: DataFrame, as_of) -> DataFrame:
    """Daily close per symbol on a Monday-Friday grid, gaps filled, first harmonic terms."""
    from barloom.operators.fills import fill_weekday_grid

    day_rows = (silver.groupBy("symbol", day_start("date").alias("ds"))
                .agg(F.max_by("close", "date").alias("y")))
    filled = fill_weekday_grid(day_rows, key="symbol", time="ds", value_cols=["y"])
    return filled.select(
        F.col("symbol").alias("unique_id"), "ds", "y",
        *fourier_terms("ds", (1,)),
        F.lit(as_of).cast("timestamp").alias("created_timestamp"),
    ).select("unique_id", "ds", "y", "month_sin_1", "month_cos_1", "day_sin_1", "day_cos_1",
             "day_of_year_sin_1", "day_of_year_cos_1", "created_timestamp")


def training_dataset(close_ds: DataFrame, features: DataFrame, tier: str = "tier2") -> DataFrame:
    """Close dataset joined to unfilled model features on series and calendar day.

    Bar times carry the exchange's midnight in UTC (04:00, 22:00, ...), while
    the close dataset is keyed by day start, so features are matched on the
    calendar day of their bar time; when a day holds two feature rows the
    later bar wins, as in the close dataset.  Rows with a null drop.
    """
    cols = tier_columns(tier)
    per_day = (features.groupBy(F.col("symbol").alias("unique_id"), day_start("date").alias("ds"))
               .agg(*[F.max_by(c, "date").alias(c) for c in cols]))
    joined = close_ds.select("unique_id", "ds", "y").join(per_day, ["unique_id", "ds"], "inner")
    return joined.dropna().dropDuplicates()


def tier_projection(features: DataFrame, tier: str) -> DataFrame:
    return features.select("symbol", "date", *tier_columns(tier))
