"""Jobs building model features, the close dataset and training frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barloom.functions.calendar import day_start
from barloom.operators import features as feat
from barloom.operators import fills, splits
from barloom.operators.silver import silver_cte
from barloom.plans.bars import default_as_of, silver_daily, silver_weekly


def previous_bar(spark: SparkSession, folder: str) -> DataFrame:
    return feat.previous_bar(silver_daily(spark, folder))


def daily_lags(spark: SparkSession, folder: str) -> DataFrame:
    return feat.daily_lags(silver_daily(spark, folder))


def weekly_lags(spark: SparkSession, folder: str) -> DataFrame:
    return feat.weekly_lags(silver_weekly(spark, folder))


def calendar_gap_days(spark: SparkSession, folder: str) -> DataFrame:
    return feat.calendar_gap_days(silver_daily(spark, folder))


def fourier_time(spark: SparkSession, folder: str) -> DataFrame:
    return feat.fourier_time(silver_daily(spark, folder))


def model_features(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    as_of = as_of if as_of is not None else default_as_of(spark, folder)
    return feat.model_features(silver_daily(spark, folder), silver_weekly(spark, folder), as_of)


def close_dataset(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    as_of = as_of if as_of is not None else default_as_of(spark, folder)
    return feat.close_dataset(silver_daily(spark, folder), as_of)


def training_dataset(spark: SparkSession, folder: str, tier: str = "tier2") -> DataFrame:
    as_of = default_as_of(spark, folder)
    return feat.training_dataset(close_dataset(spark, folder, as_of),
                                 model_features(spark, folder, as_of), tier)


def tier_projection(spark: SparkSession, folder: str, tier: str = "tier1") -> DataFrame:
    return feat.tier_projection(model_features(spark, folder), tier)


def fill_for_store(spark: SparkSession, folder: str) -> DataFrame:
    """Model features on the weekday grid, as the store receives them."""
    as_of = default_as_of(spark, folder)
    return fills.fill_for_store(model_features(spark, folder, as_of), as_of)


def fill_for_training(spark: SparkSession, folder: str, tier: str = "tier2") -> DataFrame:
    """The training frame on the weekday grid with synthetic rows marked."""
    return fills.fill_for_training(training_dataset(spark, folder, tier), feat.tier_columns(tier))


def fill_bars_before_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Daily bars filled on the weekday grid, then previous-bar, lag, calendar and weekly features."""
    filled = fills.fill_bars(silver_daily(spark, folder))
    w = Window.partitionBy("symbol").orderBy("date")
    daily = filled.select(
        "symbol", "date", "synthetic", "missing_weekdays",
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in ["open", "high", "low", "volume"]],
        *feat.fourier_terms("date"),
        *feat.daily_lag_columns(w))
    # Filled days start at midnight, so weekly rows have to count from the start of their day.
    weekly = feat.weekly_lags(silver_weekly(spark, folder)).withColumn("available_date", day_start("available_date"))
    return feat.weekly_asof_join(daily, weekly)


def holdout_split(spark: SparkSession, folder: str, h: int = 120) -> DataFrame:
    return splits.holdout_split(training_dataset(spark, folder), h).select(
        "unique_id", "ds", "split")


def validation_tail(spark: SparkSession, folder: str, h: int = 120, n_windows: int = 5) -> DataFrame:
    train = splits.holdout_split(training_dataset(spark, folder), h).where("split = 'train'")
    return splits.validation_tail(train, h, n_windows)


def rolling_origin_folds(spark: SparkSession, folder: str, h: int = 120,
                         n_windows: int = 5) -> DataFrame:
    train = splits.holdout_split(training_dataset(spark, folder), h).where("split = 'train'")
    return splits.rolling_origin_folds(train, h, n_windows).select("fold", "unique_id", "ds", "role")


# DuckDB statements of the feature jobs, used as oracles by the tests.  The
# audit time is the latest landed batch time, as in ``default_as_of``.
_FEATURE_CTES = "WITH " + silver_cte() + ", " + silver_cte("weekly_bar_fetches", "wsilver") + """,
daily AS (
  SELECT symbol, date,
    CAST(lag(open) OVER w AS DOUBLE) AS prev_open, CAST(lag(high) OVER w AS DOUBLE) AS prev_high,
    CAST(lag(low) OVER w AS DOUBLE) AS prev_low, CAST(lag(volume) OVER w AS DOUBLE) AS prev_volume,
    close AS target_close,
    sin(2*pi()*1*month(date)/12) AS month_sin_1, sin(2*pi()*2*month(date)/12) AS month_sin_2,
    cos(2*pi()*1*month(date)/12) AS month_cos_1, cos(2*pi()*2*month(date)/12) AS month_cos_2,
    sin(2*pi()*1*day(date)/31) AS day_sin_1, sin(2*pi()*2*day(date)/31) AS day_sin_2,
    cos(2*pi()*1*day(date)/31) AS day_cos_1, cos(2*pi()*2*day(date)/31) AS day_cos_2,
    sin(2*pi()*1*dayofyear(date)/366) AS day_of_year_sin_1,
    sin(2*pi()*2*dayofyear(date)/366) AS day_of_year_sin_2,
    cos(2*pi()*1*dayofyear(date)/366) AS day_of_year_cos_1,
    cos(2*pi()*2*dayofyear(date)/366) AS day_of_year_cos_2,
    CAST(lag(open, 1) OVER w AS DOUBLE) AS daily_open_lag_1, CAST(lag(open, 2) OVER w AS DOUBLE) AS daily_open_lag_2,
    CAST(lag(open, 3) OVER w AS DOUBLE) AS daily_open_lag_3, CAST(lag(open, 4) OVER w AS DOUBLE) AS daily_open_lag_4,
    CAST(lag(high, 1) OVER w AS DOUBLE) AS daily_high_lag_1, CAST(lag(high, 2) OVER w AS DOUBLE) AS daily_high_lag_2,
    CAST(lag(high, 3) OVER w AS DOUBLE) AS daily_high_lag_3, CAST(lag(high, 4) OVER w AS DOUBLE) AS daily_high_lag_4,
    CAST(lag(low, 1) OVER w AS DOUBLE) AS daily_low_lag_1, CAST(lag(low, 2) OVER w AS DOUBLE) AS daily_low_lag_2,
    CAST(lag(low, 3) OVER w AS DOUBLE) AS daily_low_lag_3, CAST(lag(low, 4) OVER w AS DOUBLE) AS daily_low_lag_4,
    CAST(lag(volume, 1) OVER w AS DOUBLE) AS daily_volume_lag_1, CAST(lag(volume, 2) OVER w AS DOUBLE) AS daily_volume_lag_2,
    CAST(lag(volume, 3) OVER w AS DOUBLE) AS daily_volume_lag_3, CAST(lag(volume, 4) OVER w AS DOUBLE) AS daily_volume_lag_4
  FROM silver WINDOW w AS (PARTITION BY symbol ORDER BY date)
), days AS (
  SELECT symbol, d, CAST(greatest(coalesce(datediff('day', lag(d) OVER (PARTITION BY symbol ORDER BY d), d) - 1, 0), 0) AS INTEGER) AS calendar_gap_days
  FROM (SELECT DISTINCT symbol, CAST(date AS DATE) AS d FROM silver)
), gapdays AS (
  SELECT s.symbol, s.date, g.calendar_gap_days FROM silver s JOIN days g
  ON s.symbol = g.symbol AND CAST(s.date AS DATE) = g.d
), wlags AS (
  SELECT symbol, date + to_days(CAST((((5 - isodow(date)) % 7) + 7) % 7 + 3 AS INTEGER)) AS available_date,
    lag(open, 0) OVER w AS weekly_open_lag_1, lag(open, 1) OVER w AS weekly_open_lag_2,
    lag(open, 2) OVER w AS weekly_open_lag_3, lag(open, 3) OVER w AS weekly_open_lag_4,
    lag(high, 0) OVER w AS weekly_high_lag_1, lag(high, 1) OVER w AS weekly_high_lag_2,
    lag(high, 2) OVER w AS weekly_high_lag_3, lag(high, 3) OVER w AS weekly_high_lag_4,
    lag(low, 0) OVER w AS weekly_low_lag_1, lag(low, 1) OVER w AS weekly_low_lag_2,
    lag(low, 2) OVER w AS weekly_low_lag_3, lag(low, 3) OVER w AS weekly_low_lag_4,
    lag(close, 0) OVER w AS weekly_close_lag_1, lag(close, 1) OVER w AS weekly_close_lag_2,
    lag(close, 2) OVER w AS weekly_close_lag_3, lag(close, 3) OVER w AS weekly_close_lag_4,
    CAST(lag(volume, 0) OVER w AS DOUBLE) AS weekly_volume_lag_1, CAST(lag(volume, 1) OVER w AS DOUBLE) AS weekly_volume_lag_2,
    CAST(lag(volume, 2) OVER w AS DOUBLE) AS weekly_volume_lag_3, CAST(lag(volume, 3) OVER w AS DOUBLE) AS weekly_volume_lag_4
  FROM wsilver WINDOW w AS (PARTITION BY symbol ORDER BY date)
), wl AS (
  SELECT * FROM wlags WHERE weekly_open_lag_4 IS NOT NULL
), mf_all AS (
  SELECT d.symbol, d.date,
    (SELECT max(_ingested_at) FROM bar_fetches) AS created_timestamp,
    d.prev_open, d.prev_high, d.prev_low, d.prev_volume, g.calendar_gap_days,
    d.month_sin_1, d.month_sin_2, d.month_cos_1, d.month_cos_2, d.day_sin_1, d.day_sin_2,
    d.day_cos_1, d.day_cos_2, d.day_of_year_sin_1, d.day_of_year_sin_2, d.day_of_year_cos_1,
    d.day_of_year_cos_2,
    d.daily_open_lag_1, d.daily_open_lag_2, d.daily_open_lag_3, d.daily_open_lag_4,
    d.daily_high_lag_1, d.daily_high_lag_2, d.daily_high_lag_3, d.daily_high_lag_4,
    d.daily_low_lag_1, d.daily_low_lag_2, d.daily_low_lag_3, d.daily_low_lag_4,
    d.daily_volume_lag_1, d.daily_volume_lag_2, d.daily_volume_lag_3, d.daily_volume_lag_4,
    w.weekly_open_lag_1, w.weekly_open_lag_2, w.weekly_open_lag_3, w.weekly_open_lag_4,
    w.weekly_high_lag_1, w.weekly_high_lag_2, w.weekly_high_lag_3, w.weekly_high_lag_4,
    w.weekly_low_lag_1, w.weekly_low_lag_2, w.weekly_low_lag_3, w.weekly_low_lag_4,
    w.weekly_close_lag_1, w.weekly_close_lag_2, w.weekly_close_lag_3, w.weekly_close_lag_4,
    w.weekly_volume_lag_1, w.weekly_volume_lag_2, w.weekly_volume_lag_3, w.weekly_volume_lag_4
  FROM daily d JOIN gapdays g ON d.symbol = g.symbol AND d.date = g.date
  ASOF LEFT JOIN wl w ON d.symbol = w.symbol AND d.date >= w.available_date
), mf AS (
  SELECT * FROM mf_all WHERE COLUMNS(* EXCLUDE (symbol, date, created_timestamp)) IS NOT NULL
), cday AS (
  SELECT symbol AS unique_id, CAST(CAST(date AS DATE) AS TIMESTAMP) AS ds, arg_max(close, date) AS y
  FROM silver WHERE isodow(date) <= 5 GROUP BY 1, 2
), cgrid AS (
  SELECT unique_id, CAST(g.d AS TIMESTAMP) AS ds FROM (
    SELECT unique_id, unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY)) AS d
    FROM cday GROUP BY unique_id) g WHERE isodow(g.d) <= 5
), cfill AS (
  SELECT g.unique_id, g.ds, coalesce(
      last_value(c.y IGNORE NULLS) OVER (PARTITION BY g.unique_id ORDER BY g.ds ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
      first_value(c.y IGNORE NULLS) OVER (PARTITION BY g.unique_id ORDER BY g.ds ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS y
  FROM cgrid g LEFT JOIN cday c ON g.unique_id = c.unique_id AND g.ds = c.ds
), close_ds AS (
  SELECT unique_id, ds, y,
    sin(2*pi()*month(ds)/12) AS month_sin_1, cos(2*pi()*month(ds)/12) AS month_cos_1,
    sin(2*pi()*day(ds)/31) AS day_sin_1, cos(2*pi()*day(ds)/31) AS day_cos_1,
    sin(2*pi()*dayofyear(ds)/366) AS day_of_year_sin_1, cos(2*pi()*dayofyear(ds)/366) AS day_of_year_cos_1,
    (SELECT max(_ingested_at) FROM bar_fetches) AS created_timestamp
  FROM cfill
), mf_day AS (
  SELECT symbol, CAST(CAST(date AS DATE) AS TIMESTAMP) AS ds,
         arg_max(struct_pack(prev_open, prev_high, prev_low, prev_volume, calendar_gap_days,
             month_sin_1, month_sin_2, month_cos_1, month_cos_2, day_sin_1, day_sin_2, day_cos_1,
             day_cos_2, day_of_year_sin_1, day_of_year_sin_2, day_of_year_cos_1,
             day_of_year_cos_2), date) AS f
  FROM mf GROUP BY 1, 2
), train AS (
  SELECT DISTINCT c.unique_id, c.ds, c.y, UNNEST(m.f)
  FROM close_ds c JOIN mf_day m ON c.unique_id = m.symbol AND c.ds = m.ds
  WHERE c.y IS NOT NULL
), split AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY unique_id ORDER BY ds DESC) <= 120
                 THEN 'test' ELSE 'train' END AS split
  FROM train
)"""

PREVIOUS_BAR_SQL = _FEATURE_CTES + """
SELECT symbol, date, prev_open, prev_high, prev_low, prev_volume, target_close FROM daily"""

DAILY_LAGS_SQL = _FEATURE_CTES + """
SELECT symbol, date, COLUMNS('daily_.*') FROM daily"""

WEEKLY_LAGS_SQL = _FEATURE_CTES + """
SELECT * FROM wl"""

CALENDAR_GAP_DAYS_SQL = _FEATURE_CTES + """
SELECT symbol, date, calendar_gap_days FROM gapdays"""

FOURIER_TIME_SQL = _FEATURE_CTES + """
SELECT symbol, date, COLUMNS('(month|day|day_of_year)_(sin|cos)_[12]') FROM daily"""

MODEL_FEATURES_SQL = _FEATURE_CTES + """
SELECT * FROM mf"""

CLOSE_DATASET_SQL = _FEATURE_CTES + """
SELECT * FROM close_ds"""

TRAINING_DATASET_SQL = _FEATURE_CTES + """
SELECT * FROM train"""

TIER_PROJECTION_SQL = _FEATURE_CTES + """
SELECT symbol, date, prev_open, prev_high, prev_low, prev_volume FROM mf"""

HOLDOUT_SPLIT_SQL = _FEATURE_CTES + """
SELECT unique_id, ds, split FROM split"""

VALIDATION_TAIL_SQL = _FEATURE_CTES + """
SELECT unique_id, ds, y FROM split WHERE split = 'train'
QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY ds DESC) <= 600"""

ROLLING_ORIGIN_FOLDS_SQL = _FEATURE_CTES + """, tr AS (
  SELECT unique_id, ds, row_number() OVER (PARTITION BY unique_id ORDER BY ds DESC) - 1 AS back
  FROM split WHERE split = 'train'
), folds AS (SELECT unnest(range(1, 6)) AS fold)
SELECT f.fold, t.unique_id, t.ds,
       CASE WHEN t.back >= (5 - f.fold) * 120 AND t.back < (6 - f.fold) * 120 THEN 'valid' ELSE 'train' END AS role
FROM tr t, folds f
WHERE t.back >= (5 - f.fold) * 120
  AND t.unique_id IN (SELECT unique_id FROM tr GROUP BY unique_id HAVING count(*) >= (6 - f.fold) * 120)"""
