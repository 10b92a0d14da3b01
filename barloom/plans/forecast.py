"""Forecast jobs: pooled and per-series forecasters, tuning, intervals and the tier matrix.

Every job starts from the training frame of a feature tier (close dataset
joined to model features), split per series into training rows and the last
``h`` test rows.  Forecast outputs are long: one row per test row and model.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.operators import features as feat
from barloom.operators import next_day, pooled, series_models, splits, tuning
from barloom.operators.silver import BAR_COLUMNS
from barloom.plans import features as feature_jobs
from barloom.plans.bars import default_as_of, silver_daily, silver_weekly
from barloom.session import materialize
from barloom.sources.store import fresh_store_root

H = 120
N_WINDOWS = 5


def split_frame(spark: SparkSession, folder: str, tier: str = "tier1", h: int = H) -> DataFrame:
    """Training frame of ``tier`` with a train/test label per row (checkpointed)."""
    frame = feature_jobs.training_dataset(spark, folder, tier)
    return materialize(splits.holdout_split(frame, h))


def next_day_forecast(spark: SparkSession, folder: str, tier: str = "tier1", root: str | None = None) -> DataFrame:
    """Forecast the close of the day after each series ends, the forecast that users act on.

    A model is fitted on the whole history and stored under ``root``; the forecast comes from the
    stored one. Its regressors are those that a bar on that day would have.
    """
    root, columns = root or fresh_store_root(spark, "next_day"), feat.tier_columns(tier)
    as_of = default_as_of(spark, folder)
    silver = materialize(silver_daily(spark, folder).select(*BAR_COLUMNS))
    weekly = materialize(silver_weekly(spark, folder))
    closes = materialize(feat.close_dataset(silver, as_of))
    training = feat.training_dataset(closes, feat.model_features(silver, weekly, as_of), tier)
    model = next_day.fit_next_day(materialize(training), columns)
    if model is not None:
        model.write().save(f"{root}/model")
        model = PipelineModel.load(f"{root}/model")
    ends = next_day.series_ends(closes)
    ahead = ends.select(F.col("unique_id").alias("symbol"), F.col("ds").alias("date"))
    known = feat.model_features(silver.unionByName(ahead, allowMissingColumns=True), weekly, as_of, complete_only=False)
    known = known.join(ahead, ["symbol", "date"], "left_semi").select(
        F.col("symbol").alias("unique_id"), F.col("date").alias("ds"), *columns)
    return next_day.forecast_next_day(ends, known, columns, model)


def target_lags(spark: SparkSession, folder: str, lags=(1, 7)) -> DataFrame:
    frame = feature_jobs.training_dataset(spark, folder)
    return pooled.target_lags(frame, lags).select(
        "unique_id", "ds", "y", *[f"lag{k}" for k in lags])


def ridge_forecast(spark: SparkSession, folder: str, tier: str = "tier1", alpha: float = 1.0) -> DataFrame:
    return pooled.ridge_forecast(split_frame(spark, folder, tier), feat.tier_columns(tier), alpha=alpha)


def forest_forecast(spark: SparkSession, folder: str, tier: str = "tier1") -> DataFrame:
    return pooled.forest_forecast(split_frame(spark, folder, tier), feat.tier_columns(tier))


def boosted_forecast(spark: SparkSession, folder: str, tier: str = "tier1") -> DataFrame:
    return pooled.boosted_forecast(split_frame(spark, folder, tier), feat.tier_columns(tier))


def recursive_forecast(spark: SparkSession, folder: str, tier: str = "tier1") -> DataFrame:
    return pooled.recursive_forecast(split_frame(spark, folder, tier), feat.tier_columns(tier))


def tune_forecaster(spark: SparkSession, folder: str, tier: str = "tier1") -> DataFrame:
    return tuning.tune_forecaster(split_frame(spark, folder, tier), feat.tier_columns(tier),
                                  h=H, n_windows=N_WINDOWS)


def autoregressive_forecast(spark: SparkSession, folder: str, tier: str = "tier1") -> DataFrame:
    return series_models.autoregressive_forecast(split_frame(spark, folder, tier),
                                                 feat.tier_columns(tier))


def ets_forecast(spark: SparkSession, folder: str, tier: str = "tier1") -> DataFrame:
    return series_models.ets_forecast(split_frame(spark, folder, tier))


def theta_forecast(spark: SparkSession, folder: str, tier: str = "tier1") -> DataFrame:
    return series_models.theta_forecast(split_frame(spark, folder, tier))


def arima_forecast(spark: SparkSession, folder: str, tier: str = "tier1") -> DataFrame:
    return series_models.arima_forecast(split_frame(spark, folder, tier), feat.tier_columns(tier))


def conformal_intervals(spark: SparkSession, folder: str, tier: str = "tier1") -> DataFrame:
    """80% and 95% ridge forecast intervals from the rolling-origin fold errors."""
    split = split_frame(spark, folder, tier)
    regs = feat.tier_columns(tier)
    test = pooled.ridge_forecast(split, regs)
    folds = tuning.ridge_fold_forecasts(split, regs, h=H, n_windows=N_WINDOWS)
    return tuning.conformal_intervals(test, folds)


# Model families per tier: tiers 1 to 3 run all three families, 4 to 6 the cascade only.
MATRIX = [(t, fam) for t in ("tier1", "tier2", "tier3")
          for fam in ("pooled", "per_series", "cascade")] + \
         [(t, "cascade") for t in ("tier4", "tier5", "tier6")]


def forecast_matrix(spark: SparkSession, folder: str, pairs=None, parallelism: int = 6,
                    root: str | None = None) -> DataFrame:
    """Forecasts of every tier and family pair, tagged for the leaderboard.

    Model fits happen while each pair's plan is built; pairs are built on a
    few driver threads so their Spark jobs run side by side.  Fitted tree models
    are stored under ``root``, in a folder for each tier.
    """
    from concurrent.futures import ThreadPoolExecutor

    from barloom.plans import cascade as cascade_jobs

    pairs, root = list(pairs or MATRIX), root or fresh_store_root(spark, "forecast_matrix")
    splits_by_tier = {t: split_frame(spark, folder, t) for t in sorted({t for t, _ in pairs})}

    def build(pair):
        tier, family = pair
        split = splits_by_tier[tier]
        regs = feat.tier_columns(tier)
        if family == "pooled":
            fc = pooled.ridge_forecast(split, regs).unionByName(
                pooled.forest_forecast(split, regs, models=f"{root}/{tier}")).unionByName(
                pooled.boosted_forecast(split, regs, models=f"{root}/{tier}"))
        elif family == "per_series":
            fc = (series_models.autoregressive_forecast(split, regs)
                  .unionByName(series_models.ets_forecast(split))
                  .unionByName(series_models.theta_forecast(split))
                  .unionByName(series_models.arima_forecast(split, regs)))
        else:
            fc = cascade_jobs.cascade_from_split(split, tier)
        return fc.select(F.lit(tier).alias("tier"), F.lit(family).alias("family"),
                         "unique_id", "ds", "model", "y", "yhat")

    with ThreadPoolExecutor(parallelism) as pool:
        outs = list(pool.map(build, pairs))
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    return out
