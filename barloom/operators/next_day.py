"""Forecast each series' next close with one model over all series.

The model sees moves relative to the last close, not price levels, so cheap and dear symbols
count alike. It is a pipeline of Spark's own stages, which stores and loads itself whole.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows back to the closes that a forecast starts from.
LAGS = (1, 7)
#: The largest move from one day to the next that is learned or forecast; splits go further.
LARGEST_MOVE = 0.5


def limited(move: Column) -> Column:
    return F.when(~F.isnan(move), F.greatest(F.least(move, F.lit(LARGEST_MOVE)), F.lit(-LARGEST_MOVE)))


def relative_features(rows: DataFrame, regressors: list[str]) -> DataFrame:
    """``unique_id``, ``ds``, the last close, and every regressor on a scale of its own kind.

    Prices are moves from the last close, volumes logarithms; calendar terms stay as they are.
    ``rows`` has the closes before each row in ``lag1`` and ``lag7``.
    """
    last = F.when(F.col("lag1") > 0, F.col("lag1"))

    def scaled(name: str) -> Column:
        value = F.col(name).cast("double")
        if "volume" in name:
            return F.log1p(F.greatest(value, F.lit(0.0)))
        return limited(value / last - 1) if name.endswith(("open", "high", "low")) or "_lag_" in name else value

    week = limited(last / F.when(F.col("lag7") > 0, F.col("lag7")) - 1)
    return rows.select("unique_id", "ds", *[c for c in ("y", "lag1") if c in rows.columns],
                       week.alias("past_move"), *[scaled(name).alias(name) for name in regressors])


def fit_next_day(training: DataFrame, regressors: list[str], ridge: float = 1e-4) -> PipelineModel | None:
    """Fit the day-to-day move on every row that has a close before it; None without such rows."""
    order = Window.partitionBy("unique_id").orderBy("ds")
    lagged = training.select("*", *[F.lag("y", k).over(order).alias(f"lag{k}") for k in LAGS])
    rows = relative_features(lagged, regressors).withColumn("move", limited(F.col("y") / F.col("lag1") - 1)) \
        .dropna(subset=["move", "past_move"])
    if rows.isEmpty():
        return None
    names = ["past_move", *regressors]
    filled = [f"{name}_filled" for name in names]
    return Pipeline(stages=[
        Imputer(inputCols=names, outputCols=filled), VectorAssembler(inputCols=filled, outputCol="features"),
        LinearRegression(labelCol="move", regParam=ridge, predictionCol="predicted")]).fit(rows)


def next_weekday(day: Column) -> Column:
    """The first Monday-to-Friday day after ``day``."""
    return F.timestamp_add("DAY", F.when(F.weekday(day) >= 4, 7 - F.weekday(day)).otherwise(1), day)


def series_ends(close_dataset: DataFrame) -> DataFrame:
    """Per series its last close, the one six rows earlier, and the day to forecast."""
    order = Window.partitionBy("unique_id").orderBy("ds")
    back = close_dataset.select("unique_id", "ds", "y", F.lag("y", LAGS[1] - 1).over(order).alias("lag7"))
    last = back.groupBy("unique_id").agg(F.max_by(F.struct("ds", "y", "lag7"), "ds").alias("l"))
    return last.select("unique_id", next_weekday(F.col("l.ds")).alias("ds"), F.col("l.y").alias("lag1"), "l.lag7")


def forecast_next_day(ends: DataFrame, features: DataFrame, regressors: list[str],
                      model: PipelineModel | None) -> DataFrame:
    """``last_y`` and ``yhat`` of every series; without a model the last close is the forecast."""
    if model is None:
        return ends.select("unique_id", "ds", F.col("lag1").alias("last_y"), F.col("lag1").alias("yhat"))
    rows = relative_features(ends.join(features, ["unique_id", "ds"], "left"), regressors)
    move = F.coalesce(limited(F.col("predicted")), F.lit(0.0))
    return model.transform(rows).select("unique_id", "ds", F.col("lag1").alias("last_y"),
                                        (F.col("lag1") * (1 + move)).alias("yhat"))
