"""Train/test splits and rolling-origin validation folds per series.

Positions are counted from the end of each series with a descending
``row_number`` per series, so every split is one window pass and no series
is collected anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _back_index(key: str, time: str):
    return F.row_number().over(Window.partitionBy(key).orderBy(F.col(time).desc())) - 1


def holdout_split(frame: DataFrame, h: int = 120, key: str = "unique_id",
                  time: str = "ds") -> DataFrame:
    """The last ``h`` rows of each series are 'test', the rest 'train'."""
    back = _back_index(key, time)
    return frame.withColumn("split", F.when(back < h, "test").otherwise("train"))


def validation_tail(train: DataFrame, h: int = 120, n_windows: int = 5,
                    key: str = "unique_id", time: str = "ds") -> DataFrame:
    """The last ``h * n_windows`` training rows of each series."""
    back = _back_index(key, time)
    return train.withColumn("__b", back).where(F.col("__b") < h * n_windows).select(key, time, "y")


def rolling_origin_folds(train: DataFrame, h: int = 120, n_windows: int = 5,
                         key: str = "unique_id", time: str = "ds") -> DataFrame:
    """Expanding-window folds: fold f validates the f-th of the last n blocks of h rows.

    Fold 1 is the earliest.  A fold exists for a series only when the series
    holds the whole validation block; its training rows are all earlier rows.
    """
    w_all = Window.partitionBy(key)
    rows = (train.withColumn("__b", _back_index(key, time))
                 .withColumn("__n", F.count(F.lit(1)).over(w_all)))
    folds = rows.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(n_windows))))
    end = (F.lit(n_windows) - F.col("fold")) * h
    kept = folds.where((F.col("__b") >= end) & (F.col("__n") >= end + h))
    role = F.when(F.col("__b") < end + h, "valid").otherwise("train")
    return kept.withColumn("role", role).drop("__b", "__n")
