"""Feature lookups: newest row per entity, point-in-time as-of joins, key lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_rows(features: DataFrame, key: str = "symbol", time: str = "date",
                created: str = "created_timestamp") -> DataFrame:
    """Per entity the row with the greatest time, ties to the newest audit time."""
    cols = features.columns
    best = features.groupBy(key).agg(
        F.max_by(F.struct(*cols), F.struct(time, created)).alias("r"))
    return best.select(*[F.col("r")[c].alias(c) for c in cols])


def point_in_time(entities: DataFrame, features: DataFrame, feature_cols: list[str],
                  entity_key: str = "unique_id", entity_time: str = "ds",
                  feature_key: str = "symbol", feature_time: str = "date",
                  created: str = "created_timestamp", ttl_days: int = 3650) -> DataFrame:
    """For each entity row, the newest feature row at or before its time, within a TTL.

    Entity and feature rows are unioned per key and ordered by time with
    feature rows first on ties (newest audit time last), and the last feature
    row seen is carried forward.  Beyond the time to live the features are
    null.  This is a per-key sort, never a product of entity and feature rows.
    """
    payload = F.struct(F.col(feature_time).alias("feature_date"), *[F.col(c) for c in feature_cols])
    ptype = features.select(payload.alias("p")).schema["p"].dataType
    f = features.select(F.col(feature_key).alias("__k"), F.col(feature_time).alias("__t"),
                        F.lit(0).alias("__side"), F.col(created).alias("__c"),
                        payload.alias("__p"))
    e = entities.select(F.col(entity_key).alias("__k"), F.col(entity_time).alias("__t"),
                        F.lit(1).alias("__side"), F.lit(None).cast("timestamp").alias("__c"),
                        F.lit(None).cast(ptype).alias("__p"))
    w = (Window.partitionBy("__k").orderBy("__t", "__side", "__c")
         .rowsBetween(Window.unboundedPreceding, 0))
    both = f.unionByName(e).withColumn("__cur", F.last("__p", ignorenulls=True).over(w))
    rows = both.where(F.col("__side") == 1)
    fresh = F.col("__cur.feature_date") >= F.col("__t") - F.make_dt_interval(days=F.lit(ttl_days))
    cur = F.when(fresh, F.col("__cur"))
    return rows.select(F.col("__k").alias(entity_key), F.col("__t").alias(entity_time),
                       cur["feature_date"].alias("feature_date"),
                       *[cur[c].alias(c) for c in feature_cols])


def lookup_by_key(keys: DataFrame, snapshot: DataFrame, key: str = "symbol") -> DataFrame:
    """Left lookup: one row per requested key, unknown keys get nulls."""
    return keys.select(key).distinct().join(snapshot, key, "left")
