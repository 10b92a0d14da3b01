"""Snapshot tables: the feature store history, lookup copies and silver tables.

A stored table is a folder of numbered snapshots ``<root>/v=<n>``; the newest
snapshot is the table.  Writers never overwrite a path that is being read:
each publish writes snapshot ``n + 1`` from a plan that reads snapshot ``n``,
which also cuts the lineage.  A write either lands whole or leaves ``n`` as
the current snapshot, so a lost executor or a stopped job loses nothing.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom.session import checkpoint_root

_SNAPSHOT = re.compile(r"^v=(\d+)$")


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def list_snapshots(spark: SparkSession, root: str) -> list[int]:
    fs, jpath = hadoop_fs(spark, root)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        m = _SNAPSHOT.match(name)
        if m and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                status.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def current_version(spark: SparkSession, root: str) -> int | None:
    versions = list_snapshots(spark, root)
    return versions[-1] if versions else None


def snapshot_path(root: str, version: int) -> str:
    return os.path.join(root, f"v={version:06d}")


def read_current(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame | None:
    """The current snapshot, or an empty typed frame (or None) when absent."""
    version = current_version(spark, root)
    if version is None:
        if schema is None:
            return None
        return spark.createDataFrame([], schema)
    return spark.read.parquet(snapshot_path(root, version))


def write_snapshot(df: DataFrame, root: str, bucket_col: str | None = None,
                   buckets: int | None = None) -> int:
    """Write ``df`` as the next snapshot of ``root`` and return its version.

    With ``bucket_col`` the rows are hash-partitioned on it first, so each
    symbol's rows land in one file set and later per-symbol reads stay local.
    """
    spark = df.sparkSession
    version = next_free_version(spark, root)
    out = df
    if bucket_col is not None:
        n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        out = out.repartition(n, bucket_col)
    out.write.mode("errorifexists").parquet(snapshot_path(root, version))
    return version


def fresh_store_root(spark: SparkSession, name: str) -> str:
    """A new store folder under the cluster's shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/store/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return fs.exists(jpath)


def next_free_version(spark: SparkSession, root: str) -> int:
    """The next snapshot's number; what a stopped write left behind keeps its own."""
    version = (current_version(spark, root) or 0) + 1
    while path_exists(spark, snapshot_path(root, version)):
        version += 1
    return version


def evolve_schema(df: DataFrame, target: StructType) -> DataFrame:
    """Add missing target columns as typed nulls and drop retired ones."""
    present = set(df.columns)
    cols = []
    for field in target.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
