"""Readers for landed tables.

Each landed table is one Parquet dataset ``<folder>/<name>.parquet``.  Readers
return lazy DataFrames; callers select columns and filter, and Catalyst pushes
both into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BAR_FETCHES = "bar_fetches"
WEEKLY_BAR_FETCHES = "weekly_bar_fetches"
INTRADAY_BARS = "intraday_bars"
HOLDER_PAYLOADS = "holder_payloads"
WATCHLIST = "watchlist"
TRACKING_RUNS = "tracking_runs"
RUN_PREDICTIONS = "run_predictions"
RUN_ARTIFACTS = "run_artifacts"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read a whole layer table by name from ``folder``."""
    return spark.read.format(fmt).load(table_path(folder, name))


def read_bar_fetches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, BAR_FETCHES)


def read_weekly_bar_fetches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, WEEKLY_BAR_FETCHES)


def read_intraday_bars(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, INTRADAY_BARS)
