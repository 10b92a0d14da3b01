"""Jobs from landed fetches to silver bars, marts, indicators and gap signals.

Each job takes the SparkSession and the folder holding the landed tables and
returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barloom.operators import gaps, indicators, marts, silver, symbols
from barloom.session import materialize
from barloom.sources import landed
from barloom.sources import store as st
from barloom.sources.store import fresh_store_root


def default_as_of(spark: SparkSession, folder: str) -> dt.datetime:
    """Audit time of a run: the latest landed batch time, so reruns repeat."""
    row = landed.read_bar_fetches(spark, folder).agg(F.max("_ingested_at")).first()
    return row[0] or dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def silver_daily(spark: SparkSession, folder: str) -> DataFrame:
    return silver.silver_bars(landed.read_bar_fetches(spark, folder))


def silver_weekly(spark: SparkSession, folder: str) -> DataFrame:
    return silver.silver_bars(landed.read_weekly_bar_fetches(spark, folder))


def silver_daily_bars(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the validated silver daily table, one row per (symbol, date), and read it back."""
    return write_silver(landed.read_bar_fetches(spark, folder), root or fresh_store_root(spark, "silver_daily"))


def silver_weekly_bars(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the validated silver weekly table, one row per (symbol, date), and read it back."""
    return write_silver(landed.read_weekly_bar_fetches(spark, folder), root or fresh_store_root(spark, "silver_weekly"))


def write_silver(fetches: DataFrame, root: str) -> DataFrame:
    """Load silver bars into ``root`` and return the table.

    Beside the table lie ``quarantine``, which gathers the rule failures of every batch that any load
    rejected, and ``loads`` with the row counts of each load (``silver.LOAD_COUNTS``).
    """
    spark, batch = fetches.sparkSession, silver.BATCH
    seen, written = Observation(), Observation()
    grouped = materialize(silver.group_batch_keys(silver.standardize_bars(
        fetches.observe(seen, F.count(F.lit(1)).alias("rows")))))
    kept = grouped.agg(F.sum(F.size("variants"))).first()[0] or 0
    failures = silver.grouped_failures(grouped)
    stored = st.read_current(spark, f"{root}/quarantine")
    if stored is not None:  # a batch judged again counts as it stands now
        failures = failures.unionByName(stored.join(grouped.select(batch).distinct(), batch, "left_anti"))
    st.write_snapshot(failures, f"{root}/quarantine")
    bars = silver.bars_of(silver.accepted_groups(grouped)).observe(written, F.count(F.lit(1)).alias("rows"))
    version = st.write_snapshot(bars, f"{root}/bars")
    counts = (version, seen.get["rows"], written.get["rows"], seen.get["rows"] - kept)
    st.write_snapshot(spark.createDataFrame([counts], silver.LOAD_COUNTS), f"{root}/loads")
    return spark.read.parquet(st.snapshot_path(f"{root}/bars", version))


def bar_version_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write every version of each daily bar with the time it was valid, and read the table back."""
    root = root or fresh_store_root(spark, "bar_versions")
    version = st.write_snapshot(silver.bar_versions(landed.read_bar_fetches(spark, folder)), root)
    return spark.read.parquet(st.snapshot_path(root, version))


def reconcile_weekly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Which weekly bars are partial or stale, judged by the daily bars of their week?"""
    return silver.reconcile_weeks(silver_daily(spark, folder), silver_weekly(spark, folder))


def bar_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch and rule: rows breaking the silver rules."""
    return silver.rejected_batches(landed.read_bar_fetches(spark, folder))


def fetch_batch_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One audit row per landed daily fetch batch."""
    return silver.fetch_batch_profile(landed.read_bar_fetches(spark, folder))


def daily_mart(spark: SparkSession, folder: str) -> DataFrame:
    return marts.daily_mart(silver_daily(spark, folder))


def weekly_bar_view(spark: SparkSession, folder: str) -> DataFrame:
    return marts.weekly_bar_view(silver_weekly(spark, folder))


def weekly_mart(spark: SparkSession, folder: str) -> DataFrame:
    return marts.weekly_mart(silver_weekly(spark, folder))


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    return marts.table_profile(silver_daily(spark, folder))


def normalize_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return symbols.normalize_symbols(landed.read_table(spark, folder, landed.WATCHLIST))


def missing_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return symbols.missing_symbols(normalize_symbols(spark, folder), silver_daily(spark, folder))


def _bars(spark: SparkSession, folder: str) -> DataFrame:
    return silver_daily(spark, folder).select(
        "symbol", "date", "open", "high", "low", "close",
        F.col("volume").cast("double").alias("volume"))


def moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    out = indicators.moving_averages(_bars(spark, folder))
    return out.select("symbol", "date", "SMA_Short", "SMA_Long", "Vol_SMA")


def prior_range(spark: SparkSession, folder: str) -> DataFrame:
    out = indicators.prior_range(_bars(spark, folder))
    return out.select("symbol", "date", "Range_high", "Range_low")


def rsi_14(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.rsi_column(_bars(spark, folder))


def adx_14(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.adx_column(_bars(spark, folder))


def true_range_atr(spark: SparkSession, folder: str) -> DataFrame:
    out = indicators.true_range_atr(_bars(spark, folder))
    return out.select("symbol", "date", "tr", "atr")


def indicator_features(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    as_of = as_of if as_of is not None else default_as_of(spark, folder)
    return indicators.indicator_features(silver_daily(spark, folder), as_of)


def write_indicator_features(spark: SparkSession, folder: str, as_of=None, root: str | None = None) -> DataFrame:
    """Write the indicator feature table and read it back."""
    root = root or fresh_store_root(spark, "indicator_features")
    version = st.write_snapshot(indicator_features(spark, folder, as_of), root)
    return spark.read.parquet(st.snapshot_path(root, version))


def gap_conditions(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    out = gaps.gap_conditions(indicator_features(spark, folder, as_of))
    return out.select("symbol", "date", *gaps.FLAGS)


def gap_signals(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """The flagship job: which symbols gapped, on which days, and what kind of gap."""
    return gaps.gap_signals(indicator_features(spark, folder, as_of))


def gap_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return gaps.gap_type_counts(gap_signals(spark, folder))


def gap_targets(spark: SparkSession, folder: str) -> DataFrame:
    return gaps.gap_targets(gap_signals(spark, folder))


def incremental_bar_merge(spark: SparkSession, folder: str, cutoff=None,
                          root: str | None = None) -> DataFrame:
    """Silver daily bars kept current by merging batches landed after ``cutoff``.

    The table is first built from batches up to ``cutoff`` (by default the
    median batch time) and later batches are merged into it in groups; the
    result equals ``silver_daily_bars`` over all batches, plus the winning
    row's ``_ingested_at``.
    """
    from barloom.streaming.bar_merge import incremental_silver

    fetches = landed.read_bar_fetches(spark, folder)
    if cutoff is None:
        cutoff = (fetches.select(silver.BATCH).distinct()
                  .agg(F.percentile_approx(F.unix_micros(silver.BATCH), 0.5).alias("m"))
                  .select(F.timestamp_micros("m")).first()[0])
    root = root or fresh_store_root(spark, "silver_merge")
    return incremental_silver(fetches, root, cutoff)


INCREMENTAL_BAR_MERGE_SQL = "WITH " + silver.silver_cte() + """
SELECT symbol, date, open, high, low, close, volume, year, month, day, _ingested_at FROM silver"""
