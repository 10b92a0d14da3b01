"""Query-layer views and marts over the silver bars.

These are projections and one grouped aggregate; each is a single narrow
stage except ``daily_mart`` (one shuffle on symbol and calendar day, with
partial aggregation before it) and ``table_profile`` (global aggregate).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.silver import silver_cte


def weekly_bar_view(weekly_silver: DataFrame) -> DataFrame:
    """Silver weekly bars plus the ISO-8601 week number of the bar's day."""
    return weekly_silver.withColumn("week_of_year", F.weekofyear("date"))


def weekly_mart(weekly_silver: DataFrame) -> DataFrame:
    """A projection keyed by week start date; year is the calendar year (not ISO)."""
    return weekly_silver.select(
        "symbol",
        F.year("date").alias("year"),
        F.weekofyear("date").alias("week_of_year"),
        F.to_date("date").alias("week_start_date"),
        "open", "high", "low", "close", "volume",
    )


def daily_mart(silver: DataFrame) -> DataFrame:
    """Per symbol and calendar day: range, mean open and close, volume, bar count."""
    day = F.to_date("date").alias("trading_date")
    agg = silver.groupBy("symbol", day).agg(
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.avg("open").alias("avg_open"),
        F.avg("close").alias("avg_close"),
        F.sum("volume").cast("bigint").alias("total_volume"),
        F.count(F.lit(1)).alias("bar_count"),
    )
    return agg.select(
        "symbol",
        F.year("trading_date").alias("year"),
        F.month("trading_date").alias("month"),
        F.dayofmonth("trading_date").alias("day"),
        "trading_date", "low", "high", "avg_open", "avg_close", "total_volume", "bar_count",
    )


def table_profile(silver: DataFrame) -> DataFrame:
    """Exactly one row: rows, distinct symbols (sorted by code point), time span.

    ``collect_set`` aggregates partially, so each task sends only its distinct
    symbols to the final single-row aggregate.
    """
    return silver.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sort_array(F.collect_set("symbol")).alias("symbols"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    ).select("rows", F.size("symbols").cast("bigint").alias("n_symbols"),
             "symbols", "first_date", "last_date")


DAILY_MART_SQL = "WITH " + silver_cte() + """
SELECT symbol, CAST(year(CAST(date AS DATE)) AS INTEGER) AS year,
       CAST(month(CAST(date AS DATE)) AS INTEGER) AS month,
       CAST(day(CAST(date AS DATE)) AS INTEGER) AS day,
       CAST(date AS DATE) AS trading_date, min(low) AS low, max(high) AS high,
       avg(open) AS avg_open, avg(close) AS avg_close, sum(volume) AS total_volume,
       count(*) AS bar_count
FROM silver GROUP BY symbol, CAST(date AS DATE)"""

WEEKLY_BAR_VIEW_SQL = "WITH " + silver_cte("weekly_bar_fetches") + """
SELECT symbol, date, open, high, low, close, volume, year, month, day,
       CAST(weekofyear(date) AS INTEGER) AS week_of_year
FROM silver"""

WEEKLY_MART_SQL = "WITH " + silver_cte("weekly_bar_fetches") + """
SELECT symbol, CAST(year(date) AS INTEGER) AS year, CAST(weekofyear(date) AS INTEGER) AS week_of_year,
       CAST(date AS DATE) AS week_start_date, open, high, low, close, volume
FROM silver"""

TABLE_PROFILE_SQL = "WITH " + silver_cte() + """
SELECT count(*) AS rows, count(DISTINCT symbol) AS n_symbols,
       list_sort(list(DISTINCT symbol)) AS symbols, min(date) AS first_date,
       max(date) AS last_date
FROM silver"""
