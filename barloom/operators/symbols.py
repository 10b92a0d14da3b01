"""Watch-list symbols: normalize users' raw entries and find unreturned ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.silver import silver_cte

# Suffix of the default exchange, appended to entries without a dot.
DEFAULT_SUFFIX = ".IS"


def normalize_symbols(watchlist: DataFrame, raw_col: str = "raw_symbol",
                      default_suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Trim, upper-case, drop blanks, add the default suffix without a dot; distinct."""
    return listed_symbols(watchlist.select(raw_col), raw_col, default_suffix).distinct()


def listed_symbols(watchlist: DataFrame, raw_col: str = "raw_symbol",
                   default_suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Every row with the raw entry replaced by its ``symbol``; blank ones drop out."""
    s = F.upper(F.regexp_replace(F.col(raw_col), r"^\s+|\s+$", ""))
    symbol = F.when(s.contains("."), s).otherwise(F.concat(s, F.lit(default_suffix)))
    return watchlist.where(F.length(s) > 0).withColumn("symbol", symbol).drop(raw_col)


def watchlist_report(watchlist: DataFrame, signals: DataFrame, screen: DataFrame) -> DataFrame:
    """Per list and symbol: the latest close, the latest price gap and the ownership status.

    Symbols without bars or holders stay in the report, with nulls.
    """
    wanted = listed_symbols(watchlist.select("list_name", "raw_symbol")).distinct()
    is_gap = F.col("Gap_Type") != "None"
    latest = signals.groupBy("symbol").agg(
        F.max_by(F.struct("date", "close"), "date").alias("last"),
        F.max_by(F.struct("date", "Gap_Type"), F.when(is_gap, F.col("date"))).alias("gap"))
    return wanted.join(latest, "symbol", "left").join(
        screen.select("symbol", F.col("status").alias("holder_status")), "symbol", "left").select(
        "list_name", "symbol", F.col("last.date").alias("last_date"), F.col("last.close").alias("last_close"),
        F.col("gap.date").alias("gap_date"), F.col("gap.Gap_Type").alias("gap_type"), "holder_status")


def missing_symbols(requested: DataFrame, silver: DataFrame) -> DataFrame:
    """Requested symbols that no accepted fetch returned."""
    returned = silver.select("symbol").distinct()
    return requested.join(returned, "symbol", "left_anti")


NORMALIZE_SYMBOLS_SQL = """
SELECT DISTINCT CASE WHEN contains(s, '.') THEN s ELSE s || '.IS' END AS symbol
FROM (SELECT upper(regexp_replace(raw_symbol, '^\\s+|\\s+$', '', 'g')) AS s FROM watchlist) WHERE length(s) > 0"""

MISSING_SYMBOLS_SQL = "WITH " + silver_cte() + """, req AS (""" + NORMALIZE_SYMBOLS_SQL + """)
SELECT symbol FROM req WHERE symbol NOT IN (SELECT DISTINCT symbol FROM silver)"""
