"""Intraday setup jobs: weekly macro structure, cost zones, setups, summaries and sizing.

They read the intraday bars cleaned bar by bar (bars with a missing price or
volume are dropped and a repeated timestamp keeps one row), over each
symbol's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import setups as sx
from barloom.sources import landed
from barloom.session import materialize


def _bars(spark: SparkSession, folder: str) -> DataFrame:
    return landed.read_intraday_bars(spark, folder)


def macro_structure(spark: SparkSession, folder: str) -> DataFrame:
    return sx.macro_structure(sx.weekly_bars(_bars(spark, folder)))


def cost_zone_confirmation(spark: SparkSession, folder: str) -> DataFrame:
    """Volume-profile confirmation of every dip / break / higher-low candidate."""
    b = materialize(sx.bar_features(sx.clean_bars(_bars(spark, folder))))
    cands = sx.candidates(b)
    return cands.select("symbol", "dip_rn", "hl_rn", "dip", "higher_low").join(
        sx.cost_zone(cands, b), sx.SETUP_KEYS, "left")


def _setups(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(sx.detect_setups(_bars(spark, folder)))


def detect_setups(spark: SparkSession, folder: str) -> DataFrame:
    return _setups(spark, folder)


def setup_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sx.setup_summary(_setups(spark, folder))


def liquidity_position_size(spark: SparkSession, folder: str) -> DataFrame:
    return sx.liquidity_position_size(_setups(spark, folder), _bars(spark, folder))
