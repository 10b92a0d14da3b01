"""Jobs over intraday 5-minute bars: quality, liquidity, volume features, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import intraday as ix
from barloom.operators import profile as vp
from barloom.sources import landed


def _bars(spark: SparkSession, folder: str) -> DataFrame:
    return landed.read_intraday_bars(spark, folder)


def _complete(spark: SparkSession, folder: str) -> DataFrame:
    return ix.complete_symbols(_bars(spark, folder))


def completeness_report(spark: SparkSession, folder: str) -> DataFrame:
    return ix.completeness_report(_bars(spark, folder))


def intraday_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """One complete bar per symbol and time."""
    return ix.one_clean_bar(landed.read_intraday_bars(spark, folder))


def complete_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return _complete(spark, folder).select("symbol", "date", "close")


def liquidity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ix.liquidity_summary(_complete(spark, folder))


def top_liquid_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return ix.top_liquid_symbols(liquidity_summary(spark, folder))


def candle_shape(spark: SparkSession, folder: str) -> DataFrame:
    return ix.candle_shape(_bars(spark, folder))


def buy_sell_volume(spark: SparkSession, folder: str) -> DataFrame:
    return ix.buy_sell_volume(_bars(spark, folder))


def relative_volume(spark: SparkSession, folder: str) -> DataFrame:
    return ix.relative_volume(_complete(spark, folder))


def swing_pivots(spark: SparkSession, folder: str) -> DataFrame:
    return ix.swing_pivots(_complete(spark, folder))


def volume_feature_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ix.volume_feature_summary(_complete(spark, folder))


def price_bucket_size(spark: SparkSession, folder: str) -> DataFrame:
    return vp.price_bucket_size(_complete(spark, folder))


def _profile(spark: SparkSession, folder: str):
    bars = _complete(spark, folder)
    binned = vp.binned_bars(bars, vp.price_bucket_size(bars))
    prof = vp.volume_profile(binned)
    return binned, prof


def volume_profile(spark: SparkSession, folder: str) -> DataFrame:
    return _profile(spark, folder)[1].drop("bucket_size")


def value_area(spark: SparkSession, folder: str) -> DataFrame:
    return vp.value_area(_profile(spark, folder)[1])


def volume_profile_summary(spark: SparkSession, folder: str) -> DataFrame:
    prof = _profile(spark, folder)[1]
    return vp.volume_profile_summary(prof, vp.value_area(prof))


def top_price_bins(spark: SparkSession, folder: str) -> DataFrame:
    return vp.top_price_bins(_profile(spark, folder)[1])


def attach_volume_profile(spark: SparkSession, folder: str) -> DataFrame:
    binned, prof = _profile(spark, folder)
    return vp.attach_volume_profile(binned, prof, vp.value_area(prof))


# DuckDB statements of the intraday jobs, used as oracles by the tests.
_INTRADAY_CTES = """WITH rep AS (
  SELECT symbol, count(*) AS rows, count(*) - count(DISTINCT date) AS repeated_timestamps,
    count(*) FILTER (WHERE open IS NULL) AS null_open, count(*) FILTER (WHERE high IS NULL) AS null_high,
    count(*) FILTER (WHERE low IS NULL) AS null_low, count(*) FILTER (WHERE close IS NULL) AS null_close,
    count(*) FILTER (WHERE volume IS NULL) AS null_volume
  FROM intraday_bars GROUP BY symbol
), cb AS (
  SELECT * FROM intraday_bars WHERE symbol IN (
    SELECT symbol FROM rep WHERE repeated_timestamps = 0 AND null_open + null_high + null_low
      + null_close + null_volume = 0)
), liq AS (
  SELECT symbol, count(*) AS rows, min(date) AS first, max(date) AS last,
         arg_max(close, date) AS last_close, avg(volume) AS mean_volume,
         avg(close * volume) AS mean_notional
  FROM cb GROUP BY symbol
), bs AS (
  SELECT *, volume * CASE WHEN high - low = 0 THEN
      CASE WHEN close > open THEN 0.65 WHEN close < open THEN 0.35 ELSE 0.5 END
    ELSE CASE WHEN (close - low) / (high - low) IS NOT NULL
      THEN least(greatest((close - low) / (high - low), 0.0), 1.0) END END AS buy_volume,
    (high + low + close) / 3 AS typical_price
  FROM cb
), sz AS (
  SELECT symbol, median(close) * 0.0025 AS a,
         median(high - low) FILTER (WHERE high - low != 0) / 2 AS b
  FROM cb GROUP BY symbol
), bucket AS (
  SELECT symbol, CASE
      WHEN coalesce(a > 0, false) AND coalesce(b > 0, false) THEN greatest(least(a, b), 0.001)
      WHEN coalesce(a > 0, false) THEN greatest(a, 0.001)
      WHEN coalesce(b > 0, false) THEN greatest(b, 0.001)
      ELSE 0.01 END AS bucket_size
  FROM sz
), binned AS (
  SELECT bs.*, k.bucket_size, CAST(round_even(typical_price / k.bucket_size, 0) AS BIGINT) AS bin
  FROM bs JOIN bucket k USING (symbol)
), prof AS (
  SELECT symbol, bin, bin * any_value(bucket_size) AS price, sum(volume) AS volume,
         sum(buy_volume) AS buy_volume, sum(volume - buy_volume) AS sell_volume,
         count(*) AS bars, sum(buy_volume) - sum(volume - buy_volume) AS delta
  FROM binned GROUP BY symbol, bin
), vprof AS (
  SELECT *, CASE WHEN sum(volume) OVER (PARTITION BY symbol) != 0
                 THEN volume / sum(volume) OVER (PARTITION BY symbol) END AS share,
            CASE WHEN volume != 0 THEN delta / volume END AS delta_ratio
  FROM prof
), va AS (
  SELECT symbol, bin,
    row_number() OVER w = 1 AS is_poc,
    coalesce(sum(share) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) <= 0.70 AS in_value_area
  FROM vprof WINDOW w AS (PARTITION BY symbol ORDER BY volume DESC, price ASC)
)"""

COMPLETENESS_REPORT_SQL = _INTRADAY_CTES + "\nSELECT * FROM rep"
COMPLETE_SYMBOLS_SQL = _INTRADAY_CTES + "\nSELECT symbol, date, close FROM cb"
LIQUIDITY_SUMMARY_SQL = _INTRADAY_CTES + "\nSELECT * FROM liq"
TOP_LIQUID_SYMBOLS_SQL = _INTRADAY_CTES + """
SELECT symbol, CAST(row_number() OVER (ORDER BY rows DESC, mean_notional DESC, mean_volume DESC,
       symbol ASC) AS INTEGER) AS rank FROM liq
QUALIFY rank <= 5"""
CANDLE_SHAPE_SQL = """
SELECT symbol, date,
  CASE WHEN high - low != 0 THEN abs(close - open) / (high - low) END AS body_pct,
  CASE WHEN high - low != 0 THEN (high - greatest(open, close)) / (high - low) END AS upper_wick_pct,
  CASE WHEN high - low != 0 THEN (least(open, close) - low) / (high - low) END AS lower_wick_pct,
  close > open AS bullish, close < open AS bearish
FROM intraday_bars"""
BUY_SELL_VOLUME_SQL = """
SELECT symbol, date, buy_volume, volume - buy_volume AS sell_volume, (high + low + close) / 3 AS typical_price
FROM (SELECT *, volume * CASE WHEN high - low = 0 THEN
      CASE WHEN close > open THEN 0.65 WHEN close < open THEN 0.35 ELSE 0.5 END
    ELSE CASE WHEN (close - low) / (high - low) IS NOT NULL
      THEN least(greatest((close - low) / (high - low), 0.0), 1.0) END END AS buy_volume
  FROM intraday_bars)"""
RELATIVE_VOLUME_SQL = _INTRADAY_CTES + """
SELECT symbol, date, CASE WHEN count(*) OVER w >= 8 AND avg(volume) OVER w != 0
                          THEN volume / avg(volume) OVER w END AS vol_ratio
FROM cb WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 47 PRECEDING AND CURRENT ROW)"""
SWING_PIVOTS_SQL = _INTRADAY_CTES + """
SELECT symbol, date,
  count(*) OVER w = 7 AND high = max(high) OVER w AS pivot_high,
  count(*) OVER w = 7 AND low = min(low) OVER w AS pivot_low,
  lead(date, 3) OVER (PARTITION BY symbol ORDER BY date) AS confirmed_at
FROM cb WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)"""
VOLUME_FEATURE_SUMMARY_SQL = _INTRADAY_CTES + """, f AS (
  SELECT symbol,
    count(*) OVER w7 = 7 AND high = max(high) OVER w7 AS pivot_high,
    count(*) OVER w7 = 7 AND low = min(low) OVER w7 AS pivot_low,
    CASE WHEN count(*) OVER w48 >= 8 AND avg(volume) OVER w48 != 0
         THEN volume / avg(volume) OVER w48 END AS vol_ratio,
    greatest(abs(high - low), coalesce(abs(high - lag(close) OVER w), 0),
             coalesce(abs(low - lag(close) OVER w), 0)) AS tr, date
  FROM cb WINDOW w AS (PARTITION BY symbol ORDER BY date),
    w7 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING),
    w48 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 47 PRECEDING AND CURRENT ROW)
), a AS (
  SELECT *, CASE WHEN count(tr) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) >= 3
    THEN avg(tr) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS atr
  FROM f
)
SELECT symbol, count(*) FILTER (WHERE pivot_high) AS pivot_highs,
  count(*) FILTER (WHERE pivot_low) AS pivot_lows, avg(vol_ratio) AS mean_vol_ratio,
  max(vol_ratio) AS max_vol_ratio, count(*) FILTER (WHERE vol_ratio >= 1.5) AS high_ratio_bars,
  avg(atr) AS mean_atr
FROM a GROUP BY symbol"""
PRICE_BUCKET_SIZE_SQL = _INTRADAY_CTES + "\nSELECT * FROM bucket"
VOLUME_PROFILE_SQL = _INTRADAY_CTES + """
SELECT symbol, bin, price, volume, buy_volume, sell_volume, bars, delta, share, delta_ratio FROM vprof"""
VALUE_AREA_SQL = _INTRADAY_CTES + "\nSELECT * FROM va"
VOLUME_PROFILE_SUMMARY_SQL = _INTRADAY_CTES + """
SELECT p.symbol, count(*) AS bins, sum(volume) AS volume, max(price) FILTER (WHERE is_poc) AS poc_price,
  count(*) FILTER (WHERE delta > 0) AS positive_bins, count(*) FILTER (WHERE delta < 0) AS negative_bins,
  count(*) FILTER (WHERE in_value_area) AS value_area_bins
FROM vprof p JOIN va USING (symbol, bin) GROUP BY p.symbol"""
TOP_PRICE_BINS_SQL = _INTRADAY_CTES + """
SELECT symbol, bin, CAST(row_number() OVER (PARTITION BY symbol ORDER BY volume DESC, bin ASC) AS INTEGER) AS rank, volume
FROM vprof QUALIFY rank <= 5"""
ATTACH_VOLUME_PROFILE_SQL = _INTRADAY_CTES + """
SELECT b.symbol, b.date, b.bin, p.share, p.delta_ratio, v.in_value_area, v.is_poc
FROM binned b LEFT JOIN vprof p USING (symbol, bin) LEFT JOIN va v USING (symbol, bin)"""

INTRADAY_CLEANING_SQL = """SELECT * FROM intraday_bars
WHERE open + high + low + close IS NOT NULL AND NOT isnan(open + high + low + close) AND volume IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, date
  ORDER BY close DESC, high DESC, low DESC, open DESC, volume DESC) = 1"""
