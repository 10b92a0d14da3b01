"""Silver bars: standardize landed fetches, validate whole batches, keep the latest.

A fetch batch is every row landed with one ``_ingested_at``.  The silver rules
(no nulls, positive prices, non-negative whole volume, ``high >= low`` and a
unique ``(symbol, date)`` within the batch) are checked per batch, and a batch
with any failure is rejected whole.  From the accepted batches each
``(symbol, date)`` takes the row of the latest batch.

Plan shape: fetches are dealt out by symbol once, which is how the jobs that
follow need their bars.  Batches are judged on these rows (``rejected_times``:
one row per rejected batch, broadcast), and each key takes its latest accepted
row in place.  Loads of the silver table, which also report what failed, group
rows by ``(batch, symbol, date)`` instead and keep the set of distinct row
values there (exact repeats collapse, key conflicts show as sets of two or more).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BATCH = "_ingested_at"
KEY = ["symbol", "date"]
PRICES = ["open", "high", "low", "close"]
VALUES = PRICES + ["volume"]
BAR_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "volume"]

# Rule names of the silver bar rules, in report order.
RULES = (
    ["not_null_" + c for c in BAR_COLUMNS]
    + ["positive_" + c for c in PRICES]
    + ["volume_non_negative", "high_ge_low", "key_unique"]
)


def standardize_bars(fetches: DataFrame) -> DataFrame:
    """Keep the bar columns: upper-cased symbol (no trim), typed prices, whole volume."""
    # Batch times are never null; saying so keeps the batch check and the kept
    # rows on one identical grouped pass.
    return fetches.where(F.col(BATCH).isNotNull()).select(
        F.upper(F.col("symbol")).alias("symbol"),
        F.col("date"),
        *[F.col(c).cast("double").alias(c) for c in PRICES],
        F.when(F.col("volume") == F.floor(F.col("volume")),
               F.col("volume").try_cast("bigint")).alias("volume"),
        F.col(BATCH),
    )


def group_batch_keys(std: DataFrame) -> DataFrame:
    """One row per (batch, symbol, date) with the set of its distinct row values."""
    return std.groupBy(BATCH, *KEY).agg(
        F.collect_set(F.struct(*VALUES)).alias("variants"))


def _count_where(pred) -> Column:
    return F.size(F.filter("variants", pred))


def _field_is_null(name: str):
    return lambda r: r[name].isNull()


def _field_not_positive(name: str):
    return lambda r: r[name] <= 0


def rule_failures(grouped: DataFrame) -> DataFrame:
    """Per (batch, symbol, date): failing distinct rows for every rule."""
    n = F.size("variants")
    cols = {
        "not_null_symbol": F.when(F.col("symbol").isNull(), n).otherwise(0),
        "not_null_date": F.when(F.col("date").isNull(), n).otherwise(0),
    }
    for c in VALUES:
        cols["not_null_" + c] = _count_where(_field_is_null(c))
    for c in PRICES:
        cols["positive_" + c] = _count_where(_field_not_positive(c))
    cols["volume_non_negative"] = _count_where(lambda r: r["volume"] < 0)
    cols["high_ge_low"] = _count_where(lambda r: r["high"] < r["low"])
    cols["key_unique"] = F.when(n >= 2, n).otherwise(0)
    return grouped.select(BATCH, *KEY, n.alias("rows"),
                          *[cols[r].cast("bigint").alias(r) for r in RULES])


def group_is_bad(grouped: DataFrame) -> Column:
    """True when any rule fails in a (batch, symbol, date) group."""
    v = F.col("variants")
    bad_row = F.exists(v, lambda r: (
        r["open"].isNull() | r["high"].isNull() | r["low"].isNull() | r["close"].isNull()
        | r["volume"].isNull() | (r["open"] <= 0) | (r["high"] <= 0) | (r["low"] <= 0)
        | (r["close"] <= 0) | (r["volume"] < 0) | (r["high"] < r["low"])))
    return (F.col("symbol").isNull() | F.col("date").isNull() | (F.size(v) >= 2) | bad_row)


def batch_status(grouped: DataFrame) -> DataFrame:
    """One row per batch: rejected flag and de-duplicated row count."""
    return grouped.groupBy(BATCH).agg(
        F.max(group_is_bad(grouped)).alias("rejected"),
        F.sum(F.size("variants")).cast("bigint").alias("batch_rows"))


def validation_report(std: DataFrame) -> DataFrame:
    """Per batch and rule with failures: failing rows and the batch's row count."""
    return grouped_failures(group_batch_keys(std))


def grouped_failures(grouped: DataFrame) -> DataFrame:
    """The validation report of rows that are grouped by batch and key already."""
    per_key = rule_failures(grouped)
    per_batch = per_key.groupBy(BATCH).agg(
        F.sum("rows").cast("bigint").alias("batch_rows"),
        *[F.sum(r).cast("bigint").alias(r) for r in RULES])
    stacked = per_batch.select(
        BATCH, "batch_rows",
        F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("failures"))
                            for r in RULES])).alias("f"))
    return (stacked.select(BATCH, F.col("f.rule").alias("rule"),
                           F.col("f.failures").alias("failures"), "batch_rows")
            .where(F.col("failures") > 0))


def row_is_bad() -> Column:
    """True for a row with a missing value or one that breaks a rule of its own."""
    c = F.col
    broken = reduce(lambda a, b: a | b, [c(p) <= 0 for p in PRICES] + [c("volume") < 0, c("high") < c("low")])
    missing = reduce(lambda a, b: a | b, [c(name).isNull() for name in BAR_COLUMNS])
    return missing | F.coalesce(broken, F.lit(False))


def rejected_times(std: DataFrame) -> DataFrame:
    """The batches with a bad row or with two different rows of one key."""
    # Rows of one key differ when a column does; missing values are bad by themselves.
    per_key = std.groupBy(BATCH, *KEY).agg(
        F.max(row_is_bad()).alias("bad"),
        *[f(c).alias(f"{c}_{name}") for c in VALUES for name, f in (("min", F.min), ("max", F.max))])
    differ = reduce(lambda a, b: a | b, [F.col(f"{c}_min") != F.col(f"{c}_max") for c in VALUES])
    return per_key.where(F.col("bad") | differ).select(BATCH).distinct()


def accepted_rows(std: DataFrame) -> DataFrame:
    """Rows of accepted batches, with their batch time; exact repeats within a batch may remain."""
    dealt = std.repartition("symbol")
    rejected = rejected_times(dealt).withColumn("rejected", F.lit(True))
    # An outer join and a filter: the optimizer would push an anti join below the shuffle and read the table again.
    return dealt.join(F.broadcast(rejected), BATCH, "left").where(F.col("rejected").isNull()).select(
        BATCH, *KEY, *VALUES)


def accepted_groups(grouped: DataFrame) -> DataFrame:
    """The rows of accepted batches, from all rows grouped by batch and key."""
    # A left join on the per-batch status (rather than an anti join, which the
    # optimizer would push below the grouping) keeps one grouped pass that both
    # the status and the kept rows read from.
    status = batch_status(grouped).select(BATCH, "rejected")
    ok = grouped.join(status, BATCH, "left").where(~F.coalesce(F.col("rejected"), F.lit(False)))
    return ok.select(BATCH, *KEY, F.col("variants")[0].alias("v")).select(
        BATCH, *KEY, *[F.col("v")[c].alias(c) for c in VALUES])


def latest_per_key(rows: DataFrame, order_col: str = BATCH) -> DataFrame:
    """One row per (symbol, date): the row with the greatest ``order_col``."""
    # Column by column, which needs no sort; all of them choose the same row.
    return rows.groupBy(*KEY).agg(*[
        F.max_by(c, order_col).alias(c) for c in rows.columns if c not in KEY])


def add_calendar_parts(df: DataFrame, time_col: str = "date") -> DataFrame:
    return (df.withColumn("year", F.year(time_col))
              .withColumn("month", F.month(time_col))
              .withColumn("day", F.dayofmonth(time_col)))


def silver_bars(fetches: DataFrame, keep_batch: bool = False) -> DataFrame:
    """The validated silver table: one row per (symbol, date)."""
    return bars_of(accepted_rows(standardize_bars(fetches)), keep_batch)


def bars_of(accepted: DataFrame, keep_batch: bool = False) -> DataFrame:
    """The silver table of accepted rows."""
    latest = latest_per_key(accepted)
    out = add_calendar_parts(latest)
    cols = BAR_COLUMNS + ["year", "month", "day"] + ([BATCH] if keep_batch else [])
    return out.select(*cols)


def rejected_batches(fetches: DataFrame) -> DataFrame:
    """Quarantine: the rejected batches with their rule failures."""
    return validation_report(standardize_bars(fetches))


#: What is counted of each load: landed rows, silver rows, and exact repeats within a batch.
LOAD_COUNTS = "version int, input_rows long, output_rows long, repeated_rows_removed long"


def fetch_batch_profile(fetches: DataFrame) -> DataFrame:
    """Landing audit, one row per batch as landed (no cleaning)."""
    null_price = (F.col("open").isNull() | F.col("high").isNull()
                  | F.col("low").isNull() | F.col("close").isNull())
    return fetches.groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sort_array(F.collect_set("symbol")).alias("symbols"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.first("_interval").alias("interval"),
        F.count_if(null_price).alias("null_price_rows"),
    ).select(BATCH, "rows", F.size("symbols").cast("bigint").alias("n_symbols"), "symbols",
             "first_date", "last_date", "interval", "null_price_rows")


def bar_versions(fetches: DataFrame) -> DataFrame:
    """Every version of each bar, with the time from which and until which it was the known one.

    Accepted rows follow each other by landing time; one that changes nothing opens no version. The
    versions without an end are the silver table, and those valid at a time are the silver table
    of the batches landed by then.
    """
    landed = Window.partitionBy(*KEY).orderBy(BATCH)
    rows = accepted_rows(standardize_bars(fetches)).withColumn("values", F.struct(*VALUES))
    # Version times are instants of landing, so a bar fetched twice at once is one row here.
    opened = rows.withColumn("before", F.lag("values").over(landed)).where(
        "before IS NULL OR NOT (values <=> before)")
    return opened.select(
        *KEY, F.row_number().over(landed).alias("version"), F.col(BATCH).alias("valid_from"),
        F.lead(BATCH).over(landed).alias("valid_to"), *VALUES)


def reconcile_weeks(daily: DataFrame, weekly: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Compare each weekly bar with what the daily bars of its week add up to.

    The trading day is the calendar day three hours after the bar's time, as exchanges' midnights are
    stored in UTC. ``mismatches`` lists the values that differ by more than ``tolerance`` of the weekly one.
    """
    day = F.to_date(F.col("date") + F.expr("INTERVAL 3 HOURS"))
    week = F.trunc(day, "week").alias("week_start")
    one_a_day = daily.groupBy("symbol", week, day.alias("day")).agg(F.min_by(F.struct(*VALUES), "date").alias("v"))
    summed = one_a_day.groupBy("symbol", "week_start").agg(
        F.count(F.lit(1)).alias("days"), F.min_by("v.open", "day").alias("open"), F.max("v.high").alias("high"),
        F.min("v.low").alias("low"), F.max_by("v.close", "day").alias("close"), F.sum("v.volume").alias("volume"))
    weeks = weekly.groupBy("symbol", week).agg(F.max_by(F.struct(*VALUES), "date").alias("w"))
    differing = F.array_compact(F.array(*[
        F.when(F.abs(F.col(c) - F.col(f"w.{c}")) > tolerance * F.abs(F.col(f"w.{c}")), F.lit(c)) for c in VALUES]))
    status = (F.when(F.col("w").isNull(), "daily_only").when(F.col("days").isNull(), "weekly_only")
              .when(F.size(differing) == 0, "match").otherwise("differs"))
    return summed.join(weeks, ["symbol", "week_start"], "full_outer").select(
        "symbol", "week_start", F.coalesce("days", F.lit(0)).cast("bigint").alias("days"), status.alias("status"),
        F.when(status == "differs", differing).otherwise(F.array().cast("array<string>")).alias("mismatches"))


# DuckDB text of the silver rules, used by the tests and as the CTE prefix of
# the mart oracles.  ``{src}`` is the landed table.
SILVER_SQL = """
{name}_std AS (
  SELECT upper(symbol) AS symbol, date, open, high, low, close,
         CASE WHEN volume = floor(volume) THEN TRY_CAST(volume AS BIGINT) END AS volume,
         _ingested_at
  FROM {src}
), {name}_dedup AS (SELECT DISTINCT * FROM {name}_std),
{name}_flag AS (
  SELECT *, count(*) OVER (PARTITION BY _ingested_at, symbol, date) AS key_rows FROM {name}_dedup
), {name}_bad AS (
  SELECT DISTINCT _ingested_at FROM {name}_flag
  WHERE symbol IS NULL OR date IS NULL OR open IS NULL OR high IS NULL OR low IS NULL
     OR close IS NULL OR volume IS NULL OR open <= 0 OR high <= 0 OR low <= 0 OR close <= 0
     OR volume < 0 OR high < low OR key_rows > 1
), {name} AS (
  SELECT symbol, date, open, high, low, close, volume,
         CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         CAST(day(date) AS INTEGER) AS day, _ingested_at
  FROM {name}_flag WHERE _ingested_at NOT IN (SELECT _ingested_at FROM {name}_bad)
  QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY _ingested_at DESC) = 1
)"""


def silver_cte(src: str = "bar_fetches", name: str = "silver") -> str:
    return SILVER_SQL.format(src=src, name=name)


SILVER_DAILY_BARS_SQL = "WITH " + silver_cte() + """
SELECT symbol, date, open, high, low, close, volume, year, month, day FROM silver"""

SILVER_WEEKLY_BARS_SQL = "WITH " + silver_cte("weekly_bar_fetches") + """
SELECT symbol, date, open, high, low, close, volume, year, month, day FROM silver"""

BAR_VALIDATION_REPORT_SQL = """
WITH std AS (
  SELECT DISTINCT upper(symbol) AS symbol, date, open, high, low, close,
         CASE WHEN volume = floor(volume) THEN TRY_CAST(volume AS BIGINT) END AS volume,
         _ingested_at
  FROM bar_fetches
), k AS (
  SELECT *, count(*) OVER (PARTITION BY _ingested_at, symbol, date) AS key_rows,
         count(*) OVER (PARTITION BY _ingested_at) AS batch_rows
  FROM std
), f AS (
  SELECT _ingested_at, batch_rows, r.rule, r.bad FROM k,
  LATERAL (VALUES
    ('not_null_symbol', symbol IS NULL), ('not_null_date', date IS NULL),
    ('not_null_open', open IS NULL), ('not_null_high', high IS NULL),
    ('not_null_low', low IS NULL), ('not_null_close', close IS NULL),
    ('not_null_volume', volume IS NULL),
    ('positive_open', open <= 0), ('positive_high', high <= 0),
    ('positive_low', low <= 0), ('positive_close', close <= 0),
    ('volume_non_negative', volume < 0), ('high_ge_low', high < low),
    ('key_unique', key_rows > 1)) AS r(rule, bad)
)
SELECT _ingested_at, rule, count(*) AS failures, any_value(batch_rows) AS batch_rows
FROM f WHERE bad GROUP BY _ingested_at, rule
"""

FETCH_BATCH_PROFILE_SQL = """
SELECT _ingested_at, count(*) AS rows, count(DISTINCT symbol) AS n_symbols,
       list_sort(list(DISTINCT symbol)) AS symbols, min(date) AS first_date,
       max(date) AS last_date, any_value(_interval) AS interval,
       count(*) FILTER (WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL)
         AS null_price_rows
FROM bar_fetches GROUP BY _ingested_at
"""

BAR_VERSION_HISTORY_SQL = "WITH " + silver_cte() + """, accepted AS (
  SELECT *, row(open, high, low, close, volume) AS v FROM silver_flag
  WHERE _ingested_at NOT IN (SELECT _ingested_at FROM silver_bad)
), opened AS (
  SELECT * FROM (SELECT *, lag(v) OVER (PARTITION BY symbol, date ORDER BY _ingested_at) AS before FROM accepted)
  WHERE before IS NULL OR v IS DISTINCT FROM before
)
SELECT symbol, date, CAST(row_number() OVER w AS INTEGER) AS version, _ingested_at AS valid_from,
  lead(_ingested_at) OVER w AS valid_to, open, high, low, close, volume
FROM opened WINDOW w AS (PARTITION BY symbol, date ORDER BY _ingested_at)
"""

RECONCILE_WEEKLY_BARS_SQL = "WITH " + silver_cte() + "," + silver_cte("weekly_bar_fetches", "weekly") + """, one AS (
  SELECT *, CAST(date + INTERVAL 3 HOUR AS DATE) AS trading_day FROM silver
  QUALIFY row_number() OVER (PARTITION BY symbol, CAST(date + INTERVAL 3 HOUR AS DATE) ORDER BY date) = 1
), d AS (
  SELECT symbol, CAST(date_trunc('week', trading_day) AS DATE) AS week_start, count(*) AS days, arg_min(open, trading_day) AS open,
    max(high) AS high, min(low) AS low, arg_max(close, trading_day) AS close, sum(volume) AS volume FROM one GROUP BY ALL
), w AS (
  SELECT *, CAST(date_trunc('week', date + INTERVAL 3 HOUR) AS DATE) AS week_start FROM weekly
  QUALIFY row_number() OVER (PARTITION BY symbol, date_trunc('week', date + INTERVAL 3 HOUR) ORDER BY date DESC) = 1
), j AS (
  SELECT symbol, week_start, coalesce(days, 0) AS days, d.symbol IS NULL AS no_days, w.symbol IS NULL AS no_week,
    list_filter([CASE WHEN abs(d.open - w.open) > 1e-6 * abs(w.open) THEN 'open' END,
      CASE WHEN abs(d.high - w.high) > 1e-6 * abs(w.high) THEN 'high' END,
      CASE WHEN abs(d.low - w.low) > 1e-6 * abs(w.low) THEN 'low' END,
      CASE WHEN abs(d.close - w.close) > 1e-6 * abs(w.close) THEN 'close' END,
      CASE WHEN abs(d.volume - w.volume) > 1e-6 * abs(w.volume) THEN 'volume' END], lambda x: x IS NOT NULL) AS bad
  FROM d FULL OUTER JOIN w USING (symbol, week_start)
)
SELECT symbol, week_start, days, CASE WHEN no_week THEN 'daily_only' WHEN no_days THEN 'weekly_only'
  WHEN len(bad) = 0 THEN 'match' ELSE 'differs' END AS status, bad AS mismatches FROM j
"""
