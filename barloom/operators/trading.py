"""Position sizing, trade pairing and marked equity for the gap strategies.

Trades are built per symbol and strategy with no shared cash: each entry is
paired with its first exit signal, stop or take-profit bar; overlapping
entries are dropped with the one-live-position fold; fees and slippage are
charged on both sides.  The equity curve marks open trades to the close of
every bar they span, found by an equi-join on (symbol, bar block) so the
join never pairs a trade with bars outside its span.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.operators import events


@dataclass(frozen=True)
class RiskParams:
    capital: float = 100000.0
    risk_fraction: float = 0.01
    stop_atr_multiplier: float = 1.5
    min_stop_share: float = 0.005
    max_stop_share: float = 0.15
    take_profit_multiple: float = 2.5
    max_take_profit: float = 0.35
    leverage_bucket: float = 0.08
    max_leverage: int = 3
    fees: float = 0.001
    slippage: float = 0.001


# Strategy -> (entry flag, exit flag, side, uses stop and take-profit).
STRATEGY_RULES = {
    "combined_long": ("long_entry", "long_exit", "long", True),
    "combined_short": ("short_entry", "short_exit", "short", True),
    "trend_long": ("trend_long_entry", "trend_long_exit", "long", True),
    "common_long": ("common_long_entry", "common_long_exit", "long", False),
    "common_short": ("common_short_entry", "common_short_exit", "short", False),
    "exhaustion_short": ("exhaustion_short_entry", "exhaustion_short_exit", "short", True),
    "moving_average": ("moving_average_entry", "moving_average_exit", "long", False),
}


def position_sizes(signals: DataFrame, weights: DataFrame, p: RiskParams = RiskParams(),
                   key: str = "symbol") -> DataFrame:
    """Stop, take-profit, leverage and shares on every bar with an entry signal.

    ``signals`` holds close, open, atr, gap_pct and the entry flags;
    ``weights`` is ``(key, weight)`` (small: one row per symbol).
    """
    c = F.col
    stop = F.greatest(c("atr") * p.stop_atr_multiplier, c("close") * p.min_stop_share)
    stop_pct = F.least(F.greatest(F.try_divide(stop, c("close")), F.lit(p.min_stop_share)),
                       F.lit(p.max_stop_share))
    lev = F.least(F.greatest(F.ceil(F.abs(c("gap_pct")) / p.leverage_bucket), F.lit(1)),
                  F.lit(p.max_leverage)).cast("int")
    budget = F.lit(p.capital * p.risk_fraction) * c("weight")
    by_risk = F.floor(F.try_divide(budget, F.when(stop != 0, stop)))
    by_cash = F.floor(F.try_divide(F.lit(p.capital) * c("weight") * lev, F.when(c("open") != 0, c("open"))))
    entry = c("long_entry") | c("short_entry")
    sized = signals.join(F.broadcast(weights), key, "left").select(
        "*", stop.alias("stop_distance"), stop_pct.alias("stop_pct"),
        F.least(stop_pct * p.take_profit_multiple, F.lit(p.max_take_profit)).alias("tp_pct"),
        lev.alias("leverage"))
    shares = F.when(entry, F.coalesce(F.least(by_risk, by_cash), F.lit(0))).otherwise(F.lit(0))
    return sized.withColumn("shares", shares.cast("double"))


def risk_summary(sized: DataFrame, p: RiskParams = RiskParams(), key: str = "symbol") -> DataFrame:
    entry = F.col("long_entry") | F.col("short_entry")
    return sized.groupBy(key).agg(
        F.max(F.when(entry, F.col("shares") * F.col("stop_distance"))).alias("max_signal_risk"),
        F.first(F.lit(p.capital * p.risk_fraction) * F.col("weight"), ignorenulls=True)
        .alias("risk_budget"),
        F.max(F.when(entry, F.col("leverage"))).alias("max_leverage_seen"),
        F.count_if(entry).alias("entry_signals"))


def trade_ledger(sized: DataFrame, p: RiskParams = RiskParams(), key: str = "symbol",
                 time: str = "date", block: int = 64) -> DataFrame:
    """One row per taken trade of each strategy, with prices, fees and return.

    All strategies are stacked into one event table, so the stop search, the
    take-profit search and the one-position fold each run once for all of them.
    """
    from barloom.session import materialize

    numbered = events.number_bars(sized, key, time)
    bars = materialize(numbered.select(key, time, "rn", "close"))
    last_rn = bars.groupBy(key).agg(F.max("rn").alias("last_rn"))
    price = bars.select(key, "rn", F.col("close").alias("low"), F.col("close").alias("high"))
    entries = F.array(*[
        F.struct(F.lit(name).alias("strategy"), F.lit(side).alias("side"), F.lit(stops).alias("stops"),
                 F.col(f"__next_{name}").alias("signal_rn"), F.col(entry).alias("entry"))
        for name, (entry, _, side, stops) in STRATEGY_RULES.items()])
    stacked = numbered.select("*", *[
        events.next_flagged(F.col(exit_flag), key).alias(f"__next_{name}")
        for name, (_, exit_flag, _, _) in STRATEGY_RULES.items()]).where("shares > 0").select(
            key, "rn", "close", "stop_pct", "tp_pct", "shares",
            F.inline(F.filter(entries, lambda x: x["entry"]))).drop("entry")
    long_side = F.col("side") == "long"
    ev = (stacked
          .withColumn("stop_side", F.when(long_side, "down").otherwise("up"))
          .withColumn("stop_level", F.col("close") * F.when(long_side, 1 - F.col("stop_pct"))
                      .otherwise(1 + F.col("stop_pct")))
          .withColumn("tp_side", F.when(long_side, "up").otherwise("down"))
          .withColumn("tp_level", F.col("close") * F.when(long_side, 1 + F.col("tp_pct"))
                      .otherwise(1 - F.col("tp_pct"))))
    ev = materialize(ev)

    def search(side_col: str, level_col: str, out: str) -> DataFrame:
        q = (ev.where("stops").select(key, "rn", F.col(side_col).alias("side"),
                                       F.col(level_col).alias("level")).dropDuplicates())
        hit = events.first_hit(q, price, key, block)
        return hit.select(key, "rn", F.col("side").alias(side_col), F.col("level").alias(level_col),
                          F.col("hit_rn").alias(out))

    ev = (ev.join(search("stop_side", "stop_level", "stop_rn"),
                  [key, "rn", "stop_side", "stop_level"], "left")
            .join(search("tp_side", "tp_level", "tp_rn"), [key, "rn", "tp_side", "tp_level"], "left"))
    ev = ev.withColumn("exit_rn", F.when(F.col("stops"), F.least("signal_rn", "stop_rn", "tp_rn"))
                       .otherwise(F.col("signal_rn")))
    kept = events.accept_chain(ev, [key, "strategy"], "exit_rn")
    reason = (F.when(F.col("exit_rn").isNull(), "open")
              .when(F.col("exit_rn") == F.col("tp_rn"), "take_profit")
              .when(F.col("exit_rn") == F.col("stop_rn"), "stop")
              .otherwise("signal"))
    out = kept.select(key, "strategy", "side", F.col("rn").alias("entry_rn"), "exit_rn", "shares",
                      reason.alias("exit_reason"))
    out = out.join(last_rn, key).withColumn(
        "close_rn", F.coalesce("exit_rn", "last_rn")).drop("last_rn")
    at_entry = bars.select(key, F.col("rn").alias("entry_rn"), F.col(time).alias("entry_date"),
                           F.col("close").alias("entry_close"))
    at_exit = bars.select(key, F.col("rn").alias("close_rn"), F.col(time).alias("exit_date"),
                          F.col("close").alias("exit_close"))
    out = out.join(at_entry, [key, "entry_rn"]).join(at_exit, [key, "close_rn"])
    sign = F.when(F.col("side") == "long", 1.0).otherwise(-1.0)
    entry_px = F.col("entry_close") * (1 + sign * p.slippage)
    exit_px = F.col("exit_close") * (1 - sign * p.slippage)
    out = out.select("*", entry_px.alias("entry_price"), exit_px.alias("exit_price"))
    fees = p.fees * F.col("shares") * (F.col("entry_price") + F.col("exit_price"))
    pnl = sign * F.col("shares") * (F.col("exit_price") - F.col("entry_price")) - fees
    return out.select(key, "strategy", "side", "entry_date", "exit_date", "entry_rn", "close_rn",
                      "exit_reason", "shares", "entry_price", "exit_price", fees.alias("fees"),
                      pnl.alias("pnl"),
                      (pnl / (F.col("shares") * F.col("entry_price"))).alias("return"))


def ledger_summary(ledger: DataFrame, key: str = "symbol") -> DataFrame:
    """Trades, wins, total profit and mean return per symbol and strategy."""
    return ledger.groupBy(key, "strategy").agg(
        F.count(F.lit(1)).alias("trades"), F.count_if(F.col("pnl") > 0).alias("wins"),
        F.sum("pnl").alias("total_pnl"), F.avg("return").alias("mean_return"))


def equity_curve(ledger: DataFrame, bars: DataFrame, p: RiskParams = RiskParams(),
                 key: str = "symbol", time: str = "date", block: int = 64) -> DataFrame:
    """Capital plus the running marked profit of every strategy's trades.

    A trade contributes ``sign * shares * (close - entry_price)`` less its
    entry fee on each bar it is open, and its realised profit from its exit
    bar on.  Returns ``(strategy, time, value)`` on every calendar time.
    """
    b = events.number_bars(bars.select(key, time, "close"), key, time).withColumn(
        "blk", F.floor(F.col("rn") / block))
    spans = ledger.select(
        key, "strategy", "side", "entry_rn", "close_rn", "shares", "entry_price", "pnl",
        F.explode(F.sequence(F.floor(F.col("entry_rn") / block),
                             F.floor(F.col("close_rn") / block))).alias("blk"))
    sign = F.when(F.col("side") == "long", 1.0).otherwise(-1.0)
    entry_fee = p.fees * F.col("shares") * F.col("entry_price")
    marked = (spans.join(b, [key, "blk"])
                   .where((F.col("rn") >= F.col("entry_rn")) & (F.col("rn") <= F.col("close_rn")))
                   .select("strategy", key, "entry_rn", "rn", time,
                           F.when(F.col("rn") == F.col("close_rn"), F.col("pnl"))
                           .otherwise(sign * F.col("shares") * (F.col("close") - F.col("entry_price"))
                                      - entry_fee).alias("mark")))
    tw = Window.partitionBy("strategy", key, "entry_rn").orderBy("rn")
    delta = marked.withColumn("delta", F.col("mark") - F.coalesce(F.lag("mark").over(tw), F.lit(0.0)))
    per_time = delta.groupBy("strategy", time).agg(F.sum("delta").alias("delta"))
    names = F.array(*[F.lit(n) for n in STRATEGY_RULES])
    grid = (bars.select(time).distinct().select(time, F.explode(names).alias("strategy"))
                .join(per_time, ["strategy", time], "left"))
    w = Window.partitionBy("strategy").orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    return grid.select("strategy", time, (F.lit(p.capital) + F.sum(
        F.coalesce("delta", F.lit(0.0))).over(w)).alias("value"))
