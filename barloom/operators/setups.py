"""Intraday dip / break / higher-low setups, weekly macro structure and sizing.

A setup starts at a swing low (the dip).  The last swing high before it must
be broken by a later swing high (the break) on heavy volume, a later swing
low must hold above the dip (the higher low) with absorption or a volume
profile concentrated between the two lows, and an entry bar must follow:
a sweep just under the dip that closes back above it, or a momentum close
over the previous high.  The trade exits on a close under the stop or a high
at the target.  Only one setup is live per symbol at a time.

Every search is a join: ``events.first_hit`` finds the next qualifying swing
or exit bar, ``events.range_max`` the heaviest volume in a span, and the
candidate intervals' volume profiles are the profile operators keyed by
candidate.  The one-live-setup rule is the ``accept_chain`` fold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.operators import events
from barloom.operators import intraday as ix
from barloom.operators import profile as vp

SETUP_KEYS = ["symbol", "dip_rn"]


@dataclass(frozen=True)
class SetupParams:
    pivot_left: int = 3
    pivot_right: int = 3
    entry_lookahead: int = 300
    update_ratio: float = 1.5
    entry_ratio: float = 1.2
    absorption_ratio: float = 1.35
    absorption_wick: float = 0.40
    sweep_min: float = 0.0002
    sweep_max: float = 0.006
    stop_close_buffer: float = 0.0015
    stop_atr_buffer: float = 0.5
    min_risk_share: float = 0.005
    reward_multiple: float = 2.5
    zone_buffer: float = 0.004
    zone_min_share: float = 0.18
    demand_delta_ratio: float = 0.08
    require_liquidity: bool = True
    weekly_pivot: int = 2


def clean_bars(bars: DataFrame) -> DataFrame:
    """Bars with all of OHLCV present, one per (symbol, time), with the volume as a double."""
    return ix.one_clean_bar(bars).withColumn("volume", F.col("volume").cast("double"))


def bar_features(bars: DataFrame, p: SetupParams = SetupParams()) -> DataFrame:
    """Numbered bars with pivots, volume ratio, ATR, lower-wick share and previous high."""
    ip = ix.IntradayParams(pivot_left=p.pivot_left, pivot_right=p.pivot_right)
    feats = ix.volume_features(bars, ip)
    rng = F.col("high") - F.col("low")
    wick = F.when(rng != 0, (F.least("open", "close") - F.col("low")) / rng)
    w = Window.partitionBy("symbol").orderBy("date")
    return feats.select("symbol", "date", "open", "high", "low", "close", "volume", "pivot_high",
                        "pivot_low", "vol_ratio", "atr", wick.alias("lower_wick"),
                        F.lag("high").over(w).alias("prev_high"),
                        (F.row_number().over(w) - 1).alias("rn"))


def _first_pivot(cands: DataFrame, bars: DataFrame, flag: str, start: str, side: str, level: str,
                 price: str, out: str) -> DataFrame:
    """First bar after ``start`` flagged ``flag`` whose ``price`` meets ``level``."""
    piv = bars.where(F.col(flag)).select("symbol", "rn", F.col(price).alias("low"),
                                         F.col(price).alias("high"))
    ev = cands.select("symbol", "dip_rn", F.col(start).alias("rn"), F.lit(side).alias("side"),
                      F.col(level).alias("level")).dropDuplicates(["symbol", "rn", "side", "level"])
    hit = events.first_hit(ev, piv).select("symbol", "rn", "level", F.col("hit_rn").alias(out))
    return cands.join(hit.withColumnRenamed("rn", start).withColumnRenamed("level", level)
                      .dropDuplicates(["symbol", start, level]), ["symbol", start, level], "left")


def candidates(bars: DataFrame, p: SetupParams = SetupParams()) -> DataFrame:
    """Every swing low with its previous high, break and higher low (where they exist)."""
    w_prev = Window.partitionBy("symbol").orderBy("rn").rowsBetween(Window.unboundedPreceding, -1)
    marked = bars.select("symbol", "rn", "low", "pivot_low",
                         F.last(F.when(F.col("pivot_high"), F.col("rn")), ignorenulls=True)
                         .over(w_prev).alias("prev_high_rn"))
    dips = (marked.where("pivot_low").where(F.col("prev_high_rn").isNotNull())
                  .select("symbol", F.col("rn").alias("dip_rn"), F.col("low").alias("dip"),
                          "prev_high_rn"))
    highs = bars.select("symbol", F.col("rn").alias("prev_high_rn"), F.col("high").alias("prev_high"))
    c = dips.join(highs, ["symbol", "prev_high_rn"])
    c = _first_pivot(c, bars, "pivot_high", "dip_rn", "up", "prev_high", "high", "break_rn")
    c = c.where(F.col("break_rn").isNotNull())
    c = c.join(bars.select("symbol", F.col("rn").alias("break_rn"), F.col("high").alias("break_high")),
               ["symbol", "break_rn"])
    c = _first_pivot(c, bars, "pivot_low", "break_rn", "above", "dip", "low", "hl_rn")
    c = c.where(F.col("hl_rn").isNotNull())
    return c.join(bars.select("symbol", F.col("rn").alias("hl_rn"), F.col("low").alias("higher_low")),
                  ["symbol", "hl_rn"])


def cost_zone(cands: DataFrame, bars: DataFrame, p: SetupParams = SetupParams()) -> DataFrame:
    """Volume profile of each candidate's dip-to-higher-low interval and its cost-zone test.

    The interval gets its own bin width; the zone spans the two lows widened
    by ``zone_buffer``.  Confirmed when the zone holds at least
    ``zone_min_share`` of the volume with a non-negative delta ratio, or its
    delta ratio reaches ``demand_delta_ratio``.
    """
    spans = cands.select(*SETUP_KEYS, "hl_rn", "dip", "higher_low")
    rows = events.span_rows(spans, bars.select("symbol", "rn", "date", "open", "high", "low",
                                               "close", "volume"), "dip_rn", "hl_rn")
    ib = rows.select(*SETUP_KEYS, *[F.col(f"bar_{c}").alias(c)
                                    for c in ("date", "open", "high", "low", "close", "volume")])
    sizes = vp.price_bucket_size(ib, keys=SETUP_KEYS)
    prof = vp.volume_profile(vp.binned_bars(ib, sizes, keys=SETUP_KEYS), keys=SETUP_KEYS)
    area = vp.value_area(prof, keys=SETUP_KEYS)
    pa = prof.join(area, SETUP_KEYS + ["bin"]).join(spans, SETUP_KEYS)
    lo = F.least("dip", "higher_low") * (1 - p.zone_buffer)
    hi = F.greatest("dip", "higher_low") * (1 + p.zone_buffer)
    in_zone = (F.col("price") >= lo) & (F.col("price") <= hi)
    agg = pa.groupBy(*SETUP_KEYS).agg(
        F.sum("volume").alias("total"),
        F.sum(F.when(in_zone, F.col("volume")).otherwise(0.0)).alias("zone_volume"),
        F.sum(F.when(in_zone, F.col("delta")).otherwise(0.0)).alias("zone_delta"),
        F.max(F.when(F.col("is_poc"), F.col("price"))).alias("profile_poc_price"),
        F.min(F.when(F.col("in_value_area"), F.col("price"))).alias("profile_value_area_low"),
        F.max(F.when(F.col("in_value_area"), F.col("price"))).alias("profile_value_area_high"))
    share = F.when(F.col("total") > 0, F.col("zone_volume") / F.col("total"))
    ratio = F.when(F.col("zone_volume") > 0, F.col("zone_delta") / F.col("zone_volume"))
    out = agg.select(*SETUP_KEYS, "profile_poc_price", "profile_value_area_low",
                     "profile_value_area_high", share.alias("cost_zone_volume_share"),
                     ratio.alias("cost_zone_delta_ratio"), "zone_volume")
    confirmed = (F.col("zone_volume") > 0) & (
        ((F.col("cost_zone_volume_share") >= p.zone_min_share)
         & (F.col("cost_zone_delta_ratio").isNull() | (F.col("cost_zone_delta_ratio") >= 0)))
        | (F.col("cost_zone_delta_ratio") >= p.demand_delta_ratio))
    return out.withColumn("volume_profile_confirmed", F.coalesce(confirmed, F.lit(False))).drop(
        "zone_volume")


def detect_setups(bars: DataFrame, p: SetupParams = SetupParams()) -> DataFrame:
    """Taken setups with their levels, entry, exit and confirmations (one row each)."""
    from barloom.session import materialize

    b = materialize(bar_features(clean_bars(bars), p))
    last = b.groupBy("symbol").agg(F.max("rn").alias("last_rn"))
    c = materialize(candidates(b, p).join(last, "symbol"))
    ids = SETUP_KEYS
    c = events.range_max(c, b, "dip_rn", "break_rn", "vol_ratio", "update_volume_ratio", ids)
    c = c.withColumn("abs_lo", F.greatest(F.col("hl_rn") - 2, F.lit(0))).withColumn(
        "abs_hi", F.least(F.col("hl_rn") + 2, F.col("last_rn")))
    c = events.range_max(c, b, "abs_lo", "abs_hi", "vol_ratio", "absorption_volume_ratio", ids)
    c = events.range_max(c, b, "abs_lo", "abs_hi", "lower_wick", "absorption_wick_ratio", ids)
    c = c.join(cost_zone(c, b, p), ids, "left").fillna(False, ["volume_profile_confirmed"])
    absorbed = F.coalesce((F.col("absorption_volume_ratio") >= p.absorption_ratio)
                          | (F.col("absorption_wick_ratio") >= p.absorption_wick), F.lit(False))
    c = (c.withColumn("absorption_confirmed", absorbed)
          .withColumn("liquidity_confirmed", F.col("absorption_confirmed")
                      | F.col("volume_profile_confirmed")))
    if p.require_liquidity:
        c = c.where("liquidity_confirmed")
    # Entry search window: from three bars after the higher low, for entry_lookahead bars.
    c = c.withColumn("entry_start", F.least(F.col("hl_rn") + p.pivot_right, F.col("last_rn")))
    c = c.withColumn("entry_end", F.least(F.col("entry_start") + p.entry_lookahead - 1,
                                          F.col("last_rn")))
    win = events.span_rows(c.select(*ids, "entry_start", "entry_end", "dip", "higher_low"),
                           b.select("symbol", "rn", "low", "close", "prev_high", "vol_ratio"),
                           "entry_start", "entry_end")
    depth = (F.col("dip") - F.col("bar_low")) / F.col("dip")
    sweep = ((F.col("bar_low") < F.col("dip")) & depth.between(p.sweep_min, p.sweep_max)
             & (F.col("bar_close") > F.col("dip")) & (F.col("bar_vol_ratio") >= p.entry_ratio))
    momentum = ((F.col("bar_rn") > F.col("entry_start")) & (F.col("bar_close") > F.col("bar_prev_high"))
                & (F.col("bar_vol_ratio") >= p.entry_ratio) & (F.col("bar_close") > F.col("higher_low")))
    entries = win.groupBy(*ids).agg(F.min(F.when(sweep, F.col("bar_rn"))).alias("sweep_rn"),
                                    F.min(F.when(momentum, F.col("bar_rn"))).alias("momentum_rn"))
    c = c.join(entries, ids).withColumn("entry_rn", F.coalesce("sweep_rn", "momentum_rn")).where(
        F.col("entry_rn").isNotNull() & (F.col("update_volume_ratio") >= p.update_ratio))
    c = c.withColumn("trigger", F.when(F.col("sweep_rn").isNotNull(), "sweep").otherwise("momentum"))
    at_entry = b.select("symbol", F.col("rn").alias("entry_rn"), F.col("close").alias("entry_price"),
                        F.coalesce("atr", F.lit(0.0)).alias("atr_at_entry"))
    c = c.join(at_entry, ["symbol", "entry_rn"])
    stop = F.least(F.col("dip") * (1 - p.stop_close_buffer),
                   F.col("dip") - F.col("atr_at_entry") * p.stop_atr_buffer)
    c = c.withColumn("stop_level", stop)
    risk = F.greatest(F.col("entry_price") - F.col("stop_level"), F.col("entry_price") * p.min_risk_share)
    c = c.withColumn("target_level", F.greatest(F.col("entry_price") + risk * p.reward_multiple,
                                                F.col("break_high")))
    c = materialize(c)
    closes = b.select("symbol", "rn", F.col("close").alias("low"), F.col("close").alias("high"))
    highs = b.select("symbol", "rn", "low", "high")
    stop_hit = events.first_hit(
        c.select("symbol", F.col("entry_rn").alias("rn"), F.lit("down").alias("side"),
                 F.col("stop_level").alias("level")).dropDuplicates(), closes)
    tgt_hit = events.first_hit(
        c.select("symbol", F.col("entry_rn").alias("rn"), F.lit("up").alias("side"),
                 F.col("target_level").alias("level")).dropDuplicates(), highs)
    c = (c.join(stop_hit.select("symbol", F.col("rn").alias("entry_rn"),
                                F.col("level").alias("stop_level"), F.col("hit_rn").alias("stop_rn")),
                ["symbol", "entry_rn", "stop_level"], "left")
          .join(tgt_hit.select("symbol", F.col("rn").alias("entry_rn"),
                               F.col("level").alias("target_level"), F.col("hit_rn").alias("target_rn")),
                ["symbol", "entry_rn", "target_level"], "left"))
    stop_first = F.col("stop_rn").isNotNull() & (F.col("target_rn").isNull()
                                                  | (F.col("stop_rn") < F.col("target_rn")))
    c = (c.withColumn("exit_rn", F.when(stop_first, F.col("stop_rn")).otherwise(F.col("target_rn")))
          .withColumn("outcome", F.when(stop_first, "stop")
                      .when(F.col("target_rn").isNotNull(), "target").otherwise("open")))
    kept = events.accept_chain(
        c.withColumn("rn", F.col("dip_rn")).withColumn("__busy", F.coalesce("exit_rn", "entry_rn")),
        ["symbol"], "__busy")
    # Look up the time of each bar that the setup names, all in one join.
    named = {"peak": "prev_high_rn", "dip": "dip_rn", "breakout": "break_rn", "retest": "hl_rn",
             "entry": "entry_rn", "exit": "exit_rn"}
    points = kept.select(*ids, F.explode(F.array(*[
        F.struct(F.lit(name).alias("name"), F.col(rn).alias("rn")) for name, rn in named.items()])).alias("p"))
    times = points.select(*ids, "p.name", "p.rn").join(b.select("symbol", "rn", "date"), ["symbol", "rn"]).groupBy(
        *ids).agg(F.map_from_entries(F.collect_list(F.struct("name", "date"))).alias("at"))
    out = kept.join(times, ids)

    def point(name: str, price: str):
        return F.struct(F.col("at")[name].alias("time"), F.col(price).alias("price"))

    number = F.row_number().over(Window.partitionBy("symbol").orderBy("entry_rn"))
    return out.select(
        "symbol", number.alias("setup_id"),
        F.struct(*[point(name, price).alias(name) for name, price in (
            ("peak", "prev_high"), ("dip", "dip"), ("breakout", "break_high"), ("retest", "higher_low"))]).alias("swings"),
        F.struct(F.col("at")["entry"].alias("time"), F.col("entry_price").alias("price"), "trigger").alias("entry"),
        F.struct(F.col("stop_level").alias("stop"), F.col("target_level").alias("target")).alias("plan"),
        F.struct(F.col("at")["exit"].alias("time"), "outcome").alias("exit"),
        F.struct(F.col("update_volume_ratio").alias("breakout_volume"),
                 F.struct(F.col("absorption_volume_ratio").alias("volume"), F.col("absorption_wick_ratio").alias("wick"),
                          F.col("absorption_confirmed").alias("confirmed")).alias("absorption"),
                 F.struct(F.col("profile_poc_price").alias("busiest_price"),
                          F.col("cost_zone_volume_share").alias("zone_share"), F.col("cost_zone_delta_ratio").alias("zone_delta"),
                          F.col("volume_profile_confirmed").alias("confirmed")).alias("profile")).alias("evidence"))


def setup_summary(setups: DataFrame) -> DataFrame:
    """Setups per symbol with mean reward to risk, and how they were entered and ended."""
    reward = F.try_divide(F.col("plan.target") - F.col("entry.price"), F.col("entry.price") - F.col("plan.stop"))
    return setups.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("setups"), F.avg(reward).alias("mean_reward_to_risk"),
        F.count_if(F.col("entry.trigger") == "sweep").alias("entered_on_sweep"),
        *[F.count_if(F.col("exit.outcome") == outcome).alias(outcome) for outcome in ("target", "stop", "open")],
        F.count_if("evidence.profile.confirmed").alias("backed_by_profile"))


def liquidity_position_size(setups: DataFrame, bars: DataFrame, capital: float = 100000.0,
                            risk_fraction: float = 0.01, min_stop_share: float = 0.005) -> DataFrame:
    """Shares per setup entry from notional weights, a risk limit and a cash limit.

    A symbol's weight is its share of the summed mean notional (close times
    volume) over all symbols, equal weights when that sum is 0.
    """
    notional = clean_bars(bars).groupBy("symbol").agg(
        F.avg(F.col("close") * F.col("volume")).alias("mean_notional"))
    notional = notional.cache()
    total, n = notional.agg(F.sum("mean_notional"), F.count(F.lit(1))).first()
    if total is not None and total > 0:
        weights = notional.select("symbol", (F.col("mean_notional") / F.lit(total)).alias("weight"))
    else:
        weights = notional.select("symbol", F.lit(1.0 / max(n, 1)).alias("weight"))
    s = setups.select("symbol", "setup_id", F.col("entry.time").alias("entry_time"),
                      F.col("entry.price").alias("entry_price"), F.col("plan.stop").alias("stop_level")
                      ).join(weights, "symbol", "left")
    dist = F.greatest(F.col("entry_price") - F.col("stop_level"), F.col("entry_price") * min_stop_share)
    by_risk = F.floor(F.try_divide(F.lit(capital * risk_fraction) * F.col("weight"), dist))
    by_cash = F.floor(F.try_divide(F.lit(capital) * F.col("weight"), F.col("entry_price")))
    return s.select("symbol", "setup_id", "entry_time", "entry_price", "stop_level", "weight",
                    dist.alias("stop_distance"),
                    F.coalesce(F.least(by_risk, by_cash), F.lit(0.0)).cast("double").alias("shares"))


def weekly_bars(bars: DataFrame) -> DataFrame:
    """Intraday bars rolled up to calendar weeks (Monday start)."""
    clean = clean_bars(bars)
    wk = F.date_trunc("week", F.col("date")).cast("timestamp_ntz")
    return clean.groupBy("symbol", wk.alias("date")).agg(
        F.min_by("open", "date").alias("open"), F.max("high").alias("high"),
        F.min("low").alias("low"), F.max_by("close", "date").alias("close"),
        F.sum("volume").alias("volume"))


def macro_structure(weekly: DataFrame, p: SetupParams = SetupParams()) -> DataFrame:
    """Last swing high (else the highest high), the lowest low after it (else the
    lowest low), the highest high after that (else the dip bar) and whether the
    rebound clears the first high.  The earliest bar wins ties."""
    ip = ix.IntradayParams(pivot_left=p.weekly_pivot, pivot_right=p.weekly_pivot)
    w = Window.partitionBy("symbol").orderBy("date")
    f = weekly.select("symbol", "date", "high", "low", *ix.pivot_columns(w, ip)[:2],
                      (F.row_number().over(w) - 1).alias("rn"))
    top = f.groupBy("symbol").agg(
        F.max(F.when(F.col("pivot_high"), F.col("rn"))).alias("piv_rn"),
        F.min_by("rn", F.struct(-F.col("high"), F.col("rn"))).alias("max_rn"),
        F.count(F.lit(1)).alias("weekly_rows"))
    top = top.select("symbol", F.coalesce("piv_rn", "max_rn").alias("high_rn"), "weekly_rows")
    g = f.join(top, "symbol")
    dip = g.groupBy("symbol").agg(
        F.min_by(F.when(F.col("rn") > F.col("high_rn"), F.col("rn")),
                 F.when(F.col("rn") > F.col("high_rn"), F.struct("low", "rn"))).alias("after"),
        F.min_by("rn", F.struct("low", "rn")).alias("lowest"))
    g = g.join(dip.select("symbol", F.coalesce("after", "lowest").alias("dip_rn")), "symbol")
    reb = g.groupBy("symbol").agg(
        F.min_by(F.when(F.col("rn") > F.col("dip_rn"), F.col("rn")),
                 F.when(F.col("rn") > F.col("dip_rn"), F.struct(-F.col("high"), F.col("rn"))))
        .alias("after"), F.first("dip_rn").alias("dip_rn"))
    picks = top.join(reb.select("symbol", "dip_rn", F.coalesce("after", "dip_rn").alias("reb_rn")),
                     "symbol")
    pts = f.select("symbol", "rn", "date", "high", "low")

    def at(col, t, v, src):
        return pts.select("symbol", F.col("rn").alias(col), F.col("date").alias(t), F.col(src).alias(v))

    out = (picks.join(at("high_rn", "weekly_last_major_high_time", "weekly_last_major_high", "high"),
                      ["symbol", "high_rn"])
                .join(at("dip_rn", "weekly_post_high_dip_time", "weekly_post_high_dip", "low"),
                      ["symbol", "dip_rn"])
                .join(at("reb_rn", "weekly_rebound_high_time", "weekly_rebound_high", "high"),
                      ["symbol", "reb_rn"]))
    return out.select(
        "symbol", "weekly_last_major_high_time", "weekly_last_major_high",
        "weekly_post_high_dip_time", "weekly_post_high_dip", "weekly_rebound_high_time",
        "weekly_rebound_high",
        F.try_divide(F.col("weekly_rebound_high"), F.col("weekly_post_high_dip"))
        .alias("__r"), "weekly_rows").select(
        "*", (F.col("__r") - 1).alias("weekly_rebound_pct_from_dip"),
        (F.col("weekly_rebound_high") > F.col("weekly_last_major_high")).alias("weekly_macro_update")
    ).drop("__r")
