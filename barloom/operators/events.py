"""Forward event searches over per-symbol bar sequences.

Two building blocks shared by the gap-fill, target-exit and trade jobs:

``first_hit``
    For each event (a bar number and a price level), the first *later* bar of
    the same symbol whose low falls to the level (side ``down``) or whose high
    rises to it (side ``up``).  A plain join of events to all later bars costs
    events x bars per symbol.  Instead bars form blocks, and blocks form larger
    blocks, each with its extreme prices.  An event looks at the rest of its own
    block on every level, takes the nearest block that can hold a hit and goes
    down into it, so it meets a fixed number of rows on each level.

``accept_chain``
    Keeps one live event at a time per group: an event is taken only after
    the previous taken event has exited.  One pass over a group's sorted events
    carries the last exit; a group is one symbol's events of one kind, bounded
    by its bar count.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEVER = 2 ** 62  # exit bar number of an event that never exits


def number_bars(bars: DataFrame, key: str = "symbol", time: str = "date") -> DataFrame:
    """Append ``rn``: 0-based position of each bar within its symbol, by time."""
    return bars.withColumn("rn", F.row_number().over(
        Window.partitionBy(key).orderBy(time)) - 1)


def _hits(side: Column, level: Column, low: Column, high: Column) -> Column:
    """Whether a price range meets the level: down/up touch it, above/below clear it."""
    return (F.when(side == "down", low <= level).when(side == "up", high >= level)
             .when(side == "above", low > level).otherwise(high < level))


def range_tree(bars: DataFrame, key: str, low: str, high: str, block: int, levels: int) -> DataFrame:
    """Bars and blocks of them, blocks of blocks and so on, with the extremes of their prices.

    Level 0 holds the bars. A node's ``up`` is the number of its block one level higher; at the
    top level all nodes of a symbol stand together.
    """
    node = bars.select(F.col(key).alias("k"), F.lit(0).alias("level"), F.col("rn").cast("long").alias("node"),
                       F.col(low).alias("low"), F.col(high).alias("high"),
                       F.col(low).alias("top_low"), F.col(high).alias("least_high"))
    tree = node
    for level in range(1, levels):
        node = node.groupBy("k", F.lit(level).alias("level"), F.floor(F.col("node") / block).alias("node")).agg(
            F.min("low").alias("low"), F.max("high").alias("high"),
            F.max("top_low").alias("top_low"), F.min("least_high").alias("least_high"))
        tree = tree.union(node)
    up = F.when(F.col("level") < levels - 1, F.floor(F.col("node") / block)).otherwise(F.lit(0))
    return tree.withColumn("up", up.cast("long"))


def first_hit(events: DataFrame, bars: DataFrame, key: str = "symbol", block: int = 64,
              low: str = "low", high: str = "high", levels: int = 3) -> DataFrame:
    """Append ``hit_rn`` to events ``(key, rn, side, level, ...)``.

    ``bars`` holds ``(key, rn, low, high)``.  ``hit_rn`` is the smallest bar
    number greater than the event's with ``low <= level`` (side ``down``),
    ``high >= level`` (side ``up``), ``low > level`` (side ``above``) or
    ``high < level`` (side ``below``); null when none or when ``level`` is null.
    Events are identified by ``(key, rn, side, level)``.
    """
    ids = ["k", "e_rn", "e_side", "e_level"]
    tree = range_tree(bars, key, low, high, block, levels)
    reached = _hits(F.col("e_side"), F.col("e_level"),
                    F.when(F.col("e_side") == "above", F.col("top_low")).otherwise(F.col("low")),
                    F.when(F.col("e_side") == "below", F.col("least_high")).otherwise(F.col("high")))
    # On every level an event looks at the rest of the block it stands in; the lowest level
    # with a hit is the nearest.
    own = [F.floor(F.col("rn") / block ** level).cast("long") for level in range(levels)]
    steps = F.array(*[F.struct(F.lit(level).alias("level"), own[level].alias("after"),
                               (own[level + 1] if level < levels - 1 else F.lit(0).cast("long")).alias("up"))
                      for level in range(levels)])
    wanted = (events.where(F.col("level").isNotNull())
              .select(F.col(key).alias("k"), F.col("rn").alias("e_rn"), F.col("side").alias("e_side"),
                      F.col("level").alias("e_level"), steps.alias("steps")).distinct()
              .select(*ids, F.inline("steps")))
    found = (wanted.join(tree, ["k", "level", "up"]).where((F.col("node") > F.col("after")) & reached)
             .groupBy(*ids).agg(F.min(F.struct("level", "node")).alias("n")).select(*ids, "n.level", "n.node"))
    for level in range(levels - 1, 0, -1):  # go down into the block that was found
        inside = (found.where(F.col("level") == level).select(*ids, F.col("node").alias("up"))
                  .join(tree.where(F.col("level") == level - 1).drop("level"), ["k", "up"]).where(reached)
                  .groupBy(*ids).agg(F.min("node").alias("node"))
                  .select(*ids, F.lit(level - 1).alias("level"), "node"))
        found = found.where(F.col("level") < level).unionByName(inside)
    found = found.select(F.col("k").alias(key), F.col("e_rn").alias("rn"), F.col("e_side").alias("side"),
                         F.col("e_level").alias("level"), F.col("node").alias("hit_rn"))
    return events.join(found, [key, "rn", "side", "level"], "left")


def next_flagged(flag: Column, key: str = "symbol") -> Column:
    """Bar number of the nearest later bar where ``flag`` holds (needs ``rn``)."""
    w = (Window.partitionBy(key).orderBy(F.col("rn").desc())
         .rowsBetween(Window.unboundedPreceding, -1))
    return F.last(F.when(flag, F.col("rn")), ignorenulls=True).over(w)


def accept_chain(events: DataFrame, group: list[str], exit_col: str = "exit_rn") -> DataFrame:
    """Keep events that start after the previously kept event's exit bar.

    ``events`` holds ``(*group, rn, exit_col)``; a null exit means the event
    never exits, so nothing after it is kept.  Returns the kept rows.
    """
    def keep(rows: pd.DataFrame) -> pd.DataFrame:
        kept, busy_until = [], -1
        for rn, free in rows[["rn", "free"]].sort_values(["rn", "free"]).itertuples(index=False):
            if rn > busy_until:
                kept.append(rn)
                busy_until = free
        return pd.DataFrame({**{c: rows[c].iloc[0] for c in group}, "rn": kept})[[*group, "rn"]]

    rows = events.select(*group, F.col("rn").cast("long").alias("rn"),
                         F.coalesce(F.col(exit_col), F.lit(NEVER)).cast("long").alias("free"))
    chosen = rows.groupBy(*group).applyInPandas(keep, rows.drop("free").schema)
    return events.join(chosen, [*group, "rn"], "left_semi")


def span_rows(spans: DataFrame, bars: DataFrame, lo: str, hi: str, key: str = "symbol",
              block: int = 64) -> DataFrame:
    """Every bar with ``lo <= rn <= hi`` of each span row, joined by (symbol, block).

    Each span is exploded into the blocks it touches, so a span costs its
    own length plus at most two partial blocks, never the symbol's history.
    Bar columns other than the key come prefixed with ``bar_``.
    """
    b = bars.select(key, *[F.col(c).alias(f"bar_{c}") for c in bars.columns if c != key])
    b = b.withColumn("__blk", F.floor(F.col("bar_rn") / block))
    ex = spans.withColumn("__blk", F.explode(F.sequence(F.floor(F.col(lo) / block),
                                                        F.floor(F.col(hi) / block))))
    return (ex.join(b, [key, "__blk"])
              .where((F.col("bar_rn") >= F.col(lo)) & (F.col("bar_rn") <= F.col(hi)))
              .drop("__blk"))


def range_max(spans: DataFrame, bars: DataFrame, lo: str, hi: str, value: str, out: str,
              ids: list[str], key: str = "symbol", block: int = 64) -> DataFrame:
    """Max of ``value`` over bars ``lo..hi`` per span: whole blocks from block maxima,
    the two partial edge blocks bar by bar."""
    b = bars.select(key, "rn", value).withColumn("__blk", F.floor(F.col("rn") / block))
    summary = b.groupBy(key, "__blk").agg(F.max(value).alias("__bmax"))
    s = spans.select(*ids, lo, hi).withColumn("__lb", F.floor(F.col(lo) / block)).withColumn(
        "__hb", F.floor(F.col(hi) / block))
    inner = (s.where(F.col("__hb") - F.col("__lb") >= 2)
              .withColumn("__blk", F.explode(F.sequence(F.col("__lb") + 1, F.col("__hb") - 1)))
              .join(summary, [key, "__blk"]).groupBy(*ids).agg(F.max("__bmax").alias("__m1")))
    edges = (s.withColumn("__blk", F.explode(F.array_distinct(F.array("__lb", "__hb"))))
              .join(b, [key, "__blk"])
              .where((F.col("rn") >= F.col(lo)) & (F.col("rn") <= F.col(hi)))
              .groupBy(*ids).agg(F.max(value).alias("__m2")))
    both = edges.join(inner, ids, "left").select(*ids, F.greatest("__m1", "__m2").alias(out))
    return spans.join(both, ids, "left")
