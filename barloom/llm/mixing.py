"""Interleave sources so that every stretch of the mix holds them in their target weights.

A source's rows are cut into blocks. With weight w, its block number i may not start before
place i / w and has to be done by place (i + 1) / w. Taking, at every place, the released
block with the earliest deadline meets all deadlines, so no source is ever a whole block
ahead of its weight or behind it. Every table is cut into about the same number of blocks,
whose places are worked out one after the other over the whole table; nothing is rounded
to a period, so no error adds up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barloom.llm.texts import read_documents
from barloom.session import materialize

#: Blocks that a table is cut into; a source's last one can be shorter, which makes a few more.
BLOCKS = 20_000
#: Places that are dealt out before the sources' next blocks are sorted anew.
STRETCH = 100
#: Units in which weights are counted, so that releases and deadlines are exact.
UNITS = 10 ** 10
#: Parts in which the rows of each source are numbered.
PARTS = 256


def square_root_weights(sizes: DataFrame) -> DataFrame:
    """Weights that lie between equal shares and shares by size."""
    return sizes.select("source", F.sqrt("rows").alias("weight"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def deal_places(sources: DataFrame) -> DataFrame:
    """Give every block its place: ``source``, ``block``, ``release``, ``deadline``, ``slot``.

    ``sources`` has ``source``, ``weight`` (in any unit) and ``blocks``, one row per source;
    the whole list fits in one row, as it is a list of names. Where no block is released,
    because a source has run out, the one with the earliest deadline comes early.
    """
    listed = sources.agg(F.sort_array(F.collect_list(F.struct("source", "weight", "blocks"))).alias("all")) \
        .filter(F.size("all") > 0)
    total = F.aggregate("all", F.lit(0.0), lambda sum_, s: sum_ + s["weight"])
    # One row; written so that the steps below read these values instead of working them out.
    listed = materialize(listed.withColumn("total", total))
    listed = materialize(listed.select("all", F.transform("all", lambda s: F.greatest(F.lit(1), F.round(
        F.try_divide(s["weight"], F.col("total")) * UNITS).cast("long"))).alias("units")))
    whole = F.aggregate("units", F.lit(0).cast("long"), lambda sum_, u: sum_ + u)

    def turn(source, block, blocks, units):
        """A source's next block; fields are in the order by which blocks are chosen."""
        return F.struct(F.ceil((block + 1) * F.col("whole") / units).alias("deadline"), source.alias("source"),
                        F.floor(block * F.col("whole") / units).alias("release"), block.alias("block"),
                        blocks.alias("blocks"), units.alias("units"))

    listed = materialize(listed.withColumn("whole", whole))
    listed = materialize(listed.select("whole", F.aggregate(
        "all", F.lit(0).cast("long"), lambda sum_, s: sum_ + s["blocks"]).alias("places"), F.zip_with(
        "all", "units", lambda s, u: turn(s["source"], F.lit(0).cast("long"), s["blocks"], u)).alias("turns")))

    def place(state, at):
        early = F.transform(state["turns"], lambda t: F.struct((t["release"] > at).alias("early"), t.alias("turn")))
        return let(F.array_min(early)["turn"], lambda chosen: F.struct(
            F.filter(F.transform(state["turns"], lambda t: F.when(t["source"] == chosen["source"], turn(
                t["source"], t["block"] + 1, t["blocks"], t["units"])).otherwise(t)),
                lambda t: t["block"] < t["blocks"]).alias("turns"),
            F.concat(state["order"], F.array(chosen)).alias("order")))

    def stretch(state, start):
        """Deal out a stretch of places among the only sources that can get one."""
        def sorted_turns(chosen):
            return F.sort_array(F.filter(state["turns"], chosen))

        def deal(waiting, later):
            soon = F.filter(state["turns"], lambda t: (t["release"] > start) & (t["release"] < start + STRETCH))
            rest = [F.slice(turns, STRETCH + 1, F.greatest(F.size(turns), F.lit(1))) for turns in (waiting, later)]
            near = F.concat(F.slice(waiting, 1, STRETCH), soon, F.slice(later, 1, STRETCH))
            places = F.sequence(start, F.least(start + STRETCH, F.col("places")) - 1)
            dealt = F.aggregate(places, F.struct(near.alias("turns"), F.slice(near, 1, 0).alias("order")), place)
            return let(dealt, lambda d: F.struct(F.concat(d["turns"], *rest).alias("turns"), F.concat(
                state["order"], F.array(d["order"])).alias("order")))

        return let(sorted_turns(lambda t: t["release"] <= start), lambda waiting: let(
            sorted_turns(lambda t: t["release"] >= start + STRETCH), lambda later: deal(waiting, later)))

    begin = F.struct(F.col("turns"), F.slice(F.array("turns"), 1, 0).alias("order"))
    order = F.aggregate(F.sequence(F.lit(0).cast("long"), F.col("places") - 1, F.lit(STRETCH).cast("long")),
                        begin, stretch, lambda state: F.flatten(state["order"]))
    return materialize(listed.select(order.alias("order"))).select(F.posexplode("order").alias("slot", "turn")) \
        .select("turn.source", "turn.block", "turn.release", "turn.deadline", F.col("slot").cast("long").alias("slot"))


def mix(rows: DataFrame, weights: DataFrame | None = None, blocks: int = BLOCKS) -> DataFrame:
    """Give every row its place in the mix; no row is lost or repeated.

    Returns ``row`` (a struct of all columns, so that none can clash), ``source``, ``block``
    (its number within the source), ``release`` and ``deadline`` (counted in blocks),
    ``slot`` (the block's place) and ``position``, by which the mix is ordered. Rows need
    ``doc_id`` and ``source``; a null source counts as one of its own, named by the empty
    string. Within a source rows are in an order that depends on ``doc_id`` alone; rows that
    repeat an id get neighbouring positions. ``weights`` (``source``, ``weight``) defaults to
    the square roots of the sources' sizes; a source that it lacks gets the least weight
    there is. Up to the end of the first source that runs out, every source is less than a
    block from its share; from then on none falls behind, and the others fill the gaps by
    their deadlines. The table is cut into ``blocks`` blocks, so a reader who wants all
    sources in a shorter stretch than a few of them asks for more, or shuffles as it reads.
    """
    source, spread = F.coalesce(F.col("source"), F.lit("")), F.xxhash64("doc_id")
    keyed = rows.select(F.struct("*").alias("row"), source.alias("source"), spread.alias("spread"),
                        F.pmod(spread, F.lit(PARTS)).alias("part"))
    parts = materialize(rows.groupBy(source.alias("source"), F.pmod(spread, F.lit(PARTS)).alias("part")).count())
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("source", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    sizes = parts.groupBy("source").agg(F.sum("count").alias("rows"))
    block_rows = -(-(parts.agg(F.sum("count")).first()[0] or 1) // blocks)
    if weights is None:
        weights = square_root_weights(sizes)
    weights = weights.groupBy(source.alias("source")).agg(F.max("weight").alias("weight"))
    places = deal_places(sizes.join(weights, "source", "left").select(
        "source", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"),
        F.ceil(F.col("rows") / block_rows).alias("blocks")))
    inside = Window.partitionBy("source", "part").orderBy("spread", F.col("row.doc_id"))
    return keyed.withColumn("number", F.row_number().over(inside) - 1) \
        .join(starts, ["source", "part"]) \
        .withColumn("number", F.col("number") + F.col("start")) \
        .withColumn("block", F.floor(F.col("number") / block_rows)) \
        .join(places, ["source", "block"]) \
        .select("row", "source", "block", "release", "deadline", "slot",
                (F.col("slot") * block_rows + F.pmod("number", F.lit(block_rows))).alias("position"))


def in_mixed_order(rows: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """The same rows and columns, ordered as mixed across and within the files written."""
    return mix(rows, weights).select("row", "position").repartitionByRange("position") \
        .sortWithinPartitions("position").select("row.*")


def mixing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where does each document stand when sources are mixed by the square roots of their sizes?"""
    docs = read_documents(spark, folder).select("doc_id", "source")
    return mix(docs).select("row.doc_id", "source", "block", "release", "deadline", "slot", "position")
