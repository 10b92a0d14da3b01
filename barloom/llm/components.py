"""Connected components of links between ids."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.session import materialize

#: Links that one task joins up by itself before ids are labelled over all links.
TASK_LINKS = 200_000


def joined_up(links: DataFrame, tasks: int) -> DataFrame:
    """Fewer links that connect the same ids: each task ties its own groups to their smallest id."""
    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict[int, int] = {}

        def top(x: int) -> int:
            while above.setdefault(x, x) != x:
                above[x] = x = above[above[x]]
            return x

        for batch in batches:
            for a, b in zip(*(column.to_pylist() for column in batch.columns)):
                a, b = top(a), top(b)
                above[max(a, b)] = min(a, b)
        ids = list(above)
        yield pa.RecordBatch.from_pydict({"a": pa.array([top(x) for x in ids], pa.int64()),
                                          "b": pa.array(ids, pa.int64())})

    return links.select("a", "b").coalesce(tasks).mapInArrow(tie, "a long, b long")


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for the ids in ``links`` (``a``, ``b``).

    ``links`` are read twice and should be stored. Every round takes the smallest label among
    neighbours, then the label of that label, so the number of rounds grows with the logarithm
    of the longest chain. Links that one task can join up need no rounds.
    """
    tasks = -(-links.count() // TASK_LINKS) or 1
    tied = materialize(joined_up(links, tasks))
    if tasks == 1:
        return tied.select(F.col("b").alias("id"), F.col("a").alias("component"))
    edges = materialize(tied.union(tied.select("b", "a")).distinct())
    labels = materialize(edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component")))
    while True:
        near = edges.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(
            F.min("component").alias("near"))
        closer = labels.join(near, F.col("id") == F.col("a")).select(
            "id", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        jump = labels.select(F.col("id").alias("at"), F.col("component").alias("further"))
        moved = materialize(closer.join(jump, F.col("component") == F.col("at")).select(
            "id", "old", F.least("component", "further").alias("component")))
        labels = moved.drop("old")
        if moved.filter("component != old").isEmpty():
            return labels
