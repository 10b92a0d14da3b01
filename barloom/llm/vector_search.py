"""Exact top-k inner products by a block matrix join over quantised vectors.

Queries and candidates are dealt into a grid of tiles. In a tile, 8-bit codes are
multiplied as matrices, which gives every inner product within a known error. Pairs that
may still beat the worst of a query's best k are computed again from the original vectors,
in double precision, and pushed on the query's heap; the heaps of all tiles are merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barloom.sources.landed import read_table

#: Vectors per side of a tile, and candidates multiplied at once within it.
TILE_QUERIES, TILE_CANDIDATES, STEP = 2048, 16384, 2048
#: Columns multiplied at once: products of 8-bit codes summed over as many stay exact in float32.
EXACT_COLUMNS = 1024


class Codes:
    """Vectors as 8-bit codes times a scale each, with the length of what rounding left."""

    def __init__(self, vectors: np.ndarray):
        self.exact = vectors.astype(np.float64)
        self.scale = np.abs(self.exact).max(axis=1, keepdims=True) / 127
        codes = np.rint(self.exact / self.scale)
        self.codes = codes.astype(np.int8)
        self.length = np.linalg.norm(codes * self.scale, axis=1)
        self.error = np.linalg.norm(self.exact - codes * self.scale, axis=1)
        self.full_length = np.linalg.norm(self.exact, axis=1)

    def bounds(self, other: Codes, part: slice) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products with a part of ``other``, and the most they can be off."""
        sums = np.zeros((len(self.codes), len(other.codes[part])))
        for at in range(0, self.codes.shape[1], EXACT_COLUMNS):
            columns = slice(at, at + EXACT_COLUMNS)
            sums += (self.codes[:, columns].astype(np.float32)
                     @ other.codes[part, columns].astype(np.float32).T)
        off = (np.outer(self.full_length, other.error[part])
               + np.outer(self.error, other.length[part]))
        reach = np.outer(self.full_length, other.full_length[part])
        return sums * self.scale * other.scale[part].T, off * (1 + 1e-9) + reach * 1e-12


def search_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray,
                candidates: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
    """The best ``k`` candidates of the tile for each query, as (query, candidate, score)."""
    q, c = Codes(queries), Codes(candidates)
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    for at in range(0, len(ids), STEP):
        part = slice(at, at + STEP)
        part_ids = ids[part]
        estimate, off = q.bounds(c, part)
        own = query_ids[:, None] == part_ids
        low = np.where(own, -np.inf, estimate - off)
        floor = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
        if low.shape[1] > k:
            floor = np.maximum(floor, np.partition(low, -k, axis=1)[:, -k])
        rows, columns = np.nonzero((estimate + off >= floor[:, None]) & ~own)
        scores = np.concatenate([np.empty(0)] + [
            (q.exact[rows[i:i + 65536]] * c.exact[part][columns[i:i + 65536]]).sum(axis=1)
            for i in range(0, len(rows), 65536)])
        # Best first within a query; more than k of one part can't enter.
        order = np.lexsort((part_ids[columns], -scores, rows))
        first = np.searchsorted(rows, rows[order])
        for i in order[np.arange(len(order)) - first < k].tolist():
            heap, item = heaps[rows[i]], (float(scores[i]), -int(part_ids[columns[i]]))
            if len(heap) < k:
                heapq.heappush(heap, item)
            else:
                heapq.heappushpop(heap, item)
    for query, heap in zip(query_ids.tolist(), heaps):
        for score, negative_id in heap:
            yield query, -negative_id, score


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of vectors that can be compared, one for each id."""
    vector = F.col("embedding")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return embeddings.select("vec_id", "embedding").filter(
        F.col("vec_id").isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)
    ).groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def nearest(embeddings: DataFrame, is_query, k: int = 20) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query.

    ``is_query`` is a condition on ``embeddings``; every other vector is a candidate.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller
    ``vec_id``. With fewer than ``k`` candidates all are returned. Vectors that are null,
    zero or hold null or non-finite components, and rows without an id, take no part. Rows
    that repeat an id count once, with their largest vector. Only vectors of one length are
    compared. Other columns are not read.
    """
    vectors = usable_vectors(embeddings).withColumn("dim", F.size("embedding"))
    counts = vectors.agg(F.count("*").alias("all"), F.count_if(is_query).alias("queries")).first()
    across = -(-counts["all"] // TILE_CANDIDATES) or 1
    down = -(-counts["queries"] // TILE_QUERIES) or 1

    def dealt(over: int):
        # An int, like the exploded numbers: both sides' keys need equal types to meet in one task.
        return F.pmod(F.xxhash64("vec_id"), F.lit(over)).cast("int")

    queries = vectors.filter(is_query).select(
        "*", dealt(down).alias("row"),
        F.explode(F.sequence(F.lit(0), F.lit(across - 1))).alias("column"))
    candidates = vectors.select(
        "*", dealt(across).alias("column"),
        F.explode(F.sequence(F.lit(0), F.lit(down - 1))).alias("row"))

    def tile(left: pa.Table, right: pa.Table) -> pa.Table:
        def matrix(table: pa.Table) -> np.ndarray:
            flat = table["embedding"].combine_chunks().flatten()
            return flat.to_numpy(zero_copy_only=False).reshape(len(table), -1)

        if not len(left) or not len(right):
            rows = []
        else:
            rows = list(search_tile(left["vec_id"].to_numpy(), matrix(left),
                                    right["vec_id"].to_numpy(), matrix(right), k))
        columns = list(zip(*rows)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()),
                         "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    keys = "dim", "row", "column"
    found = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(
        tile, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth id."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
