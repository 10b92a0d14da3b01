"""Exact k-means on whole numbers, with centroids found by walking sorted lists.

For every dimension the centroids are sorted by their component there. From a vector's own
component one walks outward in all lists at once, always to the nearer neighbour. A centroid
is compared in full when a list first meets it. Whatever no list has met yet is at least as far
away as the frontiers of all lists together, so the walk ends once that sum exceeds the best
distance found. Sums of integers are exact in any order, so the result doesn't depend on how
rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.session import materialize
from barloom.sources.landed import read_table

#: Components per unit of the original vectors.
SCALE = 64
#: Scaled components are held within this bound, so that squared distances fit 64 bits.
LARGEST = 1 << 27
#: Vectors that walk the lists together.
STEP = 4096
FAR = np.iinfo(np.int64).max


def whole_vectors(embeddings: DataFrame, dimensions: int) -> DataFrame:
    """``vec_id`` and ``point``: floor(64 x) of each component of every vector that can be used."""
    vector = F.col("embedding")
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(F.greatest(F.least(
        x.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))).cast("int"))
    return embeddings.filter((F.size(vector) == dimensions) & fine).select("vec_id", scaled.alias("point"))


class SortedCentroids:
    """Centroids (one a row), and for every dimension their order and sorted components."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable")
        # A step beyond either end of a list is farther than any centroid.
        self.edges = np.pad(np.take_along_axis(centroids, self.order, axis=0), ((1, 1), (0, 0)))

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each point's nearest centroid; ties: smaller number."""
        cluster = np.zeros(len(points), np.int64)
        distance = np.full(len(points), FAR)
        for at in range(0, len(points), STEP):
            part = slice(at, at + STEP)
            self._walk(points[part], cluster[part], distance[part])
        return cluster, distance

    def _walk(self, points: np.ndarray, cluster: np.ndarray, distance: np.ndarray) -> None:
        k, columns = len(self.centroids), np.arange(points.shape[1])
        active = np.arange(len(points))
        # Position, in the padded lists, of the next centroid below and above each component.
        above = np.stack([np.searchsorted(self.edges[1:-1, d], points[:, d]) for d in columns], axis=1) + 1
        below = above - 1
        met = np.zeros((len(points), k), bool)
        for _ in range(k):
            x = points[active]
            down = np.where(below > 0, x - self.edges[below, columns], FAR)
            up = np.where(above <= k, self.edges[above, columns] - x, FAR)
            lower = down <= up
            step = np.where(lower, below, above)
            frontier = np.where(lower, down, up)
            below, above = below - lower, above + ~lower
            new = np.zeros_like(met)
            new[np.arange(len(active))[:, None], self.order[step - 1, columns]] = True
            new &= ~met
            met |= new
            for number in range(k):  # in ascending order, so that only a smaller distance replaces
                rows = np.nonzero(new[:, number])[0]
                found = ((x[rows] - self.centroids[number]) ** 2).sum(axis=1)
                old, at = distance[active[rows]], active[rows]
                better = (found < old) | ((found == old) & (number < cluster[at]))
                distance[at[better]], cluster[at[better]] = found[better], number
            open_rows = (frontier ** 2).sum(axis=1) <= distance[active]
            if not open_rows.any():
                break
            active, met = active[open_rows], met[open_rows]
            below, above = below[open_rows], above[open_rows]


def points_of(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    flat = batch.column(batch.schema.get_field_index("point")).flatten()
    return flat.to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dimensions)


def cluster_sums(vectors: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """Number of vectors and sum of each component, by the number of the nearest centroid.

    Tasks add up their own rows first, so at most one row for each task and centroid is shuffled.
    """
    dimensions = centroids.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = SortedCentroids(centroids)
        sums = np.zeros((len(centroids), dimensions + 1), np.int64)
        for batch in batches:
            points = points_of(batch, dimensions)
            cluster, _ = lists.nearest(points)
            for number in np.unique(cluster):
                own = points[cluster == number]
                sums[number, 0] += len(own)
                sums[number, 1:] += own.sum(axis=0)
        used = np.nonzero(sums[:, 0])[0]
        yield pa.RecordBatch.from_pydict({
            "cluster": pa.array(used, pa.int32()),
            "sums": pa.array(sums[used].tolist(), pa.list_(pa.int64()))})

    parts = vectors.select("point").mapInArrow(add_up, "cluster int, sums array<long>")
    total = parts.groupBy("cluster").agg(
        F.array(*[F.sum(F.col("sums")[i]) for i in range(dimensions + 1)]).alias("sums"))
    return {row.cluster: (row.sums[0], row.sums[1:]) for row in total.collect()}


def first_centroids(vectors: DataFrame, k: int) -> np.ndarray:
    """The ``k`` vectors whose ids hash lowest, in that order."""
    chosen = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.filter(F.col("vec_id").isNotNull()).orderBy(chosen, "point").limit(k).collect()
    return np.array([row.point for row in rows], np.int64)


def cluster_vectors(embeddings: DataFrame, k: int = 16, rounds: int = 3,
                    dimensions: int = 64) -> DataFrame:
    """Assign every vector to one of ``k`` centroids, after ``rounds`` of moving these.

    Returns one row per usable row of ``embeddings``: ``vec_id``, ``cluster``, ``distance``
    (squared, in units of 1/64), ``cluster_inertia`` and ``inertia`` (distances summed over the
    cluster and over all) and ``centroid_sha256`` of the final centroid's components.

    Vectors that are null, have another length or hold null or non-finite components take no part.
    Repeated rows count each. A row without an id is assigned but never starts a centroid. With
    fewer than ``k`` vectors there are as many centroids; without any, or without ids, the result
    is empty. Components beyond 2^21 count as 2^21. Other columns are not read.
    """
    spark = embeddings.sparkSession
    vectors = materialize(whole_vectors(embeddings, dimensions))
    schema = "vec_id long, cluster int, distance long"
    centroids = first_centroids(vectors, k)
    if not len(centroids):
        return spark.createDataFrame([], f"{schema}, cluster_inertia long, inertia long, centroid_sha256 string")
    for _ in range(rounds):
        for number, (count, sums) in cluster_sums(vectors, centroids).items():
            centroids[number] = [total // count for total in sums]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = SortedCentroids(centroids)
        for batch in batches:
            cluster, distance = lists.nearest(points_of(batch, dimensions))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)],
                names=["vec_id", "cluster", "distance"])

    assigned = materialize(vectors.mapInArrow(assign, schema))
    inertia = {row.cluster: row.total for row in
               assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]

    def by_cluster(values: list) -> Column:
        return F.array(*[F.lit(value) for value in values])[F.col("cluster")]

    return assigned.select(
        "*", by_cluster([inertia.get(i, 0) for i in range(len(centroids))]).cast("long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        by_cluster(digests).alias("centroid_sha256"))


def cluster_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen clusters of all embeddings, with how tight each one is."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
