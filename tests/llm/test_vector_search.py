import numpy as np
from pyspark.sql import functions as F

from barloom.llm import vector_search
from barloom.llm.vector_search import nearest, search_tile

SCHEMA = "vec_id long, embedding array<float>, rank int"


def plain_search(vectors, queries, k):
    out = []
    for q in sorted(queries):
        scores = [(-float(np.dot(vectors[q].astype("f8"), v.astype("f8"))), i)
                  for i, v in vectors.items() if i != q and len(v) == len(vectors[q])]
        out += [(q, rank + 1, i) for rank, (_, i) in enumerate(sorted(scores)[:k])]
    return out


def test_equals_brute_force_over_several_tiles(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "TILE_CANDIDATES", 150)
    monkeypatch.setattr(vector_search, "TILE_QUERIES", 20)
    rng = np.random.default_rng(1)
    # Whole numbers, so that many scores tie exactly.
    vectors = {i: rng.integers(-3, 4, 8).astype("f4") for i in range(700)}
    vectors |= {i: vectors[3] for i in range(700, 900)} | {2000: np.ones(5, "f4"), 2010: np.ones(5, "f4")}
    vectors = {i: v for i, v in vectors.items() if v.any()}
    rows = [(i, v.tolist(), 0) for i, v in vectors.items()]
    rows += [(5000, None, 0), (5010, [0.0] * 8, 0), (5020, [1.0, None] * 4, 0), (None, [1.0] * 8, 0),
             (5030, [float("nan")] * 8, 0), (5040, [float("inf")] + [0.0] * 7, 0), (5050, [], 0), rows[10]]
    got = nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, 5)
    want = plain_search(vectors, [i for i in vectors if i % 10 == 0], 5)
    assert [tuple(r)[:3] for r in got.orderBy("query_id", "rank").collect()] == want


def test_tiles_meet_when_they_are_dealt_over_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "TILE_CANDIDATES", 100)
    monkeypatch.setattr(vector_search, "TILE_QUERIES", 20)
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(size=8).astype("f4") for i in range(600)}
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        got = nearest(spark.createDataFrame([(i, v.tolist(), 0) for i, v in vectors.items()], SCHEMA),
                      F.col("vec_id") % 10 == 0, 5).orderBy("query_id", "rank").collect()
    finally:
        spark.conf.set(key, before)
    assert [tuple(r)[:3] for r in got] == plain_search(vectors, range(0, 600, 10), 5)


def test_tile_keeps_the_best_of_real_numbers():
    rng = np.random.default_rng(2)
    c = rng.normal(size=(5000, 48)).astype("f4") * rng.lognormal(size=(5000, 1)).astype("f4")
    got = sorted(search_tile(np.arange(40), c[:40], np.arange(5000), c, 7))
    vectors = dict(enumerate(c))
    assert {(q, v) for q, v, _ in got} == {(q, v) for q, _, v in plain_search(vectors, range(40), 7)}


def test_empty_table(spark):
    assert nearest(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
