"""Made-up texts: good ones are plain sentences, bad ones shout, repeat or are littered with marks."""

import random

import numpy as np
import pytest

from barloom.llm.quality import (DIMENSIONS, REACH, SHAPES, THRESHOLD, TOKEN, Vocabulary, fitted_sample,
                                 random_vectors, score_texts, surroundings)

COMMON = "the house river stone walks under green light with many small birds over water".split()


def spoiled(words, rng):
    return rng.choice([lambda: " ".join(w + rng.choice(["&&&", "%%%"]) for w in words),
                       lambda: " ".join(words).upper() + "!!", lambda: " ".join(words[:1] * len(words))])()


@pytest.fixture(scope="module")
def corpus(spark):
    rng, rows, labels = random.Random(8), [], []
    for i in range(800):
        words, quality = rng.choices(COMMON, k=rng.randint(20, 120)), int(i % 5 != 1)
        rows.append((i, " ".join(words) + "." if quality else spoiled(words, rng), 0.5, "x"))
        labels.append((i, quality))
    return (spark.createDataFrame(rows, "doc_id long, text string, score double, quality string"),
            spark.createDataFrame(labels, "doc_id long, quality int"), dict(labels))


def test_held_out_documents_are_told_apart(corpus):
    docs, labels, truth = corpus
    scores = {r.doc_id: r.score for r in score_texts(docs, labels.filter("doc_id % 4 != 2")).collect()}
    held_out = [i for i in truth if i % 4 == 2]
    assert sum((scores[i] >= THRESHOLD) == bool(truth[i]) for i in held_out) >= 0.97 * len(held_out)


def test_odd_rows(spark, corpus):
    docs, labels, _ = corpus
    odd = spark.createDataFrame(
        [(1000, None, 0.0, None), (1001, "", 0.0, ""), (1002, "green stone " * 40_000, 0.0, ""),
         (None, "green light", 0.0, ""), (1, "the house", 0.0, ""), (1003, " \t", 0.0, "")], docs.schema)
    scored = score_texts(docs.union(odd), labels.union(labels.limit(9))).collect()
    assert len(scored) == 806 and all(0 <= r.score <= 1 for r in scored)
    scores = {r.doc_id: r.score for r in scored}
    assert scores[1000] == scores[1001] == scores[1003]


def test_without_labels_or_rows(corpus):
    docs, labels, _ = corpus
    assert {r.score for r in score_texts(docs, labels.filter("quality = 1")).collect()} == {1.0}
    assert score_texts(docs.limit(0), labels).count() == 0


def test_surroundings_count_every_document(spark):
    texts, words = ["the red house, the river", None, "", "the the", "red UNKNOWN house"], ["the", "house", "red"]
    known, expected = Vocabulary(words), np.zeros((len(SHAPES) + 3, DIMENSIONS))
    own = random_vectors(SHAPES + words)
    for text in texts:
        numbers = [known[token] for token in TOKEN.findall(text or "")]
        for i, word in enumerate(numbers):
            for j in range(max(0, i - REACH), min(len(numbers), i + REACH + 1)):
                if i != j:
                    expected[word] += own[numbers[j]]
    table = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    assert (surroundings(table, words) == expected).all()


def test_sample_is_bounded_and_keeps_shares(spark):
    labels = spark.range(3000).selectExpr("id AS doc_id", "int(id % 10 != 0) AS quality")
    rows = fitted_sample(labels, 500).collect()
    by_class = {q: [r for r in rows if r.quality == q] for q in (0, 1)}
    assert {q: len(r) for q, r in by_class.items()} == {0: 300, 1: 500}
    assert sum(r.weight for r in rows) == pytest.approx(3000)
    highest = max(r.place for r in by_class[1])
    assert labels.filter(f"quality = 1 AND pmod(xxhash64(doc_id), {1 << 40}) <= {highest}").count() == 500
