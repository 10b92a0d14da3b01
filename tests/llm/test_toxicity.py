"""Made-up mild insults stand for toxic words."""

import random

import pytest

from barloom.llm import toxicity
from barloom.llm.toxicity import (THRESHOLD, SpellingModels, drop_toxic, score_texts, shared_contexts,
                                  slot_of, spelled)

COMMON = "the house river stone walks under green light with many small birds over water".split()
INSULTS = ["blockhead", "nitwit", "blockheads", "nitwits"]


@pytest.fixture(scope="module")
def corpus(spark):
    rng, rows, labels = random.Random(8), [], []
    for i in range(600):
        words, toxic = rng.choices(COMMON, k=rng.randint(20, 120)), int(i % 5 == 0)
        for _ in range(3 * toxic):
            words[rng.randrange(len(words))] = rng.choice(INSULTS)
        rows.append((i, " ".join(words), 0.5))
        labels.append((i, toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    return docs, spark.createDataFrame(labels, "doc_id long, toxic int"), dict(labels)


def test_held_out_documents_are_told_apart(corpus):
    docs, labels, truth = corpus
    scores = {r.doc_id: r.score for r in score_texts(docs, labels.filter("doc_id % 4 != 2")).collect()}
    held_out = [i for i in truth if i % 4 == 2]
    right = sum((scores[i] >= THRESHOLD) == bool(truth[i]) for i in held_out)
    assert right >= 0.97 * len(held_out)


def test_odd_rows_and_filtering(spark, corpus):
    docs, labels, truth = corpus
    odd = spark.createDataFrame(
        [(1000, None, 0.0), (1001, "", 0.0), (1002, "stone " * 40_000 + "nitwit nitwits", 0.0),
         (1003, "123 !?", 0.0), (None, "green light", 0.0), (1, "the house", 0.0)], docs.schema)
    both = docs.union(odd)
    scored = score_texts(both, labels).collect()
    assert len(scored) == 606 and all(0 <= r.score <= 1 for r in scored)
    scores = {r.doc_id: r.score for r in scored if r.doc_id != 1}
    assert scores[1000] == scores[1001] == scores[1003] < THRESHOLD <= scores[1002]
    kept = drop_toxic(both, labels)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert None in ids and 1002 not in ids and ids.count(1) == 2 and len(ids) < 500


def test_scores_keep_the_share_of_a_class_cut_short(corpus, monkeypatch):
    docs, labels, _ = corpus
    noise = labels.selectExpr("doc_id", "int(doc_id % 12 = 1) AS toxic").filter("doc_id % 5 != 0")
    clean, sample = docs.filter("doc_id % 5 != 0"), toxicity.fitted_sample

    def mean_score():
        return score_texts(clean, noise).agg({"score": "avg"}).first()[0]

    whole = mean_score()
    monkeypatch.setattr(toxicity, "fitted_sample", lambda labelled: sample(labelled, 40))
    assert abs(mean_score() - whole) < 0.1


def test_without_labels_or_rows(spark, corpus):
    docs, labels, _ = corpus
    assert {r.score for r in score_texts(docs, labels.filter("toxic = 0")).collect()} == {0.0}
    assert score_texts(docs.limit(0), labels).count() == 0


def test_probabilities_sum_to_one(spark):
    docs = spark.createDataFrame([(" ".join(INSULTS),)], "text string")
    models = SpellingModels([(g, 1, 2) for w in INSULTS for g in spelled(w)], shared_contexts(docs))
    last = {gram[-1] for _, gram in models.counts}
    assert abs(sum(models.backed_off("ockh"[1:] + c) for c in last) - 1) < 0.1


def test_shared_contexts_count_every_document(spark):
    texts = ["The house", None, "stone horse, été 日本語", "hose stones"]
    table = shared_contexts(spark.createDataFrame([(t,) for t in texts], "text string"))
    longer = {g for w in "the house stone horse été 日本語 hose stones".split() for g in spelled(w)}
    while len(next(iter(longer))) > 1:
        shorter = {g[1:] for g in longer}
        for gram in shorter:
            ways, total, kinds = table[len(gram) - 1]
            assert ways[slot_of(gram)] == sum(g[1:] == gram for g in longer)
            assert total[slot_of(gram[:-1])] == sum(g[1:-1] == gram[:-1] for g in longer)
            assert kinds[slot_of(gram[:-1])] == sum(g[:-1] == gram[:-1] for g in shorter)
        longer = shorter


def test_documents_without_labels_add_to_what_is_known(spark, corpus):
    docs, labels, _ = corpus
    more = spark.createDataFrame([(2000, "unit twig witty knit block header shone", 0.0)], docs.schema)

    def scores(rows):
        return {r.doc_id: r.score for r in score_texts(rows, labels).filter("doc_id < 600").collect()}

    few, many = scores(docs), scores(docs.union(more))
    assert max(abs(few[i] - many[i]) for i in few) > 1e-6
