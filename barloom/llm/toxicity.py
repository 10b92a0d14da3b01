"""Score texts for toxicity with two Kneser-Ney models of how words are spelled.

One model is counted from toxic documents, one from ordinary ones. Both fall back on the
same shorter contexts, counted over all documents, so a spelling that neither has seen is
as likely under either. A word's evidence is the difference of its two log-likelihoods.
Insults are a few words in a long text, so a document is judged by the passages where the
evidence per word is strongest, not by its average alone.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import Counter
from collections.abc import Callable

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barloom.llm.texts import map_batches, read_documents
from barloom.session import materialize
from barloom.sources.landed import read_table

WORD = re.compile(r"[^\W\d_]+")
#: Characters of a spelling n-gram; words start with as many marks less one and end with one.
ORDER = 5
START, STOP = "\x02", "\x03"
DISCOUNT = 0.75
#: Labelled documents of each class that the models and the calibration are fitted on, at most.
FITTED_DOCUMENTS = 5_000
#: Words of a passage, and the evidence of one word at most, in natural logarithms.
PASSAGE, STRONGEST = 12, 12.0
CACHED_WORDS = 500_000
#: Slots, a power of two, in which the shared contexts of one length are counted by hash.
SLOTS = 1 << 20
#: Every text is scored from this probability on as toxic.
THRESHOLD = 0.3


def spelled(word: str) -> list[str]:
    marked = START * (ORDER - 1) + word + STOP
    return [marked[i:i + ORDER] for i in range(len(marked) - ORDER + 1)]


def count_spellings(docs: DataFrame) -> DataFrame:
    """``gram``, ``toxic`` and ``n``: how often each class spells a word part, over all rows."""
    def make():
        def rows(texts, labels):
            words = Counter()
            for text, toxic in zip(texts, labels):
                for word, n in Counter(WORD.findall((text or "").lower())).items():
                    words[toxic, word] += n
            grams = Counter()
            for (toxic, word), n in words.items():
                for gram in spelled(word):
                    grams[gram, toxic] += n
            return [(gram, toxic, n) for (gram, toxic), n in grams.items()]
        return rows

    return map_batches(docs, "gram string, toxic int, n long", ["text", "toxic"], make) \
        .groupBy("gram", "toxic").agg(F.sum("n").alias("n"))


def shared_contexts(docs: DataFrame) -> np.ndarray:
    """In how many different ways are shorter word parts continued to the left, in all documents?

    One table for each length below ORDER, of a fixed size however many documents there are.
    By the slot of a part it has its ways, by that of a context the ways of all parts that
    begin with it, and their number. Parts that share a slot are counted together.
    """
    def make():
        def rows(texts):
            words = {word for text in texts for word in WORD.findall((text or "").lower())}
            return [(gram,) for gram in {gram for word in words for gram in spelled(word)}]
        return rows

    def slot(gram: Column) -> Column:
        return F.pmod(F.xxhash64(gram), F.lit(SLOTS)).cast("int").alias("slot")

    def shortened(longer: DataFrame) -> DataFrame:
        return longer.groupBy(F.substring("gram", 2, ORDER).alias("gram")).agg(
            F.count("*").alias("ways"))

    parts = materialize(shortened(map_batches(docs, "gram string", ["text"], make).distinct()))
    table = np.zeros((ORDER - 1, 3, SLOTS), "f4")
    for length in range(ORDER - 1, 0, -1):
        context, none = F.substring("gram", 1, length - 1), F.lit(0)
        by_slot = parts.select(F.inline(F.array(
            F.struct(slot(F.col("gram")), F.col("ways").alias("ways"), none.alias("total"), none.alias("kinds")),
            F.struct(slot(context), none.alias("ways"), F.col("ways").alias("total"), F.lit(1).alias("kinds")),
        ))).groupBy("slot").agg(*[F.sum(c).cast("float").alias(c) for c in ("ways", "total", "kinds")])
        rows = by_slot.toPandas()
        table[length - 1][:, rows["slot"]] = rows[["ways", "total", "kinds"]].to_numpy().T
        parts = shortened(parts)
    return table


def slot_of(gram: str) -> int:
    """The slot that Spark's ``xxhash64`` gives."""
    return xxhash.xxh64_intdigest(gram.encode(), 42) % SLOTS


class SpellingModels:
    """Kneser-Ney models of both classes over the shared contexts of all documents."""

    def __init__(self, counts: list[tuple[str, int, int]], shared: np.ndarray):
        self.counts = {(toxic, gram): n for gram, toxic, n in counts}
        self.totals: Counter = Counter()
        self.kinds: Counter = Counter()
        for (toxic, gram), n in self.counts.items():
            self.totals[toxic, gram[:-1]] += n
            self.kinds[toxic, gram[:-1]] += 1
        self.shared = shared
        self.floor = 1 / (float(shared[0][2][slot_of("")]) + 1)  # by the number of characters
        self._backed: dict[str, float] = {}
        self._grams: dict[str, float] = {}

    def backed_off(self, gram: str) -> float:
        """Probability of the last character after the others, by the shared contexts."""
        if not gram:
            return self.floor
        if gram not in self._backed:
            ways, total, kinds = self.shared[len(gram) - 1]
            rest, context = self.backed_off(gram[1:]), slot_of(gram[:-1])
            if all_ways := float(total[context]):
                known = min(float(ways[slot_of(gram)]), all_ways)
                rest = (max(known - DISCOUNT, 0) + DISCOUNT * float(kinds[context]) * rest) / all_ways
            self._backed[gram] = rest
        return self._backed[gram]

    def gram_evidence(self, gram: str) -> float:
        """Log-probability of the gram's last character if toxic, less that if ordinary."""
        result, rest = 0.0, self.backed_off(gram[1:])
        for toxic, sign in ((1, 1), (0, -1)):
            seen = rest
            if total := self.totals.get((toxic, gram[:-1])):
                n, kinds = self.counts.get((toxic, gram), 0), self.kinds[toxic, gram[:-1]]
                seen = (max(n - DISCOUNT, 0) + DISCOUNT * kinds * rest) / total
            result += sign * math.log(seen)
        return result

    def evidence(self, word: str) -> float:
        """Log-likelihood of the word's spelling if toxic, less that if ordinary."""
        result, known = 0.0, self._grams
        for gram in spelled(word):
            value = known.get(gram)
            if value is None:
                if len(known) >= CACHED_WORDS:
                    known.clear()
                    self._backed.clear()
                value = known[gram] = self.gram_evidence(gram)
            result += value
        return max(-STRONGEST, min(STRONGEST, result))


class Evidence(dict):
    """Evidence by word, filled on demand and emptied when full."""

    def __init__(self, models: SpellingModels):
        super().__init__()
        self.models = models

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = self.models.evidence(word)
        return value


IN_WORKER: dict[str, Evidence] = {}


def text_features(text: str, evidence: Evidence) -> tuple[float, float, float]:
    """Evidence of the strongest word, of the strongest passage per word, and of all per word."""
    values = np.array([evidence[word] for word in WORD.findall(text.lower())])
    if not len(values):
        return 0.0, 0.0, 0.0
    sums = np.concatenate([[0.0], np.cumsum(values)])
    size = min(PASSAGE, len(values))
    return (float(values.max()), float((sums[size:] - sums[:-size]).max() / size),
            float(values.mean()))


def features_by(counts: DataFrame, contexts: np.ndarray) -> Callable[[Column], Column]:
    """``text_features`` as a column function, by the given spelling counts.

    The counts come from a bounded sample of documents and the shared contexts have a fixed
    size; both are sent to every executor.
    """
    shared = counts.sparkSession.sparkContext.broadcast(
        ([tuple(r) for r in counts.select("gram", "toxic", "n").collect()], contexts))
    name = uuid.uuid4().hex

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        if name not in IN_WORKER:  # a worker process keeps its models from batch to batch
            IN_WORKER.clear()
            IN_WORKER[name] = Evidence(SpellingModels(*shared.value))
        return pd.Series([list(text_features(text or "", IN_WORKER[name])) for text in texts])

    return features


def fitted_sample(labelled: DataFrame, most: int = FITTED_DOCUMENTS) -> DataFrame:
    """At most ``most`` labelled documents of each class, chosen by a hash of their ids.

    ``weight`` says for how many labelled documents of its class each one stands.
    """
    order = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = labelled.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id") \
        .agg(F.max("toxic").cast("int").alias("toxic"))
    weights = known.groupBy("toxic").agg(
        F.greatest(F.count("*") / most, F.lit(1.0)).alias("weight"))
    return known.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= most).drop("n") \
        .join(F.broadcast(weights), "toxic")


def calibrate(features: np.ndarray, toxic: np.ndarray, counted: np.ndarray) -> list[float]:
    """Intercept and weights of a logistic regression, by Newton's method.

    Each document counts as ``counted`` ones, so that a class cut short by the sample keeps
    its true share. The few numbers of each sampled document come to the driver for this.
    """
    x = np.column_stack([np.ones(len(features)), features])
    weights, ridge = np.zeros(x.shape[1]), np.diag([1e-6] + [0.1] * features.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counted * (toxic - p)) - ridge @ weights
        weights = weights + np.linalg.solve((x * (counted * p * (1 - p))[:, None]).T @ x + ridge, slope)
    return weights.tolist()


def learn_scorer(docs: DataFrame, labelled: DataFrame) -> Callable[[Column], Column]:
    """A column function from a text to its score, from 0 to 1: how likely is it toxic?

    ``labelled`` has ``doc_id`` and ``toxic`` (1 or 0) of the documents to learn from. Models
    are counted on half of the sample and calibrated on the other half; the contexts that they
    share are counted over all of ``docs``. Without labels of
    both classes nothing can be learned and every score is 0.
    """
    sample = F.broadcast(fitted_sample(labelled))
    learned = materialize(docs.select("doc_id", "text").join(sample, "doc_id"))
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))
    counts = materialize(count_spellings(learned.filter(half == 0)))
    tried = learned.filter(half == 1)
    if any(x.select("toxic").distinct().count() < 2 for x in (counts, tried)):
        return lambda text: F.lit(0.0)
    features = features_by(counts, shared_contexts(docs))
    points = tried.select("toxic", "weight", features(F.col("text")).alias("features")).toPandas()
    start, *rest = calibrate(np.stack(points["features"]), points["toxic"].to_numpy(),
                             points["weight"].to_numpy())
    weights = F.array(*[F.lit(w) for w in rest])

    def score(text: Column) -> Column:
        terms = F.zip_with(features(text), weights, lambda x, w: x * w)
        return 1 / (1 + F.exp(-F.aggregate(terms, F.lit(start), lambda a, x: a + x)))

    return score


def score_texts(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` of every row, having learned from ``labelled``.

    Whole texts are scored; a null text counts as empty, and empty texts get the score of no
    evidence. Repeated rows are scored each on their own. Other columns are not read.
    """
    return docs.select("doc_id", learn_scorer(docs, labelled)(F.col("text")).alias("score"))


def held_out() -> Column:
    """A quarter of all documents, by id, kept from learning so that scores can be tested."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2


def drop_toxic(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The documents that score below the threshold, with all their columns."""
    return docs.filter(learn_scorer(docs, labelled)(F.col("text")) < THRESHOLD)


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, having learned from the labels of those not held out."""
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    scored = score_texts(read_documents(spark, folder), labels.filter(~held_out()))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
