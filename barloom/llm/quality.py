"""Score texts for quality by word vectors and a small neural network.

Words get vectors by random indexing: every word has a sparse random vector of its own, and
what stands around it in all documents adds up to a second one. A document's vectors are
pooled, over all its words and over its different words, and a network of two layers turns
the pools into a probability. The network learns from a bounded sample of labelled documents;
a part of that sample is kept for the temperature that makes its probabilities honest.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barloom.llm.texts import parts_by_size, read_documents
from barloom.session import materialize
from barloom.sources.landed import read_table

TOKEN = re.compile(r"\w+|[^\w\s]+|\n")
#: Length of a word vector, and how many of its random vector's components aren't zero.
DIMENSIONS, FILLED = 64, 6
#: Words with a vector of their own: those in most documents of the sample. Others go by their shape.
VOCABULARY = 2_000
#: Words that count as around another one, on each side.
REACH = 2
#: Labelled documents of each class that the network is fitted on, at most.
FITTED_DOCUMENTS = 5_000
HIDDEN, EPOCHS, LEARNING_RATE, DECAY = 24, 300, 0.01, 1e-3
#: Bytes of text that are looked at together.
BATCH = 1 << 22
#: Every text is scored from this probability on as good.
THRESHOLD = 0.3


def shape(token: str) -> str:
    """What a word looks like: its kind of characters and its length in three steps."""
    kind = ("digits" if token.isdigit() else "capitals" if token.isupper() and len(token) > 1
            else "small" if token.islower() else "title" if token.istitle()
            else "mixed" if token[0].isalnum() else "marks")
    return f"<{kind} {min(len(token) // 5, 2)}>"


SHAPES = [f"<{kind} {size}>" for kind in ("digits", "capitals", "small", "title", "mixed", "marks")
          for size in range(3)]


class Vocabulary(dict):
    """Numbers of known words; an unknown one has that of its shape, kept while there is room."""

    def __init__(self, words: list[str]):
        super().__init__({word: i for i, word in enumerate(SHAPES + words)})
        self.most = len(self) + 500_000

    def __missing__(self, token: str) -> int:
        number = self[shape(token)]
        if len(self) < self.most and len(token) < 40:
            self[token] = number
        return number


def random_vectors(words: list[str]) -> np.ndarray:
    """A few ones and minus ones for each word, always the same for the same word."""
    vectors = np.zeros((len(words), DIMENSIONS))
    for row, word in zip(vectors, words):
        rng = np.random.default_rng(zlib.crc32(word.encode()))
        row[rng.choice(DIMENSIONS, FILLED, replace=False)] = rng.choice([-1.0, 1.0], FILLED)
    return vectors


def numbered(texts: list[str | None], known: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all texts in one array, and where each text ends."""
    split = [TOKEN.findall(text or "") for text in texts]
    ends = np.cumsum([len(words) for words in split], dtype=np.int64)
    return np.fromiter(map(known.__getitem__, chain.from_iterable(split)), np.int64), ends


def surroundings(docs: DataFrame, words: list[str]) -> np.ndarray:
    """For every word, the random vectors of all words around it, summed over all documents.

    A task counts which words meet, and sends one row for each word that it saw.
    """
    size = len(SHAPES) + len(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, met = Vocabulary(words), np.zeros(size * size, np.int64)
        for batch in batches:
            for part in parts_by_size(batch, BATCH):
                numbers, ends = numbered(part.column(0).to_pylist(), known)
                owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
                for step in range(1, REACH + 1):
                    same = owner[step:] == owner[:-step]
                    np.add.at(met, (numbers[:-step] * size + numbers[step:])[same], 1)
        met = met.reshape(size, size)
        sums = (met + met.T) @ random_vectors(SHAPES + words)
        seen = np.nonzero(met.any(axis=0) | met.any(axis=1))[0]
        yield pa.RecordBatch.from_pydict({"word": pa.array(seen, pa.int32()), "sums": pa.array(
            list(sums[seen].astype(np.int64)), pa.list_(pa.int64()))})

    rows = docs.select("text").mapInArrow(count, "word int, sums array<long>").groupBy("word").agg(
        F.array(*[F.sum(F.col("sums")[i]) for i in range(DIMENSIONS)]).alias("sums")).collect()
    total = np.zeros((size, DIMENSIONS))
    for row in rows:  # one for each known word
        total[row.word] = row.sums
    return total


def word_vectors(around: np.ndarray, words: list[str]) -> np.ndarray:
    """Each word's surroundings, without what all words have in common, beside its random vector."""
    length = np.linalg.norm(around, axis=1, keepdims=True)
    around = around / np.maximum(length, 1)
    around = around - around[length[:, 0] > 0].mean(axis=0) if length.any() else around
    return np.concatenate([around, random_vectors(SHAPES + words) / np.sqrt(FILLED)], axis=1)


def pooled(texts: list[str | None], known: Vocabulary, vectors: np.ndarray) -> np.ndarray:
    """Mean vector over a text's words, and over its different words, with the share of the latter."""
    result = np.zeros((len(texts), 2 * vectors.shape[1] + 1))
    for row, text in zip(result, texts):
        counts = Counter(TOKEN.findall(text or ""))
        if counts:
            rows = vectors[[known[token] for token in counts]]
            n = np.fromiter(counts.values(), float)
            row[:] = np.concatenate([n @ rows / n.sum(), rows.mean(axis=0), [len(n) / n.sum()]])
    return result


class Network:
    """Two layers, fitted by Adam on all rows at once; rows count by their weight."""

    def __init__(self, x: np.ndarray, good: np.ndarray, weight: np.ndarray):
        rng = np.random.default_rng(7)
        self.centre, self.spread = x.mean(axis=0), x.std(axis=0) + 1e-3
        self.temperature = 1.0
        fitted = np.arange(len(x)) % 5 != 0  # the sample comes in the order of a hash
        self.layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
                       rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
        self._fit(x[fitted], good[fitted], weight[fitted] / weight[fitted].sum())
        self._calibrate(self.logits(x[~fitted]), good[~fitted], weight[~fitted])

    def _fit(self, x: np.ndarray, good: np.ndarray, weight: np.ndarray) -> None:
        x = (x - self.centre) / self.spread
        first, second = ([np.zeros_like(layer) for layer in self.layers] for _ in range(2))
        for epoch in range(1, EPOCHS + 1):
            w1, b1, w2, b2 = self.layers
            hidden = np.tanh(x @ w1 + b1)
            error = weight * (sigmoid(hidden @ w2 + b2) - good)
            back = np.outer(error, w2) * (1 - hidden ** 2)
            slopes = [x.T @ back + DECAY * w1, back.sum(axis=0), hidden.T @ error + DECAY * w2, error.sum(keepdims=True)]
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope ** 2
                self.layers[i] = self.layers[i] - LEARNING_RATE * (first[i] / (1 - 0.9 ** epoch)) / (
                    np.sqrt(second[i] / (1 - 0.999 ** epoch)) + 1e-8)

    def _calibrate(self, logits: np.ndarray, good: np.ndarray, weight: np.ndarray) -> None:
        """Divide by the temperature that makes the kept part of the sample likeliest."""
        def loss(temperature: float) -> float:
            p = np.clip(sigmoid(logits / temperature), 1e-9, 1 - 1e-9)
            return float(-(weight * np.log(np.where(good == 1, p, 1 - p))).sum())

        if len(logits):
            self.temperature = min(np.geomspace(0.25, 8, 61).tolist(), key=loss)

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return (np.tanh((x - self.centre) / self.spread @ w1 + b1) @ w2 + b2) / self.temperature

    def score(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(x))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fitted_sample(labelled: DataFrame, most: int = FITTED_DOCUMENTS) -> DataFrame:
    """At most ``most`` labelled documents of each class, those whose ids hash lowest.

    ``place`` orders them by that hash, and ``weight`` says how many of its class each stands for.
    Only ids that hash low enough to come into question are sorted.
    """
    known = labelled.filter("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max("quality").cast("int").alias("quality"))
    counts = known.groupBy("quality").agg(F.count("*").alias("of_class"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    near = known.join(F.broadcast(counts), "quality").withColumn("place", place).filter(
        F.col("place") <= (1 << 40) * (most + 10 * most ** 0.5 + 100) / F.col("of_class"))
    order = Window.partitionBy("quality").orderBy("place", "doc_id")
    return near.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= most).select(
        "doc_id", "quality", "place", F.greatest(F.col("of_class") / most, F.lit(1.0)).alias("weight"))


IN_WORKER: dict[str, Vocabulary] = {}


def learn_scorer(docs: DataFrame, labelled: DataFrame) -> Callable[[Column], Column]:
    """A column function from a text to its score, from 0 to 1: how likely is it good?

    ``labelled`` has ``doc_id`` and ``quality`` (1 or 0) of the documents to learn from. Which words
    are known and how the network weighs them comes from a sample of these; the words' vectors come
    from all of ``docs``. Without labels of both classes nothing can be learned: every score is 1.
    """
    spark = docs.sparkSession
    learned = materialize(docs.select("doc_id", "text").join(F.broadcast(fitted_sample(labelled)), "doc_id"))
    if learned.select("quality").distinct().count() < 2:
        return lambda text: F.lit(1.0)
    words_of = F.pandas_udf(lambda texts: pd.Series([list({*TOKEN.findall(t or "")}) for t in texts]), "array<string>")
    frequent = learned.select(F.explode(words_of("text")).alias("word")).groupBy("word").count() \
        .orderBy(F.desc("count"), "word").limit(VOCABULARY).collect()
    words = [row.word for row in frequent]
    vectors = word_vectors(surroundings(docs, words), words)

    def pooled_in_worker(texts: pd.Series, name: str, tables: tuple[list[str], np.ndarray]) -> np.ndarray:
        if name not in IN_WORKER:  # a worker process keeps the words it has seen
            IN_WORKER.clear()
            IN_WORKER[name] = Vocabulary(tables[0])
        return pooled(list(texts), IN_WORKER[name], tables[1])

    name, tables = uuid.uuid4().hex, spark.sparkContext.broadcast((words, vectors))
    pools = F.pandas_udf(lambda texts: pd.Series(list(pooled_in_worker(texts, name, tables.value))), "array<double>")
    points = learned.select("quality", "weight", "place", "doc_id", pools("text").alias("pools")).toPandas() \
        .sort_values(["place", "doc_id"])
    network = Network(np.stack(points["pools"]), points["quality"].to_numpy(), points["weight"].to_numpy())
    return F.pandas_udf(lambda texts: pd.Series(network.score(pooled_in_worker(texts, name, tables.value))), "double")


def score_texts(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` of every row, having learned from ``labelled``.

    Whole texts are scored; a null text counts as empty, and all empty texts get the same score.
    Repeated rows are scored each on their own; a label given twice counts as the higher one. An
    empty table gives an empty result. Other columns are not read.
    """
    return docs.select("doc_id", learn_scorer(docs, labelled)(F.col("text")).alias("score"))


def held_out() -> Column:
    """A fifth of all documents, by id, kept from learning so that scores can be tested."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, having learned from the labels of those not held out."""
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    scored = score_texts(read_documents(spark, folder), labels.filter(~held_out()))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
