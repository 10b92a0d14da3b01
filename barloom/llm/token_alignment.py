"""Align the tokens of two tokenizers on the same text.

Where a token of either tokenizer ends at the same byte, the text is cut; the tokens between
two cuts form a group. Any byte range of a text gives a ``Fragment``: what stands before its
first cut, the groups closed within it, and what stands after its last cut. Fragments join
associatively, so the ranges of a long document can be encoded in different tasks and joined
as a tree. Ranges end where a word begins, as no token of either tokenizer crosses such a
place; so each word can be encoded by itself, and common words only once.

Two tokens that end together are linked. One of them ends with the other's bytes, so the
vocabularies alone bound how many different links there can be. They are numbered in advance,
and the counts of all links fit a table whose size doesn't depend on the corpus.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from barloom.llm.texts import parts_by_size, read_documents
from barloom.session import materialize

#: A text with a space before it falls into these: words with the white space before them, cut
#: only where a space follows something else than white space.
WORD = re.compile(r"\s*\S+(?:[^\S ]\s*\S*)*|\s+")
#: How a byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer texts are cut into ranges of about as many characters, which are encoded in parallel.
RANGE = 1 << 16
#: Fragments joined at once by one task.
JOINED = 16
#: Words, and their characters in all, that a worker process remembers at most before it starts anew.
KEPT_WORDS, KEPT_CHARACTERS = 250_000, 1 << 23
#: Characters of text that are aligned together.
BATCH = 1 << 21
#: Both libraries that run the byte-level tokenizer class the characters below this one alike.
LATIN_END = "\u0250"


class Fragment(NamedTuple):
    """A byte range: groups are text like ``1,2|3``, open ends are lists of ids like ``1,2``.

    ``cut`` says whether tokens of both sides end together anywhere in the range. If not, all of
    it stands in ``first_a`` and ``first_b``.
    """

    first_a: str = ""
    first_b: str = ""
    closed: str = ""
    last_a: str = ""
    last_b: str = ""
    cut: bool = False

    def then(self, other: Fragment) -> Fragment:
        """The fragment of both ranges, where ``other`` follows at once."""
        def ids(x: str, y: str) -> str:
            return f"{x},{y}" if x and y else x or y

        if not self.cut:
            return other._replace(first_a=ids(self.first_a, other.first_a),
                                  first_b=ids(self.first_b, other.first_b))
        a, b = ids(self.last_a, other.first_a), ids(self.last_b, other.first_b)
        if not other.cut:
            return self._replace(last_a=a, last_b=b)
        closed = ";".join(filter(None, (self.closed, f"{a}|{b}", other.closed)))
        return Fragment(self.first_a, self.first_b, closed, other.last_a, other.last_b, True)

    def groups(self) -> str:
        """All groups of a whole text, where both tokenizers end together."""
        return ";".join(filter(None, (f"{self.first_a}|{self.first_b}" if self.cut else "", self.closed)))


def fragment_of(a: list[tuple[int, int]], b: list[tuple[int, int]]) -> tuple[Fragment, list[tuple[int, int]]]:
    """The fragment of tokens given as (end, id) in order, and the pairs of ids that end together."""
    cuts = sorted({end for end, _ in a} & {end for end, _ in b})
    if not cuts:
        return Fragment(",".join(str(i) for _, i in a), ",".join(str(i) for _, i in b)), []
    parts, links = [], []
    at_a = at_b = 0
    for cut in cuts:
        from_a, from_b = at_a, at_b
        while at_a < len(a) and a[at_a][0] <= cut:
            at_a += 1
        while at_b < len(b) and b[at_b][0] <= cut:
            at_b += 1
        parts.append((",".join(str(i) for _, i in a[from_a:at_a]), ",".join(str(i) for _, i in b[from_b:at_b])))
        links.append((a[at_a - 1][1], b[at_b - 1][1]))
    return Fragment(*parts[0], ";".join(f"{x}|{y}" for x, y in parts[1:]),
                    ",".join(str(i) for _, i in a[at_a:]), ",".join(str(i) for _, i in b[at_b:]), True), links


def byte_level_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters of Latin-1 stand for themselves, the other bytes for characters from 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


class Words:
    """What is known of each word, by its number: groups as text, the rest in arrays."""

    def __init__(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[str] = []
        self.characters = 0
        self.links = np.empty(0, np.int32)
        #: Columns: tokens on either side, whether all bytes came back, and where its links start.
        self.facts = np.zeros((0, 4), np.int64)

    def add(self, words: list[str], groups: list[str], facts: np.ndarray, links: np.ndarray) -> None:
        """Links are those of all ``words`` in order, and ``facts`` has where each one's start there."""
        self.number.update(zip(words, range(len(self.groups), len(self.groups) + len(words))))
        self.groups += groups
        self.characters += sum(map(len, words))
        facts[:, 3] += len(self.links)
        self.facts = np.concatenate([self.facts, facts])
        self.links = np.concatenate([self.links, links.astype(np.int32)])


class Aligner:
    """Words with their groups, encoded by both tokenizers when they are first seen."""

    def __init__(self, byte_path: str, piece_path: str):
        self.byte_tokens = Tokenizer.from_file(byte_path)
        self.byte_tokens.encode_special_tokens = True
        self.pieces = SentencePieceProcessor(model_file=piece_path)
        alphabet = byte_level_alphabet()
        special = {i for i, token in self.byte_tokens.get_added_tokens_decoder().items() if token.special}
        self.bytes_a = {i: bytes(alphabet[c] for c in token)
                        for token, i in self.byte_tokens.get_vocab().items() if i not in special}
        self.bytes_b = {i: self.piece_bytes(i) for i in range(self.pieces.get_piece_size())}
        if any(b" " in piece.lstrip(b" ") for piece in self.bytes_b.values()):
            raise ValueError(f"pieces of {piece_path} run on from word to word")
        self.fast = self.by_rank(byte_path)
        self.numbers = {link: n for n, link in enumerate(self.possible_links())}
        self.number_of = np.array([a * len(self.bytes_b) + b for a, b in self.numbers], np.int64)
        self.length_a, self.length_b = (
            np.array([len(side.get(i, b"")) for i in range(max(side) + 1)], np.int64)
            for side in (self.bytes_a, self.bytes_b))
        # Ids as text, with what follows them: inside their part of a group, and at its end.
        self.shown = [f"{i}{mark}" for last, side in (("|", self.length_a), (";", self.length_b))
                      for mark in (",", last) for i in range(len(side))]
        self.shown_length = np.array([len(text) for text in self.shown], np.int64)
        self.words = Words()

    def by_rank(self, path: str) -> tiktoken.Encoding | None:
        """A faster encoder with the same ids, where tokens are numbered in the order of merging."""
        with open(path, encoding="utf-8") as file:
            merges = json.load(file)["model"]["merges"]
        made = ["".join(m if isinstance(m, list) else m.split(" ")) for m in merges]
        ids = [self.byte_tokens.token_to_id(token) for token in made]
        if ids != list(range(256, 256 + len(ids))) or len(self.bytes_a) != 256 + len(ids):
            return None
        return tiktoken.Encoding("by_rank", pat_str=SPLIT, special_tokens={},
                                 mergeable_ranks={token: i for i, token in self.bytes_a.items()})

    def piece_bytes(self, piece: int) -> bytes:
        if self.pieces.is_byte(piece):
            return bytes([int(self.pieces.id_to_piece(piece)[3:5], 16)])
        return self.pieces.id_to_piece(piece).replace("▁", " ").encode()

    def possible_links(self) -> list[tuple[int, int]]:
        """All pairs of ids of which one's bytes end with the other's."""
        def endings(own: dict[int, bytes], other: dict[int, bytes]) -> Iterator[tuple[int, int]]:
            by_bytes: dict[bytes, list[int]] = {}
            for i, token in other.items():
                by_bytes.setdefault(token, []).append(i)
            for i, token in own.items():
                for start in range(len(token)):
                    for j in by_bytes.get(token[start:], ()):
                        yield i, j

        return sorted({*endings(self.bytes_a, self.bytes_b)}
                      | {(a, b) for b, a in endings(self.bytes_b, self.bytes_a)})

    def encode_a(self, words: list[str]) -> list[int]:
        if self.fast:
            return self.fast.encode_ordinary("".join(words))
        return [i for encoded in self.byte_tokens.encode_batch(words, add_special_tokens=False) for i in encoded.ids]

    def encode_b(self, words: list[str]) -> list[int]:
        """The space in front of a word comes back by itself, but not before nothing."""
        space = [self.pieces.piece_to_id("▁")]
        found = self.pieces.encode([word[1:] for word in words], num_threads=1)
        return [i for word, ids in zip(words, found) for i in (ids if len(word) > 1 else space)]

    def learn(self, words: list[str]) -> None:
        """Align words that aren't known yet, all at once as if they were one text."""
        rare = [word for word in words if max(word) >= LATIN_END] if self.fast else []
        if rare:
            rare_words = set(rare)
            words = [word for word in words if word not in rare_words]
            for word in rare:
                self.add([word], self.byte_tokens.encode(word, add_special_tokens=False).ids)
        if words:
            self.add(words, self.encode_a(words))

    def add(self, words: list[str], ids_a: list[int]) -> None:
        ids_b, text = self.encode_b(words), "".join(words).encode()
        if any(b"".join(map(side.__getitem__, ids)) != text
               for side, ids in ((self.bytes_a, ids_a), (self.bytes_b, ids_b))):
            if len(words) == 1:
                self.words.add(words, [""], np.zeros((1, 4), np.int64), np.empty(0, np.int32))
            else:  # look for the words that don't come back
                for half in (words[:len(words) // 2], words[len(words) // 2:]):
                    self.add(half, self.encode_a(half))
            return
        a, b = np.array(ids_a, np.int64), np.array(ids_b, np.int64)
        ends_a, ends_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        # Tokens up to each cut, on either side, then both sides' tokens in the order of the groups.
        upto_a, upto_b = (np.searchsorted(ends, cuts, "right") for ends in (ends_a, ends_b))
        sizes = [len(self.length_a)] * 2 + [len(self.length_b)] * 2
        starts = np.cumsum([0, *sizes])
        shown = np.empty(len(a) + len(b), np.int64)
        before_a, before_b = np.concatenate([[0], upto_a]), np.concatenate([[0], upto_b])
        place_a = np.arange(len(a)) + np.repeat(before_b[:-1], np.diff(before_a))
        place_b = np.arange(len(b)) + np.repeat(before_a[1:], np.diff(before_b))
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[upto_a - 1] = last_b[upto_b - 1] = 1
        shown[place_a], shown[place_b] = a + starts[last_a], b + starts[2 + last_b]
        groups = "".join(map(self.shown.__getitem__, shown.tolist()))
        links = np.searchsorted(self.number_of, a[upto_a - 1] * len(self.bytes_b) + b[upto_b - 1])
        # Every word ends at a cut.
        word_cuts = np.searchsorted(cuts, np.cumsum([len(word.encode()) for word in words])) + 1
        n_a, n_b = before_a[word_cuts], before_b[word_cuts]
        ends = np.concatenate([[0], np.cumsum(self.shown_length[shown])])[n_a + n_b]
        starts = np.concatenate([[0], ends[:-1]])
        self.words.add(words, [groups[i:j - 1] for i, j in zip(starts.tolist(), ends.tolist())], np.stack(
            [np.diff(n_a, prepend=0), np.diff(n_b, prepend=0), np.ones(len(words), np.int64),
             np.concatenate([[0], word_cuts[:-1]])], axis=1), links)

    def align(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array, list[str]]:
        """Per text: tokens of both sides, whether all bytes came back, numbers of the links, groups.

        A text begins with the space that both tokenizers see first, or is empty.
        """
        if len(self.words.groups) > KEPT_WORDS or self.words.characters > KEPT_CHARACTERS:
            self.words = Words()
        split = [WORD.findall(text) for text in texts]
        if new := list(set(chain.from_iterable(split)).difference(self.words.number)):
            self.learn(new)
        known = self.words
        numbers = [list(map(known.number.__getitem__, words)) for words in split]
        groups = [";".join(map(known.groups.__getitem__, own)) for own in numbers]
        ends = np.cumsum([len(own) for own in numbers])
        flat = np.fromiter(chain.from_iterable(numbers), np.int64, int(ends[-1]))
        n_links = np.diff(known.facts[:, 3], append=len(known.links))[flat]

        def total(values: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(values)])[ends], prepend=0)

        n_a, n_b, fine = (total(known.facts[flat, column]) for column in range(3))
        fine = fine == np.diff(ends, prepend=0)
        word_fine = np.repeat(fine, np.diff(ends, prepend=0))
        flat, n_links = flat[word_fine], np.where(word_fine, n_links, 0)
        offsets = np.concatenate([[0], np.cumsum(total(n_links))])
        own = n_links[word_fine]
        places = np.repeat(known.facts[flat, 3] - np.cumsum(own) + own, own) + np.arange(own.sum())
        links = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(known.links[places]))
        return n_a * fine, n_b * fine, fine, links, [g if ok else "" for g, ok in zip(groups, fine.tolist())]


@functools.lru_cache(maxsize=1)
def aligner(byte_path: str, piece_path: str) -> Aligner:
    """One for each worker process, kept from task to task."""
    return Aligner(byte_path, piece_path)


@dataclass(frozen=True)
class TokenizerPair:
    """Files of a byte-level tokenizer (JSON) and a sentencepiece model, found on every executor."""

    byte_path: str
    piece_path: str


def default_pair() -> TokenizerPair:
    folder = os.environ["TOKENIZER_DIR"]
    return TokenizerPair(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


RESULT = "n_a long, n_b long, fine boolean, links array<int>"


def ranges_of(text: str, size: int) -> Iterator[str]:
    """Cut a text, with the space before it, into ranges that start with a word's space."""
    text, start = " " + text, 0
    border = re.compile(r"(?<=\S) ")
    while start < len(text):
        found = border.search(text, start + size)
        end = found.start() if found else len(text)
        yield text[start:end]
        start = end


def aligned_texts(texts: DataFrame, keys: str, pair: TokenizerPair, whole: bool) -> DataFrame:
    """Align each row's ``text``, with the columns of the DDL ``keys`` before it kept.

    Of ``whole`` texts the groups are hashed at once; of others they are returned.
    """
    names, front = [field.split()[0] for field in keys.split(", ")], " " if whole else ""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligner(pair.byte_path, pair.piece_path)
        for batch in batches:
            for part in parts_by_size(batch, BATCH):
                texts = [front + text if text else "" for text in part.column(len(names)).to_pylist()]
                n_a, n_b, fine, links, groups = known.align(texts)
                if whole:
                    groups = [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in groups]
                values = [pa.array(n_a), pa.array(n_b), pa.array(fine), links, pa.array(groups, pa.string())]
                yield pa.RecordBatch.from_arrays(
                    part.columns[:len(names)] + values, names=[*names, "n_a", "n_b", "fine", "links", "groups"])

    return texts.select(*names, "text").mapInArrow(run, f"{keys}, {RESULT}, groups string")


def joined_ranges(ranges: DataFrame) -> DataFrame:
    """``row`` and ``groups_sha256`` of long documents, from the groups of their ranges.

    Every level of the tree joins up to JOINED neighbouring fragments in one task.
    """
    schema = _parse_datatype_string("row long, part int, first_a string, first_b string, closed string, "
                                    "last_a string, last_b string, cut boolean")
    arrow_schema = to_arrow_schema(schema)

    def join(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda row: row["part"])
        fragments: Iterable[Fragment] = (Fragment(*(row[name] for name in Fragment._fields)) for row in rows)
        result = functools.reduce(Fragment.then, fragments, Fragment())
        return pa.Table.from_pylist([{"row": rows[0]["row"], "part": rows[0]["part"] // JOINED,
                                      **result._asdict()}], arrow_schema)

    # Ranges start and end at a cut: the first group stands open, the others are closed.
    first, rest = F.split("groups", ";", 2)[0], F.get(F.split("groups", ";", 2), F.lit(1))
    level = ranges.select(
        "row", "part", F.split(first, r"\|")[0].alias("first_a"), F.split(first, r"\|")[1].alias("first_b"),
        F.coalesce(rest, F.lit("")).alias("closed"), F.lit("").alias("last_a"), F.lit("").alias("last_b"),
        F.lit(True).alias("cut"))
    parts = ranges.agg(F.max("part")).first()[0] or 0
    while True:
        level = level.groupBy("row", F.floor(F.col("part") / JOINED).alias("above")).applyInArrow(join, schema)
        if parts < JOINED:
            break
        parts //= JOINED
    groups = F.concat_ws(";", F.concat("first_a", F.lit("|"), "first_b"), F.nullif("closed", F.lit("")))
    return level.select("row", F.sha2(groups, 256).alias("groups_sha256"))


def add_link_counts(aligned: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Replace ``links`` by ``n_links``, ``n_best`` and ``count_sum``, by counts over all rows."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").count().toArrow()
    known = aligner(pair.byte_path, pair.piece_path)
    count = np.zeros(len(known.numbers), np.int64)
    count[counts["link"].to_numpy()] = counts["count"].to_numpy()
    b_ids = np.array([b for _, b in known.numbers], np.int64)
    highest = np.zeros(len(known.bytes_b), np.int64)
    np.maximum.at(highest, b_ids, count)
    tables = aligned.sparkSession.sparkContext.broadcast((count, count == highest[b_ids]))
    kept = [c for c in aligned.columns if c != "links"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema if f.name != "links")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted, best = tables.value
        for batch in batches:
            links = batch.column(len(kept))
            sizes = links.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            ends = np.cumsum(sizes)
            flat = links.flatten().to_numpy(zero_copy_only=False)

            def total(values: np.ndarray) -> pa.Array:
                sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
                return pa.array(sums[ends] - sums[ends - sizes])

            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(kept)], pa.array(sizes), total(best[flat]), total(counted[flat])],
                names=[*kept, "n_links", "n_best", "count_sum"])

    return aligned.select(*kept, "links").mapInArrow(
        run, f"{schema}, n_links long, n_best long, count_sum long")


def align_tokens(docs: DataFrame, pair: TokenizerPair) -> DataFrame:
    """How the tokens of two tokenizers lie beside each other in every document.

    Returns per row of ``docs``: ``doc_id``, tokens of each side (``n_a``, ``n_b``), ``n_groups``,
    ``n_links``, how many of the links are the commonest of their second id in all documents
    (``n_best``), the counts of all links summed (``count_sum``), and a digest of the groups.

    Texts that are null or empty, or that either tokenizer doesn't give back byte by byte, have no
    tokens: zeros and an empty digest. Repeated rows count each. Very long texts are encoded in
    parallel. An empty table gives an empty result. Other columns are not read.
    """
    spark = docs.sparkSession
    texts, long_text = docs.select("doc_id", "text"), F.length("text") > RANGE
    short = aligned_texts(texts.filter(long_text.isNull() | ~long_text), "doc_id long", pair, whole=True)

    size = RANGE

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                for part, piece in enumerate(ranges_of(text, size)):
                    yield pa.RecordBatch.from_pylist(
                        [{"row": row, "part": part, "doc_id": doc_id, "text": piece}],
                        pa.schema([("row", pa.int64()), ("part", pa.int32()), ("doc_id", pa.int64()),
                                   ("text", pa.string())]))

    keys = "row long, part int, doc_id long"
    numbered = texts.filter(long_text).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    pieces = materialize(numbered.mapInArrow(cut, f"{keys}, text string")).repartition("row", "part")
    ranges = materialize(aligned_texts(pieces, keys, pair, whole=False))
    digests = joined_ranges(ranges.filter("fine"))
    whole = ranges.groupBy("row").agg(F.every("fine").alias("whole"))
    # The ranges of a long document stay apart until their links are counted.
    def if_whole(column: str, none: str) -> Column:
        return F.when(F.col("whole"), F.col(column)).otherwise(F.expr(none)).alias(column)

    parts = ranges.join(whole, "row").select(
        "doc_id", if_whole("n_a", "0L"), if_whole("n_b", "0L"), F.col("whole").alias("fine"),
        if_whole("links", "CAST(array() AS array<int>)"), F.lit("").alias("groups"), "row")
    counted = materialize(add_link_counts(
        materialize(short.withColumn("row", F.lit(None).cast("long")).union(parts.select(
            "doc_id", "n_a", "n_b", "fine", "links", "groups", "row"))), pair))
    sums = ["n_a", "n_b", "n_links", "n_best", "count_sum"]
    joined = counted.filter("row IS NOT NULL").groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("fine").alias("fine"), *[F.sum(c).alias(c) for c in sums]
    ).join(digests, "row", "left").withColumn(
        "groups", F.when(F.col("fine"), F.col("groups_sha256")).otherwise(""))
    columns = ["doc_id", *sums, "groups"]
    return counted.filter("row IS NULL").select(*columns).union(joined.select(*columns)).select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum",
        F.col("groups").alias("groups_sha256"))


def alignment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Align a byte-level and a sentencepiece tokenizer on all documents."""
    return align_tokens(read_documents(spark, folder), default_pair())
