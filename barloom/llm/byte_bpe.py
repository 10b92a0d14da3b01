"""Byte-level BPE by a table of last tokens.

The encoding of a byte string is unique, and so is the last token of each of its prefixes.
``last_tokens`` fills a table with that token for every prefix; following the table back
from the end gives the encoding. The entry of a prefix depends only on the entries at most
one token's length before it. So bytes can be appended without touching old entries, and
after an edit the table is filled anew only until it agrees with the old one again.

A vocabulary is a file of ranks: per line a token in base 64 and its rank, which is its id.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm.texts import map_rows, read_documents

#: Splits a text into the pieces that are encoded one by one.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                      r"""|\s+(?!\S)|\s+""")
#: Pieces kept with their ids per worker process, the longest piece kept, and borders kept.
CACHED_PIECES, CACHED_LENGTH, CACHED_BORDERS = 450_000, 48, 500_000


class Vocabulary:
    """Tokens with their ranks, and which tokens can stand next to each other."""

    def __init__(self, rank_file: bytes):
        pairs = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        #: Lengths of the tokens with the same last two bytes, longest first.
        self.lengths: dict[bytes, list[int]] = {}
        for token in self.ranks:
            self.lengths.setdefault(token[-2:], []).append(len(token))
        self.lengths = {end: sorted({*lengths, 1}, reverse=True) for end, lengths in self.lengths.items()}
        self._halves: dict[int, tuple[int, int]] = {}
        self._fits: dict[int, bool] = {}

    def halves(self, token: int) -> tuple[int, int]:
        """The two tokens whose merge makes ``token``."""
        if token not in self._halves:
            parts = [self.ranks[bytes([b])] for b in self.tokens[token]]
            while len(parts) > 2:
                merged = [self.ranks.get(self.tokens[a] + self.tokens[b], token)
                          for a, b in zip(parts, parts[1:])]
                at = min(range(len(merged)), key=merged.__getitem__)
                parts[at:at + 2] = [merged[at]]
            self._halves[token] = parts[0], parts[1]
        return self._halves[token]

    def fits(self, left: int, right: int) -> bool:
        """Does merging leave the border between these two tokens alone?

        Goes back in time: the token made last is taken apart, and the pair then at the
        border must not have been merged before one of the two was used up.
        """
        a, b, a_used, b_used = left, right, len(self.tokens), len(self.tokens)
        while True:
            merged = self.ranks.get(self.tokens[a] + self.tokens[b])
            if merged is not None and merged < a_used and merged <= b_used:
                result = False
                break
            if len(self.tokens[a]) == len(self.tokens[b]) == 1:
                result = True
                break
            # Equal merges run from left to right, so of two equal tokens the right one is later.
            if len(self.tokens[b]) == 1 or len(self.tokens[a]) > 1 and a > b:
                a_used, a = a, self.halves(a)[1]
            else:
                b_used, b = b, self.halves(b)[0]
        if len(self._fits) >= CACHED_BORDERS:
            self._fits.clear()
        self._fits[left << 32 | right] = result
        return result

    def last_token(self, data: bytes, end: int, last: list[int]) -> int:
        """The last token of ``data[:end]``, given those of all shorter prefixes."""
        rank, known = self.ranks.get, self._fits.get
        for length in self.lengths.get(data[max(0, end - 2):end], (1,)):
            start = end - length
            token = rank(data[start:end]) if start >= 0 else None
            if token is not None:
                if not start:
                    return token
                before = last[start - 1]
                fits = known(before << 32 | token)
                if fits or fits is None and self.fits(before, token):
                    return token
        raise ValueError("the vocabulary lacks a single byte")

    def last_tokens(self, data: bytes, last: list[int] | None = None) -> list[int]:
        """The last token of every prefix; ``last`` holds those already known."""
        last = list(last or ())
        for end in range(len(last) + 1, len(data) + 1):
            last.append(self.last_token(data, end, last))
        return last

    def edit(self, data: bytes, last: list[int], start: int, end: int,
             new: bytes) -> tuple[bytes, list[int]]:
        """Replace ``data[start:end]`` and refill the table only near the edit."""
        changed, shift = data[:start] + new + data[end:], len(new) - (end - start)
        table, same = last[:start], 0
        for at in range(start, len(changed)):
            table.append(self.last_token(changed, at + 1, table))
            old = at - shift
            past = at >= start + len(new) + self.longest
            same = same + 1 if past and table[-1] == last[old] else 0
            if same == self.longest:
                return changed, table + last[old + 1:]
        return changed, table

    def follow(self, last: list[int]) -> list[int]:
        """The encoding of the string whose table this is."""
        ids, end = [], len(last)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def encode_piece(self, data: bytes) -> list[int]:
        whole = self.ranks.get(data)
        return [whole] if whole is not None else self.follow(self.last_tokens(data))


class PieceCache(dict):
    """Packed ids by piece, filled on demand and emptied when full."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        packed = np.array(self.vocabulary.encode_piece(piece.encode()), "<u4").tobytes()
        if len(piece) <= CACHED_LENGTH:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = packed
        return packed


@functools.lru_cache(maxsize=1)
def encoder(rank_file: bytes) -> Callable[[str], bytes]:
    """A function from a text to its ids, packed as little-endian 32-bit integers.

    A worker process keeps it, with the pieces it has seen, from task to task.
    """
    cache = PieceCache(Vocabulary(rank_file))
    return lambda text: b"".join([cache[piece] for piece in SPLIT.findall(text)])


@functools.lru_cache(maxsize=1)
def decoder(rank_file: bytes) -> Callable[[bytes], bytes]:
    pairs = (line.split() for line in rank_file.splitlines() if line.strip())
    tokens = {int(rank): base64.b64decode(token) for token, rank in pairs}
    return lambda ids: b"".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])


def shared_file(spark: SparkSession, path: str):
    """The vocabulary file, under a megabyte for 50,000 tokens, sent to each executor once."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, rank_path: str) -> DataFrame:
    """``doc_id`` and ``ids``: the whole text's token ids, packed as little-endian uint32.

    Special tokens' strings are ordinary text. A null or empty text has no ids (an empty
    value, not null). Each row is encoded on its own, so repeated rows give repeated results;
    columns other than ``doc_id`` and ``text`` are not read.
    """
    ranks = shared_file(docs.sparkSession, rank_path)

    def make():
        encode = encoder(ranks.value)
        return lambda doc_id, text: (doc_id, encode(text or ""))

    return map_rows(docs, "doc_id long, ids binary", ["doc_id", "text"], make)


def encode_rows(docs: DataFrame, rank_path: str) -> DataFrame:
    """All columns of ``docs`` and ``token_ids``, packed like ``ids``; replaces a column so named."""
    ranks = shared_file(docs.sparkSession, rank_path)

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = encoder(ranks.value)
        for texts in batches:
            yield pd.Series([encode(text or "") for text in texts], dtype=object)

    return docs.withColumn("token_ids", ids("text"))


def decode_texts(encoded: DataFrame, rank_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``: the bytes that the packed ids stand for."""
    ranks = shared_file(encoded.sparkSession, rank_path)

    def make():
        decode = decoder(ranks.value)
        return lambda doc_id, ids: (doc_id, ids, decode(ids or b""))

    return map_rows(encoded, "doc_id long, ids binary, decoded binary", ["doc_id", "ids"], make)


def token_report(spark: SparkSession, folder: str, rank_path: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of what they decode to.

    ``rank_path`` defaults to the many-language vocabulary in ``$TOKENIZER_DIR``.
    """
    path = rank_path or default_ranks()
    both = decode_texts(encode_texts(read_documents(spark, folder), path), path)
    return both.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
