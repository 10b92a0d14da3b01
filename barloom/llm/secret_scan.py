"""Find credentials in texts: a keyword automaton first, patterns only at its hits.

One Aho-Corasick pass over a text gives the places of all keywords; each kind's pattern
is then tried at those places alone. Forge and package tokens carry a checksum of their
own, so a match whose checksum is wrong is no token. Bare hexadecimal runs have no keyword
and are found by one more pass of their pattern.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Callable

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm.texts import map_rows, read_documents

# Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "forge", "package")
BASE_KINDS = KINDS[:3]

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")

KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "forge": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
    "package": ("npm_",),
}
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase


def checksum_holds(body: str, check: str) -> bool:
    """Are the last six characters the base-62 CRC-32 of the thirty before them?"""
    rest, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        rest, digit = divmod(rest, 62)
        digits = BASE62[digit] + digits
    return digits == check


PATTERNS: dict[str, tuple[re.Pattern, Callable[[re.Match], bool]]] = {
    "assign": (ASSIGN, lambda m: len(m[2]) >= 8),
    "access": (ACCESS, lambda m: len(m[0]) >= 16),
    "forge": (CHECKED, lambda m: checksum_holds(m[1], m[2])),
    "package": (CHECKED, lambda m: checksum_holds(m[1], m[2])),
}


def lower_in_place(text: str) -> str:
    """Lower case with every character at its old position."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(
        c.lower() if c < "\x80" else c for c in text)


def span_finder() -> Callable[[str], list[tuple[int, int, int]]]:
    """A function from a text to its (start, kind's number, end) spans, in order."""
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()

    def find(text: str) -> list[tuple[int, int, int]]:
        spans = [(m.start(), KINDS.index("hex"), m.end()) for m in HEX.finditer(text)]
        hits = sorted((last + 1 - length, kind)
                      for last, (kind, length) in automaton.iter(lower_in_place(text)))
        free = dict.fromkeys(KINDS, 0)  # where the next match of a kind may start
        for start, kind in hits:
            pattern, valid = PATTERNS[kind]
            if start >= free[kind] and (m := pattern.match(text, start)):
                free[kind] = m.end()
                if valid(m):
                    spans.append((start, KINDS.index(kind), m.end()))
        return sorted(spans)

    return find


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id`` and ``found``, an array of (start, end, kind, checked).

    Offsets count code points and ends are exclusive. Whole texts are searched. A null or
    empty text has an empty array; repeated rows each give their own row; columns other than
    ``doc_id`` and ``text`` are not read.
    """
    def make():
        find = span_finder()
        return lambda doc_id, text: (doc_id, [
            {"start": start, "end": end, "kind": KINDS[kind], "checked": kind > 2}
            for start, kind, end in find(text or "")])

    return map_rows(docs, "doc_id long, found array<struct<start:int,end:int,kind:string,"
                          "checked:boolean>>", ["doc_id", "text"], make)


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many credentials of each kind does each document hold, and where?"""
    def count(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return find_secrets(read_documents(spark, folder)).select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
