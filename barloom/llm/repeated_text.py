"""Remove passages that also stand earlier in the corpus, byte by byte.

Equal strings of the minimum length choose the same anchor inside them (the 32 bytes with
the smallest hash), so all copies of a string meet under its anchor. Around each anchor lies
a piece: all strings that chose it. Where whole pieces are equal, every later one goes.
Different pieces of one anchor may still share a part that is long enough. They are put in
one text, whose Burrows-Wheeler order is worked out, and the common prefixes of neighbours
in it are derived by increasing length, from those of the strings one byte shorter, until
the minimum length is reached. What is equal then is a repeated string.

An anchor that stands in very many different pieces, such as a short common phrase, would
make that text too long for one task. Its pieces are cut into all their strings of the
minimum length, which then meet by themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barloom.llm.texts import map_batches, map_rows, parts_by_size, read_documents
from barloom.session import materialize

LENGTH, ANCHOR = 100, 32
#: Bytes of a text that are searched for anchors at once.
STRETCH = 1 << 18
#: Pieces that share a bucket, and pieces of one anchor from which on they are cut into strings.
BUCKET_PIECES, MANY_PIECES = 2_000, 2_000
#: Bytes of text whose pieces a task holds at once, and of text whose pieces it cuts out at once.
SEARCHED, CUT = 1 << 24, 1 << 22
#: What is known of pieces: ``copy`` if an equal one stands earlier.
FOUND = "anchor long, piece long, doc_id long, start int, end int, copy boolean"
BYTES = np.random.default_rng(20).integers(1 << 63, size=256, dtype="u8") * np.uint64(2) + np.uint64(1)


def anchors(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Anchors' hashes, starts and ends of pieces; every string of LENGTH bytes is in one piece."""
    for at in range(0, max(0, len(data) - LENGTH + 1), STRETCH):
        part = data[at:at + STRETCH + LENGTH - 1]
        hashes, width = BYTES[np.frombuffer(part, "u1")], 1
        while width < ANCHOR:
            hashes = (hashes[:-width] ^ (hashes[:-width] >> np.uint64(29))) * BYTES[width] + hashes[width:]
            width *= 2
        hashes ^= hashes >> np.uint64(32)
        # The place fills the low bits, so a minimum tells where it is and ties go to the first.
        low = np.uint64(STRETCH * 2 - 1)
        least, width = (hashes & ~low) | np.arange(len(hashes), dtype="u8"), 1
        span = LENGTH - ANCHOR + 1
        while width * 2 <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[:len(least) - (span - width)], least[span - width:])
        chosen = (least & low).astype("i8")
        first = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
        last = np.append(first[1:], len(chosen)) - 1
        yield hashes[chosen[first]].view("i8"), first + at, last + at + LENGTH


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Where suffixes start, sorted by at least their first LENGTH bytes."""
    packed = text.astype("i8")
    padded, width = np.append(packed, np.zeros(7, "i8")), 7
    for i in range(1, width):
        packed = packed * 512 + padded[i:i + len(text)]
    key = packed
    while True:
        order = np.argsort(key, kind="stable")
        if width >= LENGTH:
            return order
        rank = np.empty_like(order)
        rank[order] = np.cumsum(np.append(True, key[order][1:] != key[order][:-1]))
        after = np.zeros_like(rank)
        after[:-width] = rank[width:]
        key = rank * (len(text) + 1) + after
        width *= 2


def repeated_classes(text: np.ndarray) -> np.ndarray:
    """A number for each place, the same where the next LENGTH bytes are the same."""
    order = suffix_order(text)
    row = np.empty_like(order)
    row[order] = np.arange(len(order))
    tail = row[np.minimum(order + 1, len(order) - 1)]  # the row of a suffix without its first byte
    new = np.append(True, text[order][1:] != text[order][:-1])  # differs from the row above
    undecided = np.flatnonzero(~new)
    for _ in range(LENGTH - 1):
        interval = np.cumsum(new, dtype="i4")  # of all strings of the present length
        parted = interval[tail[undecided]] != interval[tail[undecided - 1]]
        new[undecided[parted]] = True
        undecided = undecided[~parted]
        if not len(undecided):
            break
    return np.cumsum(new)[row]


def shared_parts(ids: list[int], starts: list[int], pieces: list[bytes]
                 ) -> Iterator[tuple[int, int, int]]:
    """(doc_id, start, end) of what also stands earlier, in another of the pieces."""
    text = np.frombuffer(b"\0".join(pieces) + b"\0", "u1").astype("i2")
    lengths = np.array([len(p) for p in pieces])
    begins = np.append(0, np.cumsum(lengths + 1)[:-1])
    text[begins + lengths] = -1  # ends no string: no byte is equal to it
    text += 1
    counts = lengths - LENGTH + 1
    piece = np.repeat(np.arange(len(pieces)), counts)
    inside = np.arange(len(piece)) - np.repeat(np.append(0, np.cumsum(counts)[:-1]), counts)
    same = repeated_classes(text)[begins[piece] + inside]
    doc, place = np.array(ids)[piece], np.array(starts)[piece] + inside
    order = np.lexsort((place, doc, same))
    same, doc, place = same[order], doc[order], place[order]
    new = np.append(True, same[1:] != same[:-1])
    head = np.flatnonzero(new)[np.cumsum(new) - 1]
    later = (doc != doc[head]) | (place != place[head])  # not the same row of a repeated document
    keys = np.unique(np.column_stack([doc[later], place[later]]), axis=0)
    if len(keys):
        breaks = np.flatnonzero((np.diff(keys[:, 0]) != 0) | (np.diff(keys[:, 1]) != 1)) + 1
        for run in np.split(keys, breaks):
            yield int(run[0, 0]), int(run[0, 1]), int(run[-1, 1]) + LENGTH


def pieces_of(doc_id: int, data: bytes) -> Iterator[np.ndarray]:
    """Anchor, hash, document, start and end of a text's pieces, one column each."""
    for anchor, start, end in anchors(data):
        piece = np.fromiter((xxhash.xxh3_64_intdigest(data[s:e]) for s, e in zip(start.tolist(), end.tolist())),
                            "u8", len(start)).view("i8")
        yield np.column_stack([anchor, piece, np.full(len(start), doc_id), start, end])


def strings_of(doc_id: int, data: bytes, places: list[dict]) -> np.ndarray:
    """Like ``pieces_of``, for all strings of LENGTH bytes in the pieces at ``places``."""
    starts = np.unique(np.concatenate([np.arange(p["start"], p["end"] - LENGTH + 1) for p in places]))
    digests = b"".join(xxhash.xxh3_128_digest(data[at:at + LENGTH]) for at in starts.tolist())
    return np.column_stack([np.frombuffer(digests, "i8").reshape(-1, 2), np.full(len(starts), doc_id),
                            starts, starts + LENGTH])


def first_of_batch(rows: list[np.ndarray]) -> pa.RecordBatch:
    """Rows of FOUND: the first of equal pieces, and joined spans of the others.

    Most copies are settled here, before any shuffle, so that a passage in a large share of
    all documents sends few rows to the task that holds its anchor.
    """
    anchor, piece, doc, start, end = np.concatenate([np.empty((0, 5), "i8"), *rows]).T
    order = np.lexsort((start, doc, piece, anchor))
    anchor, piece, doc, start, end = (c[order] for c in (anchor, piece, doc, start, end))
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (piece[1:] != piece[:-1]))[:len(order)]
    firsts = [c[new] for c in (anchor, piece, doc, start, end)]
    head = np.flatnonzero(new)[np.cumsum(new) - 1]
    later = (doc != doc[head]) | (start != start[head])  # not the same row of a repeated document
    doc, start, end = doc[later], start[later], end[later]
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    begins = np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > end[:-1]))[:len(order)]
    ends = np.append(begins[1:], True)[:len(order)]
    none = np.zeros(begins.sum(), "i8")
    copies = [none, none, doc[begins], start[begins], end[ends]]
    columns = [np.concatenate(c) for c in zip(firsts, copies)]
    copy = np.arange(len(columns[0])) >= len(firsts[0])
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c.astype(t.to_pandas_dtype()), t) for c, t in zip([*columns, copy], types)],
        names=["anchor", "piece", "doc_id", "start", "end", "copy"])


def find_pieces(docs: DataFrame, size: int, cut: Callable[..., Iterable[np.ndarray]]) -> DataFrame:
    """Rows of FOUND for what ``cut`` makes of the rows of ``docs``, settled in parts of ``size`` bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts_by_size(batch, size):
                yield first_of_batch([rows for doc_id, text, *places in zip(*part.columns) for rows in cut(
                    doc_id.as_py(), (text.as_py() or "").encode(), *(p.as_py() for p in places))])

    return docs.mapInArrow(run, FOUND)


def marked_copies(found: DataFrame) -> DataFrame:
    """Rows of FOUND that are copies or share their anchor with other pieces (then ``pieces`` > 1)."""
    # Settled copies need no company and are spread by document.
    anchor = Window.partitionBy("anchor", F.when(F.col("copy"), F.col("doc_id")))
    order = anchor.orderBy("piece", "doc_id", "start")
    place = F.struct("doc_id", "start")
    marked = found.select(
        "*", F.lag("piece").over(order).alias("above"), F.lag(place).over(order).alias("place"),
        F.when(F.min("piece").over(anchor) == F.max("piece").over(anchor), 1)
        .otherwise(F.count("*").over(anchor)).alias("pieces"))
    again = F.coalesce(F.col("above") == F.col("piece"), F.lit(False))
    return marked.filter(F.col("copy") | ~again | ~F.col("place").eqNullSafe(place)).select(
        "anchor", "doc_id", "start", "end", "pieces", (F.col("copy") | again).alias("copy")
    ).filter("copy OR pieces > 1")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` of bytes that also stand earlier; spans may overlap."""
    marked = materialize(marked_copies(find_pieces(docs.select("doc_id", "text"), SEARCHED, pieces_of)))
    few = marked.filter(~F.col("copy") & (F.col("pieces") <= MANY_PIECES))
    many = marked.filter(~F.col("copy") & (F.col("pieces") > MANY_PIECES))
    buckets = -(-few.count() // BUCKET_PIECES) or 1

    def with_texts(pieces: DataFrame) -> DataFrame:
        return docs.join(pieces.groupBy("doc_id").agg(
            F.collect_list(F.struct("anchor", "start", "end")).alias("places")), "doc_id")

    def cut():
        def rows(ids, texts, places):
            for doc_id, text, wanted in zip(ids, texts, places):
                data = (text or "").encode()
                for p in wanted:
                    yield p["anchor"] % buckets, doc_id, p["start"], data[p["start"]:p["end"]]
        return rows

    def compare(table: pa.Table) -> pa.Table:
        rows = list(shared_parts(*(table[c].to_pylist() for c in ("doc_id", "start", "piece"))))
        columns = list(zip(*rows)) or [[], [], []]
        return pa.table({n: pa.array(c, t) for n, c, t in zip(
            ("doc_id", "start", "end"), columns, (pa.int64(), pa.int32(), pa.int32()))})

    wanted = ["doc_id", "text", "places"]
    parts = map_batches(with_texts(few), "bucket long, doc_id long, start int, piece binary", wanted, cut, CUT
                        ).groupBy("bucket").applyInArrow(compare, "doc_id long, start int, end int")
    alone = marked_copies(find_pieces(with_texts(many).select(wanted), CUT, lambda *row: [strings_of(*row)]))
    return marked.filter("copy").union(alone.filter("copy")).select("doc_id", "start", "end").union(parts)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that stay.

    Goes byte for byte through the UTF-8 of whole texts; a byte goes if a string of LENGTH
    bytes around it also starts earlier: in a document with a smaller id, or further up in the
    same one. Null counts as empty. Rows that repeat an id and a text count as one document,
    with a result each. Rows without an id are left whole. Other columns are not read.
    """
    docs = docs.select("doc_id", "text")
    # The same rows are joined here and in the search, so that texts are shuffled once.
    known = docs.filter("doc_id IS NOT NULL")
    spans = repeated_spans(known).groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    joined = known.join(spans, "doc_id", "left").unionByName(
        docs.filter("doc_id IS NULL"), allowMissingColumns=True)

    def make():
        def row(doc_id, text, spans):
            data, kept, at, removed, runs = (text or "").encode(), [], 0, 0, 0
            for span in spans or []:
                if span["start"] > at or not runs:
                    kept.append(data[at:span["start"]])
                    runs, at = runs + 1, span["start"]
                removed += max(0, span["end"] - at)
                at = max(at, span["end"])
            return doc_id, len(data), removed, runs, b"".join(kept) + data[at:]
        return row

    return map_rows(joined,
                    "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary",
                    ["doc_id", "text", "spans"], make)


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document also stands earlier in the corpus, and what is left of it?"""
    return remove_repeats(read_documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
