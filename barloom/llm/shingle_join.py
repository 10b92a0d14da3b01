"""Link documents whose sets of five-word shingles are similar, without testing all pairs.

Two similar sets share a shingle among the rarest quarter of each, so only those go into
the index. An index list is ordered by set size and cut where sizes are too far apart for
any link across the cut.

Sets are large, so only their names, sizes and signatures are stored. A signature holds for every
slot whether an odd number of the set's shingles fall on it: each slot that differs is a shingle
that two sets don't share. There are more slots than shingles, so signatures rule out nearly all
pairs that aren't linked. First every set is compared with two others at most, which it meets in
its lists and seems to be like; near copies share most of their lists, and few comparisons link
them all. Lists within one component are done with. In the rest all pairs between components that
their signatures leave open are compared. The shingles of compared sets are made again from the
texts, and no other sets are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm.components import connected_components
from barloom.llm.texts import map_rows, parts_by_size, read_documents
from barloom.session import materialize

WORDS = 5
#: Sets link when 100 times their common shingles are at least so many times all of theirs.
PERCENT = 75
#: Counters of the table that tells frequent shingles from rare ones. It only sets the order
#: in which shingles are indexed; any order gives the same links.
COUNTERS = 1 << 19
#: Documents whose index entries share a bucket, and sets compared with one other in a group.
BUCKET_DOCUMENTS, GROUP_SETS = 5000, 1000
#: Rows of index lists that are tested together, and numbers of signatures compared at once.
LIST_ROWS, AT_ONCE = 20_000, 1 << 20
#: Bits of the filter that tells documents whose sets are needed. Where it fills up, more sets than
#: needed are shuffled, and a join leaves the others out.
FILTER_BITS = 1 << 23
#: Bytes of each shingle's hash that are compared.
COMPARED = 6
POSTING = np.dtype([("shingle", "<u8"), ("set", "<i8"), ("size", "<u4")])
MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                              0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63)]


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the text's distinct shingles."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII space splits
    if len(words) < WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), 1)] if words else [], "u8")
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), "u8", len(words))
    n = len(words) - WORDS + 1
    mixed = sum((hashes[i:i + n] * MIX[i] for i in range(WORDS)), np.zeros(n, "u8"))
    mixed ^= mixed >> np.uint64(31)
    return np.unique(mixed * MIX[1])


def set_id(shingles: np.ndarray) -> int | None:
    """A signed 64-bit name of the set; the empty set has none."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63) if len(shingles) else None


def signature(shingles: np.ndarray) -> bytes:
    """For each slot, whether an odd number of shingles fall on it; two to four slots a shingle."""
    slots = max(64, 1 << (2 * len(shingles)).bit_length())
    falls = np.bincount((shingles >> np.uint64(20)).astype("i8") % slots, minlength=slots)
    return np.packbits((falls & 1).astype("u1")).tobytes()


def count_shingles(docs: DataFrame) -> np.ndarray:
    """How often shingles fall on each counter, over all documents; a table of fixed size."""
    parts = 16

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, "<i8")
        for batch in batches:
            for text in batch.column(0).to_pylist():
                slots = (shingle_set(text) % np.uint64(COUNTERS)).astype("i8")
                np.add.at(total, slots, 1)
        yield pa.RecordBatch.from_pydict({"part": pa.array(range(parts), pa.int32()), "counts": pa.array(
            [x.tobytes() for x in np.split(total, parts)], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, "<i8") for x in table["counts"].to_pylist())
        return pa.table({"part": table["part"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "part int, counts binary"
    counted = docs.select("text").mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema)
    rows = {r.part: np.frombuffer(r.counts, "<i8") for r in counted.collect()}
    return np.concatenate([rows[i] for i in range(parts)]) if rows else np.zeros(COUNTERS, "i8")


def index_lists(docs: DataFrame, buckets: int) -> DataFrame:
    """``list``, ``head``, ``leader`` and ``member``: sets that share a rare shingle."""
    frequency = docs.sparkSession.sparkContext.broadcast(count_shingles(docs).astype("<u4"))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, parts = set(), []
            for text in batch.column(0).to_pylist():
                shingles = shingle_set(text)
                name, n = set_id(shingles), len(shingles)
                if name is None or name in seen:
                    continue
                seen.add(name)
                often = frequency.value[shingles % np.uint64(COUNTERS)]
                keep = n - -(-PERCENT * n // 100) + 1
                entries = np.empty(keep, POSTING)
                entries["shingle"] = shingles[np.lexsort((shingles, often))[:keep]]
                entries["set"], entries["size"] = name, n
                parts.append(entries)
            if parts:
                entries = np.concatenate(parts)
                bucket = (entries["shingle"] >> np.uint64(20)) % np.uint64(buckets)
                order = np.argsort(bucket, kind="stable")
                numbers, starts = np.unique(bucket[order], return_index=True)
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array(numbers.astype("i4")),
                    "entries": pa.array([x.tobytes() for x in np.split(entries[order], starts[1:])],
                                        pa.binary())})

    def lists(table: pa.Table) -> pa.Table:
        entries = np.concatenate([np.frombuffer(x, POSTING) for x in table["entries"].to_pylist()])
        entries = entries[np.lexsort((entries["set"], entries["size"], entries["shingle"]))]
        entries = entries[np.append(True, entries[1:] != entries[:-1])]
        same = (entries["shingle"][1:] == entries["shingle"][:-1]) & (
            entries["size"][:-1].astype("i8") * 100 >= entries["size"][1:].astype("i8") * PERCENT)
        borders = np.concatenate([[0], np.flatnonzero(~same) + 1, [len(entries)]])
        long = np.flatnonzero(np.diff(borders) > 1)
        out, seen = [], set()
        for start, end in zip(borders[long].tolist(), borders[long + 1].tolist()):
            members = np.ascontiguousarray(entries["set"][start:end])
            name = xxhash.xxh3_64_intdigest(members.tobytes()) - (1 << 63)
            if name not in seen:  # near copies share many shingles and so have equal lists
                seen.add(name)
                first = members[name % len(members)]  # another one in each list, so that all are reached
                out.append((np.full(end - start, name), np.full(end - start, members.min()),
                            np.full(end - start, first), members))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, "i8")] * 4
        return pa.table(dict(zip(("list", "head", "leader", "member"), columns)))

    return docs.select("text").mapInArrow(post, "bucket int, entries binary").groupBy("bucket") \
        .applyInArrow(lists, "list long, head long, leader long, member long") \
        .dropDuplicates(["list", "member"])


def packed(shingles: np.ndarray) -> bytes:
    """The leading bytes of sorted hashes, which are sorted as well."""
    return (shingles >> np.uint64(64 - 8 * COMPARED)).astype("<u8").view("u1").reshape(-1, 8)[:, :COMPARED].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // COMPARED, 8), "u1")
    wide[:, :COMPARED] = np.frombuffer(data, "u1").reshape(-1, COMPARED)
    return wide.view("<u8").ravel()


def held_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``doc_id``, ``set`` and ``shingles`` of all documents in ``wanted``, and of a few others."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    words = wanted.select(slot.alias("slot")).groupBy((F.col("slot") / 64).cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(slot % 64))")).alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS // 64, "<i8")
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    bits = docs.sparkSession.sparkContext.broadcast(np.unpackbits(table.view("u1"), bitorder="little").astype(bool))

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            needed = batch.filter(pa.array(bits.value[batch.column(2).to_numpy()]))
            for part in parts_by_size(needed, 1 << 22):
                sets = [shingle_set(text) for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([set_id(x) for x in sets], pa.int64()),
                     pa.array([packed(x) for x in sets], pa.binary())], names=["doc_id", "set", "shingles"])

    return docs.select("doc_id", "text", slot.alias("slot")).filter("doc_id IS NOT NULL").mapInArrow(
        make, "doc_id long, set long, shingles binary")


def compare(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Exact overlaps of pairs ``a``, ``b``: adds ``common`` and ``linked``.

    The second sets are brought to the first in groups of bounded size.
    """
    pairs = materialize(pairs.select("a", "b").distinct())
    used = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct().join(sets.select("set", "doc_id"), "set")
    # One document holds each set; equal ones that pass the filter by chance are left out here.
    held = materialize(held_sets(docs, used)).join(used, ["doc_id", "set"], "left_semi").select("set", "shingles")
    groups = pairs.groupBy("a").agg(F.ceil(F.count("*") / GROUP_SETS).cast("int").alias("groups"))
    first = groups.join(held, F.col("a") == F.col("set")).select(
        F.col("a").alias("first"), F.col("shingles").alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("part"))
    second = pairs.join(groups, "a").join(held, F.col("b") == F.col("set")).select(
        "a", F.pmod(F.xxhash64("b"), F.col("groups")).cast("int").alias("group"), "b", "shingles")

    def overlaps(left: pa.Table, right: pa.Table) -> pa.Table:
        one = unpacked(left["own"][0].as_py()) if len(left) else np.empty(0, "u8")
        common, linked = [], []
        for other in right["shingles"]:
            two = unpacked(other.as_py())
            both = len(np.intersect1d(one, two, assume_unique=True))
            common.append(both)
            linked.append(100 * both >= PERCENT * (len(one) + len(two) - both))
        return pa.table({"a": right["a"], "b": right["b"], "common": pa.array(common, pa.int64()),
                         "linked": pa.array(linked, pa.bool_())})

    return first.groupBy("first", "part").cogroup(second.groupBy("a", "group")).applyInArrow(
        overlaps, "a long, b long, common long, linked boolean").dropDuplicates(["a", "b"])


def unshared(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """At least so many shingles are in one set only, for each two rows of signatures.

    The wider signatures are folded to the others' width.
    """
    while one.shape[-1] > other.shape[-1]:
        one = one[..., :one.shape[-1] // 2] ^ one[..., one.shape[-1] // 2:]
    while other.shape[-1] > one.shape[-1]:
        other = other[..., :other.shape[-1] // 2] ^ other[..., other.shape[-1] // 2:]
    return np.bitwise_count(one ^ other).sum(axis=-1, dtype="i8")


def may_link(one: np.ndarray, other: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """Whether sets of these sizes can be linked, with ``apart`` shingles or more in one set only."""
    total = one + other
    return ((100 + PERCENT) * (total - apart) >= 2 * PERCENT * total) & (
        100 * np.minimum(one, other) >= PERCENT * np.maximum(one, other))


def first_pairs(lists: DataFrame, sets: DataFrame) -> DataFrame:
    """``a`` and ``b``: each set with two others at most that it can be linked with.

    One is the smallest name at the head of its lists, which near copies have in common, the other
    is the most similar leader by its signature.
    """
    known = sets.select("set", "signature", "n")
    pairs = lists.select("member", F.explode(F.array(
        F.struct(F.lit(True).alias("heads"), F.col("head").alias("other")),
        F.struct(F.lit(False).alias("heads"), F.col("leader").alias("other")))).alias("pair")).select(
            "member", "pair.*").filter("member != other").groupBy("member", "other").agg(F.max("heads").alias("heads"))

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [batch[c].to_numpy() for c in ("size", "more")]
            apart = np.fromiter((unshared(np.frombuffer(x, "u8"), np.frombuffer(y, "u8")) for x, y in zip(
                batch["own"].to_pylist(), batch["signature"].to_pylist())), "i8", len(batch))
            found = batch.select(["member", "other", "heads"]).append_column("apart", pa.array(apart / sum(sizes)))
            yield found.filter(pa.array(may_link(*sizes, apart)))

    found = pairs.join(known.toDF("member", "own", "size"), "member").join(
        known.toDF("other", "signature", "more"), "other").select(
            "member", "other", "heads", "own", "size", "signature", "more").mapInArrow(
                test, "member long, other long, heads boolean, apart double")
    return found.groupBy("member").agg(
        F.min(F.when(F.col("heads"), F.col("other"))).alias("head"),
        F.min(F.struct("apart", "other"))["other"].alias("like")).select(
            F.explode(F.array_distinct(F.array_compact(F.array("head", "like")))).alias("b"), "member").select(
                F.least("b", "member").alias("a"), F.greatest("b", "member").alias("b"))


def across_components(lists: DataFrame, components: DataFrame) -> DataFrame:
    """The lists whose members aren't all in one component."""
    labels = components.select(F.col("id").alias("member"), "component")
    own = F.coalesce("component", "member")
    across = lists.join(labels, "member", "left").groupBy("list").agg(
        F.min(own).alias("least"), F.max(own).alias("most")).filter("least != most")
    return lists.join(across, "list", "left_semi")


def pairs_of_list(names: np.ndarray, groups: np.ndarray, sizes: np.ndarray, marks: list[bytes]) -> np.ndarray:
    """Pairs of names in different groups that signatures don't rule out, the smaller name first."""
    values, numbers = np.unique(groups, return_counts=True)
    outside = groups != values[numbers.argmax()]  # of two groups at least one is not the largest
    widths = np.fromiter(map(len, marks), "i8", len(marks))
    tables = {w: (at := np.flatnonzero(widths == w), np.frombuffer(
        b"".join([marks[i] for i in at]), "u8").reshape(len(at), -1)) for w in np.unique(widths).tolist()}
    out = [np.empty((0, 2), "i8")]
    for width, (at, signatures) in tables.items():
        left, signatures = at[outside[at]], signatures[outside[at]]
        for other in (width // 2, width, width * 2):  # sets of other widths differ too much in size
            if other not in tables:
                continue
            right, others = tables[other]
            step = max(1, AT_ONCE // others.size)
            for start in range(0, len(left), step):
                x = left[start:start + step, None]
                apart = unshared(signatures[start:start + step, None], others[None])
                i, j = np.nonzero(may_link(sizes[x], sizes[right], apart) & (groups[x] != groups[right]))
                out.append(np.sort(np.column_stack([names[x[i, 0]], names[right[j]]]), axis=1))
    return np.concatenate(out)


def open_pairs(lists: DataFrame, components: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of a list that are in different components and may yet be linked."""
    labels = components.select(F.col("id").alias("member"), "component")
    parts = -(-lists.count() // LIST_ROWS) or 1
    rows = lists.select("list", "member").join(labels, "member", "left").join(
        sets.select(F.col("set").alias("member"), "n", "signature"), "member").select(
            F.pmod(F.xxhash64("list"), F.lit(parts)).alias("part"), "list", "member",
            F.coalesce("component", "member").alias("component"), "n", "signature")

    def pairs(table: pa.Table) -> pa.Table:
        table = table.sort_by("list")
        names, groups, sizes = (table[c].to_numpy() for c in ("member", "component", "n"))
        marks = table["signature"].to_pylist()
        borders = np.flatnonzero(np.diff(table["list"].to_numpy())) + 1
        found = [pairs_of_list(names[i:j], groups[i:j], sizes[i:j].astype("i8"), marks[i:j])
                 for i, j in zip([0, *borders.tolist()], [*borders.tolist(), len(names)])]
        found = np.unique(np.concatenate(found), axis=0)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return rows.groupBy("part").applyInArrow(pairs, "a long, b long")


def similar_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    A component is all that links connect, named by its smallest ``doc_id``. Texts are
    lower-cased (A-Z) and split at white space; a text of one to four words is one shingle.
    Null, empty and blank texts have no shingles and are linked with nothing. Equal sets are
    compared once, however many rows have them. Other columns are not read.
    """
    def make():
        def row(doc_id, text):
            shingles = shingle_set(text)
            return doc_id, len(shingles), set_id(shingles), signature(shingles)
        return row

    named = materialize(map_rows(docs, "doc_id long, n_shingles long, set long, signature binary",
                                 ["doc_id", "text"], make))
    sets = materialize(named.filter("set IS NOT NULL").groupBy("set").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"), F.max("signature").alias("signature")))
    lists = materialize(index_lists(docs, -(-named.count() // BUCKET_DOCUMENTS) or 1))

    links = materialize(compare(first_pairs(lists, sets), sets, docs).filter("linked").select("a", "b"))
    groups = connected_components(links)
    more = compare(open_pairs(across_components(lists, groups), groups, sets), sets, docs).filter("linked")
    reached = connected_components(materialize(more.select("a", "b").union(groups.select("id", "component"))))

    labels = sets.join(reached, F.col("set") == F.col("id"), "left").select(
        "set", "doc_id", F.coalesce("component", "set").alias("component"))
    smallest = labels.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(labels.join(smallest, "component").select("set", "component_id"), "set", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents with the smallest id of their component, with all their columns."""
    stays = similar_groups(docs).filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    # Rows travel as one struct, so that no column of theirs can clash with the join's.
    rows = docs.select(F.struct("*").alias("row"))
    keys = stays.select(F.struct(F.col("doc_id").alias("id")).alias("key")).distinct()
    return rows.join(keys, F.col("row.doc_id").eqNullSafe(F.col("key.id")), "left_semi").select("row.*")


def similarity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, directly or through others?"""
    return similar_groups(read_documents(spark, folder))
