import uuid
from collections import defaultdict
from hashlib import sha256

from barloom.llm import exact_dedup
from barloom.llm.exact_dedup import drop_duplicates, find_duplicates, new_index, open_index
from barloom.session import checkpoint_root

COLUMNS = "doc_id long, text string, digest string, keep_id string"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "own", "own") for i, t in rows], COLUMNS)


def test_largest_id_of_equal_texts_stays(spark):
    rows = [(1, "a"), (2, "b"), (3, "a"), (4, None), (5, ""), (6, "a "), (7, "x" * 200_000),
            (8, "x" * 200_000), (9, "é")] + [(i, "many") for i in range(10, 60)]
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    got = {r.doc_id: r for r in find_duplicates(frame(spark, rows), new_index(spark)).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        ids, row = groups[text or ""], got[i]
        assert (row.keep_id, row.group_size, row.kept) == (max(ids), len(ids), i == max(ids))
        assert bytes(row.digest) == sha256((text or "").encode()).digest()


def test_later_batches_give_way_to_the_index_and_can_be_repeated(spark):
    index = new_index(spark)
    find_duplicates(frame(spark, [(1, "a"), (2, "b")]), index).collect()
    batch = frame(spark, [(3, "a"), (4, "c"), (5, "c")])
    for _ in range(2):
        got = {r.doc_id: (r.keep_id, r.kept) for r in find_duplicates(batch, index).collect()}
        assert got == {3: (1, False), 4: (5, False), 5: (5, True)}
    assert spark.table(index).count() == 3


def test_reopened_index_keeps_its_number_of_buckets(spark):
    location = f"{checkpoint_root(spark)}/reopened-{uuid.uuid4().hex}"
    rows = [(i, f"text {i}") for i in range(100)]
    name = open_index(spark, location, 16)
    find_duplicates(frame(spark, rows), name).collect()
    for table in (name, f"{name}_layout"):  # as in another session; the files stay
        spark.sql(f"DROP TABLE {table}")
    assert open_index(spark, location, 5) == name
    got = find_duplicates(frame(spark, [(i + 1000, text) for i, text in rows]), name).collect()
    assert len(got) == 100 and not any(r.kept for r in got)


def test_small_batch_broadcasts_none_of_the_index_but_its_own(spark, monkeypatch):
    index, sent = new_index(spark), []
    find_duplicates(frame(spark, [(i, f"text {i}") for i in range(500)]), index).collect()
    broadcast = exact_dedup.F.broadcast
    monkeypatch.setattr(exact_dedup.F, "broadcast", lambda df: sent.append(df) or broadcast(df))
    got = find_duplicates(frame(spark, [(900, "text 1"), (901, "new")]), index).collect()
    assert {r.doc_id: r.keep_id for r in got} == {900: 1, 901: 901}
    assert sent and all(df.count() <= 2 for df in sent)


def test_documents_stay_whole_and_once(spark):
    docs = frame(spark, [(1, "a"), (2, "a"), (2, "a"), (3, None), (None, "n"), (4, "z"), (4, "y")])
    kept = drop_duplicates(docs, new_index(spark))
    assert kept.schema == docs.schema
    assert sorted((str(r.doc_id), r.text) for r in kept.collect() if r.text) == [
        ("2", "a"), ("4", "y"), ("4", "z"), ("None", "n")]
    assert kept.count() == 5


def test_empty_table(spark):
    docs = frame(spark, [(1, "a")]).limit(0)
    assert find_duplicates(docs, new_index(spark)).count() == 0
    assert drop_duplicates(docs, new_index(spark)).count() == 0
