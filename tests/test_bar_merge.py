"""Made-up bars whose fetch batches reach the store in parts."""

import datetime as dt

from barloom.operators import silver
from barloom.sources import store as st
from barloom.streaming.bar_merge import BarMergeStore, incremental_silver

T = dt.datetime
SCHEMA = ("symbol string, date timestamp_ntz, open double, high double, low double, close double, "
          "volume double, _ingested_at timestamp")


def bar(day, close, batch, low=0.5):
    return "A", T(2024, 1, day), 1.0, 99.0, low, close, 5.0, T(2024, 2, batch)


def closes(table):
    return sorted((r.date.day, r.close) for r in table.collect())


def test_batch_in_parts_is_kept_whole(spark, tmp_path):
    store = BarMergeStore(spark, str(tmp_path))
    parts = [[bar(2, 10.0, 1), bar(3, 11.0, 1)], [bar(3, 12.0, 2)], [bar(2, 13.0, 2), bar(4, 14.0, 2)]]
    for part in parts:
        assert store.merge(spark.createDataFrame(part, SCHEMA)) > 0
    assert store.merge(spark.createDataFrame(parts[1] + parts[2], SCHEMA)) == 0
    assert closes(store.table()) == [(2, 13.0), (3, 12.0), (4, 14.0)]


def test_later_part_can_spoil_its_batch(spark, tmp_path):
    store = BarMergeStore(spark, str(tmp_path))
    parts = [[bar(2, 10.0, 1), bar(3, 11.0, 1)], [bar(3, 12.0, 2), bar(5, 15.0, 2)],
             [bar(4, 14.0, 2, low=0.0)]]
    for part in parts:
        store.merge(spark.createDataFrame(part, SCHEMA))
    every = spark.createDataFrame(sum(parts, []), SCHEMA)
    assert closes(store.table()) == closes(silver.silver_bars(every)) == [(2, 10.0), (3, 11.0)]


def test_rejected_batches_gather_and_an_empty_table_stays_empty(spark, tmp_path):
    store = BarMergeStore(spark, str(tmp_path / "a"))
    for part in ([bar(2, 10.0, 1, low=0.0)], [bar(3, 11.0, 2)], [bar(4, 12.0, 3, low=-1.0)]):
        store.merge(spark.createDataFrame(part, SCHEMA))
    rejects = st.read_current(spark, store.quarantine_root).collect()
    assert sorted(r._ingested_at.day for r in rejects) == [1, 3]
    none = incremental_silver(spark.createDataFrame([], SCHEMA), str(tmp_path / "b"), T(2024, 1, 1))
    assert none.count() == 0 and "close" in none.columns
