import heapq
from collections import Counter

import pytest

from barloom.llm.mixing import deal_places, in_mixed_order, mix

SCHEMA = "doc_id long, source string, slot string, number int"


def rows_of(sizes):
    rows, n = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            rows.append((n, source, "own", 0))
            n += 1
    return rows


def plain_schedule(sources):
    """Sources by place: the released block with the earliest deadline, else the earliest of all."""
    total = sum(weight for _, weight, _ in sources)
    later = [(i * total // w, -(-(i + 1) * total // w), s) for s, w, blocks in sources for i in range(blocks)]
    later.sort()
    order, ready = [], []
    while later or ready:
        while later and later[0][0] <= len(order):
            heapq.heappush(ready, later.pop(0)[1:])
        if ready:
            order.append(heapq.heappop(ready)[1])
        else:
            _, deadline, source = chosen = min(later, key=lambda job: job[1:])
            later.remove(chosen)
            order.append(source)
    return order


def assert_close(order, shares, blocks):
    """Less than a block from every share, until a source runs out."""
    done = Counter()
    for at, source in enumerate(order, 1):
        done[source] += 1
        assert abs(done[source] - shares[source] * at) < 1 + 1e-5
        if at % 50 == 0:
            assert all(abs(done[s] - share * at) < 1 + 1e-5 for s, share in shares.items())
        if done[source] == blocks[source]:
            return at


@pytest.mark.parametrize("sources", [
    [("a", 5, 30), ("b", 3, 90), ("c", 2, 55)],
    [("large", 1000, 900)] + [(f"s{i:02}", 317, 60) for i in range(19)],
    [("half", 250, 400)] + [(f"s{i:03}", 1, 2) for i in range(250)],
])
def test_places_equal_a_plain_schedule(spark, sources):
    got = deal_places(spark.createDataFrame(
        [(s, float(w), b) for s, w, b in sources], "source string, weight double, blocks long")).orderBy("slot").collect()
    assert [r.source for r in got] == plain_schedule(sources)
    assert Counter((r.source, r.block) for r in got) == Counter((s, i) for s, _, b in sources for i in range(b))
    assert all(r.slot < r.deadline for r in got)
    total = sum(w for _, w, _ in sources)
    end = assert_close([r.source for r in got], {s: w / total for s, w, _ in sources}, {s: b for s, _, b in sources})
    assert all(r.release <= r.slot for r in got[:end])


def test_a_large_source_keeps_half_beside_ten_thousand_small_ones(spark):
    sources = [("half", 10_000.0, 8000)] + [(f"s{i:05}", 1.0, 1) for i in range(10_000)]
    got = deal_places(spark.createDataFrame(sources, "source string, weight double, blocks long"))
    order = [r.source == "half" for r in got.orderBy("slot").collect()]
    assert len(order) == 18_000
    done = 0
    for at, large in enumerate(order[:15_000], 1):
        done += large
        assert abs(done - at / 2) < 1


def test_rows_follow_their_blocks(spark):
    sizes = {"big": 3000, "mid": 400, None: 300} | {f"s{i}": 200 for i in range(12)}
    rows = rows_of(sizes)
    docs = spark.createDataFrame(rows, SCHEMA)
    shares = {"big": 0.4, "mid": 0.12, "": 0.12} | {f"s{i}": 0.03 for i in range(12)}
    weights = spark.createDataFrame(list(shares.items()), "source string, weight double")
    got = mix(docs, weights, len(rows) // 4).orderBy("position").collect()
    assert sorted(r.row.doc_id for r in got) == list(range(len(rows)))
    assert len({r.position for r in got}) == len(got)
    assert max(Counter(r.slot for r in got).values()) == 4
    order = [source for _, source in dict.fromkeys((r.slot, r.source) for r in got)]
    assert_close(order, shares, {k or "": -(-v // 4) for k, v in sizes.items()})


def test_order_keeps_rows_and_columns(spark):
    docs = spark.createDataFrame(
        rows_of({"a": 50, None: 5}) + [(0, "a", "own", 0), (None, "b", None, None)], SCHEMA)
    mixed = in_mixed_order(docs)
    assert mixed.schema == docs.schema
    assert Counter(mixed.collect()) == Counter(docs.collect())
    assert in_mixed_order(docs.limit(0)).count() == 0
