import random

import pytest

from barloom.llm import repeated_text
from barloom.llm.repeated_text import LENGTH, remove_repeats

SCHEMA = "doc_id long, text string, start int, kept string"


def brute_force(rows):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - LENGTH + 1):
            string = data[i:i + LENGTH]
            if string in seen:
                gone[i:i + LENGTH] = b"\1" * LENGTH
            seen.add(string)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = (len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g))
    return out


@pytest.mark.parametrize("pieces, many", [(50_000, 50_000), (40, 50_000), (40, 3), (40, 1)])
def test_equals_brute_force(spark, monkeypatch, pieces, many):
    monkeypatch.setattr(repeated_text, "BUCKET_PIECES", pieces)
    monkeypatch.setattr(repeated_text, "MANY_PIECES", many)
    rng = random.Random(pieces)
    words = ["alpha", "be", "gamma", "é日本", "delta", "of", "\n", "\0", "x" * 9]
    passages = [" ".join(rng.choices(words, k=rng.randint(5, 60))) for _ in range(25)]
    texts = [None, "", "a" * 99, "a" * 100, "a" * 350, "ab" * 200, "a" * 99 + "b"]
    for _ in range(120):
        texts.append(" ".join(rng.choice(passages)[rng.randint(0, 20):] + rng.choice(["", "!", "zz"])
                              for _ in range(rng.randint(1, 6))))
    texts += texts[-3:]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    got = remove_repeats(spark.createDataFrame([(i, t, 1, "x") for i, t in rows], SCHEMA)).collect()
    want = brute_force(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == want[r.doc_id], r.doc_id


def test_odd_rows(spark):
    text = "".join(map(str, range(200)))
    df = spark.createDataFrame([(1, text, 1, "x"), (1, text, 1, "x"), (None, text, 1, "x"), (2, text, 1, "x")], SCHEMA)
    got = sorted((str(r.doc_id), r.n_removed) for r in remove_repeats(df).collect())
    assert got == [("1", 0), ("1", 0), ("2", len(text)), ("None", 0)]
    assert remove_repeats(df.limit(0)).count() == 0


def test_repeated_row_keeps_what_others_share_in_part(spark):
    rng = random.Random(5)
    own = ["".join(rng.choices("abcdefgh ", k=300)) for _ in range(4)]
    shared = "".join(rng.choices("ijklmnop ", k=160))
    rows = [(1, own[0] + shared + own[1]), (2, own[2] + shared + own[3])]
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in [rows[0], *rows]], SCHEMA)
    got = sorted((r.doc_id, r.n_removed, bytes(r.kept)) for r in remove_repeats(df).collect())
    want = brute_force(rows)
    assert want[2][1] == len(shared)
    assert got == [(i, want[i][1], want[i][3]) for i in (1, 1, 2)]
