import random

from barloom.llm import shingle_join
from barloom.llm.shingle_join import one_of_each_group, similar_groups

SCHEMA = "doc_id long, text string, component_id string, stays int"


def brute_force(rows):
    sets = {}
    for i, text in rows:
        words = "".join(c.lower() if c < "\x80" else c for c in text or "").encode().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    ids = sorted(sets)
    for k, i in enumerate(ids):
        for j in ids[:k]:
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 75 * len(sets[i] | sets[j]):
                a, b = root(i), root(j)
                label[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), root(i)) for i in ids}


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "É x"]
    passage = " ".join(rng.choices(vocabulary, k=30))
    texts = []
    for _ in range(40):
        base = rng.choices(vocabulary, k=rng.randint(3, 90))
        for _ in range(rng.randint(1, 9)):  # a chain of copies, each further from the first
            texts.append(" ".join(base))
            for _ in range(rng.randint(0, 2)):
                base[rng.randrange(len(base))] = rng.choice(vocabulary)
    texts += [passage + " " + " ".join(rng.choices(vocabulary, k=rng.randint(0, 14))) for _ in range(60)]
    texts += [None, "", " \n\t", "one", "ONE", "a b c d", "A\tb  c\nd", "a b c d e"] + texts[:5]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    got = similar_groups(spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows)
    assert len(got) == len(rows)


def test_one_document_of_each_group_stays_and_empty_tables_work(spark):
    long = "very long text of many words " * 20_000
    rows = [(1, "a b c d e f"), (2, "A b c d e f"), (3, None), (4, None), (5, long), (6, long + "x"), (None, "q")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {None, 1, 3, 4, 5, }
    assert similar_groups(docs.limit(0)).count() == 0


def test_near_copies_are_linked_with_few_comparisons(spark, monkeypatch):
    compared, compare = [], shingle_join.compare

    def counted(pairs, sets, docs):
        compared.append(pairs.distinct().count())
        return compare(pairs, sets, docs)

    monkeypatch.setattr(shingle_join, "compare", counted)
    draw = random.Random(5)
    words = [f"w{draw.randrange(10 ** 6)}" for _ in range(300)]
    rows = []
    for i in range(90):  # made-up words; each copy has some of its own
        copy = words.copy()
        for at in draw.sample(range(300), 3):
            copy[at] = f"own{i}x{at}"
        rows.append((i, " ".join(copy)))
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}
    assert sum(compared) <= 2 * len(rows)
