import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from barloom.llm import token_alignment
from barloom.llm.token_alignment import Fragment, align_tokens, default_pair, fragment_of

TEXTS = [
    "The house by the river, isn't it?", "  two  spaces \n\n and lines\t\tand tabs \n", " ", "\n", "x ",
    None, "", "日本語のテキスト and été, 🙂🙂 ok", "<s> <|endoftext|> </s> <0x0A>", "a▁b is read as a space",
    "The house by the river, isn't it?", "no break   wide \x1c\x1d mark\x00s", "end.\nNext line",
    "x" * 3000, "1234567890 " * 30 + "!!! ???",
]


def plain_alignment(texts):
    """Whole texts by both libraries, group by group; also the links."""
    folder = os.environ["TOKENIZER_DIR"]
    a_side = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    alphabet = {chr(b): b for b in shown}
    alphabet |= {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in shown)}
    results = []
    for text in texts:
        sides = [], []
        if text:
            a = a_side.encode(" " + text, add_special_tokens=False)
            sides = ([(i, bytes(alphabet[c] for c in t)) for i, t in zip(a.ids, a.tokens)],
                     [(i, bytes([int(t[3:5], 16)]) if b_side.is_byte(i) else t.replace("▁", " ").encode())
                      for i, t in ((i, b_side.id_to_piece(i)) for i in b_side.encode(text))])
            if any(b"".join(t for _, t in side) != (" " + text).encode() for side in sides):
                sides = [], []
        groups, links, (left, right) = [], [], map(list, sides)
        while left:
            a, b = [left.pop(0)], [right.pop(0)]
            while (size := sum(len(t) for _, t in a) - sum(len(t) for _, t in b)):
                (a if size < 0 else b).append((left if size < 0 else right).pop(0))
            groups.append(",".join(str(i) for i, _ in a) + "|" + ",".join(str(i) for i, _ in b))
            links.append((a[-1][0], b[-1][0]))
        results.append((len(sides[0]), len(sides[1]), ";".join(groups), links))
    return results


@pytest.mark.parametrize("length", [1 << 16, 20])
def test_as_both_libraries(spark, monkeypatch, length):
    """Long texts are cut into ranges; here also all texts over 20 characters are."""
    monkeypatch.setattr(token_alignment, "RANGE", length)
    monkeypatch.setattr(token_alignment, "JOINED", 3)
    rng = random.Random(5)
    texts = TEXTS + [" ".join(rng.choices("the of río über token-ization naïve 3.14 \n\n ''' don't".split(" "), k=90))]
    docs = spark.createDataFrame([(i, t, 0, "z") for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_a int, row string")
    plain = plain_alignment(texts)
    counts = Counter(link for *_, links in plain for link in links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    got = {r.doc_id: tuple(r)[1:] for r in align_tokens(docs, default_pair()).collect()}
    assert len(got) == len(texts)
    for i, (n_a, n_b, groups, links) in enumerate(plain):
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        assert got[i] == (n_a, n_b, len(links), len(links), sum(counts[x] == best[x[1]] for x in links),
                          sum(counts[x] for x in links), digest), texts[i]


def test_empty_table(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), default_pair()).count() == 0


def test_repeated_rows_count_each(spark):
    docs = spark.createDataFrame([(1, "one house")] * 3, "doc_id long, text string")
    rows = align_tokens(docs, default_pair()).collect()
    assert len(rows) == 3 and {r.count_sum for r in rows} == {3 * rows[0].n_links}


def test_any_byte_ranges_join_in_any_order():
    rng = random.Random(6)
    for _ in range(200):
        size = rng.randint(1, 30)
        a, b = ([(end, rng.randint(0, 99)) for end in sorted({*rng.sample(range(1, size + 1), rng.randint(1, size)), size})]
                for _ in "ab")
        whole, links = fragment_of(a, b)
        borders = [0, *sorted(rng.sample(range(1, size + 1), min(size, 4))), size]
        parts, found = [], []
        for low, high in zip(borders, borders[1:]):
            fragment, own = fragment_of(*([t for t in side if low < t[0] <= high] for side in (a, b)))
            parts.append(fragment)
            found += own
        while len(parts) > 1:
            at = rng.randrange(len(parts) - 1)
            parts[at:at + 2] = [parts[at].then(parts[at + 1])]
        assert parts[0].groups() == whole.groups() and found == links
        assert Fragment().then(whole) == whole == whole.then(Fragment())
