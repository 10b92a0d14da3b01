import os
import random

import numpy as np
import pytest
import tiktoken

from barloom.llm.byte_bpe import (SPLIT, Vocabulary, decode_texts, default_ranks, encode_texts)


@pytest.fixture(scope="module")
def vocabulary():
    with open(default_ranks(), "rb") as file:
        return Vocabulary(file.read())


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("plain", pat_str=SPLIT.pattern, mergeable_ranks=vocabulary.ranks,
                             special_tokens={})


def random_bytes(rng, longest=80):
    alphabet = "aaaabeinst thé日ñ1  \n'"
    return "".join(rng.choice(alphabet) for _ in range(rng.randint(1, longest))).encode()


def test_texts_encode_as_the_library_does_and_decode_to_themselves(spark, library):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")
    texts = [r.text for r in spark.read.parquet(path).select("text").collect()]
    texts += [None, "", " ", "a" * 30_000, "\n" * 500 + "x", "<|endoftext|>", "\x00é\u2028 ’s 's"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = decode_texts(encode_texts(df, default_ranks()), default_ranks()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert bytes(row.decoded).decode() == text
        if len(text) < 30_000:
            assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)


def test_appending_keeps_old_entries(vocabulary):
    rng = random.Random(5)
    for _ in range(300):
        head, tail = random_bytes(rng), random_bytes(rng)
        table = vocabulary.last_tokens(head)
        longer = vocabulary.last_tokens(head + tail, table)
        assert longer[:len(head)] == table
        assert longer == vocabulary.last_tokens(head + tail)


def test_edits_equal_a_fresh_table(vocabulary):
    rng = random.Random(6)
    for _ in range(300):
        data = random_bytes(rng, 300)
        start = rng.randint(0, len(data))
        end = rng.randint(start, min(len(data), start + 9))
        changed, table = vocabulary.edit(data, vocabulary.last_tokens(data), start, end,
                                         random_bytes(rng, 6)[:rng.randint(0, 6)])
        assert table == vocabulary.last_tokens(changed)
