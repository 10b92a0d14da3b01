"""Made-up credentials in small texts, compared with patterns run over whole texts."""

import random
import re
import zlib

from barloom.llm.secret_scan import ACCESS, ASSIGN, BASE62, find_secrets, lower_in_place


def checked_token(prefix, body):
    rest, digits = zlib.crc32(body.encode()), ""
    while len(digits) < 6:
        rest, digit = divmod(rest, 62)
        digits = BASE62[digit] + digits
    return prefix + body + digits


def plain_scan(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(s, e, ("assign", "access", "hex")[k]) for s, k, e in sorted(found)]


def scan(spark, texts):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                               "doc_id long, text string, found string")
    rows = find_secrets(df).collect()
    return {r.doc_id: [(s.start, s.end, s.kind) for s in r.found] for r in rows}


def test_matches_patterns_run_over_whole_texts(spark):
    # Random strings made of pieces that look like credentials.
    pieces = ["password", "PassWD", "api_key", "apikey", "token", " = ", ": \"", "AKIA", "ABCD1234EFGH",
              "0123456789abcdef" * 2, "é", "İ", "\u212a", "ſecret", "\n", " ", "x", "12345678", "secret"]
    rng = random.Random(3)
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 25))) for _ in range(400)]
    texts += [None, "", "token=short", "word " * 50_000 + "secret: abcdefgh1"]
    found = scan(spark, texts)
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert found[i] == plain_scan(text or ""), text


def test_only_tokens_with_a_right_checksum_count(spark):
    # Made-up tokens; the second has one changed letter.
    good = checked_token("ghp_", "a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5")
    found = scan(spark, [f"see {good} here", f"see {good.replace('B2', 'B3')} here",
                         "x " + good.replace("ghp_", "npm_")])
    assert found == {0: [(4, 4 + len(good), "forge")], 1: [], 2: [(2, 2 + len(good), "package")]}


def test_lower_case_keeps_places():
    assert lower_in_place("İSecret") == "İsecret"
