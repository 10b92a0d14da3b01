import random
import textwrap
import time

import pytest

from barloom.llm.licence_scan import (SENTENCE, TEMPLATES, THRESHOLD, bigrams, dice, find_licences,
                                      notice_finder)


def best_of_all_runs(text):
    """The highest coefficient of any run of sentences with any template."""
    parts = [set(bigrams(m[0])) for m in SENTENCE.finditer(text)]
    return max((dice(set().union(*parts[i:j + 1]), set(bigrams(template)))
                for i in range(len(parts)) for j in range(i, len(parts))
                for _, template in TEMPLATES), default=0.0)


def test_finds_what_comparing_every_run_finds():
    rng, find = random.Random(4), notice_finder()
    filler = ["The house of the rising sun.", "A copy of this.", "Nothing here;", "\n"]
    hits = 0
    for _ in range(120):
        words = rng.choice(TEMPLATES)[1].split()
        for _ in range(rng.randint(0, len(words) // 4)):  # made-up misspellings
            words[rng.randrange(len(words))] = "sic"
        text = " ".join(rng.choices(filler, k=3) + words + rng.choices(filler, k=3))
        best, found = best_of_all_runs(text), find(text)
        assert bool(found) == (best >= THRESHOLD)
        if found:
            hits += 1
            assert max(score for *_, score in found) == best
    assert hits > 30


@pytest.mark.parametrize("line", ["All rights reserved.", "License", "Released under the MIT License.", "-"])
def test_many_equal_lines_take_time_in_step_with_their_number(line):
    find, begin = notice_finder(), time.process_time()
    notices = find("\n".join([line] * 100_000))
    assert time.process_time() - begin < 30
    assert bool(notices) == (len(line.split()) > 1)
    assert all(a[1] <= b[0] for a, b in zip(notices, notices[1:]))


def test_odd_rows(spark):
    texts = [None, "", "x " * 100_000, "Licensed under CC BY-NC 4.0.\nReleased under the MIT License."]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts + texts[3:])],
                               "doc_id long, text string, notices int")
    got = {r.doc_id: [n.licence for n in r.notices] for r in find_licences(df).collect()}
    assert got == {0: [], 1: [], 2: [], 3: ["CC-BY-NC-4.0", "MIT"], 4: ["CC-BY-NC-4.0", "MIT"]}
    assert find_licences(df.limit(0)).count() == 0


GNU_HEADER = ("This program is free software; you can redistribute it and/or modify it under the terms of "
              "the GNU {} Public License as published by the Free Software Foundation; either version {} "
              "of the License, or (at your option) any later version.")
BSD = dict(TEMPLATES)["BSD-2-Clause"]
CLAUSE = ("3. Neither the name of the University nor the names of its contributors may be used to endorse "
          "or promote products derived from this software without specific prior written permission.")


@pytest.mark.parametrize("text, licence", [
    (GNU_HEADER.format("General", "2"), "GPL-2.0-or-later"),
    (GNU_HEADER.format("General", "3"), "GPL-3.0-or-later"),
    (GNU_HEADER.format("Lesser General", "2.1"), "LGPL-2.1-or-later"),
    (GNU_HEADER.format("Lesser General", "3"), "LGPL-3.0-or-later"),
    (GNU_HEADER.format("Affero General", "3"), "AGPL-3.0-or-later"),
    ("GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991", "GPL-2.0"),
    ("GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007", "GPL-3.0"),
    (BSD, "BSD-2-Clause"),
    (BSD + "\n" + CLAUSE, "BSD-3-Clause"),
    ("Licensed under CC BY-NC-SA 4.0.", "CC-BY-NC-SA-4.0"),
    ("All rights reserved.", "All-Rights-Reserved"),
])
def test_neighbours_are_told_apart(text, licence):
    find = notice_finder()
    wrapped = "\n".join(textwrap.fill(line, 76) for line in text.splitlines())
    for form in (text, wrapped):
        assert [name for _, _, name, _ in find(f"The river.\n{form}\nThe house.")] == [licence]
