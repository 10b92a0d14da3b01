"""Find licence notices in texts by the Dice coefficient over word bigrams.

A text is cut into sentences and normalised to lower-case words. A run of sentences is
compared with a template only if their sizes allow the threshold: with a Dice coefficient
of t, neither can have more than (2 - t) / t times the bigrams of the other. The same bound
says that at least t / (2 - t) of the run's bigrams are the template's, so some sentence in
it has that share; only runs around such sentences are looked at.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm.texts import map_rows, read_documents

#: Dice coefficient from which a run of sentences counts as a notice.
THRESHOLD = 0.75
WORD = re.compile(r"[^\W_]+")
SENTENCE = re.compile(r"[^\n]+?(?:[.;:](?=\s)|(?=\n)|$)", re.MULTILINE)

#: Licence notices by SPDX identifier, in the words that they are usually given in.
TEMPLATES: list[tuple[str, str]] = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""),
    ("BSD-2-Clause", """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met: Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""),
    ("BSD-3-Clause", """Neither the name of the copyright holder nor the names of its contributors may be
used to endorse or promote products derived from this software without specific prior written
permission."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If
a copy of the MPL was not distributed with this file, You can obtain one at
http://mozilla.org/MPL/2.0/."""),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("All-Rights-Reserved", "All rights reserved."),
]
#: Licences of the GNU family: identifier, name, version and the date in the full text's title.
GNU = [
    ("GPL-2.0", "General", "2", "June 1991"),
    ("GPL-3.0", "General", "3", "29 June 2007"),
    ("LGPL-2.0", "Library General", "2", "June 1991"),
    ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General", "3", "19 November 2007"),
]
for _id, _name, _version, _date in GNU:
    _terms = (f"you can redistribute it and/or modify it under the terms of the GNU {_name} Public "
              "License as published by the Free Software Foundation")
    TEMPLATES += [
        (_id, f"GNU {_name} Public License Version {_version}, {_date}"),
        (_id, f"This work is licensed under the GNU {_name} Public License, version {_version}."),
        (_id, f"This program is free software: {_terms}, version {_version} of the License."),
        (f"{_id}-or-later", f"This program is free software: {_terms}, either version {_version} of "
                            "the License, or (at your option) any later version."),
    ]
for _kind, _name in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"),
                     ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                     ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                     ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]:
    TEMPLATES += [
        (f"CC-{_kind}-4.0", f"Licensed under CC {_kind} 4.0."),
        (f"CC-{_kind}-3.0", f"Licensed under CC {_kind} 3.0."),
        (f"CC-{_kind}-4.0", f"This work is licensed under a Creative Commons {_name} 4.0 International "
                            "License."),
        (f"CC-{_kind}-3.0", f"This work is licensed under a Creative Commons {_name} 3.0 Unported "
                            "License."),
        (f"CC-{_kind}-4.0", f"Creative Commons {_name} 4.0 International Public License"),
    ]
#: Licences that consist of another one and a further clause, which follows within so many characters.
EXTENDED, CLAUSE_GAP = {"BSD-3-Clause": "BSD-2-Clause"}, 20


def bigrams(text: str) -> list[tuple[str, str]]:
    words = WORD.findall(text.lower())
    return list(zip(words, words[1:]))


def dice(a: set, b: set) -> float:
    return 2 * len(a & b) / (len(a) + len(b)) if a or b else 0.0


def notice_finder(templates: list[tuple[str, str]] = TEMPLATES, threshold: float = THRESHOLD
                  ) -> Callable[[str], list[tuple[int, int, str, float]]]:
    """A function from a text to its notices: (start, end, licence, Dice coefficient)."""
    sets = [(name, set(bigrams(text))) for name, text in templates]
    known = set().union(*(grams for _, grams in sets))
    share, ratio = threshold / (2 - threshold), (2 - threshold) / threshold
    most = ratio * max(len(grams) for _, grams in sets)
    longest = ratio * max(len(WORD.findall(text)) for _, text in templates)
    # The templates that a run of so many bigrams can match.
    fitting = [[(name, grams) for name, grams in sets if size <= ratio * len(grams) and len(grams) <= ratio * size]
               for size in range(int(most) + 1)]

    def find(text: str) -> list[tuple[int, int, str, float]]:
        sentences = [(m.start(), m.end(), bigrams(m[0])) for m in SENTENCE.finditer(text)]
        seeds = [i for i, (_, _, grams) in enumerate(sentences)
                 if grams and sum(g in known for g in grams) >= share * len(grams)]
        found: dict[tuple[int, int, str], float] = {}
        starts, before = set(), -1
        for seed in seeds:  # a run with this seed starts here or at most its size before
            size, first = 0, seed
            # From the seed before on, that one has reached at least as far.
            while first > before and size <= most:
                starts.add(first)
                first -= 1
                shared = len(known.intersection(sentences[first][2])) if first > before else 0
                if not shared:
                    break  # a sentence that shares nothing only lowers the coefficient
                size += shared
            before = seed
        for begin in starts:
            run: set = set()
            words, matches, end = 0, [], sentences[begin][1]
            for last in range(begin, len(sentences)):
                grams = sentences[last][2]
                words += len(grams) + 1
                if words > longest and last > begin:
                    break
                if not run.issuperset(grams):
                    for name, score in matches:  # these bigrams match no further than here
                        found[sentences[begin][0], end, name] = score
                    run.update(grams)
                    if len(run) > most:
                        matches = []
                        break
                    best: dict[str, float] = {}
                    for name, template in fitting[len(run)]:
                        if (score := dice(run, template)) >= threshold:
                            best[name] = max(score, best.get(name, 0.0))
                    matches = list(best.items())
                end = sentences[last][1]
            for name, score in matches:
                found[sentences[begin][0], end, name] = score
        # The best of overlapping notices stays; of equals the longer, then the first.
        chosen: list[tuple[int, int, str, float]] = []
        for (start, end, name), score in sorted(
                found.items(), key=lambda f: (-f[1], f[0][0] - f[0][1], f[0])):
            at = bisect_left(chosen, (end,))  # only the last one that starts before the end can overlap
            if not at or chosen[at - 1][1] <= start:
                chosen.insert(at, (start, end, name, score))
        notices: list[tuple[int, int, str, float]] = []
        for start, end, name, score in chosen:
            if notices and notices[-1][2] == EXTENDED.get(name) and start - notices[-1][1] <= CLAUSE_GAP:
                start, _, _, before = notices.pop()
                score = max(score, before)
            notices.append((start, end, name, score))
        return notices

    return find


def find_licences(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``notices``: an array of (start, end, licence, score), by place.

    Places count code points of the text, ends are exclusive. Whole texts are searched. Equal
    notices that follow each other directly are joined, up to the length of a long notice. A
    null or empty text has an empty array, and every row gives one row, repeated or not.
    Columns other than ``doc_id`` and ``text`` are not read.
    """
    def make():
        find = notice_finder()
        return lambda doc_id, text: (doc_id, [
            {"start": s, "end": e, "licence": name, "score": score}
            for s, e, name, score in find(text or "")])

    return map_rows(docs, "doc_id long, notices array<struct<start:int,end:int,licence:string,"
                          "score:double>>", ["doc_id", "text"], make)


def licence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Under which licences does each document say that it stands?"""
    return find_licences(read_documents(spark, folder)).select(
        "doc_id", F.array_sort(F.array_distinct("notices.licence")).alias("licences"), "notices")
