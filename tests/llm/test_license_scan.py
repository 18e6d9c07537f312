"""Licence notices in made-up documents."""

import random
import textwrap
from collections import Counter

import pytest

from meterline.llm.license_scan import Scanner, scan_licenses, word_pairs
from meterline.llm.license_wordings import known_wordings


def test_notices_are_found_in_any_line(spark):
    texts = ["a\nReleased under the MIT Licence!\nb", "Released today under no terms", None, "", "word " * 50_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, licenses string")
    assert {r.doc_id: r.licenses for r in scan_licenses(docs).collect()} == {0: ["MIT"], 1: [], 2: [], 3: [], 4: []}
    assert scan_licenses(docs.limit(0)).count() == 0


# Made-up documents around real licence wordings.
@pytest.mark.parametrize(("text", "licenses"), [
    ("Some words first. This work is licensed\nunder the GNU General Public\n  License, version 3. More words.", ["GPL-3.0"]),
    ("# Shared under CC BY-NC 4.0, and so on", ["CC-BY-NC-4.0"]),
    ("It is licensed under a Creative Commons Attribution-NonCommercial-\nShareAlike 3.0 Unported License.", ["CC-BY-NC-SA-3.0"]),
    ("see https://creativecommons.org/licenses/by-nd/4.0/ there", ["CC-BY-ND-4.0"]),
    ("You may use it, as it is licensed under the MIT License or the Apache License, Version 2.0.", ["Apache-2.0", "MIT"]),
    ("// SPDX-License-Identifier: LGPL-2.1-or-later\nint x;", ["LGPL-2.1"]),
    ("This hall was released under the old version 3 of the plan, and the license of the driver was gone.", []),
])
def test_notices_are_found_amid_other_text(text, licenses):
    assert Scanner(tuple(known_wordings()), 0.8).names(text) == licenses


def test_full_texts_and_headers_are_found_amid_other_text():
    scanner = Scanner(tuple(known_wordings()), 0.8)
    for name, wording in known_wordings():
        if len(wording) > 150:
            wording = wording.replace("{", "").replace("}", "")
            text = "Notes of a day\n * " + "\n * ".join(textwrap.wrap(wording, 50)) + "\nCopyright (c) nobody"
            assert name in scanner.names(text), name
            assert len(scanner.names(text)) == 1 or len(wording) > 5000, (name, scanner.names(text))


def test_stretches_are_the_most_alike_of_all():
    draw = random.Random(4)
    for _ in range(200):
        wording, text = (" ".join(draw.choices("abc", k=n)) for n in (draw.randint(3, 9), 25))
        own, pairs = Counter(word_pairs(wording)), word_pairs(text)
        expected = any(
            2 * (Counter(pairs[a:b]) & own).total() >= 0.7 * (b - a + own.total()) - 1e-9
            for b in range(len(pairs) + 1) for a in range(b)
        )
        assert Scanner((("x", wording),), 0.7).names(text) == ["x"] * expected
