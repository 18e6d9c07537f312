"""Runs of repeated words against a search of every period."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from meterline.llm.periodic_runs import collapse_runs, describe_runs, search_texts


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    runs: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i + period - start >= max(24, 3 * period):
                    runs.setdefault((start, i + period), period)
                start = None
    return sorted(((s, e - s, p) for (s, e), p in runs.items()), key=lambda r: (r[0], r[2]))


def plain_rest(words: list[str]) -> str:
    gone = {i for s, n, p in plain_runs(words) for i in range(s + p, s + n)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def made_up_texts() -> list[str | None]:
    draw = random.Random(3)
    texts: list[str | None] = [None, "", " \n\t", "x " * 23, "x " * 24, "a b c d e f g h i " * 3, "é漢 b " * 40]
    for _ in range(250):
        words = [draw.choice("abcdefghijklmnop"[: draw.choice([2, 3, 16])]) for _ in range(draw.randint(20, 260))]
        for _ in range(draw.randint(0, 2)):
            start, period = draw.randrange(len(words)), draw.randint(1, len(words) // 3)
            for i in range(start + period, draw.randint(start, len(words))):
                words[i] = words[i - period]
        texts.append(" ".join(words))
    nested = ("x " * 17 + "y ") * 4 + "z "
    return [*texts, nested * 5, "word " * 60_000]


def test_runs_equal_a_search_of_every_period():
    texts = made_up_texts()[:-1]
    for text, (runs, rest) in zip(texts, search_texts(texts), strict=True):
        words = (text or "").split()
        assert [tuple(run) for run in runs.tolist()] == plain_runs(words)
        assert rest == plain_rest(words)


def test_table_of_texts(spark):
    texts = made_up_texts()
    rows = [(i, text, "own") for i, text in enumerate(texts)] + [(None, texts[5], "own"), (5, texts[5], "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert [tuple(run) for run in got[len(texts) - 1].runs] == [(0, 60_000, 1)]
    assert got[len(texts) - 1].collapsed == "word" and got[0].runs == [] and got[0].collapsed == ""

    expected = Counter()
    for i, text, _ in rows:
        words = (text or "").split()
        runs = [(0, 60_000, 1)] if len(words) == 60_000 else plain_runs(words)
        rest = "word" if len(words) == 60_000 else plain_rest(words)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        expected[i, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
                 hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(rest.encode()).hexdigest()] += 1
    assert Counter(map(tuple, describe_runs(docs).collect())) == expected
    assert describe_runs(docs.limit(0)).count() == 0
