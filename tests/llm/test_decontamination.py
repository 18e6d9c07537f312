"""Benchmark search against a plain comparison of all windows, and the memory of its tables."""

from __future__ import annotations

import random
import tracemalloc

from meterline.llm import decontamination


def test_every_occurrence_is_found(spark):
    draw = random.Random(6)

    def prose(least: int, most: int) -> str:
        return " ".join(draw.choices(["a", "B", "é", "of", "the"], k=draw.randint(least, most)))

    items = [(f"i{n % 70}", prose(1, 14)) for n in range(80)] + [("none", None), ("blank", " .,"), (None, "zz zz")]
    texts = [prose(0, 60) for _ in range(60)] + [None, "", "zz, ZZ"]
    texts += [f"{prose(0, 9)} {text}! {prose(0, 9)}" for _, text in items[:20]]
    found = decontamination.find_benchmark_passages(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame(items, "item_id string, text string"),
    )
    windows = set()
    for item, text in items:
        words = decontamination.words_of(text or "")
        size = min(10, len(words))
        windows |= {(item, tuple(words[k : k + size])) for k in range(len(words) - size + 1) if size}
    rows = found.collect()
    assert len(rows) == len(texts)
    for row in rows:
        words, hit, names = decontamination.words_of(texts[row.doc_id] or ""), set(), set()
        for item, window in windows:
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    names.add(item)
        assert {k for s in row.spans for k in range(s.start, s.end)} == hit
        assert row["items"] == sorted(names - {None}) and row.n_words == len(words)


def test_tables_stay_near_the_size_of_the_text():
    draw = random.Random(2)
    texts = [" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(200)) for _ in range(800)]
    tracemalloc.start()
    sets = decontamination._pattern_sets(tuple((str(n), text) for n, text in enumerate(texts)))
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sets and held < 10 * sum(map(len, texts))
