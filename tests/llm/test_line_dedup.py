"""Dropping shared lines against a plain dictionary of lines."""

from __future__ import annotations

import random

import pytest

from meterline.llm.line_dedup import drop_repeated_lines

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def key_of(line: str) -> str:
    return line.encode().translate(LOWER).strip(b" \t\n\x0b\x0c\r").decode()


def plain(rows: list[tuple]) -> list[tuple]:
    held: dict[str, list] = {}
    for i, text, _ in rows:
        for key in {key_of(line) for line in (text or "").split("\n")}:
            held.setdefault(key, []).append(i)

    def stays(i, line):
        key = key_of(line)
        last = max((x for x in held[key] if x is not None), default=None)
        return len(key) < 20 or len(held[key]) < 3 or last is None or i == last

    result = []
    for i, text, own in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if stays(i, line)]
        rest = text if len(kept) == len(lines) else "\n".join(kept)
        result.append((i, rest, own, len(lines), len(lines) - len(kept)))
    return sorted(result, key=repr)


@pytest.mark.parametrize("batches", [1, 3])
def test_shared_lines_stay_in_the_last_document(spark, batches):
    draw = random.Random(8)
    shared = [f"{draw.choice(['Read', 'ÄNDERE', 'see'])} the terms of use no. {i} İ" for i in range(12)]
    rows = [
        (i, "\n".join(draw.choice(["", "short", f"a line of document {i} alone", f"  {draw.choice(shared)}\t",
                                   draw.choice(shared).replace("the", "THE")]) for _ in range(draw.randint(0, 9))), "x")
        for i in range(60)
    ]
    odd = [(100, None, "x"), (101, "", "x"), (102, "\n\n", "x"), (None, shared[0], "x"), (None, None, "x"),
           (103, f"{shared[1]}\n{shared[1]}", "x"), (103, f"{shared[1]}\n{shared[2]}", "x"), rows[3], rows[3],
           (-5, f"{shared[3]}\n" * 30_000, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, hash_a string").repartition(4)
    got = drop_repeated_lines(docs, batches=batches).select("doc_id", "text", "hash_a", "n_lines", "n_dropped")
    assert sorted(map(tuple, got.collect()), key=repr) == plain(rows + odd)


def test_empty_table_and_clashing_names(spark):
    docs = spark.createDataFrame([(1, "a", 9, {"k": 1})], "doc_id long, text string, n_lines int, id map<string,int>")
    assert drop_repeated_lines(docs.limit(0)).count() == 0
    assert drop_repeated_lines(docs).select("doc_id", "text", "n_lines", "id").collect() == [(1, "a", 1, {"k": 1})]
