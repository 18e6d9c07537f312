"""Vector codes against the same steps in plain integers."""

from __future__ import annotations

import math
import random

import numpy as np

from meterline.llm.vector_codes import encode_vectors, exact_product, train_codebooks

NAN, INF = float("nan"), float("inf")


def plain(vectors: list[tuple[int, list[int]]], entries: int, rounds: int):
    """Codebooks and (code, error) per vector, with two parts."""
    half = len(vectors[0][1]) // 2
    codes, errors, codebooks = [""] * len(vectors), [0] * len(vectors), []
    for at in (0, half):
        parts = [v[at : at + half] for _, v in vectors]
        book = [list(part) for part in parts[:entries]]
        for turn in range(rounds + 1):
            distances = [[sum((a - b) ** 2 for a, b in zip(part, entry)) for entry in book] for part in parts]
            nearest = [d.index(min(d)) for d in distances]
            if turn < rounds:
                for e in range(len(book)):
                    near = [part for part, n in zip(parts, nearest) if n == e]
                    if near:
                        book[e] = [sum(column) // len(near) for column in zip(*near)]
        codes = [code + f"{n:02x}" for code, n in zip(codes, nearest)]
        errors = [error + min(d) for error, d in zip(errors, distances)]
        codebooks.append(book)
    return codebooks, list(zip(codes, errors))


def test_codes_equal_plain_integer_steps(spark):
    draw = random.Random(4)
    usable = [(i, [draw.uniform(-3, 3) for _ in range(6)]) for i in range(90, 10, -1)]
    usable += [(5, [0.0] * 6), (200, [20_000.0, -20_000.0] * 3), (201, [0.0] * 6)]
    unusable = [(1, None), (2, [1.0, None] * 3), (3, [NAN] * 6), (4, [-INF] * 6)]
    uncoded = [(300, [1.0, 2.0]), (301, []), (302, [3e38] * 6)]
    rows = [(i, v, "x") for i, v in usable + unusable + uncoded]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, row string").repartition(3)
    codebooks = train_codebooks(table, parts=2, entries=7, rounds=3)
    whole = sorted((i, [math.floor(1024 * x) for x in v]) for i, v in usable)
    books, codes = plain(whole, 7, 3)
    assert codebooks.tolist() == books
    got = {r.vec_id: (r.code, r.error) for r in encode_vectors(table, codebooks).collect()}
    assert got == {i: code for (i, _), code in zip(whole, codes)} | {i: (None, None) for i, _ in uncoded}


def test_no_usable_vector(spark):
    table = spark.createDataFrame([(1, None), (2, [None])], "vec_id long, embedding array<float>")
    for rows in (table, table.limit(0)):
        codebooks = train_codebooks(rows)
        assert codebooks is None and encode_vectors(rows, codebooks).count() == 0


def test_products_beyond_the_exact_range_of_floats():
    draw = np.random.default_rng(1)
    a, b = (draw.integers(-(1 << 27), 1 << 27, (5, 40)) for _ in range(2))
    expected = [[sum(int(x) * int(y) for x, y in zip(r, s)) for s in b] for r in a]
    assert exact_product(a, b).tolist() == expected
