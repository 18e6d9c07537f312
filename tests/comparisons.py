"""Comparing Spark results with each other and with SQL in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def sql_rows(folder: str, sql: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')"
            )
    out = [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]
    con.close()
    return out


def _close(a: tuple, b: tuple) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-12, abs_tol=1e-12):
                return False
        elif x != y:
            return False
    return True


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Equal as multisets (order ignored); floats may differ by summation order."""
    a, e = Counter(actual), Counter(expected)
    missing = list((e - a).elements())
    extra = list((a - e).elements())
    unmatched = []
    for row in missing:
        partner = next((i for i, other in enumerate(extra) if _close(row, other)), None)
        if partner is None:
            unmatched.append(row)
        else:
            extra.pop(partner)
    assert not unmatched and not extra, f"missing {unmatched[:5]}, unexpected {extra[:5]}"


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def is_sorted_desc_nulls_first(values: list) -> bool:
    seen_value = False
    prev = None
    for v in values:
        if v is None:
            if seen_value:
                return False
            continue
        if seen_value and v > prev:
            return False
        seen_value, prev = True, v
    return True
