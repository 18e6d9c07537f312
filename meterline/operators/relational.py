"""Relational operators over trip tables: filters, joins, aggregates, sorts.

Each is a DataFrame-to-DataFrame function of built-in expressions, so
Catalyst pushes filters and column pruning into the Parquet scan and fuses
the rest into whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.columns import day_of

# A dimension is broadcast only when it provably holds at most this many rows;
# beyond that the join is left to the planner (sort-merge, or AQE's runtime
# switch to broadcast once the real size is known).
BROADCAST_MAX_ROWS = 200_000


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def _ts(value: str | dt.datetime) -> Column:
    return F.lit(str(value)).cast("timestamp_ntz")


# --- filters -----------------------------------------------------------------

def between_times(df: DataFrame, ts: str, lo, hi) -> DataFrame:
    """Rows with ``lo <= ts <= hi``, compared to the microsecond.

    A bound written to the second (``23:59:59``) therefore leaves out
    ``23:59:59.5``; use :func:`between_days` for whole days.
    """
    return df.filter(F.col(ts).between(_ts(lo), _ts(hi)))


def day_range_condition(ts: str, first, last, day_column: str | None = None) -> Column:
    """Condition: the calendar day of ``ts`` lies in ``[first, last]``.

    On a table partitioned by a day column the test goes on that column, so
    only the range's partitions are listed and opened. Otherwise it is a
    half-open timestamp range (not ``to_date(ts)``), which the Parquet reader
    can check against row-group statistics.
    """
    first, last = _as_date(first), _as_date(last)
    if day_column:
        return F.col(day_column).between(F.lit(first), F.lit(last))
    end = dt.datetime.combine(last + dt.timedelta(days=1), dt.time())
    start = dt.datetime.combine(first, dt.time())
    return (F.col(ts) >= _ts(start)) & (F.col(ts) < _ts(end))


def between_days(df: DataFrame, ts: str, first, last, day_column: str | None = None) -> DataFrame:
    """Rows whose ``ts`` falls on a calendar day in ``[first, last]``.

    ``day_column`` names a partition column holding that day; it is used
    when the frame has it.
    """
    use_day = day_column if day_column and day_column in df.columns else None
    return df.filter(day_range_condition(ts, first, last, use_day))


def name_contains(column: str, text: str) -> Column:
    """Case-insensitive plain substring test; ``%`` and ``_`` match themselves."""
    return F.lower(F.col(column)).contains(F.lower(F.lit(text)))


def not_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column differs from ``value``; NULLs drop out as in SQL."""
    return df.filter(F.col(column) != F.lit(value))


def in_list(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Rows whose column equals one of ``values`` exactly; NULL never matches."""
    return df.filter(F.col(column).isin(list(values)))


# --- joins -------------------------------------------------------------------

def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast only after checking it holds ``<= max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even
    when the side turns out to be large; a large side is returned unmarked.
    It is made anew each time, since a lookup can grow between two joins.
    """
    return F.broadcast(dim) if dim.limit(max_rows + 1).count() <= max_rows else dim


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    fk: str,
    pk: str,
    attrs: Mapping[str, str],
    how: str = "inner",
) -> DataFrame:
    """Add ``attrs`` (output name -> dimension column) of the row whose ``pk`` equals ``fk``.

    Inner: trips with a NULL or unmatched key drop out, and a repeated
    dimension key repeats the trip. Left: every trip stays once per match.
    """
    side = dim.select(F.col(pk).alias("__pk"), *[F.col(c).alias(a) for a, c in attrs.items()])
    side = bounded_broadcast(side)
    return fact.join(side, F.col(fk) == F.col("__pk"), how).drop("__pk")


def lookup_roles(
    fact: DataFrame,
    dim: DataFrame,
    roles: Mapping[str, str],
    pk: str,
    attrs: Mapping[str, str],
    how: str = "inner",
) -> DataFrame:
    """Join one dimension once per role (``{role: fk}``), prefixing its columns.

    ``attrs`` maps a suffix to a dimension column: ``{"borough": "Borough"}``
    with role ``pickup`` yields ``pickup_borough``.
    """
    side = dim.select(pk, *sorted(set(attrs.values())))
    out = fact
    for role, fk in roles.items():
        cols = {f"{role}_{suffix}": c for suffix, c in attrs.items()}
        out = lookup(out, side, fk, pk, cols, how)
    return out


def keep_matching(fact: DataFrame, dim: DataFrame, fk: str, pk: str) -> DataFrame:
    """Semi join: trips whose key is among ``dim``'s keys; never multiplies a trip,
    so repeated keys need no deduplication (and no shuffle) first."""
    keys = bounded_broadcast(dim.select(F.col(pk).alias("__pk")))
    return fact.join(keys, F.col(fk) == F.col("__pk"), "left_semi")


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Rows whose non-NULL key has no parent row (what a relationship test runs)."""
    keys = bounded_broadcast(parent.select(F.col(pk).alias("__pk")))
    return child.filter(F.col(fk).isNotNull()).join(
        keys, F.col(fk) == F.col("__pk"), "left_anti"
    )


# --- aggregates --------------------------------------------------------------

def count_rows(df: DataFrame, name: str = "trips") -> DataFrame:
    """One row holding the row count; 0 on empty input."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_distinct(df: DataFrame, column: str, name: str) -> DataFrame:
    """One row: the exact number of distinct non-NULL values of ``column``."""
    return df.agg(F.count_distinct(F.col(column)).alias(name))


def count_by(df: DataFrame, keys: Sequence[str], name: str = "trips") -> DataFrame:
    """Rows per key combination; NULL keys form their own groups."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_and_mean(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    count_name: str = "num_of_trips",
    mean_name: str = "avg_total_amount",
) -> DataFrame:
    """Rows and mean of non-NULL ``value`` per group, in one pass."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name), F.avg(value).alias(mean_name)
    )


def daily_max(
    df: DataFrame, ts: str, value: str, day_name: str = "pickup_day", max_name: str = "max_tip"
) -> DataFrame:
    """Largest non-NULL ``value`` per calendar day of ``ts``."""
    return df.groupBy(day_of(ts).alias(day_name)).agg(F.max(value).alias(max_name))


def distinct_values(df: DataFrame, *columns: str) -> DataFrame:
    """Distinct value combinations; NULL is one value."""
    return df.select(*columns).distinct()


# --- order and limits --------------------------------------------------------

def sort_desc(df: DataFrame, *columns: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Sort descending with NULLs first, as a relational store orders them.

    A global sort range-partitions on its sort key, and rows with equal keys
    always land in one task: sorting a large table on a column with a
    handful of values would put a large share of it in each of a handful of
    tasks. ``tiebreak`` columns (for callers that accept ties in any order)
    extend the key, and the input partition of each row comes last, so even
    exact copies of one row spread over tasks.
    """
    keys = [F.col(c).desc_nulls_first() for c in columns]
    keys += [F.col(c).asc_nulls_first() for c in tiebreak]
    if not tiebreak:
        return df.orderBy(*keys)
    tagged = df.withColumn("__split", F.spark_partition_id())
    return tagged.orderBy(*keys, F.col("__split")).drop("__split")


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of a total order, numbered 1..k in ``rank_name``.

    Planned as a per-partition top-k merged on one task (``TakeOrderedAndProject``);
    only ``k`` rows ever meet in one place.
    """
    head = df.orderBy(*order).limit(k)
    ranked = head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("long"))
    return ranked.select(rank_name, *[c for c in df.columns])


def preview(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows (all if fewer); which rows is not fixed."""
    return df.limit(n)


def dev_limit(df: DataFrame, is_test_run: bool = True, n: int = 100) -> DataFrame:
    """Cap a model at ``n`` rows for test runs; the cap is on by default."""
    return df.limit(n) if is_test_run else df


# --- set operations ----------------------------------------------------------

def union_tagged(frames: Mapping[str, DataFrame], tag: str) -> DataFrame:
    """Stack frames by column name, each tagged with its label; duplicates kept."""
    out = None
    for label, frame in frames.items():
        tagged = frame.withColumn(tag, F.lit(label))
        out = tagged if out is None else out.unionByName(tagged)
    return out
