"""Data-quality checks on models: relationships, uniqueness, not-null.

A check yields its failing rows; a report has one row per check with the
number of failures and a status (``pass`` at zero, otherwise the check's
severity).

The report reads the model as few times as possible: all relationship and
not-null checks of one model are counted in a single scan (each parent's
distinct keys are broadcast after a size check and joined on as a marker),
and each uniqueness check is one aggregation that combines map-side, so a
hot value never gathers its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.operators.relational import bounded_broadcast, orphans


def relationships(df: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Rows whose non-NULL ``column`` has no ``parent`` row with that ``field``."""
    return orphans(df, column, parent, field)


def unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` in two or more rows: ``value, occurrences``."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    return counts.filter(F.col("occurrences") > 1)


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL (an empty or blank string is not NULL)."""
    return df.filter(F.col(column).isNull())


@dataclass(frozen=True)
class Check:
    """One declared test of a model column."""

    kind: str  # "relationships", "unique" or "not_null"
    column: str
    severity: str = "error"
    parent: DataFrame | None = None
    field: str | None = None


REPORT_SCHEMA = (
    "check string, table_name string, column_name string, failures bigint, "
    "severity string, status string"
)


def _graded(part: DataFrame, table_name: str) -> DataFrame:
    return part.select(
        "check",
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("failures").cast("long").alias("failures"),
        "severity",
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity")).alias("status"),
    )


def run_checks(df: DataFrame, table_name: str, checks: Sequence[Check]) -> DataFrame:
    """Count each check's failures and grade it; one report row per check."""
    for check in checks:
        if check.kind not in ("relationships", "not_null", "unique"):
            raise ValueError(f"unknown check {check.kind!r}")
    parts: list[DataFrame] = []

    row_checks = [c for c in checks if c.kind in ("relationships", "not_null")]
    if row_checks:
        scan = df
        entries = []
        for i, check in enumerate(row_checks):
            if check.kind == "not_null":
                failed = F.count_if(F.col(check.column).isNull())
            else:
                marker = f"__found{i}"
                keys = bounded_broadcast(
                    check.parent.select(F.col(check.field).alias(f"__key{i}")).distinct()
                    .withColumn(marker, F.lit(True))
                )
                scan = scan.join(keys, F.col(check.column) == F.col(f"__key{i}"), "left")
                failed = F.count_if(F.col(check.column).isNotNull() & F.col(marker).isNull())
            entries.append(F.struct(
                F.lit(check.kind).alias("check"),
                F.lit(check.column).alias("column_name"),
                failed.alias("failures"),
                F.lit(check.severity).alias("severity"),
            ))
        one_pass = scan.agg(F.array(*entries).alias("r")).select(F.inline("r"))
        parts.append(_graded(one_pass, table_name))

    for check in checks:
        if check.kind == "unique":
            dupes = unique(df, check.column).agg(F.count(F.lit(1)).alias("failures"))
            parts.append(_graded(dupes.select(
                F.lit(check.kind).alias("check"), F.lit(check.column).alias("column_name"),
                "failures", F.lit(check.severity).alias("severity"),
            ), table_name))

    if not parts:
        return df.sparkSession.createDataFrame([], REPORT_SCHEMA)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
