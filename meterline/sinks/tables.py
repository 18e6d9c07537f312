"""Stored tables: create-or-replace with a layout, views, comments.

Layouts
    * plain: no partitions.
    * by day: one folder per calendar day of a timestamp (``<name>_day``
      style column, named by the caller), so day filters list and open only
      their days. NULL times land in the default NULL partition.
    * by key: one folder per value of a column (e.g. the dispatch base).
    * clustered: rows range-partitioned and sorted by key columns, so each
      file covers a narrow key range and Parquet min/max statistics let a key
      lookup skip row groups and files.

Rows are range-partitioned before the write: a hot day or hot key is split
across several tasks by the trailing ``split_by`` columns instead of landing
in one task, and each task writes few folders, so the file count stays near
the task count rather than tasks x folders.

Replacing a table never writes into the folder it reads: every build goes to
a fresh folder, and only after the write succeeded is the catalog entry
dropped and re-created over the new folder. A failed build leaves the old
table readable; a query may read the table it replaces.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.columns import day_of


def quote_name(name: str) -> str:
    """A possibly qualified table name with each part in backticks."""
    return ".".join(f"`{part}`" for part in name.split("."))


def sql_string(text: str) -> str:
    """``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def layout(
    df: DataFrame,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
    split_by: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Order rows for a partitioned and/or clustered write.

    Range-partitions on ``partition_by + cluster_by + split_by`` and sorts
    each task's rows by the same columns. With nothing to order by, the
    frame is returned as is. The number of write tasks defaults to the
    session's shuffle partitions and is fixed, so adaptive execution does
    not fold a small input into one task that then writes every folder in
    turn; the range boundaries come from a sample, so tasks get even shares.
    """
    keys = [*partition_by, *cluster_by, *split_by]
    if not keys:
        return df
    # Rows equal in every key (exact copies can be a large share of a
    # table) cannot be split by range; the input partition a row comes from
    # is the last key, so such a group spreads over tasks in pieces no
    # larger than one input partition. It is stable when a task is retried.
    tagged = df.withColumn("__split", F.spark_partition_id())
    cols = [F.col(k).asc_nulls_first() for k in [*keys, "__split"]]
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tagged.repartitionByRange(n, *cols).sortWithinPartitions(*cols).drop("__split")


def write_files(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
    split_by: Sequence[str] = (),
    num_partitions: int | None = None,
    row_group_bytes: int | None = None,
    max_rows_per_file: int | None = None,
) -> str:
    """Write ``df`` as Parquet files under ``path`` (which must not exist yet)."""
    writer = layout(df, partition_by, cluster_by, split_by, num_partitions).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if row_group_bytes:
        writer = writer.option("parquet.block.size", str(row_group_bytes))
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_rows_per_file))
    writer.parquet(path)
    return path


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Drop ``name`` if it exists and re-create it over the files at ``path``.

    No data is copied. With a ``schema`` the column types are declared
    (partition columns last, as stored) instead of inferred from the files
    and folder names; partition folders are then discovered and registered.
    """
    spark.sql(f"DROP TABLE IF EXISTS {quote_name(name)}")
    if schema is None:
        spark.catalog.createTable(name, path=path, source=fmt, **dict(options or {}))
    else:
        fields = [f for f in schema.fields if f.name not in partition_by]
        fields += [schema[p] for p in partition_by]
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        opts = dict(options or {})
        opt_sql = ", ".join(f"{sql_string(k)} = {sql_string(v)}" for k, v in opts.items())
        spark.sql(
            f"CREATE TABLE {quote_name(name)} ({ddl}) USING {fmt}"
            + (f" PARTITIONED BY ({', '.join(f'`{p}`' for p in partition_by)})" if partition_by else "")
            + (f" OPTIONS ({opt_sql})" if opt_sql else "")
            + f" LOCATION {sql_string(path)}"
        )
    if partition_by:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def write_table(
    df: DataFrame,
    name: str,
    root: str,
    partition_day: str | None = None,
    day_column: str | None = None,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
    split_by: Sequence[str] = (),
    num_partitions: int | None = None,
    row_group_bytes: int | None = None,
    max_rows_per_file: int | None = None,
    comment: str | None = None,
    column_comments: Mapping[str, str] | None = None,
) -> DataFrame:
    """Create or replace table ``name`` from ``df``, stored under ``root``.

    ``partition_day`` adds ``day_column`` (default ``<partition_day>_day``)
    holding the calendar day of that timestamp and partitions by it.
    Returns the table as read back from the catalog.
    """
    spark = df.sparkSession
    parts = list(partition_by)
    if partition_day:
        day_column = day_column or f"{partition_day}_day"
        df = df.withColumn(day_column, day_of(partition_day))
        parts = [day_column, *parts]
    path = f"{root.rstrip('/')}/{name.replace('.', '/')}/{uuid.uuid4().hex}"
    write_files(df, path, parts, cluster_by, split_by, num_partitions, row_group_bytes,
                max_rows_per_file)
    table = register_table(spark, name, path, schema=df.schema, partition_by=parts)
    describe(spark, name, comment, column_comments)
    return table


def describe(
    spark: SparkSession, name: str, comment: str | None = None,
    column_comments: Mapping[str, str] | None = None,
) -> None:
    """Attach a table description and column comments."""
    if comment:
        spark.sql(f"COMMENT ON TABLE {quote_name(name)} IS {sql_string(comment)}")
    for column, text in (column_comments or {}).items():
        spark.sql(f"ALTER TABLE {quote_name(name)} ALTER COLUMN `{column}` COMMENT {sql_string(text)}")


def create_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a lasting view from SQL over catalog tables, known to all sessions."""
    spark.sql(f"CREATE OR REPLACE VIEW {quote_name(name)} AS {query}")


def materialize(
    df: DataFrame,
    name: str,
    kind: str = "view",
    root: str | None = None,
    comment: str | None = None,
    column_comments: Mapping[str, str] | None = None,
) -> DataFrame:
    """Keep a model as a ``view`` (recomputed on every read) or a ``table``.

    A view is a session view over the model's plan (:func:`create_view` makes
    lasting ones), so it is recomputed without a rebuild. A table is written once under ``root``
    and replaced by the next build.
    """
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
        return spark.table(name)
    if kind == "table":
        if root is None:
            raise ValueError("a table model needs a root folder")
        return write_table(df, name, root, comment=comment, column_comments=column_comments)
    raise ValueError(f"unknown materialization {kind!r}")
