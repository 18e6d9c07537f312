"""Catalog tables over files in place: external tables, named sources, seeds."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from meterline.sinks.tables import create_view, quote_name, register_table, sql_string, write_table
from meterline.sources.csv import read_csv


def register_external(
    spark: SparkSession,
    name: str,
    fmt: str,
    location: str,
    schema: T.StructType | None = None,
    glob_filter: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Create or replace table ``name`` over files at ``location``, copying nothing.

    ``location`` is a folder or one file. ``glob_filter`` keeps the file
    names matching a glob, ``{a,b}`` alternatives allowed, so several
    wildcards make one table; a glob matching nothing gives an empty table.
    Dropping the table later leaves the files alone.
    """
    opts = dict(options or {})
    if glob_filter:
        opts["pathGlobFilter"] = glob_filter
    if fmt == "csv":
        opts.setdefault("header", "true")
        opts.setdefault("escape", '"')
    return register_table(spark, name, location, fmt=fmt, schema=schema, options=opts)


def register_pattern(
    spark: SparkSession, name: str, pattern: str, columns: str = "*", condition: str = "TRUE"
) -> DataFrame:
    """Create or replace ``name`` as a lasting view over the Parquet files a path pattern matches.

    Nothing is copied. The files are looked up again at every read, in plain SQL too, so
    those added later are included. ``columns`` and ``condition`` are SQL.
    """
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType not in ("VIEW", "TEMPORARY"):
        spark.sql(f"DROP TABLE {quote_name(name)}")
    create_view(spark, name, f"SELECT {columns} FROM parquet.`{pattern.replace('`', '``')}` WHERE {condition}")
    return spark.table(name)


def register_locations(
    spark: SparkSession, name: str, fmt: str, locations: Sequence[str], schema: T.StructType
) -> DataFrame:
    """Create or replace ``name`` as a lasting view over files in unrelated places, copying nothing.

    A location is a full path with patterns, as in ``/feeds/a/green_*.csv``. One that matches
    no file adds no rows, as long as another on the same file system matches. The files are
    looked up again at every read, in plain SQL too, so those added later are included.
    Columns are found by name; CSV fields that don't fit their type are NULL.
    """
    stores: dict[str, list[str]] = {}
    for location in locations:
        store = re.match(r"([\w+.-]+:(//[^/]*)?)?/", location)[0]
        stores.setdefault(store, []).append(location[len(store):].replace("`", "``"))
    columns = ", ".join(f"TRY_CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema)
    options = """ WITH (header = 'true', escape = '"')""" if fmt == "csv" else ""
    create_view(spark, name, " UNION ALL ".join(
        f"SELECT {columns} FROM {fmt}.`{store}{{{','.join(paths)}}}`{options}" for store, paths in stores.items()
    ))
    return spark.table(name)


def ensure_database(spark: SparkSession, name: str, location: str) -> None:
    """Create database ``name`` stored at ``location`` unless it exists."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(name)} LOCATION {sql_string(location)}")


def register_source(spark: SparkSession, logical_name: str, table: str) -> None:
    """Make ``table`` readable under a logical source name as well."""
    spark.table(table).createOrReplaceTempView(logical_name)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table by qualified or logical name.

    The file listing is refreshed first, so files added under an external
    table since the last read are included.
    """
    spark.catalog.refreshTable(name)
    return spark.table(name)


def load_seed(
    spark: SparkSession, uri: str, name: str, schema: T.StructType, root: str,
    null_value: str | None = None,
) -> DataFrame:
    """Load a small lookup CSV as table ``name`` (replacing it), stored under ``root``."""
    return write_table(read_csv(spark, uri, schema, null_value=null_value), name, root)
