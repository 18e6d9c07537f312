"""Tables clustered by several columns at once, none of them before the others.

A plain sort by several columns only helps filters on the first. Here each column is cut
into ranges of about equally many rows, and the bits of the range numbers are interleaved
into one number; rows near each other in that order are near each other in every column.
Each file then covers a narrow range of all of them, so a filter on any one skips files.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline import tables
from meterline.session import work_dir
from meterline.sinks.tables import layout, register_table

BITS = 5  # a column is cut into 2**BITS ranges


def _as_number(df: DataFrame, column: str) -> Column:
    """A number that orders like the column; of texts the first six bytes count."""
    kind = df.schema[column].dataType
    if isinstance(kind, T.StringType):
        start = F.rpad(F.hex(F.substring(F.encode(F.col(column), "utf-8"), 1, 6)), 12, "0")
        return F.conv(start, 16, 10).cast("double")
    if isinstance(kind, (T.TimestampNTZType, T.DateType)):
        return F.col(column).cast("timestamp").cast("double")
    return F.col(column).cast("double")


def interleaved_order(df: DataFrame, columns: Sequence[str], bits: int = BITS) -> Column:
    """The number by which rows lie close together in all ``columns``; NULL counts as least."""
    cuts = [i / (1 << bits) for i in range(1, 1 << bits)]
    numbers = {c: _as_number(df, c) for c in columns}
    bounds = df.agg(*[F.percentile_approx(n, cuts, 10_000).alias(c) for c, n in numbers.items()]).first()
    order = F.lit(0)
    for place, column in enumerate(columns):
        above = [(numbers[column] > bound).cast("int") for bound in bounds[column] or []]
        range_number = F.coalesce(reduce(lambda a, b: a + b, above, F.lit(0)), F.lit(0))
        for bit in range(bits):
            own = F.shiftright(range_number, bit).bitwiseAND(F.lit(1))
            order = order + F.shiftleft(own, bit * len(columns) + len(columns) - 1 - place)
    return order


def write_interleaved(df: DataFrame, name: str, root: str, columns: Sequence[str], n_files: int) -> DataFrame:
    """Create or replace table ``name`` from ``df``, clustered by all ``columns`` alike.

    The table has about ``n_files`` files of similar size; a value that fills many rows is
    spread over several. Returns the table as read back.
    """
    path = f"{root.rstrip('/')}/{name.replace('.', '/')}/{uuid.uuid4().hex}"
    ordered = df.withColumn("__order", interleaved_order(df, columns))
    layout(ordered, cluster_by=["__order"], split_by=columns, num_partitions=n_files).drop("__order").write.parquet(path)
    return register_table(df.sparkSession, name, path, schema=df.schema)


def run_cluster_by_several_keys(spark: SparkSession, folder: str, n_files: int = 64) -> DataFrame:
    """Lay FHV trips out for filters on pickup time, base or pickup zone, and show each row's file."""
    keys = ["pickup_datetime", "dispatching_base_num", "PULocationID"]
    table = write_interleaved(
        tables.trips(spark, folder, "fhv"), "fhv_by_several_keys", f"{work_dir(spark)}/layouts", keys, n_files
    )
    return table.select("*", F.col("_metadata.file_name").alias("data_file"))
