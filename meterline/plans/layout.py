"""Table layouts and what they save: plain, by day, by key, clustered.

Each ``run_*`` job rewrites a stored trip table under the work folder with
one layout (see :mod:`meterline.sinks.tables`) and returns the new table as
read back. :func:`compare_layouts` runs one filter against several copies
and reports the answer together with how much each copy had to read.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import tables
from meterline.functions.columns import day_of
from meterline.plans.models import DIM_ZONES_DOCS, dim_zones
from meterline.plans.questions import HOT_BASES, trips_for_bases, vendor_trips
from meterline.session import few_listing_tasks, work_dir
from meterline.sinks.tables import create_view, materialize, write_table
from meterline.sources.catalog import register_pattern

FHV_COLUMNS = ["dispatching_base_num", "pickup_datetime", "dropoff_datetime", "PULocationID",
               "DOLocationID", "SR_Flag", "Affiliated_base_number", "source_file"]
TRIP_SLICE = ["VendorID", "tpep_pickup_datetime", "PULocationID", "DOLocationID",
              "total_amount", "source_file"]

# A usual day's file holds several row groups at any scale, so that a key lookup on a
# clustered copy can skip some. The least size gives groups of about a hundred rows (the
# writer checks sizes every hundred rows); larger tables get larger groups, not more of
# them, since each costs a read of its own.
LEAST_ROW_GROUP_BYTES = 4 * 1024
ROW_GROUPS_A_DAY = 8
TRIP_BYTES = 150  # of a yellow trip in the writer's buffers, roughly


def row_group_bytes(yellow: DataFrame) -> int:
    """Size of row groups that cuts a usual day of these trips into ``ROW_GROUPS_A_DAY``."""
    rows, days = yellow.agg(
        F.count(F.lit(1)), F.approx_count_distinct(day_of("tpep_pickup_datetime"))
    ).first()
    return max(LEAST_ROW_GROUP_BYTES, rows * TRIP_BYTES // (max(days, 1) * ROW_GROUPS_A_DAY))


def _root(spark: SparkSession) -> str:
    return f"{work_dir(spark)}/tables"


# --- layouts --------------------------------------------------------------------------

def run_ctas_plain(spark: SparkSession, folder: str) -> DataFrame:
    """FHV trips as an unpartitioned table (replaced safely if it exists)."""
    return write_table(tables.trips(spark, folder, "fhv"), "fhv_trips_plain", _root(spark))


def fhv_by_day(fhv: DataFrame, name: str, root: str, cluster_by: Sequence[str] = (),
               row_group_bytes: int | None = None) -> DataFrame:
    """FHV trips partitioned by pickup day (NULL pickups in the NULL partition)."""
    return write_table(
        fhv, name, root, partition_day="pickup_datetime", day_column="pickup_day",
        cluster_by=cluster_by, split_by=["pickup_datetime"], row_group_bytes=row_group_bytes,
    )


def run_ctas_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """FHV trips as a table partitioned by pickup day."""
    return fhv_by_day(tables.trips(spark, folder, "fhv"), "fhv_trips_by_day", _root(spark))


def yellow_by_day(yellow: DataFrame, name: str, root: str, cluster_by: Sequence[str] = (),
                  row_group_bytes: int | None = None) -> DataFrame:
    """Yellow trips partitioned by pickup day, optionally ordered by keys within each day."""
    return write_table(
        yellow, name, root, partition_day="tpep_pickup_datetime", day_column="pickup_day",
        cluster_by=cluster_by, split_by=["tpep_pickup_datetime"], row_group_bytes=row_group_bytes,
    )


def run_ctas_partitioned_clustered(spark: SparkSession, folder: str) -> DataFrame:
    """Yellow trips partitioned by pickup day and ordered by vendor within each day."""
    yellow = tables.trips(spark, folder, "yellow").select(*TRIP_SLICE)
    return yellow_by_day(yellow, "yellow_trips_clustered", _root(spark), cluster_by=["VendorID"])


def run_ctas_partitioned_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """FHV trips partitioned by dispatching base exactly as stored.

    Range partitioning on (base, pickup time) splits the hot base's rows
    over several tasks, so its partition gets several files instead of one
    straggling task. Partition folders cannot hold an empty text, so they are
    named by the base with a mark before it; the view ``fhv_trips_of_base``
    takes the mark off, and a filter on the base still opens only its folder.
    """
    fhv = tables.trips(spark, folder, "fhv")
    marked = fhv.withColumn("marked_base", F.concat(F.lit("_"), "dispatching_base_num")).drop("dispatching_base_num")
    write_table(marked, "fhv_trips_by_marked_base", _root(spark),
                partition_by=["marked_base"], split_by=["pickup_datetime"])
    others = ", ".join(c for c in FHV_COLUMNS if c != "dispatching_base_num")
    create_view(spark, "fhv_trips_of_base",
                f"SELECT substring(marked_base, 2) AS dispatching_base_num, {others} FROM fhv_trips_by_marked_base")
    return spark.table("fhv_trips_of_base").select(*FHV_COLUMNS)


def run_ctas_clustered_only(spark: SparkSession, folder: str) -> DataFrame:
    """Green trips range-clustered by pickup and drop-off zone, no partitions."""
    green = tables.trips(spark, folder, "green").select(
        "VendorID", "lpep_pickup_datetime", "PULocationID", "DOLocationID", "total_amount", "source_file"
    )
    return write_table(green, "green_trips_clustered", _root(spark),
                       cluster_by=["PULocationID", "DOLocationID"], split_by=["lpep_pickup_datetime"])


def run_materialize_view(spark: SparkSession, folder: str) -> DataFrame:
    """Shared FHV rides kept as a view: recomputed from the source at every read."""
    return register_pattern(
        spark, "fhv_shared_rides", f"{folder.rstrip('/')}/fhv_trips.parquet",
        "dispatching_base_num, pickup_datetime", "SR_Flag = 1",
    )


def run_materialize_table(spark: SparkSession, folder: str) -> DataFrame:
    """The zone dimension stored as a table with its description and column comments."""
    return materialize(dim_zones(tables.zones(spark, folder)), "dim_zones", "table",
                       root=_root(spark), comment=DIM_ZONES_DOCS["comment"],
                       column_comments=DIM_ZONES_DOCS["columns"])


# --- partition statistics ---------------------------------------------------------------

def partition_stats(table: DataFrame, name: str, day_column: str) -> DataFrame:
    """Rows per day partition, largest first: ``table_name, partition_id, total_rows``.

    The id is the day as ``yyyyMMdd``, or ``__NULL__`` for the NULL
    partition. Only the partition column is read, so Parquet answers the
    counts from row-group metadata without decoding any data column.
    """
    per_day = table.groupBy(day_column).agg(F.count(F.lit(1)).alias("total_rows"))
    return per_day.select(
        F.lit(name).alias("table_name"),
        F.coalesce(F.date_format(day_column, "yyyyMMdd"), F.lit("__NULL__")).alias("partition_id"),
        "total_rows",
    ).orderBy(F.col("total_rows").desc())


def run_partition_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Build yellow trips partitioned by pickup day and report rows per partition."""
    name = "yellow_trips_partitioned"
    table = yellow_by_day(tables.trips(spark, folder, "yellow"), name, _root(spark))
    return partition_stats(table, name, "pickup_day")


PARTITION_STATS_SQL = """
SELECT 'yellow_trips_partitioned' AS table_name,
       coalesce(strftime(CAST(tpep_pickup_datetime AS DATE), '%Y%m%d'), '__NULL__') AS partition_id,
       count(*) AS total_rows
FROM yellow_trips GROUP BY 2 ORDER BY total_rows DESC
"""


# --- what a filter reads on each layout ------------------------------------------------------

def files_opened(spark: SparkSession, location: str, day_column: str | None, first: str,
                 last: str) -> DataFrame:
    """Data files a day-range query opens: all files, or on a day-partitioned
    copy only those in the range's partitions (listed and pruned by Spark)."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
        .load(location).select("path", "length", *([day_column] if day_column else []))
    )
    if day_column:
        files = files.filter(F.col(day_column).between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return files.select("path", "length")


def _arrow_uri(path: str) -> str:
    """A URI pyarrow understands for a path as Spark lists it (``file:/x``)."""
    if path.startswith("file:") and not path.startswith("file://"):
        return "file://" + path[len("file:"):]
    return path


def _scan_cost(column: str, value, read_columns: Sequence[str]):
    def cost(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow.parquet as pq
        from pyarrow import fs

        for batch in batches:
            rows_out, bytes_out = [], []
            for path in batch["path"]:
                filesystem, inner = fs.FileSystem.from_uri(_arrow_uri(path))
                meta = pq.ParquetFile(filesystem.open_input_file(inner)).metadata
                names = [meta.schema.column(i).name for i in range(meta.num_columns)]
                key = names.index(column) if column in names else None
                wanted = [names.index(c) for c in read_columns if c in names]
                rows = size = 0
                for g in range(meta.num_row_groups):
                    group = meta.row_group(g)
                    stats = group.column(key).statistics if key is not None else None
                    if stats is not None and stats.has_min_max and not stats.min <= value <= stats.max:
                        continue
                    rows += group.num_rows
                    size += sum(group.column(i).total_compressed_size for i in wanted)
                rows_out.append(rows)
                bytes_out.append(size)
            yield pd.DataFrame({"path": batch["path"], "rows_scanned": rows_out, "bytes_read": bytes_out})

    return cost


def scan_cost(files: DataFrame, column: str, value, read_columns: Sequence[str]) -> DataFrame:
    """Rows and column bytes a Parquet reader decodes for ``column = value``.

    A reader skips row groups whose min/max statistics exclude the value and
    fetches only the chunks of the columns it needs from the rest. Per file:
    the rows of the other row groups and the compressed size of their
    ``read_columns`` chunks (footers not counted). Footers are read inside
    tasks, a batch of files per task.
    """
    return files.select("path").mapInPandas(
        _scan_cost(column, value, list(read_columns)), "path string, rows_scanned long, bytes_read long"
    )


def compare_layouts(
    spark: SparkSession,
    copies: Mapping[str, tuple[DataFrame, str, str | None]],
    vendor: int,
    first: str,
    last: str,
) -> DataFrame:
    """Run "trips of ``vendor`` picked up in ``[first, last]``" on each copy.

    ``copies`` maps a layout name to (table, location, day partition column
    or None). One row per layout: ``trips`` (the answer), ``files_read``
    (files the pruned scan opens), ``bytes_read`` (compressed bytes of the
    column chunks it decodes: the vendor, plus the pickup time where no day
    partition answers the day test) and ``rows_scanned`` (rows in row groups
    the vendor's statistics do not exclude).
    """
    rows = []
    for layout, (table, location, day_column) in copies.items():
        with few_listing_tasks(spark):  # a copy has a folder for each day
            trips = vendor_trips(table, vendor, first, last, day_column).first()["trips"]
            opened = files_opened(spark, location, day_column, first, last)
        needed = ["VendorID"] + ([] if day_column else ["tpep_pickup_datetime"])
        cost = scan_cost(opened, "VendorID", vendor, needed).agg(
            F.count(F.lit(1)).alias("files"), F.sum("bytes_read").alias("bytes"),
            F.sum("rows_scanned").alias("rows"),
        ).first()
        rows.append((layout, trips, cost["files"], cost["bytes"] or 0, cost["rows"] or 0))
    return spark.createDataFrame(
        rows, "layout string, trips long, files_read long, bytes_read long, rows_scanned long"
    )


def run_layout_scan_report(
    spark: SparkSession, folder: str, vendor: int = 1, first: str = "2019-06-01",
    last: str = "2020-12-31",
) -> DataFrame:
    """Write plain, day-partitioned and clustered copies of yellow trips and
    report what one vendor-and-days query reads on each."""
    root = _root(spark)
    yellow = tables.trips(spark, folder, "yellow")
    size = row_group_bytes(yellow)
    plain = write_table(yellow, "yellow_trips_plain", root, row_group_bytes=size)
    by_day = yellow_by_day(yellow, "yellow_trips_by_day", root, row_group_bytes=size)
    clustered = yellow_by_day(yellow, "yellow_trips_by_day_vendor", root, cluster_by=["VendorID"],
                              row_group_bytes=size)
    copies = {
        "plain": (plain, _location(spark, "yellow_trips_plain"), None),
        "partitioned": (by_day, _location(spark, "yellow_trips_by_day"), "pickup_day"),
        "clustered": (clustered, _location(spark, "yellow_trips_by_day_vendor"), "pickup_day"),
    }
    return compare_layouts(spark, copies, vendor, first, last)


def _location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED `{name}`").collect()
    return next(r.data_type for r in rows if r.col_name == "Location")


# --- FHV year table clustered by base ----------------------------------------------------------

def run_fhv_clustered_base_lookup(
    spark: SparkSession, folder: str, year: int = 2019, first: str = "2019-01-01",
    last: str = "2019-03-31", bases: Sequence[str] = HOT_BASES,
) -> DataFrame:
    """Build the FHV year table (by file name) partitioned by pickup day and
    ordered by base within each day, then count the bases' trips in the range."""
    fhv = tables.trips(spark, folder, "fhv")
    year_rows = fhv.filter(F.col("source_file").startswith(f"fhv_tripdata_{year}-"))
    table = fhv_by_day(year_rows, f"fhv_trips_{year}_by_day_base", _root(spark),
                       cluster_by=["dispatching_base_num"])
    return trips_for_bases(table, first, last, bases, day_column="pickup_day")


FHV_CLUSTERED_BASE_LOOKUP_SQL = """
SELECT count(*) AS trips FROM fhv_trips
WHERE source_file LIKE 'fhv_tripdata_2019-%'
  AND CAST(pickup_datetime AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2019-03-31'
  AND dispatching_base_num IN ('B02617', 'B01963', 'B02794')
"""

CTAS_PLAIN_SQL = "SELECT * FROM fhv_trips"
CTAS_PARTITIONED_SQL = "SELECT *, CAST(pickup_datetime AS DATE) AS pickup_day FROM fhv_trips"
CTAS_PARTITIONED_CLUSTERED_SQL = """
SELECT VendorID, tpep_pickup_datetime, PULocationID, DOLocationID, total_amount, source_file,
       CAST(tpep_pickup_datetime AS DATE) AS pickup_day
FROM yellow_trips
"""
CTAS_CLUSTERED_ONLY_SQL = """
SELECT VendorID, lpep_pickup_datetime, PULocationID, DOLocationID, total_amount, source_file
FROM green_trips
"""
MATERIALIZE_VIEW_SQL = """
SELECT dispatching_base_num, pickup_datetime FROM fhv_trips WHERE SR_Flag = 1
"""
