"""Upkeep of the trip fact when monthly files arrive, arrive again or are withdrawn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline import tables
from meterline.functions import columns as C
from meterline.plans import models
from meterline.sinks.versions import VersionedFiles

# Columns of the kept fact: those of the model, and the delivered file a row came in.
LINEAGE = ("source_file",)


def open_trip_fact(spark: SparkSession, root: str) -> VersionedFiles:
    """The trip fact kept under ``root``, one group of files per delivered file."""
    doubles = {
        "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
        "improvement_surcharge", "total_amount", "congestion_surcharge",
    }
    texts = {
        "tripid", "service_type", "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone",
        "store_and_fwd_flag", "payment_type_description", "source_file",
    }

    def kind(name: str) -> T.DataType:
        if name.endswith("_datetime"):
            return T.TimestampNTZType()
        return T.DoubleType() if name in doubles else T.StringType() if name in texts else T.LongType()

    schema = T.StructType([T.StructField(c, kind(c)) for c in (*models.FACT_COLUMNS, *LINEAGE)])
    return VersionedFiles(spark, root, schema, "source_file")


def trip_fact_rows(green: DataFrame, yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Fact rows of delivered trips, each with the file it came in."""
    return models.fact_trips(
        models.stage_metered(green, "green", keep=LINEAGE),
        models.stage_metered(yellow, "yellow", keep=LINEAGE), zones, keep=LINEAGE,
    )


def refresh_trip_fact(fact: VersionedFiles, green: DataFrame, yellow: DataFrame, zones: DataFrame) -> None:
    """Bring the fact up to date with a delivery of whole monthly files.

    ``green`` and ``yellow`` hold all rows of the delivered files, in any order. They take
    the place of whatever those files brought before, even where no row is left; what other
    files brought is neither read nor written. With the same ``zones`` the result is that
    of a full rebuild, and delivering the same files again changes nothing.
    """
    delivered = green.select("source_file").union(yellow.select("source_file"))
    fact.replace(trip_fact_rows(green, yellow, zones), delivered)


def read_trip_fact(fact: VersionedFiles) -> DataFrame:
    """The fact with ``source_month``, the month its row's file is named for."""
    return fact.read().select(*models.FACT_COLUMNS, C.file_month("source_file").alias("source_month"))


REFRESHED_TRIP_FACT_SQL = f"""
SELECT * EXCLUDE (source_file), regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1) AS source_month
FROM ({models.fact_sql("source_file")})
"""


# --- withdrawn files -----------------------------------------------------------------------

ORPHAN_COLUMNS = [
    "tripid", "service_type", "vendorid", "pickup_datetime", "dropoff_datetime",
    "pickup_locationid", "dropoff_locationid", "total_amount",
]


def orphans_of(brought: DataFrame, staged: DataFrame) -> DataFrame:
    """Rows of ``brought`` whose trip id no row of ``staged`` has.

    ``brought`` are the fact rows of withdrawn files, the only ones that can be orphans.
    Their ids are looked up first, so of ``staged``, however large, only the rows with one
    of these ids go on.
    """
    ids = brought.select("tripid").distinct()
    alive = staged.select("tripid").join(ids, "tripid", "left_semi").distinct()
    return brought.join(alive, "tripid", "left_anti").select(*ORPHAN_COLUMNS)


def run_withdrawn_file_orphans(
    spark: SparkSession, folder: str, withdrawn: str = "yellow_tripdata_2019-06.csv"
) -> DataFrame:
    """Fact rows to take out once a delivered file turns out to be wrong and is withdrawn."""
    green, yellow = (tables.trips(spark, folder, service) for service in ("green", "yellow"))
    gone = F.col("source_file") == withdrawn
    brought = trip_fact_rows(green.where(gone), yellow.where(gone), tables.zones(spark, folder))
    left = [
        trips.where(~gone).select(C.trip_key("VendorID", f"{prefix}_pickup_datetime").alias("tripid"))
        for trips, prefix in ((green, "lpep"), (yellow, "tpep"))
    ]
    return orphans_of(brought, left[0].union(left[1]))


WITHDRAWN_FILE_ORPHANS_SQL = f"""
WITH fact AS ({models.fact_sql("source_file")}),
parent AS (
    SELECT VendorID AS v, lpep_pickup_datetime AS p FROM green_trips
    WHERE source_file <> 'yellow_tripdata_2019-06.csv'
    UNION SELECT VendorID, tpep_pickup_datetime FROM yellow_trips
    WHERE source_file <> 'yellow_tripdata_2019-06.csv'
)
SELECT {", ".join(ORPHAN_COLUMNS)} FROM fact
WHERE source_file = 'yellow_tripdata_2019-06.csv' AND NOT EXISTS (
    SELECT 1 FROM parent
    WHERE v IS NOT DISTINCT FROM vendorid AND p IS NOT DISTINCT FROM pickup_datetime
)
"""
