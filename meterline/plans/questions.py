"""Analytic questions over trips: days, tips, destinations, routes, bases, vendors.

Each question is a DataFrame function with its dates, names and ids as
parameters, plus a ``run_*`` job that reads the stored tables from a folder
and answers it with default parameters. The ``*_SQL`` constants state the
same answers in plain SQL over tables registered under their stored names.

Plans: zones are tiny and fixed, so they are broadcast after a size check and
trip rows are never shuffled for a join; aggregations combine map-side before
their one shuffle on the group keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import tables
from meterline.operators import relational as R

CENTRAL_PARK = "central park"
HOT_BASES = ("B02617", "B01963", "B02794")


# --- trips on one day ---------------------------------------------------------

TRIPS_ON_DAY_COLUMNS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID",
    "DOLocationID", "fare_amount", "passenger_count", "payment_type",
]


def trips_on_day(trips: DataFrame, day: str) -> DataFrame:
    """One day's trips (pickup from 00:00:00 to 23:59:59), most passengers first."""
    rows = R.between_times(trips, "tpep_pickup_datetime", f"{day} 00:00:00", f"{day} 23:59:59")
    return R.sort_desc(rows.select(*TRIPS_ON_DAY_COLUMNS), "passenger_count",
                       tiebreak=["tpep_pickup_datetime", "PULocationID", "DOLocationID"])


def run_trips_on_day(spark: SparkSession, folder: str, day: str = "2019-06-15") -> DataFrame:
    """One day's yellow trips, most passengers first."""
    return trips_on_day(tables.trips(spark, folder, "yellow"), day)


TRIPS_ON_DAY_SQL = """
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID,
       DOLocationID, fare_amount, passenger_count, payment_type
FROM yellow_trips
WHERE tpep_pickup_datetime BETWEEN TIMESTAMP '2019-06-15 00:00:00'
                               AND TIMESTAMP '2019-06-15 23:59:59'
ORDER BY passenger_count DESC NULLS FIRST
"""


# --- largest tip per day ------------------------------------------------------

def largest_tip_by_day(trips: DataFrame, first: str, last: str) -> DataFrame:
    """Largest tip on each pickup day of ``[first 00:00:00, last 23:59:59]``, highest first."""
    rows = R.between_times(trips, "tpep_pickup_datetime", f"{first} 00:00:00", f"{last} 23:59:59")
    per_day = R.daily_max(rows, "tpep_pickup_datetime", "tip_amount", "pickup_day", "max_tip")
    return R.sort_desc(per_day, "max_tip")


def run_largest_tip_by_day(
    spark: SparkSession, folder: str, first: str = "2019-01-01", last: str = "2019-01-31"
) -> DataFrame:
    """Largest yellow tip on each day of a month, highest first."""
    return largest_tip_by_day(tables.trips(spark, folder, "yellow"), first, last)


LARGEST_TIP_BY_DAY_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_day, max(tip_amount) AS max_tip
FROM yellow_trips
WHERE tpep_pickup_datetime BETWEEN TIMESTAMP '2019-01-01 00:00:00'
                               AND TIMESTAMP '2019-01-31 23:59:59'
GROUP BY 1
ORDER BY max_tip DESC NULLS FIRST
"""


# --- destinations of one day's pickups in named zones --------------------------

def top_destinations(trips: DataFrame, zones: DataFrame, text: str, day: str) -> DataFrame:
    """Trips per pickup id, drop-off id and drop-off zone, for one day's pickups
    in zones whose name contains ``text`` (any case); most trips first."""
    rows = R.between_times(trips, "tpep_pickup_datetime", f"{day} 00:00:00", f"{day} 23:59:59")
    named = zones.filter(R.name_contains("Zone", text))
    rows = R.keep_matching(rows, named, "PULocationID", "LocationID")
    rows = R.lookup(rows, zones, "DOLocationID", "LocationID", {"Zone": "Zone"})
    counted = R.count_by(rows, ["PULocationID", "DOLocationID", "Zone"], "destination")
    return counted.orderBy(F.col("destination").desc())


def run_top_destinations(
    spark: SparkSession, folder: str, text: str = CENTRAL_PARK, day: str = "2019-01-14"
) -> DataFrame:
    """Destinations of one day's pickups in zones named like a text, most trips first."""
    return top_destinations(
        tables.trips(spark, folder, "yellow"), tables.zones(spark, folder), text, day
    )


TOP_DESTINATIONS_SQL = """
SELECT t.PULocationID, t.DOLocationID, z.Zone, count(*) AS destination
FROM yellow_trips t
JOIN taxi_zones z ON t.DOLocationID = z.LocationID
WHERE t.tpep_pickup_datetime BETWEEN TIMESTAMP '2019-01-14 00:00:00'
                                 AND TIMESTAMP '2019-01-14 23:59:59'
  AND t.PULocationID IN (SELECT LocationID FROM taxi_zones
                         WHERE contains(lower(Zone), 'central park'))
GROUP BY 1, 2, 3
ORDER BY destination DESC
"""


# --- priciest routes ------------------------------------------------------------

def routes(trips: DataFrame) -> DataFrame:
    """Trip count and mean total of each pickup/drop-off pair (NULL ids group)."""
    return R.count_and_mean(trips, ["PULocationID", "DOLocationID"], "total_amount")


def priciest_routes(trips: DataFrame) -> DataFrame:
    """Every route over all trips, dearest mean total first."""
    return R.sort_desc(routes(trips), "avg_total_amount")


def run_priciest_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Every yellow route by mean total, dearest first."""
    return priciest_routes(tables.trips(spark, folder, "yellow"))


PRICIEST_ROUTES_SQL = """
SELECT PULocationID, DOLocationID, count(*) AS num_of_trips,
       avg(total_amount) AS avg_total_amount
FROM yellow_trips
GROUP BY 1, 2
ORDER BY avg_total_amount DESC NULLS FIRST
"""


def name_routes(routes_df: DataFrame, zones: DataFrame, unknown: str = "Unknown") -> DataFrame:
    """Label routes ``pickup zone/drop-off zone``; a missing zone reads ``unknown``.

    Left joins keep every route; the zone text is used unchanged.
    """
    named = R.lookup(routes_df, zones, "PULocationID", "LocationID", {"__pz": "Zone"}, "left")
    named = R.lookup(named, zones, "DOLocationID", "LocationID", {"__dz": "Zone"}, "left")
    named = named.select(
        *routes_df.columns,
        F.coalesce("__pz", F.lit(unknown)).alias("pickup_zone"),
        F.coalesce("__dz", F.lit(unknown)).alias("dropoff_zone"),
    ).withColumn("route", F.concat_ws("/", "pickup_zone", "dropoff_zone"))
    return R.sort_desc(named, "avg_total_amount")


def run_priciest_routes_named(spark: SparkSession, folder: str) -> DataFrame:
    """The priciest routes labelled with pickup and drop-off zone names."""
    return name_routes(routes(tables.trips(spark, folder, "yellow")), tables.zones(spark, folder))


PRICIEST_ROUTES_NAMED_SQL = """
WITH r AS (
  SELECT PULocationID, DOLocationID, count(*) AS num_of_trips,
         avg(total_amount) AS avg_total_amount
  FROM yellow_trips GROUP BY 1, 2)
SELECT r.*, coalesce(p.Zone, 'Unknown') AS pickup_zone,
       coalesce(d.Zone, 'Unknown') AS dropoff_zone,
       coalesce(p.Zone, 'Unknown') || '/' || coalesce(d.Zone, 'Unknown') AS route
FROM r
LEFT JOIN taxi_zones p ON r.PULocationID = p.LocationID
LEFT JOIN taxi_zones d ON r.DOLocationID = d.LocationID
ORDER BY avg_total_amount DESC NULLS FIRST
"""


# --- FHV: one year's files, chosen bases -----------------------------------------

def fhv_year_summary(fhv: DataFrame, year: int) -> DataFrame:
    """Trips and exact distinct bases in the year's monthly files (by file, so
    late rows count with their file).

    On the lake, whose ``source_month`` partitions are the file months, the
    test goes on that column and only the year's partitions are read;
    otherwise on the ``source_file`` name.
    """
    if "source_month" in fhv.columns:
        rows = fhv.filter(F.col("source_month").startswith(f"{year}-"))
    else:
        rows = fhv.filter(F.col("source_file").startswith(f"fhv_tripdata_{year}-"))
    return rows.agg(
        F.lit(year).cast("int").alias("year"),
        F.count(F.lit(1)).alias("trips"),
        F.count_distinct("dispatching_base_num").alias("bases"),
    )


def run_fhv_year_summary(spark: SparkSession, folder: str, year: int = 2019) -> DataFrame:
    """FHV trips and distinct bases in one year's monthly files."""
    return fhv_year_summary(tables.trips(spark, folder, "fhv"), year)


FHV_YEAR_SUMMARY_SQL = """
SELECT CAST(2019 AS INTEGER) AS year, count(*) AS trips,
       count(DISTINCT dispatching_base_num) AS bases
FROM fhv_trips
WHERE source_file LIKE 'fhv_tripdata_2019-%'
"""


def trips_for_bases(
    fhv: DataFrame, first: str, last: str, bases: Sequence[str], day_column: str | None = None
) -> DataFrame:
    """Count FHV trips of the listed bases (exact text) picked up in ``[first, last]``."""
    rows = R.between_days(fhv, "pickup_datetime", first, last, day_column)
    return R.count_rows(R.in_list(rows, "dispatching_base_num", bases), "trips")


def run_fhv_trips_for_bases(
    spark: SparkSession, folder: str, first: str = "2019-01-01", last: str = "2019-03-31",
    bases: Sequence[str] = HOT_BASES,
) -> DataFrame:
    """FHV trips of chosen bases in a pickup day range."""
    return trips_for_bases(tables.trips(spark, folder, "fhv"), first, last, bases)


FHV_TRIPS_FOR_BASES_SQL = """
SELECT count(*) AS trips FROM fhv_trips
WHERE CAST(pickup_datetime AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2019-03-31'
  AND dispatching_base_num IN ('B02617', 'B01963', 'B02794')
"""


# --- vendors ----------------------------------------------------------------------

def active_vendors(trips: DataFrame, first: str, last: str, day_column: str | None = None) -> DataFrame:
    """Distinct vendors (NULL included) with a pickup day in ``[first, last]``."""
    rows = R.between_days(trips, "tpep_pickup_datetime", first, last, day_column)
    return R.distinct_values(rows, "VendorID")


def run_vendors_in_period(
    spark: SparkSession, folder: str, first: str = "2019-06-01", last: str = "2019-06-30"
) -> DataFrame:
    """Vendors active in a pickup day range."""
    return active_vendors(tables.trips(spark, folder, "yellow"), first, last)


VENDORS_IN_PERIOD_SQL = """
SELECT DISTINCT VendorID FROM yellow_trips
WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2019-06-01' AND DATE '2019-06-30'
"""


def vendor_trips(
    trips: DataFrame, vendor: int, first: str, last: str, day_column: str | None = None
) -> DataFrame:
    """One row: trips of ``vendor`` with a pickup day in ``[first, last]``."""
    rows = R.between_days(trips, "tpep_pickup_datetime", first, last, day_column)
    return R.count_rows(rows.filter(F.col("VendorID") == F.lit(vendor)), "trips")


def run_vendor_trip_count(
    spark: SparkSession, folder: str, vendor: int = 1, first: str = "2019-06-01",
    last: str = "2020-12-31",
) -> DataFrame:
    """One vendor's yellow trips in a pickup day range."""
    return vendor_trips(tables.trips(spark, folder, "yellow"), vendor, first, last)


VENDOR_TRIP_COUNT_SQL = """
SELECT count(*) AS trips FROM yellow_trips
WHERE VendorID = 1
  AND CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2019-06-01' AND DATE '2020-12-31'
"""


# --- previews -----------------------------------------------------------------------

def station_preview(stations: DataFrame, n: int = 100) -> DataFrame:
    """Id and name of up to ``n`` stations."""
    return R.preview(stations.select("station_id", "name"), n)


def run_table_preview(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """Id and name of up to n bike stations."""
    return station_preview(tables.stations(spark, folder), n)
