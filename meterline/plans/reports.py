"""Reports over trip tables: lineage health, volumes, bases, duplicates,
revenue, borough flows, distributions and column profiles.

Every report is one or two aggregations. Spark combines each aggregation
map-side before its shuffle, so a hot key (one pickup zone or one base
holding a tenth of all rows) reaches the reducers as one partial row per
task, never as its raw rows. Where several tables feed one report, their
narrow projections are unioned first and aggregated together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline import tables
from meterline.functions import columns as C
from meterline.operators import relational as R
from meterline.plans.models import FACT_TRIPS_SQL, fact_trip_rows
from meterline.schemas import DATASET_SCHEMA, PICKUP_COLUMN, with_source_file


def _pickups(spark: SparkSession, folder: str, labels: Mapping[str, str]) -> DataFrame:
    """``service, source_file, pickup`` of all rows of the given services."""
    out = None
    for service, label in labels.items():
        part = tables.trips(spark, folder, service).select(
            F.lit(label).alias("service"), "source_file",
            F.col(PICKUP_COLUMN[service]).alias("pickup"),
        )
        out = part if out is None else out.unionByName(part)
    return out


# --- late and mis-clocked rows per delivered file --------------------------------------

def late_rows_by_file(pickups: DataFrame) -> DataFrame:
    """Per service and file: rows, rows picked up before / after the file's month,
    and rows without a pickup.

    Rows are first counted per (service, file, pickup month), which needs
    only two integer fields per row; the file's own month is parsed once per
    group of that much smaller result and compared there.
    """
    per_month = pickups.groupBy(
        "service", "source_file", C.month_number("pickup").alias("__m")
    ).agg(F.count(F.lit(1)).alias("__n"))
    month = C.file_month("source_file")
    file_m = (F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int") - 1)
    return per_month.select(
        "service", "source_file", month.alias("source_month"), file_m.alias("__fm"), "__m", "__n"
    ).groupBy("service", "source_file", "source_month").agg(
        F.sum("__n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("__m") < F.col("__fm"), F.col("__n"))), F.lit(0)).cast("long").alias("earlier"),
        F.coalesce(F.sum(F.when(F.col("__m") > F.col("__fm"), F.col("__n"))), F.lit(0)).cast("long").alias("later"),
        F.coalesce(F.sum(F.when(F.col("__m").isNull(), F.col("__n"))), F.lit(0)).cast("long").alias("null_pickup"),
    )


def run_late_rows_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Rows picked up before or after their file's month, per delivered file and service."""
    labels = {"yellow": "yellow", "green": "green", "fhv": "fhv"}
    return late_rows_by_file(_pickups(spark, folder, labels))


LATE_ROWS_BY_FILE_SQL = """
WITH p AS (
  SELECT 'yellow' AS service, source_file, tpep_pickup_datetime AS pickup FROM yellow_trips
  UNION ALL SELECT 'green', source_file, lpep_pickup_datetime FROM green_trips
  UNION ALL SELECT 'fhv', source_file, pickup_datetime FROM fhv_trips),
m AS (SELECT *, regexp_extract(source_file, '(\\d{4}-\\d{2})\\.[A-Za-z]+$', 1) AS source_month
      FROM p),
b AS (SELECT *, strptime(source_month || '-01', '%Y-%m-%d') AS s FROM m)
SELECT service, source_file, any_value(source_month) AS source_month, count(*) AS rows,
       count(*) FILTER (WHERE pickup < s) AS earlier,
       count(*) FILTER (WHERE pickup >= s + INTERVAL 1 MONTH) AS later,
       count(*) FILTER (WHERE pickup IS NULL) AS null_pickup
FROM b GROUP BY 1, 2
"""


# --- impossible clocks and meters per delivered file ----------------------------------------

def impossible_trips(trips: DataFrame, pickup: str, dropoff: str, distance: str | None,
                     max_mph: float = 100.0) -> DataFrame:
    """Per source file: rows, rows missing a time, rows whose drop-off is not
    after the pickup, and (where a distance exists) zero distances and
    implied speeds above ``max_mph``. One aggregation, combined map-side."""
    micros = F.timestamp_diff("MICROSECOND", F.col(pickup), F.col(dropoff))
    hours = micros / F.lit(3_600_000_000)
    has_times = F.col(pickup).isNotNull() & F.col(dropoff).isNotNull()
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~has_times).alias("missing_time"),
        F.count_if(has_times & (F.col(dropoff) <= F.col(pickup))).alias("dropoff_not_after_pickup"),
    ]
    if distance:
        aggs += [
            F.count_if(F.col(distance) == 0).alias("zero_distance"),
            F.count_if(has_times & (hours > 0) & (F.col(distance) / hours > max_mph)).alias("too_fast"),
        ]
    else:
        aggs += [F.lit(None).cast("long").alias("zero_distance"), F.lit(None).cast("long").alias("too_fast")]
    return trips.groupBy("source_file").agg(*aggs)


def run_impossible_trips_by_file(spark: SparkSession, folder: str, max_mph: float = 100.0) -> DataFrame:
    """Rows with impossible clocks or meters per service and delivered file."""
    out = None
    for service, prefix, distance in (("yellow", "tpep", "trip_distance"), ("green", "lpep", "trip_distance"),
                                      ("fhv", "", None)):
        pickup = f"{prefix}_pickup_datetime" if prefix else "pickup_datetime"
        dropoff = f"{prefix}_dropoff_datetime" if prefix else "dropoff_datetime"
        part = impossible_trips(tables.trips(spark, folder, service), pickup, dropoff, distance, max_mph)
        part = part.select(F.lit(service).alias("service"), *part.columns)
        out = part if out is None else out.unionByName(part)
    return out


def _impossible_sql(service: str, table: str, pickup: str, dropoff: str, distance: str | None) -> str:
    hours = f"(epoch_us({dropoff}) - epoch_us({pickup})) / 3600000000.0"
    both = f"{pickup} IS NOT NULL AND {dropoff} IS NOT NULL"
    extra = (f"count(*) FILTER (WHERE {distance} = 0) AS zero_distance, "
             f"count(*) FILTER (WHERE {both} AND {hours} > 0 AND {distance} / ({hours}) > 100.0) AS too_fast"
             if distance else "CAST(NULL AS BIGINT) AS zero_distance, CAST(NULL AS BIGINT) AS too_fast")
    return f"""
SELECT '{service}' AS service, source_file, count(*) AS rows,
       count(*) FILTER (WHERE NOT ({both})) AS missing_time,
       count(*) FILTER (WHERE {both} AND {dropoff} <= {pickup}) AS dropoff_not_after_pickup,
       {extra}
FROM {table} GROUP BY source_file"""


IMPOSSIBLE_TRIPS_BY_FILE_SQL = "\nUNION ALL".join([
    _impossible_sql("yellow", "yellow_trips", "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance"),
    _impossible_sql("green", "green_trips", "lpep_pickup_datetime", "lpep_dropoff_datetime", "trip_distance"),
    _impossible_sql("fhv", "fhv_trips", "pickup_datetime", "dropoff_datetime", None),
])


# --- monthly volume per service ----------------------------------------------------------

def monthly_volume(pickups: DataFrame) -> DataFrame:
    """Trips per service and pickup month (NULL pickups in a NULL month)."""
    return pickups.groupBy("service", C.month_label("pickup").alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def run_monthly_trip_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per service and pickup month."""
    labels = {"yellow": "Yellow", "green": "Green", "fhv": "FHV"}
    return monthly_volume(_pickups(spark, folder, labels))


MONTHLY_TRIP_VOLUME_SQL = """
WITH p AS (
  SELECT 'Yellow' AS service, tpep_pickup_datetime AS pickup FROM yellow_trips
  UNION ALL SELECT 'Green', lpep_pickup_datetime FROM green_trips
  UNION ALL SELECT 'FHV', pickup_datetime FROM fhv_trips)
SELECT service, strftime(pickup, '%Y-%m') AS pickup_month, count(*) AS trips
FROM p GROUP BY 1, 2
"""


# --- zone shares per service and month ----------------------------------------------------

def zone_shares(pickups: DataFrame) -> DataFrame:
    """Each pickup zone's trips and share of its service's trips per pickup month.

    ``pickups`` has ``service, pickup, PULocationID``. Trips are counted per
    (service, month, zone) first (map-side combined); the month totals come
    from a window over those counts, which are few (zones x months), so a
    hot zone never gathers its rows in one task.
    """
    counts = pickups.groupBy(
        "service", C.month_label("pickup").alias("pickup_month"), "PULocationID"
    ).agg(F.count(F.lit(1)).alias("trips"))
    month = Window.partitionBy("service", "pickup_month")
    return counts.withColumn("share", F.col("trips") / F.sum("trips").over(month))


def run_zone_trip_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each pickup zone's trips and share per service and month."""
    out = None
    for service, label in (("yellow", "Yellow"), ("green", "Green"), ("fhv", "FHV")):
        part = tables.trips(spark, folder, service).select(
            F.lit(label).alias("service"), F.col(PICKUP_COLUMN[service]).alias("pickup"), "PULocationID"
        )
        out = part if out is None else out.unionByName(part)
    return zone_shares(out)


ZONE_TRIP_SHARE_SQL = """
WITH p AS (
  SELECT 'Yellow' AS service, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, PULocationID
  FROM yellow_trips
  UNION ALL SELECT 'Green', strftime(lpep_pickup_datetime, '%Y-%m'), PULocationID FROM green_trips
  UNION ALL SELECT 'FHV', strftime(pickup_datetime, '%Y-%m'), PULocationID FROM fhv_trips),
c AS (SELECT service, pickup_month, PULocationID, count(*) AS trips FROM p GROUP BY ALL)
SELECT *, trips / sum(trips) OVER (PARTITION BY service, pickup_month) AS share FROM c
"""


# --- bases per file month -------------------------------------------------------------------

def base_monthly_trips(fhv: DataFrame) -> DataFrame:
    """Trips, shared rides and rows with a pickup zone per base and file month.

    Counted per (base, file) first; the month is parsed from each file name
    once per group, then the few files of a month are added up. On the lake
    the month is its ``source_month`` partition column.
    """
    if "source_month" in fhv.columns:
        return fhv.groupBy("dispatching_base_num", "source_month").agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(F.col("SR_Flag") == 1).alias("shared"),
            F.count("PULocationID").alias("with_pickup_zone"),
        )
    per_file = fhv.groupBy("dispatching_base_num", "source_file").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("SR_Flag") == 1).alias("shared"),
        F.count("PULocationID").alias("with_pickup_zone"),
    )
    return per_file.groupBy(
        "dispatching_base_num", C.file_month("source_file").alias("source_month")
    ).agg(*[F.sum(c).cast("long").alias(c) for c in ("trips", "shared", "with_pickup_zone")])


def run_base_monthly_trips(spark: SparkSession, folder: str) -> DataFrame:
    """FHV trips, shared rides and rows with a pickup zone per base and file month."""
    return base_monthly_trips(tables.trips(spark, folder, "fhv"))


BASE_MONTHLY_TRIPS_SQL = """
SELECT dispatching_base_num,
       regexp_extract(source_file, '(\\d{4}-\\d{2})\\.[A-Za-z]+$', 1) AS source_month,
       count(*) AS trips, count(*) FILTER (WHERE SR_Flag = 1) AS shared,
       count(PULocationID) AS with_pickup_zone
FROM fhv_trips GROUP BY 1, 2
"""


# --- dispatch bases and the boroughs they serve ------------------------------------------------

def base_coverage(fhv: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per base, file month and pickup borough, with the base's share of
    that borough's trips in the month.

    Pickups without a zone in the lookup count under a NULL borough. Trips
    are counted per (base, file, zone id) first, which is small; boroughs
    come from the zone lookup (broadcast after a size check) joined to those
    counts, and the shares from a window over months and boroughs.
    """
    per_zone = fhv.groupBy("dispatching_base_num", "source_file", "PULocationID").agg(
        F.count(F.lit(1)).alias("__n")
    )
    named = R.lookup(per_zone, zones, "PULocationID", "LocationID", {"pickup_borough": "Borough"}, "left")
    counts = named.groupBy(
        "dispatching_base_num", C.file_month("source_file").alias("source_month"), "pickup_borough"
    ).agg(F.sum("__n").cast("long").alias("trips"))
    borough_month = Window.partitionBy("source_month", "pickup_borough")
    return counts.withColumn("share", F.col("trips") / F.sum("trips").over(borough_month))


def run_dispatch_base_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """FHV trips per base, file month and pickup borough, with each base's share."""
    return base_coverage(tables.trips(spark, folder, "fhv"), tables.zones(spark, folder))


DISPATCH_BASE_COVERAGE_SQL = """
WITH c AS (
  SELECT f.dispatching_base_num,
         regexp_extract(f.source_file, '(\\d{4}-\\d{2})\\.[A-Za-z]+$', 1) AS source_month,
         z.Borough AS pickup_borough, count(*) AS trips
  FROM fhv_trips f LEFT JOIN taxi_zones z ON f.PULocationID = z.LocationID
  GROUP BY 1, 2, 3)
SELECT *, trips / sum(trips) OVER (PARTITION BY source_month, pickup_borough) AS share FROM c
"""


# --- airport trips ----------------------------------------------------------------------------

def airport_trips(trips: DataFrame, zones: DataFrame, pickup: str, service: str,
                  airport_zone: str = "Airports") -> DataFrame:
    """Trips, fares, tips and mean total to and from airport zones per pickup month.

    ``direction`` is ``from`` (pickup at an airport), ``to`` (drop-off at an
    airport) or ``within`` (both). Airport zone ids (a handful, broadcast
    after a size check) are joined on as markers, so trip rows are not
    shuffled before the one aggregation.
    """
    airports = zones.filter(F.col("service_zone") == airport_zone).select("LocationID").distinct()
    airports = airports.withColumn("__airport", F.lit(True))
    marked = R.lookup(trips, airports, "PULocationID", "LocationID", {"__from": "__airport"}, "left")
    marked = R.lookup(marked, airports, "DOLocationID", "LocationID", {"__to": "__airport"}, "left")
    direction = (
        F.when(F.col("__from") & F.col("__to"), "within")
        .when(F.col("__from"), "from")
        .when(F.col("__to"), "to")
    )
    flagged = marked.select(
        F.lit(service).alias("service"), C.month_label(pickup).alias("pickup_month"),
        direction.alias("direction"), "fare_amount", "tip_amount", "total_amount",
    ).filter(F.col("direction").isNotNull())
    return flagged.groupBy("service", "pickup_month", "direction").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare_amount").alias("fare_amount"),
        F.sum("tip_amount").alias("tip_amount"),
        F.avg("total_amount").alias("avg_total_amount"),
    )


def run_airport_trip_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Yellow and green trips to and from airport zones per month and direction."""
    zones = tables.zones(spark, folder)
    yellow = airport_trips(tables.trips(spark, folder, "yellow"), zones, "tpep_pickup_datetime", "Yellow")
    green = airport_trips(tables.trips(spark, folder, "green"), zones, "lpep_pickup_datetime", "Green")
    return yellow.unionByName(green)


def _airport_sql(table: str, pickup: str, service: str) -> str:
    return f"""
SELECT '{service}' AS service, strftime({pickup}, '%Y-%m') AS pickup_month,
       CASE WHEN p AND d THEN 'within' WHEN p THEN 'from' ELSE 'to' END AS direction,
       count(*) AS trips, sum(fare_amount) AS fare_amount, sum(tip_amount) AS tip_amount,
       avg(total_amount) AS avg_total_amount
FROM (SELECT t.*,
             PULocationID IN (SELECT LocationID FROM taxi_zones WHERE service_zone = 'Airports') AS p,
             DOLocationID IN (SELECT LocationID FROM taxi_zones WHERE service_zone = 'Airports') AS d
      FROM {table} t)
WHERE p OR d
GROUP BY 1, 2, 3"""


AIRPORT_TRIP_FARES_SQL = "\nUNION ALL".join([
    _airport_sql("yellow_trips", "tpep_pickup_datetime", "Yellow"),
    _airport_sql("green_trips", "lpep_pickup_datetime", "Green"),
])


# --- congestion surcharge coverage ---------------------------------------------------------------

def surcharge_coverage(trips: DataFrame, zones: DataFrame, pickup: str, service: str) -> DataFrame:
    """Trips charged, not charged and without a congestion surcharge value per
    pickup borough and month, with the charged share of those with a value.

    Boroughs come from the zone lookup (broadcast after a size check; a pickup
    missing from it counts under a NULL borough)."""
    named = R.lookup(trips, zones, "PULocationID", "LocationID", {"pickup_borough": "Borough"}, "left")
    sums = named.groupBy(
        F.lit(service).alias("service"), "pickup_borough", C.month_label(pickup).alias("pickup_month")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("congestion_surcharge") > 0).alias("charged"),
        F.count_if(F.col("congestion_surcharge") <= 0).alias("not_charged"),
        F.count_if(F.col("congestion_surcharge").isNull()).alias("no_value"),
    )
    known = F.col("charged") + F.col("not_charged")
    return sums.withColumn("charged_share", F.when(known > 0, F.col("charged") / known))


def run_congestion_surcharge_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Congestion surcharge coverage of yellow and green trips per borough and month."""
    zones = tables.zones(spark, folder)
    yellow = surcharge_coverage(tables.trips(spark, folder, "yellow"), zones, "tpep_pickup_datetime", "Yellow")
    green = surcharge_coverage(tables.trips(spark, folder, "green"), zones, "lpep_pickup_datetime", "Green")
    return yellow.unionByName(green)


def _surcharge_sql(table: str, pickup: str, service: str) -> str:
    return f"""
SELECT *, CASE WHEN charged + not_charged > 0 THEN charged / (charged + not_charged) END AS charged_share
FROM (
  SELECT '{service}' AS service, z.Borough AS pickup_borough,
         strftime(t.{pickup}, '%Y-%m') AS pickup_month, count(*) AS trips,
         count(*) FILTER (WHERE t.congestion_surcharge > 0) AS charged,
         count(*) FILTER (WHERE t.congestion_surcharge <= 0) AS not_charged,
         count(*) FILTER (WHERE t.congestion_surcharge IS NULL) AS no_value
  FROM {table} t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
  GROUP BY 1, 2, 3)"""


CONGESTION_SURCHARGE_COVERAGE_SQL = "\nUNION ALL".join([
    _surcharge_sql("yellow_trips", "tpep_pickup_datetime", "Yellow"),
    _surcharge_sql("green_trips", "lpep_pickup_datetime", "Green"),
])


# --- passenger counts -----------------------------------------------------------------------------

def passenger_profile(trips: DataFrame, pickup: str, service: str) -> DataFrame:
    """Trips per passenger count (0 and NULL included) and pickup month, with
    each count's share of the month's trips; shares come from a window over
    the small aggregated table."""
    counts = trips.groupBy(
        F.lit(service).alias("service"), C.month_label(pickup).alias("pickup_month"), "passenger_count"
    ).agg(F.count(F.lit(1)).alias("trips"))
    month = Window.partitionBy("service", "pickup_month")
    return counts.withColumn("share", F.col("trips") / F.sum("trips").over(month))


def run_passenger_count_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Passenger count distribution of yellow and green trips per month."""
    yellow = passenger_profile(tables.trips(spark, folder, "yellow"), "tpep_pickup_datetime", "Yellow")
    green = passenger_profile(tables.trips(spark, folder, "green"), "lpep_pickup_datetime", "Green")
    return yellow.unionByName(green)


PASSENGER_COUNT_PROFILE_SQL = """
WITH c AS (
  SELECT 'Yellow' AS service, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
         passenger_count, count(*) AS trips
  FROM yellow_trips GROUP BY 1, 2, 3
  UNION ALL
  SELECT 'Green', strftime(lpep_pickup_datetime, '%Y-%m'), passenger_count, count(*)
  FROM green_trips GROUP BY 1, 2, 3)
SELECT *, trips / sum(trips) OVER (PARTITION BY service, pickup_month) AS share FROM c
"""


# --- rate codes ------------------------------------------------------------------------------------

def rate_code_mix(trips: DataFrame, pickup: str, service: str) -> DataFrame:
    """Trips and mean total per rate code (99 and NULL included as values) and
    pickup month."""
    return trips.groupBy(
        F.lit(service).alias("service"), C.month_label(pickup).alias("pickup_month"), "RatecodeID"
    ).agg(F.count(F.lit(1)).alias("trips"), F.avg("total_amount").alias("avg_total_amount"))


def run_rate_code_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Rate code mix of yellow and green trips per month."""
    yellow = rate_code_mix(tables.trips(spark, folder, "yellow"), "tpep_pickup_datetime", "Yellow")
    green = rate_code_mix(tables.trips(spark, folder, "green"), "lpep_pickup_datetime", "Green")
    return yellow.unionByName(green)


RATE_CODE_MIX_SQL = """
SELECT 'Yellow' AS service, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, RatecodeID,
       count(*) AS trips, avg(total_amount) AS avg_total_amount
FROM yellow_trips GROUP BY 1, 2, 3
UNION ALL
SELECT 'Green', strftime(lpep_pickup_datetime, '%Y-%m'), RatecodeID, count(*), avg(total_amount)
FROM green_trips GROUP BY 1, 2, 3
"""


# --- exact duplicates per file ---------------------------------------------------------------

def duplicate_profile(df: DataFrame, service: str) -> DataFrame:
    """Rows, distinct rows, surplus copies and repeated groups per source file.

    Two rows are copies when every column is equal, NULL equal to NULL.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return copies.groupBy("source_file").agg(
        F.lit(service).alias("service"),
        F.sum("__n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.col("__n") - 1).cast("long").alias("surplus"),
        F.count_if(F.col("__n") >= 2).alias("duplicated_groups"),
    ).select("service", "source_file", "rows", "distinct_rows", "surplus", "duplicated_groups")


def run_exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeated rows per service and source file."""
    out = None
    for service in ("yellow", "green", "fhv"):
        part = duplicate_profile(tables.trips(spark, folder, service), service)
        out = part if out is None else out.unionByName(part)
    return out


def _duplicates_sql(table: str, service: str, columns: Sequence[str]) -> str:
    cols = ", ".join(f'"{c}"' for c in columns)
    return f"""
SELECT '{service}' AS service, source_file, sum(n)::BIGINT AS rows, count(*) AS distinct_rows,
       sum(n - 1)::BIGINT AS surplus, count(*) FILTER (WHERE n >= 2) AS duplicated_groups
FROM (SELECT source_file, count(*) AS n FROM {table} GROUP BY {cols}) GROUP BY 1, 2"""


EXACT_DUPLICATE_ROWS_SQL = "\nUNION ALL".join(
    _duplicates_sql(f"{service}_trips", service, with_source_file(DATASET_SCHEMA[service]).names)
    for service in ("yellow", "green", "fhv")
)


# --- revenue and flows from the trip fact -------------------------------------------------------

def revenue_by_zone_month(fact: DataFrame) -> DataFrame:
    """Trips and money per service, pickup zone and pickup month."""
    return fact.groupBy(
        "service_type", "pickup_locationid", "pickup_zone",
        C.month_label("pickup_datetime").alias("revenue_month"),
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("total_amount"),
        F.sum("fare_amount").alias("fare_amount"),
        F.sum("tip_amount").alias("tip_amount"),
        F.avg("trip_distance").alias("avg_trip_distance"),
    )


def run_revenue_by_zone_month(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and money per service, pickup zone and month, from the trip fact."""
    return revenue_by_zone_month(fact_trip_rows(spark, folder))


REVENUE_BY_ZONE_MONTH_SQL = f"""
WITH fact AS ({FACT_TRIPS_SQL})
SELECT service_type, pickup_locationid, pickup_zone,
       strftime(pickup_datetime, '%Y-%m') AS revenue_month, count(*) AS trips,
       sum(total_amount) AS total_amount, sum(fare_amount) AS fare_amount,
       sum(tip_amount) AS tip_amount, avg(trip_distance) AS avg_trip_distance
FROM fact GROUP BY 1, 2, 3, 4
"""


def borough_flows(fact: DataFrame) -> DataFrame:
    """Trips and mean total between pickup and drop-off boroughs per service."""
    return fact.groupBy("service_type", "pickup_borough", "dropoff_borough").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("total_amount").alias("avg_total_amount")
    )


def run_borough_flow_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and mean total between boroughs per service, from the trip fact."""
    return borough_flows(fact_trip_rows(spark, folder))


BOROUGH_FLOW_MATRIX_SQL = f"""
WITH fact AS ({FACT_TRIPS_SQL})
SELECT service_type, pickup_borough, dropoff_borough, count(*) AS trips,
       avg(total_amount) AS avg_total_amount
FROM fact GROUP BY 1, 2, 3
"""


def borough_hourly_demand(fact: DataFrame) -> DataFrame:
    """Trips and mean total per service, pickup borough and hour of day (0-23).

    NULL pickups form their own hour. One aggregation over the fact; the
    hour is a field of the wall-clock time.
    """
    return fact.groupBy(
        "service_type", "pickup_borough", F.hour("pickup_datetime").alias("pickup_hour")
    ).agg(F.count(F.lit(1)).alias("trips"), F.avg("total_amount").alias("avg_total_amount"))


def run_borough_hourly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and mean total per service, pickup borough and hour of day."""
    return borough_hourly_demand(fact_trip_rows(spark, folder))


BOROUGH_HOURLY_DEMAND_SQL = f"""
WITH fact AS ({FACT_TRIPS_SQL})
SELECT service_type, pickup_borough, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
       count(*) AS trips, avg(total_amount) AS avg_total_amount
FROM fact GROUP BY 1, 2, 3
"""


def tip_rate_by_payment(trips: DataFrame, pickup: str = "tpep_pickup_datetime") -> DataFrame:
    """Trips, refunds and the tip share of fares per payment type and pickup month.

    Refunds (negative total) are counted apart and left out of the sums; the
    tip rate is summed tips over summed fares of the other trips (NULL when
    their fares sum to zero). One aggregation, combined map-side.
    """
    refund = F.col("total_amount") < 0
    kept = ~refund | F.col("total_amount").isNull()
    sums = trips.groupBy(
        "payment_type", C.month_label(pickup).alias("pickup_month")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(refund).alias("refunds"),
        F.sum(F.when(kept, F.col("tip_amount"))).alias("tips"),
        F.sum(F.when(kept, F.col("fare_amount"))).alias("fares"),
    )
    return sums.select(
        "payment_type", C.decode("payment_type").alias("payment_type_description"), "pickup_month",
        "trips", "refunds", "tips", "fares",
        F.when(F.col("fares") != 0, F.col("tips") / F.col("fares")).alias("tip_rate"),
    )


def run_tip_rate_by_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Tip share of yellow fares per payment type and pickup month, refunds apart."""
    return tip_rate_by_payment(tables.trips(spark, folder, "yellow"))


TIP_RATE_BY_PAYMENT_SQL = """
WITH s AS (
  SELECT payment_type, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
         count(*) AS trips, count(*) FILTER (WHERE total_amount < 0) AS refunds,
         sum(CASE WHEN total_amount >= 0 OR total_amount IS NULL THEN tip_amount END) AS tips,
         sum(CASE WHEN total_amount >= 0 OR total_amount IS NULL THEN fare_amount END) AS fares
  FROM yellow_trips GROUP BY 1, 2)
SELECT payment_type,
       CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash'
                         WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' END AS payment_type_description,
       pickup_month, trips, refunds, tips, fares,
       CASE WHEN fares <> 0 THEN tips / fares END AS tip_rate
FROM s
"""


# --- cheap estimates at scale ------------------------------------------------------------------

def approx_distinct_by_month(fhv: DataFrame, column: str = "dispatching_base_num",
                             lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct non-NULL values per file month.

    One mergeable sketch (``2^lg_config_k`` buckets, about 0.8% relative
    error at 14) is built per file from the rows of each task, so only
    sketches are shuffled; the sketches of a month's files are then unioned.
    Cost does not grow with the number of distinct values.
    """
    by = "source_month" if "source_month" in fhv.columns else "source_file"
    per_file = fhv.groupBy(by).agg(F.hll_sketch_agg(column, lg_config_k).alias("sketch"))
    month = F.col("source_month") if by == "source_month" else C.file_month("source_file")
    per_month = per_file.groupBy(month.alias("source_month")).agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    return per_month.select(
        "source_month", F.hll_sketch_estimate("sketch").cast("double").alias("approx_bases")
    )


def run_approx_distinct_bases_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct FHV bases per file month."""
    return approx_distinct_by_month(tables.trips(spark, folder, "fhv"))


def quantiles_by_month(trips: DataFrame, value: str = "total_amount",
                       probabilities: Sequence[float] = (0.5, 0.9, 0.99),
                       accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``value`` per file month.

    Greenwald-Khanna summaries per task are merged, so the result is an
    actual value whose rank is within ``1/accuracy`` of the exact rank.
    """
    q = F.percentile_approx(value, list(probabilities), accuracy)
    names = [f"p{round(p * 100)}" for p in probabilities]
    month = F.col("source_month") if "source_month" in trips.columns else C.file_month("source_file")
    per_month = trips.groupBy(month.alias("source_month")).agg(q.alias("q"))
    return per_month.select("source_month", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def run_fare_quantiles_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of yellow totals per file month."""
    return quantiles_by_month(tables.trips(spark, folder, "yellow"))


# --- column profile ---------------------------------------------------------------------------------

def profile_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: non-NULL count, NULL count and exact distinct non-NULL count.

    One small aggregation per column, unioned into one job. Several exact
    distinct counts in a single aggregation would make Spark copy every row
    once per counted column first; per column, each branch reads only its
    own Parquet column and counts distinct values in two combining steps.
    """
    parts = [
        df.select(c).agg(
            F.lit(c).alias("column_name"),
            F.count(F.col(c)).alias("non_null_count"),
            (F.count(F.lit(1)) - F.count(F.col(c))).alias("null_count"),
            F.count_distinct(F.col(c)).alias("distinct_count"),
        )
        for c in (columns or df.columns)
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def run_null_profile(spark: SparkSession, folder: str, year: int = 2019) -> DataFrame:
    """NULL and distinct counts of every column of one year's FHV files."""
    fhv = tables.trips(spark, folder, "fhv")
    return profile_columns(fhv.filter(F.col("source_file").startswith(f"fhv_tripdata_{year}-")))


NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null_count, "
    f"count(*) - count({c}) AS null_count, count(DISTINCT {c}) AS distinct_count "
    "FROM fhv_trips WHERE source_file LIKE 'fhv_tripdata_2019-%'"
    for c in ("dispatching_base_num", "pickup_datetime", "dropoff_datetime", "PULocationID",
              "DOLocationID", "SR_Flag", "Affiliated_base_number", "source_file")
)


# --- stored and forwarded trips, for-hire share, silent bases ---------------------------------------

def run_store_and_forward_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of metered trips stored in the vehicle and sent later, per vendor and pickup
    month: a sign of connectivity gaps. Trips without a flag do not count against it."""
    trips = None
    for service in ("yellow", "green"):
        part = tables.trips(spark, folder, service).select(
            "VendorID", F.date_format(PICKUP_COLUMN[service], "yyyy-MM").alias("pickup_month"),
            F.col("store_and_fwd_flag").alias("flag"),
        )
        trips = part if trips is None else trips.unionByName(part)
    counted = trips.groupBy("VendorID", "pickup_month").agg(
        F.count(F.lit(1)).alias("trips"), F.count("flag").alias("flagged"),
        F.count_if(F.col("flag") == "Y").alias("stored"),
    )
    share = F.when(F.col("flagged") > 0, F.col("stored") / F.col("flagged"))
    return counted.withColumn("stored_share", share)


STORE_AND_FORWARD_SHARE_SQL = """
WITH t AS (
  SELECT VendorID, tpep_pickup_datetime AS pickup, store_and_fwd_flag AS flag FROM yellow_trips
  UNION ALL SELECT VendorID, lpep_pickup_datetime, store_and_fwd_flag FROM green_trips)
SELECT VendorID, strftime(pickup, '%Y-%m') AS pickup_month, count(*) AS trips,
       count(flag) AS flagged, count(*) FILTER (flag = 'Y') AS stored,
       CASE WHEN count(flag) > 0 THEN count(*) FILTER (flag = 'Y') / count(flag) END AS stored_share
FROM t GROUP BY ALL
"""


def run_fhv_share_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """For-hire trips beside taxi trips per pickup zone and month, to see where they take over."""
    trips = None
    for service in ("yellow", "green", "fhv"):
        part = tables.trips(spark, folder, service).select(
            F.col("PULocationID").alias("locationid"),
            F.date_format(PICKUP_COLUMN[service], "yyyy-MM").alias("pickup_month"),
            F.lit(int(service == "fhv")).alias("is_fhv"),
        )
        trips = part if trips is None else trips.unionByName(part)
    # Counted before the lookup, so a hot zone is a few rows when it meets its name.
    counted = trips.where("locationid IS NOT NULL AND pickup_month IS NOT NULL").groupBy(
        "locationid", "pickup_month"
    ).agg((F.count(F.lit(1)) - F.sum("is_fhv")).alias("taxi_trips"), F.sum("is_fhv").alias("fhv_trips"))
    zones = tables.zones(spark, folder).select(F.col("LocationID").alias("locationid"), F.col("Zone").alias("zone"))
    return counted.join(R.bounded_broadcast(zones), "locationid").select(
        "locationid", "zone", "pickup_month", "taxi_trips", "fhv_trips",
        (F.col("fhv_trips") / (F.col("taxi_trips") + F.col("fhv_trips"))).alias("fhv_share"),
    )


FHV_SHARE_BY_ZONE_SQL = """
WITH t AS (
  SELECT PULocationID AS id, tpep_pickup_datetime AS pickup, 0 AS fhv FROM yellow_trips
  UNION ALL SELECT PULocationID, lpep_pickup_datetime, 0 FROM green_trips
  UNION ALL SELECT PULocationID, pickup_datetime, 1 FROM fhv_trips)
SELECT z.LocationID AS locationid, z.Zone AS zone, strftime(pickup, '%Y-%m') AS pickup_month,
       count(*) FILTER (fhv = 0) AS taxi_trips, count(*) FILTER (fhv = 1) AS fhv_trips,
       count(*) FILTER (fhv = 1) / count(*) AS fhv_share
FROM t JOIN taxi_zones z ON t.id = z.LocationID WHERE pickup IS NOT NULL
GROUP BY ALL
"""


def run_base_reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Dispatching bases that skip file months or fall silent, one row per unbroken gap.

    Works on the distinct months of each base; the trips are read once.
    """
    base = F.upper(F.trim("dispatching_base_num"))
    seen = tables.trips(spark, folder, "fhv").select(
        base.alias("base"), C.file_month("source_file").alias("month")
    ).where("month IS NOT NULL").distinct()
    months = F.lit(sorted(r.month for r in seen.select("month").distinct().collect()))
    place = F.array_position(months, F.col("month"))
    by_base = seen.where("base <> ''").groupBy("base").agg(F.array_sort(F.collect_set(place)).alias("places"))
    # A gap lies between two neighbouring months of a base, or after its last one.
    following = F.concat(F.slice("places", 2, 1 << 20), F.array((F.size(months) + 1).cast("long")))
    pairs = by_base.select("base", F.explode(F.arrays_zip("places", following.alias("next"))).alias("p"))
    start, stop = F.col("p.places").cast("int"), F.col("p.next").cast("int")
    return pairs.where(stop > start + 1).select(
        "base", F.element_at(months, start + 1).alias("first_missing"),
        F.element_at(months, stop - 1).alias("last_missing"), (stop - start - 1).cast("long").alias("n_months"),
    )


BASE_REPORTING_GAPS_SQL = """
WITH s AS (SELECT DISTINCT upper(trim(dispatching_base_num)) AS base,
             regexp_extract(source_file, '\\d{4}-\\d{2}') AS month FROM fhv_trips),
m AS (SELECT month, row_number() OVER (ORDER BY month) AS place FROM (SELECT DISTINCT month FROM s)),
p AS (SELECT base, place,
        lead(place, 1, (SELECT max(place) + 1 FROM m)) OVER (PARTITION BY base ORDER BY place) AS next
      FROM s JOIN m USING (month) WHERE base <> '')
SELECT base, a.month AS first_missing, b.month AS last_missing, next - p.place - 1 AS n_months
FROM p JOIN m a ON a.place = p.place + 1 JOIN m b ON b.place = next - 1 WHERE next > p.place + 1
"""
