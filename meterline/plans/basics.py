"""Everyday slices of the trip tables: filters, joins, aggregates, orderings,
limits, stacking and lineage labels.

Each ``run_*`` job reads the stored tables from a folder and applies one
operator from :mod:`meterline.operators.relational` or
:mod:`meterline.functions.columns` with default parameters; the ``*_SQL``
constants state the same answer in plain SQL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import tables
from meterline.functions import columns as C
from meterline.operators import relational as R
from meterline.plans.questions import CENTRAL_PARK, HOT_BASES, routes

TRIP_SLICE = ["VendorID", "tpep_pickup_datetime", "PULocationID", "DOLocationID",
              "total_amount", "source_file"]


# --- filters ------------------------------------------------------------------

def run_filter_timestamp_between(
    spark: SparkSession, folder: str, lo: str = "2019-06-15 00:00:00", hi: str = "2019-06-15 23:59:59"
) -> DataFrame:
    """Yellow trips picked up within a closed time range given to the second."""
    trips = tables.trips(spark, folder, "yellow").select(*TRIP_SLICE)
    return R.between_times(trips, "tpep_pickup_datetime", lo, hi)


FILTER_TIMESTAMP_BETWEEN_SQL = """
SELECT VendorID, tpep_pickup_datetime, PULocationID, DOLocationID, total_amount, source_file
FROM yellow_trips
WHERE tpep_pickup_datetime BETWEEN TIMESTAMP '2019-06-15 00:00:00'
                               AND TIMESTAMP '2019-06-15 23:59:59'
"""


def run_filter_date_between(
    spark: SparkSession, folder: str, first: str = "2019-06-01", last: str = "2019-06-30"
) -> DataFrame:
    """Yellow trips whose pickup day lies in a closed range of days."""
    trips = tables.trips(spark, folder, "yellow").select(*TRIP_SLICE)
    return R.between_days(trips, "tpep_pickup_datetime", first, last)


FILTER_DATE_BETWEEN_SQL = """
SELECT VendorID, tpep_pickup_datetime, PULocationID, DOLocationID, total_amount, source_file
FROM yellow_trips
WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2019-06-01' AND DATE '2019-06-30'
"""


def run_filter_equals_and(
    spark: SparkSession, folder: str, vendor: int = 1, first: str = "2019-06-01",
    last: str = "2020-12-31",
) -> DataFrame:
    """One vendor's yellow trips within a pickup day range."""
    trips = tables.trips(spark, folder, "yellow").select(*TRIP_SLICE)
    cond = R.day_range_condition("tpep_pickup_datetime", first, last) & (
        F.col("VendorID") == F.lit(vendor)
    )
    return trips.filter(cond)


FILTER_EQUALS_AND_SQL = """
SELECT VendorID, tpep_pickup_datetime, PULocationID, DOLocationID, total_amount, source_file
FROM yellow_trips
WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2019-06-01' AND DATE '2020-12-31'
  AND VendorID = 1
"""


def run_filter_in_list(
    spark: SparkSession, folder: str, bases: Sequence[str] = HOT_BASES
) -> DataFrame:
    """FHV trips of the listed dispatch bases, matched exactly."""
    fhv = tables.trips(spark, folder, "fhv").select(
        "dispatching_base_num", "pickup_datetime", "PULocationID", "source_file"
    )
    return R.in_list(fhv, "dispatching_base_num", bases)


FILTER_IN_LIST_SQL = """
SELECT dispatching_base_num, pickup_datetime, PULocationID, source_file
FROM fhv_trips
WHERE dispatching_base_num IN ('B02617', 'B01963', 'B02794')
"""


def known_zones(zones: DataFrame) -> DataFrame:
    """Zones with a real borough: not NULL and not exactly ``Unknown``."""
    return R.not_equal(zones, "Borough", "Unknown")


def run_filter_not_equal(spark: SparkSession, folder: str) -> DataFrame:
    """Zones with a real borough (not NULL and not Unknown)."""
    return known_zones(tables.zones(spark, folder)).select("LocationID", "Borough", "Zone")


FILTER_NOT_EQUAL_SQL = """
SELECT LocationID, Borough, Zone FROM taxi_zones WHERE Borough <> 'Unknown'
"""


def run_filter_like_contains(spark: SparkSession, folder: str, text: str = CENTRAL_PARK) -> DataFrame:
    """Zones whose name contains a text, in any letter case."""
    zones = tables.zones(spark, folder)
    return zones.filter(R.name_contains("Zone", text)).select("LocationID", "Zone")


FILTER_LIKE_CONTAINS_SQL = """
SELECT LocationID, Zone FROM taxi_zones WHERE contains(lower(Zone), 'central park')
"""


# --- joins --------------------------------------------------------------------

def run_join_inner_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Yellow trips with the borough and zone of their drop-off; unmatched drop-offs drop out."""
    trips = tables.trips(spark, folder, "yellow").select(
        "VendorID", "tpep_pickup_datetime", "PULocationID", "DOLocationID", "total_amount"
    )
    return R.lookup(trips, tables.zones(spark, folder), "DOLocationID", "LocationID",
                    {"Borough": "Borough", "Zone": "Zone"})


JOIN_INNER_LOOKUP_SQL = """
SELECT t.VendorID, t.tpep_pickup_datetime, t.PULocationID, t.DOLocationID, t.total_amount,
       z.Borough, z.Zone
FROM yellow_trips t JOIN taxi_zones z ON t.DOLocationID = z.LocationID
"""


def run_join_semi_in_subquery(spark: SparkSession, folder: str, text: str = CENTRAL_PARK) -> DataFrame:
    """Yellow trips picked up in zones whose name contains a text, each trip once."""
    trips = tables.trips(spark, folder, "yellow").select(
        "VendorID", "tpep_pickup_datetime", "PULocationID", "DOLocationID", "total_amount"
    )
    zones = tables.zones(spark, folder)
    return R.keep_matching(trips, zones.filter(R.name_contains("Zone", text)), "PULocationID", "LocationID")


JOIN_SEMI_IN_SUBQUERY_SQL = """
SELECT VendorID, tpep_pickup_datetime, PULocationID, DOLocationID, total_amount
FROM yellow_trips
WHERE PULocationID IN (SELECT LocationID FROM taxi_zones
                       WHERE contains(lower(Zone), 'central park'))
"""

ZONE_ATTRS = {"borough": "Borough", "zone": "Zone"}


def run_join_role_playing(spark: SparkSession, folder: str) -> DataFrame:
    """FHV trips with borough and zone at both ends, from one lookup joined twice."""
    fhv = tables.trips(spark, folder, "fhv").select(
        "dispatching_base_num", "pickup_datetime",
        F.col("PULocationID").alias("pickup_locationid"),
        F.col("DOLocationID").alias("dropoff_locationid"),
    )
    joined = R.lookup_roles(
        fhv, tables.zones(spark, folder),
        {"pickup": "pickup_locationid", "dropoff": "dropoff_locationid"}, "LocationID", ZONE_ATTRS,
    )
    return joined.select(
        "dispatching_base_num", "pickup_datetime", "pickup_locationid", "pickup_borough",
        "pickup_zone", "dropoff_locationid", "dropoff_borough", "dropoff_zone",
    )


JOIN_ROLE_PLAYING_SQL = """
SELECT f.dispatching_base_num, f.pickup_datetime, f.PULocationID AS pickup_locationid,
       p.Borough AS pickup_borough, p.Zone AS pickup_zone,
       f.DOLocationID AS dropoff_locationid, d.Borough AS dropoff_borough, d.Zone AS dropoff_zone
FROM fhv_trips f
JOIN taxi_zones p ON f.PULocationID = p.LocationID
JOIN taxi_zones d ON f.DOLocationID = d.LocationID
"""


def run_join_anti_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """FHV trips whose pickup zone id is missing from the lookup."""
    fhv = tables.trips(spark, folder, "fhv").select(
        "dispatching_base_num", "pickup_datetime", "PULocationID", "source_file"
    )
    return R.orphans(fhv, "PULocationID", tables.zones(spark, folder), "LocationID")


JOIN_ANTI_ORPHANS_SQL = """
SELECT dispatching_base_num, pickup_datetime, PULocationID, source_file
FROM fhv_trips f
WHERE PULocationID IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM taxi_zones z WHERE z.LocationID = f.PULocationID)
"""


# --- aggregates -----------------------------------------------------------------

def run_agg_count(
    spark: SparkSession, folder: str, first: str = "2019-01-01", last: str = "2019-03-31"
) -> DataFrame:
    """Number of FHV trips picked up in a day range (0 when none)."""
    fhv = tables.trips(spark, folder, "fhv")
    return R.count_rows(R.between_days(fhv, "pickup_datetime", first, last), "trips")


AGG_COUNT_SQL = """
SELECT count(*) AS trips FROM fhv_trips
WHERE CAST(pickup_datetime AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2019-03-31'
"""


def run_agg_count_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct FHV dispatch bases."""
    return R.count_distinct(tables.trips(spark, folder, "fhv"), "dispatching_base_num", "bases")


AGG_COUNT_DISTINCT_SQL = """
SELECT count(DISTINCT dispatching_base_num) AS bases FROM fhv_trips
"""


def run_distinct_values(
    spark: SparkSession, folder: str, first: str = "2019-06-01", last: str = "2019-06-30"
) -> DataFrame:
    """Vendors with a yellow pickup in a day range, NULL included."""
    trips = tables.trips(spark, folder, "yellow")
    return R.distinct_values(R.between_days(trips, "tpep_pickup_datetime", first, last), "VendorID")


DISTINCT_VALUES_SQL = """
SELECT DISTINCT VendorID FROM yellow_trips
WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2019-06-01' AND DATE '2019-06-30'
"""


def run_agg_max_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Largest yellow tip of every pickup day."""
    trips = tables.trips(spark, folder, "yellow").filter(F.col("tpep_pickup_datetime").isNotNull())
    return R.daily_max(trips, "tpep_pickup_datetime", "tip_amount")


AGG_MAX_BY_DAY_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_day, max(tip_amount) AS max_tip
FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1
"""


def run_agg_count_by_keys(spark: SparkSession, folder: str) -> DataFrame:
    """FHV trips per pickup and drop-off zone pair, NULL ids included."""
    return R.count_by(tables.trips(spark, folder, "fhv"), ["PULocationID", "DOLocationID"], "trips")


AGG_COUNT_BY_KEYS_SQL = """
SELECT PULocationID, DOLocationID, count(*) AS trips FROM fhv_trips GROUP BY 1, 2
"""


def run_agg_count_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and mean total of every green route."""
    return routes(tables.trips(spark, folder, "green"))


AGG_COUNT_AVG_SQL = """
SELECT PULocationID, DOLocationID, count(*) AS num_of_trips, avg(total_amount) AS avg_total_amount
FROM green_trips GROUP BY 1, 2
"""


# --- order and limits -------------------------------------------------------------

def run_sort_desc(spark: SparkSession, folder: str) -> DataFrame:
    """All green trips, most passengers first (NULL counts first)."""
    green = tables.trips(spark, folder, "green").select(
        "VendorID", "lpep_pickup_datetime", "passenger_count", "total_amount"
    )
    return R.sort_desc(green, "passenger_count",
                       tiebreak=["lpep_pickup_datetime", "VendorID", "total_amount"])


SORT_DESC_SQL = """
SELECT VendorID, lpep_pickup_datetime, passenger_count, total_amount
FROM green_trips ORDER BY passenger_count DESC NULLS FIRST
"""


def run_sort_by_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """FHV trips per dispatch base, busiest base first."""
    per_base = R.count_by(tables.trips(spark, folder, "fhv"), ["dispatching_base_num"], "trips")
    return per_base.orderBy(F.col("trips").desc())


SORT_BY_AGGREGATE_SQL = """
SELECT dispatching_base_num, count(*) AS trips FROM fhv_trips GROUP BY 1 ORDER BY trips DESC
"""


def dearest_routes(trips: DataFrame, k: int) -> DataFrame:
    """The ``k`` dearest routes, ranked by mean total (NULL first), then ids (NULL first)."""
    order = [
        F.col("avg_total_amount").desc_nulls_first(),
        F.col("PULocationID").asc_nulls_first(),
        F.col("DOLocationID").asc_nulls_first(),
    ]
    return R.top_k(routes(trips), order, k, "rank")


def run_top_k(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k dearest yellow routes with a total order and their rank."""
    return dearest_routes(tables.trips(spark, folder, "yellow"), k)


TOP_K_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY avg_total_amount DESC NULLS FIRST,
                                 PULocationID ASC NULLS FIRST,
                                 DOLocationID ASC NULLS FIRST) AS BIGINT) AS rank,
         PULocationID, DOLocationID, num_of_trips, avg_total_amount
  FROM (SELECT PULocationID, DOLocationID, count(*) AS num_of_trips,
               avg(total_amount) AS avg_total_amount
        FROM yellow_trips GROUP BY 1, 2))
WHERE rank <= 10
"""


def run_limit_rows(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Any n FHV trips, for a first look."""
    return R.preview(tables.trips(spark, folder, "fhv"), n)


# --- stacking ---------------------------------------------------------------------

def stack_services(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Green and yellow trips on shared column names, tagged by service."""
    def narrow(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            F.col("VendorID").alias("vendorid"),
            F.col(f"{prefix}_pickup_datetime").alias("pickup_datetime"),
            F.col("PULocationID").alias("pickup_locationid"),
            F.col("DOLocationID").alias("dropoff_locationid"),
            "total_amount",
        )

    return R.union_tagged({"Green": narrow(green, "lpep"), "Yellow": narrow(yellow, "tpep")},
                          "service_type")


def run_union_all(spark: SparkSession, folder: str) -> DataFrame:
    """Green and yellow trips stacked on shared columns, tagged by service."""
    return stack_services(tables.trips(spark, folder, "green"), tables.trips(spark, folder, "yellow"))


UNION_ALL_SQL = """
SELECT VendorID AS vendorid, lpep_pickup_datetime AS pickup_datetime,
       PULocationID AS pickup_locationid, DOLocationID AS dropoff_locationid,
       total_amount, 'Green' AS service_type FROM green_trips
UNION ALL
SELECT VendorID, tpep_pickup_datetime, PULocationID, DOLocationID, total_amount, 'Yellow'
FROM yellow_trips
"""


# --- column functions -------------------------------------------------------------

def lineage_labels(trips: DataFrame, pickup: str) -> DataFrame:
    """File month, pickup month and lake object name of every trip row."""
    return trips.select(
        "source_file",
        C.file_month("source_file").alias("source_month"),
        C.month_label(pickup).alias("pickup_month"),
        C.lake_object_name("source_file").alias("lake_name"),
    )


def run_month_label(spark: SparkSession, folder: str) -> DataFrame:
    """File month, pickup month and lake object name of every yellow trip."""
    return lineage_labels(tables.trips(spark, folder, "yellow"), "tpep_pickup_datetime")


MONTH_LABEL_SQL = """
SELECT source_file,
       nullif(regexp_extract(source_file, '(\\d{4}-\\d{2})\\.[A-Za-z]+$', 1), '') AS source_month,
       strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
       regexp_replace(source_file, '\\.csv$', '.parquet') AS lake_name
FROM yellow_trips
"""


def payment_labels(trips: DataFrame, mapping: Mapping[int, str] = C.PAYMENT_TYPES) -> DataFrame:
    """Each distinct payment code (NULL included) with its description."""
    codes = R.distinct_values(trips, "payment_type")
    return codes.select("payment_type", C.decode("payment_type", mapping).alias("payment_type_description"))


def run_payment_type_label(spark: SparkSession, folder: str) -> DataFrame:
    """Every yellow payment code with its description."""
    return payment_labels(tables.trips(spark, folder, "yellow"))


PAYMENT_TYPE_LABEL_SQL = """
SELECT payment_type,
       CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash'
                         WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' END
         AS payment_type_description
FROM (SELECT DISTINCT payment_type FROM yellow_trips)
"""


def run_trip_surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """The trip id of every yellow trip, from vendor and pickup time."""
    trips = tables.trips(spark, folder, "yellow")
    return trips.select(
        "VendorID", "tpep_pickup_datetime",
        C.trip_key("VendorID", "tpep_pickup_datetime").alias("tripid"),
    )


# The trip id spelled out: MD5 of vendor and pickup time text joined by '-'.
TRIP_SURROGATE_KEY_SQL = """
SELECT VendorID, tpep_pickup_datetime,
       md5(coalesce(CAST(VendorID AS VARCHAR), '') || '-' ||
           coalesce(CAST(tpep_pickup_datetime AS VARCHAR), '')) AS tripid
FROM yellow_trips
"""


def field_of_lines(lines: DataFrame, field: int) -> DataFrame:
    """The ``field``-th comma-separated value (1-based) of every data line, as ``raw``.

    Headers and empty lines are left out and a trailing carriage return is removed.
    """
    text = F.regexp_replace("line", r"\r$", "")
    rows = lines.filter((F.col("line_number") > 1) & (text != ""))
    return rows.select(
        "file_path", "line_number", "landed_at",
        F.try_element_at(F.split(text, ","), F.lit(field)).alias("raw"),
    )


def run_cast_integer(
    spark: SparkSession, folder: str, skip_months: Sequence[str] = ("2019-05", "2020-01")
) -> DataFrame:
    """Pickup zone ids of delivered FHV lines turned into integers.

    ``skip_months`` are deliveries whose fourth field is not the pickup zone in every line.
    """
    lines = tables.landing_lines(spark, folder)
    skipped = F.coalesce(C.file_month("file_path").isin(*skip_months), F.lit(False))
    raw = field_of_lines(lines.filter(~skipped), 4)
    return raw.withColumn("pickup_locationid", C.to_zone_id("raw"))


CAST_INTEGER_SQL = """
WITH l AS (
  SELECT file_path, line_number, landed_at, regexp_replace(line, '\\r$', '') AS text
  FROM landing_lines
  WHERE line_number > 1
    AND regexp_extract(file_path, '(\\d{4}-\\d{2})\\.csv$', 1) NOT IN ('2019-05', '2020-01')),
r AS (SELECT file_path, line_number, landed_at, string_split(text, ',')[4] AS raw
      FROM l WHERE text <> '')
SELECT file_path, line_number, landed_at, raw,
       CASE WHEN raw IS NULL OR trim(raw) IN ('', 'NA') THEN NULL
            ELSE CAST(round(CAST(trim(raw) AS DOUBLE)) AS BIGINT) END AS pickup_locationid
FROM r
"""


# --- projections, tags, CTE chains and simple column functions ------------------------------

def run_project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Zones with columns picked, reordered and renamed."""
    zones = tables.zones(spark, folder)
    return zones.select(
        F.col("LocationID").alias("zone_id"), F.col("Zone").alias("zone_name"),
        F.col("Borough").alias("borough"),
    )


PROJECT_RENAME_SQL = "SELECT LocationID AS zone_id, Zone AS zone_name, Borough AS borough FROM taxi_zones"


def tag(df: DataFrame, name: str, value) -> DataFrame:
    """All columns plus a constant column."""
    return df.withColumn(name, F.lit(value))


def run_tag_literal(spark: SparkSession, folder: str) -> DataFrame:
    """Green trips with every column and the constant service type."""
    return tag(tables.trips(spark, folder, "green"), "service_type", "Green")


TAG_LITERAL_SQL = "SELECT *, 'Green' AS service_type FROM green_trips"


def borough_trips_sql(spark: SparkSession, green: DataFrame, yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per service and known pickup borough, written as a chain of named
    subqueries in SQL over the given frames (no session views are created)."""
    return spark.sql(
        """
        WITH green AS (SELECT 'Green' AS service_type, PULocationID FROM {green}),
             yellow AS (SELECT 'Yellow' AS service_type, PULocationID FROM {yellow}),
             trips AS (SELECT * FROM green UNION ALL SELECT * FROM yellow),
             known AS (SELECT LocationID, Borough FROM {zones} WHERE Borough <> 'Unknown')
        SELECT t.service_type, k.Borough AS pickup_borough, count(*) AS trips
        FROM trips t JOIN known k ON t.PULocationID = k.LocationID
        GROUP BY t.service_type, k.Borough
        """,
        green=green, yellow=yellow, zones=zones,
    )


def run_cte_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per service and known pickup borough, written in SQL."""
    return borough_trips_sql(
        spark, tables.trips(spark, folder, "green"), tables.trips(spark, folder, "yellow"),
        tables.zones(spark, folder),
    )


CTE_CHAIN_SQL = """
WITH green AS (SELECT 'Green' AS service_type, PULocationID FROM green_trips),
     yellow AS (SELECT 'Yellow' AS service_type, PULocationID FROM yellow_trips),
     trips AS (SELECT * FROM green UNION ALL SELECT * FROM yellow),
     known AS (SELECT LocationID, Borough FROM taxi_zones WHERE Borough <> 'Unknown')
SELECT t.service_type, k.Borough AS pickup_borough, count(*) AS trips
FROM trips t JOIN known k ON t.PULocationID = k.LocationID
GROUP BY t.service_type, k.Borough
"""


def run_date_of_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Each yellow pickup time with its calendar day."""
    trips = tables.trips(spark, folder, "yellow")
    return trips.select("tpep_pickup_datetime", C.day_of("tpep_pickup_datetime").alias("pickup_day"))


DATE_OF_TIMESTAMP_SQL = """
SELECT tpep_pickup_datetime, CAST(tpep_pickup_datetime AS DATE) AS pickup_day FROM yellow_trips
"""


def run_cast_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup times of all delivered FHV lines cast from text.

    ``is_invalid`` marks text that names no time; its ``pickup_datetime`` is NULL, as is
    that of missing values.
    """
    raw = F.col("raw")
    value = F.when(~raw.isin("", "NA"), raw)
    cast = field_of_lines(tables.landing_lines(spark, folder), 2).withColumn(
        "pickup_datetime", value.try_cast("timestamp_ntz")
    )
    return cast.withColumn("is_invalid", value.isNotNull() & F.col("pickup_datetime").isNull())


CAST_TIMESTAMP_SQL = """
WITH l AS (
  SELECT file_path, line_number, landed_at, regexp_replace(line, '\\r$', '') AS text
  FROM landing_lines WHERE line_number > 1),
r AS (SELECT file_path, line_number, landed_at, string_split(text, ',')[2] AS raw
      FROM l WHERE text <> ''),
v AS (SELECT *, CASE WHEN raw NOT IN ('', 'NA') THEN raw END AS value FROM r)
SELECT file_path, line_number, landed_at, raw, TRY_CAST(value AS TIMESTAMP) AS pickup_datetime,
       value IS NOT NULL AND TRY_CAST(value AS TIMESTAMP) IS NULL AS is_invalid
FROM v
"""


def run_string_lower(spark: SparkSession, folder: str) -> DataFrame:
    """Zone names lower-cased for case-insensitive matching."""
    zones = tables.zones(spark, folder)
    return zones.select("LocationID", "Zone", F.lower("Zone").alias("zone_lower"))


STRING_LOWER_SQL = "SELECT LocationID, Zone, lower(Zone) AS zone_lower FROM taxi_zones"
