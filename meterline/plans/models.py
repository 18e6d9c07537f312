"""The modelled layer: staging views, the zone dimension, trip facts, checks.

Models are functions from DataFrames to DataFrames; :func:`build` runs them
in dependency order, keeps each as a view or a stored table, and returns the
check report. Zones are a fixed lookup of a few hundred rows, so every zone
join is a broadcast hash join and trip rows are never shuffled to enrich them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline import tables
from meterline.functions import columns as C
from meterline.operators import relational as R
from meterline.operators.checks import Check, not_null, relationships, run_checks, unique
from meterline.plans.basics import ZONE_ATTRS, known_zones
from meterline.session import work_dir
from meterline.sinks.tables import create_view, materialize, quote_name, write_table

STAGED_FHV_COLUMNS = [
    "pickup_locationid", "dropoff_locationid", "pickup_datetime", "dropoff_datetime",
    "sr_flag", "dispatching_base_num",
]


def _as_id(df: DataFrame, column: str):
    """An id column as a long; text or floating ids are rounded, not truncated."""
    if isinstance(df.schema[column].dataType, T.IntegralType):
        return F.col(column).cast("long")
    return C.to_zone_id(column)


def _as_time(df: DataFrame, column: str):
    if isinstance(df.schema[column].dataType, T.StringType):
        return C.parse_timestamp(column)
    return F.col(column).cast("timestamp_ntz")


# --- FHV staging ---------------------------------------------------------------

def stage_fhv(fhv: DataFrame, year: int = 2019, is_test_run: bool = True) -> DataFrame:
    """FHV trips picked up in ``year`` (by calendar day, whatever their file),
    with typed, renamed ids and times; capped at 100 rows unless a full run."""
    rows = R.between_days(fhv, "pickup_datetime", f"{year}-01-01", f"{year}-12-31")
    staged = rows.select(
        _as_id(fhv, "PULocationID").alias("pickup_locationid"),
        _as_id(fhv, "DOLocationID").alias("dropoff_locationid"),
        _as_time(fhv, "pickup_datetime").alias("pickup_datetime"),
        _as_time(fhv, "dropoff_datetime").alias("dropoff_datetime"),
        _as_id(fhv, "SR_Flag").alias("sr_flag"),
        "dispatching_base_num",
    )
    return R.dev_limit(staged, is_test_run)


def create_staged_fhv_view(
    spark: SparkSession, source: str, name: str, year: int = 2019, is_test_run: bool = True,
    keep: Sequence[str] = (),
) -> None:
    """Keep the FHV staging model as a lasting view over the catalog table ``source``.

    Every session reads it by name, also after this one has ended, and sees the rows that
    ``source`` holds by then. Making it again replaces it. A test run shows 100 rows at most.
    Columns of ``source`` to ``keep`` come last.
    """
    create_view(spark, name, f"""
        SELECT CAST(PULocationID AS BIGINT) AS pickup_locationid,
               CAST(DOLocationID AS BIGINT) AS dropoff_locationid,
               pickup_datetime, dropoff_datetime, CAST(SR_Flag AS BIGINT) AS sr_flag,
               dispatching_base_num{"".join(f", {quote_name(c)}" for c in keep)}
        FROM {quote_name(source)}
        WHERE pickup_datetime >= TIMESTAMP_NTZ '{year}-01-01 00:00:00'
          AND pickup_datetime < TIMESTAMP_NTZ '{year + 1}-01-01 00:00:00'
        {"LIMIT 100" if is_test_run else ""}""")


STG_FHV_TRIPS_SQL = """
SELECT PULocationID AS pickup_locationid, DOLocationID AS dropoff_locationid,
       pickup_datetime, dropoff_datetime, SR_Flag AS sr_flag, dispatching_base_num
FROM fhv_trips
WHERE CAST(pickup_datetime AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2019-12-31'
"""


def run_stg_fhv_trips(spark: SparkSession, folder: str, year: int = 2019,
                      is_test_run: bool = False) -> DataFrame:
    """The FHV staging model for a year, kept as a view (full run by default here)."""
    staged = stage_fhv(tables.trips(spark, folder, "fhv"), year, is_test_run)
    return materialize(staged, "stg_fhv_trips", "view")


def run_limit_test_run(spark: SparkSession, folder: str) -> DataFrame:
    """The FHV staging model as a default (test) run: at most 100 rows."""
    return stage_fhv(tables.trips(spark, folder, "fhv"), 2019)


# --- zone dimension -----------------------------------------------------------------

def dim_zones(lookup: DataFrame) -> DataFrame:
    """Id, borough and zone of every lookup row; no filter, no deduplication."""
    return lookup.select(
        F.col("LocationID").alias("locationid"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
    )


DIM_ZONES_SQL = """
SELECT LocationID AS locationid, Borough AS borough, Zone AS zone FROM taxi_zones
"""

DIM_ZONES_DOCS = {
    "comment": "Zone dimension: every zone of the lookup with its borough.",
    "columns": {
        "locationid": "Zone id, as used by trip pickup and drop-off ids.",
        "borough": "Borough of the zone; Unknown or NULL for unknown zones.",
        "zone": "Zone name as delivered.",
    },
}


def run_dim_zones(spark: SparkSession, folder: str) -> DataFrame:
    """The zone dimension, stored as a table."""
    return materialize(dim_zones(tables.zones(spark, folder)), "dim_zones", "table",
                       root=f"{work_dir(spark)}/models")


# --- metered staging ------------------------------------------------------------------

METERED_COLUMNS = [
    "tripid", "vendorid", "ratecodeid", "pickup_locationid", "dropoff_locationid",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type",
    "payment_type_description", "congestion_surcharge",
]


def stage_metered(df: DataFrame, service: str,
                  payment_types: Mapping[int, str] = C.PAYMENT_TYPES,
                  keep: Sequence[str] = ()) -> DataFrame:
    """Yellow or green trips in the shared 22-column staged form, then the columns to ``keep``.

    A service that lacks ``trip_type`` or ``ehail_fee`` gets typed NULLs.
    """
    prefix = {"yellow": "tpep", "green": "lpep"}[service]
    pickup, dropoff = f"{prefix}_pickup_datetime", f"{prefix}_dropoff_datetime"

    def opt(name: str, dtype: str):
        return F.col(name).cast(dtype) if name in df.columns else F.lit(None).cast(dtype)

    return df.select(
        C.trip_key("VendorID", pickup).alias("tripid"),
        F.col("VendorID").cast("long").alias("vendorid"),
        F.col("RatecodeID").cast("long").alias("ratecodeid"),
        _as_id(df, "PULocationID").alias("pickup_locationid"),
        _as_id(df, "DOLocationID").alias("dropoff_locationid"),
        _as_time(df, pickup).alias("pickup_datetime"),
        _as_time(df, dropoff).alias("dropoff_datetime"),
        "store_and_fwd_flag",
        F.col("passenger_count").cast("long").alias("passenger_count"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        opt("trip_type", "long").alias("trip_type"),
        *[F.col(c).cast("double").alias(c) for c in ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount")],
        opt("ehail_fee", "double").alias("ehail_fee"),
        F.col("improvement_surcharge").cast("double").alias("improvement_surcharge"),
        F.col("total_amount").cast("double").alias("total_amount"),
        F.col("payment_type").cast("long").alias("payment_type"),
        C.decode("payment_type", payment_types).alias("payment_type_description"),
        F.col("congestion_surcharge").cast("double").alias("congestion_surcharge"),
        *keep,
    )


def _staged_metered_sql(table: str, prefix: str, green: bool, keep: str = "") -> str:
    trip_type = "trip_type" if green else "CAST(NULL AS BIGINT) AS trip_type"
    ehail = "ehail_fee" if green else "CAST(NULL AS DOUBLE) AS ehail_fee"
    return f"""
SELECT md5(coalesce(CAST(VendorID AS VARCHAR), '') || '-' ||
           coalesce(CAST({prefix}_pickup_datetime AS VARCHAR), '')) AS tripid,
       VendorID AS vendorid, RatecodeID AS ratecodeid, PULocationID AS pickup_locationid,
       DOLocationID AS dropoff_locationid, {prefix}_pickup_datetime AS pickup_datetime,
       {prefix}_dropoff_datetime AS dropoff_datetime, store_and_fwd_flag, passenger_count,
       trip_distance, {trip_type}, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       {ehail}, improvement_surcharge, total_amount, payment_type,
       CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash'
                         WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' END
         AS payment_type_description,
       congestion_surcharge{keep}
FROM {table}"""


STG_METERED_TRIPS_SQL = _staged_metered_sql("yellow_trips", "tpep", green=False)


def run_stg_metered_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Yellow trips in the staged metered form."""
    return stage_metered(tables.trips(spark, folder, "yellow"), "yellow")


# --- facts -------------------------------------------------------------------------------

FACT_COLUMNS = [
    "tripid", "vendorid", "service_type", "ratecodeid", "pickup_locationid", "pickup_borough",
    "pickup_zone", "dropoff_locationid", "dropoff_borough", "dropoff_zone", "pickup_datetime",
    "dropoff_datetime", "store_and_fwd_flag", "passenger_count", "trip_distance", "trip_type",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "payment_type_description",
    "congestion_surcharge",
]


def enrich_with_zones(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Borough and zone at both ends from known zones; trips with a NULL,
    unmatched, Unknown-borough or NULL-borough zone at either end drop out."""
    return R.lookup_roles(
        trips, known_zones(lookup),
        {"pickup": "pickup_locationid", "dropoff": "dropoff_locationid"},
        "LocationID", ZONE_ATTRS,
    )


def fact_trips(green_staged: DataFrame, yellow_staged: DataFrame, lookup: DataFrame,
               keep: Sequence[str] = ()) -> DataFrame:
    """Green and yellow staged trips, tagged and stacked, enriched with zones."""
    stacked = R.union_tagged({"Green": green_staged, "Yellow": yellow_staged}, "service_type")
    return enrich_with_zones(stacked, lookup).select(*FACT_COLUMNS, *keep)


def fact_sql(keep: str = "") -> str:
    """SQL of the trip fact, with more columns of the trip tables where ``keep`` names them."""
    keep = keep and f", {keep}"
    green = _staged_metered_sql("green_trips", "lpep", green=True, keep=keep)
    yellow = _staged_metered_sql("yellow_trips", "tpep", green=False, keep=keep)
    cols = ", ".join(
        {"pickup_borough": "p.Borough AS pickup_borough", "pickup_zone": "p.Zone AS pickup_zone",
         "dropoff_borough": "d.Borough AS dropoff_borough", "dropoff_zone": "d.Zone AS dropoff_zone"}
        .get(c, f"t.{c}") for c in FACT_COLUMNS
    )
    return f"""
WITH z AS (SELECT * FROM taxi_zones WHERE Borough <> 'Unknown'),
t AS (SELECT *, 'Green' AS service_type FROM ({green})
      UNION ALL
      SELECT *, 'Yellow' AS service_type FROM ({yellow}))
SELECT {cols}{keep}
FROM t
JOIN z p ON t.pickup_locationid = p.LocationID
JOIN z d ON t.dropoff_locationid = d.LocationID
"""


FACT_TRIPS_SQL = fact_sql()


FACT_DOCS = {
    "comment": "Green and yellow metered trips with borough and zone at both ends; "
               "trips without a known zone at either end are left out.",
    "columns": {
        "tripid": "Key from vendor and pickup time; not unique.",
        "service_type": "Green or Yellow.",
        "pickup_borough": "Borough of the pickup zone.",
        "dropoff_borough": "Borough of the drop-off zone.",
        "payment_type_description": "Description of the payment code; NULL when unknown.",
    },
}

FHV_FACT_DOCS = {
    "comment": "For-hire trips of one year with borough and zone at both ends; "
               "trips without a known zone at either end are left out.",
    "columns": {
        "dispatching_base_num": "Licence of the base that dispatched the trip.",
        "sr_flag": "1 for a shared ride, otherwise NULL.",
    },
}


def fact_trip_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The trip fact computed from the stored tables (not kept)."""
    return fact_trips(
        stage_metered(tables.trips(spark, folder, "green"), "green"),
        stage_metered(tables.trips(spark, folder, "yellow"), "yellow"),
        tables.zones(spark, folder),
    )


def run_fact_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The green and yellow trip fact, stored as a table."""
    return materialize(fact_trip_rows(spark, folder), "fact_trips", "table",
                       root=f"{work_dir(spark)}/models", comment=FACT_DOCS["comment"],
                       column_comments=FACT_DOCS["columns"])


FHV_FACT_COLUMNS = [
    "dispatching_base_num", "pickup_datetime", "dropoff_datetime", "pickup_locationid",
    "pickup_borough", "pickup_zone", "dropoff_locationid", "dropoff_borough", "dropoff_zone",
    "sr_flag",
]


def fact_fhv(staged: DataFrame, lookup: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Staged FHV trips enriched with zones at both ends (known zones only)."""
    return enrich_with_zones(staged, lookup).select(*FHV_FACT_COLUMNS, *keep)


FACT_FHV_TRIPS_SQL = """
WITH z AS (SELECT * FROM taxi_zones WHERE Borough <> 'Unknown'),
s AS (""" + STG_FHV_TRIPS_SQL + """)
SELECT s.dispatching_base_num, s.pickup_datetime, s.dropoff_datetime, s.pickup_locationid,
       p.Borough AS pickup_borough, p.Zone AS pickup_zone, s.dropoff_locationid,
       d.Borough AS dropoff_borough, d.Zone AS dropoff_zone, s.sr_flag
FROM s
JOIN z p ON s.pickup_locationid = p.LocationID
JOIN z d ON s.dropoff_locationid = d.LocationID
"""


def run_fact_fhv_trips(spark: SparkSession, folder: str, year: int = 2019) -> DataFrame:
    """The FHV trip fact for a year, stored as a table."""
    staged = stage_fhv(tables.trips(spark, folder, "fhv"), year, is_test_run=False)
    return materialize(fact_fhv(staged, tables.zones(spark, folder)), "fact_fhv_trips", "table",
                       root=f"{work_dir(spark)}/models", comment=FHV_FACT_DOCS["comment"],
                       column_comments=FHV_FACT_DOCS["columns"])


# --- checks on the FHV staging model ------------------------------------------------------

def staged_fhv_checks(lookup: DataFrame, relationships_only: bool = False) -> list[Check]:
    """The declared tests of the FHV staging model.

    Pickup orphans warn and drop-off orphans are errors; both are tested
    against the raw lookup, Unknown zones included.
    """
    checks = [
        Check("relationships", "pickup_locationid", "warn", lookup, "LocationID"),
        Check("relationships", "dropoff_locationid", "error", lookup, "LocationID"),
    ]
    if not relationships_only:
        checks += [
            Check("unique", "dispatching_base_num", "warn"),
            Check("not_null", "dispatching_base_num", "warn"),
        ]
    return checks


def _staged_full(spark: SparkSession, folder: str) -> DataFrame:
    return stage_fhv(tables.trips(spark, folder, "fhv"), 2019, is_test_run=False)


def run_check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Staged FHV trips whose pickup zone id is missing from the lookup."""
    return relationships(_staged_full(spark, folder), "pickup_locationid",
                         tables.zones(spark, folder), "LocationID").select(*STAGED_FHV_COLUMNS)


CHECK_RELATIONSHIPS_SQL = """
SELECT * FROM (""" + STG_FHV_TRIPS_SQL + """) s
WHERE pickup_locationid IS NOT NULL
  AND pickup_locationid NOT IN (SELECT LocationID FROM taxi_zones)
"""


def run_check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Dispatch bases that occur more than once among staged FHV trips."""
    return unique(_staged_full(spark, folder), "dispatching_base_num")


CHECK_UNIQUE_SQL = """
SELECT dispatching_base_num AS value, count(*) AS occurrences
FROM (""" + STG_FHV_TRIPS_SQL + """) s
WHERE dispatching_base_num IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
"""


def run_check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Staged FHV trips without a dispatch base."""
    return not_null(_staged_full(spark, folder), "dispatching_base_num")


CHECK_NOT_NULL_SQL = """
SELECT * FROM (""" + STG_FHV_TRIPS_SQL + """) s WHERE dispatching_base_num IS NULL
"""


def run_check_report(spark: SparkSession, folder: str) -> DataFrame:
    """The graded report of the FHV staging model's four checks."""
    return run_checks(_staged_full(spark, folder), "stg_fhv_trips",
                      staged_fhv_checks(tables.zones(spark, folder)))


def _report_sql(relationships_only: bool) -> str:
    staged = STG_FHV_TRIPS_SQL
    rows = [
        ("relationships", "pickup_locationid", "warn",
         f"SELECT count(*) FROM ({staged}) s WHERE pickup_locationid IS NOT NULL "
         "AND pickup_locationid NOT IN (SELECT LocationID FROM taxi_zones)"),
        ("relationships", "dropoff_locationid", "error",
         f"SELECT count(*) FROM ({staged}) s WHERE dropoff_locationid IS NOT NULL "
         "AND dropoff_locationid NOT IN (SELECT LocationID FROM taxi_zones)"),
    ]
    if not relationships_only:
        rows += [
            ("unique", "dispatching_base_num", "warn",
             f"SELECT count(*) FROM (SELECT dispatching_base_num FROM ({staged}) s "
             "WHERE dispatching_base_num IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"),
            ("not_null", "dispatching_base_num", "warn",
             f"SELECT count(*) FROM ({staged}) s WHERE dispatching_base_num IS NULL"),
        ]
    selects = [
        f"SELECT '{k}' AS \"check\", 'stg_fhv_trips' AS table_name, '{c}' AS column_name, "
        f"({q}) AS failures, '{s}' AS severity, "
        f"CASE WHEN ({q}) = 0 THEN 'pass' ELSE '{s}' END AS status"
        for k, c, s, q in rows
    ]
    return "\nUNION ALL\n".join(selects)


CHECK_REPORT_SQL = _report_sql(relationships_only=False)
BUILD_MODELS_SQL = _report_sql(relationships_only=True)


# --- the build --------------------------------------------------------------------------

# Each model with the models it reads.
MODEL_GRAPH = {
    "taxi_zone_lookup": (),
    "stg_fhv_trips": (),
    "dim_zones": ("taxi_zone_lookup",),
    "fact_trips": ("taxi_zone_lookup",),
    "fact_fhv_trips": ("stg_fhv_trips", "dim_zones"),
    "checks": ("stg_fhv_trips", "taxi_zone_lookup"),
}
MODEL_KINDS = {
    "taxi_zone_lookup": "seed", "stg_fhv_trips": "view", "dim_zones": "table",
    "fact_trips": "table", "fact_fhv_trips": "table", "checks": "checks",
}
WHOLE_BUILD = ("stg_fhv_trips", "dim_zones", "fact_trips", "checks")


def _with_upstream(selected: Iterable[str]) -> set[str]:
    todo, seen = list(selected), set()
    while todo:
        name = todo.pop()
        if name not in MODEL_GRAPH:
            raise ValueError(f"unknown model {name!r}")
        if name not in seen:
            seen.add(name)
            todo.extend(MODEL_GRAPH[name])
    return seen


def build_models(
    spark: SparkSession,
    zone_seed: DataFrame,
    fhv: DataFrame,
    green: DataFrame,
    yellow: DataFrame,
    root: str,
    select: Iterable[str] = WHOLE_BUILD,
    is_test_run: bool = True,
    year: int = 2019,
    relationships_only: bool = True,
) -> dict[str, DataFrame]:
    """Build the selected models and all that they read, in order, and return them by name.

    The zone lookup is seeded as table ``taxi_zone_lookup``, ``stg_fhv_trips``
    is a view, ``dim_zones`` and the facts are tables under ``root``, and
    ``checks`` is the report of the staging model's checks. An unknown name
    fails before anything is built. Rebuilding replaces earlier results;
    models that are not needed stay as they are.
    """
    wanted = _with_upstream(select)
    built: dict[str, DataFrame] = {}
    for name in MODEL_GRAPH:
        if name not in wanted:
            continue
        if name == "taxi_zone_lookup":
            built[name] = write_table(zone_seed, "taxi_zone_lookup", root)
        elif name == "stg_fhv_trips":
            built[name] = materialize(stage_fhv(fhv, year, is_test_run), "stg_fhv_trips", "view")
        elif name == "dim_zones":
            built[name] = materialize(dim_zones(built["taxi_zone_lookup"]), "dim_zones", "table",
                                      root, DIM_ZONES_DOCS["comment"], DIM_ZONES_DOCS["columns"])
        elif name == "fact_trips":
            fact = fact_trips(stage_metered(green, "green"), stage_metered(yellow, "yellow"),
                              built["taxi_zone_lookup"])
            built[name] = materialize(fact, "fact_trips", "table", root, FACT_DOCS["comment"],
                                      FACT_DOCS["columns"])
        elif name == "fact_fhv_trips":
            zones = built["dim_zones"].toDF("LocationID", "Borough", "Zone")
            built[name] = materialize(fact_fhv(built["stg_fhv_trips"], zones), "fact_fhv_trips", "table",
                                      root, FHV_FACT_DOCS["comment"], FHV_FACT_DOCS["columns"])
        elif name == "checks":
            built[name] = run_checks(
                built["stg_fhv_trips"], "stg_fhv_trips",
                staged_fhv_checks(built["taxi_zone_lookup"], relationships_only),
            )
    return built


def _build_stored(
    spark: SparkSession, folder: str, select: Iterable[str], is_test_run: bool
) -> dict[str, DataFrame]:
    return build_models(
        spark,
        tables.zones(spark, folder),
        tables.trips(spark, folder, "fhv"),
        tables.trips(spark, folder, "green"),
        tables.trips(spark, folder, "yellow"),
        f"{work_dir(spark)}/models",
        select,
        is_test_run,
    )


def run_build_models(spark: SparkSession, folder: str) -> DataFrame:
    """Build the whole layer in order (full run) and return the relationship checks."""
    return _build_stored(spark, folder, WHOLE_BUILD, is_test_run=False)["checks"]


def build_chosen_model(
    spark: SparkSession, folder: str, model: str, is_test_run: bool = True
) -> DataFrame:
    """Build one model with the models it needs; report ``model, kind, n_rows`` of each."""
    built = _build_stored(spark, folder, [model], is_test_run)
    report = [(name, MODEL_KINDS[name], rows.count()) for name, rows in built.items()]
    return spark.createDataFrame(report, "model string, kind string, n_rows long")


def run_build_chosen_model(spark: SparkSession, folder: str) -> DataFrame:
    """A full run of the FHV trip fact and the models it needs, with their row counts."""
    return build_chosen_model(spark, folder, "fact_fhv_trips", is_test_run=False)


BUILD_CHOSEN_MODEL_SQL = f"""
SELECT 'taxi_zone_lookup' AS model, 'seed' AS kind, (SELECT count(*) FROM taxi_zones) AS n_rows
UNION ALL SELECT 'stg_fhv_trips', 'view', (SELECT count(*) FROM ({STG_FHV_TRIPS_SQL}) s)
UNION ALL SELECT 'dim_zones', 'table', (SELECT count(*) FROM taxi_zones)
UNION ALL SELECT 'fact_fhv_trips', 'table', (SELECT count(*) FROM ({FACT_FHV_TRIPS_SQL}) f)
"""
