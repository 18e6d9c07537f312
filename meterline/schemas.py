"""Declared schemas of the delivered datasets.

Files are read under these schemas rather than with inference: inferred
types drift from month to month (a column of ids may come out as long one
month and double the next) and cannot be merged afterwards.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_D = T.DoubleType()
_S = T.StringType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def _metered(prefix: str, extra: tuple = ()) -> T.StructType:
    return _struct(
        ("VendorID", _L),
        (f"{prefix}_pickup_datetime", _TS),
        (f"{prefix}_dropoff_datetime", _TS),
        ("passenger_count", _L),
        ("trip_distance", _D),
        ("RatecodeID", _L),
        ("store_and_fwd_flag", _S),
        ("PULocationID", _L),
        ("DOLocationID", _L),
        ("payment_type", _L),
        ("fare_amount", _D),
        ("extra", _D),
        ("mta_tax", _D),
        ("tip_amount", _D),
        ("tolls_amount", _D),
        ("improvement_surcharge", _D),
        ("total_amount", _D),
        ("congestion_surcharge", _D),
        *extra,
    )


# Trip columns as delivered, before any lineage column is added.
YELLOW = _metered("tpep")
GREEN = _metered("lpep", (("trip_type", _L), ("ehail_fee", _D)))
FHV = _struct(
    ("dispatching_base_num", _S),
    ("pickup_datetime", _TS),
    ("dropoff_datetime", _TS),
    ("PULocationID", _L),
    ("DOLocationID", _L),
    ("SR_Flag", _L),
    ("Affiliated_base_number", _S),
)

ZONES = _struct(
    ("LocationID", _L), ("Borough", _S), ("Zone", _S), ("service_zone", _S)
)
STATIONS = _struct(("station_id", _L), ("name", _S))

# The lineage column every stored trip row carries: the monthly file it came in.
SOURCE_FILE = T.StructField("source_file", _S, True)


def with_source_file(schema: T.StructType) -> T.StructType:
    """The schema of stored trip rows: delivered columns plus ``source_file``."""
    return T.StructType(list(schema.fields) + [SOURCE_FILE])


# Pickup time column of each trip dataset.
PICKUP_COLUMN = {
    "yellow": "tpep_pickup_datetime",
    "green": "lpep_pickup_datetime",
    "fhv": "pickup_datetime",
}

# Delivered schema of each trip dataset.
DATASET_SCHEMA = {"yellow": YELLOW, "green": GREEN, "fhv": FHV}
