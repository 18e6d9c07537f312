"""Reading the stored trip tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table_file(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; columns and filters prune at the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def trips(spark: SparkSession, folder: str, service: str) -> DataFrame:
    """Stored trips of one service: ``yellow``, ``green`` or ``fhv``."""
    return read_table_file(spark, folder, f"{service}_trips")


def zones(spark: SparkSession, folder: str) -> DataFrame:
    """The zone lookup (one row per location id)."""
    return read_table_file(spark, folder, "taxi_zones")


def stations(spark: SparkSession, folder: str) -> DataFrame:
    """Bike-share stations."""
    return read_table_file(spark, folder, "bike_stations")


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of delivered FHV monthly files."""
    return read_table_file(spark, folder, "landing_lines")
