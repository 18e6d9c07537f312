"""Pickups to expect per zone and hour, learned from past trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import tables
from meterline.functions import columns as C
from meterline.session import run_folder

RECENT_DAYS = 56


def learn_demand(pickups: DataFrame, first: dt.date, end: dt.date) -> DataFrame:
    """Expected pickups per ``locationid``, ``weekday`` (Sunday is 1) and ``hour``.

    ``pickups`` have ``locationid`` and ``pickup``; those from ``first`` up to, but not
    including, ``end`` count. A zone's mean for the hour is scaled by how the city's
    weekday compares with its average day at that hour, since single zones have too few trips
    to tell their weekdays apart, and by how the city's last ``RECENT_DAYS`` compare with the
    whole period.
    """
    days = (end - first).days
    of_weekday = [sum((first + dt.timedelta(i)).isoweekday() % 7 == w for i in range(days)) for w in range(7)]
    inside = (F.col("pickup") >= F.lit(first).cast("timestamp_ntz")) & (F.col("pickup") < F.lit(end).cast("timestamp_ntz"))
    recent = F.col("pickup") >= F.lit(end - dt.timedelta(RECENT_DAYS)).cast("timestamp_ntz")
    counts = pickups.where(inside).groupBy(
        "locationid", F.dayofweek("pickup").alias("weekday"), F.hour("pickup").alias("hour")
    ).agg(F.count(F.lit(1)).alias("n"), F.count_if(recent).alias("n_recent"))
    city = counts.groupBy("weekday", "hour").agg(F.sum("n").alias("n"), F.sum("n_recent").alias("n_recent"))
    level = city.agg((F.sum("n_recent") / min(RECENT_DAYS, days) / (F.sum("n") / days)).alias("level"))
    level = F.lit(level.first().level or 1.0)
    all_week = city.groupBy("hour").agg((F.sum("n") / days).alias("average"))
    n_days = F.get(F.array(*map(F.lit, of_weekday)), F.col("weekday") - 1)
    factors = F.broadcast(city.join(F.broadcast(all_week), "hour").select(  # 168 rows at most
        "weekday", "hour", (F.col("n") / F.greatest(n_days, F.lit(1)) / F.col("average")).alias("factor")
    ))
    means = counts.groupBy("locationid", "hour").agg((F.sum("n") / days).alias("mean"))
    return means.join(factors, "hour").select(
        "locationid", "weekday", "hour", (F.col("mean") * F.col("factor") * level).alias("expected")
    )


def forecast_month(model: DataFrame, zones: DataFrame, month: dt.date) -> DataFrame:
    """``forecast`` for every zone and ``hour_start`` of the month that starts at ``month``."""
    following = (month + dt.timedelta(31)).replace(day=1)
    hours = F.sequence(F.lit(0), F.lit(24 * (following - month).days - 1))
    start = F.lit(month).cast("timestamp_ntz")
    grid = zones.select(F.col("LocationID").alias("locationid"), F.explode(hours).alias("i")).select(
        "locationid", (start + F.make_dt_interval(hours="i")).alias("hour_start")
    )
    keyed = grid.withColumns({"weekday": F.dayofweek("hour_start"), "hour": F.hour("hour_start")})
    return keyed.join(model, ["locationid", "weekday", "hour"], "left").select(
        "locationid", "hour_start", F.coalesce("expected", F.lit(0.0)).alias("forecast")
    )


def run_forecast_zone_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Where and when to place vehicles in December 2020, beside the pickups that came."""
    month = dt.date(2020, 12, 1)
    pickups = tables.trips(spark, folder, "yellow").select(
        F.col("PULocationID").alias("locationid"), F.col("tpep_pickup_datetime").alias("pickup")
    )
    path = run_folder(spark, "demand_model")
    learn_demand(pickups, dt.date(2019, 1, 1), month).write.parquet(path)
    forecast = forecast_month(spark.read.parquet(path), tables.zones(spark, folder), month)
    actual = pickups.where(
        (F.col("pickup") >= F.lit(month).cast("timestamp_ntz")) & (F.col("pickup") < F.lit(dt.date(2021, 1, 1)).cast("timestamp_ntz"))
    ).groupBy("locationid", C.hour_start("pickup").alias("hour_start")).agg(F.count(F.lit(1)).alias("actual"))
    return forecast.join(actual, ["locationid", "hour_start"], "left").fillna(0, ["actual"])
