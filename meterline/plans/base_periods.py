"""Exact numbers of active dispatching bases over any period, from small monthly summaries.

Each base gets a lasting number. A month's summary is a set of bitmaps, one bit per base,
so the bases of a period are the bits set in any of its months. Trips are only read for the
months that a delivery brings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline import tables
from meterline.functions import columns as C
from meterline.operators.relational import bounded_broadcast
from meterline.session import run_folder
from meterline.sinks.versions import VersionedFiles

NUMBERS = "kind string, base string, number long"
SUMMARIES = "source_month string, bucket long, bases binary, trips long"


class BasePeriods:
    """The numbers of all bases and the summaries of all months, kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        numbers, summaries = map(T.StructType.fromDDL, (NUMBERS, SUMMARIES))
        self.numbers = VersionedFiles(spark, f"{root}/numbers", numbers, "kind")
        self.summaries = VersionedFiles(spark, f"{root}/summaries", summaries, "source_month")

    def update(self, trips: DataFrame) -> None:
        """Take in whole delivered months, replacing the summaries of just these months.

        ``trips`` have ``dispatching_base_num`` and ``source_file``. Rows without a base
        count as trips only.
        """
        month = C.file_month("source_file").alias("source_month")
        counted = trips.groupBy(month, F.col("dispatching_base_num").alias("base")).agg(F.count(F.lit(1)).alias("n"))
        known = self.numbers.read()
        new = counted.select("base").where("base IS NOT NULL").distinct().join(known, "base", "left_anti")
        next_number = (known.agg(F.max("number")).first()[0] or 0) + 1
        self.numbers.add(new.select(
            F.lit("base").alias("kind"), "base", (F.monotonically_increasing_id() + next_number).alias("number")
        ))
        numbered = counted.join(bounded_broadcast(self.numbers.read().drop("kind")), "base", "left")
        summaries = numbered.groupBy("source_month", F.bitmap_bucket_number("number").alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bases"), F.sum("n").alias("trips")
        )
        self.summaries.replace(summaries, counted.select("source_month"))

    def periods(self) -> DataFrame:
        """``first_month, last_month, trips, bases`` of every period between two stored months."""
        summaries = self.summaries.read().where("source_month IS NOT NULL")
        months = F.array(*[F.lit(r[0]) for r in summaries.select("source_month").distinct().collect()])
        own = F.col("source_month")
        firsts = summaries.withColumn("first_month", F.explode(F.filter(months, lambda m: m <= own)))
        both = firsts.withColumn("last_month", F.explode(F.filter(months, lambda m: m >= own)))
        merged = both.groupBy("first_month", "last_month", "bucket").agg(
            F.bitmap_or_agg("bases").alias("bases"), F.sum("trips").alias("trips")
        )
        return merged.groupBy("first_month", "last_month").agg(
            F.sum("trips").alias("trips"), F.sum(F.bitmap_count("bases")).alias("bases")
        )


def run_distinct_bases_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """How many bases were active in any span of months, without counting trips again."""
    periods = BasePeriods(spark, run_folder(spark, "base_periods"))
    periods.update(tables.trips(spark, folder, "fhv"))
    return periods.periods()


DISTINCT_BASES_ANY_PERIOD_SQL = """
WITH t AS (SELECT regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) AS m, dispatching_base_num AS base FROM fhv_trips),
months AS (SELECT DISTINCT m FROM t)
SELECT f.m AS first_month, l.m AS last_month, count(*) AS trips, count(DISTINCT base) AS bases
FROM months f JOIN months l ON f.m <= l.m JOIN t ON t.m BETWEEN f.m AND l.m
GROUP BY ALL
"""
