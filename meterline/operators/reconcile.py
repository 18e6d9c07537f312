"""Comparing what was delivered with what is stored, copies counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def differing_rows(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct rows that one side holds more often, with ``side`` and ``copies``.

    ``side`` is ``missing`` for copies delivered beyond those stored, ``extra`` for the
    opposite. NULLs count as equal. Both frames have the same columns.
    """
    columns = delivered.columns
    sides = delivered.withColumn("__n", F.lit(1)).unionByName(stored.withColumn("__n", F.lit(-1)))
    beyond = sides.groupBy(*columns).agg(F.sum("__n").alias("__n")).where("__n <> 0")
    side = F.when(F.col("__n") > 0, "missing").otherwise("extra")
    return beyond.select(*columns, side.alias("side"), F.abs("__n").alias("copies"))


def reconcile(delivered: DataFrame, stored: DataFrame, by: str, differences: str) -> DataFrame:
    """Per value of ``by``: rows delivered and stored, copies missing and extra, and a status.

    The differing rows are kept as Parquet under ``differences``, a folder that does not
    exist yet.
    """
    differing_rows(delivered, stored).write.parquet(differences)
    kept = delivered.sparkSession.read.parquet(differences)
    zero = F.lit(0).cast("long")
    counts = [
        delivered.groupBy(by).agg(F.count(F.lit(1)).alias("n_delivered")).select(by, "n_delivered", zero.alias("n_stored")),
        stored.groupBy(by).agg(F.count(F.lit(1)).alias("n_stored")).select(by, zero.alias("n_delivered"), "n_stored"),
    ]
    sums = counts[0].union(counts[1]).groupBy(by).agg(F.sum("n_delivered").alias("n_delivered"), F.sum("n_stored").alias("n_stored"))
    beyond = kept.groupBy(F.col(by).alias("__by")).agg(
        F.sum(F.when(F.col("side") == "missing", F.col("copies"))).alias("n_missing"),
        F.sum(F.when(F.col("side") == "extra", F.col("copies"))).alias("n_extra"),
    )
    return sums.join(beyond, F.col(by).eqNullSafe(F.col("__by")), "left").drop("__by").fillna(
        0, ["n_missing", "n_extra"]
    ).withColumn("status", F.when(F.col("n_missing") + F.col("n_extra") == 0, "same").otherwise("differs"))
