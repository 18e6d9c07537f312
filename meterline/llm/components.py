"""Connected components of links between documents, at any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.session import run_folder


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``root`` (the smallest id reachable, itself included) of every linked id.

    ``links`` has two long columns, ``a`` and ``b``; direction, repeats and self-links do not
    matter, rows with a NULL are ignored. Alternating star contraction: each id's neighbours
    are tied to the smallest of them until nothing changes, in a number of rounds that grows
    with the logarithm of the longest chain. Each round is stored in the work folder, so a
    lost executor costs one round; nothing but counts comes to the driver.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")
    links = links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()
    state, turn = None, 0
    while True:
        links.write.parquet(f"{folder}/{turn}")
        links = spark.read.parquet(f"{folder}/{turn}")
        now = tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == state or not now[0]:
            break
        state, turn = now, turn + 1
        # Tie larger neighbours to the smallest neighbour, then smaller ones likewise.
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        larger = both.join(least, "a").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "least").alias("b")
        ).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        links = larger.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("l")
        ).select("l.*").where("a <> b").distinct()
    roots = links.select(F.col("a").alias("id"), F.col("b").alias("root"))
    return roots.union(roots.select("root", "root")).distinct()
