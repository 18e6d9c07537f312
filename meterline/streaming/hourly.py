"""Running trips per pickup zone and hour while trip files stream in.

A stateful streaming aggregation in update mode: each micro-batch emits the
(zone, hour) groups it changed with their new running totals. There is no
watermark, so a late row still updates its hour; the state holds one entry
per (zone, hour), which is bounded by zones x hours, not by trips. State
lives in RocksDB under the checkpoint, so it can outgrow executor memory
and survives restarts.

Each batch's updates are written to a folder named by the batch id
(replaced if the batch is re-run), and the current answer is the latest
update of every group. :func:`compact_counts` folds the updates so far into
a snapshot, so reads do not grow with the number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions import columns as C
from meterline.streaming.batches import latest_snapshot, read_batches, should_compact, write_snapshot

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def hourly_counts(trips: DataFrame, pickup: str = "tpep_pickup_datetime",
                  zone: str = "PULocationID") -> DataFrame:
    """Trips per pickup zone and pickup hour (NULL zones form a group)."""
    hour = C.hour_start(pickup)
    return trips.filter(F.col(pickup).isNotNull()).groupBy(
        F.col(zone).alias(zone), hour.alias("hour_start")
    ).agg(F.count(F.lit(1)).alias("trips"))


def stream_hourly_pickups(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    compact_every: int = 50,
) -> DataFrame:
    """Process the Parquet trip files present in ``source`` (oldest first),
    keep running hourly counts, and return the current answer.

    After a run that leaves ``compact_every`` or more update batches since
    the last snapshot, the updates are folded into a new snapshot.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    trips = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .parquet(source)
    )

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch_id={batch_id}")

    query = (
        hourly_counts(trips).writeStream.outputMode("update")
        .foreachBatch(write_updates)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    progress = query.lastProgress
    if should_compact(spark, out, progress["batchId"] if progress else None, compact_every):
        compact_counts(spark, out)
    return current_counts(spark, out)


_EMPTY = "PULocationID bigint, hour_start timestamp_ntz, trips bigint"


def _winning_updates(spark: SparkSession, out: str, zone: str) -> DataFrame | None:
    updates = read_batches(spark, out)
    if updates is None:
        return None
    return updates.groupBy(zone, "hour_start").agg(
        F.max_by("trips", "batch_id").cast("long").alias("trips"),
        F.max("batch_id").alias("batch_id"),
    )


def current_counts(spark: SparkSession, out: str, zone: str = "PULocationID") -> DataFrame:
    """The latest running total of every (zone, hour) group.

    Reads the latest snapshot (see :func:`compact_counts`) and only the
    update folders written after it.
    """
    latest = _winning_updates(spark, out, zone)
    if latest is None:
        return spark.createDataFrame([], _EMPTY)
    return latest.select(zone, "hour_start", "trips")


def compact_counts(spark: SparkSession, out: str, zone: str = "PULocationID") -> int:
    """Write the current totals as a snapshot covering every batch so far.

    Returns the last batch id it covers (-1 when there is nothing yet).
    """
    latest = _winning_updates(spark, out, zone)
    if latest is None:
        return -1
    upto = latest.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return -1
    if latest_snapshot(spark, out)[0] < upto:
        write_snapshot(latest, out, upto)
    return int(upto)
