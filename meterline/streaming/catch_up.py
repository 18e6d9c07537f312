"""Incremental load of landed files: each file once, across stops and restarts.

The stream watches the landing folder for new files (a file listing: file
contents are not streamed) and, per micro-batch, loads the new files'
lines into the lake under their file month and records each file in a
manifest. Both writes go to a folder named by the batch id and replace it,
so a batch that is re-run after a failure rewrites the same output instead
of adding to it. A path already in the manifest from an earlier batch is
ignored, so a later delivery under the same name is never loaded twice.
Progress lives in the checkpoint folder; a restart resumes from it.
"""

from __future__ import annotations

import re
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions import columns as C
from meterline.operators.relational import bounded_broadcast
from meterline.plans.loads import read_lines
from meterline.session import few_listing_tasks, unsorted_partitions
from meterline.streaming.batches import (
    BATCH, latest_snapshot, read_batches, read_or_none, should_compact, write_snapshot,
)

# Columns of a file listing (the contents column is never read).
LISTING_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# New files that one batch takes, together. Each batch costs seconds of its own, so many small
# files must not mean many batches.
BATCH_BYTES = 1 << 30


def _relative(path_col: str, root: str):
    prefix = urlparse(root).path.rstrip("/") + "/"
    return F.regexp_extract(path_col, re.escape(prefix) + "(.*)$", 1)


def _plain(path: str):
    """A scanned file's path as a listing writes it: not URL-encoded, one slash after ``file:``."""
    decoded = F.url_decode(F.replace(F.col(path), F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, "^file:/+", "file:/")


def _first_batch(spark: SparkSession, lake_root: str, dataset: str, checkpoint: str) -> int:
    """Number of the checkpoint's first batch in the lake.

    A new checkpoint counts its batches from 0 again; they must not take the folders that
    batches of an earlier one filled. The number is stored with the checkpoint.
    """
    path = f"{checkpoint.rstrip('/')}/first_batch"
    stored = read_or_none(spark, path, "text")
    if stored is None:
        manifest = read_manifest(spark, lake_root, dataset)
        is_new = read_or_none(spark, f"{checkpoint.rstrip('/')}/offsets", "text") is None
        last = manifest.agg(F.max(BATCH)).first()[0] if manifest is not None and is_new else None
        first = 0 if last is None else int(last) + 1
        spark.createDataFrame([(str(first),)], "value string").write.text(path)
        return first
    return int(stored.first()[0])


def _manifest_root(lake_root: str, dataset: str) -> str:
    return f"{lake_root.rstrip('/')}/_manifest/{dataset}"


def read_manifest(spark: SparkSession, lake_root: str, dataset: str) -> DataFrame | None:
    """Files loaded so far: ``file_path, landed_at, source_month, n_rows, batch_id``.

    Read from the latest manifest snapshot and the batch folders after it.
    """
    return read_batches(spark, _manifest_root(lake_root, dataset))


def _load_batch(spark: SparkSession, files: DataFrame, batch_id: int, landing: str,
                lake_root: str, dataset: str) -> None:
    root = lake_root.rstrip("/")
    files = files.select(
        "path", _relative("path", landing).alias("file_path"),
        C.utc_wall_clock("modificationTime").alias("landed_at"),
    )
    earlier = read_manifest(spark, lake_root, dataset)
    if earlier is not None:
        seen = earlier.filter(F.col(BATCH) < batch_id).select("file_path").distinct()
        files = files.join(bounded_broadcast(seen), "file_path", "left_anti")
    new = files.collect()
    lines_out = f"{root}/{dataset}_lines/{BATCH}={batch_id}"
    manifest_out = f"{root}/_manifest/{dataset}/{BATCH}={batch_id}"
    if not new:
        spark.createDataFrame(
            [], "file_path string, landed_at timestamp_ntz, source_month string, n_rows bigint"
        ).write.mode("overwrite").parquet(manifest_out)
        return
    by_path = spark.createDataFrame(
        [(re.sub("^file:/+", "file:/", r.path), r.file_path, r.landed_at) for r in new],
        "path string, file_path string, landed_at timestamp_ntz",
    )
    lines = read_lines(spark, [r.path for r in new])
    text = F.regexp_replace("text", r"\r$", "")
    data = lines.select(_plain("file").alias("file"), "line_number", text.alias("line")).filter(
        (F.col("line_number") > 1) & (F.col("line") != "")
    )
    data = data.join(bounded_broadcast(by_path.withColumnRenamed("path", "file")), "file")
    data = data.select(
        "file_path", "line_number", "line", "landed_at",
        C.file_month(F.substring_index("file_path", "/", -1)).alias("source_month"),
    )
    with unsorted_partitions(spark):
        data.write.mode("overwrite").partitionBy("source_month").parquet(lines_out)
    # A batch of header-only files leaves no data file to take a schema from.
    written = spark.read.schema("file_path string").parquet(lines_out).groupBy("file_path").agg(F.count(F.lit(1)).alias("n_rows"))
    manifest = by_path.join(written, "file_path", "left").select(
        "file_path", "landed_at",
        C.file_month(F.substring_index("file_path", "/", -1)).alias("source_month"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
    )
    empty = {r.file_path for r in manifest.filter("n_rows = 0").select("file_path").collect()}
    unread = [r.path for r in new if r.file_path in empty]
    if unread and read_lines(spark, unread).filter(
        (F.col("line_number") > 1) & (F.regexp_replace("text", r"\r$", "") != "")
    ).head(1):
        raise RuntimeError(f"data lines of these files did not reach the lake: {unread}")
    manifest.write.mode("overwrite").parquet(manifest_out)


def catch_up(
    spark: SparkSession,
    landing: str,
    lake_root: str,
    checkpoint: str,
    dataset: str = "fhv",
    max_files_per_trigger: int | None = None,
    compact_every: int = 50,
) -> DataFrame:
    """Load every landed ``<dataset>_tripdata_*.csv`` not loaded before, then stop.

    Runs the stream until the files present now are processed (a scheduled
    run); call it again later to pick up new deliveries. Returns the
    manifest: one row per loaded file with the time it landed (its
    modification time), its file month and its number of data lines.
    A batch takes about ``BATCH_BYTES`` of new files, or ``max_files_per_trigger`` files if given.
    Once ``compact_every`` batches have accumulated since the last manifest
    snapshot, the manifest is folded into a new one.
    """
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    files = (
        spark.readStream.format("binaryFile")
        .schema(LISTING_SCHEMA)
        .option("pathGlobFilter", f"{dataset}_tripdata_*.csv")
        .option("recursiveFileLookup", "true")
        .option(*limit)
        .load(landing)
        .select("path", "modificationTime")
    )
    first = _first_batch(spark, lake_root, dataset, checkpoint)
    with few_listing_tasks(spark):
        query = (
            files.writeStream.foreachBatch(
                lambda df, batch_id: _load_batch(spark, df, first + batch_id, landing, lake_root, dataset)
            )
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    progress = query.lastProgress
    root = _manifest_root(lake_root, dataset)
    if should_compact(spark, root, first + progress["batchId"] if progress else None, compact_every):
        current = read_manifest(spark, lake_root, dataset)
        upto = current.agg(F.max(BATCH)).first()[0]
        if upto is not None and latest_snapshot(spark, root)[0] < upto:
            write_snapshot(current, root, upto)
    manifest = read_manifest(spark, lake_root, dataset)
    if manifest is None:
        return spark.createDataFrame(
            [], "file_path string, landed_at timestamp_ntz, source_month string, n_rows bigint"
        )
    return manifest.select("file_path", "landed_at", "source_month", "n_rows")


def read_loaded_lines(spark: SparkSession, lake_root: str, dataset: str = "fhv") -> DataFrame:
    """Lines loaded into the lake by :func:`catch_up`, with batch and file month."""
    return spark.read.parquet(f"{lake_root.rstrip('/')}/{dataset}_lines")
