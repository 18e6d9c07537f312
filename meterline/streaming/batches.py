"""Per-batch output folders and their snapshots.

Streaming jobs here write each micro-batch's output to ``<root>/batch_id=N``
(replaced if that batch is re-run). Reading every such folder grows with the
number of batches, so a snapshot folder ``<root>/_snapshots/upto=N`` can
hold what the batches up to N add up to; readers take the latest snapshot
plus only the later batch folders (pruned by batch id). Nothing is deleted.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"
SNAPSHOTS = "_snapshots"


def read_or_none(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """Read Parquet (or a ``binaryFile`` listing of Parquet files) at ``path``;
    None when nothing has been written there yet."""
    try:
        reader = spark.read.format(fmt)
        if fmt == "binaryFile":
            reader = reader.option("pathGlobFilter", "*.parquet")
        return reader.load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def latest_snapshot(spark: SparkSession, root: str) -> tuple[int, DataFrame | None]:
    """The batch id the newest snapshot covers (-1 if none) and its rows."""
    listing = read_or_none(spark, f"{root.rstrip('/')}/{SNAPSHOTS}", "binaryFile")
    if listing is None:
        return -1, None
    upto = listing.agg(F.max("upto")).first()[0]
    if upto is None:
        return -1, None
    return int(upto), spark.read.parquet(f"{root.rstrip('/')}/{SNAPSHOTS}/upto={upto}")


def read_batches(spark: SparkSession, root: str) -> DataFrame | None:
    """Rows of the latest snapshot and of every later batch folder, with ``batch_id``."""
    batches = read_or_none(spark, root)
    upto, snapshot = latest_snapshot(spark, root)
    if batches is not None and snapshot is not None:
        return batches.filter(F.col(BATCH) > upto).unionByName(snapshot)
    return batches if batches is not None else snapshot


def write_snapshot(rows: DataFrame, root: str, upto: int) -> None:
    """Store ``rows`` (carrying ``batch_id``) as the snapshot covering batches up to ``upto``."""
    rows.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/{SNAPSHOTS}/upto={upto}")


def should_compact(spark: SparkSession, root: str, last_batch: int | None, every: int) -> bool:
    """True when ``every`` or more batches have been written since the last snapshot."""
    return last_batch is not None and last_batch - latest_snapshot(spark, root)[0] >= every
