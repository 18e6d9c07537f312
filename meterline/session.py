"""Runtime settings and the shared work folder.

Only runtime SQL settings are touched, so the functions work on a session
that someone else built (a notebook, a cluster job, a test).
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Runtime settings the library relies on. Wall-clock timestamps are compared
# as stored, so the session zone only matters where file times (which are
# instants) are turned into wall-clock values; UTC keeps that a no-op.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the library expects and return the session."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


# So many files a task may hold open in :func:`unsorted_partitions`; it sorts what goes to others.
OPEN_FILES = 32


# So many tasks list the folders and files of a read in :func:`few_listing_tasks`.
LISTING_TASKS = 32


@contextmanager
def runtime_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a runtime setting within the context, then put back what was there."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def unsorted_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Within it, writes with ``partitionBy`` keep one file open per partition of a task's rows.

    Spark otherwise sorts all rows of a task by partition before it writes the first, which
    takes many times the memory of the files they come from.
    """
    return runtime_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES))


def few_listing_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Within it, reads of many named files look them up in a few tasks.

    Spark otherwise starts a task for every file, which takes longer than to read small ones.
    """
    return runtime_setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", str(LISTING_TASKS))


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    On a cluster it must be set, since executors on other machines have to
    see it. Only a ``local`` master without one gets a fresh folder of its
    own, which becomes the session's checkpoint folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="meterline-"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under the work folder for one run."""
    return f"{work_dir(spark)}/{purpose}/{uuid.uuid4().hex}"
