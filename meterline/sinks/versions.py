"""Tables kept as a versioned list of files, each file holding rows of one group.

A group is what is replaced as a whole: a delivered file, a month. Every change writes new
data files first and then one small file that lists all files of the new version. Readers
take the newest list, so they see the table before or after a change, never in between, and
a change that stops half-way leaves no trace in what they read. Files of older versions are
left in place for readers that still use them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.operators.relational import bounded_broadcast
from meterline.session import unsorted_partitions

DEFAULT_FILE_BYTES = 256 << 20


class VersionedFiles:
    """Rows of ``schema`` under ``root``, grouped by the column ``group`` (text)."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, group: str):
        self.spark, self.root, self.schema, self.group = spark, root.rstrip("/"), schema, group
        self.listed = T.StructType.fromDDL("group_value string, path string, bytes long")

    # --- reading ---------------------------------------------------------------------

    def version(self) -> int:
        """Number of the newest complete version; 0 before the first."""
        lists = self.spark.read.format("binaryFile").options(
            pathGlobFilter="*.parquet", recursiveFileLookup="true"
        )
        try:
            paths = lists.load(f"{self.root}/versions").select("path")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return 0
            raise
        number = F.regexp_extract("path", r"/versions/(\d+)/[^/]+$", 1).cast("long")
        return paths.agg(F.max(number)).first()[0] or 0

    def files(self) -> DataFrame:
        """``group_value, path, bytes`` of every file of the newest version."""
        version = self.version()
        if not version:
            return self.spark.createDataFrame([], self.listed)
        return self.spark.read.schema(self.listed).parquet(self._list(version))

    def read(self) -> DataFrame:
        """All rows of the newest version; later changes do not touch what was read."""
        return self._rows(self.files())

    def _list(self, version: int) -> str:
        return f"{self.root}/versions/{version:012d}"

    def _rows(self, files: DataFrame) -> DataFrame:
        paths = [r.path for r in files.select("path").collect()]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    # --- writing ---------------------------------------------------------------------

    def _write(self, rows: DataFrame, *parts: str) -> DataFrame:
        """Write data files that no version lists yet; returns them as ``files`` does."""
        path = f"{self.root}/data/{uuid.uuid4().hex}"
        # Hexadecimal after a letter: a folder name that is text for any value.
        key = F.concat(F.lit("g"), F.hex(F.encode(F.col(self.group).cast("string"), "utf-8")))
        keyed = rows.select(*self.schema.names, *parts, key.alias("group_key"))
        with unsorted_partitions(self.spark):
            keyed.write.partitionBy("group_key", *parts).parquet(path)
        found = self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
        if "group_key" not in found.columns:  # no rows, no folders
            return self.spark.createDataFrame([], self.listed)
        value = F.decode(F.unhex(F.substring("group_key", 2, 1 << 30)), "utf-8")
        return found.select(value.alias("group_value"), "path", F.col("length").alias("bytes"))

    def _commit(self, version: int, files: DataFrame) -> None:
        """Make ``files`` the next version. Fails if someone else has made one meanwhile."""
        files.select(*self.listed.names).repartition(1).write.mode("errorifexists").parquet(self._list(version + 1))

    def add(self, rows: DataFrame) -> None:
        """Add rows to their groups."""
        version = self.version()
        self._commit(version, self.files().unionByName(self._write(rows)))

    def replace(self, rows: DataFrame, groups: DataFrame) -> None:
        """Put ``rows`` in place of all rows of ``groups`` (one column of group values).

        A group without new rows ends empty. Files of other groups are not read or written.
        """
        version = self.version()
        replaced = groups.toDF("replaced").distinct()
        kept = self.files().join(
            replaced, F.col("group_value").eqNullSafe(F.col("replaced")), "left_anti"
        )
        self._commit(version, kept.unionByName(self._write(rows)))

    def compact(self, file_bytes: int = DEFAULT_FILE_BYTES) -> DataFrame:
        """Merge the small files of each group into files of about ``file_bytes``.

        Files of at least half that size stay as they are. Returns ``group_value``,
        ``files_before`` and ``files_after``; where nothing is left to merge, nothing is
        written.
        """
        before = self.files().groupBy("group_value").agg(F.count(F.lit(1)).alias("files_before"))
        before = self.spark.createDataFrame(before.collect(), before.schema)
        while self._merge_small(file_bytes):
            pass
        after = self.files().groupBy(F.col("group_value").alias("same")).agg(F.count(F.lit(1)).alias("files_after"))
        return before.join(after, F.col("group_value").eqNullSafe(F.col("same"))).drop("same")

    def _merge_small(self, file_bytes: int) -> bool:
        version, files = self.version(), self.files()
        in_order = Window.partitionBy("group_value").orderBy("path")
        earlier = F.sum("bytes").over(in_order) - F.col("bytes")
        small = files.where(F.col("bytes") < file_bytes / 2).withColumn(
            "merged_part", F.floor(earlier / file_bytes)
        )
        mates = F.count(F.lit(1)).over(Window.partitionBy("group_value", "merged_part"))
        merged = small.withColumn("mates", mates).where("mates > 1").drop("mates")
        if merged.isEmpty():
            return False
        # A file's name is unique within its group, whatever its path looks like.
        # Each merged file is numbered, so that a task of its own writes it.
        number = F.dense_rank().over(Window.orderBy("group_value", "merged_part")) - 1
        parts = merged.select(
            "group_value", F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"), "merged_part",
            number.alias("merged_file"),
        )
        rows = self._rows(merged).select("*", F.col("_metadata.file_name").alias("own_file"))
        own = F.col(self.group).cast("string").eqNullSafe(F.col("group_value"))
        placed = rows.join(bounded_broadcast(parts), own & (F.col("own_file") == F.col("file_name")))
        n_files = merged.select("group_value", "merged_part").distinct().count()
        written = self._write(placed.repartitionById(n_files, "merged_file"), "merged_part")
        kept = files.join(merged.select("path"), "path", "left_anti")
        self._commit(version, kept.unionByName(written))
        return True
