"""Lines that occur in many documents, dropped from all but the last of them.

Which lines a corpus holds is kept as levelled sorted runs: tables of line hashes, bucketed
and sorted by hash, each with the number of documents and the largest document id seen.
Every new batch of documents is merge-joined with the runs: lines whose outcome the runs
already settle are left out, the rest become a run of their own. Once a level holds
two runs they are merged into one run of the next level, so a batch only ever meets a few
runs, and old ones are rarely rewritten. Built-in functions only.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.texts import documents, whole_text
from meterline.session import run_folder

LEAST_DOCUMENTS = 3  # that hold a line before it counts as boilerplate
LEAST_LENGTH = 20  # code points of a line's key; shorter lines always stay
BATCHES = 4  # in which a whole table is added
WHITE_SPACE = " \t\n\x0b\x0c\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HASH = ["hash_a", "hash_b"]


def line_keys(text: Column) -> Column:
    """The key of each line: A-Z in lower case, no ASCII white space at either end."""
    is_ascii = F.octet_length(text) == F.char_length(text)
    lowered = F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, CAPITALS, CAPITALS.lower()))
    return F.transform(F.split(lowered, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))


def _hashes(line: str) -> list[Column]:
    """128 bits that stand for a line."""
    return [F.xxhash64(line).alias(HASH[0]), F.xxhash64(F.lit(1), line).alias(HASH[1])]


class LineRuns:
    """The line hashes of all batches added so far.

    Each run is a table of the session's catalog, stored in ``folder``, with ``hash_a``,
    ``hash_b``, ``n_documents`` (exact up to ``least_documents``) and ``last_id``.
    """

    def __init__(self, spark: SparkSession, folder: str, least_documents: int = LEAST_DOCUMENTS):
        self.spark, self.folder, self.least_documents = spark, folder, least_documents
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]

    def _store(self, run: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        run.write.bucketBy(self.buckets, *HASH).sortBy(*HASH).option("path", f"{self.folder}/{name}").saveAsTable(name)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(name)
        if len(self.levels[level]) == 2:
            merged, self.levels[level] = self.levels[level], []
            self._store(self._merge(merged), level + 1)
            self._forget(merged)

    def _merge(self, names: list[str]) -> DataFrame:
        """One run from several; those of a pair are merged bucket by bucket, unshuffled."""

        def pair(left: DataFrame, right: DataFrame) -> DataFrame:
            right = right.withColumnsRenamed({"n_documents": "n", "last_id": "last"})
            return left.join(right, HASH, "full").select(
                *HASH,
                (F.coalesce("n_documents", F.lit(0)) + F.coalesce("n", F.lit(0))).alias("n_documents"),
                F.greatest("last_id", "last").alias("last_id"),
            )

        return reduce(pair, map(self.spark.table, names))

    def _forget(self, names: list[str]) -> None:
        """Take runs that were merged out of the catalog; their files stay."""
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")

    def add(self, lines: DataFrame) -> None:
        """Add a batch: ``id`` and hashes of each document's distinct lines.

        A document must be in one batch only. Lines known from enough documents, one of
        them with an id as large as any in the batch, have nothing to add.
        """
        new = lines.groupBy(*HASH).agg(F.count(F.lit(1)).alias("n_documents"), F.max("id").alias("last_id"))
        for name in (name for level in self.levels for name in level):
            known = self.spark.table(name).where(F.col("n_documents") >= self.least_documents).select(
                *HASH, F.col("last_id").alias("known_last")
            )
            settled = [new[h] == known[h] for h in HASH] + [
                F.col("last_id").isNull() | (F.col("known_last") >= F.col("last_id"))
            ]
            new = new.join(known, settled, "left_anti")
        self._store(new, 0)

    def repeated(self) -> DataFrame:
        """Lines that at least ``least_documents`` documents hold, with the largest id."""
        return self._merge([name for level in self.levels for name in level]).where(
            F.col("n_documents") >= self.least_documents
        )

    def close(self) -> None:
        """Take all runs out of the catalog."""
        for level in self.levels:
            self._forget(level)
        self.levels = [[]]


def _batches(docs: DataFrame, key: str, batches: int) -> list[Column]:
    """Conditions that cut a table into ranges of ids, those with the largest ids first."""
    at = [i / batches for i in range(1, batches)]
    cuts = docs.select(F.percentile_approx(key, at, 1000).alias("cuts")).first().cuts
    cuts = sorted(set(cuts or []), reverse=True)
    above = [F.col(key) > cut for cut in cuts]
    rest = [F.lit(True)] + [F.col(key) <= cut for cut in cuts]
    last = F.col(key).isNull() | rest[-1]
    return [a & r for a, r in zip(above, rest)] + [last]


def drop_repeated_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text",
    least_documents: int = LEAST_DOCUMENTS, least_length: int = LEAST_LENGTH, batches: int = BATCHES,
) -> DataFrame:
    """Drop the lines that many documents share from all but the document of largest id.

    Returns all columns, ``text`` with the lines that stay (unchanged, joined by newlines),
    and ``n_lines`` (before dropping) and ``n_dropped``, which replace columns of the same
    names. Lines are equal when their keys are; keys shorter than ``least_length`` code
    points never count. Every row counts as one document: rows that share an id keep or lose
    a line together. ``key`` is a number; rows without one lose each shared line that any row
    with an id holds. NULL texts stay NULL and count as one empty line. An empty table gives
    no rows.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "lines")
    body = docs.select(F.col(key).alias("id"), whole_text(text).alias("body"))
    long_enough = F.char_length("line") >= least_length
    runs = LineRuns(spark, folder, least_documents)
    for batch in _batches(body, "id", batches):
        keys = body.where(batch).select("id", F.explode(F.array_distinct(line_keys(F.col("body")))).alias("line"))
        runs.add(keys.where(long_enough).select("id", *_hashes("line")))
    runs.repeated().write.parquet(f"{folder}/repeated")
    runs.close()

    own = F.xxhash64("body").alias("own")
    placed = body.select("id", own, F.posexplode(line_keys(F.col("body"))).alias("place", "line")).where(long_enough)
    repeated = spark.read.parquet(f"{folder}/repeated")
    dropped = placed.select("id", "own", "place", *_hashes("line")).join(repeated, HASH).where(
        (F.col("id") < F.col("last_id")) | (F.col("id").isNull() & F.col("last_id").isNotNull())
    ).groupBy(F.col("id").alias("of_id"), F.col("own").alias("of_own")).agg(F.collect_set("place").alias("dropped"))

    held = docs.select(F.struct("*").alias("row"), F.col(key).alias("id"), F.col(text).alias("body"))
    same = F.col("id").eqNullSafe(F.col("of_id")) & (F.xxhash64(whole_text("body")) == F.col("of_own"))
    lines = F.split(F.col("body"), "\n")
    places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
    kept = F.array_join(F.transform(places, lambda place: F.get(lines, place)), "\n")
    others = [F.col("row")[c].alias(c) for c in docs.columns if c not in (text, "n_lines", "n_dropped")]
    return held.join(dropped, same, "left").select(
        *others,
        F.when(F.col("dropped").isNull(), F.col("body")).otherwise(kept).alias(text),
        F.size(F.split(whole_text("body"), "\n")).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Rid the stored documents of menus, footers and notices that many of them share."""
    return drop_repeated_lines(documents(spark, folder)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(whole_text(), 256).alias("kept_sha256")
    )
