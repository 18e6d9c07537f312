"""Near-duplicate documents: an exact Jaccard join on word shingles.

Equal shingle sets are joined first and go on as one. The others are gathered into
groups that could hold similar sets, and each group is searched with its own inverted
lists: a similar document must occur in at least T of the lists of a document's
shingles, so all but the longest T - 1 lists are merged with a heap, and the documents
met there are probed in the long lists by binary search until they reach the overlap or
cannot any more (DivideSkip).
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.components import connected_components
from meterline.llm.texts import Remembered, documents, whole_text
from meterline.session import run_folder

BAND_ROWS = 5  # minimum hashes that must agree for two sets to be compared
MISSED = 1e-9  # accepted chance that a pair right at the threshold is never compared
GROUP_SHINGLES = 400_000  # shingles of a block; larger groups are searched block by block
_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(Remembered):
    """64-bit hash per word, remembered."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


@lru_cache(maxsize=1)
def _word_hashes() -> WordHashes:
    return WordHashes(entry_bytes=140)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str, width: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``width`` words, with A-Z in lower case.

    A text of fewer words has its whole word sequence as its only shingle.
    """
    words = text.encode("utf-8").lower().split()  # splits at ASCII white space alone
    hashes = np.fromiter(map(_word_hashes().open().__getitem__, words), np.uint64, len(words))
    if not len(hashes):
        return hashes
    used = min(width, len(hashes))
    runs = np.full(len(hashes) - used + 1, used, np.uint64)
    for i in range(used):
        runs = _mixed(runs + hashes[i : len(hashes) - used + 1 + i])
    return np.unique(runs)


def band_count(threshold: float) -> int:
    """Bands that leave a pair at the threshold uncompared with chance ``MISSED`` at most."""
    return math.ceil(math.log(MISSED) / math.log(1 - threshold**BAND_ROWS))


@lru_cache(maxsize=4)
def _multipliers(bands: int) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(7)
    size = bands * BAND_ROWS
    factors = draw.integers(0, 1 << 31, (size, 1), np.uint32) * np.uint32(2) + np.uint32(1)
    return factors, draw.integers(0, 1 << 32, (size, 1), np.uint32)


def band_keys(shingles: np.ndarray, bands: int) -> np.ndarray:
    """One key per band, each from ``BAND_ROWS`` minimum hashes of the whole set."""
    factors, masks = _multipliers(bands)
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 2048):
        part = (values[at : at + 2048] ^ masks) * factors
        least = np.minimum(least, part.min(axis=1))
    keys = np.arange(bands, dtype=np.uint64)
    for column in least.reshape(bands, BAND_ROWS).T:
        keys = _mixed(keys + column)
    return keys.view(np.int64)


def describe_sets(docs: DataFrame, width: int, threshold: float, key: str, text: str) -> DataFrame:
    """``id``, ``n_shingles``, ``print_a`` and ``print_b`` (128 bits that tell sets apart), ``bands``."""
    bands = band_count(threshold)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, keys = [], [], []
            for body in batch.column(1).to_pylist():
                shingles = shingle_set(body, width)
                sizes.append(len(shingles))
                mixed = _mixed(shingles)
                prints.append((mixed.sum(dtype=np.uint64), _mixed(mixed).sum(dtype=np.uint64)))
                keys.append(band_keys(shingles, bands) if len(shingles) else np.zeros(bands, np.int64))
            prints = np.array(prints, np.uint64).view(np.int64).reshape(-1, 2)
            offsets = pa.array(np.arange(len(keys) + 1) * bands, pa.int32())
            flat = pa.array(np.concatenate(keys) if keys else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_pydict({
                "id": batch.column(0), "n_shingles": pa.array(sizes, pa.int64()),
                "print_a": pa.array(prints[:, 0]), "print_b": pa.array(prints[:, 1]),
                "bands": pa.ListArray.from_arrays(offsets, flat),
            })

    return docs.select(F.col(key).cast("long").alias("id"), whole_text(text).alias("body")).mapInArrow(
        describe, "id long, n_shingles long, print_a long, print_b long, bands array<long>"
    )


class Group:
    """Inverted lists over the shingle sets of one group, and the links found in it."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        shingles = np.concatenate(sets)
        order = np.lexsort((owners, shingles))
        shingles, owners = shingles[order], owners[order]
        starts = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))
        self.shingles = shingles[starts]
        self.lengths = np.diff(np.append(starts, len(shingles)))
        self.starts, self.owners = starts, owners.tolist()
        self.parent = list(range(len(sets)))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def needed(self, a: int, b: int) -> int:
        """Least overlap of similar sets of sizes ``a`` and ``b``."""
        return -(-self.percent * (a + b) // (100 + self.percent))

    def search(self, i: int) -> None:
        """Join document ``i`` with every similar one that is not joined to it yet."""
        size = len(self.sets[i])
        least = -(-self.percent * size // 100)
        lists = np.searchsorted(self.shingles, self.sets[i])
        lists = lists[np.argsort(self.lengths[lists], kind="stable")]
        spans = list(zip(self.starts[lists].tolist(), (self.starts + self.lengths)[lists].tolist()))
        # With T - 1 lists set aside, a similar document still occurs in one of the others.
        short, long = spans[: size - least + 1], spans[size - least + 1 :][::-1]
        merged = heapq.merge(*(self.owners[a:b] for a, b in short if b - a > 1))
        for other, met in groupby(merged):
            if self.root(other) == self.root(i):
                continue
            missing = self.needed(size, len(self.sets[other])) - sum(1 for _ in met)
            left = len(long)
            for a, b in long:
                if missing <= 0 or missing > left:
                    break
                left -= 1
                at = bisect_left(self.owners, other, a, b)
                missing -= at < b and self.owners[at] == other
            if missing <= 0:
                self.parent[self.root(other)] = self.root(i)

    def join(self) -> list[int]:
        """Root of every document once all links count.

        Starts with the document whose shingles are the most common. Documents already in
        the largest part need no search: any other that is like them will find them.
        """
        common = [
            self.lengths[np.searchsorted(self.shingles, s)].mean() for s in self.sets
        ]
        order = sorted(range(len(self.sets)), key=lambda i: -common[i])
        for i in order:
            if i == order[0] or self.root(i) != self.root(order[0]):
                self.search(i)
        return [self.root(i) for i in range(len(self.sets))]


def search_groups(members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` inside each ``part`` (a text) of ``members`` (``part``, ``id``, ``body``)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        links: list[tuple[int, int]] = []
        for _, part in groupby(rows, lambda row: row[0]):
            ids, sets = [], []
            for _, own, body in part:
                ids.append(own)
                sets.append(shingle_set(body, width))
            if len(ids) > 1:
                roots = Group(sets, percent).join()
                links += [(ids[i], ids[root]) for i, root in enumerate(roots) if i != root]
        a, b = zip(*links) if links else ((), ())
        yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return members.repartition("part").sortWithinPartitions("part").mapInArrow(search, "a long, b long")


def link_similar(
    docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns ``id``, ``n_shingles`` and ``component_id`` (the smallest id reachable by links,
    itself included), one row per input row. NULL, empty and wordless texts have no shingles
    and stay alone; rows that share an id count as one document; NULL ids stay NULL and
    alone; other columns are left out. Overlaps are exact but for 64-bit hashing, and a pair
    right at the threshold goes uncompared with a chance of ``MISSED``.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "similar")
    describe_sets(docs, width, percent / 100, key, text).write.parquet(f"{folder}/sets")
    described = spark.read.parquet(f"{folder}/sets")
    prints = ["print_a", "print_b", "n_shingles"]
    chosen = described.where("n_shingles > 0 AND id IS NOT NULL")
    # Equal sets: all but the smallest id are linked to it and searched no further.
    first = chosen.groupBy(*prints).agg(F.min("id").alias("first"))
    copies = chosen.select("id", *prints).join(first, prints)
    copies.select("id", "first", "n_shingles").write.parquet(f"{folder}/firsts")
    firsts = spark.read.parquet(f"{folder}/firsts")

    alone = firsts.where("id = first").select("id").distinct()
    keys = chosen.select("id", F.explode("bands").alias("band")).join(alone, "id", "left_semi")
    groups = keys.groupBy("band").agg(F.min("id").alias("b"), F.max("id").alias("z")).where("b < z")
    near = connected_components(keys.join(groups, "band").select(F.col("id").alias("a"), "b"))

    # Large groups are cut into blocks, and every pair of blocks is searched.
    sized = near.join(firsts.where("id = first").groupBy("id").agg(F.max("n_shingles").alias("n")), "id")
    blocks = sized.groupBy("root").agg(F.ceil(F.sum("n") / GROUP_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = sized.join(blocks, "root").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    ).where("blocks = 1 OR own <> other").select(
        "id", F.concat_ws(" ", "root", F.least("own", "other"), F.greatest("own", "other")).alias("part")
    )
    bodies = docs.select(F.col(key).cast("long").alias("id"), whole_text(text).alias("body"))
    found = search_groups(bodies.join(placed, "id").select("part", "id", "body"), width, percent)
    linked = connected_components(found)

    roots = firsts.select("id", "first").distinct().join(
        linked.select(F.col("id").alias("first"), "root"), "first", "left"
    ).groupBy("id").agg(F.min(F.coalesce("root", "first")).alias("root"))
    return described.select("id", "n_shingles").join(roots, "id", "left").select(
        "id", "n_shingles", F.coalesce("root", "id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row, all columns unchanged, of each group of near duplicates: that of the smallest id.

    Rows are told apart by id and text together, so that rows without an id, and different
    texts under one id, are compared like all others. Of rows equal in both one stays.
    """
    own = F.xxhash64(F.col(key), whole_text(text)).alias("own")
    held = docs.select(F.struct("*").alias("row"), own, F.col(text).alias("body"))
    linked = link_similar(held, key="own", text="body").groupBy(F.col("id").alias("own")).agg(
        F.min("component_id").alias("component_id"), F.count(F.lit(1)).alias("copies")
    )
    folder = run_folder(docs.sparkSession, "kept")
    ids = docs.select(own, F.col(key).alias("id")).distinct()
    linked.join(ids, "own").write.parquet(f"{folder}/members")
    members = docs.sparkSession.read.parquet(f"{folder}/members")
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "own")
    first = members.groupBy("component_id").agg(F.min(order).alias("first")).select("first.own")
    left = held.join(members.join(first, "own", "left_anti").select("own"), "own", "left_anti")
    repeated = members.where("copies > 1").select("own")
    once = left.join(repeated, "own", "left_semi").dropDuplicates(["own"])
    return left.join(repeated, "own", "left_anti").union(once).select("row.*")


def run_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find which stored documents are near copies of each other, so that one of each can stay."""
    linked = link_similar(documents(spark, folder), width=4, percent=85)
    return linked.withColumnRenamed("id", "doc_id")
