"""Benchmark decontamination: find test passages inside training documents.

Every run of ten words of a test item is a pattern. Documents are scanned with
Wu-Manber multi-pattern search over words: a table tells for each pair of neighbouring
words how far the scan may jump before a pattern could end, pairs that end a pattern
lead to a bucket of candidates, and a direct comparison confirms an occurrence. Most
word pairs occur in no pattern, so nine words in ten are never looked at.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.texts import documents, whole_text
from meterline.session import run_folder
from meterline.tables import read_table_file

WINDOW = 10  # words in a pattern; a shorter item is one pattern
# Benchmark text that tasks hold at once; a larger benchmark is searched part by part.
PART_BYTES = 16 << 20

# Words are runs of ASCII digits and letters and of anything beyond ASCII, in lower case.
_WORD_BYTES = bytes(
    b if chr(b).isalnum() or b >= 0x80 else 0x20 for b in bytes(range(256)).lower()
)


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8").translate(_WORD_BYTES).split()


class PatternSet:
    """Patterns of one length, as places in one text, with their shift table and buckets."""

    def __init__(self, length: int, texts: Iterable[tuple[int, list[bytes]]]):
        """``texts`` gives the number of an item and its words, ``length`` or more."""
        self.length, self.block = length, min(2, length)
        self.furthest = length - self.block + 1
        buffer, blocks, jumps = bytearray(), array("q"), array("b")
        items, starts, stops, hashes = array("i"), array("i"), array("i"), array("q")
        for item, words in texts:
            for end in range(self.block, len(words) + 1):
                blocks.append(hash(tuple(words[end - self.block : end])))
                jumps.append(max(0, length - end))
            begins = [*accumulate((len(word) + 1 for word in words), initial=len(buffer))]
            for start in range(len(words) - length + 1):
                items.append(item)
                starts.append(begins[start])
                stops.append(begins[start + length] - 1)
                hashes.append(hash(tuple(words[start : start + length])))
            buffer += b" ".join(words) + b" "
        self.text, self.mask = bytes(buffer), (1 << max(8, len(blocks).bit_length())) - 1
        slots, jumps = np.frombuffer(blocks, np.int64) & self.mask, np.frombuffer(jumps, np.int8)
        shifts = np.full(self.mask + 1, self.furthest, np.uint8)
        for jump in range(self.furthest - 1, -1, -1):
            shifts[slots[jumps == jump]] = jump
        self.shifts = shifts.tobytes()
        # Blocks without a jump end one pattern each, in the same order.
        slots = slots[jumps == 0]
        order = np.lexsort((np.frombuffer(hashes, np.int64), slots))
        self.buckets = array("i", np.cumsum(np.bincount(slots + 1, minlength=self.mask + 2), dtype=np.int32).tobytes())
        self.hashes = array("q", np.frombuffer(hashes, np.int64)[order].tobytes())
        self.items, self.starts, self.stops = (
            array("i", np.frombuffer(column, np.int32)[order].tobytes()) for column in (items, starts, stops)
        )

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[int]]]:
        """Start and items of every occurrence, in text order."""
        shifts, mask, length, block = self.shifts, self.mask, self.length, self.block
        end, size = length, len(words)
        while end <= size:
            last = hash(tuple(words[end - block : end])) & mask
            if shifts[last]:
                end += shifts[last]
                continue
            items = self.matches(last, words[end - length : end])
            if items:
                yield end - length, items
            end += 1

    def matches(self, bucket: int, window: list[bytes]) -> set[int]:
        """Items of the bucket's patterns that equal the window, word for word."""
        found, own, text, high = set(), hash(tuple(window)), b" ".join(window), self.buckets[bucket + 1]
        at = bisect_left(self.hashes, own, self.buckets[bucket], high)
        while at < high and self.hashes[at] == own:
            if self.text[self.starts[at] : self.stops[at]] == text:
                found.add(self.items[at])
            at += 1
        return found


@lru_cache(maxsize=1)
def _pattern_sets(items: tuple[tuple[str | None, str], ...]) -> list[PatternSet]:
    by_length = defaultdict(list)
    for number, (_, text) in enumerate(items):
        by_length[min(WINDOW, len(words_of(text)))].append(number)
    return [
        PatternSet(length, ((number, words_of(items[number][1])) for number in numbers))
        for length, numbers in by_length.items() if length
    ]


def _search(text: str, sets: list[PatternSet], names: list[str | None]) -> dict:
    words, spans, found = words_of(text), [], set()
    for patterns in sets:
        for start, items in patterns.find(words):
            spans.append({"start": start, "end": start + patterns.length})
            found |= items
    return {"n_words": len(words), "spans": spans, "items": sorted({names[i] for i in found} - {None})}


_FOUND = pa.struct({
    "n_words": pa.int64(),
    "spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    "items": pa.list_(pa.string()),
})


def _scan(text: Column, items: tuple[tuple[str | None, str], ...]) -> Column:
    @F.arrow_udf("n_words long, spans array<struct<start:int,end:int>>, items array<string>")
    def found(texts: pa.Array) -> pa.Array:
        sets, names = _pattern_sets(items), [name for name, _ in items]
        return pa.array([_search(t, sets, names) for t in texts.to_pylist()], _FOUND)

    return found(text)


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Occurrences of benchmark passages in every row's whole text.

    Returns ``key``, ``n_words``, ``spans`` (word ranges, end exclusive, that patterns
    cover; they may overlap) and ``items`` (distinct ids, as sorted strings). One row per
    input row, repeated rows included; other columns are left out. NULL and empty texts
    have no words; NULL and wordless items match nothing, and items without an id are
    searched for but not named. Tasks hold at most about ``PART_BYTES`` of benchmark text:
    a larger benchmark is dealt into parts and the documents are scanned once for each.
    """
    spark = docs.sparkSession
    tests = benchmark.select(
        F.col(item_key).cast("string").alias("item"), F.col(item_text).alias("text")
    ).where(F.col("text").isNotNull())
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // PART_BYTES) or 1
    scanned = docs.select(
        F.col(key), whole_text(text).alias("body"),
        F.lit(None).cast("long").alias("n_words"),
        F.expr("CAST(array() AS array<struct<start:int,end:int>>)").alias("spans"),
        F.expr("CAST(array() AS array<string>)").alias("items"),
    )
    for part in range(parts):
        if part:  # let go of the last part's patterns before the next scan
            path = run_folder(spark, "decontamination")
            scanned.write.parquet(path)
            scanned = spark.read.parquet(path)
        chosen = tests.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)
        items = tuple(sorted(map(tuple, chosen.collect()), key=str))
        scanned = scanned.withColumn("found", _scan(F.col("body"), items)).select(
            key, "body", F.col("found.n_words").alias("n_words"),
            F.concat("spans", "found.spans").alias("spans"),
            F.array_union("items", "found.items").alias("items"),
        )
    return scanned.select(key, "n_words", "spans", F.array_sort("items").alias("items"))


def words_covered(spans: Column) -> Column:
    """How many words lie in at least one span."""
    return F.aggregate(
        F.array_sort(spans),
        F.struct(F.lit(0).alias("upto"), F.lit(0).alias("total")),
        lambda seen, span: F.struct(
            F.greatest(seen["upto"], span["end"]).alias("upto"),
            (seen["total"] + F.greatest(F.lit(0), span["end"] - F.greatest(seen["upto"], span["start"])))
            .alias("total"),
        ),
    )["total"].cast("long")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Rows of ``docs``, all columns unchanged, that hold no benchmark passage."""
    held = docs.select(F.struct("*").alias("row"), F.col(text).alias("own_text"))
    found = find_benchmark_passages(held, benchmark, "row", "own_text")
    return found.where(F.size("spans") == 0).select("row.*")


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of every stored document repeats benchmark passages, and of which items."""
    found = find_benchmark_passages(
        documents(spark, folder), read_table_file(spark, folder, "benchmark")
    )
    return found.select(
        "doc_id", "n_words", words_covered(F.col("spans")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
