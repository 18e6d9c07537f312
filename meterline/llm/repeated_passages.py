"""Removal of long passages that occur more than once in a corpus.

A rolling hash over each text triggers phrase starts by the text's own content (the
least hash of every stretch), so equal passages are cut alike wherever they stand, and
every 200-byte string holds a trigger. The distinct phrases form a dictionary with
counts. Phrases that occur once rule out most of the corpus; phrases that always stand
in the same surroundings are repeated as a whole; for the rest, the strings around a
phrase are cut into ever smaller groups, which are counted in the same way, down to
single strings. Nothing but counts is kept for a phrase, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.llm.texts import documents, whole_text
from meterline.session import run_folder

LENGTH = 200  # bytes of a string that counts as repeated
GRAM = 48  # bytes under the rolling hash
SLICE = 1 << 20  # string starts looked at together in a very long text
GROUPS = (13, 1)  # neighbouring strings around a phrase that are compared together, in turn
HASHED_BYTES = 1 << 20  # surroundings hashed together
_BASE = 0x5851F42D4C957F2D
_BACK = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)
_SURROUNDINGS = pa.schema({
    "own": pa.int64(), "first": pa.int32(), "last": pa.int32(), "at": pa.int32(), "body": pa.binary(),
})

_PARSED = "own long, first int, last int, at int, phrase long, around long"


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


class RollingHash:
    """Hashes of any stretch of a byte string from one running sum."""

    def __init__(self, data: np.ndarray):
        size = 1 << int(len(data)).bit_length()
        self.back = _powers(_BACK, size)
        terms = _byte_values()[data] * _powers(_BASE, size)[: len(data)]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])

    def stretches(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def every(self, length: int) -> np.ndarray:
        """The hash at each start of a stretch of ``length`` bytes."""
        count = len(self.sums) - length
        return _mixed((self.sums[length:] - self.sums[:count]) * self.back[:count])


def phrases(text: bytes, length: int) -> np.ndarray:
    """Trigger phrases of a text, one row each: first and last start of the strings of
    ``length`` bytes that the trigger serves, its place, its hash, and the hash of all
    the text that those strings cover."""
    data, found = np.frombuffer(text, np.uint8), [np.zeros((0, 5), np.int64)]
    gram = min(GRAM, length // 2)
    for begin in range(0, len(data) - length + 1, SLICE):
        part = data[begin : begin + SLICE + length - 1]
        rolling = RollingHash(part)
        grams = rolling.every(gram)
        # Hash above, place below: the minimum is the leftmost least hash.
        least = (grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64)
        width, reach = length - gram + 1, 1
        while reach < width:
            step = min(reach, width - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        places = (least & _LOW).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
        last = np.append(first[1:], len(places)) - 1
        at = places[first]
        around = _mixed(rolling.stretches(first, last + length) + (at - first).astype(np.uint64))
        found.append(np.stack(
            [first + begin, last + begin, at + begin, grams[at].view(np.int64), around.view(np.int64)], axis=1
        ))
    return np.concatenate(found)


def _parsed(owners: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(owners, pa.int64())]
        + [pa.array(rows[:, i].astype(np.int32)) for i in range(3)]
        + [pa.array(np.ascontiguousarray(rows[:, i])) for i in (3, 4)],
        names=["own", "first", "last", "at", "phrase", "around"],
    )


def parse(texts: DataFrame, length: int) -> DataFrame:
    """All phrases of ``texts`` (``own``, ``body``): ``own``, ``first``, ``last``, ``at``, ``phrase``, ``around``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [phrases(body.encode("utf-8"), length) for body in batch.column(1).to_pylist()]
            rows = np.concatenate(found) if found else np.zeros((0, 5), np.int64)
            owners = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), [len(f) for f in found])
            yield _parsed(owners, rows)

    return texts.mapInArrow(cut, _PARSED)


def string_groups(
    first: np.ndarray, last: np.ndarray, at: np.ndarray, bodies: list[bytes], length: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cut surroundings into groups of up to ``width`` neighbouring strings.

    Returns the row that each group comes from, and its columns as in ``phrases``; its phrase
    is what all strings of a full group have in common.
    """
    rolling = RollingHash(np.frombuffer(b"".join(bodies), np.uint8))
    sizes = np.array([len(b) for b in bodies])
    # Groups go by the distance from string start to trigger: equal strings have the same.
    lowest = (at - last) // width
    counts = (at - first) // width - lowest + 1
    row = np.repeat(np.arange(len(bodies)), counts)
    group = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + lowest[row]
    near = group * width
    far = np.minimum(near + width - 1, length - min(GRAM, length // 2))
    shift, at = (np.cumsum(sizes) - sizes - first)[row], at[row]
    start, stop = np.maximum(first[row], at - far), np.minimum(last[row], at - near)
    common = rolling.stretches(at - near + shift, at - far + length + shift)
    covered = rolling.stretches(start + shift, stop + length + shift)
    phrase = _mixed(common + group.astype(np.uint64)).view(np.int64)
    around = _mixed(covered + (at - start).astype(np.uint64)).view(np.int64)
    return row, np.stack([start, stop, at, phrase, around], axis=1)


def cut_surroundings(around: DataFrame, length: int, width: int) -> DataFrame:
    """Groups of strings, in the columns of ``parse``, from rows like ``_SURROUNDINGS``."""
    rows = max(1, HASHED_BYTES // (2 * length))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), rows):
                part = batch.slice(begin, rows)
                own, *places = (part.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(4))
                row, groups = string_groups(*places, part.column(4).to_pylist(), length, width)
                yield _parsed(own[row], groups)

    return around.select("own", "first", "last", "at", "body").mapInArrow(cut, _PARSED)


def sort_out(known: DataFrame, folder: str, keep_one: bool) -> tuple[DataFrame, DataFrame]:
    """Rows whose strings all repeat, and one row of each kind whose phrase has other surroundings too.

    With ``keep_one``, the least place of each kind is not among the repeats. It is also the
    one compared further, so of all equal strings just the least place stays.
    """
    place = F.struct("own", "first", "last", "at")
    entries = known.groupBy("phrase", "around").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("place"))
    entries.write.parquet(f"{folder}/dictionary")
    entries = known.sparkSession.read.parquet(f"{folder}/dictionary")
    whole = known.join(entries.where("n > 1").select("phrase", "around", "place"), ["phrase", "around"])
    if keep_one:
        whole = whole.where(place != F.col("place"))
    varied = entries.groupBy("phrase").count().where("count > 1").select("phrase")
    return whole.select("own", "first", "last"), entries.join(varied, "phrase").select("place.*")


def compare_surroundings(
    texts: DataFrame, unsure: DataFrame, length: int, folder: str, keep_one: bool
) -> DataFrame:
    """Repeated string starts (``own``, ``first``, ``last``) around the phrases in ``unsure``."""

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, body, places in zip(*(column.to_pylist() for column in batch.columns)):
                data = body.encode("utf-8")
                yield pa.RecordBatch.from_pylist(
                    [{"own": own, **p, "body": data[p["first"] : p["last"] + length]} for p in places], _SURROUNDINGS
                )

    spark = texts.sparkSession
    places = unsure.groupBy("own").agg(F.collect_list(F.struct("first", "last", "at")).alias("places"))
    texts.join(places, "own").select("own", "body", "places").mapInArrow(
        slices, "own long, first int, last int, at int, body binary"
    ).write.parquet(f"{folder}/surroundings")
    around = stored = spark.read.parquet(f"{folder}/surroundings")
    found = []
    for width in GROUPS:
        cut_surroundings(around, length, width).write.parquet(f"{folder}/{width}/groups")
        whole, unsure = sort_out(spark.read.parquet(f"{folder}/{width}/groups"), f"{folder}/{width}", keep_one)
        found.append(whole)
        held = stored.select("own", "at", F.col("first").alias("begin"), F.col("last").alias("end"), "body")
        piece = F.substring("body", F.col("first") - F.col("begin") + 1, F.col("last") - F.col("first") + length)
        around = unsure.join(held, ["own", "at"]).where("first BETWEEN begin AND end").withColumn("body", piece)
    return reduce(DataFrame.union, found)


def find_repeats(
    docs: DataFrame, length: int = LENGTH, key: str = "doc_id", text: str = "text", keep_one: bool = False
) -> DataFrame:
    """Where each row's text repeats a string of ``length`` bytes that also starts elsewhere.

    Returns ``key``, ``body`` (the text) and ``spans`` (maximal byte ranges, end exclusive),
    one row per input row; other columns are left out. Repeated rows repeat each other. NULL,
    empty and shorter texts have no spans. Strings are compared by 64-bit hashes.

    With ``keep_one``, one place of each repeated string is left out of the spans, always
    in the same text for neighbouring strings that the same texts share. Rows equal in
    ``key`` and text then have equal spans.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "repeats")
    texts = docs.select(F.col(key), whole_text(text).alias("body"))
    texts = texts.withColumn("own", F.xxhash64(F.col(key), "body"))
    parsed = parse(texts.select("own", "body"), length)
    several = parsed.groupBy("phrase").count().where("count > 1").select("phrase")
    parsed.join(several, "phrase").write.parquet(f"{folder}/phrases")
    known = spark.read.parquet(f"{folder}/phrases")
    whole, unsure = sort_out(known, folder, keep_one)
    found = compare_surroundings(
        texts.select("own", "body").dropDuplicates(["own"]), unsure, length, folder, keep_one
    )
    starts = whole.union(found).groupBy("own").agg(
        F.array_sort(F.collect_set(F.struct("first", "last"))).alias("starts")
    )
    return texts.join(starts, "own", "left").select(
        key, "body", _merged(F.col("starts"), length).alias("spans")
    )


def _merged(starts: Column, length: int) -> Column:
    """Byte ranges that sorted runs of string starts cover, joined where they touch."""

    @F.arrow_udf("array<struct<start:int,end:int>>")
    def merge(batch: pa.Array) -> pa.Array:
        merged = []
        for runs in batch.to_pylist():
            spans: list[dict] = []
            for run in runs or []:
                end = run["last"] + length
                if spans and run["first"] <= spans[-1]["end"]:
                    spans[-1]["end"] = max(spans[-1]["end"], end)
                else:
                    spans.append({"start": run["first"], "end": end})
            merged.append(spans)
        return pa.array(merged, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})))

    return merge(starts)


def without(body: Column, spans: Column) -> Column:
    """The bytes of a text outside the spans."""
    data = body.cast("binary")
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.octet_length(body)))
    kept = F.zip_with(starts, ends, lambda start, end: F.hex(F.substring(data, start + 1, end - start)))
    return F.when(F.size(spans) == 0, data).otherwise(F.unhex(F.array_join(kept, "")))


def without_cut_characters(body: Column, spans: Column) -> Column:
    """The text outside the spans, without the rest of characters that a span cuts in half."""
    data = body.cast("binary")
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.octet_length(body)))

    def whole(start: Column, end: Column) -> Column:
        # In hexadecimal, a character's further bytes start with 8, 9, A or B.
        piece = F.regexp_replace(F.hex(F.substring(data, start + 1, end - start)), "^([89AB].)+", "")
        return F.regexp_replace(piece, "([CD].|E.([89AB].)?|F.([89AB].){0,2})$", "")

    return F.decode(F.unhex(F.array_join(F.zip_with(starts, ends, whole), "")), "utf-8")


def drop_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of ``docs``, all columns in place, with each repeated passage left in one text only.

    What is left of a character cut in half goes too; all else stays as it was. NULL and
    empty texts stay; texts that lose everything but white space go. Repeated whole rows
    are treated alike: drop them before.
    """
    maps = [f.name for f in docs.schema if isinstance(f.dataType, T.MapType) and f.name != text]
    others = [F.map_entries(c).alias(c) if c in maps else F.col(c) for c in docs.columns if c != text]
    # Maps cannot be compared, so they go along as lists.
    held = docs.select(F.struct(F.col(text).isNull().alias("no_text"), F.struct(*others).alias("own")).alias("row"), text)
    found = find_repeats(held, key="row", text=text, keep_one=True)
    left = F.when(F.size("spans") > 0, without_cut_characters(F.col("body"), F.col("spans"))).when(
        ~F.col("row.no_text"), F.col("body")
    )
    own = {c: F.col("row.own")[c] for c in docs.columns if c != text}
    return found.withColumn("left", left).where("size(spans) = 0 OR trim(left) <> ''").select(*(
        (F.col("left") if c == text else F.map_from_entries(own[c]) if c in maps else own[c]).alias(c) for c in docs.columns
    ))


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report what is left of every stored document once repeated 200-byte strings are removed."""
    spans = F.col("spans")
    removed = F.aggregate(spans, F.lit(0), lambda total, s: total + s["end"] - s["start"])
    return find_repeats(documents(spark, folder)).select(
        "doc_id", F.octet_length("body").cast("long").alias("n_bytes"),
        removed.cast("long").alias("n_removed"), F.size(spans).cast("long").alias("n_spans"),
        F.sha2(without(F.col("body"), spans), 256).alias("kept_sha256"),
    )
