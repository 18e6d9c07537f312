"""Stretches of words that repeat with a short period, found and collapsed to one period.

A text's words are cut into blocks of 8, 16, 32, ... words. For each block that occurs
again, the suffix array holds all its occurrences side by side, and a wavelet tree over
it finds those that lie about one block further on (range successor). They form an
arithmetic progression: one or two occurrences give their distances as candidate periods;
three or more mean that the block itself repeats with the progression's step, and then the
distance between the ends of two such repeating stretches is the candidate. Each candidate
is extended as far as it holds. A stretch of at least three periods holds such a block for
its smallest period, so none is missed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.texts import documents, whole_text

SMALLEST_BLOCK = 8
LEAST_LENGTH = 24  # words; at least three blocks, so that each run holds a whole one in place
LEAST_REPEATS = 3
WORDS_AT_ONCE = 200_000  # texts are searched together up to this many words
RUN = "struct<start: long, length: long, period: long>"


class WaveletTree:
    """Counts and order statistics over any range of a sequence of numbers below ``2**bits``."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            is_zero = (values >> bit) & 1 == 0
            zeros = np.concatenate(([0], np.cumsum(is_zero)))
            self.levels.append((bit, zeros))
            values = np.concatenate((values[is_zero], values[~is_zero]))

    def below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values in each range ``[low, high)`` are less than ``limit``."""
        found = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            one = (limit >> bit) & 1 == 1
            zeros_low, zeros_high = zeros[low], zeros[high]
            found += np.where(one, zeros_high - zeros_low, 0)
            low = np.where(one, zeros[-1] + low - zeros_low, zeros_low)
            high = np.where(one, zeros[-1] + high - zeros_high, zeros_high)
        return found

    def smallest(self, low: np.ndarray, high: np.ndarray, nth: np.ndarray) -> np.ndarray:
        """The value with ``nth`` smaller ones in each range."""
        value = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            zeros_low, zeros_high = zeros[low], zeros[high]
            inside = zeros_high - zeros_low
            one = nth >= inside
            value |= one.astype(np.int64) << bit
            nth = np.where(one, nth - inside, nth)
            low = np.where(one, zeros[-1] + low - zeros_low, zeros_low)
            high = np.where(one, zeros[-1] + high - zeros_high, zeros_high)
        return value


class Stretches:
    """Suffix order of a sequence by its first 2, 4, 8, ... words.

    ``ranks[k][i]`` is the place in suffix order of the first suffix that starts with the
    same ``2**k`` words as the one at ``i``, so stretches are equal where ranks are. Only
    suffixes that are still equal to another are sorted on. Every text must end in a word
    that occurs nowhere else.
    """

    def __init__(self, words: np.ndarray, longest: int):
        every = np.arange(len(words))
        self.ranks: list[np.ndarray] = []
        self.blocks: list[tuple[np.ndarray, ...]] = []  # start, words, rank, occurrences
        self.repeated = every[:0]  # suffixes whose first SMALLEST_BLOCK words occur twice
        rank, shared, keys, width = np.zeros(len(words), np.int64), every, words, 1
        while True:
            by_key = np.argsort(keys, kind="stable")
            at, keys = shared[by_key], keys[by_key]
            before = rank[at]
            place = np.arange(len(at))
            starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
            sizes = np.diff(np.append(starts, len(at)))
            outer = np.concatenate(([True], before[1:] != before[:-1]))
            outer = np.maximum.accumulate(np.where(outer, place, 0))
            rank = rank.copy()
            rank[at] = before + np.repeat(starts, sizes) - outer
            sizes = np.repeat(sizes, sizes)
            at, sizes = at[sizes > 1], sizes[sizes > 1]
            self.ranks.append(rank)
            if width == SMALLEST_BLOCK:
                self.repeated = at
            if width >= SMALLEST_BLOCK:
                whole = at % width == 0
                block = at[whole]
                self.blocks.append((block, np.full(len(block), width), rank[block], sizes[whole]))
            if not len(at) or (width >= SMALLEST_BLOCK and 2 * width * LEAST_REPEATS > longest):
                return
            keys = rank[at] * len(words) + rank[at + width]
            shared, width = at, 2 * width

    def equal_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on."""
        done = np.zeros(len(a), np.int64)
        for level in reversed(range(len(self.ranks))):
            rank = self.ranks[level]
            while (equal := rank[a + done] == rank[b + done]).any():
                done += equal.astype(np.int64) << level
        return done

    def equal_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before ``a`` equal those before ``b``, where ``a < b``."""
        done = np.zeros(len(a), np.int64)
        for level in reversed(range(len(self.ranks))):
            rank = self.ranks[level]
            while True:
                left = a - done - (1 << level)
                equal = (left >= 0) & (rank[np.maximum(left, 0)] == rank[np.maximum(left, 0) + b - a])
                if not equal.any():
                    break
                done += equal.astype(np.int64) << level
        return done


def candidate_periods(stretches: Stretches, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a block's start and a distance at which its surroundings may repeat."""
    block, width, rank, occurrences = map(np.concatenate, zip(*stretches.blocks))
    final = stretches.ranks[-1]
    suffixes = stretches.repeated[np.argsort(final[stretches.repeated], kind="stable")]
    tree = WaveletTree(suffixes, size.bit_length())
    ordered = final[suffixes]
    low = np.searchsorted(ordered, rank)
    high = np.searchsorted(ordered, rank + occurrences)
    # Periods from one to two blocks; the smallest blocks also serve all shorter periods.
    near = np.flatnonzero(width == SMALLEST_BLOCK)
    query = np.concatenate((np.arange(len(block)), near))
    nearest = np.concatenate((width, np.ones(len(near), np.int64)))
    furthest = np.concatenate((2 * width, width[near]))
    block, low, high = block[query], low[query], high[query]
    skipped = tree.below(low, high, np.minimum(block + nearest, size))
    found = tree.below(low, high, np.minimum(block + furthest, size)) - skipped
    hit = found > 0
    block, low, high, skipped, found, short = (
        x[hit] for x in (block, low, high, skipped, found, nearest == 1)
    )
    first = tree.smallest(low, high, skipped)
    more = found > 1
    second = first.copy()
    second[more] = tree.smallest(low[more], high[more], skipped[more] + 1)
    few = short | (found < 3)
    starts, distances = [block[few], block[few & more]], [(first - block)[few], (second - block)[few & more]]
    at, further, step = block[~few], first[~few], (second - first)[~few]
    for end, sign in ((stretches.equal_after, 1), (stretches.equal_before, -1)):
        shift = further - at + sign * (end(further, further + step) - end(at, at + step))
        possible = (shift > 0) & (at + shift < size)
        starts.append(at[possible])
        distances.append(shift[possible])
    return np.concatenate(starts), np.concatenate(distances)


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Start, length and period of every run, ordered by start, then period.

    A run is a stretch of words with smallest period ``p`` and at least ``LEAST_LENGTH``
    words and ``LEAST_REPEATS`` periods that no neighbouring word extends. ``longest`` is
    the number of words of the longest text; every text ends in a word of its own.
    """
    stretches = Stretches(words, longest)
    if not len(stretches.repeated):
        return np.zeros((0, 3), np.int64)
    at, period = np.unique(np.stack(candidate_periods(stretches, len(words))), axis=1)
    start = at - stretches.equal_before(at, at + period)
    length = at + period + stretches.equal_after(at, at + period) - start
    runs = np.stack((start, length, period), axis=1)
    runs = runs[(length >= LEAST_LENGTH) & (length >= LEAST_REPEATS * period)]
    # A multiple of a run's period gives the same stretch again.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    fresh = np.ones(len(runs), bool)
    fresh[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[fresh]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(texts: list[list[bytes]]) -> Iterator[tuple[np.ndarray, str]]:
    """Runs of each text, and the text without the repeated periods."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    sizes = np.array([len(words) + 1 for words in texts])
    ends = np.cumsum(sizes)
    tokens = np.full(ends[-1], -1, np.int64)
    for words, size, end in zip(texts, sizes, ends):
        tokens[end - size : end - 1] = np.fromiter(map(numbers.__getitem__, words), np.int64, size - 1)
    # Words of different texts never count as equal; each text ends in a word of its own.
    tokens += np.repeat(np.arange(len(texts)) * (len(numbers) + 1), sizes) + 1
    runs = find_runs(tokens, int(sizes.max()) - 1)
    text_of = np.searchsorted(ends, runs[:, 0], side="right")
    cuts = np.searchsorted(text_of, np.arange(len(texts) + 1))
    for i, words in enumerate(texts):
        own = runs[cuts[i] : cuts[i + 1]]
        if len(own):
            own = own - np.array([ends[i] - sizes[i], 0, 0])
            edges = np.zeros(sizes[i], np.int64)
            np.add.at(edges, own[:, 0] + own[:, 2], 1)
            np.add.at(edges, own[:, 0] + own[:, 1], -1)
            words = [words[k] for k in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]
        yield own, b" ".join(words).decode("utf-8")


def search_texts(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, str]]:
    """Runs and collapsed text of each text in turn, searched in groups of bounded size."""
    waiting, held = [], 0
    for text in texts:
        words = (text or "").encode("utf-8").split()  # splits at ASCII white space alone
        if waiting and held + len(words) > WORDS_AT_ONCE:
            yield from _search(waiting)
            waiting, held = [], 0
        waiting.append(words)
        held += len(words)
    if waiting:
        yield from _search(waiting)


def periodic_runs(text: Column) -> Column:
    """``runs`` (start, length and period in words, by start, then period) and ``collapsed``.

    ``collapsed`` has the text's words joined by single spaces, without those that any run
    holds after its first period. NULL, empty and wordless texts have no runs and collapse
    to the empty text.
    """

    @F.arrow_udf(f"struct<runs: array<{RUN}>, collapsed: string>")
    def search(texts: pa.Array) -> pa.Array:
        runs, collapsed = [], []
        for found, rest in search_texts(text.as_py() for text in texts):
            runs.append(found)
            collapsed.append(rest)
        ends = np.cumsum([0, *map(len, runs)])
        every = np.concatenate(runs) if runs else np.zeros((0, 3), np.int64)
        rows = pa.StructArray.from_arrays(
            [pa.array(every[:, i]) for i in range(3)], ["start", "length", "period"]
        )
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows), pa.array(collapsed, pa.string())],
            ["runs", "collapsed"],
        )

    # A plan that reads both fields must not search the text once for each.
    return search.asNondeterministic()(text)


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``runs`` and ``collapsed`` of every row's whole text, as by ``periodic_runs``.

    One row per input row, repeated rows included; other columns are left out. An empty
    table gives no rows.
    """
    found = docs.select(F.col(key), periodic_runs(whole_text(text)).alias("found"))
    return found.select(key, "found.runs", "found.collapsed")


def describe_runs(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, its most repetitive run, and digests of the results.

    The most repetitive run has the greatest ratio of length to period, of equal ones the
    first and shortest. Without a run its four columns are NULL.
    """
    ratio = lambda r: r["length"] / r["period"]
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        ratio(r).alias("ratio"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length")
    )))
    lines = F.transform("runs", lambda r: F.concat(
        r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n")
    ))
    return collapse_runs(docs).withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def run_periodic_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find the documents that repeat themselves, as machine-made and broken pages do."""
    return describe_runs(documents(spark, folder))
