"""Token counts of whole texts by byte-pair merging, without producing ids.

A text is cut into pieces by the vocabulary's split pattern. Inside a piece the
symbols form a linked list, and a heap holds the ranks of neighbouring pairs. The
pair of lowest rank is popped and merged until none is left, so a piece has as many
tokens as it has bytes minus the merges made.
"""

from __future__ import annotations

import heapq
import json
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.texts import SPLIT_PATTERN, byte_symbols, documents, tokenizer_file, whole_text

# Pieces whose counts a Python worker remembers, and the longest one it keeps.
REMEMBERED_PIECES = 1_000_000
LONGEST_REMEMBERED = 64


class PieceCounts(dict):
    """Tokens per piece, worked out when a piece is first asked for."""

    def __init__(self, ranks: dict[tuple[str, str], int]):
        super().__init__()
        self.ranks = ranks
        self.letters = dict(enumerate(byte_symbols()))

    def __missing__(self, piece: str) -> int:
        count = self.merge(piece.encode("utf-8").decode("latin-1").translate(self.letters))
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = count
        return count

    def merge(self, letters: str) -> int:
        """Initial symbols minus merges; O(n log n) for a piece of n bytes."""
        size = len(letters)
        symbols: list[str | None] = list(letters)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        ranks = self.ranks
        heap = [
            (ranks[pair], at, pair)
            for at, pair in enumerate(zip(letters, letters[1:]))
            if pair in ranks
        ]
        heapq.heapify(heap)
        merges = 0
        while heap:
            _, at, (left, right) = heapq.heappop(heap)
            gone = after[at]
            # An entry is stale once either symbol has become part of a longer one.
            if symbols[at] != left or gone >= size or symbols[gone] != right:
                continue
            merged = left + right
            symbols[at], symbols[gone] = merged, None
            merges += 1
            follower = after[at] = after[gone]
            if follower < size:
                before[follower] = at
                pair = (merged, symbols[follower])
                if pair in ranks:
                    heapq.heappush(heap, (ranks[pair], at, pair))
            leader = before[at]
            if leader >= 0:
                pair = (symbols[leader], merged)
                if pair in ranks:
                    heapq.heappush(heap, (ranks[pair], leader, pair))
        return size - merges


class TokenCounter:
    """Counts tokens of texts by a ``tokenizers`` JSON file of byte-level BPE.

    Strings of added tokens found in a text count as one token each, as that
    library treats them by default.
    """

    def __init__(self, vocabulary: bytes):
        spec = json.loads(vocabulary)
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"]]
        self.counts = PieceCounts({pair: rank for rank, pair in enumerate(merges)})
        self.pieces = regex.compile(SPLIT_PATTERN).findall
        added = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, added))) if added else None

    def __call__(self, text: str) -> int:
        parts = self.added.split(text) if self.added else [text]
        count = self.counts.__getitem__
        return len(parts) - 1 + sum(sum(map(count, self.pieces(part))) for part in parts)


@lru_cache(maxsize=2)
def _counter(vocabulary: bytes) -> TokenCounter:
    return TokenCounter(vocabulary)


def count_tokens(
    docs: DataFrame, vocabulary: bytes, limit: int = 1024, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Bytes and tokens of every row's whole text.

    Returns ``key``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit``
    tokens), one row per input row; repeated rows are counted each, other columns are
    left out. A NULL or empty text has 0 bytes and 0 tokens, an empty table gives no
    rows. Memory per task is one Arrow batch and the remembered pieces.
    """

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        counter = _counter(vocabulary)
        return pa.array([counter(t.as_py()) for t in texts], pa.int64())

    return docs.select(
        F.col(key), F.octet_length(whole_text(text)).cast("long").alias("n_bytes"),
        tokens(whole_text(text)).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def run_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every stored document by the 50k byte-level vocabulary, to plan context lengths."""
    return count_tokens(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))
