"""Byte-level BPE encoding and decoding of whole texts.

Each piece that the split pattern cuts is merged on its own. A segment tree over the
piece's byte positions keeps the leftmost pair of lowest rank at its root; a merge
changes the ranks of the merged position and its live neighbours only, each a
logarithmic update, so even a piece of a million bytes takes O(n log n). Short pieces
that are new to a worker are merged side by side, each with a tree of its own.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.texts import Remembered, documents, split_pieces, tokenizer_file, whole_text

LONGEST_REMEMBERED = 64  # bytes of a piece whose ids a Python worker remembers
PIECES_AT_ONCE = 200_000  # pieces of texts that are looked up together
TREE_CELLS = 1 << 18  # size of the trees that are merged side by side


def read_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Rank (and id) of each token of a rank file: a base64 token and a number per line."""
    lines = (line.split() for line in vocabulary.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: the leftmost lowest-ranked pair is merged until none is left."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    width = 1 << (size - 1).bit_length()
    never = len(ranks) * width + width  # above the key of any pair
    # Leaf i holds rank * width + i of the pair that starts at byte i, so that the
    # minimum is the lowest rank and, among equals, the leftmost.
    tree = [never] * (2 * width)
    for i in range(size - 1):
        rank = ranks.get(piece[i : i + 2])
        if rank is not None:
            tree[width + i] = rank * width + i
    for node in range(width - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    def update(i: int, key: int) -> None:
        node = width + i
        tree[node] = key
        while node > 1:
            other = tree[node ^ 1]
            if other < key:
                key = other
            node >>= 1
            if tree[node] == key:
                return
            tree[node] = key

    end = list(range(1, size + 1))  # where the token that starts at a position ends
    start = list(range(-1, size))  # where the token that ends at a position starts
    while tree[1] < never:
        at = tree[1] % width
        middle = end[at]
        stop = end[at] = end[middle]
        start[stop] = at
        update(middle, never)
        rank = ranks.get(piece[at : end[stop]]) if stop < size else None
        update(at, never if rank is None else rank * width + at)
        if at:
            before = start[at]
            rank = ranks.get(piece[before:stop])
            update(before, never if rank is None else rank * width + before)
    ids, at = [], 0
    while at < size:
        ids.append(ranks[piece[at : end[at]]])
        at = end[at]
    return ids


class PairRanks:
    """The rank of the token that two neighbouring tokens make, for arrays of ids."""

    def __init__(self, ranks: dict[bytes, int]):
        made = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    made[left << 32 | right] = rank
        self.never = max(ranks.values(), default=0) + 1
        self.bytes = np.array([ranks.get(bytes([b]), -1) for b in range(256)])
        self.pairs = np.array(sorted(made) + [1 << 62])
        self.ranks = np.array([made[pair] for pair in self.pairs[:-1].tolist()] + [self.never])

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.ranks[at], self.never)


def merge_side_by_side(pieces: list[bytes], width: int, rank_of: PairRanks) -> list[bytes]:
    """Packed ids of pieces of at most ``width`` bytes (a power of two), merged as by
    ``merge_piece``: every step takes the root of each piece's tree."""
    count, never = len(pieces), rank_of.never * width
    size = np.fromiter(map(len, pieces), np.int64, count)
    text = np.frombuffer(b"".join(piece.ljust(width, b"\0") for piece in pieces), np.uint8)
    # One spare position before and after each piece stands for "no neighbour".
    row = width + 2
    token = np.full((count, row), -1)
    token[:, 1:-1] = np.where(np.arange(width) < size[:, None], rank_of.bytes[text].reshape(count, width), -1)
    after = np.tile(np.arange(1, row + 1), count)
    before = np.tile(np.arange(-1, row - 1), count)
    tree = np.full((count, 2 * width), never)
    tree[:, width:] = rank_of(token[:, 1:-1], token[:, 2:]) * width + np.arange(width)
    for low in (width >> level for level in range(1, width.bit_length())):
        tree[:, low : 2 * low] = np.minimum(tree[:, 2 * low : 4 * low : 2], tree[:, 2 * low + 1 : 4 * low : 2])
    token, tree = token.reshape(-1), tree.reshape(-1)
    live = np.arange(count)
    while True:
        root = tree[live * 2 * width + 1]
        live, root = live[root < never], root[root < never]
        if not len(live):
            break
        first, trees = live * row, live * 2 * width
        at = root % width + 1
        gone = after[first + at]
        stop, previous = after[first + gone], before[first + at]
        token[first + at], token[first + gone] = root // width, -1
        after[first + at], before[first + stop] = stop, at
        merged = token[first + at]
        changes = (
            (gone, np.full(len(live), never)),
            (at, rank_of(merged, token[first + stop]) * width + at - 1),
            (np.maximum(previous, 1), np.where(
                previous > 0, rank_of(token[first + previous], merged) * width + previous - 1, -1
            )),
        )
        for position, key in changes:
            node = position - 1 + width
            tree[trees + node] = np.where(key < 0, tree[trees + node], key)
            while node[0] > 1:
                node = node >> 1
                tree[trees + node] = np.minimum(tree[trees + 2 * node], tree[trees + 2 * node + 1])
    found = token.reshape(count, row) >= 0
    packed = token.reshape(count, row)[found].astype("<i4").tobytes()
    ends = (4 * np.cumsum(found.sum(axis=1))).tolist()
    return [packed[start:end] for start, end in zip([0, *ends], ends)]


class Codec:
    """Texts to packed 32-bit ids, and ids to bytes. Ids of short pieces are remembered."""

    def __init__(self, vocabulary: bytes):
        self.ranks = read_ranks(vocabulary)
        self.pair_ranks = PairRanks(self.ranks)
        self.packed = Remembered(entry_bytes=240)
        self.tokens = np.full(self.pair_ranks.never, None, object)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Packed ids of each text in turn."""
        waiting, held = [], 0
        for text in texts:
            waiting.append(split_pieces(text))
            held += len(waiting[-1])
            if held >= PIECES_AT_ONCE:
                yield from self._pack(waiting)
                waiting, held = [], 0
        yield from self._pack(waiting)

    def _pack(self, texts: list[list[str]]) -> list[bytes]:
        self.packed.open()
        new = list(set().union(*texts).difference(self.packed))
        self._merge(new)
        packed = [b"".join(map(self.packed.__getitem__, pieces)) for pieces in texts]
        for piece in new:
            if len(piece) > LONGEST_REMEMBERED:
                del self.packed[piece]
        return packed

    def _merge(self, pieces: list[str]) -> None:
        by_width: dict[int, list[str]] = {}
        for piece in pieces:
            text = piece.encode("utf-8")
            if text in self.ranks or len(text) > LONGEST_REMEMBERED:
                self.packed[piece] = np.array(merge_piece(text, self.ranks), "<i4").tobytes()
            else:
                by_width.setdefault(1 << (len(text) - 1).bit_length(), []).append(piece)
        for width, alike in by_width.items():
            step = TREE_CELLS // width
            for i in range(0, len(alike), step):
                part = alike[i : i + step]
                texts = [piece.encode("utf-8") for piece in part]
                self.packed.update(zip(part, merge_side_by_side(texts, width, self.pair_ranks)))

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self.tokens[ids].tolist())


@lru_cache(maxsize=2)
def _codec(vocabulary: bytes) -> Codec:
    return Codec(vocabulary)


def _id_arrays(packed: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *map(len, packed)]) // 4
    values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(packed))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


def encode(text: Column, vocabulary: bytes) -> Column:
    """Ids of each text as an array of integers; a NULL or empty text has none."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return _id_arrays(list(_codec(vocabulary).encode(t.as_py() for t in texts)))

    # A plan that reads the ids several times must not encode the text again for each.
    return ids.asNondeterministic()(F.coalesce(text, F.lit("")))


def encode_and_decode(text: Column, vocabulary: bytes) -> Column:
    """``ids`` as by ``encode`` and ``decoded``, the bytes that these ids stand for.

    Both steps share one pass, and one copy of the vocabulary, in each Python worker.
    """

    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def both(texts: pa.Array) -> pa.Array:
        codec = _codec(vocabulary)
        packed = list(codec.encode(t.as_py() for t in texts))
        decoded = pa.array([codec.decode(np.frombuffer(ids, "<i4")) for ids in packed], pa.binary())
        return pa.StructArray.from_arrays([_id_arrays(packed), decoded], ["ids", "decoded"])

    return both.asNondeterministic()(F.coalesce(text, F.lit("")))


def decode(ids: Column, vocabulary: bytes) -> Column:
    """The bytes that an array of ids stands for; NULL for a NULL array."""

    @F.arrow_udf("binary")
    def texts(batch: pa.Array) -> pa.Array:
        codec = _codec(vocabulary)
        values, ends = batch.values.to_numpy(zero_copy_only=False), batch.offsets.to_pylist()
        return pa.array([
            codec.decode(values[start:end]) if known else None
            for start, end, known in zip(ends, ends[1:], batch.is_valid().to_pylist())
        ], pa.binary())

    return texts(ids)


def encode_documents(
    docs: DataFrame, vocabulary: bytes, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key`` and ``token_ids`` of every row's whole text.

    One row per input row, repeated rows included; other columns are left out. NULL
    and empty texts give an empty array, an empty table no rows.
    """
    return docs.select(F.col(key), encode(whole_text(text), vocabulary).alias("token_ids"))


def run_byte_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every stored document, decode the ids again, and report digests of both.

    Equal ``decoded_sha256`` and SHA-256 of the text show that nothing was lost.
    """
    vocabulary = tokenizer_file("byte_bpe_50k.tiktoken")
    coded = documents(spark, folder).select("doc_id", encode_and_decode(whole_text(), vocabulary).alias("coded"))
    return coded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )
