"""Token ids of a corpus in compressed shards with random access.

Documents are encoded in order of their key and written as shards. Each shard is
compressed by Re-Pair: pairs of neighbouring symbols that occur often are replaced by
new symbols, again and again, until no pair is frequent. A shard stores its rules and
how many ids each symbol stands for, so one document, or a stretch of one, is decoded
without the rest. Rules never reach across documents.
"""

from __future__ import annotations

import struct
import unicodedata
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterline.llm.files import locate
from meterline.llm.texts import byte_symbols, documents, tokenizer_file, whole_text
from meterline.session import run_folder

SHARD_IDS = 2_000_000  # a shard is closed once it holds this many ids
FEWEST = 64  # a pair that occurs less often in a shard stays as it is
PAIRED_SYMBOLS = 2048  # symbols that can take part in new pairs, the most frequent ones
RULES_PER_ROUND = 1024
REMEMBERED_WORDS = 1_000_000
LONGEST_REMEMBERED = 64
_HEADER = struct.Struct("<4sIQQQ")  # name, alphabet, documents, rules, symbols


class WordIds(dict):
    """Packed 32-bit ids per UTF-8 word, encoded when a word is first asked for.

    The tokenizer drops white space, so a text's ids are those of its words in turn.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.letters = tokenizer, dict(enumerate(byte_symbols()))

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8")
        if len(text) > 1 and text[-1] in ".," and text[-2].isalpha():
            packed = self[word[:-1]] + self[word[-1:]]  # letters and marks never share a token
        elif "A" <= text[0] <= "Z" and text.isalpha():
            packed = self[word[:1].lower() + word[1:]]
        elif text.isalpha() and text == text.lower() and unicodedata.is_normalized("NFC", text):
            letters = text if text.isascii() else word.decode("latin-1").translate(self.letters)
            packed = array("I", [t.id for t in self.tokenizer.model.tokenize(letters)]).tobytes()
        else:
            packed = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = packed
        return packed


@lru_cache(maxsize=1)
def _word_ids(vocabulary: bytes) -> WordIds:
    return WordIds(Tokenizer.from_str(vocabulary.decode("utf-8")))


def frequent_pairs(symbols: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most frequent pairs, and where each position's pair stands among them (-1: not).

    A frequent pair consists of frequent symbols, so an exact table of counts over the
    most frequent symbols is enough. Pairs with the end-of-document id are left alone.
    """
    counts = np.bincount(symbols)
    counts[end : end + 1] = 0
    top = np.argsort(-counts, kind="stable")[: PAIRED_SYMBOLS - 1]
    top = top[counts[top] >= FEWEST]
    rank = np.full(len(counts), PAIRED_SYMBOLS - 1, np.int32)
    rank[top] = np.arange(len(top), dtype=np.int32)
    ranks = rank[symbols]
    codes = ranks[:-1] * PAIRED_SYMBOLS + ranks[1:]
    table = np.bincount(codes, minlength=PAIRED_SYMBOLS**2)
    square = table.reshape(PAIRED_SYMBOLS, PAIRED_SYMBOLS)
    square[-1, :] = square[:, -1] = 0
    chosen = np.flatnonzero(table >= FEWEST)
    chosen = chosen[np.argsort(-table[chosen], kind="stable")][:RULES_PER_ROUND]
    place = np.full(len(table), -1, np.int32)
    place[chosen] = np.arange(len(chosen), dtype=np.int32)
    return top[chosen // PAIRED_SYMBOLS], top[chosen % PAIRED_SYMBOLS], place[codes]


def compress(ids: np.ndarray, alphabet: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Re-Pair: the remaining symbols, and the rules (symbol ``alphabet + i`` is rule ``i``)."""
    symbols, rules = ids.astype(np.int32), [np.zeros((0, 2), np.int64)]
    following = alphabet
    while len(symbols) > 1:
        left, right, place = frequent_pairs(symbols, end)
        if not len(left):
            break
        rules.append(np.stack([left, right], axis=1))
        # Pairs may overlap: in a run of neighbouring ones, every second is replaced.
        at = np.flatnonzero(place >= 0)
        starts = np.where(np.diff(at, prepend=-2) > 1, at, 0)
        at = at[(at - np.maximum.accumulate(starts)) % 2 == 0]
        symbols[at] = following + place[at]
        left_over = np.ones(len(symbols), bool)
        left_over[at + 1] = False
        symbols = symbols[left_over]
        following += len(left)
    return symbols, np.concatenate(rules)


def shard_bytes(keys: list, lengths: list[int], ids: np.ndarray, end: int) -> bytes:
    """A shard: header, keys, a NULL mark per key, symbols per document, rules, symbols."""
    alphabet = int(ids.max()) + 1
    symbols, rules = compress(ids, alphabet, end)
    expansions = expansion_lengths(rules, alphabet)
    ends = np.searchsorted(np.cumsum(expansions[symbols]), np.cumsum(lengths)) + 1
    return b"".join([
        _HEADER.pack(b"RPS1", alphabet, len(keys), len(rules), len(symbols)),
        np.array([k or 0 for k in keys], "<i8").tobytes(),
        np.array([k is None for k in keys], "u1").tobytes(),
        ends.astype("<u8").tobytes(), rules.astype("<u4").tobytes(),
        expansions[alphabet:].astype("<u4").tobytes(), symbols.astype("<u4" if len(expansions) > 65536 else "<u2").tobytes(),
    ])


def expansion_lengths(rules: np.ndarray, alphabet: int) -> np.ndarray:
    """Ids that each symbol stands for."""
    lengths = [1] * alphabet
    for left, right in rules.tolist():
        lengths.append(lengths[left] + lengths[right])
    return np.array(lengths, np.int64)


class Shard:
    """A shard read back; documents are decoded when asked for."""

    def __init__(self, data: bytes):
        name, alphabet, n_docs, n_rules, n_symbols = _HEADER.unpack_from(data)
        if name != b"RPS1":
            raise ValueError("not a token shard")
        at = _HEADER.size

        def take(kind: str, count: int) -> np.ndarray:
            nonlocal at
            part = np.frombuffer(data, kind, count, at)
            at += part.nbytes
            return part

        keys, missing = take("<i8", n_docs).tolist(), take("u1", n_docs)
        self.keys = [None if gone else key for key, gone in zip(keys, missing)]
        self.ends = take("<u8", n_docs).astype(np.int64)
        rules = take("<u4", 2 * n_rules).reshape(-1, 2)
        self.lengths = np.concatenate([np.ones(alphabet, np.int64), take("<u4", n_rules)])
        self.symbols = take("<u4" if alphabet + n_rules > 65536 else "<u2", n_symbols)
        texts = [(i,) for i in range(alphabet)]
        for left, right in rules.tolist():
            texts.append(texts[left] + texts[right])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.flat = np.fromiter((i for text in texts for i in text), "<u4", int(self.lengths.sum()))

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        lengths = self.lengths[symbols]
        shift = self.starts[symbols] - (np.cumsum(lengths) - lengths)
        return self.flat[np.repeat(shift, lengths) + np.arange(int(lengths.sum()))]

    def document(self, i: int, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the shard's i-th document; other symbols stay packed."""
        symbols = self.symbols[self.ends[i - 1] if i else 0 : self.ends[i]]
        upto = np.cumsum(self.lengths[symbols])
        stop = int(upto[-1]) if stop is None else min(stop, int(upto[-1]))
        first, last = np.searchsorted(upto, [start, max(stop - 1, 0)], side="right")
        skipped = int(upto[first - 1]) if first else 0
        return self.expand(symbols[first : last + 1])[start - skipped : max(stop, start) - skipped]


def write_shards(
    docs: DataFrame, path: str, vocabulary: bytes, end: int = 1, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode every row's whole text, close it with ``end``, and write shards in key order.

    Returns the stored list of shards (``shard``, ``n_docs``, ``n_ids``, ``start``: ids in all
    shards before). Ranges of keys are spread over tasks, and a task holds one shard at a
    time. Keys are integers; rows that share one are kept and follow each other in text
    order, NULL keys come first. A NULL or empty text has the end id alone; an empty table
    gives an empty list. Files of failed attempts are in no list.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _word_ids(vocabulary).__getitem__
        store, folder = locate(path)
        store.create_dir(folder, recursive=True)
        closing, part = np.array([end], "<u4").tobytes(), TaskContext.get().partitionId()
        keys, packed, held, number = [], [], 0, 0

        def close() -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.ids"
            ids = np.frombuffer(b"".join(packed), "<u4")
            with store.open_output_stream(f"{folder}/{name}") as out:
                out.write(shard_bytes(keys, [len(p) // 4 for p in packed], ids, end))
            row = {"part": part, "number": number, "shard": name, "n_docs": len(keys), "n_ids": len(ids)}
            return pa.RecordBatch.from_pylist([row])

        for batch in batches:
            for own, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys.append(own)
                # Bytes are split at the six ASCII white space characters alone.
                packed.append(b"".join(map(ids_of, body.as_buffer().to_pybytes().split())) + closing)
                held += len(packed[-1]) // 4
                if held >= SHARD_IDS:
                    yield close()
                    keys, packed, held, number = [], [], 0, number + 1
        if keys:
            yield close()

    ordered = docs.select(F.col(key).cast("long").alias("key"), whole_text(text).alias("body"))
    ordered = ordered.repartitionByRange("key").sortWithinPartitions("key", "body")
    ordered.mapInArrow(
        write, "part long, number long, shard string, n_docs long, n_ids long"
    ).write.parquet(f"{path}/list")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    listed = docs.sparkSession.read.parquet(f"{path}/list")
    return listed.select(
        "shard", "n_docs", "n_ids", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start")
    )


def read_shards(shards: DataFrame, path: str) -> DataFrame:
    """Every document of the listed shards: ``key``, ``start`` (ids before it in the corpus),
    ``n_tokens`` and ``ids`` (packed little-endian unsigned 32-bit integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = locate(path)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{folder}/{row['shard']}") as source:
                    shard = Shard(source.read())
                ids = shard.expand(shard.symbols)
                ends = np.cumsum(shard.lengths[shard.symbols])[shard.ends - 1]
                starts = np.concatenate([[0], ends[:-1]])
                packed = memoryview(ids).cast("B")
                yield pa.RecordBatch.from_pydict({
                    "key": pa.array(shard.keys, pa.int64()),
                    "start": pa.array(starts + row["start"]),
                    "n_tokens": pa.array(ends - starts),
                    "ids": pa.array([bytes(packed[4 * a : 4 * b]) for a, b in zip(starts, ends)], pa.binary()),
                })

    tasks = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return shards.repartition(tasks, "shard").mapInArrow(
        read, "key long, start long, n_tokens long, ids binary"
    )


def run_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write every stored document as token ids for training, read the shards back, and
    report where each document lies and a checksum of its ids."""
    path = run_folder(spark, "tokens")
    shards = write_shards(documents(spark, folder), path, tokenizer_file("word_bpe_49k.json"))
    return read_shards(shards, path).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
