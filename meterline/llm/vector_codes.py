"""Short codes for embedding vectors by product quantization in exact integer arithmetic.

A vector becomes whole numbers and is cut into parts; each part is named by its nearest
entry in a codebook of its own. Distances need the products of all parts with all entries,
a matrix product. Numbers are broken into limbs so small that every sum in a product of
two limbs stays below 2^53, where float64 holds whole numbers exactly; the limb products are
then put together as 64-bit integers. So the fast floating-point matrix routines give the
same codes on every machine and for any spread of the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.relational import bounded_broadcast
from meterline.session import run_folder
from meterline.tables import read_table_file

SCALE = 1024  # a component x counts as floor(SCALE * x)
PARTS = 4
ENTRIES = 256  # of each part's codebook; one byte names an entry
ROUNDS = 4
LARGEST = 1 << 25  # scaled components beyond this have no exact distance in 64 bits
ROWS_AT_ONCE = 4096  # rows whose distances to all entries are held together


def whole_numbers(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have only finite components, and the scaled components of all those.

    The second array holds the usable vectors one after the other, of whatever lengths.
    """
    values = vectors.flatten()  # leaves out what lies under a NULL list
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    x = values.cast(pa.float64()).to_numpy(zero_copy_only=False)  # NULL becomes NaN
    bad = np.concatenate(([0], np.cumsum(~np.isfinite(x))))
    ends = np.cumsum(sizes)
    usable = vectors.is_valid().to_numpy(zero_copy_only=False) & (bad[ends] == bad[ends - sizes])
    with np.errstate(over="ignore"):
        scaled = np.floor(x[np.repeat(usable, sizes)] * SCALE)
    return usable, np.clip(scaled, -2.0 * LARGEST, 2.0 * LARGEST).astype(np.int64)


def same_length(vectors: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which vectors are usable, which of those can be coded, and a matrix of the latter."""
    usable, numbers = whole_numbers(vectors)
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)[usable]
    fits = sizes == length
    matrix = numbers[np.repeat(fits, sizes)].reshape(int(fits.sum()), length)
    small = (np.abs(matrix) <= LARGEST).all(axis=1)
    fits[fits] = small
    return usable, fits, matrix[small]


def limbs(numbers: np.ndarray, bits: int) -> list[np.ndarray]:
    """Float arrays of whole numbers of at most ``2**bits`` that, each shifted by ``bits``
    more than the one before, add up to ``numbers``. The last one carries the signs."""
    parts = []
    while (np.abs(numbers) > 1 << bits).any():
        high = numbers >> bits
        parts.append((numbers - (high << bits)).astype(np.float64))
        numbers = high
    return [*parts, numbers.astype(np.float64)]


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of integer matrices, exact as long as the results fit in 64 bits."""
    length = max(a.shape[1], 1)
    bits = (53 - length.bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    rights = limbs(b, bits)
    for i, left in enumerate(limbs(a, bits)):
        for j, right in enumerate(rights):
            total += (left @ right.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry (of equal ones the first) and its squared distance."""
    distance = (codebook * codebook).sum(axis=1) - 2 * exact_product(parts, codebook)
    index = distance.argmin(axis=1)
    return index, distance[np.arange(len(parts)), index] + (parts * parts).sum(axis=1)


def _assigned(batch: pa.Array, codebooks: np.ndarray) -> Iterator[tuple]:
    """For the vectors of a batch, a few thousand at a time: usable and fitting ones, their
    parts, and the entries and distances of those."""
    n_parts, _, width = codebooks.shape
    for offset in range(0, len(batch), ROWS_AT_ONCE):
        usable, fits, matrix = same_length(batch.slice(offset, ROWS_AT_ONCE), n_parts * width)
        parts = matrix.reshape(-1, n_parts, width)
        found = [nearest(parts[:, p], codebooks[p]) for p in range(n_parts)]
        yield usable, fits, parts, [f[0] for f in found], [f[1] for f in found]


def first_codebooks(
    vectors: DataFrame, parts: int, entries: int, key: str, vector: str
) -> np.ndarray | None:
    """Parts of the usable vectors of smallest id, as (part, entry, position).

    The first usable vector gives the length that vectors must have to be coded. None where
    there is no usable vector.
    """

    def usable_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, numbers = whole_numbers(batch.column(1))
            sizes = pc.list_value_length(batch.column(1)).to_numpy(zero_copy_only=False)[usable]
            ends = np.cumsum([0, *sizes.astype(np.int64)])
            known = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(numbers))
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(usable)), known], ["id", "numbers"])

    rows = vectors.select(F.col(key).cast("long").alias("id"), vector).mapInArrow(
        usable_rows, "id long, numbers array<long>"
    ).where(F.size("numbers") % parts == 0).where(
        (F.size("numbers") > 0) & (F.array_max(F.transform("numbers", F.abs)) <= LARGEST)
    )
    order = [F.col("id").asc_nulls_last(), F.col("numbers")]
    first = rows.orderBy(*order).limit(1).collect()
    if not first:
        return None
    length = len(first[0].numbers)
    chosen = rows.where(F.size("numbers") == length).orderBy(*order).limit(entries).collect()
    matrix = np.array([row.numbers for row in chosen], np.int64)
    return matrix.reshape(len(chosen), parts, length // parts).transpose(1, 0, 2).copy()


def improve(vectors: DataFrame, codebooks: np.ndarray, vector: str) -> np.ndarray:
    """Replace each entry by the mean, rounded down, of the parts that it is nearest to."""
    n_parts, n_entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(codebooks), np.zeros((n_parts, n_entries), np.int64)
        for batch in batches:
            for _, _, parts, entries, _ in _assigned(batch.column(0), codebooks):
                for p, entry in enumerate(entries):
                    np.add.at(sums[p], entry, parts[:, p])
                    counts[p] += np.bincount(entry, minlength=n_entries)
        used = np.repeat(counts.reshape(-1) > 0, width)
        yield pa.RecordBatch.from_pydict({
            "cell": np.arange(sums.size)[used],
            "total": sums.reshape(-1)[used],
            "n": np.repeat(counts.reshape(-1), width)[used],
        })

    totals = vectors.select(vector).mapInArrow(add_up, "cell long, total long, n long").groupBy("cell").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n")
    ).toArrow()  # one row per number in the codebooks
    better = codebooks.copy().reshape(-1)
    better[totals["cell"].to_numpy()] = totals["total"].to_numpy() // totals["n"].to_numpy()
    return better.reshape(codebooks.shape)


def train_codebooks(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
    key: str = "vec_id", vector: str = "embedding",
) -> np.ndarray | None:
    """Codebooks as an integer array (part, entry, position), learned from all vectors.

    They start from the vectors of smallest id; each round is one pass over the table, of
    which only sums per entry leave the tasks. Only the codebooks, whose size does not
    depend on the number of vectors, are held by the driver. None for a table without a
    usable vector.
    """
    codebooks = first_codebooks(vectors, parts, entries, key, vector)
    for _ in range(rounds if codebooks is not None else 0):
        codebooks = improve(vectors, codebooks, vector)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray | None, vector: str = "embedding") -> DataFrame:
    """All columns but the vector, with ``code`` (two hex digits per part) and ``error``.

    Rows whose vector is NULL or has a NULL or non-finite component are left out; repeated
    rows stay. ``code`` and ``error`` (the squared distance in scaled units) are NULL for
    vectors of another length than the codebooks' and those with a scaled component beyond
    ``LARGEST``. Columns named ``code`` or ``error`` are replaced.
    """
    others = [c for c in vectors.columns if c not in (vector, "code", "error")]
    held = vectors.select(F.struct(*others).alias("row"), F.col(vector).alias("vector"))
    if codebooks is None:
        codebooks = np.zeros((1, 1, 1), np.int64)
    digits = np.array([f"{i:02x}" for i in range(codebooks.shape[1])], object)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for usable, fits, _, entries, distances in _assigned(batch.column(1), codebooks):
                codes, errors = np.full(len(fits), None, object), np.full(len(fits), None, object)
                codes[fits] = sum((digits[entry] for entry in entries[1:]), digits[entries[0]])
                errors[fits] = sum(distances)
                rows = batch.column(0).slice(offset, len(usable)).filter(pa.array(usable))
                offset += len(usable)
                yield pa.RecordBatch.from_arrays(
                    [rows, pa.array(codes, pa.string()), pa.array(errors, pa.int64())], ["row", "code", "error"]
                )

    row_type = held.schema["row"].dataType.simpleString()
    return held.mapInArrow(encode, f"row {row_type}, code string, error long").select("row.*", "code", "error")


def codebook_digest(codebooks: np.ndarray | None) -> str:
    """SHA-256 of all numbers in the codebooks, by part, entry and position."""
    numbers = [] if codebooks is None else codebooks.reshape(-1).tolist()
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


def run_vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Compress every stored embedding to four bytes and report what that costs per label."""
    vectors = read_table_file(spark, folder, "embeddings")
    codebooks = train_codebooks(vectors)
    path = run_folder(spark, "codes")
    encode_vectors(vectors.select("vec_id", "label", "embedding"), codebooks).write.parquet(path)
    coded = spark.read.parquet(path)
    labels = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(bounded_broadcast(labels), F.col("label").eqNullSafe(F.col("of_label")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")
    )
