"""Product quantization of embeddings in exact integer arithmetic.

Vectors become integers, are cut into equal parts, and each part is replaced by
the number of its nearest codebook entry. Every step is a sum or a product of
integers, so codebooks and codes are the same however the rows are partitioned.

Distances need dot products of integers, and only floating-point matrix products
are fast. Integers are therefore broken into limbs so narrow that every sum of a
limb product stays below 2^53, where float64 is exact; the limbs' products are put
together again as 64-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.vectors import finite_vectors, is_finite_vector

#: Integer components must be smaller than this, so that squared distances of up to 128 components fit in 64 bits.
_LARGEST = 2**27


def _limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """Float64 limbs of `bits` bits, lowest first; the highest one carries the sign."""
    limbs = []
    while x.size and max(int(x.max()), -int(x.min())) >= 1 << bits:
        limbs.append((x & ((1 << bits) - 1)).astype(np.float64))
        x = x >> bits
    return [*limbs, x.astype(np.float64)]


def exact_matmul(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """`x @ y` for int64 matrices (or stacks of them) whose products fit in 64 bits, by exact float64 products of limbs."""
    bits = (53 - x.shape[-1].bit_length()) // 2
    out = np.zeros(np.broadcast_shapes(x.shape[:-2], y.shape[:-2]) + (x.shape[-2], y.shape[-1]), np.int64)
    right = _limbs(y, bits)
    for i, a in enumerate(_limbs(x, bits)):
        for j, b in enumerate(right):
            out += (a @ b).astype(np.int64) << (bits * (i + j))
    return out


def _parts(column: pa.Array, books: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """The integer parts [part, vector, component] of a batch's finite vectors, and the vectors' places."""
    parts, _, width = books.shape
    vectors, at = finite_vectors(column, parts * width)
    scaled = np.floor(vectors * scale)
    if scaled.size and np.abs(scaled).max() >= _LARGEST:
        raise ValueError(f"vector components times {scale} must be below {_LARGEST}")
    return scaled.astype(np.int64).reshape(-1, parts, width).transpose(1, 0, 2), at


def nearest_entries(parts: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For parts [part, vector, component], the first nearest entry of the part's codebook and its squared distance."""
    own, entry = (parts * parts).sum(axis=2), (books * books).sum(axis=2)
    distances = own[:, :, None] - 2 * exact_matmul(parts, books.transpose(0, 2, 1)) + entry[:, None, :]
    nearest = distances.argmin(axis=2)
    return nearest, np.take_along_axis(distances, nearest[:, :, None], axis=2)[:, :, 0]


def _entry_sums(vectors: DataFrame, books: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Over all vectors, the componentwise sum and the number of the parts that each codebook entry is nearest to."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_parts, entries, width = books.shape
        # the last component counts the parts
        total = np.zeros((n_parts, entries, width + 1), np.int64)
        for batch in batches:
            parts, _ = _parts(batch.column("embedding"), books, scale)
            chosen = nearest_entries(parts, books)[0][:, None, :] == np.arange(entries)[:, None]
            counted = np.concatenate([parts, np.ones((*parts.shape[:2], 1), np.int64)], axis=2)
            total += exact_matmul(chosen.astype(np.int64), counted)
        flat = total.ravel()
        used = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(flat[used])], ["cell", "total"])

    # one row per component of the codebooks, whatever the number of vectors
    rows = vectors.select("embedding").mapInArrow(sums, "cell long, total long").groupBy("cell").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    cells = np.zeros((*books.shape[:2], books.shape[2] + 1), object)
    for row in rows:
        cells.flat[row.cell] = int(row.total)
    return cells[..., :-1], cells[..., -1]


def fit_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, scale: int = 4096, rounds: int = 6) -> np.ndarray:
    """Codebooks [part, entry, component] of integers for the parts of `vectors` (vec_id, embedding).

    Components are multiplied by `scale` and rounded down. The codebooks start
    as the parts of the `entries` smallest vec_ids (fewer if there are fewer
    vectors). In each round an entry becomes the mean, rounded down, of all parts
    nearest to it; ties go to the lower entry, and unused entries stay. Vectors
    that are null, empty, of another length than the smallest vec_id's, or hold a
    null or non-finite component are left out. Without any vector, there are no
    entries. The table is read once a round.
    """
    first = vectors.where(is_finite_vector("embedding")).select("vec_id", "embedding").orderBy(
        F.asc_nulls_last("vec_id"), "embedding").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    width = len(first[0].embedding)
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    start = pa.array([r.embedding for r in first], pa.list_(pa.float64()))
    books = _parts(start, np.zeros((parts, 1, width // parts), np.int64), scale)[0]
    for _ in range(rounds):
        sums, counts = _entry_sums(vectors, books, scale)
        used = counts > 0
        books = books.copy()
        books[used] = (sums[used] // counts[used][:, None]).astype(np.int64)
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray, scale: int = 4096) -> DataFrame:
    """The columns of `vectors` but the embedding, with codes (one byte a part) and error, the summed squared distances.

    Vectors that `fit_codebooks` leaves out have no row. Codebooks hold at most
    256 entries.
    """
    others = [f for f in vectors.schema.fields if f.name not in ("embedding", "codes", "error")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not books.size:
                continue
            parts, at = _parts(batch.column("embedding"), books, scale)
            nearest, distances = nearest_entries(parts, books)
            codes = [row.tobytes() for row in nearest.T.astype(np.uint8)]
            kept = batch.take(pa.array(at))
            yield pa.RecordBatch.from_arrays(
                [*[kept.column(f.name) for f in others], pa.array(codes, pa.binary()), pa.array(distances.sum(axis=0))],
                [*[f.name for f in others], "codes", "error"])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in others] + ["codes binary", "error long"])
    return vectors.select(*[f"`{f.name}`" for f in others], "embedding").mapInArrow(encode, schema)
