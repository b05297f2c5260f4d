"""Near-duplicate documents by SuperMinHash signatures over word shingles.

Each shingle visits the signature's positions in an order of its own and offers
at its j-th visit a rank between j and j + 1. A position keeps its smallest
rank. Ranks of one shingle are thus spread over the positions, which lowers the
estimate's variance against independent hashes, and once no position holds a
rank above j, later visits cannot change it and the document is done.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.grouping import group_similar
from martlet.llm.text import find_words, flat_text, hash_windows, mix, slices, window_places

SHINGLE = 5
SIMILAR_PERCENT = 75
#: Signature positions; bands and positions in each. A pair at 75 % shares no band once in 200,000 pairs.
POSITIONS, BANDS, ROWS = 1024, 32, 4
#: Lowest bits of each position that are compared before texts are. At 75 % they differ in 192 positions on average,
#: with a deviation under 13, and in more than 246 once in 100,000 pairs; a first look takes the first 256 positions.
_BITS, _MOST_APART = 2, {256: 78, POSITIONS: 246}


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of each text in order, and the n + 1 bounds; under SHINGLE words, one for all words."""
    words = find_words(*flat_text(texts))
    hashes, counts = words.hashes(), words.counts
    places, bounds = window_places(words.first, SHINGLE)
    windows = hash_windows(hashes, SHINGLE)[places] if len(places) else np.zeros(0, np.uint64)
    sets = []
    for d, n in enumerate(counts):
        if n >= SHINGLE:
            own = np.sort(windows[bounds[d] : bounds[d + 1]])
            sets.append(own[np.append(True, own[1:] != own[:-1])])
        elif n:
            sets.append(hash_windows(hashes[words.first[d] : words.first[d + 1]], int(n)))
        else:
            sets.append(hashes[:0])
    sizes = np.array([len(s) for s in sets], np.int64)
    return np.concatenate([hashes[:0], *sets]), np.concatenate([[0], np.cumsum(sizes)])


def superminhash(shingles: np.ndarray, bounds: np.ndarray, positions: int = POSITIONS) -> np.ndarray:
    """Signatures of sets, a row each; `positions` is a power of two. A rank is its visit in the high half, then 32 random bits."""
    n = len(bounds) - 1
    signature = np.full(n * positions, np.iinfo(np.uint64).max, np.uint64)
    base = np.repeat(np.arange(n) * positions, np.diff(bounds))
    order = mix(shingles ^ np.uint64(0xD1B54A32D192ED03))
    # an odd stride from a random start passes every position once
    first, stride = order.astype(np.int64) & (positions - 1), (order >> np.uint64(32)).astype(np.int64) | 1
    look = 1
    for visit in range(positions):
        if not len(shingles):
            break
        rank = (mix(shingles + np.uint64(visit * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(32)) | np.uint64(visit << 32)
        np.minimum.at(signature, base + ((first + visit * stride) & (positions - 1)), rank)
        if visit + 1 < look:
            continue
        look += 1 + look // 4
        open_sets = signature.reshape(n, positions).max(axis=1) >= np.uint64((visit + 1) << 32)
        going = open_sets[base // positions]
        if not going.all():
            shingles, base, first, stride = shingles[going], base[going], first[going], stride[going]
    return signature.reshape(n, positions)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: set size, a 128-bit digest of the set, band keys, and the lowest bits of each position."""
    lists = lambda rows: pa.ListArray.from_arrays(
        pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(np.ascontiguousarray(rows).view(np.int64).ravel()))
    for batch in slices(batches, rows=2_000):
        shingles, bounds = shingle_sets(batch.column("text"))
        signature = superminhash(shingles, bounds)
        bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signature), 1))
        for k in range(ROWS):
            bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + signature[:, k * BANDS : (k + 1) * BANDS])
        digests = []
        for salt in (0x1B873593CC9E2D51, 0x2545F4914F6CDD1D):
            total = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles ^ np.uint64(salt)), dtype=np.uint64)])
            digests.append(pa.array((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)))
        bits = np.hstack([np.packbits((signature >> np.uint64(b) & np.uint64(1)).astype(np.uint8), axis=1) for b in range(_BITS)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(np.diff(bounds)), *digests, lists(bands), lists(bits.view(np.uint64))],
            ["doc_id", "n_shingles", "digest", "digest2", "keys", "bits"])


def _alike(x: str, y: str) -> Column:
    small, large = F.least(f"{x}.n_shingles", f"{y}.n_shingles"), F.greatest(f"{x}.n_shingles", f"{y}.n_shingles")
    differs = lambda i: F.col(f"{x}.bits")[i].bitwiseXOR(F.col(f"{y}.bits")[i])
    longs = POSITIONS // 64
    apart = [F.bit_count(reduce(Column.bitwiseOR, (differs(b * longs + i) for b in range(_BITS)))) for i in range(longs)]
    return reduce(Column.__and__, (sum(apart[: n // 64]) <= most for n, most in _MOST_APART.items()), 100 * small >= SIMILAR_PERCENT * large)


def _sets(texts: pa.Array) -> list[np.ndarray]:
    shingles, bounds = shingle_sets(texts)
    return np.split(shingles, bounds[1:-1])


def _similar(x: np.ndarray, y: np.ndarray) -> bool:
    both = np.concatenate([x, y])
    both.sort()
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= SIMILAR_PERCENT * (len(both) - common)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents (doc_id, text) tied by shingle sets that are at least SIMILAR_PERCENT alike.

    Returns doc_id (an integer), n_shingles, component_id (the smallest doc_id
    reachable over links) and kept (true for that document). Texts with equal
    sets are one item in the search. A text without words is tied to none. Rows
    that repeat a doc_id share a group. A row without doc_id has no component
    and is kept.
    """
    docs = docs.select("doc_id", "text")
    signed = docs.mapInArrow(
        _signatures, "doc_id long, n_shingles long, digest long, digest2 long, keys array<long>, bits array<long>").checkpoint()
    named = signed.where("doc_id IS NOT NULL AND n_shingles > 0")
    same_set = ["n_shingles", "digest", "digest2"]
    sets = named.groupBy(same_set).agg(F.min("doc_id").alias("id"))
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    items = named.join(sets.select(F.col("id").alias("doc_id")).distinct(), "doc_id").select(
        F.col("doc_id").alias("id"), "n_shingles", "bits", "keys")
    groups = group_similar(items, _alike, lambda ids: texts, _sets, _similar)
    tied = sets.join(groups, "id", "left").select(*same_set, F.coalesce("component", "id").alias("component_id"))
    found = signed.select("doc_id", *same_set).join(tied, same_set, "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents less all but one of each near-duplicate group, all columns as they were."""
    copies = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
