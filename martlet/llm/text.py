"""Vectorised word handling for Arrow batches of UTF-8 text.

Words, their 64-bit hashes and their places are numpy arrays over a slice of
documents, so a task's memory is bounded by SLICE_BYTES of text (or by one
document, if that is longer) whatever the batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

SLICE_BYTES = 1_000_000

_BYTES = np.arange(256)
#: Byte tables: A-Z lower-cased; bytes that are no ASCII white space; letters, digits and non-ASCII.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
NOT_BLANK = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
ALPHANUMERIC = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)

_LONG_WORD = 64
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def flat_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column end to end, and the n + 1 places where texts begin; null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES, rows: int = 100_000,
) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of at most `rows` rows that hold about `limit` bytes of text."""
    for batch in batches:
        _, at = flat_text(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(at, at[first] + limit, side="right")) - 1)
            last = min(last, first + rows)
            yield batch.slice(first, last - first)
            first = last


@dataclass
class Words:
    """Words of consecutive documents: byte range and hash of each, and where each document's words begin."""

    flat: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def document(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.flat, self.start, self.end)


def find_words(flat: np.ndarray, at: np.ndarray, letters: np.ndarray = NOT_BLANK, lower: bool = True) -> Words:
    """The maximal runs of `letters` bytes inside each document of `flat`, A-Z lower-cased first if `lower`."""
    if lower:
        flat = LOWER[flat]
    inside = np.zeros(len(flat) + 1, bool)
    inside[:-1] = letters[flat]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = at[:-1][at[:-1] < len(flat)]
    begins[edges] = inside[edges]
    ends = np.zeros(len(flat) + 1, bool)
    ends[1:] = inside[:-1] & ~inside[1:]
    inner = at[(at > 0)]
    ends[inner] = inside[inner - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    return Words(flat, start, end, np.searchsorted(start, at))


def find_lines(flat: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last byte place of each \\n-separated line, and the n + 1 places where documents' lines begin."""
    breaks = np.flatnonzero(flat == 10)
    first = np.searchsorted(breaks, at) + np.arange(len(at))
    start = np.sort(np.concatenate([at[:-1], breaks + 1]), kind="stable")
    end = np.concatenate([start[1:] - 1, at[-1:]])
    # no line break stands between one document's last line and the next document
    end[first[1:] - 1] = at[1:]
    return start, end, first


def hash_ranges(flat: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, the same for equal bytes in every task."""
    length = end - start
    out = mix(length.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    padded = np.concatenate([flat, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(flat) + 1,), dtype="<u8", buffer=padded.data, strides=(1,))
    short = np.flatnonzero((length <= _LONG_WORD) & (length > 0))
    done = 0
    while len(short):
        left = length[short] - done
        piece = eights[start[short] + done] & _KEEP[np.minimum(left, 8)]
        out[short] = mix(out[short] * np.uint64(0x9E3779B97F4A7C15) ^ piece)
        done += 8
        short = short[left > 8]
    for i in np.flatnonzero(length > _LONG_WORD):
        out[i] = xxhash.xxh3_64_intdigest(flat[start[i] : end[i]].tobytes())
    return out


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of `size` consecutive items; run i begins at item i."""
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n])
    return out


def window_places(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Items that begin a run of `size` inside their own document, and the n + 1 bounds of each document's runs."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    places = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], counts)
    return places, bounds


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each document's values; `bounds` holds n + 1 places."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]
