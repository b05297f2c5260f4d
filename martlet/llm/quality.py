"""Quality rules: plain text counts and a classifier of hashed word and character n-grams.

The classifier is a logistic regression on the mean weight of a text's n-grams,
so a long text costs no more memory than its n-grams and scores the same
however often it repeats itself. It is fitted on labelled rows and its scores
are calibrated on labelled rows that the fit has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.text import NOT_BLANK, find_lines, find_words, flat_text, hash_ranges, hash_windows, slices, sums, window_places

#: Table size of each n-gram kind: words, word pairs, 3-character and 5-character pieces.
_BITS = 15
_KINDS = 4
#: Rows that the fit looks at together.
_FIT_ROWS = 100
MIN_WORDS = 50
MOST_REPEATED_PERCENT = 50

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CODE_POINT = (np.arange(256) & 0xC0) != 0x80


def _repeats(values: np.ndarray, bounds: np.ndarray, later_only: bool) -> np.ndarray:
    """Marks values that occur twice or more in their document; with `later_only`, not the first of each."""
    out = np.zeros(len(values), bool)
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a > 1:
            order = np.argsort(values[a:b], kind="stable")
            same = np.diff(values[a:b][order]) == 0
            out[a + order[1:][same]] = True
            if not later_only:
                out[a + order[:-1][same]] = True
    return out


def text_counts(flat: np.ndarray, at: np.ndarray) -> dict[str, np.ndarray]:
    """Per document: words, their code points, symbols, repeated lines, and words inside repeated 3-word windows."""
    words = find_words(flat, at, lower=False)
    places, bounds = window_places(words.first, 3)
    windows = hash_windows(words.hashes(), 3)[places] if len(places) else np.zeros(0, np.uint64)
    again = places[_repeats(windows, bounds, later_only=False)]
    covered = np.zeros(len(words.start), bool)
    for k in range(3):
        covered[again + k] = True

    line_start, line_end, first_line = find_lines(flat, at)
    worded = np.searchsorted(words.start, line_end) > np.searchsorted(words.start, line_start)
    lines = hash_ranges(flat, line_start[worded], line_end[worded])
    line_bounds = np.concatenate([[0], np.cumsum(worded)])[first_line]
    repeated = _repeats(lines, line_bounds, later_only=True)
    return {
        "n_words": words.counts,
        "word_chars": sums(NOT_BLANK[flat] & _CODE_POINT[flat], at),
        "n_symbols": sums(_SYMBOLS[flat], at),
        "n_dup_lines": sums(repeated, line_bounds),
        "n_repeat_words": sums(covered, words.first),
    }


def _ngrams(flat: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed features of each n-gram kind, with the bounds of each document's features."""
    shift = np.uint64(64 - _BITS)
    words = find_words(flat, at, lower=False)
    hashes = words.hashes()
    yield (hashes >> shift).astype(np.int64), words.first
    places, bounds = window_places(words.first, 2)
    pairs = hash_windows(hashes, 2)
    yield (pairs[places] >> shift).astype(np.int64), bounds
    letters = flat.astype(np.uint32)
    for size in (3, 5):
        code = np.zeros(max(0, len(flat) - size + 1), np.uint32)
        for k in range(size):
            code = code * np.uint32(0x01000193) ^ letters[k : k + len(code)]
        code = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BITS)
        # pieces that would reach into the next document count for neither
        ends = np.maximum(at[1:] - size + 1, at[:-1])
        yield code, np.stack([at[:-1], ends])


def _means(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    first, last = bounds if bounds.ndim == 2 else (bounds[:-1], bounds[1:])
    first, last = np.minimum(first, len(values)), np.minimum(last, len(values))
    return (total[last] - total[first]) / np.maximum(last - first, 1)


@dataclass
class QualityModel:
    """Weights of each hashed n-gram by kind, a bias, and the calibration's slope and shift."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def raw(self, flat: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self.bias + sum(_means(w[codes], bounds) for w, (codes, bounds) in zip(self.weights, _ngrams(flat, at)))

    def score(self, flat: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The calibrated probability that each text is good."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.raw(flat, at) + self.shift, -30, 30)))


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The share of each hashed n-gram in a text, as two binary columns: at most _KINDS * 2^_BITS entries."""
    for batch in slices(batches):
        flat, at = flat_text(batch.column("text"))
        kinds = list(_ngrams(flat, at))
        index, share = [], []
        for d in range(batch.num_rows):
            found = []
            for k, (codes, bounds) in enumerate(kinds):
                first, last = bounds[:, d] if bounds.ndim == 2 else bounds[d : d + 2]
                own, times = np.unique(codes[first:last], return_counts=True)
                found.append((own.astype(np.int32) + (k << _BITS), (times / max(1, last - first)).astype(np.float32)))
            index.append(np.concatenate([f[0] for f in found]).astype("<i4").tobytes())
            share.append(np.concatenate([f[1] for f in found]).astype("<f4").tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("label").cast(pa.int32()), pa.array(index, pa.binary()), pa.array(share, pa.binary())],
            ["label", "index", "share"])


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = 800, passes: int = 60) -> QualityModel:
    """Fit the classifier on documents (doc_id, text) with a label `quality` of 0 or 1.

    At most `per_label` rows of each label are used, those with the smallest
    hash of doc_id; every fourth of them is held back for the calibration,
    where it stands for as many labelled rows as its label has for each used one.
    Rows without text or label are left out. With one label only, every text
    gets that label's score.
    """
    labels = labels.where("quality IN (0, 1)").select("doc_id", F.col("quality").alias("label"))
    total = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    chosen = None
    for label in (0, 1):
        some = labels.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
        chosen = some if chosen is None else chosen.unionByName(some)
    rows = (
        docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")
        .mapInArrow(_feature_rows, "label int, index binary, share binary").where("length(index) > 0").toArrow()
    )
    rows = rows.sort_by([("label", "ascending"), ("index", "ascending")])
    y = rows["label"].to_numpy().astype(np.float64)
    if len(set(y)) < 2:
        return QualityModel(np.zeros((_KINDS, 1 << _BITS), np.float32), 4.0 * (2 * y.mean() - 1) if len(y) else 4.0)
    held = np.arange(len(y)) % 4 == 3
    # both labels weigh the same in the fit; the calibration puts the true rate back
    share_of = [0.5 / max(1, (y[~held] == label).sum()) for label in (0, 1)]
    weight = np.where(held, 0.0, np.where(y == 1, share_of[1], share_of[0]))
    blocks = []
    for batch in rows.to_batches(max_chunksize=_FIT_ROWS):
        index, share = ([np.frombuffer(v.as_buffer(), kind) for v in batch.column(c)] for c, kind in (("index", "<i4"), ("share", "<f4")))
        blocks.append((np.cumsum([0, *map(len, index[:-1])]), np.concatenate(index), np.concatenate(share)))
    del rows, batch, index, share
    # the fitted rows' memory goes back to the system, not into Arrow's pool
    pa.default_memory_pool().release_unused()

    size = _KINDS << _BITS
    w, bias, seen, seen_bias = np.zeros(size), 0.0, np.full(size, 1e-12), 1e-12
    margins = lambda: np.concatenate([np.add.reduceat(share * w[index], at) for at, index, share in blocks]) + bias
    for _ in range(passes):
        error = weight * (1 / (1 + np.exp(-np.clip(margins(), -30, 30))) - y)
        slope, done = 1e-9 * w, 0
        for at, index, share in blocks:
            own = np.repeat(error[done : done + len(at)], np.diff(np.append(at, len(index))))
            slope += np.bincount(index, share * own, size)
            done += len(at)
        seen += slope**2
        seen_bias += error.sum() ** 2
        w -= 3.0 * slope / np.sqrt(seen)
        bias -= 0.3 * error.sum() / np.sqrt(seen_bias)
    z = margins()
    stands_for = [total[label] / min(total[label], per_label) for label in (0, 1)]
    a, b = _calibrate(z[held], y[held], np.where(y[held] == 1, stands_for[1], stands_for[0]))
    return QualityModel(w.reshape(_KINDS, -1).astype(np.float32), float(bias), a, b)


def _calibrate(z: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and shift that make 1 / (1 + exp(-(slope * z + shift))) a probability of y = 1 (Platt scaling of weighted rows)."""
    good, bad = (y == 1).sum(), (y == 0).sum()
    if not good or not bad:
        return 1.0, 0.0
    target = np.where(y == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    loss = lambda a, b: (weight * (np.logaddexp(0, a * z + b) - target * (a * z + b))).sum() + 5e-4 * (a - 1) ** 2
    a, b = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * z + b, -30, 30)))
        v, error = weight * np.maximum(p * (1 - p), 1e-9), weight * (p - target)
        gradient = np.array([(error * z).sum() + 1e-3 * (a - 1), error.sum()])
        curve = np.array([[(v * z * z).sum() + 1e-3, (v * z).sum()], [(v * z).sum(), v.sum() + 1e-6]])
        step = np.linalg.solve(curve, gradient)
        # a whole step can overshoot and then swing for ever
        while loss(a - step[0], b - step[1]) > loss(a, b) and abs(step).max() > 1e-9:
            step /= 2
        a, b = a - step[0], b - step[1]
    return float(max(a, 1e-3)), float(b)


def judge_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """The documents with their counts, base_failed, quality_score and kept as further columns.

    `base_failed` marks texts under MIN_WORDS words or with more than
    MOST_REPEATED_PERCENT percent of their words inside repeated 3-word
    windows. `kept` is false for those and for scores under `threshold`. A null
    text has no words and fails. Repeated rows are judged alike, each in place.
    Columns of `docs` with one of these names are replaced.
    """
    made = [field.split()[0] for field in COUNTS.split(", ")] + ["base_failed", "quality_score", "kept"]
    docs = docs.drop(*made)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            flat, at = flat_text(batch.column("text"))
            counts = text_counts(flat, at)
            n, again = counts["n_words"], counts["n_repeat_words"]
            failed = (n < MIN_WORDS) | (100 * again > MOST_REPEATED_PERCENT * n)
            score = model.score(flat, at)
            columns = [pa.array(c.astype(np.int64)) for c in counts.values()] + [pa.array(failed), pa.array(score), pa.array(~failed & (score >= threshold))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *made])

    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(judge, f"{fields}, {COUNTS}, base_failed boolean, quality_score double, kept boolean")
