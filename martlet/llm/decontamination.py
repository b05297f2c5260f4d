"""Benchmark passages in a corpus, found through a positional inverted index.

The index is a table of segments. A segment holds the documents of about
SLICE_BYTES of text: its distinct terms in order, and for each term the places
where it stands. Segments are built and searched where they lie, so neither a
frequent word nor a passage that many documents share gathers in one task.

A search looks up the words of every window of the benchmark items, starts from
the postings of each window's rarest word, shifts them by the word's place in
the window, and keeps what the postings of the next rarer words confirm.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.text import ALPHANUMERIC, find_words, flat_text, slices

WINDOW = 10
#: Windows that a search hands to every task at once, 8 bytes for each of their words.
_WINDOWS_AT_ONCE = 100_000


def build_index(docs: DataFrame) -> DataFrame:
    """The positional index of documents (doc_id, text), a row per segment.

    Columns: segment, doc_ids (array), first_word, terms, term_start and places
    (packed integers). A null text has no words; repeated rows are indexed each
    on their own.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        for batch in slices(batches):
            words = find_words(*flat_text(batch.column("text")), ALPHANUMERIC)
            hashes = words.hashes()
            places = np.argsort(hashes, kind="stable")
            terms, term_start = np.unique(hashes[places], return_index=True)
            packed = [words.first.astype("<i8"), terms.astype("<u8"), term_start.astype("<i4"), places.astype("<i4")]
            ids = batch.column("doc_id")
            yield pa.RecordBatch.from_arrays(
                [pa.array([segment], pa.int64()), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                 *[pa.array([p.tobytes()], pa.binary()) for p in packed]],
                ["segment", "doc_ids", "first_word", "terms", "term_start", "places"])
            segment += 1

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        segments, f"segment long, doc_ids array<{kind}>, first_word binary, terms binary, term_start binary, places binary")


def item_windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Every run of `size` words of items (item_id, text); an item of fewer words is one run, one of none has no run."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(*flat_text(batch.column("text")), ALPHANUMERIC)
            hashes, rows, runs = words.hashes(), [], []
            for row, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
                for at in range(a, max(b - size, a) + 1 if b > a else a):
                    rows.append(row)
                    runs.append(hashes[at : min(at + size, b)].astype("<u8").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id").take(pa.array(rows, pa.int64())), pa.array(runs, pa.binary())], ["item_id", "words"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(windows, f"item_id {kind}, words binary")


class _Segment:
    """One index row, ready for look-ups of many (term, place) pairs at once."""

    def __init__(self, row: dict):
        self.first_word = np.frombuffer(row["first_word"], "<i8")
        self.terms = np.frombuffer(row["terms"], "<u8")
        places = np.frombuffer(row["places"], "<i4").astype(np.int64)
        self.start = np.append(np.frombuffer(row["term_start"], "<i4").astype(np.int64), len(places))
        term = np.repeat(np.arange(len(self.terms), dtype=np.int64), np.diff(self.start))
        self.postings = (term << 32) | places

    def holds(self, term: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Whether each term stands at a place from `first` to `last`."""
        at = np.searchsorted(self.postings, (term << 32) | np.maximum(first, 0))
        found = self.postings[np.minimum(at, len(self.postings) - 1)]
        return (at < len(self.postings)) & (found <= (term << 32) + last)

    def matches(self, words: np.ndarray, length: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Window, first place and whether exact, for each place where all words stand within `slack` of theirs."""
        nothing = np.zeros(0, np.int64)
        if not len(self.terms) or not len(words):
            return nothing, nothing, nothing.astype(bool)
        used = np.arange(words.shape[1]) < length[:, None]
        term = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        window = np.flatnonzero(((self.terms[term] == words) | ~used).all(axis=1))
        term, used = term[window], used[window]
        times = np.where(used, self.start[term + 1] - self.start[term], np.iinfo(np.int64).max)
        rarest = np.argsort(times, axis=1, kind="stable")

        # the rarest word's postings, shifted to where the window would begin
        rows = np.arange(len(window))
        anchor = term[rows, rarest[:, 0]]
        count = self.start[anchor + 1] - self.start[anchor]
        row = np.repeat(rows, count)
        inside = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        begin = (self.postings[self.start[anchor][row] + inside] & 0xFFFFFFFF) - rarest[row, 0]
        document = np.searchsorted(self.first_word, begin + rarest[row, 0], side="right") - 1
        low, high = self.first_word[document], self.first_word[document + 1] - 1
        exact = (begin >= low) & (begin + length[window][row] - 1 <= high)
        for k in range(1, words.shape[1]):
            place = rarest[row, k]
            more = used[row, place]
            own, at = term[row, place], begin + place
            near = ~more | self.holds(own, np.maximum(at - slack, low), np.minimum(at + slack, high))
            exact &= ~more | (self.holds(own, at, at) if slack else near)
            keep = near if slack else near & exact
            row, begin, low, high, exact = row[keep], begin[keep], low[keep], high[keep], exact[keep]
        return window[row], np.maximum(begin, low), exact


def search_index(index: DataFrame, items: DataFrame, size: int = WINDOW, slack: int = 2) -> DataFrame:
    """Where the indexed documents hold windows of `size` words of benchmark items (item_id, text).

    Returns a row per document: doc_id, n_words, hit_words (places of words
    inside an exact occurrence), items (those with exact occurrences) and
    near_items (those whose window's words all stand within `slack` places of
    where the phrase has them). Windows reach the tasks in blocks of bounded
    size; every block is searched in every segment.
    """
    windows = item_windows(items, size).select("item_id", "words", F.xxhash64("words").alias("part")).checkpoint()
    blocks = max(1, -(-windows.count() // _WINDOWS_AT_ONCE))
    ids, item = index.schema["doc_ids"].dataType.elementType.simpleString(), items.schema["item_id"].dataType.simpleString()
    schema = (f"segment long, document int, doc_id {ids}, n_words long, hit_words array<int>, "
              f"items array<{item}>, near_items array<{item}>")

    def found_in(block: int) -> DataFrame:
        rows = windows.where(F.pmod("part", F.lit(blocks)) == block).toArrow()
        runs = [np.frombuffer(w, "<u8") for w in rows["words"].to_pylist()]
        length = np.array([len(r) for r in runs], np.int64)
        words = np.zeros((len(runs), size), np.uint64)
        for i, run in enumerate(runs):
            words[i, : len(run)] = run
        item_ids = rows["item_id"].combine_chunks()
        names = item_ids.dictionary_encode()
        names = names if isinstance(names, pa.DictionaryArray) else names.combine_chunks()
        item_of = names.indices.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)

        def lists(document: np.ndarray, values: np.ndarray, n: int, of) -> pa.Array:
            pairs = np.unique(np.stack([document, values]), axis=1)
            at = np.searchsorted(pairs[0], np.arange(n + 1))
            return pa.ListArray.from_arrays(pa.array(at, pa.int32()), of(pairs[1]))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    row = batch.slice(i, 1)
                    segment = _Segment({c: row.column(c)[0].as_buffer() for c in ("first_word", "terms", "term_start", "places")})
                    window, begin, exact = segment.matches(words, length, slack)
                    doc_ids = row.column("doc_ids").flatten()
                    n, first = len(doc_ids), segment.first_word
                    document = np.searchsorted(first, begin, side="right") - 1
                    long = length[window][exact]
                    places = np.repeat(begin[exact], long) + np.arange(long.sum()) - np.repeat(np.cumsum(long) - long, long)
                    holder = np.repeat(document[exact], long)
                    named = lambda i: names.dictionary.take(pa.array(i, pa.int64(), mask=i < 0))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(n, row.column("segment")[0].as_py())), pa.array(np.arange(n, dtype=np.int32)), doc_ids,
                        pa.array(np.diff(first)),
                        lists(holder, places - first[holder], n, lambda v: pa.array(v.astype(np.int32))),
                        lists(document[exact], item_of[window[exact]], n, named),
                        lists(document, item_of[window], n, named),
                    ], ["segment", "document", "doc_id", "n_words", "hit_words", "items", "near_items"])

        return index.mapInArrow(search, schema)

    found = reduce(DataFrame.unionByName, map(found_in, range(blocks)))
    if blocks > 1:
        every = lambda c: F.array_distinct(F.flatten(F.collect_list(c))).alias(c)
        found = found.groupBy("segment", "document").agg(
            F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), every("hit_words"), every("items"), every("near_items"))
    return found.drop("segment", "document")


def find_contamination(docs: DataFrame, items: DataFrame, size: int = WINDOW, slack: int = 2) -> DataFrame:
    """Store the index of `docs` in the checkpoint folder and search it for `items`; see search_index."""
    return search_index(build_index(docs).checkpoint(), items, size, slack)


def drop_contaminated(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """The documents without any exact window of the items, all columns as they were.

    A row without doc_id stays, since no finding names it.
    """
    found = find_contamination(docs, items, size, slack=0).where("size(hit_words) > 0").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
