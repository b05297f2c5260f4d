"""Class-based n-gram scoring: exchange clustering, class transitions and word emissions.

A text's probability is the product over its tokens of P(class | context) *
P(word | class). The context is the class of the token before, as far as a task
can tell it without a lookup: the most frequent words and the endings of all
others are clustered into a few contexts. Every word of the corpus has a class
of its own choice, taken from the contexts in which it stands. Words that are
not in the corpus are known by their ending. The words' counts and classes stay
a distributed table; tasks hold those of the most frequent ones and the others
are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.text import Words, find_words, flat_text, slices, sums

#: Frequent words and endings that tell the context of the next word, contexts, and word classes. Number 0 of each is the text's end.
_FREQUENT, _ENDINGS, _CONTEXTS, _CLASSES = 256, 255, 48, 128
_UNITS = 1 + _FREQUENT + _ENDINGS
#: The most words whose counts and classes every task holds.
_AT_HAND = 65_536
#: Taken from each word's count for words that are not in the corpus.
_DISCOUNT = 0.75
_SWEEPS = 5
#: Occurrences in the usual contexts of its ending that are added to a word's own when it chooses a class.
_USUAL = 2.0


def _endings(words: Words) -> np.ndarray:
    last = words.flat[words.end - 1].astype(np.uint32)
    before = np.where(words.end - words.start > 1, words.flat[words.end - 2], 0).astype(np.uint32)
    return ((before << 8 | last) * np.uint32(2654435761) >> np.uint32(8)) % _ENDINGS


def _distinct(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An index of each distinct combination of keys, sorted by the last key first, and how often it occurs."""
    order = np.lexsort(keys)
    new = np.ones(len(order), bool)
    new[1:] = np.any([np.diff(k[order]) != 0 for k in keys], axis=0)
    begins = np.flatnonzero(new)
    return order[begins], np.diff(np.append(begins, len(order)))


def _word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        own, times = np.unique(find_words(*flat_text(batch.column("text"))).hashes().view(np.int64), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(times)], ["word", "n"])


def exchange_classes(pairs: np.ndarray, classes: int = _CONTEXTS, sweeps: int = 6) -> np.ndarray:
    """A class for each unit, from the counts of neighbouring units (before, after).

    Units start in turn by frequency. Then each is moved to the class that most
    raises the likelihood of the class bigrams, until a sweep moves none. Unit 0
    stays alone in class 0.
    """
    pairs = pairs.astype(np.float64)
    n = len(pairs)
    of = np.zeros(n, np.int64)
    by_count = np.argsort(-pairs[1:].sum(axis=1), kind="stable") + 1
    of[by_count] = 1 + np.arange(n - 1) % (classes - 1)
    member = np.zeros((n, classes))
    member[np.arange(n), of] = 1
    together = member.T @ pairs @ member
    gain = lambda x: x * np.log(np.maximum(x, 1e-300))
    for _ in range(sweeps):
        moved = 0
        for unit in by_count:
            after, before, own = pairs[unit] @ member, pairs[:, unit] @ member, pairs[unit, unit]
            old = of[unit]
            after[old] -= own
            before[old] -= own
            together[old] -= after
            together[:, old] -= before
            together[old, old] -= own
            left, right = together.sum(axis=1), together.sum(axis=0)
            value = (gain(together + after) - gain(together)).sum(axis=1) + (gain(together + before[:, None]) - gain(together)).sum(axis=0)
            # the class's own cell gets both kinds of pairs at once
            d = np.diag(together)
            value += gain(d + after + before + own) - gain(d + after) - gain(d + before) + gain(d)
            value -= gain(left + after.sum() + own) - gain(left) + gain(right + before.sum() + own) - gain(right)
            value[0] = -np.inf
            new = int(np.argmax(value))
            if value[new] <= value[old] + 1e-6:
                new = old
            together[new] += after
            together[:, new] += before
            together[new, new] += own
            if new != old:
                member[unit, old], member[unit, new], of[unit] = 0, 1, new
                moved += 1
        if not moved:
            break
    return of


@dataclass
class ClassModel:
    """All words with counts and classes (a table), and small arrays: the words at hand, contexts, and log10 probabilities."""

    words: DataFrame
    tokens: int
    types: int
    texts: int
    frequent: np.ndarray
    context_of: np.ndarray
    known: np.ndarray
    known_counts: np.ndarray
    known_classes: np.ndarray
    transition: np.ndarray
    class_size: np.ndarray
    ending_class: np.ndarray
    new_word: np.ndarray


def _units(words: Words, hashes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The unit of each word; `frequent` holds the frequent words' hashes in order."""
    units = 1 + _FREQUENT + _endings(words).astype(np.int64)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
        units = np.where(frequent[at] == hashes, 1 + at, units)
    return units


def _neighbours(units: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Unit before and unit of every token, the end of each text included, the n + 1 bounds of texts, and the words' places."""
    bounds = first + np.arange(len(first))
    own = np.zeros(bounds[-1], np.int64)
    places = np.arange(len(units)) + np.repeat(np.arange(len(first) - 1), np.diff(first))
    own[places] = units
    return np.roll(own, 1), own, bounds, places


def _cell_sums(rows: DataFrame, add: Callable[[np.ndarray, pa.RecordBatch], None], shape: tuple[int, int]) -> np.ndarray:
    """A small matrix to which `add` adds the share of each batch, summed over all tasks."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = np.zeros(shape)
        for batch in batches:
            add(part, batch)
        cells = np.flatnonzero(part)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(part.ravel()[cells])], ["cell", "n"])

    found = rows.mapInArrow(total, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    matrix = np.zeros(shape)
    matrix.ravel()[found["cell"].to_numpy()] = found["n"].to_numpy()
    return matrix


def _seen_contexts(batch: pa.RecordBatch) -> np.ndarray:
    """How often each word of the batch stands in each context."""
    seen = np.zeros((batch.num_rows, _CONTEXTS))
    word = np.repeat(np.arange(batch.num_rows), batch.column("contexts").value_lengths().to_numpy(zero_copy_only=False))
    seen[word, batch.column("contexts").flatten().to_numpy()] = batch.column("times").flatten().to_numpy()
    return seen


def _choose(seen: np.ndarray, by_class: np.ndarray) -> np.ndarray:
    """The class, never 0, whose own contexts (a column of `by_class`) make those in each row of `seen` likeliest."""
    usual = by_class.sum(axis=1, keepdims=True) + 1
    likely = np.log((by_class + 5 * usual / usual.sum()) / (by_class.sum(axis=0) + 5))
    return 1 + np.argmax(seen @ likely[:, 1:], axis=1)


def fit_classes(docs: DataFrame) -> ClassModel:
    """Count the words of all documents (text), give each a class and estimate the probabilities.

    First the frequent words and the endings are clustered into contexts. The
    classes then start as the most frequent words. In each sweep every word of
    the corpus moves to the class whose contexts fit its own best, and the
    classes' contexts are counted anew. Null texts count as empty; without any
    documents the model gives all words the chances of new ones.
    """
    docs = docs.select("text")
    counts = docs.mapInArrow(_word_rows, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    frequent = np.sort(counts.orderBy(F.desc("n"), "word").limit(_FREQUENT).toArrow()["word"].to_numpy())
    texts = docs.count()

    def add_pairs(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for part in slices([batch]):
            words = find_words(*flat_text(part.column("text")))
            before, own, _, _ = _neighbours(_units(words, words.hashes().view(np.int64), frequent), words.first)
            total += np.bincount(before * _UNITS + own, minlength=total.size).reshape(total.shape)

    pairs = _cell_sums(docs, add_pairs, (_UNITS, _UNITS))
    context_of = exchange_classes(pairs)

    def word_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(*flat_text(batch.column("text")))
            hashes = words.hashes().view(np.int64)
            before, _, _, places = _neighbours(_units(words, hashes, frequent), words.first)
            context = context_of[before[places]]
            at, times = _distinct(context, hashes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[at]), pa.array(_endings(words)[at].astype(np.int32)), pa.array(context[at].astype(np.int32)), pa.array(times)],
                ["word", "ending", "context", "n"])

    words = docs.mapInArrow(word_contexts, "word long, ending int, context int, n long").groupBy("word", "ending", "context").agg(
        F.sum("n").alias("n")).groupBy("word", "ending").agg(F.sum("n").alias("n"), F.collect_list(F.struct("context", "n")).alias("seen")).select(
        "word", "ending", "n", F.col("seen.context").alias("contexts"), F.col("seen.n").alias("times")).checkpoint()

    # what words of each ending lose to new words, by context
    by_ending = _DISCOUNT * _cell_sums(
        words, lambda total, batch: np.add.at(total, batch.column("ending").to_numpy(), _seen_contexts(batch) / batch.column("n").to_numpy()[:, None]),
        (_ENDINGS, _CONTEXTS)) + 0.5 / _CONTEXTS
    usual = _USUAL * by_ending / by_ending.sum(axis=1, keepdims=True)
    member = np.zeros((_UNITS, _CONTEXTS))
    member[np.arange(_UNITS), context_of] = 1
    by_context = member.T @ pairs
    by_class = by_context[:, np.argsort(-pairs.sum(axis=0)[1:], kind="stable")[: _CLASSES - 1] + 1]
    by_class = np.column_stack([np.zeros(_CONTEXTS), by_class])

    def classes(batch: pa.RecordBatch, seen: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return _choose(seen + usual[batch.column("ending").to_numpy()], centres)

    for _ in range(_SWEEPS):
        centres = by_class

        def add_words(total: np.ndarray, batch: pa.RecordBatch) -> None:
            seen = _seen_contexts(batch)
            np.add.at(total, classes(batch, seen, centres), seen * (1 - _DISCOUNT / batch.column("n").to_numpy())[:, None])

        by_class = _cell_sums(words, add_words, (_CLASSES, _CONTEXTS)).T
        ending_class = _choose(by_ending, centres)
        np.add.at(by_class.T, ending_class, by_ending)

    def word_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = classes(batch, _seen_contexts(batch), centres).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pa.array(own)], ["word", "n", "class"])

    words = words.mapInArrow(word_classes, "word long, n long, class int").checkpoint()
    class_size = np.log10(np.maximum(by_class.sum(axis=0), 1e-3))
    by_class[:, 0] = by_context[:, 0]
    share = (by_class.sum(axis=0) + 1) / (by_class.sum() + _CLASSES)
    transition = np.log10((by_class + 5 * share) / (by_class.sum(axis=1, keepdims=True) + 5))

    # words at hand: all whose counts have so many binary digits that few enough are left
    digits = F.length(F.bin("n"))
    least, types = 1, 0
    for row in sorted(words.groupBy(digits.alias("digits")).count().collect(), reverse=True):
        types += row["count"]
        if types > _AT_HAND:
            least = max(least, row.digits + 1)
    top = words.where(digits >= least).orderBy("word").toArrow()
    return ClassModel(
        words, int(pairs.sum()), types + (texts > 0), texts, frequent, context_of, *(top[c].to_numpy() for c in ("word", "n", "class")),
        transition, class_size, ending_class, np.log10(by_ending.sum(axis=1)) - class_size[ending_class])


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Log10 probabilities of documents (doc_id, text), one row each.

    Returns doc_id, n_tokens (words and the text's end), n_known (tokens seen in
    training), train_tokens, base_score (single words, one added to each count)
    and score (the class model). A null or empty text is its end alone.
    """
    small = {k: v for k, v in vars(model).items() if k != "words"}
    divisor = np.log10(model.tokens + model.types + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = type("Model", (), small)
        row = TaskContext.get().partitionId() << 33
        for batch in slices(batches):
            words = find_words(*flat_text(batch.column("text")))
            hashes = words.hashes().view(np.int64)
            before, _, bounds, places = _neighbours(_units(words, hashes, m.frequent), words.first)
            context = m.context_of[before]
            ends = m.transition[context[bounds[1:] - 1], 0]
            context = context[places]
            at = np.minimum(np.searchsorted(m.known, hashes), max(len(m.known) - 1, 0))
            here = m.known[at] == hashes if len(m.known) else np.zeros(len(hashes), bool)
            count, own = (v[at] if len(m.known) else np.zeros(len(hashes), np.int64) for v in (m.known_counts, m.known_classes))
            total = ends + sums(np.where(here, m.transition[context, own] + np.log10(np.maximum(count - _DISCOUNT, 0.1)) - m.class_size[own], 0.0), words.first)
            base = sums(np.where(here, np.log10(count + 1.0), 0.0), words.first) + np.log10(m.texts + 1) - divisor * np.diff(bounds)
            # distinct words whose counts are not at hand, for the join
            rare = np.flatnonzero(~here)
            found, times = _distinct(context[rare], hashes[rare], words.document[rare])
            rare = rare[found]
            ending = _endings(words)[rare]
            starts = pa.array(np.searchsorted(words.document[rare], np.arange(batch.num_rows + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(starts, pa.array(v)) for v in (
                hashes[rare], times.astype(np.int32), context[rare].astype(np.int32),
                (m.transition[context[rare], m.ending_class[ending]] + m.new_word[ending]).astype(np.float32))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(batch.num_rows)), batch.column("doc_id"), pa.array(np.diff(bounds)),
                 pa.array(sums(here, words.first) + (m.texts > 0)), pa.array(base), pa.array(total), *lists],
                ["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "words", "times", "contexts", "new_word"])
            row += batch.num_rows

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(score, (
        f"row long, doc_id {kind}, n_tokens long, n_known long, base_score double, score double, "
        "words array<long>, times array<int>, contexts array<int>, new_word array<float>")).checkpoint()
    rare = scored.select("row", F.explode(F.arrays_zip("words", "times", "contexts", "new_word")).alias("w")).select(
        "row", F.col("w.words").alias("word"), F.col("w.times").alias("times"), F.col("w.contexts").alias("context"), F.col("w.new_word").alias("new_word"))
    # one row for each context and class: 6,144 in all
    in_class = docs.sparkSession.createDataFrame(pa.table({
        "context": np.repeat(np.arange(_CONTEXTS, dtype=np.int32), _CLASSES), "class": np.tile(np.arange(_CLASSES, dtype=np.int32), _CONTEXTS),
        "chance": (model.transition - model.class_size).ravel()}))
    rare = rare.join(model.words, "word", "left").join(F.broadcast(in_class), ["context", "class"], "left")
    added = rare.groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("more_base"),
        F.sum(F.col("times") * F.coalesce(F.col("chance") + F.log10(F.col("n") - _DISCOUNT), F.col("new_word"))).alias("more"))
    plus = lambda c, more: (F.col(c) + F.coalesce(more, F.lit(0))).alias(c)
    return scored.drop("words", "times", "contexts", "new_word").join(added, "row", "left").select(
        "doc_id", "n_tokens", plus("n_known", "more_known"), F.lit(model.tokens).cast("long").alias("train_tokens"),
        plus("base_score", "more_base"), plus("score", "more"))
