"""Fuzzy line de-duplication: SimHash, pigeonhole blocks, edit similarity, one line kept per group.

A line is compared by its words: lower-case letters and digits, without
punctuation and spacing. Lines with the same words are one item, however short
they are. To find edited lines, words are dealt to groups by their hash, and the
SimHash of each group is a block. An edited word changes its own group's block
alone, so two lines that differ in fewer words than there are groups share a
block, and lines with more edits mostly do.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.grouping import group_similar
from martlet.llm.text import ALPHANUMERIC, NOT_BLANK, find_lines, find_words, flat_text, hash_ranges, mix, slices

#: Words from which a line is also compared with lines that are not the same.
MIN_WORDS = 8
SIMILAR = 0.85
#: Groups of words, each also joined to larger ones for short lines, and the fewest words that make a block.
_GROUPS, _LEVELS, _BLOCK_WORDS = 6, (6, 3, 2, 1), 4
#: Bits of 64 in which SimHashes of similar lines may differ: 13 on average at the least similarity, with a deviation of 3.
_MOST_BITS_APART = 24
#: Words of up to three bytes are mostly shared by all lines; they count only where a line has few others.
_SHORT_BYTES, _FEW_WORDS = 3, 4
#: Frequent words whose counts every task gets.
_COMMON_WORDS = 50_000
#: Bits of one bitmap of Spark's, bits for each line whose text is needed, and the most bits in all, of which every task gets a copy.
_BITMAP_BITS, _BITS_PER_PLACE, _MOST_PLACE_BITS = 1 << 15, 16, 1 << 27

#: Eight counters side by side: bit i of a byte as byte i of a long.
_SPREAD = np.array([sum(((b >> i) & 1) << (8 * i) for i in range(8)) for b in range(256)], np.uint64)
_MOST_ADDED = 255


def simhash_blocks(hashes: np.ndarray, lengths: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """SimHashes of lines and of their groups of words: a bit is set where it is in over half of the words' hashes.

    `hashes` and `lengths` (in bytes) are those of the words, `counts` the words
    of each line, none of them 0. Returns a long for each line, its blocks
    [lines, 12], and which of those count: groups of at least _BLOCK_WORDS
    words, and a joined group only if none of its parts counts.
    """
    n, line = len(counts), np.repeat(np.arange(len(counts)), counts)
    used = lengths > _SHORT_BYTES
    used |= (np.bincount(line, used, n) < _FEW_WORDS)[line]
    hashes, line = mix(hashes[used] ^ np.uint64(0x1B873593CC9E2D51)), line[used]
    group = ((hashes >> np.uint64(32)) % np.uint64(_GROUPS)).astype(np.uint8)
    order = np.argsort(group, kind="stable")
    cell = group[order].astype(np.int64) * n + line[order]
    octets = mix(hashes[order]).view(np.uint8).reshape(-1, 8)

    # runs of a cell's words, in pieces that eight-bit counters can hold
    first = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
    place = np.arange(len(cell)) - np.repeat(first, np.diff(np.append(first, len(cell))))
    pieces = np.flatnonzero(place % _MOST_ADDED == 0)
    begins = np.searchsorted(pieces, first)

    joined = lambda x, level: x.reshape(_GROUPS // level, level, *x.shape[1:]).sum(axis=0)
    words = np.bincount(cell, minlength=_GROUPS * n).reshape(_GROUPS, n)
    bits = {level: np.zeros((level, n, 8), np.uint8) for level in _LEVELS}
    for k in range(8):
        lanes = np.add.reduceat(_SPREAD[octets[:, k]], pieces).view(np.uint8).reshape(-1, 8)
        set_in = np.zeros((_GROUPS * n, 8), np.int32)
        set_in[cell[first]] = np.add.reduceat(lanes, begins, axis=0, dtype=np.int32)
        for level in _LEVELS:
            over_half = 2 * joined(set_in.reshape(_GROUPS, n, 8), level) > joined(words, level)[..., None]
            bits[level][..., k] = np.packbits(over_half, axis=-1, bitorder="little")[..., 0]

    finest = words >= _BLOCK_WORDS
    blocks, counting, parts = [], [], np.zeros((_GROUPS, n), bool)
    for level in _LEVELS:
        counting.append(finest if level == _GROUPS else (joined(words, level) >= _BLOCK_WORDS) & (joined(parts, level) == 0))
        parts |= np.tile(counting[-1], (_GROUPS // level, 1))
        salt = mix(np.arange(level, dtype=np.uint64) + np.uint64(level << 8))
        blocks.append(mix(bits[level].view(np.uint64)[..., 0] ^ salt[:, None]))
    return bits[1].view(np.int64)[0, :, 0], np.concatenate(blocks).T, np.concatenate(counting).T


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place, identity and word count of every line that is not blank, and SimHash and blocks of those with MIN_WORDS words."""
    for batch in slices(batches):
        flat, at = flat_text(batch.column("text"))
        start, end, first_line = find_lines(flat, at)
        words = find_words(flat, at, ALPHANUMERIC)
        counts = np.diff(np.append(np.searchsorted(words.start, start), len(words.start)))
        worded, visible = counts > 0, np.append(0, np.cumsum(NOT_BLANK[flat]))
        marks = ~worded & (visible[end] > visible[start])
        lines = np.flatnonzero(worded | marks)
        if not len(lines):
            continue
        hashes, first = words.hashes(), np.cumsum(counts) - counts
        place = np.arange(len(hashes)) - np.repeat(first, counts)
        identity, bits, n_keys = np.zeros(len(counts), np.uint64), np.zeros(len(counts), np.int64), np.zeros(len(counts), np.int64)
        # lines of marks alone are the same if all their bytes are
        identity[marks] = hash_ranges(flat, start[marks], end[marks])
        if worded.any():
            identity[worded] = np.add.reduceat(mix(hashes + mix(place.astype(np.uint64))), first[worded])
        long, keys = counts >= MIN_WORDS, np.zeros(0, np.int64)
        if long.any():
            inside = np.repeat(long, counts)
            bits[long], blocks, counting = simhash_blocks(hashes[inside], (words.end - words.start)[inside], counts[long])
            n_keys[long], keys = counting.sum(axis=1), blocks[counting].view(np.int64)
        keys = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_keys[lines])), pa.int32()), pa.array(keys))
        document = np.searchsorted(first_line, lines, side="right") - 1
        yield pa.RecordBatch.from_arrays(
            [batch.column("version").take(pa.array(document)), batch.column("doc_id").take(pa.array(document)), pa.array((lines - first_line[document]).astype(np.int32)),
             pa.array(identity[lines].view(np.int64)), pa.array(counts[lines]), pa.array(bits[lines]), keys],
            ["version", "doc_id", "line", "id", "n_words", "bits", "keys"])


def _alike(x: str, y: str) -> Column:
    apart = F.bit_count(F.col(f"{x}.bits").bitwiseXOR(F.col(f"{y}.bits")))
    small, large = F.least(f"{x}.n_words", f"{y}.n_words"), F.greatest(f"{x}.n_words", f"{y}.n_words")
    return (2 * small >= SIMILAR * (small + large)) & (apart <= _MOST_BITS_APART)


def edit_similar(x: list, y: list, least: float = SIMILAR) -> bool:
    """Whether the words that stay when x is edited into y are at least the share `least` of all words.

    Follows the furthest path on each diagonal, one more insertion or deletion
    at a time, and stops when too many are needed.
    """
    n, m = len(x), len(y)
    most = int((1 - least) * (n + m) + 1e-9)
    if n + m - 2 * (Counter(x) & Counter(y)).total() > most:
        return False
    furthest = {1: 0}
    for edits in range(most + 1):
        for diagonal in range(-edits, edits + 1, 2):
            down = diagonal == -edits or (diagonal != edits and furthest.get(diagonal - 1, -1) < furthest.get(diagonal + 1, -1))
            i = furthest[diagonal + 1] if down else furthest[diagonal - 1] + 1
            while i < n and i - diagonal < m and x[i] == y[i - diagonal]:
                i += 1
            furthest[diagonal] = i
            if i >= n and i - diagonal >= m:
                return True
    return False


def _word_lists(texts: pa.Array) -> list[list[int]]:
    words = find_words(*flat_text(texts), ALPHANUMERIC)
    hashes = words.hashes().tolist()
    return [hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]


def _lines_at(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Lines (doc_id, version, line, text) of `docs` that `places` (doc_id, version, line) names, and a few others.

    Tasks know the places as a bitmap: a document's lines are consecutive bits
    from its hash on. So only lines leave the tasks that read the documents, not
    whole texts. If there are more places than _MOST_PLACE_BITS suits, more
    other lines come along.
    """
    size = min(_MOST_PLACE_BITS, max(_BITMAP_BITS, 1 << (places.count() * _BITS_PER_PLACE).bit_length()))
    document = F.pmod(F.xxhash64("doc_id", "version"), F.lit(size))
    # bitmaps number their bits from 1
    bit = F.pmod(document + F.col("line"), F.lit(size)) + 1
    marked = places.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bitmap = np.zeros((size // _BITMAP_BITS, _BITMAP_BITS // 8), np.uint8)
    for part, bits in marked.collect():
        bitmap[part - 1] = np.frombuffer(bits, np.uint8)
    bitmap = bitmap.ravel()

    def marked_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            flat, at = flat_text(batch.column("text"))
            start, end, first = find_lines(flat, at)
            document = np.repeat(np.arange(batch.num_rows), np.diff(first))
            line = np.arange(len(start)) - first[document]
            bit = (batch.column("document").to_numpy()[document] + line) % size
            found = np.flatnonzero((bitmap[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1)
            texts = pa.array([flat[a:b].tobytes() for a, b in zip(start[found], end[found])], pa.binary()).cast(pa.string())
            of = pa.array(document[found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(of), batch.column("version").take(of), pa.array(line[found].astype(np.int32)), texts],
                ["doc_id", "version", "line", "text"])

    return docs.select("doc_id", "version", "text", document.alias("document")).mapInArrow(
        marked_lines, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, version long, line int, text string")


def _numbered_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text and the text's number, the k-th one of a kind hashed with k, so that a text's are distinct."""
    words = find_words(*flat_text(texts), ALPHANUMERIC)
    hashes, line = words.hashes(), words.document
    order = np.lexsort((hashes, line))
    hashes, line = hashes[order], line[order]
    first = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (line[1:] != line[:-1]))) if len(line) else line
    again = np.arange(len(line)) - np.repeat(first, np.diff(np.append(first, len(line))))
    return mix(hashes + again.astype(np.uint64)).view(np.int64), line


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        word, n = np.unique(_numbered_words(batch.column("text"))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(n)], ["word", "n"])


def _shared_words(size: np.ndarray, share: float) -> np.ndarray:
    """How many of its rarest words a line of `size` words needs, to have one in common with a line that shares `share` of them."""
    return size - np.ceil(size * share - 1e-9).astype(np.int64) + 1


def _rare_words(texts: DataFrame) -> DataFrame:
    """Finer keys for lines (id, text) that share a passage but little else: the rarest words of each.

    Two SIMILAR lines share so many words that they also share one of the few
    rarest ones of each, whichever words those are. Tasks know the counts of the
    _COMMON_WORDS most frequent words; only rarer ones are joined with theirs.
    """
    times = texts.mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    listed = np.array(sorted(map(tuple, times.orderBy(F.desc("n"), F.desc("word")).select("word", "n").limit(_COMMON_WORDS).collect())), np.int64).reshape(-1, 2)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            word, line = _numbered_words(batch.column("text"))
            n = np.zeros(len(word), np.int64)
            if len(listed):
                at = np.minimum(np.searchsorted(listed[:, 0], word), len(listed) - 1)
                n = np.where(listed[at, 0] == word, listed[at, 1], 0)
            order = np.lexsort((word, n, line))
            word, n = word[order], n[order]
            size = np.bincount(line, minlength=batch.num_rows)
            place = np.arange(len(line)) - (np.cumsum(size) - size)[line]
            # the order of words that are not listed is open yet, so all of them go on
            used = (place < _shared_words(size, SIMILAR / (2 - SIMILAR))[line]) | (n == 0)
            word, n, line = word[used], n[used], line[used]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(line)), pa.array(size[line]), pa.array(_shared_words(size, SIMILAR)[line]),
                 pa.array(_shared_words(size, SIMILAR / (2 - SIMILAR))[line]), pa.array(word), pa.array(n)],
                ["id", "size", "leads", "most", "word", "n"])

    words = texts.mapInArrow(rarest, "id long, size long, leads long, most long, word long, n long").checkpoint()
    words = words.where("n > 0").unionByName(words.where("n = 0").drop("n").join(times, "word"))
    lines = words.groupBy("id", "size", "leads", "most").agg(F.array_sort(F.collect_list(F.struct("n", "word"))).alias("words"))
    return lines.select("id", "size", "leads", F.posexplode(F.slice("words", F.lit(1), F.col("most").cast("int")))).select(
        "id", F.col("col.word").alias("finer"), "size", (F.col("pos") < F.col("leads")).alias("lead"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines of documents (doc_id, text) that stand more than once, up to small edits.

    Returns doc_id, line (counted from 0), group_doc_id and group_line (the
    group's first line by doc_id and place) and kept (true for that line
    alone). Groups are tied by lines with the same words, and from MIN_WORDS
    words on by lines that are SIMILAR in them. Lines without any word are tied
    if they are equal; blank ones belong to no group. Null texts have no lines.
    Rows that repeat a doc_id with another text are documents of their own, told
    apart by `version`, a hash of the text; rows repeated whole are one document.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    found = docs.mapInArrow(
        _line_rows, f"version long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, line int, id long, n_words long, bits long, keys array<long>")
    found = found.checkpoint()
    lines = found.groupBy("id", "n_words", "bits").agg(
        F.min(F.struct("doc_id", "version", "line")).alias("place"), F.count("*").alias("times"), F.first("keys").alias("keys")).checkpoint()
    items = lines.where(F.col("n_words") >= MIN_WORDS).select("id", "n_words", "bits", "keys")

    def texts(needed: DataFrame) -> DataFrame:
        places = lines.join(needed, "id").select("place.*", "id").checkpoint()
        # kept, as every later step looks lines up by it
        return _lines_at(docs, places).dropDuplicates(["doc_id", "version", "line"]).join(places, ["doc_id", "version", "line"]).select("id", "text").checkpoint()

    groups = group_similar(items, _alike, texts, _word_lists, edit_similar, _rare_words)
    grouped = lines.join(groups, "id", "left").select("id", "place", "times", F.coalesce("component", "id").alias("component"))
    firsts = grouped.groupBy("component").agg(F.min("place").alias("first"), F.sum("times").alias("times")).where("times > 1")
    repeated = grouped.select("id", "component").join(firsts, "component").select("id", "first")
    first = [F.col(c).eqNullSafe(F.col(f"first.{c}")) for c in ("doc_id", "version", "line")]
    return found.join(repeated, "id").select(
        "doc_id", "line", F.col("first.doc_id").alias("group_doc_id"), F.col("first.line").alias("group_line"),
        (first[0] & first[1] & first[2]).alias("kept"), "version")


def _without_lines(text: Column, dropped: Column) -> Column:
    """The text less the lines whose numbers stand in the array `dropped`."""

    def left(lines: Column) -> Column:
        numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
        return F.array_join(F.transform(numbers, lambda i: lines[i]), "\n")

    # held in an array of one, the lines are cut once and not for every number
    return F.transform(F.array(F.split(text, "\n", -1)), left)[0]


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without repeated lines, all columns as they were; one left without any word goes.

    Texts without repeated lines, null and empty ones included, stay as they are.
    """
    dropped = repeated_lines(docs).where("NOT kept").groupBy(F.col("doc_id").alias("_doc"), F.col("version").alias("_version")).agg(
        F.collect_set("line").alias("_lines"))
    joined = docs.join(dropped, docs["doc_id"].eqNullSafe(F.col("_doc")) & (F.xxhash64(docs["text"]) == F.col("_version")), "left")
    cleaned = joined.withColumn("text", F.when(F.col("_lines").isNull(), F.col("text")).otherwise(_without_lines(F.col("text"), F.col("_lines"))))
    return cleaned.where(r"_lines IS NULL OR text RLIKE '[^\\x20\\x09-\\x0D]'").select(docs.columns)
