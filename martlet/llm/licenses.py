"""License notices in texts, found by conditional compression.

A block of text that names a license is compressed with each known wording as a
raw Zstandard dictionary. Wordings that save enough over plain compression are
compared with the block word by word, and those that differ from it in a
license's name or number are out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words that name a license. Numbers of up to three digits and marks such as "by-nc" tell licenses apart as well.
_NAME_WORDS = {
    "mit", "isc", "bsd", "apache", "gnu", "lesser", "affero", "mozilla", "cc", "cc0", "attribution", "attribution-sharealike",
    "attribution-noncommercial", "attribution-noderivatives", "attribution-noncommercial-sharealike", "attribution-noncommercial-noderivatives",
}
_NUMBER = re.compile(r"\d{1,3}(\.\d+)*|by-[a-z-]+")
_NAMED = r"(?i)licen[sc]e|permission is hereby|permission to use|redistributions? |public domain|software is provided|above copyright notice"
_NAMES = re.compile(_NAMED)
_SENTENCE_END = re.compile(r"[.!?]+(?=\s|$)|\n")
#: Line breaks with at most white space and comment marks between them.
_PARAGRAPH_END = re.compile(r"\n[ \t#*/;-]*(?=\n)")
_WORD = re.compile(r"cc0|[a-z]+(?:-[a-z]+)*|\d+(?:\.\d+)*")
_MARKS = re.compile(r"[\s#*/;]+")
_LEAST_SAVED = 0.3
#: A block without a license's name must have this many words in common with the wording, and this share of its own.
_LEAST_COMMON, _LEAST_SHARE = 10, 0.7
#: In paragraphs of fewer characters a sentence that fits comes before the paragraph.
_SHORT = 160


def license_wordings() -> dict[str, list[str]]:
    """Short notices, file headers and texts of public licenses, by SPDX identifier."""
    folder = Path(__file__).parent / "license_texts"
    return {path.stem: path.read_text().split("\n----\n") for path in sorted(folder.glob("*.txt"))}


def _words(text: str) -> list[str]:
    return [w.removesuffix(".0") for w in _WORD.findall(text.lower())]


def _telling(words: list[str]) -> set[str]:
    return {w for w in words if w in _NAME_WORDS or _NUMBER.fullmatch(w)}


def _paragraphs(text: str) -> Iterator[tuple[int, int]]:
    """First and last place of each paragraph that names a license."""
    done = 0
    while named := _NAMES.search(text, done):
        start = done
        for mark in _PARAGRAPH_END.finditer(text, done, named.start()):
            start = mark.end()
        ended = _PARAGRAPH_END.search(text, named.end())
        done = len(text) if ended is None else ended.start()
        yield start, done


def _sentences(text: str, done: int, end: int) -> Iterator[tuple[int, int]]:
    """First and last place of each sentence or line between two places that names a license."""
    while named := _NAMES.search(text, done, end):
        start = max(done, *(text.rfind(mark, done, named.start()) + 1 for mark in ("\n", ". ", "! ", "? ")))
        ended = _SENTENCE_END.search(text, named.end(), end)
        done = end if ended is None else ended.end()
        yield start, done


class _Judge:
    """Compares blocks of text with the wordings of licenses."""

    def __init__(self, wordings: dict[str, list[str]]):
        import zstandard

        self.plain, self.known = zstandard.ZstdCompressor(level=3), {}
        self.wordings = []
        for name, texts in wordings.items():
            # the first wording is the short notice: its telling words are the license's own
            own = _telling(_words(texts[0]))
            for text in texts:
                data = _MARKS.sub(" ", text.lower()).encode()
                primed = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(data * 2, dict_type=zstandard.DICT_TYPE_RAWCONTENT))
                self.wordings.append((name, own, _words(text), primed))
        self.frame = len(self.plain.compress(b""))
        self.longest = max(len(words) for _, _, words, _ in self.wordings)

    def fits(self, block: str, whole: bool = False) -> list[tuple]:
        """Licenses whose wording agrees with the block, best first: name, saved, missing and
        added words, and whether the block has the license's numbers.

        With `whole`, most of the block must be the wording.
        """
        if (block, whole) not in self.known:
            if len(self.known) > 50_000:
                self.known.clear()
            self.known[block, whole] = self._compare(block, whole)
        return self.known[block, whole]

    def notices(self, text: str) -> list[tuple[int, int, list[tuple]]]:
        """First and last place of each notice in a text, and the licenses that fit it."""
        found = []
        for start, end in _paragraphs(text):
            whole = self.fits(text[start:end], whole=True)
            sentences = [(a, b, self.fits(text[a:b])) for a, b in _sentences(text, start, end)] if not whole or end - start < _SHORT else []
            found += [(start, end, whole)] if whole and not any(fits for _, _, fits in sentences) else sentences
        return found

    def _compare(self, block: str, whole: bool) -> list[tuple]:
        words = _words(block)
        if not words or whole and _LEAST_SHARE * len(words) > self.longest:
            return []
        data = _MARKS.sub(" ", block.lower()).encode()
        alone = len(self.plain.compress(data)) - self.frame
        ranked = sorted(
            ((1 - (len(primed.compress(data)) - self.frame) / max(alone, 1), name, own, other) for name, own, other, primed in self.wordings),
            key=lambda r: (-r[0], r[1]))
        found = {}
        for saved, name, own, other in ranked:
            if saved < _LEAST_SAVED:
                break
            if name in found:
                continue
            edits = SequenceMatcher(None, other, words, False).get_opcodes()
            common = [w for kind, a, b, _, _ in edits if kind == "equal" for w in other[a:b]]
            # a block may quote a part of the wording: what stands before and after that part is not missing
            missing = [w for kind, a, b, _, _ in edits if kind != "equal" and (kind == "replace" or 0 < a and b < len(other)) for w in other[a:b]]
            added = [w for kind, _, _, c, d in edits if kind != "equal" for w in words[c:d]]
            much = len(common) >= _LEAST_SHARE * len(words)
            if (own <= set(common) and (much or not whole) or much and len(common) >= _LEAST_COMMON) and not _telling(missing + added):
                numbered = all(w in common for w in own if w[0].isdigit())
                found[name] = (name, saved, missing, added, numbered)
        return list(found.values())


def _numbered(fits: list[tuple]) -> list[tuple]:
    return [f for f in fits if f[4]]


def _resolve(fits: list[tuple], sure: set[str]) -> tuple:
    """The license of a block: the only one with its numbers in it, or that the document names elsewhere, or the family of all that fit."""
    if not fits:
        return None, None, [], []
    for few in (_numbered(fits), [f for f in fits if f[0] in sure]):
        if len(few) == 1:
            return few[0][:4]
    families = {f[0].split("-")[0] for f in fits}
    return (families.pop() if len(families) == 1 else None, *fits[0][1:4])


def scan_licenses(docs: DataFrame, wordings: dict[str, list[str]] | None = None) -> DataFrame:
    """License notices in documents (doc_id, text), a row for each.

    A notice is a paragraph that is mostly a license's wording, or else a
    sentence that names a license. Returns doc_id, start and length
    (characters), license, saved (the share of the block's compressed size that
    the wording saves), missing and added (the words that differ). Wording that
    several licenses share, or that lacks the version, counts for the license
    that the document names elsewhere; without one, license is the family, such
    as BSD, or null.
    Sentences that fit no license have license and saved null. Null and empty
    texts have no rows, nor has an empty table; repeated rows give repeated findings.

    `wordings` holds texts by license, the short notice with its full name first.
    """
    wordings = wordings or license_wordings()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = _Judge(wordings)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                found = judge.notices(text)
                sure = {_numbered(fits)[0][0] for _, _, fits in found if len(_numbered(fits)) == 1}
                for start, end, fits in found:
                    block = text[start:end]
                    rows.append((doc_id, start + len(block) - len(block.lstrip()), len(block.strip()), *_resolve(fits, sure)))
            columns = list(zip(*rows)) or [()] * 7
            kinds = [batch.schema.field("doc_id").type, pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.list_(pa.string()), pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "start", "length", "license", "saved", "missing", "added"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").where(F.col("text").rlike(_NAMED)).mapInArrow(
        scan, f"doc_id {kind}, start long, length long, license string, saved double, missing array<string>, added array<string>")
