"""Token packing into context windows of several lengths.

A document first fills whole windows of the longest tier; what is left goes to
the shortest tier that holds it. Each tier is packed on its own, gaps at the
end of longer windows are filled with documents of shorter tiers, and only the
last window of a task can need padding. Every task packs the documents it
reads, so packing moves no text between machines.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from martlet.llm.text import slices

#: The split pattern of the byte-level vocabulary's rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LOOK_AHEAD = r"|\s+(?!\S)"
_BLANK_RUN = re.compile(r"\s\s")

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, window int, step_group long"
)


class TextEncoder:
    """Byte-pair ids of texts.

    Where white space comes in single characters, the split pattern's look-ahead
    has nothing to decide, and the pattern without it runs at twice the speed.
    """

    def __init__(self, ranks_path: str):
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._any, self._single_blanks = (
            tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
            for pattern in (PATTERN, PATTERN.replace(_LOOK_AHEAD, "")))

    def encode(self, text: str) -> list[int]:
        return (self._any if _BLANK_RUN.search(text) else self._single_blanks)(text)


class _Packer:
    """Windows of one task: pieces in, finished windows out."""

    def __init__(self, tiers: tuple[int, ...], task: int, per_step: int):
        self.tiers = tiers
        self.waiting: dict[int, deque] = {t: deque() for t in tiers}
        self.tokens = dict.fromkeys(tiers, 0)
        self.next_id = task << 32
        self.task = task
        self.per_step = per_step
        self.made = dict.fromkeys(tiers, 0)
        self.rows: list[tuple] = []

    def add(self, doc_id, ids: np.ndarray) -> None:
        longest, total = self.tiers[-1], len(ids)
        whole = total - total % longest
        for start in range(0, whole, longest):
            self._close(longest, [(doc_id, start, ids[start : start + longest], total)])
        if total > whole:
            tier = next(t for t in self.tiers if total - whole <= t)
            self.waiting[tier].append((doc_id, whole, ids[whole:], total))
            self.tokens[tier] += total - whole
        for tier in reversed(self.tiers):
            while self.tokens[tier] >= 4 * tier:
                self._fill(tier)

    def _take(self, tier: int, room: int) -> tuple:
        """The next piece of a tier, cut to the room that is left; its rest stays first in line."""
        doc_id, start, ids, total = self.waiting[tier].popleft()
        if len(ids) > room:
            self.waiting[tier].appendleft((doc_id, start + room, ids[room:], total))
            ids = ids[:room]
        self.tokens[tier] -= len(ids)
        return doc_id, start, ids, total

    def _fill(self, tier: int) -> None:
        """One window of a tier: whole pieces of the tier, then of shorter tiers, then a cut piece for the last gap."""
        pieces, room = [], tier
        for source in reversed(self.tiers[: self.tiers.index(tier) + 1]):
            line = self.waiting[source]
            while line and len(line[0][2]) <= room:
                pieces.append(self._take(source, room))
                room -= len(pieces[-1][2])
        for source in self.tiers:
            while room and self.waiting[source]:
                pieces.append(self._take(source, room))
                room -= len(pieces[-1][2])
        self._close(tier, pieces)

    def _close(self, window: int, pieces: list[tuple]) -> None:
        group = (self.task << 32) + self.made[window] // max(1, self.per_step * self.tiers[-1] // window)
        self.made[window] += 1
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes()), total, self.next_id, offset, window, group))
            offset += len(ids)
        self.next_id += 1

    def finish(self) -> None:
        """Pack what still waits: full windows of falling length, then one padded window."""
        while left := sum(self.tokens.values()):
            self._fill(next((t for t in reversed(self.tiers) if t <= left), self.tiers[-1]))


def pack_documents(
    docs: DataFrame, ranks_path: str, end_id: int = 1, tiers: tuple[int, ...] = (256, 512, 1024, 2048), per_step: int = 64,
) -> DataFrame:
    """Pack the token ids of documents (doc_id, text) into windows of the given lengths, ascending.

    Each document is its text's ids and then `end_id`; a null or empty text is
    `end_id` alone. Every id lies in exactly one piece. A piece has its place in
    the document (start, length), a checksum of its ids, the window
    (sequence_id, offset, window length) and a step group: windows of one length
    that together hold `per_step` longest windows' tokens. Repeated rows are
    packed each on their own; an empty table gives no pieces.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = TextEncoder(ranks_path), _Packer(tiers, TaskContext.get().partitionId(), per_step)
        names = [field.split()[0] for field in PIECES.split(", ")]
        kinds = [pa.int32() if field.endswith(" int") else pa.int64() for field in PIECES.split(", ")]

        def made() -> pa.RecordBatch:
            columns = list(zip(*packer.rows)) or [()] * len(names)
            packer.rows = []
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in slices(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                packer.add(doc_id, np.array([*encoder.encode(text or ""), end_id], "<u4"))
            yield made()
        packer.finish()
        yield made()

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)
