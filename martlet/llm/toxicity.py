"""Toxicity of texts whose words may be disguised.

A disguised word is a path through a noisy channel: letters replaced by look-
alikes, repeated, or set apart. Its character lattice is decoded by Viterbi
search under a character language model of the corpus. The restored words are
scored by word pieces that are denser in labelled toxic texts than in clean
ones: an insult tells by standing there at all, a piece that clean texts hold
now and then only by the number of words with it for the text's length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.text import LOWER, flat_text, slices

#: Characters that stand for letters in disguised words.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e",
}
#: Log costs of the channel: a look-alike, and a run of two letters that stands for one.
_REPLACED, _DOUBLED = -1.0, -2.0
_EDGES = ".,;:!?\"'()[]{}<>*#%&$|~`_-+=/\\"
_DISGUISED = re.compile(r"(?=.*[^\W\d_])(?:.*[0-9@$!|+(€].*|.*([^\W\d_])\1\1.*|(?:[^\W_][.\-_*~]+){2,}[^\W_])", re.S)
_SPACED = re.compile(r"(?<!\S)[^\W_](?:\s[^\W_]){3,}(?!\S)")
#: Characters decoded together; longer disguises are cut into parts that overlap by half, so that a word is whole in one of them.
_PART = 40
_LONG_REPEAT = re.compile(r"(.)\1{3,}", re.S)
#: Words whose pieces a task remembers: with few of them telling, and with all of them kept.
_KNOWN_WORDS, _KNOWN_WHOLE = 300_000, 10_000
_PIECES = (5, 6)
#: Log odds from which a piece calls a text toxic (a probability of 0.7), and the least share of toxic texts among those it calls.
_CALLED, _TELLING = math.log(0.7 / 0.3), 0.95
#: Least odds for toxic texts against those of any word, and least log-likelihood gain, of a piece that is looked at closely.
_DENSER, _EVIDENCE = 4, 12
#: A piece adds nothing if another one calls this share of its texts.
_SAME_TEXTS = 0.75

_LETTER = np.where((np.arange(256) >= 97) & (np.arange(256) <= 122), np.arange(256) - 96, 0)


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log probabilities of a letter after two others, from all texts: [27, 27, 27], 0 for anything but a to z."""

    def triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27**3, np.int64)
        for batch in slices(batches):
            code = _LETTER[LOWER[flat_text(batch.column("text"))[0]]]
            total += np.bincount(code[:-2] * 729 + code[1:-1] * 27 + code[2:], minlength=27**3) if len(code) > 2 else 0
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(27**3, dtype=np.int32)), pa.array(total)], ["triple", "n"])

    found = docs.select("text").mapInArrow(triples, "triple int, n long").groupBy("triple").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(27**3)
    counts[found["triple"].to_numpy()] = found["n"].to_numpy()
    counts = counts.reshape(27, 27, 27) + 0.1
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def restore(word: str, letters: np.ndarray, apart: bool = False) -> str:
    """The likeliest plain word behind a disguised one, by Viterbi search over the last two letters; with `apart`, the likeliest words."""
    code = lambda c: ord(c) - 96 if "a" <= c <= "z" else 0
    paths = {(0, 0): (0.0, "")}
    for char, run in groupby(c for c in word if c.isalnum() or c in LOOKALIKES):
        times = len(list(run))
        options = [(c, 0.0) for c in char if c.isalpha()] + [(c, _REPLACED) for c in LOOKALIKES.get(char, "")]
        lengths = [(1, 0.0)] if times == 1 else [(1, _DOUBLED if times == 2 else 0.0), (2, 0.0)]
        forms = [(c * n, replaced + repeated) for c, replaced in options or [("", 0.0)] for n, repeated in lengths]
        if apart:
            forms += [(f"{c} {c}", replaced) for c, replaced in options if times > 1]
            forms += [(f" {form}", change) for form, change in forms if form]
        following: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (cost, text) in paths.items():
            for form, change in forms:
                x, y, total = a, b, cost + change
                for c in form:
                    total += letters[x, y, code(c)]
                    x, y = y, code(c)
                if (x, y) not in following or total > following[x, y][0]:
                    following[x, y] = (total, text + form)
        paths = following
    return max((cost + letters[a, b, 0], text) for (a, b), (cost, text) in paths.items())[1]


def plain_pieces(word: str, letters: np.ndarray) -> set[str]:
    """The pieces of a word, or of a run of single letters with blanks between, restored if it looks disguised."""
    if word[1:2].isspace():
        return _restored_pieces("".join(word.split()), letters, spaced=True)
    bare = word.strip(_EDGES)
    if bare.isalpha() and len(bare) == len(word):
        disguised = any(c * 3 in bare for c in set(bare)) if len(set(bare)) < len(bare) - 1 else False
    else:
        # one symbol at an edge may stand for a letter; rows of symbols are ornament
        edge = word.rstrip(".,;:?\"'")
        bare = edge if edge[:1] in "$@!|(" and edge[1:2].isalpha() or edge[-1:] in "$@" and edge[-2:-1].isalpha() else bare
        disguised = bool(_DISGUISED.fullmatch(bare))
    return _restored_pieces(bare, letters, spaced=False) if disguised else pieces(bare)


def _restored_pieces(word: str, letters: np.ndarray, spaced: bool) -> set[str]:
    """The pieces of a disguised word of any length; a run of spaced letters longer than a part also counts as the words it may hold."""
    word = _LONG_REPEAT.sub(r"\1\1\1", word)
    last, found = max(0, len(word) - _PART), set()
    for at in [*range(0, last, _PART // 2), last]:
        part = word[at : at + _PART]
        # where a part is cut, no word begins or ends
        found |= {p for p in pieces(restore(part, letters)) if (at == 0 or p[0] != "^") and (at == last or p[-1] != "$")}
        if spaced and last:
            words = restore(part, letters, apart=True).split()
            found.update(*map(pieces, words[at > 0 : len(words) - (at < last)]))
    return found


def pieces(word: str) -> set[str]:
    """The whole word and its parts of _PIECES characters, with marks at its ends."""
    marked = f"^{word}$"
    return {marked} | {marked[i : i + n] for n in _PIECES for i in range(len(marked) - n + 1)}


class _Reader:
    """Counts the distinct words of texts that hold each piece; only pieces `among` the given ones count, if any are given."""

    def __init__(self, letters: np.ndarray, among: Iterable[str] | None = None):
        self.letters = letters
        self.among = None if among is None else frozenset(among)
        self.most = _KNOWN_WHOLE if among is None else _KNOWN_WORDS
        self.known: dict[str, tuple[str, ...]] = {}

    def count(self, text: str | None) -> tuple[int, Counter]:
        """The number of distinct words, and for each piece the number of those that hold it."""
        text = (text or "").lower()
        words = set(text.split())
        n = len(words)
        words.update(_SPACED.findall(text))
        if len(self.known) > self.most:
            self.known.clear()
        for word in words.difference(self.known):
            held = plain_pieces(word, self.letters)
            self.known[word] = tuple(held if self.among is None else held & self.among)
        found: Counter = Counter()
        for held in filter(None, map(self.known.__getitem__, words)):
            found.update(held)
        return n, found


@dataclass
class Sign:
    """Log odds that a text with a piece is toxic: `odds`, more for each word with it, less for each word of the text."""

    odds: float
    more: float
    less: float

    def log_odds(self, times: int, words: int) -> float:
        return self.odds + self.more * times - self.less * words


@dataclass
class ToxicityModel:
    """Letter model, the telling word pieces, and the probability of a toxic text without any."""

    letters: np.ndarray
    signs: dict[str, Sign]
    otherwise: float = 0.02


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_toxic: int = 3000, most_clean: int = 9000, least_share: float = 0.01) -> ToxicityModel:
    """Learn the letters of all `docs` (doc_id, text) and the word pieces of those with a label `toxic` of 0 or 1.

    Of each label, at most `most_toxic` and `most_clean` rows count, those with
    the smallest hash of doc_id. A piece counts if at least `least_share` of the
    toxic texts hold it, three at the least. Without toxic labels no text is toxic.
    """
    letters = letter_model(docs)
    labels = labels.where("toxic IN (0, 1)").select("doc_id", "toxic").distinct()
    rates = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    some = lambda toxic, most: docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(
        labels.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)), "doc_id")
    samples = {1: some(1, most_toxic), 0: some(0, most_clean)}

    def count(rows: DataFrame, among: Iterable[str] | None) -> dict[str, tuple[int, int]]:
        """Texts that hold each piece, and their distinct words with it; under "", all texts and words."""

        def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            reader, texts, words = _Reader(letters, among), Counter(), Counter()
            for batch in batches:
                for text in batch.column("text").to_pylist():
                    n, found = reader.count(text)
                    texts.update(["", *found])
                    words.update(found)
                    words[""] += n
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(texts), pa.string()), *[pa.array([c[p] for p in texts], pa.int64()) for c in (texts, words)]], ["piece", "texts", "words"])

        total = rows.mapInArrow(held, "piece string, texts long, words long").groupBy("piece").agg(
            F.sum("texts").alias("texts"), F.sum("words").alias("words")).checkpoint()
        texts = total.where("piece = ''").agg(F.max("texts")).first()[0] or 0
        least = max(3, least_share * texts) if among is None else 1
        return {"": (0, 0)} | {r["piece"]: (r["texts"], r["words"]) for r in total.where((F.col("texts") >= least) | (F.col("piece") == "")).collect()}

    toxic = count(samples[1], None)
    clean = count(samples[0], toxic)
    all_toxic, all_clean = toxic[""][1], clean[""][1]
    share = all_toxic / max(1, all_toxic + all_clean)

    def denser(piece: str) -> bool:
        own, other = toxic[piece][1], clean.get(piece, (0, 0))[1]
        gain = own * math.log(own / (own + other) / share) + (other * math.log(other / (own + other) / (1 - share)) if other else 0)
        return own * all_clean >= _DENSER * other * all_toxic and gain >= _EVIDENCE

    names = sorted(piece for piece in toxic if piece and denser(piece)) if all_clean else []

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, number = _Reader(letters, names), {piece: i for i, piece in enumerate(names)}
        for batch in batches:
            counted = [reader.count(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([n for n, _ in counted], pa.int64()), pa.array([[number[p] for p in found] for _, found in counted], pa.list_(pa.int32())),
                 pa.array([list(found.values()) for _, found in counted], pa.list_(pa.int32()))], ["words", "pieces", "times"])

    # one text of a sample stands for as many labelled ones
    weight = {label: rates.get(label, 0) / max(1, counts[""][0]) for label, counts in ((1, toxic), (0, clean))}
    held: dict[int, dict[int, list[tuple[int, int, int]]]] = {label: {i: [] for i in range(len(names))} for label in samples}
    for label, rows in samples.items():
        for text, row in enumerate(rows.mapInArrow(holders, "words long, pieces array<int>, times array<int>").collect() if names else ()):
            for piece, times in zip(row["pieces"], row["times"]):
                held[label][piece].append((text, times, row["words"]))
    return ToxicityModel(letters, {names[i]: sign for i, sign in _telling(held[1], held[0], weight[1], weight[0]).items()})


def _telling(toxic: dict[int, list], clean: dict[int, list], each_toxic: float, each_clean: float) -> dict[int, Sign]:
    """The pieces that tell toxic texts from clean ones, from (text, words with the piece, words) of the texts that hold each.

    Pieces that call most toxic texts come first. One that stands in the same
    texts as a piece before it, as in copies of one text, is left out.
    """
    found = []
    for piece, own in toxic.items():
        other = clean[piece]
        rate = lambda rows: sum(times for _, times, _ in rows) / sum(words for *_, words in rows)
        sign = Sign(math.log(len(own) * each_toxic / ((len(other) + 0.02) * each_clean)), 0.0, 0.0)
        if other and rate(own) > rate(other):
            sign.more, sign.less = math.log(rate(own) / rate(other)), rate(own) - rate(other)
        called, wrong = ({text for text, *counts in rows if sign.log_odds(*counts) >= _CALLED} for rows in (own, other))
        if len(called) * each_toxic * (1 - _TELLING) >= len(wrong) * each_clean * _TELLING and len(called) > 2:
            found.append((piece, sign, called))
    chosen: list[tuple] = []
    for piece, sign, called in sorted(found, key=lambda f: (-len(f[2]), f[0])):
        if all(len(called & before) < _SAME_TEXTS * len(called) for *_, before in chosen):
            chosen.append((piece, sign, called))
    return {piece: sign for piece, sign, _ in chosen}


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score of documents (doc_id, text): the probability, 0 to 1, that a text is toxic.

    It is that of the text's most telling word piece. A null or empty text, and
    one without any such piece, gets the model's `otherwise`.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, signs = _Reader(model.letters, model.signs), model.signs
        for batch in slices(batches):
            scores = []
            for text in batch.column("text").to_pylist():
                n, found = reader.count(text)
                top = max((signs[piece].log_odds(times, n) for piece, times in found.items()), default=-math.inf)
                scores.append(max(1 / (1 + math.exp(-max(min(top, 30), -30))), model.otherwise))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
