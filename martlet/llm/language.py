"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text in windows of WINDOW bytes, labels every position from
what stands before and after it, and pools the positions' probabilities over
the whole text. It is trained here, by backpropagation through time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.llm.text import LOWER, flat_text, slices

WINDOW = 64
_UNITS = 8
_ANY_LETTER = re.compile(r"[^\W\d_]")
_ASCII_LETTER = np.isin(np.arange(256), np.arange(97, 123))
#: Windows that are read side by side.
_SIDE_BY_SIDE = 4096
UNDETERMINED = "und"


def _steps(x: np.ndarray, inputs: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, list]:
    """States [time, units, windows] of one gated recurrent layer over bytes x [time, windows], and what the way back needs.

    `inputs` [3 * units, 256] and `recurrent` [3 * units, units] hold the
    update gate, the reset gate and the new state.
    """
    n = recurrent.shape[1]
    state = np.zeros((n, x.shape[1]), np.float32)
    states, kept = np.empty((len(x), n, x.shape[1]), np.float32), []
    for t, codes in enumerate(x):
        given, back = inputs.take(codes, axis=1), recurrent @ state
        gates = 0.5 + 0.5 * np.tanh(0.5 * (given[: 2 * n] + back[: 2 * n]))
        update, reset = gates[:n], gates[n:]
        new = np.tanh(given[2 * n :] + reset * back[2 * n :])
        kept.append((state, update, reset, new, back[2 * n :]))
        state = states[t] = new + update * (state - new)
    return states, kept


def _read(x: np.ndarray, inputs: np.ndarray, recurrent: np.ndarray, states: np.ndarray) -> None:
    """Write the states of `_steps` to `states` [time, windows, units], keeping nothing for a way back.

    Each gate's weights of a byte lie side by side and every step reuses the
    same arrays, which takes less than half the time.
    """
    n = recurrent.shape[1]
    # half the weights of the gates, whose tanh is taken of half their sum
    scale = np.repeat(np.array([0.5, 0.5, 1], np.float32), n)[:, None]
    inputs = np.ascontiguousarray((inputs * scale).reshape(3, n, -1).transpose(0, 2, 1))
    recurrent = np.ascontiguousarray((recurrent * scale).reshape(3, n, n).transpose(0, 2, 1))
    state = np.zeros((x.shape[1], n), np.float32)
    given, back = np.empty((2, 3, *state.shape), np.float32)
    gates, new = given[:2], given[2]
    for codes, out in zip(x.astype(np.intp), states):
        for table, found in zip(inputs, given):
            # all codes are in range; "clip" lets numpy write to `out` without a copy
            table.take(codes, axis=0, out=found, mode="clip")
        np.matmul(state, recurrent, out=back)
        gates += back[:2]
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        update, reset = gates
        new += reset * back[2]
        np.tanh(new, out=new)
        state -= new
        state *= update
        state += new
        out[:] = state


def _steps_back(x: np.ndarray, recurrent: np.ndarray, kept: list, above: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of `inputs` and `recurrent` from those of the states, last step first."""
    n = recurrent.shape[1]
    given, d_recurrent, carried = np.empty((3 * n, *x.shape), np.float32), np.zeros_like(recurrent), np.zeros_like(above[0])
    for t in range(len(x) - 1, -1, -1):
        state, update, reset, new, back = kept[t]
        d = above[t] + carried
        d_new = d * (1 - update) * (1 - new**2)
        d_update = d * (state - new) * update * (1 - update)
        d_reset = d_new * back * reset * (1 - reset)
        given[:, t] = np.concatenate([d_update, d_reset, d_new])
        d_back = np.concatenate([d_update, d_reset, d_new * reset])
        d_recurrent += d_back @ state.T
        carried = d * update + recurrent.T @ d_back
    codes = x.ravel()
    return np.stack([np.bincount(codes, row.ravel(), 256) for row in given]), d_recurrent


@dataclass
class LanguageModel:
    """Languages, and the weights: inputs and recurrence in both directions, then the output layer and its bias."""

    languages: list[str]
    weights: list[np.ndarray]

    def _label(self, states: np.ndarray) -> np.ndarray:
        """Probabilities [time, languages, windows] from the states [time, units, windows] of both directions."""
        scores = self.weights[4] @ states
        scores += self.weights[5][:, None]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def label(self, x: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Probabilities [time, languages, windows] at every position of windows x [time, windows], and what the way back needs."""
        inputs, recurrent, inputs_back, recurrent_back = self.weights[:4]
        ahead, kept = _steps(x, inputs, recurrent)
        behind, kept_back = _steps(x[::-1], inputs_back, recurrent_back)
        states = np.concatenate([ahead, behind[::-1]], axis=1)
        return self._label(states), (states, kept, kept_back)

    def read(self, x: np.ndarray) -> np.ndarray:
        """The probabilities of `label` alone, faster."""
        inputs, recurrent, inputs_back, recurrent_back = self.weights[:4]
        n = recurrent.shape[1]
        states = np.empty((*x.shape, 2 * n), np.float32)
        _read(x, inputs, recurrent, states[..., :n])
        _read(x[::-1], inputs_back, recurrent_back, states[::-1, :, n:])
        return self._label(states.transpose(0, 2, 1))

    def gradients(self, x: np.ndarray, language: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy of all positions, each labelled with its window's language."""
        labelled, (states, kept, kept_back) = self.label(x)
        labelled[:, language, np.arange(len(language))] -= 1
        wrong = labelled / labelled[:, 0].size
        above, n = self.weights[4].T @ wrong, _UNITS
        ahead = _steps_back(x, self.weights[1], kept, above[:, :n])
        behind = _steps_back(x[::-1], self.weights[3], kept_back, above[::-1, n:])
        return [*ahead, *behind, np.einsum("tkb,tnb->kn", wrong, states), wrong.sum(axis=(0, 2))]


def _windows(flat: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of all texts [windows, time] with blanks after a text's end, their lengths, and the n + 1 bounds of texts."""
    lengths = np.diff(at)
    counts = -(-lengths // WINDOW)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    start = np.repeat(at[:-1], counts) + (np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)) * WINDOW
    size = np.minimum(np.repeat(at[1:], counts) - start, WINDOW)
    places = start[:, None] + np.arange(WINDOW)
    return np.where(np.arange(WINDOW) < size[:, None], np.append(LOWER[flat], np.zeros(WINDOW, np.uint8))[places], 32), size, bounds


def fit_language(docs: DataFrame, per_language: int = 400, windows_per_text: int = 8, steps: int = 300) -> LanguageModel:
    """Train on documents (text, lang) with both known.

    At most `per_language` texts of each language are used, those with the
    smallest hash, and of each up to `windows_per_text` windows spread over it.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            windows, size, bounds = _windows(*flat_text(batch.column("text")))
            chosen = [np.unique(np.linspace(a, b - 1, windows_per_text).astype(int)) for a, b in zip(bounds[:-1], bounds[1:]) if b > a]
            chosen = np.concatenate([np.zeros(0, int), *chosen])
            text = np.searchsorted(bounds, chosen, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").take(pa.array(text)), pa.array([w.tobytes() for w in windows[chosen]], pa.binary())], ["lang", "window"])

    known = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", F.xxhash64("text").alias("hash"), "text")
    ranked = known.select("lang", "hash").distinct().withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("hash")))
    chosen = F.broadcast(ranked.where(F.col("rank") <= per_language).drop("rank"))
    rows = known.join(chosen, ["lang", "hash"]).dropDuplicates(["lang", "hash"]).select("lang", "text").mapInArrow(sample, "lang string, window binary").collect()
    rows.sort()
    languages = sorted({r["lang"] for r in rows})
    x = np.frombuffer(b"".join(r["window"] for r in rows), np.uint8).reshape(-1, WINDOW)
    y = np.array([languages.index(r["lang"]) for r in rows], np.int64)
    random = np.random.default_rng(7)
    shapes = [(3 * _UNITS, 256), (3 * _UNITS, _UNITS)] * 2 + [(len(languages), 2 * _UNITS)]
    model = LanguageModel(languages, [random.normal(0, 0.3, s).astype(np.float32) for s in shapes] + [np.zeros(len(languages), np.float32)])
    if len(languages) < 2:
        return model
    # every language is drawn as often
    share = (1 / np.bincount(y))[y]
    mean, square = ([np.zeros_like(w, np.float64) for w in model.weights] for _ in range(2))
    for step in range(1, steps + 1):
        drawn = random.choice(len(y), 128, p=share / share.sum())
        for w, m, s, g in zip(model.weights, mean, square, model.gradients(x[drawn].T, y[drawn])):
            m += 0.1 * (g - m)
            s += 0.01 * (g**2 - s)
            rate = 0.02 * min(1, 2 * (1 - step / (steps + 1)))
            w -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score of documents (doc_id, text); score is the mean probability over all positions.

    A null text and one without letters is `und` with score 0, as is every text
    if the model knows no language.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            flat, at = flat_text(batch.column("text"))
            windows, size, bounds = _windows(flat, at)
            total = np.zeros((len(windows) + 1, len(model.languages)))
            for first in range(0, len(windows) if model.languages else 0, _SIDE_BY_SIDE):
                part = slice(first, first + _SIDE_BY_SIDE)
                inside = np.arange(WINDOW)[:, None] < size[part]
                total[1:][part] = np.einsum("tkb,tb->bk", model.read(windows[part].T), inside.astype(np.float32))
            total = np.cumsum(total, axis=0)
            pooled = (total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(np.diff(at), 1)[:, None]
            plain = np.append(0, np.cumsum(_ASCII_LETTER[LOWER[flat]]))
            worded = plain[at[1:]] > plain[at[:-1]]
            for i in np.flatnonzero(~worded):
                # the pattern also finds signs such as ½ and Ⅷ, which are no letters
                text = batch.column("text")[int(i)].as_py() or ""
                worded[i] = any(found[0].isalpha() for found in _ANY_LETTER.finditer(text))
            worded &= bool(model.languages)
            best = pooled.argmax(axis=1) if model.languages else np.zeros(len(pooled), int)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.array([model.languages[b] if w else UNDETERMINED for b, w in zip(best, worded)], pa.string()),
                pa.array(np.where(worded, np.clip(pooled.max(axis=1, initial=0), 0, 1), 0.0)),
            ], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(identify, f"doc_id {kind}, lang_pred string, score double")
