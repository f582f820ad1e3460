"""Toxic documents, found by a small bidirectional gated recurrent network.

Words enter as the sum of an embedding of the word itself and of embeddings of its character
trigrams, so that unseen forms of a word still resemble it.  Two recurrent layers read each
window of words from either end, attention pools their states, and a document's score is that
of its most toxic window.  Windows overlap by a quarter and cover the whole text.
"""

from __future__ import annotations

import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.labels import labelled_sample, scored
from tidemark.llm.texts import mix, range_hashes, slices, words_of

FOLDS, HELD_OUT = 5, 0
SAMPLE_BYTES = 4 << 20  # of text for either class
SAMPLE_ROWS = 3000
WINDOW, STRIDE = 32, 24
_WORDS, _TRIGRAMS, _INPUT, _STATE = 1 << 15, 1 << 14, 8, 8
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


class Vocabulary:
    """The distinct words of some texts as table rows, and every window as word numbers.

    Word 0 is padding.  ``doc`` has the text of each window; each text has one at least.
    """

    def __init__(self, column: pa.Array):
        words = words_of(column)
        data = _LOWER[words.data]
        hashes, first, number = np.unique(range_hashes(data, words.start, words.end),
                                          return_index=True, return_inverse=True)
        self.word = np.append(0, (hashes >> np.uint64(49)).astype(np.int64))
        # Trigrams of each distinct word with a mark at either end: as many as it has bytes.
        start, size = words.start[first], words.end[first] - words.start[first]
        self.ends = np.cumsum(size)
        inside = np.arange(self.ends[-1] if len(size) else 0) - np.repeat(self.ends - size, size)
        at, last = np.repeat(start, size) + inside, np.repeat(size, size) - 1
        padded = np.append(data, np.uint8(0)).astype(np.uint64)
        before = np.where(inside == 0, 1, padded[at - 1])
        after = np.where(inside == last, 2, padded[at + 1])
        code = before.astype(np.uint64) << np.uint64(16) | padded[at] << np.uint64(8) | after.astype(np.uint64)
        self.trigram = (mix(code) >> np.uint64(50)).astype(np.int64)
        self.starts = self.ends - size

        lengths = np.diff(words.first)
        windows = np.maximum(1, -(-(lengths - WINDOW) // STRIDE) + 1)
        self.doc = np.repeat(np.arange(len(lengths)), windows)
        nth = np.arange(len(self.doc)) - np.repeat(np.cumsum(windows) - windows, windows)
        place = (words.first[:-1][self.doc] + nth * STRIDE)[:, None] + np.arange(WINDOW)
        inside = place < words.first[1:][self.doc][:, None]
        self.windows = np.where(inside, np.append(number + 1, 0)[np.minimum(place, len(number))], 0)

    def part(self, rows: np.ndarray) -> Vocabulary:
        """Only some windows, with the words that occur in them."""
        part = copy.copy(self)
        used, numbers = np.unique(np.append(0, self.windows[rows]), return_inverse=True)
        part.windows, part.doc = numbers[1:].reshape(-1, WINDOW), self.doc[rows]
        part.word = self.word[used]
        start, size = self.starts[used[1:] - 1], (self.ends - self.starts)[used[1:] - 1]
        part.ends = np.cumsum(size)
        part.starts = part.ends - size
        part.trigram = self.trigram[np.repeat(start - part.starts, size) + np.arange(size.sum())]
        return part

    def inputs(self, model: dict[str, np.ndarray]) -> np.ndarray:
        """The input vector of each distinct word."""
        out = model["words"][self.word]
        out[0] = 0
        if len(self.trigram):
            out[1:] += np.add.reduceat(model["trigrams"][self.trigram], self.starts, axis=0)
        return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(gates: np.ndarray, windows: np.ndarray, inner: np.ndarray, keep: list | None) -> np.ndarray:
    """States of one layer (position, state, window); ``gates`` has each word's part of the three gates."""
    state = np.zeros((_STATE, len(windows)), np.float32)
    states = np.empty((WINDOW, *state.shape), np.float32)
    for t in range(WINDOW):
        given, own = np.ascontiguousarray(gates[windows[:, t]].T), inner.T @ state
        both = _sigmoid(given[:2 * _STATE] + own[:2 * _STATE])
        update, reset = both[:_STATE], both[_STATE:]
        new = np.tanh(given[2 * _STATE:] + reset * own[2 * _STATE:])
        if keep is not None:
            keep.append((state, update, reset, new, own[2 * _STATE:]))
        state = new + update * (state - new)
        states[t] = state
    return states


def _forward(model: dict, inputs: np.ndarray, windows: np.ndarray, keep: dict | None = None) -> np.ndarray:
    """The log-odds of each window."""
    sides = []
    for side, order in (("right", windows), ("left", windows[:, ::-1])):
        steps = [] if keep is not None else None
        states = _read(inputs @ model[side + "_in"] + model[side + "_bias"], order, model[side + "_inner"], steps)
        sides.append(states if side == "right" else states[::-1])
        if keep is not None:
            keep[side] = steps
    states = np.concatenate(sides, axis=1)
    weight = model["attention"] @ states
    weight[1:][windows.T[1:] == 0] = -np.inf  # padding; an empty window attends to its first place
    weight = np.exp(weight - weight.max(axis=0))
    weight /= weight.sum(axis=0)
    pooled = np.einsum("tb,tsb->sb", weight, states)
    if keep is not None:
        keep.update(states=states, weight=weight, pooled=pooled)
    return model["out"] @ pooled + model["out_bias"][0]


def _gradients(model: dict, table: Vocabulary, labels: np.ndarray) -> dict:
    """Gradients of the mean logistic loss over the windows of ``table``."""
    keep: dict = {}
    inputs, windows = table.inputs(model), table.windows
    error = ((_sigmoid(_forward(model, inputs, windows, keep)) - labels) / len(labels)).astype(np.float32)
    states, weight, pooled = keep["states"], keep["weight"], keep["pooled"]
    found = {"out": pooled @ error, "out_bias": np.array([error.sum()])}
    to_pooled = model["out"][:, None] * error
    to_weight = weight * (np.einsum("sb,tsb->tb", to_pooled, states) - (to_pooled * pooled).sum(axis=0))
    found["attention"] = np.einsum("tb,tsb->s", to_weight, states)
    to_states = weight[:, None] * to_pooled + to_weight[:, None] * model["attention"][:, None]
    to_inputs = np.zeros_like(inputs)
    for side, order, part in (("right", windows, to_states[:, :_STATE]),
                              ("left", windows[:, ::-1], to_states[::-1, _STATE:])):
        inner, to_gates = model[side + "_inner"], np.zeros((len(inputs), 3 * _STATE), np.float32)
        to_inner, to_state = np.zeros_like(inner), np.zeros((_STATE, len(windows)), np.float32)
        for t in range(WINDOW - 1, -1, -1):
            before, update, reset, new, own = keep[side][t]
            to_state = to_state + part[t]
            to_new = to_state * (1 - update) * (1 - new ** 2)
            to_update = to_state * (before - new) * update * (1 - update)
            to_reset = to_new * own * reset * (1 - reset)
            to_own = np.concatenate([to_update, to_reset, to_new * reset])
            np.add.at(to_gates, order[:, t], np.concatenate([to_update, to_reset, to_new]).T)
            to_inner += before @ to_own.T
            to_state = to_state * update + inner @ to_own
        found[side + "_inner"], found[side + "_bias"] = to_inner, to_gates.sum(axis=0)
        found[side + "_in"] = inputs.T @ to_gates
        to_inputs += to_gates @ model[side + "_in"].T
    to_inputs[0] = 0
    found["words"] = np.zeros_like(model["words"])
    np.add.at(found["words"], table.word, to_inputs)
    found["trigrams"] = np.zeros_like(model["trigrams"])
    np.add.at(found["trigrams"], table.trigram, np.repeat(to_inputs[1:], table.ends - table.starts, axis=0))
    return found


def _new_model(table: Vocabulary, labels: np.ndarray, rng: np.random.Generator) -> dict[str, np.ndarray]:
    """Small random weights; the first input of words and trigrams starts as their log-count ratio."""
    model = {"words": rng.normal(0, 0.05, (_WORDS, _INPUT)), "trigrams": rng.normal(0, 0.02, (_TRIGRAMS, _INPUT)),
             "attention": rng.normal(0, 0.3, 2 * _STATE), "out": rng.normal(0, 0.3, 2 * _STATE), "out_bias": np.zeros(1)}
    for side in ("right", "left"):
        model |= {side + "_in": rng.normal(0, 0.3, (_INPUT, 3 * _STATE)), side + "_bias": np.zeros(3 * _STATE),
                  side + "_inner": rng.normal(0, 0.3, (_STATE, 3 * _STATE))}
    pairs = np.unique(table.doc[:, None] * np.int64(len(table.word)) + table.windows)
    doc, word = pairs // len(table.word), pairs % len(table.word)
    toxic = labels[doc] == 1
    for name, size in (("words", _WORDS), ("trigrams", _TRIGRAMS)):
        counts = []
        for rows in (word[toxic], word[~toxic]):
            times = np.bincount(rows, minlength=len(table.word))
            if name == "words":
                counts.append(np.bincount(table.word[1:], times[1:], size) + 4)
            else:
                counts.append(np.bincount(table.trigram, np.repeat(times[1:], table.ends - table.starts), size) + 4)
        ratio = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
        model[name][:, 0] += np.clip(ratio, -3, 3) / 3
    return {name: value.astype(np.float32) for name, value in model.items()}


def window_scores(model: dict, column: pa.Array, table: Vocabulary | None = None) -> tuple[np.ndarray, Vocabulary]:
    """Log-odds of every overlapping window of some texts."""
    table = table or Vocabulary(column)
    inputs = table.inputs(model)
    parts = [_forward(model, inputs, table.windows[at:at + 1024]) for at in range(0, len(table.windows), 1024)]
    return np.concatenate(parts) if parts else np.zeros(0), table


def fit_toxicity(texts: pa.Array, labels: np.ndarray, passes: int = 6, step: float = 0.01) -> dict | None:
    """Train on each text's currently most toxic window, and a random one of the clean texts.

    Only some windows of a toxic text are toxic, while all windows of a clean one are clean.
    Returns None without examples of both classes.
    """
    if len(set(labels.tolist())) < 2:
        return None
    rng, table = np.random.default_rng(23), Vocabulary(texts)
    model = _new_model(table, labels, rng)
    moments = {name: [np.zeros_like(value), np.zeros_like(value)] for name, value in model.items()}
    # The first pass picks windows by their words' log-count ratios.
    ratio = table.inputs(model)[:, 0]
    scores, count = ratio[table.windows].max(axis=1), 0
    for _ in range(passes):
        order = np.lexsort((scores, table.doc))
        top = order[np.append(table.doc[order][1:] != table.doc[order][:-1], True)]
        clean = np.flatnonzero(labels[table.doc] == 0)
        chosen = rng.permutation(np.concatenate([top, rng.choice(clean, len(top) // 2)]))
        for at in range(0, len(chosen), 512):
            rows, count = chosen[at:at + 512], count + 1
            for name, slope in _gradients(model, table.part(rows), labels[table.doc[rows]]).items():
                mean, square = moments[name]
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope ** 2 - square)
                rate = step * np.sqrt(1 - 0.99 ** count) / (1 - 0.9 ** count)
                model[name] -= (rate * mean / (np.sqrt(square) + 1e-7)).astype(np.float32)
        scores, _ = window_scores(model, texts, table)
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn toxicity from the labels outside the held-out fold and score every whole document.

    Returns doc_id, held_out, score (higher: toxic more likely) and predicted.  Null and empty
    texts are scored as one empty window, rows that repeat get the same score, and other columns
    are not used.  Without labels of both classes every score is one half.
    """
    model = fit_toxicity(*labelled_sample(docs, labels, "toxic", FOLDS, HELD_OUT, SAMPLE_ROWS, SAMPLE_BYTES))

    def margins(column: pa.Array) -> np.ndarray:
        out = []
        for part in slices(pa.RecordBatch.from_arrays([column], names=["text"]), "text", 1 << 18):
            if model is None:
                out.append(np.zeros(part.num_rows))
                continue
            scores, table = window_scores(model, part["text"])
            out.append(np.maximum.reduceat(scores, np.flatnonzero(np.diff(table.doc, prepend=-1))))
        return np.concatenate(out) if out else np.zeros(0)

    return scored(docs, margins, FOLDS, HELD_OUT)
