"""Document quality by naive Bayes support vectors.

A text is the set of its n-grams: words, and runs of one to three word shapes (letter case,
digits and punctuation with repeats collapsed, and whether a word repeats the one before).
Each indicator is scaled by its naive Bayes log-count ratio between good and bad texts; a
linear hinge-loss model over them is fitted by dual coordinate descent.
"""

from __future__ import annotations

import dataclasses

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.labels import accepted, labelled_sample, scored
from tidemark.llm.texts import mix, range_hashes, slices, word_hashes, words_of

FOLDS, HELD_OUT = 3, 1
_BITS = 18

_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[ord("a"):ord("z") + 1] = ord("a")
_SHAPE[ord("A"):ord("Z") + 1] = ord("A")
_SHAPE[ord("0"):ord("9") + 1] = ord("0")
_SHAPE[128:] = ord("a")  # letters outside ASCII


def n_grams(column: pa.Array) -> list[np.ndarray]:
    """The distinct hashed n-grams of each text; an empty text has only the constant one, 0."""
    words = words_of(column)
    plain = word_hashes(words)
    shapes = _SHAPE[words.data]
    starts = np.ones(len(shapes) + 1, bool)
    starts[1:-1] = shapes[1:] != shapes[:-1]
    starts[words.start] = True
    position = np.concatenate([[0], np.cumsum(starts[:-1])])
    shape = range_hashes(shapes[starts[:-1]], position[words.start], position[words.end])
    same = np.zeros(len(plain), bool)
    same[1:] = plain[1:] == plain[:-1]
    shape = mix(shape + same.astype(np.uint64))
    grams = [plain, shape]
    for n in (2, 3):
        ends = np.minimum(np.arange(len(shape)) + n, len(shape))
        grams.append(range_hashes(shape, np.arange(len(shape)), ends) + np.uint64(n))
    codes = (np.stack(grams, axis=1) >> np.uint64(64 - _BITS)).astype(np.int64)
    seen, out = np.zeros(1 << _BITS, np.int64), []
    for first, last in zip(words.first[:-1], words.first[1:]):
        own = np.append(codes[first:last].ravel(), 0)
        order = np.arange(len(own))
        seen[own] = order  # the last of equal ones wins
        out.append(own[seen[own] == order])
    return out


def _texts_grams(column: pa.Array) -> list[np.ndarray]:
    batch = pa.RecordBatch.from_arrays([column], names=["text"])
    return [grams for part in slices(batch, "text") for grams in n_grams(part["text"])]


@dataclasses.dataclass(frozen=True)
class QualityModel:
    """A weight per n-gram; ``scale`` and ``shift`` turn margins into log-odds."""

    weights: np.ndarray
    scale: float = 1.0
    shift: float = 0.0

    def margins(self, column: pa.Array) -> np.ndarray:
        sums = np.array([self.weights[grams].sum() / np.sqrt(len(grams)) for grams in _texts_grams(column)])
        return self.scale * sums + self.shift


def fit_quality(texts: pa.Array, labels: np.ndarray, cost: float = 1.0, passes: int = 12) -> QualityModel:
    """Fit the model; without examples of both classes every text scores one half."""
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(1 << _BITS), 0.0, 0.0)
    rows, signs = _texts_grams(texts), np.where(labels == 1, 1.0, -1.0)
    counts = {sign: np.ones(1 << _BITS) for sign in (1.0, -1.0)}
    for grams, sign in zip(rows, signs):
        counts[sign][grams] += 1
    ratios = np.log(counts[1.0] / counts[1.0].sum()) - np.log(counts[-1.0] / counts[-1.0].sum())
    ratios[0] = 1.0  # the constant n-gram is the intercept
    values = [ratios[grams] / np.sqrt(len(grams)) for grams in rows]
    rng = np.random.default_rng(5)
    order = rng.permutation(len(rows))
    check, train = order[:len(rows) // 5], order[len(rows) // 5:]
    weights, alphas = np.zeros(1 << _BITS), np.zeros(len(rows))
    squares = np.array([v @ v for v in values]) + 1e-12
    for _ in range(passes):
        for i in rng.permutation(train):
            slope = signs[i] * (weights[rows[i]] @ values[i]) - 1
            new = min(max(alphas[i] - slope / squares[i], 0.0), cost)
            if new != alphas[i]:
                weights[rows[i]] += (new - alphas[i]) * signs[i] * values[i]
                alphas[i] = new
    margins = np.array([weights[rows[i]] @ values[i] for i in check])
    scale, shift = _log_odds(margins, labels[check])
    return QualityModel((weights * ratios), scale, shift)


def _log_odds(margins: np.ndarray, labels: np.ndarray, steps: int = 500) -> tuple[float, float]:
    """Slope and intercept that turn margins of unseen rows into log-odds."""
    scale, shift = 2.0, 0.0
    for _ in range(steps):
        error = labels - 1 / (1 + np.exp(-np.clip(scale * margins + shift, -30, 30)))
        scale += 0.5 * ((error * margins).mean() - 0.001 * scale)
        shift += 0.5 * error.mean()
    return max(scale, 0.1), shift


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn quality from the labels outside the held-out fold and score every whole document.

    Returns doc_id, held_out, score (higher: good more likely) and predicted.  Null and empty
    texts are scored too, rows that repeat get the same score, and other columns are not used.
    """
    model = fit_quality(*labelled_sample(docs, labels, "quality", FOLDS, HELD_OUT))
    return scored(docs, model.margins, FOLDS, HELD_OUT)


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that ``score_quality`` would accept, with all their columns.

    Every row is judged by its own text: rows with equal or null ids do not affect each other.
    """
    model = fit_quality(*labelled_sample(docs, labels, "quality", FOLDS, HELD_OUT))
    return accepted(docs, model.margins)
