"""Document quality from a linear-chain conditional random field over the lines of a text.

Every line is good or bad. Its features describe the line and both neighbours, and the
chain lets adjacent lines speak for each other, so one odd line in good text, or a clean
line amid junk, is judged by its surroundings. A document's score is the mean probability
of its lines to be good, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_DOCS = 2000  # labelled documents that the field is fitted on, at most
SAMPLE_LINES = 2000  # longer texts are not fitted on; scoring reads texts of any length
STEPS, RATE, DECAY = 150, 0.1, 1e-3

# Classes of bytes whose shares describe a line; bytes of non-ASCII letters count as small.
CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:", "!?", " \t\r\x0b\f")
_CLASS = np.full(256, len(CLASSES), np.int64)
_CLASS[128:] = 0
for _i, _characters in enumerate(CLASSES):
    _CLASS[list(_characters.encode())] = _i
N_CLASSES = len(CLASSES) + 1


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(features, lengths in bytes) of all lines of a text, neighbours' features included."""
    raw = np.frombuffer(text.encode(), np.uint8)
    breaks = raw == 10
    line = np.cumsum(breaks) - breaks
    n = int(breaks.sum()) + 1
    counts = np.bincount((line * N_CLASSES + _CLASS[raw])[~breaks], minlength=n * N_CLASSES).reshape(n, N_CLASSES)
    length = counts.sum(axis=1)
    seen: set[str] = set()
    words = np.zeros((n, 3))
    for i, value in enumerate(text.split("\n")):
        parts = value.split()
        words[i] = len(parts), len(set(parts)), value in seen
        seen.add(value)
    own = np.column_stack([
        counts / np.maximum(length, 1)[:, None], np.log1p(length), np.log1p(words[:, 0]),
        words[:, 1] / np.maximum(words[:, 0], 1), words[:, 2], length / np.maximum(words[:, 0], 1) / 10,
    ])
    edge = np.zeros((1, own.shape[1]))
    near = np.column_stack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])])
    return near, length


@dataclass(frozen=True)
class LineField:
    """Weights of a two-label chain: ``weights`` for a good line, ``moves[a, b]`` from label a to b."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    moves: np.ndarray

    def good_lines(self, features: np.ndarray) -> np.ndarray:
        """Probability of each line to be good, by the forward-backward algorithm."""
        lean = np.exp(np.clip(((features - self.mean) / self.scale) @ self.weights[1:] + self.weights[0], -30, 30)).tolist()
        (bb, bg), (gb, gg) = np.exp(self.moves).tolist()
        forward, state = [], None
        for x in lean:
            good, bad = (x, 1.0) if state is None else ((state * gg + (1 - state) * bg) * x, state * gb + (1 - state) * bb)
            state = good / (good + bad)
            forward.append(state)
        back, found = 0.5, np.empty(len(lean))
        for i in range(len(lean) - 1, -1, -1):
            good, bad = forward[i] * back, (1 - forward[i]) * (1 - back)
            found[i] = good / (good + bad)
            ahead_good, ahead_bad = back * lean[i], 1 - back
            good, bad = gg * ahead_good + gb * ahead_bad, bg * ahead_good + bb * ahead_bad
            back = good / (good + bad)
        return found

    def score(self, text: str | None) -> float:
        features, length = line_features(text or "")
        return float(np.average(self.good_lines(features), weights=length + 1))


def _expectations(lean: np.ndarray, moves: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of good lines and expected moves, for many padded chains at once."""
    chains, steps = lean.shape
    unary = np.exp(np.stack([np.zeros_like(lean), np.clip(lean, -30, 30)], axis=2))
    step = np.exp(moves)
    forward, back = np.empty((chains, steps, 2)), np.ones((chains, steps, 2))
    forward[:, 0] = unary[:, 0]
    for t in range(1, steps):
        forward[:, t - 1] /= forward[:, t - 1].sum(axis=1, keepdims=True)
        forward[:, t] = (forward[:, t - 1] @ step) * unary[:, t]
    forward[:, -1] /= forward[:, -1].sum(axis=1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        ahead = (back[:, t + 1] * unary[:, t + 1]) @ step.T
        back[:, t] = np.where(real[:, t + 1, None], ahead / ahead.sum(axis=1, keepdims=True), 1.0)
    both = forward * back
    good = both[..., 1] / both.sum(axis=2)
    pairs = forward[:, :-1, :, None] * step * (unary * back)[:, 1:, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    return good, (pairs * real[:, 1:, None, None]).sum(axis=(0, 1))


def fit_field(texts: list[str], good: list[bool]) -> LineField:
    """Fit a ``LineField`` by gradient ascent; the lines of a text take the label of the text."""
    rows = [line_features(t)[0] for t in texts]
    every = np.concatenate(rows)
    mean, scale = every.mean(axis=0), every.std(axis=0) + 1e-6
    similar: dict[int, list[int]] = {}
    for i, r in enumerate(rows):
        similar.setdefault(len(r).bit_length(), []).append(i)
    chains, kept = [], np.zeros((2, 2))
    for members in similar.values():  # of similar length, so padding at most doubles them
        x = np.zeros((len(members), max(len(rows[i]) for i in members), every.shape[1] + 1))
        real = np.zeros(x.shape[:2], bool)
        for k, i in enumerate(members):
            n = len(rows[i])
            x[k, :n, 0], x[k, :n, 1:], real[k, :n] = 1, (rows[i] - mean) / scale, True
            kept[int(good[i]), int(good[i])] += n - 1
        label = np.array([[good[i]] for i in members], int)
        share = real / real.sum(axis=1, keepdims=True)  # each text counts as one
        chains.append((x, real, label, share))
    theta, m, v = np.zeros(every.shape[1] + 5), 0.0, 0.0
    for k in range(1, STEPS + 1):
        weights, moves = theta[:-4], theta[-4:].reshape(2, 2)
        lines, moved = np.zeros(len(weights)), np.zeros((2, 2))
        for x, real, label, share in chains:
            p, pairs = _expectations(x @ weights, moves, real)
            lines += np.tensordot((label - p) * share, x, 2)
            moved += pairs
        slope = np.concatenate([lines / len(rows), (kept - moved).ravel() / max(1, kept.sum())]) - DECAY * theta
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
        theta = theta + RATE * (m / (1 - 0.9**k)) / (np.sqrt(v / (1 - 0.999**k)) + 1e-8)
    return LineField(mean, scale, theta[:-4], theta[-4:].reshape(2, 2))


def learn_line_quality(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCS, lines: int = SAMPLE_LINES) -> LineField | None:
    """Fit the field on at most ``most`` texts of ``docs`` (doc_id, text) with ``labels`` (doc_id, quality 0 or 1).

    They are chosen by a hash of their id, before any text is read; equal texts count once,
    and texts of more than ``lines`` lines are passed over. Null ids, texts and labels teach
    nothing. Without texts of both labels there is nothing to learn, and the result is None.
    """
    known = labels.filter(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    chosen = docs.select("doc_id").join(known, "doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most)
    breaks = F.length("text") - F.length(F.replace(F.col("text"), F.lit("\n"), F.lit("")))
    texts = docs.filter(breaks < lines).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = {r["text"]: r["quality"] == 1 for r in texts.select("text", "quality").orderBy("doc_id").limit(most).collect()}
    return fit_field(list(found), list(found.values())) if len(set(found.values())) == 2 else None


def line_quality(text: Column, field: LineField | None) -> Column:
    """Score of a text column between 0 and 1, from all lines of texts of any length.

    Null counts as empty; without a field all score 0.5.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([0.5 if field is None else field.score(t) for t in texts], dtype="float64")

    return score(text)
