"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. The field scores a line by simple measures of its
own text and of the lines before and after it, and each two lines in a row by
their labels. Forward-backward sums give the probability that a line is good,
and a document's quality is the mean over its lines, weighted by their length.

The field is fitted on at most ``SAMPLE_DOCUMENTS`` labelled documents, chosen
by a hash of their id, each line taking its document's label.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_DOCUMENTS = 4000
STEPS = 400
PENALTY = 0.0003
# Classes of bytes: capitals, digits, marks of ordinary prose, white space, other marks. The rest are letters.
_CLASSES = bytes(
    ord("U") if 65 <= b <= 90 else ord("D") if 48 <= b <= 57 else ord("P") if chr(b) in ".,;:'\"?()-"
    else ord("W") if b in (9, 11, 12, 13, 32) else ord("S") if 33 <= b <= 126 and not chr(b).isalnum() else ord("L")
    for b in range(256)
)
MEASURES = 9


def measure(line: bytes) -> tuple[float, ...]:
    """Bias; shares of capitals, digits and prose marks; other marks a word; repeated and distinct words; word and line length."""
    words, classes, n = line.split(), line.translate(_CLASSES), max(1, len(line))
    m = max(1, len(words))
    return (
        1.0, classes.count(b"U") / n, classes.count(b"D") / n, classes.count(b"P") / n, min(1.0, classes.count(b"S") / m),
        sum(map(eq, words, words[1:])) / m, len(set(words)) / m, min(n / m, 40) / 10, math.log1p(len(line)) / 5,
    )


@dataclass
class Lines:
    """The lines of many documents in a row: measures with those of both neighbours, lengths, first line and number of lines."""

    x: np.ndarray
    lengths: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


def read_lines(texts: list[str | None]) -> Lines:
    split = [(t or "").encode().split(b"\n") for t in texts]
    counts = np.array([len(lines) for lines in split], np.int64)
    own = np.array([measure(line) for lines in split for line in lines]).reshape(-1, MEASURES)
    starts = np.cumsum(counts) - counts
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[starts], after[starts + counts - 1] = 0, 0
    return Lines(np.hstack([own, before, after]), np.array([len(line) for lines in split for line in lines]), starts, counts)


def forward_backward(good: np.ndarray, step: np.ndarray, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
    """Log sums over all labellings up to and from each line, by its label (bad, good).

    ``good`` is the score of each line as good (bad scores zero), ``step`` that
    of each two labels in a row. All documents advance together, the longest
    first, so that each step works on those that still have lines.
    """
    order = np.argsort(-lines.counts, kind="stable")
    starts, counts = lines.starts[order], lines.counts[order]
    alive = np.searchsorted(-counts, -np.arange(1, counts.max(initial=0) + 1), side="right")
    score = np.column_stack([np.zeros_like(good), good])
    upto, since = score.copy(), np.zeros_like(score)
    for t in range(1, len(alive)):
        at = starts[: alive[t]] + t
        before = upto[at - 1]
        upto[at] += np.logaddexp(before[:, :1] + step[0], before[:, 1:] + step[1])
    for t in range(len(alive) - 1, 0, -1):
        at = starts[: alive[t]] + t
        after = since[at] + score[at]
        since[at - 1] = np.logaddexp(after[:, :1] + step[:, 0], after[:, 1:] + step[:, 1])
    return upto, since


def good_lines(upto: np.ndarray, since: np.ndarray) -> np.ndarray:
    """Probability of each line to be good."""
    both = upto + since
    return np.exp(both[:, 1] - np.logaddexp(both[:, 0], both[:, 1]))


def fit(lines: Lines, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the measures and of label steps that make the documents' labels likeliest, by Adam steps."""
    truth = np.repeat(labels, lines.counts)
    inner = np.ones(len(truth), bool)
    inner[lines.starts] = False
    later = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[later - 1], truth[later]), 1)
    weights, n = np.zeros(lines.x.shape[1] + 4), max(1, len(labels))
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for i in range(1, STEPS + 1):
        good, step = lines.x @ weights[:-4], weights[-4:].reshape(2, 2)
        upto, since = forward_backward(good, step, lines)
        total = np.logaddexp(*(upto + since).T)
        after = since[later] + np.column_stack([np.zeros(len(later)), good[later]])
        pairs = np.exp(upto[later - 1][:, :, None] + step + after[:, None, :] - total[later][:, None, None]).sum(axis=0)
        slope = np.concatenate([lines.x.T @ (truth - good_lines(upto, since)), (seen - pairs).ravel()]) / n - PENALTY * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights = weights + 0.2 * (mean / (1 - 0.9**i)) / (np.sqrt(spread / (1 - 0.99**i)) + 1e-8)
    return weights[:-4], weights[-4:].reshape(2, 2)


def document_quality(texts: list[str | None], weights: np.ndarray, step: np.ndarray) -> np.ndarray:
    lines = read_lines(texts)
    good = good_lines(*forward_backward(lines.x @ weights, step, lines))
    # Empty lines count a little, so that a text of nothing else has a quality too.
    size = lines.lengths + 1e-6
    return np.add.reduceat(good * size, lines.starts) / np.add.reduceat(size, lines.starts) if len(texts) else np.zeros(0)


def train(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", quality: str = "quality") -> tuple[np.ndarray, np.ndarray]:
    """The field fitted to labelled documents; rows without an id or a label of 0 or 1 are left out."""
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(quality).cast("int").alias("quality"))
    known = known.filter("doc_id is not null and quality in (0, 1)").orderBy(F.xxhash64("doc_id"), "quality").limit(SAMPLE_DOCUMENTS)
    sample = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(F.broadcast(known), "doc_id")
    measured = sample.select("quality", _measures("text").alias("x")).limit(2 * SAMPLE_DOCUMENTS).toPandas()
    if not len(measured):
        return np.zeros(3 * MEASURES), np.zeros((2, 2))
    rows = [np.frombuffer(x).reshape(-1, 3 * MEASURES) for x in measured["x"]]
    counts = np.array([len(x) for x in rows])
    lines = Lines(np.concatenate(rows), np.zeros(counts.sum()), np.cumsum(counts) - counts, counts)
    return fit(lines, measured["quality"].to_numpy())


def _measures(text: str) -> Column:
    @F.arrow_udf("binary")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([read_lines([t]).x.tobytes() for t in texts.to_pylist()], pa.binary())

    return run(text)


def quality(text: str | Column, field: tuple[np.ndarray, np.ndarray]) -> Column:
    """Quality of each text from 0 to 1 by a trained field; null counts as empty, and an empty text has a quality too."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(document_quality(texts.to_pylist(), *field))

    return score(text)
