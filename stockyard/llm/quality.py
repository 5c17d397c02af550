"""Document quality by naive Bayes support vectors.

Every document is a set of n-gram indicators: words, pairs of words, word endings and
immediate repetitions, hashed into a fixed number of buckets. Indicators are scaled by the
log-ratio of their smoothed frequencies in the two classes, and a linear model with hinge loss
is fitted to the scaled indicators by dual coordinate descent. A logistic curve turns its
margin into a score between 0 and 1.

The model is fitted on at most ``TRAIN_DOCS`` labelled documents; every document is scored on
its whole text. Defined results: null and empty texts have no indicators and get the score of
the intercept; with labels of one class only, every score is that class's smoothed share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from stockyard.llm.labelled import training_documents
from stockyard.llm.words import U, Words, mix, slices

TRAIN_DOCS = 8_000
BUCKET_BITS = 20
BUCKETS = 1 << BUCKET_BITS


def text_buckets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The distinct buckets of each text's n-grams."""
    words = Words(texts)
    h = words.hashes
    previous = np.concatenate([np.zeros(1, U), h[:-1]]) if len(h) else h
    begins = np.isin(np.arange(len(h)), words.first[:-1])
    previous = np.where(begins, U(0), previous)
    endings = words.hash_ranges(np.maximum(words.start, words.end - 2), words.end)
    repeated = np.where(h == previous, U(1), U(2))
    grams = np.stack([h, mix(previous * U(31) + h), mix(endings + U(7)), mix(repeated)]) >> U(64 - BUCKET_BITS)
    grams = grams.astype(np.int32)
    last = np.zeros(BUCKETS, np.int32)
    for a, b in zip(words.first[:-1], words.first[1:]):
        own = grams[:, a:b].ravel()
        order = np.arange(len(own), dtype=np.int32)
        last[own] = order
        yield own[last[own] == order]


@dataclass
class Model:
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def score(self, texts: list[bytes]) -> np.ndarray:
        margin = np.array([self.weights[b].sum() / np.sqrt(max(1, len(b))) for b in text_buckets(texts)]) + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -40, 40)))


def dual_coordinate_descent(buckets: np.ndarray, first: np.ndarray, ratio: np.ndarray, y: np.ndarray, cost: float = 1.0,
                            epochs: int = 12) -> tuple[np.ndarray, float, np.ndarray]:
    """Weights, intercept and training margins of the linear hinge-loss model.

    Document i has the buckets ``first[i]:first[i+1]``; its values are their ratios over the root of their number.
    """
    w, bias, alpha = np.zeros(BUCKETS), 0.0, np.zeros(len(y))

    def row(i: int) -> tuple[np.ndarray, np.ndarray]:
        at = buckets[first[i]:first[i + 1]]
        return at, ratio[at] / np.sqrt(max(1, len(at)))

    norms = [float(v @ v) + 1 for _, v in map(row, range(len(y)))]
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(y)):
            at, v = row(i)
            new = min(max(alpha[i] - (y[i] * (w[at] @ v + bias) - 1) / norms[i], 0.0), cost)
            if new != alpha[i]:
                step = (new - alpha[i]) * y[i]
                w[at] += step * v
                bias += step
                alpha[i] = new
    return w, float(bias), np.array([w[at] @ v + bias for at, v in map(row, range(len(y)))])


def logistic_curve(margin: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through the margins, by Newton steps with a small ridge."""
    x, target = np.stack([margin, np.ones_like(margin)], 1), (y > 0).astype(float)
    theta = np.array([1.0, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        ridge = np.array([1e-1, 1e-3])
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge) + 1e-9 * np.eye(2)
        theta = theta - np.linalg.solve(hessian, x.T @ (p - target) + ridge * (theta - [1.0, 0.0]))
    return float(max(theta[0], 1e-3)), float(theta[1])


def fit(buckets: np.ndarray, first: np.ndarray, labels: np.ndarray) -> Model:
    """The model of documents whose buckets lie one after the other, document i at ``first[i]:first[i+1]``."""
    y = np.where(labels > 0, 1, -1)
    if len(set(y.tolist())) < 2:
        share = (float((y > 0).sum()) + 1) / (len(y) + 2)
        return Model(np.zeros(BUCKETS, np.float32), 0.0, 1.0, float(np.log(share / (1 - share))))
    counts = {1: np.ones(BUCKETS), -1: np.ones(BUCKETS)}
    for i, side in enumerate(y.tolist()):
        counts[side][buckets[first[i]:first[i + 1]]] += 1
    ratio = np.log(counts[1] / (y > 0).sum()) - np.log(counts[-1] / (y < 0).sum())
    w, bias, margin = dual_coordinate_descent(buckets, first, ratio, y)
    return Model((w * ratio).astype(np.float32), bias, *logistic_curve(margin, y))


def train(docs: DataFrame, labels: DataFrame, held_out: Column, label: str = "quality", limit: int = TRAIN_DOCS) -> Model:
    """Fit the model on a bounded sample of the labelled documents outside the held-out fold.

    Many tasks find the buckets; one task fits the model, so only the finished weights reach the driver.
    """
    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                found = [b.tobytes() for b in text_buckets(texts)]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), part.column(1)], names=["buckets", "label"])

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, sizes, classes = [np.zeros(0, np.int32)], [0], []
        for batch in batches:
            own = batch.column(0).to_pylist()
            found.append(np.frombuffer(b"".join(own), np.int32))
            sizes += [len(b) // 4 for b in own]
            classes += batch.column(1).to_pylist()
        model = fit(np.concatenate(found), np.cumsum(sizes), np.array(classes, int))
        yield pa.RecordBatch.from_pylist([{"weights": model.weights.tobytes(), "bias": model.bias, "slope": model.slope,
                                           "shift": model.shift}])

    rows = training_documents(docs, labels, label, held_out, limit).mapInArrow(buckets, "buckets binary, label int")
    model = rows.repartition(1).sortWithinPartitions("buckets", "label") \
        .mapInArrow(fitted, "weights binary, bias double, slope double, shift double").first()
    if model is None:  # no labelled documents at all
        return fit(np.zeros(0, np.int32), np.zeros(1, int), np.zeros(0, int))
    return Model(np.frombuffer(model.weights, np.float32), model.bias, model.slope, model.shift)
