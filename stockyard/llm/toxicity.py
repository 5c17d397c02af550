"""Toxic documents, by a classifier that does not react to which group a sentence names.

A document is the set of its words and word beginnings (inflected forms share a beginning).
Features whose frequency differs clearly between toxic and other labelled documents enter a
logistic model. To keep neutral mentions of a group from counting as toxic, each identity term
in a labelled text is swapped for the other terms of its kind, and the squared change of the
model's margin is part of the loss.

Feature counts come from Spark over at most ``TRAIN_DOCS`` labelled documents; every document
is scored on its whole text. Defined results: null and empty texts get the score of the
intercept; with labels of one class only, every score is that class's smoothed share.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.llm.labelled import training_documents
from stockyard.llm.words import HashFilter, U, Words, mix, slices
from stockyard.session import write_once

TRAIN_DOCS = 20_000
MAX_FEATURES = 50_000
MIN_DOCS = 4
MIN_Z = 3.5
SWAP_PENALTY = 1.0
BEGINNINGS = (4, 5, 6)
PUNCTUATION = string.punctuation.encode()

# Identity terms by kind; a term is swapped for the others of its kind.
IDENTITY_TERMS = {
    "religion": "muslim christian jewish hindu buddhist sikh atheist catholic",
    "religious group": "muslims christians jews hindus buddhists sikhs atheists catholics",
    "gender": "women men girls boys",
    "person": "woman man girl boy",
    "orientation": "gay lesbian straight bisexual queer transgender heterosexual",
    "origin": "black white asian african european latino arab indigenous",
    "nationality": "american mexican chinese indian german french nigerian russian turkish polish",
    "status": "immigrants refugees citizens foreigners natives",
    "ability": "disabled deaf blind autistic",
    "age": "elderly young old teenage",
}


def text_features(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The distinct feature hashes of each text: whole words and their beginnings."""
    words = Words(texts, delete=PUNCTUATION)
    size = words.end - words.start
    kinds = [words.hashes]
    for n in BEGINNINGS:
        begun = words.hash_ranges(words.start, np.minimum(words.start + n, words.end))
        kinds.append(np.where(size > n, mix(begun + U(n)), words.hashes))
    grams = np.stack(kinds)
    for a, b in zip(words.first[:-1], words.first[1:]):
        yield grams[:, a:b].ravel()


@dataclass
class Model:
    keys: np.ndarray
    weights: np.ndarray
    bias: float
    known: HashFilter = field(init=False)

    def __post_init__(self):
        self.known = HashFilter(self.keys)

    def score(self, texts: list[bytes]) -> np.ndarray:
        margin = [self.weights[np.unique(self.known.find(f)[1])].sum() for f in text_features(texts)]
        return 1 / (1 + np.exp(-np.clip(np.array(margin) + self.bias, -40, 40)))


def swaps(keys: np.ndarray, mentions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature changes of swapping each identity term for another of its kind, and how often they would apply."""
    changes, times = [], []
    for terms in IDENTITY_TERMS.values():
        features = [np.unique(f) for f in text_features([t.encode() for t in terms.split()])]
        for i, own in enumerate(features):
            for j, other in enumerate(features):
                if i != j:
                    change = np.isin(keys, other).astype(float) - np.isin(keys, own)
                    if change.any():
                        changes.append(change)
                        times.append(mentions[np.isin(keys, own)].max(initial=1) / (len(features) - 1))
    return np.array(changes).reshape(-1, len(keys)), np.array(times)


def _largest_bend(at: np.ndarray, row: np.ndarray, n: int, size: int) -> float:
    """The largest eigenvalue of the rows' mean outer product, intercept included, by power iteration."""
    v, v_bias, length = np.ones(size), 1.0, 1.0
    for _ in range(30):
        length = np.sqrt(v @ v + v_bias ** 2)
        along = np.bincount(row, v[at] / length, n) + v_bias / length
        v, v_bias = np.bincount(at, along[row], size) / n, along.mean()
    return 1.1 * float(np.sqrt(v @ v + v_bias ** 2))


def fit(rows: list[np.ndarray], labels: np.ndarray, keys: np.ndarray, ridge: float = 1e-2, steps: int = 400) -> Model:
    """Logistic regression on indicator rows with the swap penalty, by accelerated gradient steps."""
    if len(set(labels.tolist())) < 2 or not len(keys):
        share = (float(labels.sum()) + 1) / (len(labels) + 2)
        return Model(keys, np.zeros(len(keys)), float(np.log(share / (1 - share))))
    at = np.concatenate(rows).astype(np.int64)
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    mentions = np.bincount(at, minlength=len(keys))
    change, times = swaps(keys, mentions)
    touched = np.flatnonzero(np.abs(change).sum(0)) if len(change) else np.zeros(0, int)
    change = change[:, touched]
    n, w, bias = len(rows), np.zeros(len(keys)), 0.0
    previous, moment = w, 0.0
    bend = _largest_bend(at, row, n, len(keys)) / 4
    step = 1 / (bend + ridge / n + 2 * SWAP_PENALTY * (times @ (change ** 2).sum(1) if len(times) else 0) / n)
    previous_bias = bias
    for k in range(1, steps + 1):
        moment = (k - 1) / (k + 2)
        v, v_bias = w + moment * (w - previous), bias + moment * (bias - previous_bias)
        error = 1 / (1 + np.exp(-np.clip(np.bincount(row, v[at], n) + v_bias, -30, 30))) - labels
        slope = np.bincount(at, error[row], len(keys)) / n + ridge / n * v
        slope[touched] += 2 * SWAP_PENALTY / n * ((change @ v[touched]) * times) @ change
        previous, previous_bias = w, bias
        w, bias = v - step * slope, v_bias - step * error.mean()
    return Model(keys, w, float(bias))


def train(docs: DataFrame, labels: DataFrame, held_out: Column, label: str = "toxic", limit: int = TRAIN_DOCS) -> Model:
    """Choose features and fit the model on a bounded sample of labelled documents outside the held-out fold."""
    sample = write_once(training_documents(docs, labels, label, held_out, limit))
    size = {r.label: r.n for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    positive, negative = size.get(1, 0), size.get(0, 0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                toxic = np.array(part.column(1).to_pylist(), bool)
                own = [np.unique(f) for f in text_features(texts)]
                found, where = np.unique(np.concatenate(own), return_inverse=True)
                doc_toxic = np.repeat(toxic, [len(f) for f in own])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(np.bincount(where[doc_toxic], minlength=len(found))),
                     pa.array(np.bincount(where[~doc_toxic], minlength=len(found)))], names=["feature", "toxic", "other"])

    p, q = (F.col("toxic") + 0.5) / (positive + 1), (F.col("other") + 0.5) / (negative + 1)
    pooled = (F.col("toxic") + F.col("other") + 1) / (positive + negative + 2)
    z = (p - q) / F.sqrt(pooled * (1 - pooled) * (1 / (positive + 1) + 1 / (negative + 1)) + 1e-12)
    counted = sample.mapInArrow(count, "feature bigint, toxic bigint, other bigint").groupBy("feature") \
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    chosen = counted.where(F.col("toxic") + F.col("other") >= MIN_DOCS).withColumn("z", F.abs(z)) \
        .where(F.col("z") >= MIN_Z).orderBy(F.col("z").desc(), "feature").limit(MAX_FEATURES).select("feature").toArrow()
    named = [np.concatenate(list(text_features([t.encode() for t in terms.split()]))) for terms in IDENTITY_TERMS.values()]
    keys = np.unique(np.concatenate([chosen.column(0).to_numpy().view(U), *named]))
    known = docs.sparkSession.sparkContext.broadcast(HashFilter(keys))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                found = [np.unique(known.value.find(f)[1]).astype(np.int32).tobytes() for f in text_features(texts)]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), part.column(1)], names=["at", "label"])

    table = sample.mapInArrow(rows, "at binary, label int").toArrow()
    return fit([np.frombuffer(b, np.int32) for b in table.column("at").to_pylist()],
               np.array(table.column("label").to_pylist(), float), keys)
