"""Labelled training rows, folds and shared steps of the text classifiers."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.llm.words import slices


def in_fold(folds: int, fold: int, key: str = "doc_id") -> Column:
    """Whether a document belongs to the given fold, by the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % folds == fold


def training_documents(docs: DataFrame, labels: DataFrame, label: str, held_out: Column, limit: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``limit`` labelled documents outside the held-out fold.

    The sample is taken in the order of a hash of the id, so it is the same in every run. Its
    ids are few by construction and are broadcast. Documents without an id, a text or a label
    take no part; of several labels of one document the largest counts.
    """
    ids = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).where(~held_out) \
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.where("text is not null").select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text", "label")


def score_texts(docs: DataFrame, model, keep: list[str] | None = None) -> DataFrame:
    """``row`` (the columns to keep, all by default) and ``score``: the model's score of each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            batch = pa.RecordBatch.from_arrays([column], names=["text"])
            yield pa.array([x for _, part in slices(batch) for x in shared.value.score(part)], pa.float64())

    return docs.select(F.struct(*[docs[c] for c in keep or docs.columns]).alias("row"),
                       score.asNondeterministic()(docs["text"]).alias("score"))
