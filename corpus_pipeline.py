"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, tables_dir)``. Between stages the documents are written as Parquet
and read again, so a lost executor costs part of one stage at most and each stage can be run on
its own. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm import decontamination, line_dedup, near_duplicates, packing, quality
from stockyard.llm.labelled import score_texts
from stockyard.session import checkpoint_subdir


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject, learned from all labels."""
    model = quality.train(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels"), F.lit(False))
    return score_texts(docs, model).where("score >= 0.5").select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the long lines that five or more of them share; one copy of each line stays."""
    left = line_dedup.drop_shared_lines(docs)
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("bigint")}
    return left.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group; rows without an id stay."""
    surplus = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(surplus, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    leaks = decontamination.benchmark_matches(docs, _read(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents with their place in sequences of 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    folder = checkpoint_subdir(spark, f"pipeline-{uuid.uuid4().hex}")
    docs = _read(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
