"""The training-data jobs as functions of ``(spark, tables_dir)``, each over its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm import (decontamination, html_text, language_model, line_dedup, near_duplicates, packing, quality,
                            repeated_passages, source_divergence, top_k, toxicity)
from stockyard.llm.labelled import in_fold, score_texts


def _read(spark, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _scored(docs: DataFrame, model, held_out) -> DataFrame:
    scored = score_texts(docs, model, keep=["doc_id"])
    return scored.select("row.doc_id", "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark, tables_dir: str) -> DataFrame:
    """Score every document for toxicity, learning outside the held-out fifth of the labels."""
    docs, held_out = _read(spark, tables_dir, "documents"), in_fold(5, 0)
    return _scored(docs, toxicity.train(docs, _read(spark, tables_dir, "labels"), held_out), held_out)


def quality_scores(spark, tables_dir: str) -> DataFrame:
    """Score every document for quality, learning outside the held-out third of the labels."""
    docs, held_out = _read(spark, tables_dir, "documents"), in_fold(3, 1)
    return _scored(docs, quality.train(docs, _read(spark, tables_dir, "labels"), held_out), held_out)


def packed_sequences(spark, tables_dir: str) -> DataFrame:
    """Pack every document into sequences of 2048 tokens; one row per piece, with a checksum of its ids."""
    pieces = packing.pack_documents(_read(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "source")


def shared_lines_dropped(spark, tables_dir: str) -> DataFrame:
    """Drop the long lines that five or more documents share; a checksum of what is left of each document."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_shared_lines(docs).select("row.doc_id", "n_lines", "n_dropped",
                                                     F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the best matching window."""
    return decontamination.benchmark_matches(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def near_duplicate_groups(spark, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document, at 85 percent of common five-word shingles."""
    return near_duplicates.near_duplicates(_read(spark, tables_dir, "documents"), percent=85)


def nearest_vectors(spark, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all vectors."""
    return top_k.top_k(_read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def page_texts(spark, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(_read(spark, tables_dir, "pages"))


def language_model_scores(spark, tables_dir: str) -> DataFrame:
    """Score every document with a language model of the documents outside the held-out fifth."""
    return language_model.score_documents(_read(spark, tables_dir, "documents"), in_fold(5, 1))


def repeated_passages_removed(spark, tables_dir: str) -> DataFrame:
    """Remove every 100-byte passage that stands earlier in the corpus; a checksum of what is left."""
    cut = repeated_passages.remove_repeated(_read(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_vocabularies(spark, tables_dir: str) -> DataFrame:
    """How far apart the sources of each language are in their words, and the words that mark each."""
    return source_divergence.source_divergence(_read(spark, tables_dir, "documents"))
