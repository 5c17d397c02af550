"""Drop lines that many documents share, with levelled sorted runs of line hashes.

Documents arrive in batches. Each batch adds one run: its line hashes, sorted, each with the
number of documents that hold the line and the largest of their ids. When a level has
``fanout`` runs they are merged into one run of the next level, so a store that has taken n
batches holds about ``fanout * log(n)`` runs and each hash is rewritten ``log(n)`` times.
New batches meet the runs in merge joins: ``unseen`` keeps the lines that no earlier batch held,
``surplus`` finds the lines to drop where only widely shared lines go and one copy stays.

Only DataFrame functions are used. Lines are compared by two 64-bit hashes, and a line held
by very many documents is counted within each task before it is shuffled.

Defined results: a null or empty text is one empty line. Rows with a null ``doc_id`` keep all
their lines and are not counted. Rows that share a ``doc_id`` are one document; repeated rows
are each returned. Other columns are kept unchanged, whatever their names.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.session import checkpoint_subdir

MIN_CHARS = 40
MIN_DOCS = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SPACES = " \t\n\x0b\x0c\r"
RUN_COLUMNS = ["h1", "h2"]


def line_key(line: Column) -> Column:
    """The line as it is compared: white space stripped at both ends, A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(SPACES)), UPPER, LOWER)


def split_rows(docs: DataFrame) -> DataFrame:
    """``row`` (all columns), ``doc_id``, ``text_hash`` and the array ``lines`` of each document."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), "doc_id",
                       F.xxhash64(text).alias("text_hash"), F.split(text, "\n").alias("lines"))


def long_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Hashes and positions of the lines that are long enough to be compared."""
    text = F.coalesce("text", F.lit(""))
    lines = docs.where("doc_id is not null").select(
        "doc_id", F.xxhash64(text).alias("text_hash"), F.posexplode(F.split(text, "\n")).alias("pos", "line"))
    keys = lines.select("doc_id", "text_hash", "pos", line_key(F.col("line")).alias("key"))
    return keys.where(F.char_length("key") >= min_chars).select(
        "doc_id", "text_hash", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))


class LineRuns:
    """Levelled sorted runs of line hashes in one folder of the shared file system."""

    def __init__(self, spark: SparkSession, folder: str | None = None, fanout: int = 4):
        self.spark, self.fanout = spark, fanout
        self.folder = folder or checkpoint_subdir(spark, f"line-runs-{uuid.uuid4().hex}")
        self.levels: list[list[str]] = []

    def _write(self, run: DataFrame, level: int) -> None:
        path = f"{self.folder}/level{level}-{uuid.uuid4().hex}"
        run.sortWithinPartitions(*RUN_COLUMNS).write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(full), level + 1)

    def _merged(self, paths: list[str]) -> DataFrame:
        runs = reduce(DataFrame.unionByName, [self.spark.read.parquet(p) for p in paths])
        return runs.groupBy(*RUN_COLUMNS).agg(F.sum("docs").alias("docs"), F.max("last_doc").alias("last_doc"))

    def add(self, lines: DataFrame) -> None:
        """Add the lines of one batch as a run. A document must not be split over batches."""
        once = lines.select("doc_id", *RUN_COLUMNS).distinct()
        self._write(once.groupBy(*RUN_COLUMNS).agg(F.count("*").alias("docs"), F.max("doc_id").alias("last_doc")), 0)

    def entries(self) -> DataFrame:
        """Every line hash of all runs with its number of documents and its largest document id."""
        paths = [p for level in self.levels for p in level]
        return self._merged(paths)

    def surplus(self, lines: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
        """The lines that go: held by ``min_docs`` documents or more, one with a larger id among them."""
        path = f"{self.folder}/shared-{uuid.uuid4().hex}"  # read from storage, Spark can split the rows of a very common line
        self.entries().where(F.col("docs") >= min_docs).select(*RUN_COLUMNS, "last_doc").write.parquet(path)
        shared = self.spark.read.parquet(path)
        return lines.join(shared, RUN_COLUMNS).where("doc_id < last_doc").select("doc_id", "text_hash", "pos")

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Lines that no earlier batch held, by merge anti-join with each run."""
        for path in [p for level in self.levels for p in level]:
            lines = lines.join(self.spark.read.parquet(path).select(*RUN_COLUMNS), RUN_COLUMNS, "left_anti")
        return lines


def id_ranges(docs: DataFrame, parts: int) -> list[Column]:
    """Conditions that cut the documents into batches by ranges of ``doc_id``, pushed down to the scan."""
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    if low is None:
        return [F.col("doc_id").isNotNull()]
    edges = sorted({low + (high - low + 1) * i // parts for i in range(1, parts)} - {low})
    lows, highs = [None, *edges], [*edges, None]
    return [(F.lit(True) if a is None else F.col("doc_id") >= a) & (F.lit(True) if b is None else F.col("doc_id") < b)
            for a, b in zip(lows, highs)]


def drop_shared_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS,
                      batches: int = 4) -> DataFrame:
    """Documents without the lines that ``min_docs`` or more of them share, but for each line's last holder.

    Returns ``row`` (the input columns), ``text`` as it is left, ``n_lines`` and ``n_dropped``.
    """
    runs = LineRuns(docs.sparkSession)
    for batch in id_ranges(docs, batches):
        runs.add(long_lines(docs.where(batch), min_chars))
    gone = runs.surplus(long_lines(docs, min_chars), min_docs) \
        .groupBy("doc_id", "text_hash").agg(F.collect_set("pos").alias("gone"))
    joined = split_rows(docs).join(gone, ["doc_id", "text_hash"], "left")
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone"), lambda i: F.col("lines")[i])
    return joined.select("row", F.array_join(F.when(F.col("gone").isNull(), F.col("lines")).otherwise(kept), "\n")
                         .alias("text"), F.size("lines").cast("bigint").alias("n_lines"),
                         F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("bigint").alias("n_dropped"))
