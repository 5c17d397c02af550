"""Remove byte passages that already stand earlier in the corpus, with a sparse suffix array.

A window of ``length`` bytes is repeated when the same bytes start earlier: in a document with a
smaller id, or earlier in the same one. Every byte of a repeated window goes.

Sorting a suffix for every byte would move the corpus many times over, so suffixes start at
anchors. The anchor of a window is its ``gram`` bytes with the smallest hash; equal windows have
equal anchors. Consecutive windows with one anchor form a run, on average some thirty windows.

* Suffixes are range-partitioned by their leading bytes, with splitters that Spark samples. Each
  bucket sorts its suffixes key by key, looking at a further key only where the ones before are tied.
* Neighbours are compared. A run that equals an earlier one is repeated as a whole. A run whose
  anchor also stands in other surroundings may be repeated in part and is looked at again.
* A bucket may begin or end inside a group of equal suffixes, so a very common passage is spread
  over buckets. What a bucket cannot decide at its edges is left open, or, in the last step,
  decided by comparing the edges of neighbouring buckets.
* The next step takes the open runs only, with longer grams and so shorter runs; in the last step
  the gram is the whole window.

Open runs are handed to the next step as a bit filter of at most ``FILTER_BITS``. A wrong hit only
means that a run is looked at again. Grams and runs are compared by 64-bit hashes next to the first
eight bytes.

Defined results: null texts are empty. Documents without an id, or with the id of a different text, are not
compared and stay whole. Rows with the same id and text are one document; each is returned.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.words import BYTE_CODES, U, _power_tables, mix
from stockyard.session import checkpoint_subdir, write_once

LENGTH = 100
GRAMS = (32, 84, 100)
FILTER_BITS = 1 << 28
BUCKET_ROWS = 1_000_000
SLICE_BYTES = 1 << 18
_PLACE = U((1 << 28) - 1)
REPEATED, OPEN, EDGE = 0, 1, 2
_ROW = "kind int, doc_id bigint, start bigint, n bigint, token bigint, rest bigint, token2 bigint, rest2 bigint"


class Buffer:
    """Several texts side by side, with hashes of all their windows' parts."""

    def __init__(self, texts: list[bytes]):
        raw = b"".join(texts)
        self.size = np.array([len(t) for t in texts], np.int64)
        self.begin = np.cumsum(self.size) - self.size
        self.bytes = np.frombuffer(raw + b"\0" * 8, np.uint8)
        up, self.down = _power_tables(len(raw) + 1)
        self.sums = np.concatenate([np.zeros(1, U), np.cumsum(BYTE_CODES[self.bytes[:len(raw)]] * up[:len(raw)], dtype=U)])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(U))

    def tokens(self, start: np.ndarray) -> np.ndarray:
        """The first eight bytes of each suffix as one number that sorts like them."""
        out = np.zeros(len(start), U)
        for k in range(8):
            out = out << U(8) | self.bytes[start + k].astype(U)
        return (out ^ U(1 << 63)).view(np.int64)

    def windows(self, length: int) -> np.ndarray:
        """Where a whole window starts."""
        ok = np.zeros(len(self.bytes) - 8 + 1, np.int8)
        full = self.size >= length
        np.add.at(ok, self.begin[full], 1)
        np.add.at(ok, (self.begin + self.size - length + 1)[full], -1)
        return np.flatnonzero(np.cumsum(ok[:-1]))


def runs(buffer: Buffer, starts: np.ndarray, gram: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and anchor of each run among the sorted window starts."""
    if not len(starts):
        return starts, starts, starts
    anchors = starts
    if gram < length:
        n = len(buffer.sums) - gram
        begin = np.arange(n)
        least = (buffer.hashes(begin, begin + gram) & ~_PLACE) | (_PLACE - begin.astype(U))
        span, width = length - gram + 1, 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if span > width:
            least = np.minimum(least[:width - span], least[span - width:])
        anchors = (_PLACE - (least[starts] & _PLACE)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (np.diff(anchors) != 0) | (np.diff(starts) != 1)]))
    return starts[first], np.diff(np.append(first, len(starts))), anchors[first]


def _identity(doc_ids: np.ndarray, starts: np.ndarray, bits: int) -> np.ndarray:
    return (mix(mix(doc_ids.view(U)) + starts.astype(U)) & U(bits - 1)).astype(np.int64)


def multikey_order(keys: list[np.ndarray]) -> np.ndarray:
    """Sorted order by several keys, where each further key is only looked at within ties."""
    order = np.argsort(keys[0], kind="stable")
    group = np.cumsum(np.concatenate([[0], np.diff(keys[0][order]) != 0]))
    for key in keys[1:]:
        tied = np.flatnonzero(np.bincount(group)[group] > 1)
        if not len(tied):
            break
        order[tied] = order[tied][np.lexsort((key[order[tied]], group[tied]))]
        value = key[order]
        group = np.cumsum(np.concatenate([[0], (np.diff(group) != 0) | (np.diff(value) != 0)]))
    return order


def _suffixes(grams: tuple[int, ...], filters, length: int):
    """Rows for the runs of the last of ``grams`` within the runs that the earlier steps left open."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(), [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            begin = held = 0
            for i, t in enumerate(texts):
                held += len(t)
                if held >= SLICE_BYTES or i + 1 == len(texts):
                    yield _suffix_rows(ids[begin:i + 1], texts[begin:i + 1], grams, filters.value, length)
                    begin, held = i + 1, 0
    return run


def _suffix_rows(ids: np.ndarray, texts: list[bytes], grams: tuple[int, ...], filters: list[np.ndarray], length: int) -> pa.RecordBatch:
    buffer = Buffer(texts)
    starts = buffer.windows(length)
    for step, gram in enumerate(grams):
        first, n, anchor = runs(buffer, starts, gram, length)
        doc = np.searchsorted(buffer.begin, first, side="right") - 1
        if step < len(filters):
            bits = filters[step]
            open_ = bits[_identity(ids[doc], first - buffer.begin[doc], len(bits))]
            first, n = first[open_], n[open_]
            starts = np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (
        buffer.tokens(anchor), buffer.hashes(anchor, anchor + grams[-1]).view(np.int64),
        buffer.hashes(first, first + n - 1 + length).view(np.int64), ids[doc], first - buffer.begin[doc], n)],
        names=["token", "rest", "content", "doc_id", "start", "n"])


def _compare(last: bool):
    """Sort one bucket and decide its runs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        columns = [np.concatenate([b.column(i).to_numpy() for b in held]) for i in range(6)]
        held.clear()
        order = multikey_order(columns[:5])
        token, rest, content, doc, start, n = (c[order] for c in columns)
        gram = np.cumsum(np.concatenate([[0], (np.diff(token) != 0) | (np.diff(rest) != 0)]))
        text = np.cumsum(np.concatenate([[0], (np.diff(gram) != 0) | (np.diff(content) != 0)]))
        first = np.flatnonzero(np.concatenate([[True], np.diff(text) != 0]))
        same_place = (doc == doc[first][text]) & (start == start[first][text])
        several = np.bincount(gram[first])[gram] > 1
        several |= (gram == gram[0]) | (gram == gram[-1])
        open_ = np.zeros(len(doc), bool) if last else same_place & several
        kind = np.where(same_place, OPEN, REPEATED)
        told = np.flatnonzero(~same_place | open_)
        zero = np.zeros(len(told), np.int64)
        yield _rows(kind[told], doc[told], start[told], n[told], zero, zero, zero, zero)
        edge = np.flatnonzero(gram == gram[0])[same_place[gram == gram[0]]][:1]
        yield _rows([EDGE], doc[edge], start[edge], [TaskContext.get().partitionId()], token[:1], rest[:1], token[-1:], rest[-1:])
    return run


def _rows(kind, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.asarray(kind, np.int32)), *(pa.array(np.asarray(c, np.int64)) for c in columns)],
                                      names=[c.split()[0] for c in _ROW.split(", ")])


def _across_buckets(decided: DataFrame) -> DataFrame:
    """Windows that begin a bucket but continue a group of the bucket before; one row per bucket is read."""
    edges = decided.where(F.col("kind") == EDGE).orderBy("n").collect()
    firsts: dict = {}
    found = []
    for before, edge in zip(edges, edges[1:]):
        key = (edge.token, edge.rest)
        if (before.token2, before.rest2) == key:
            earliest = firsts.setdefault(key, (before.doc_id, before.start) if (before.token, before.rest) == key else None)
            if (edge.doc_id, edge.start) != earliest:
                found.append((edge.doc_id, edge.start, 1))
    return decided.sparkSession.createDataFrame(found, "doc_id bigint, start bigint, n bigint")


def _open_filter(decided: DataFrame) -> np.ndarray:
    """The open runs as bits; its size follows their number up to ``FILTER_BITS``."""
    rows = decided.where(F.col("kind") == OPEN)
    bits = min(FILTER_BITS, 1 << max(15, (8 * rows.count()).bit_length()))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_identity(batch.column(0).to_numpy(), batch.column(1).to_numpy(), bits))], names=["bit"])

    blocks = rows.select("doc_id", "start").mapInArrow(place, "bit bigint") \
        .groupBy(F.shiftright("bit", 15).alias("block")).agg(F.bitmap_construct_agg(F.col("bit") % 32768).alias("bits"))
    out = np.zeros(bits, bool)
    for block in blocks.toLocalIterator():
        out[block.block << 15:(block.block + 1) << 15] = np.unpackbits(np.frombuffer(block.bits, np.uint8), bitorder="little")
    return out


def repeated_spans(docs: DataFrame, length: int = LENGTH, grams: tuple[int, ...] = GRAMS) -> DataFrame:
    """``doc_id, start, n``: n consecutive windows from ``start`` on that are all repeated. Spans may overlap."""
    spark = docs.sparkSession
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    # Anchors of the first step stand this far apart on average; later steps only look at what is open.
    apart = (length - grams[0] + 2) / 2
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(size / apart) // BUCKET_ROWS + 1)
    filters: list[np.ndarray] = []
    found = []
    for step in range(len(grams)):
        rows = texts.mapInArrow(_suffixes(grams[:step + 1], spark.sparkContext.broadcast(list(filters)), length),
                                "token bigint, rest bigint, content bigint, doc_id bigint, start bigint, n bigint")
        path = checkpoint_subdir(spark, f"suffixes-{uuid.uuid4().hex}")
        last = step + 1 == len(grams)
        rows.repartitionByRange(buckets, "token", "rest", "content", "doc_id", "start").mapInArrow(_compare(last), _ROW) \
            .write.parquet(path)
        decided = spark.read.parquet(path)
        found.append(decided.where(F.col("kind") == REPEATED).select("doc_id", "start", "n"))
        if last:
            found.append(_across_buckets(decided))
        else:
            filters.append(_open_filter(decided))
    spans = found[0]
    for more in found[1:]:
        spans = spans.unionByName(more)
    return spans


def remove_repeated(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans`` and ``kept``, the bytes that are left, of every document."""
    text = F.xxhash64(F.coalesce("text", F.lit("")))
    clashing = write_once(docs.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(F.min(text).alias("a"), F.max(text).alias("b"))
                          .where("doc_id is not null and a != b").select("doc_id"))
    compared = docs if clashing.isEmpty() else docs.join(clashing, "doc_id", "left_anti")
    spans = repeated_spans(compared, length).groupBy("doc_id") \
        .agg(F.collect_list("start").alias("starts"), F.collect_list((F.col("start") + F.col("n") - 1 + length)).alias("ends"))
    joined = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(spans, "doc_id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                out = [_cut(t or b"", s.values, e.values) for t, s, e in
                       zip(part.column(1).cast(pa.binary()).to_pylist(), part.column(2), part.column(3))]
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c, k) for c, k in zip(
                    zip(*out), [pa.int64()] * 3 + [pa.binary()]))], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return joined.select("doc_id", "text", "starts", "ends").mapInArrow(
        cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def _cut(text: bytes, starts, ends) -> tuple[int, int, int, bytes]:
    if starts is None or not len(starts):
        return len(text), 0, 0, text
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, starts.to_numpy(), 1)
    np.add.at(change, ends.to_numpy(), -1)
    gone = np.cumsum(change[:-1]) > 0
    spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
    return len(text), int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()
