"""Exact highest inner products of a query set against all vectors, with block-at-a-time pruning.

Vectors are integers: ``floor(scale * component)``. They are stored in shards, each a forward index
cut into small blocks. A dimension's largest and smallest value in a block bound every score in it:
the bound is the sum over dimensions of query value times the maximum, or the minimum where the
query is negative. Each query visits a shard's blocks from the highest bound down and skips those
whose bound is below its k-th best score so far, which loses nothing.

Queries travel in packs, and shards in regions. Each task holds one pack and reads one region
shard by shard, so a query leaves a task with its k best rows of a whole region. Shards are copied
once per pack and packs once per region, by a shuffle: neither is ever gathered in one place.

Defined results: vectors that are null or hold null or non-finite components take no part; missing
trailing components count as zero; a query never finds rows with its own id; equal scores rank by
smaller id.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.session import checkpoint_subdir

SCALE = 64
SHARD_ROWS, SHARD_VALUES, BLOCK_ROWS = 8_192, 1 << 22, 512
PACK_ROWS, PACK_VALUES, SMALL_PACK_ROWS, SMALL_PACKS = 65_536, 1 << 24, 8_192, 4
REGION_ROWS, REGIONS = 16_384, 16
_AT_ONCE, _HELD = 8_192, 8
_STORED = "is_query boolean, turn bigint, n bigint, width bigint, kind string, ids binary, matrix binary"
_LOW = -float("inf")


def _smallest(matrix: np.ndarray) -> np.ndarray:
    """The same whole numbers in the smallest type that holds them."""
    least, most = matrix.min(initial=0), matrix.max(initial=0)
    for kind in (np.int8, np.int16, np.int32):
        if np.iinfo(kind).min <= least and most <= np.iinfo(kind).max:
            return matrix.astype(kind)
    return matrix


def _joined(matrices: list[np.ndarray]) -> np.ndarray:
    width = max(m.shape[1] for m in matrices)
    return np.concatenate([np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in matrices])


def _matrix(vectors: pa.ListArray, scale: int) -> np.ndarray:
    sizes = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(sizes), sizes.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False))
    return _smallest(matrix)


def _shards(scale: int) -> Callable:
    """Turn rows of id, vector and query flag into shards, and the queries of each shard into a row of their own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = TaskContext.get().partitionId()
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def shard() -> pa.RecordBatch:
            ids, wanted = (np.concatenate([h[i] for h in held]) for i in (0, 1))
            matrix = _joined([h[2] for h in held])
            rows = [{"is_query": asked, "turn": turn, "n": len(i), "width": m.shape[1], "kind": m.dtype.str, "ids": i.tobytes(),
                     "matrix": m.tobytes()} for asked, i, m in ((False, ids, matrix), (True, ids[wanted], matrix[wanted])) if len(i)]
            return pa.RecordBatch.from_pylist(rows)

        for batch in batches:
            for begin in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(begin, BLOCK_ROWS)
                held.append((part.column(0).to_numpy(), part.column(2).to_numpy(zero_copy_only=False).astype(bool),
                             _matrix(part.column(1), scale)))
                rows = sum(len(h[0]) for h in held)
                if rows >= SHARD_ROWS or rows * max(h[2].shape[1] for h in held) >= SHARD_VALUES:
                    yield shard()
                    held, turn = [], turn + 1
        if held:
            yield shard()
    return run


class BestRows:
    """The k best rows for each query of a pack among the shards it has met."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.peak = np.abs(queries.astype(float)).max(initial=0)
        self.scores = np.full((len(ids), k), _LOW)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)
        self.held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.n_held = 0

    def meet(self, ids: np.ndarray, matrix: np.ndarray) -> None:
        if matrix.shape[1] > self.queries.shape[1]:
            self.queries = np.pad(self.queries, ((0, 0), (0, matrix.shape[1] - self.queries.shape[1])))
        matrix = np.pad(matrix, ((0, 0), (0, self.queries.shape[1] - matrix.shape[1])))
        highest = self.peak * np.abs(matrix.astype(float)).max(initial=0) * matrix.shape[1]
        exact = np.float32 if highest < 2 ** 24 else np.float64 if highest < 2 ** 53 else object
        if exact is object:
            self.scores = self.scores.astype(object)
        matrix = _as(matrix, exact)
        blocks = [slice(c, c + BLOCK_ROWS) for c in range(0, len(ids), BLOCK_ROWS)]
        most, least = np.stack([matrix[b].max(0) for b in blocks]), np.stack([matrix[b].min(0) for b in blocks])
        first_ids = np.array([ids[b].min() for b in blocks])
        for begin in range(0, len(self.ids), _AT_ONCE):
            mine = slice(begin, begin + _AT_ONCE)
            queries = _as(self.queries[mine], exact)
            bounds = np.maximum(queries, 0) @ most.T + np.minimum(queries, 0) @ least.T
            visits = np.argsort(-bounds, axis=1, kind="stable")
            for block in visits.T:
                # An equal score counts only with a smaller id; scores are whole numbers.
                needed = (self.scores[mine, -1] + (first_ids[block] > self.found[mine, -1])).astype(exact)
                open_ = bounds[np.arange(len(queries)), block] >= needed
                for b in np.unique(block[open_]):
                    who = np.flatnonzero(open_ & (block == b))
                    self._take(begin + who, queries[who] @ matrix[blocks[b]].T, ids[blocks[b]], needed[who])
                if self.n_held > _HELD * len(queries):
                    self._settle()
            self._settle()

    def _take(self, who: np.ndarray, scores: np.ndarray, ids: np.ndarray, needed: np.ndarray) -> None:
        """Hold the rows of a block that score as much as needed for the queries ``who``."""
        if scores.shape[1] > self.k and scores.dtype != object and needed.min() == _LOW:
            scores[self.ids[who][:, None] == ids] = _LOW
            needed = np.maximum(needed, np.partition(scores, -self.k, axis=1)[:, -self.k])
        some = np.flatnonzero(scores.max(1) >= needed)
        if not len(some):
            return
        if 2 * len(some) < len(who):
            who, scores, needed = who[some], scores[some], needed[some]
        row, place = np.divmod(np.flatnonzero(scores >= needed[:, None]), scores.shape[1])
        name, query = ids[place], who[row]
        other = name != self.ids[query]
        self.held.append((query[other], scores[row, place][other], name[other]))
        self.n_held += len(query)

    def _settle(self) -> None:
        """Put the rows held among the best of their queries."""
        if not self.n_held:
            return
        query, score, name = (np.concatenate(c) for c in zip(*self.held))
        self.held, self.n_held = [], 0
        more = np.bincount(query, minlength=len(self.ids))
        changed = np.flatnonzero(more)
        query = np.concatenate([np.repeat(changed, self.k), query])
        score = np.concatenate([self.scores[changed].ravel(), score])
        name = np.concatenate([self.found[changed].ravel(), name])
        order = np.lexsort((name, -score, query))
        sizes = self.k + more[changed]
        best = order[(np.cumsum(sizes) - sizes)[:, None] + np.arange(self.k)]
        self.scores[changed], self.found[changed] = score[best], name[best]

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query ids, vector ids and scores."""
        query, place = np.nonzero(self.scores > _LOW)
        return self.ids[query], self.found[query, place], self.scores[query, place]


def _as(matrix: np.ndarray, kind: type) -> np.ndarray:
    return np.vectorize(int, otypes=[object])(matrix) if kind is object else matrix.astype(kind)


def _best_of_region(k: int) -> Callable:
    """Meet the queries that come first with the shards that follow."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack: list[tuple[np.ndarray, np.ndarray]] = []
        best = None
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                ids = np.frombuffer(row["ids"].as_buffer(), "<i8")
                matrix = np.frombuffer(row["matrix"].as_buffer(), row["kind"].as_py()).reshape(len(ids), -1)
                if row["is_query"].as_py():
                    pack.append((ids.copy(), matrix.copy()))
                elif pack:
                    best = best or BestRows(np.concatenate([p[0] for p in pack]), _joined([p[1] for p in pack]), k)
                    best.meet(ids, matrix)
        if best:
            found = [c.astype(np.int64) for c in best.rows()]
            for begin in range(0, len(found[0]), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(c[begin:begin + 100_000]) for c in found],
                                                 names=["query_id", "vec_id", "score"])
    return run


def _grid(queries: int, rows: int, width: int) -> tuple[int, int]:
    """Numbers of packs and regions.

    Long regions search faster, since the k-th best scores rise early on, so regions grow with the
    table. Every pack costs a copy of the table: there are few, unless they would not fit a task.
    """
    packs = min(SMALL_PACKS, math.ceil(queries / SMALL_PACK_ROWS))
    fitting = math.ceil(queries / max(1, min(PACK_ROWS, PACK_VALUES // max(1, width))))
    return max(1, packs, fitting), max(1, min(REGIONS, math.ceil(math.sqrt(rows / REGION_ROWS))))


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id", embedding: str = "embedding",
          scale: int = SCALE) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k best rows of every query, all rows being candidates."""
    usable = F.col("v").isNotNull() & F.col("id").isNotNull() & ~F.exists(
        "v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col(vec_id).cast("bigint").alias("id"), F.col(embedding).cast("array<double>").alias("v"),
                          F.coalesce(is_query, F.lit(False)).alias("is_query")).where(usable)
    path = checkpoint_subdir(vectors.sparkSession, f"vectors-{uuid.uuid4().hex}")
    rows.mapInArrow(_shards(scale), _STORED).write.parquet(path)
    stored = vectors.sparkSession.read.parquet(path)
    asked, width, held = stored.agg(F.sum(F.when(F.col("is_query"), F.col("n"))), F.max("width"),
                                    F.sum(F.when(~F.col("is_query"), F.col("n")))).first()
    packs, regions = _grid(asked or 0, held or 0, width or 0)

    pack, region = F.col("turn") % packs, F.col("turn") % regions
    every_pack, every_region = (F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")) for n in (packs, regions))
    met = stored.withColumn("pack", F.explode(F.when(F.col("is_query"), F.array(pack)).otherwise(every_pack))) \
        .withColumn("region", F.explode(F.when(F.col("is_query"), every_region).otherwise(F.array(region)))) \
        .repartitionById(packs * regions, (F.col("pack") * regions + F.col("region")).cast("int")) \
        .sortWithinPartitions(F.col("is_query").desc(), "turn")
    best = met.select("is_query", "kind", "ids", "matrix") \
        .mapInArrow(_best_of_region(k), "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
