"""Connected components and bounded groups, for links between rows of a large table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.session import write_once


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; the component is its smallest node.

    Large-star and small-star steps alternate: every node hands its neighbours on to the
    smallest node it knows. Links stay about as many as they were, the number of rounds grows with
    the logarithm of the longest chain.
    """
    edges = write_once(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _star(both, F.col("b") > F.col("a"), keep_self=False)
        edges = write_once(_star(edges, F.lit(True), keep_self=True))
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()


def _star(edges: DataFrame, passed_on: Column, keep_self: bool) -> DataFrame:
    """Link neighbours ``b`` of each node ``a`` to the smallest node around ``a``."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    linked = edges.join(least, "a").where(passed_on).select(F.col("b").alias("a"), F.col("least").alias("b"))
    if keep_self:
        linked = linked.unionByName(least.select("a", F.col("least").alias("b")))
    return linked.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def in_bounded_groups(rows: DataFrame, key: str, weight: Column, limit: int, member: str) -> DataFrame:
    """Add ``part_a, part_b`` so that groups of ``key, part_a, part_b`` weigh about ``2 * limit`` at most.

    A key whose rows weigh more than the limit is cut into parts, and each pair of parts is a
    group of its own: any two rows of the key still meet in some group.
    """
    parts = rows.groupBy(key).agg(F.ceil(F.sum(weight) / F.lit(float(limit))).cast("int").alias("parts"), F.count("*").alias("rows"))
    cut = rows.join(parts.where("rows > 1").drop("rows"), key) \
        .withColumn("part", F.pmod(F.xxhash64(member), F.col("parts")).cast("int"))
    others = F.when(F.col("parts") <= 1, F.array(F.lit(0))).otherwise(
        F.array_except(F.sequence(F.lit(0), F.col("parts") - 1), F.array("part")))
    return cut.withColumn("other", F.explode(others)) \
        .withColumns({"part_a": F.least("part", "other"), "part_b": F.greatest("part", "other")}) \
        .drop("parts", "part", "other")


def map_groups(rows: DataFrame, keys: list[str], function: Callable[[pa.Table], list[tuple]], schema: str) -> DataFrame:
    """Apply a function to each group of rows; cheaper than a grouped map where most groups are tiny.

    The rows are dealt out and sorted by the keys, and each task cuts its sorted rows into groups.
    """
    names = [c.split()[0] for c in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = np.stack([batch.column(batch.schema.get_field_index(k)).to_numpy(zero_copy_only=False) for k in keys], 1)
            cuts = np.flatnonzero((ids[1:] != ids[:-1]).any(1)) + 1
            out: list[tuple] = []
            if last is not None and (ids[0] != last).any():
                out += function(pa.Table.from_batches(held))
                held = []
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                if a:
                    out += function(pa.Table.from_batches(held))
                    held = []
                held.append(batch.slice(a, b - a))
            last = ids[-1]
            yield _batch(out, names)
        if held:
            yield _batch(function(pa.Table.from_batches(held)), names)

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)
