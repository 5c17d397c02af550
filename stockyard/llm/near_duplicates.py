"""Group documents that share nearly all of their five-word shingles.

Two documents are linked when the Jaccard similarity of their full shingle sets reaches the
threshold. The steps:

1. Each document gets a SetSketch: ``REGISTERS`` minima of exponential variables over its
   shingles, on an exponential scale and truncated to 16 bits. Sketches of parts merge by maximum,
   and two registers agree with about the similarity as probability.
2. Documents with equal sets are one from here on.
3. Documents that agree in all registers of some band meet. At the default threshold a linked
   pair misses every band with probability below 1e-7.
4. Within a band the joint likelihood of register order and set sizes tells which pairs may
   reach the threshold; those form clusters. The bound is 4.5 standard errors below the threshold.
5. Within a cluster the full sets are compared, all with all, through an index of their shingles.

Bands and clusters of any size are cut into parts that meet pairwise, so no group is ever held
whole, and only spanning links leave a task.

Defined results: white space alone, empty and null texts have an empty set and are linked with
nothing; a text of fewer than five words has its whole sequence as one shingle; rows without
``doc_id`` are linked with nothing and kept; rows that share a ``doc_id`` are one document.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.components import connected_components, in_bounded_groups, map_groups
from stockyard.llm.words import U, Words, mix, shingles, slices
from stockyard.session import checkpoint_subdir, write_once

PERCENT = 80
SHINGLE = 5
REGISTERS, BAND = 96, 4
BASE, RATE = 1.001, 20.0
BAND_ROWS = 8_192
CLUSTER_SHINGLES = 4_000_000
_SEEDS = mix(np.arange(1, 2 * REGISTERS + 1, dtype=U) * U(0x9E3779B97F4A7C15))
_FLIPS, _FACTORS = (_SEEDS[:REGISTERS] >> U(32)).astype(np.uint32), (_SEEDS[REGISTERS:] >> U(32)).astype(np.uint32) | np.uint32(1)


def shingle_sets(texts: list[bytes], size: int = SHINGLE) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = Words(texts)
    return [np.unique(shingles(words.hashes[a:b], size)) for a, b in zip(words.first[:-1], words.first[1:])]


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """The SetSketch registers of each set, none of which may be empty."""
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    items = (np.concatenate(sets) >> U(32)).astype(np.uint32)
    least = np.stack([np.minimum.reduceat((items ^ flip) * factor, starts) for flip, factor in zip(_FLIPS, _FACTORS)], 1)
    waits = -np.log1p(-(least + 0.5) / 2.0 ** 32) / RATE
    return np.clip(np.floor(1 - np.log(waits) / np.log(BASE)), 0, 65_535).astype("<u2")


def may_reach(own: np.ndarray, size: float, others: np.ndarray, sizes: np.ndarray, bound: float, ratio: float) -> np.ndarray:
    """Whether the likeliest similarity of a document with each other one is at least ``bound``.

    The likelihood of J given how many registers are equal, larger and smaller has its only
    maximum where its slope is zero, so the sign of the slope at the bound decides.
    """
    u = size / (size + sizes)
    v = 1 - u
    larger, smaller = (own > others).sum(1), (own < others).sum(1)
    with np.errstate(divide="ignore"):
        slope = (others.shape[1] - larger - smaller) / bound - larger * v / np.maximum(u - v * bound, 1e-12) \
            - smaller * u / np.maximum(v - u * bound, 1e-12)
    return (slope >= 0) & (np.minimum(size, sizes) >= ratio * np.maximum(size, sizes))


def likely_links(group: pa.Table, percent: int) -> list[tuple[int, int]]:
    """Links that join the documents of one band group into clusters of likely near-duplicates."""
    ids, sizes = group["rep"].to_numpy(), group["n_shingles"].to_numpy().astype(float)
    registers = np.frombuffer(b"".join(group["registers"].to_pylist()), "<u2").reshape(len(ids), -1)
    ratio = percent / 100
    bound = ratio - 4.5 * np.sqrt(ratio * (1 - ratio) / REGISTERS)
    links, left = [], np.arange(len(ids))
    reached: list[int] = []
    while len(left) and (reached or len(left) > 1):
        if reached:
            at = reached.pop()
        else:
            at, left = left[0], left[1:]
        near = may_reach(registers[at], sizes[at], registers[left], sizes[left], bound, ratio - 1e-9)
        links += [(int(ids[at]), int(i)) for i in ids[left[near]]]
        reached += left[near].tolist()
        left = left[~near]
    return links


def confirmed_links(group: pa.Table, percent: int) -> list[tuple[int, int]]:
    """Spanning links between the documents of one cluster group whose full sets reach the threshold."""
    ids = group["rep"].to_numpy()
    sets = [np.frombuffer(s, U) for s in group["shingles"].to_pylist()]
    sizes = np.array([len(s) for s in sets])
    keys, where = np.unique(np.concatenate(sets), return_inverse=True)
    holder = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(where, kind="stable")
    holders, counts = holder[order], np.bincount(where, minlength=len(keys))
    first, begin = np.cumsum(counts) - counts, np.cumsum(sizes) - sizes
    root = np.arange(len(sets))
    links = []
    for i in range(len(sets)):
        own = where[begin[i]:begin[i] + sizes[i]]
        n = counts[own]
        at = np.repeat(first[own] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        common = np.bincount(holders[at], minlength=len(sets))
        linked = np.flatnonzero(100 * common >= percent * (sizes + sizes[i] - common))
        for j in linked[root[linked] != root[i]]:
            if root[j] != root[i]:
                links.append((int(ids[i]), int(ids[j])))
                root[root == root[j]] = root[i]
    return links


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` and ``kept``: whether the document stands for its component."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, raw in slices(batch):
                sets = shingle_sets(raw)
                filled = [i for i, s in enumerate(sets) if len(s)]
                registers: list = [None] * len(sets)
                for i, r in zip(filled, sketches([sets[i] for i in filled]) if filled else ()):
                    registers[i] = r.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([int(s.sum(dtype=U).view(np.int64)) for s in sets], pa.int64()),
                     pa.array([int(mix(s + U(1)).sum(dtype=U).view(np.int64)) for s in sets], pa.int64()),
                     pa.array(registers, pa.binary())], names=["doc_id", "n_shingles", "h1", "h2", "registers"])

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, raw in slices(batch):
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([s.tobytes() for s in shingle_sets(raw)], pa.binary())],
                                                 names=["rep", "shingles"])

    stored = checkpoint_subdir(spark, f"sketches-{uuid.uuid4().hex}")
    texts.mapInArrow(sketch, "doc_id bigint, n_shingles bigint, h1 bigint, h2 bigint, registers binary").write.parquet(stored)
    sketched = spark.read.parquet(stored)

    equal = ["h1", "h2", "n_shingles"]
    distinct = sketched.where("n_shingles > 0 and doc_id is not null").groupBy(*equal) \
        .agg(F.min("doc_id").alias("rep"), F.min("registers").alias("registers"))
    distinct = write_once(distinct)
    width = 2 * BAND
    bands = distinct.select("rep", F.posexplode(F.array(*[F.substring("registers", 1 + k * width, width)
                                                          for k in range(REGISTERS // BAND)])).alias("k", "part")) \
        .select("rep", F.xxhash64("k", "part").alias("band"))
    met = in_bounded_groups(bands, "band", F.lit(1), BAND_ROWS, "rep") \
        .join(distinct.select("rep", "n_shingles", "registers"), "rep")
    likely = map_groups(met, ["band", "part_a", "part_b"], lambda g: likely_links(g, percent), "a bigint, b bigint")
    clusters = write_once(connected_components(likely).withColumnRenamed("node", "rep")
                          .join(distinct.select("rep", "n_shingles"), "rep"))

    grouped = in_bounded_groups(clusters, "component", F.col("n_shingles"), CLUSTER_SHINGLES, "rep")
    members = texts.join(clusters.select(F.col("rep").alias("doc_id")).distinct(), "doc_id") \
        .mapInArrow(full_sets, "rep bigint, shingles binary")
    confirmed = map_groups(grouped.select("component", "part_a", "part_b", "rep").join(members, "rep"),
                           ["component", "part_a", "part_b"], lambda g: confirmed_links(g, percent), "a bigint, b bigint")
    components = connected_components(confirmed)

    named = distinct.select(*equal, "rep").join(components.withColumnRenamed("node", "rep"), "rep", "left") \
        .select(*equal, F.coalesce("component", "rep").alias("found"))
    component = F.when(F.col("doc_id").isNull(), None).otherwise(F.coalesce("found", "doc_id"))
    return sketched.select("doc_id", *equal).join(named, equal, "left") \
        .select("doc_id", "n_shingles", component.alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
