"""Find passages of benchmark items in documents.

Words are compared in lower case and without ASCII punctuation, in shingles of five words.

* The SimHash of a window of words is the sign of summed shingle bits, so windows as long as an
  item get a fingerprint close to the item's when they hold nearly the same shingles. Window
  sums are differences of prefix sums.
* The 64 fingerprint bits are cut into blocks. Two fingerprints within ``RADIUS`` bits differ in
  some block by at most ``RADIUS // BLOCKS`` bits, so items stored under every such neighbour of
  their block values are all found by plain lookups.
* Candidates are confirmed on the shingles themselves: weighted Jaccard similarity, each shingle
  weighted by its number of occurrences, of ``SIMILARITY`` or more.

A window without any shingle of an item has similarity zero, so only windows that touch a
benchmark shingle are fingerprinted. Documents are read where they lie and never shuffled.
Items are broadcast in parts of at most ``ITEMS_PER_PASS``; a larger benchmark takes more passes.

Defined results: null or empty texts match nothing; items of fewer than five words take no
part, as they occur by chance; repeated items and repeated documents are each reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.toxicity import PUNCTUATION
from stockyard.llm.words import HashFilter, U, Words, shingles, slices

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 20
BLOCKS = 7
ITEMS_PER_PASS = 20_000
_EDGES = np.linspace(0, 64, BLOCKS + 1).astype(int)


def _signs(hashes: np.ndarray) -> np.ndarray:
    """One row of 64 values, 1 or -1, per shingle."""
    bits = np.unpackbits(np.ascontiguousarray(hashes).view(np.uint8).reshape(-1, 8), axis=1)
    return bits.astype(np.int32) * 2 - 1


def _fingerprints(sums: np.ndarray) -> np.ndarray:
    return np.packbits(sums > 0, axis=1).view(U).ravel()


def _block_values(prints: np.ndarray) -> np.ndarray:
    """Value of each block of each fingerprint, one column per block."""
    return np.stack([(prints >> U(a)) & U((1 << int(b - a)) - 1) for a, b in zip(_EDGES[:-1], _EDGES[1:])], 1).astype(np.int64)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two lists of shingles, weighted by occurrences."""
    keys, where = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.bincount(where[:len(a)], minlength=len(keys)), np.bincount(where[len(a):], minlength=len(keys))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


class ItemIndex:
    """Benchmark items under their shingles and under the neighbours of their fingerprint blocks."""

    def __init__(self, item_ids: list, texts: list[bytes]):
        words = Words(texts, delete=PUNCTUATION)
        self.ids, self.shingles = [], []
        for i, a, b in zip(item_ids, words.first[:-1], words.first[1:]):
            if b - a >= SHINGLE:
                self.ids.append(i)
                self.shingles.append(shingles(words.hashes[a:b], SHINGLE))
        self.sizes = np.array([len(s) for s in self.shingles], np.int64)
        self.known = HashFilter(np.concatenate([np.zeros(0, U), *self.shingles]))
        self.holders: list[set] = [set() for _ in self.known.keys]
        for item, own in enumerate(self.shingles):
            for at in self.known.find(own)[1]:
                self.holders[at].add(len(own))
        self.prints = _fingerprints(np.array([_signs(s).sum(0) for s in self.shingles], np.int32).reshape(-1, 64))
        self.blocks: list[dict[int, list[int]]] = [{} for _ in range(BLOCKS)]
        for item, values in enumerate(_block_values(self.prints)):
            for block, value in enumerate(values):
                width = int(_EDGES[block + 1] - _EDGES[block])
                for flips in range(RADIUS // BLOCKS + 1):
                    for bits in combinations(range(width), flips):
                        self.blocks[block].setdefault(int(value) ^ sum(1 << b for b in bits), []).append(item)

    def near(self, prints: np.ndarray) -> list[tuple[int, int]]:
        """All (window, item) with fingerprints within the radius."""
        found = set()
        for block, values in enumerate(_block_values(prints).T):
            for window, value in enumerate(values.tolist()):
                found.update((window, item) for item in self.blocks[block].get(value, ()))
        pairs = np.array(sorted(found), np.int64).reshape(-1, 2)
        apart = np.bitwise_count(prints[pairs[:, 0]] ^ self.prints[pairs[:, 1]])
        return [tuple(p) for p in pairs[apart <= RADIUS].tolist()]

    def matches(self, hashes: np.ndarray) -> Iterator[tuple[object, int, int, float]]:
        """Per item found in a document: its id, first word and number of words of the best window, similarity."""
        own = shingles(hashes, SHINGLE)
        if len(hashes) < SHINGLE:
            return
        hits, keys = self.known.find(own)
        best: dict[int, tuple[float, int, int]] = {}
        for group, at in _regions(hits, keys, int(self.sizes.max(initial=0))):
            low = max(0, int(group[0]) - int(self.sizes.max()))
            high = min(len(own), int(group[-1]) + int(self.sizes.max()) + 1)
            sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(_signs(own[low:high]), 0, dtype=np.int32)])
            touched = np.zeros(high - low + 1, np.int32)
            touched[1:] = np.cumsum(np.isin(np.arange(low, high), group))
            for size in sorted(set().union(*(self.holders[k] for k in at))):
                size = min(size, high - low)
                held = touched[size:] - touched[:-size]
                # A window needs this many item shingles to reach the similarity at all.
                starts = np.flatnonzero(held >= SIMILARITY * size)
                for window, item in self.near(_fingerprints(sums[starts + size] - sums[starts])):
                    start = low + int(starts[window])
                    value = similarity(own[start:start + size], self.shingles[item])
                    if value >= SIMILARITY and (value, -start) > best.get(item, (0.0, 0, 0))[:2]:
                        best[item] = (value, -start, size)
        for item, (value, start, size) in best.items():
            yield self.ids[item], -start, size + SHINGLE - 1, value


def _regions(hits: np.ndarray, keys: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, set]]:
    """Groups of hits that windows of the longest item could hold together."""
    if len(hits):
        cuts = np.flatnonzero(np.diff(hits) > reach) + 1
        for group, at in zip(np.split(hits, cuts), np.split(keys, cuts)):
            yield group, set(at.tolist())


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """``doc_id, item_id, first_word, n_words, similarity``: the best window of each item in each document."""
    items = benchmark.where("text is not null").select(F.col("item_id").cast("bigint").alias("item_id"), "text")
    passes = max(1, -(-items.count() // items_per_pass))
    schema = "doc_id bigint, item_id bigint, first_word bigint, n_words bigint, similarity double"

    def search(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part, texts in slices(batch):
                    words, rows = Words(texts, delete=PUNCTUATION), []
                    for doc, a, b in zip(part.column(0).to_pylist(), words.first[:-1], words.first[1:]):
                        rows += [(doc, *m) for m in shared.value.matches(words.hashes[a:b])]
                    columns = list(zip(*rows)) or [[]] * 5
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.float64()])],
                        names=["doc_id", "item_id", "first_word", "n_words", "similarity"])
        return run

    found = []
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).toArrow()
        index = ItemIndex(part.column(0).to_pylist(), [t.encode() for t in part.column(1).to_pylist()])
        shared = docs.sparkSession.sparkContext.broadcast(index)
        found.append(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(search(shared), schema))
    return reduce(DataFrame.unionByName, found)
