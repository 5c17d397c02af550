"""Find text that repeats itself at once: stretches of words with a period, such as a phrase said ten times over.

A run is a longest possible stretch whose words are equal to the words ``period`` places on; its period is
the smallest such number, and the stretch holds the period twice at least.

The words of a document go into a suffix automaton. Its links form a tree in which each path from the state
of a prefix to the root holds all strings that end there. Every state remembers where its strings ended last.
The words are then gone through in order, and each recolours the path of its prefix with its own place. A
link-cut tree keeps paths of one colour together, so an access meets one segment for each earlier
place, not one state after the other. Where the earlier place is no further back than the
segment's longest string reaches, the text between them stands twice in a row: a square. Equal squares that
move on word by word are one run.

Most text repeats nothing. A run of ``least`` words holds each of its stretches of ``least / 2`` words twice
or more, so only parts of a document in which every word belongs to such a repeated stretch go into an automaton.

Defined results: a null or empty text has no runs and an empty text is left of it; rows with null or repeated ids
are treated like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.words import U, shingles, slices

LEAST = 12
_PASSES = 5
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def suffix_links(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton's links and longest string lengths by state, and the state of each prefix."""
    steps, links, lengths, prefixes, last = [{}], [-1], [0], [], 0
    for word in words:
        state, at = len(steps), last
        steps.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        while at >= 0 and word not in steps[at]:
            steps[at][word] = state
            at = links[at]
        if at >= 0:
            known = steps[at][word]
            if lengths[known] > lengths[at] + 1:  # only the shorter strings of this state end here too
                shorter = len(steps)
                steps.append(steps[known].copy())
                lengths.append(lengths[at] + 1)
                links.append(links[known])
                while at >= 0 and steps[at].get(word) == known:
                    steps[at][word] = shorter
                    at = links[at]
                links[known] = known = shorter
            links[state] = known
        prefixes.append(state)
        last = state
    return links, lengths, prefixes


class ColouredPaths:
    """A link-cut tree over fixed links: each path of one colour is a splay tree, its colour stands at the root.

    State 0 stands for "none"; deeper states of a path lie to the right.
    """

    def __init__(self, parents: list[int]):
        self.up, self.left, self.right = parents, [0] * len(parents), [0] * len(parents)
        self.colour = [-1] * len(parents)

    def _rotate(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        p = up[x]
        g = up[p]
        if left[g] == p and g:
            left[g] = x
        elif right[g] == p and g:
            right[g] = x
        else:
            self.colour[x] = self.colour[p]
        if left[p] == x:
            child = left[p] = right[x]
            right[x] = p
        else:
            child = right[p] = left[x]
            left[x] = p
        if child:
            up[child] = p
        up[p], up[x] = x, g

    def _splay(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        while (p := up[x]) and (left[p] == x or right[p] == x):
            g = up[p]
            if g and (left[g] == p or right[g] == p):
                self._rotate(p if (left[g] == p) == (left[p] == x) else x)
            self._rotate(x)

    def access(self, state: int, colour: int) -> list[tuple[int, int]]:
        """Colour the path from the root to the state; the colours met before, each with the deepest state that had it."""
        met, below = [], 0
        while state:
            self._splay(state)
            old, deeper = self.colour[state], self.right[state]
            if old >= 0:
                met.append((old, state))
            if deeper:
                self.colour[deeper] = old
            self.right[state] = below
            below, state = state, self.up[state]
        self.colour[below] = colour
        return met


def runs_of(words: list[int], least: int = LEAST) -> list[tuple[int, int, int]]:
    """``start, length, period`` of all runs of at least ``least`` words."""
    links, lengths, prefixes = suffix_links(words)
    shortest = -(-least // 2)  # the repeated part of a run of ``least`` words is no shorter
    paths = ColouredPaths([link if link > 0 and lengths[link] >= shortest else 0 for link in links])
    ends: dict[tuple[int, int], int] = {}
    for end, state in enumerate(prefixes):
        for before, shared in paths.access(state, end):
            if end - before <= lengths[shared]:
                ends[before - lengths[shared] + 1, end - before] = end
    return [(start, end - start + 1, period) for (start, period), end in ends.items() if end - start + 1 >= least]


def repetitive_parts(words: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Ranges of ``least`` words or more in which every word belongs to a stretch of half that size that the range holds twice."""
    size, found, open_ = -(-least // 2), [], [(0, len(words), 0)]
    while open_:
        begin, end, passes = open_.pop()
        if end - begin < least:
            continue
        _, which, counts = np.unique(shingles(words[begin:end], size), return_inverse=True, return_counts=True)
        repeated = np.flatnonzero(counts[which] > 1)
        change = np.bincount(repeated, minlength=end - begin + 1) - np.bincount(repeated + size, minlength=end - begin + 1)
        edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False, append=False))
        parts = [(begin + a, begin + b, passes + 1) for a, b in edges.reshape(-1, 2).tolist()]
        if parts == [(begin, end, passes + 1)] or passes == _PASSES:
            found += [p[:2] for p in parts]
        else:
            open_ += parts
    return found


def document_runs(words: list[bytes], least: int = LEAST) -> list[tuple[int, int, int]]:
    """The runs of a document by start, then period."""
    if len(words) < least:
        return []
    codes: dict[bytes, int] = {}
    coded = [codes.setdefault(w, len(codes)) for w in words]
    found = []
    for begin, end in repetitive_parts(np.array(coded, U), least):
        found += [(begin + start, length, period) for start, length, period in runs_of(coded[begin:end], least)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by blanks, with the first period of each run only."""
    if runs:
        drop = np.zeros(len(words), bool)
        for start, length, period in runs:
            drop[start + period:start + length] = True
        words = [words[i] for i in np.flatnonzero(~drop)]
    return b" ".join(words)


def find_runs(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``doc_id``, the ``runs`` of the document and its text ``collapsed`` to one period of each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                split = [t.split() for t in texts]
                found = [document_runs(words, least) for words in split]
                flat = np.array([r for runs in found for r in runs], np.int64).reshape(-1, 3)
                runs = pa.StructArray.from_arrays([pa.array(c) for c in flat.T], names=["start", "length", "period"])
                offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
                left = pa.array([collapsed(*x) for x in zip(split, found)], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(pa.array(offsets), runs), left],
                                                 names=["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, f"doc_id bigint, runs {RUNS}, collapsed string")


def describe(found: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the longest one, and checksums of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = found.select("doc_id", "runs", "collapsed", longest.alias("longest"))
    return rows.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
