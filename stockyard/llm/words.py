"""Hashes of the words and shingles of many texts at once, for use inside tasks.

Words are runs of bytes other than ``[\\x20\\x09-\\x0D]``, with A-Z lower-cased. A batch of
texts is one byte buffer; every word hash is the difference of two prefix sums, so the work
per byte is a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U = np.uint64
SPACES = b" \t\n\x0b\x0c\r"
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)
SLICE_BYTES = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> U(30))) * U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U(27))) * U(0x94D049BB133111EB)
    return h ^ (h >> U(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=U) * U(_ODD))
_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << max(12, int(n).bit_length())
    if size not in _powers:
        _powers.clear()
        up, down = np.full(size, _ODD, U), np.full(size, _INVERSE, U)
        up[0] = down[0] = 1
        _powers[size] = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _powers[size]


class Words:
    """The words of several texts: ``hashes``, byte ranges ``start:end`` and ``first[i]:first[i+1]`` of text i."""

    def __init__(self, texts: list[bytes], delete: bytes = b""):
        raw = b"\n".join(t.translate(LOWER, delete) for t in texts) + b"\n"
        self.buffer = np.frombuffer(raw, np.uint8)
        space = _IS_SPACE[self.buffer]
        edge = np.diff(space.astype(np.int8), prepend=1)
        self.start, self.end = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        up, down = _power_tables(len(raw) + 1)
        self._sums = np.concatenate([np.zeros(1, U), np.cumsum(BYTE_CODES[self.buffer] * up[:len(raw)], dtype=U)])
        self._down = down
        self.hashes = self.hash_ranges(self.start, self.end)
        sizes = np.fromiter((len(t.translate(None, delete)) if delete else len(t) for t in texts), np.int64, len(texts))
        self.first = np.searchsorted(self.start, np.concatenate([[0], np.cumsum(sizes + 1)]))

    def hash_ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes ``start:end``, equal for equal bytes wherever they stand."""
        return mix((self._sums[end] - self._sums[start]) * self._down[start] + (end - start).astype(U))

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def shingles(hashes: np.ndarray, size: int = 5) -> np.ndarray:
    """Hash of every run of ``size`` words; of the whole sequence when it is shorter, none when it is empty."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    n = len(hashes) - size + 1
    out = np.full(n, size, U)
    for k in range(size):
        out = mix(out * U(_ODD) + hashes[k:k + n])
    return out


def slices(batch: pa.RecordBatch, text: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut an Arrow batch into pieces of a few megabytes of text; null texts count as empty."""
    column = batch.column(batch.schema.get_field_index(text))
    texts = [t or b"" for t in column.cast(pa.binary()).to_pylist()]
    begin = held = 0
    for i, t in enumerate(texts):
        held += len(t)
        if held >= SLICE_BYTES or i + 1 == len(texts):
            yield batch.slice(begin, i + 1 - begin), texts[begin:i + 1]
            begin, held = i + 1, 0


def lookup(sorted_keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Position of each wanted value in ``sorted_keys``, or -1."""
    if not len(sorted_keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(sorted_keys, wanted), len(sorted_keys) - 1)
    return np.where(sorted_keys[at] == wanted, at, -1)


class HashFilter:
    """Fast first test whether a hash may be one of a known set; only survivors need :func:`lookup`."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        self.shift = U(64 - min(24, max(10, (8 * len(self.keys)).bit_length())))
        self.seen = np.zeros(1 << (64 - int(self.shift)), bool)
        self.seen[(self.keys >> self.shift).astype(np.int64)] = True

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indexes into ``wanted`` that are in the set, and their positions in ``keys``."""
        maybe = np.flatnonzero(self.seen[(wanted >> self.shift).astype(np.int64)])
        at = lookup(self.keys, wanted[maybe])
        return maybe[at >= 0], at[at >= 0]
