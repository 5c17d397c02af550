"""A compact n-gram trie: Elias-Fano sequences and quantised values in one memory-mapped file.

Level n holds the n-grams sorted by context and last word. An entry is the number
``context * words + word``, so a level is one monotone sequence, and so are the pointers from each
context to its first successor. Both are stored as Elias-Fano codes and read in place. A lookup
searches the successors of one context. The values of n-grams are 16-bit codes.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np

from stockyard.llm.words import U, lookup


class EliasFano:
    """A sorted sequence: low bits side by side, high bits as a bit vector with one set bit per value.

    A clear bit closes each group of values with equal high bits, so the group of a value is found without a search.
    """

    def __init__(self, parts: dict[str, np.ndarray], size: int, low_bits: int):
        self.parts, self.size, self.low_bits = parts, size, low_bits
        self._high, self._ones = parts["high"].view(U), parts["ones"]
        self._zeros = np.arange(len(self._ones)) * 64 - self._ones
        self._low = np.ndarray((len(parts["low"]) - 7,), U, parts["low"], strides=(1,))  # eight bytes from any byte on

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        n = len(values)
        low_bits = max(0, int((int(values[-1]) + 1) // n).bit_length() - 1) if n else 0
        low = [np.packbits(((values[i:i + 65536, None] >> np.arange(low_bits)) & 1).astype(np.uint8).ravel(), bitorder="little")
               for i in range(0, n, 65536)]
        places = (values >> low_bits) + np.arange(n)
        bits = np.zeros((int(places[-1]) // 64 + 2) * 64 if n else 64, np.uint8)
        bits[places] = 1
        ones = np.concatenate([[0], np.cumsum(bits.reshape(-1, 64).sum(1))])
        return cls({"low": np.concatenate([*low, np.zeros(16, np.uint8)]), "high": np.packbits(bits, bitorder="little"),
                    "ones": ones.astype(np.int64)}, n, low_bits)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self._ones, at, side="right") - 1
        place = word * 64 + _select(self._high[word], at - self._ones[word])
        first = at * self.low_bits
        low = (self._low[first >> 3] >> (first & 7).astype(U)) & U((1 << self.low_bits) - 1)
        return ((place - at) << self.low_bits) | low.astype(np.int64)

    def _group_end(self, high: np.ndarray) -> np.ndarray:
        """How many values have these high bits or lower ones."""
        word = np.searchsorted(self._zeros, high, side="right") - 1
        return word * 64 + _select(~self._high[word], high - self._zeros[word]) - high

    def find(self, begin: np.ndarray, end: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Position of each value within its own range ``begin:end``, or -1."""
        high = np.clip(values >> self.low_bits, 0, self._zeros[-1] - 1)
        low = np.maximum(begin, np.where(high > 0, self._group_end(np.maximum(high - 1, 0)), 0))
        end = np.minimum(end, self._group_end(high))
        high = end.copy()
        open_ = np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) // 2
            right = self[middle] < values[open_]
            low[open_] = np.where(right, middle + 1, low[open_])
            high[open_] = np.where(right, high[open_], middle)
            open_ = open_[low[open_] < high[open_]]
        found = np.full(len(values), -1)
        inside = np.flatnonzero(low < end)
        hit = inside[self[low[inside]] == values[inside]]
        found[hit] = low[hit]
        return found


# Place of the k-th set bit (column) of each byte value (row).
_SELECT = np.array([([i for i in range(8) if b >> i & 1] + [0] * 8)[:8] for b in range(256)], np.int64)
_BYTES, _TOPS = U(0x0101010101010101), U(0x8080808080808080)


def _select(words: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Place of the k-th set bit (from 0) of each 64-bit word."""
    k = k.astype(U)
    sums = words - ((words >> U(1)) & U(0x5555555555555555))
    sums = (sums & U(0x3333333333333333)) + ((sums >> U(2)) & U(0x3333333333333333))
    sums = ((sums + (sums >> U(4))) & U(0x0F0F0F0F0F0F0F0F)) * _BYTES  # byte i: set bits up to that byte
    byte = np.bitwise_count(((k * _BYTES | _TOPS) - sums) & _TOPS).astype(U) * U(8)
    left = k - (((sums << U(8)) >> byte) & U(255))
    return byte.astype(np.int64) + _SELECT[((words >> byte) & U(255)).astype(np.int64), left.astype(np.int64)]


def quantise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """16-bit codes, and the lowest value and the step between codes: no value is off by more than half a step."""
    if not len(values):
        return np.zeros(0, np.uint16), np.zeros(2)
    low, step = values.min(), max((values.max() - values.min()) / 65535, 1e-12)
    return np.rint((values - low) / step).astype(np.uint16), np.array([low, step])


@dataclass
class Level:
    entries: EliasFano
    pointers: EliasFano
    value: np.ndarray
    scale: np.ndarray

    def values(self, at: np.ndarray) -> np.ndarray:
        return self.scale[0] + self.scale[1] * self.value[at]


class Trie:
    """``words``: sorted hashes of words, with two numbers for each or none; ``levels``: n-grams from two words on, with one."""

    def __init__(self, words: np.ndarray, unigram: np.ndarray, value: np.ndarray):
        self.words, self.unigram, self.value, self.levels = words, unigram, value, []

    def find(self, level: int, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Entry of ``word`` after each context (an entry of the level below), or -1; equal queries run once."""
        out = np.full(len(word), -1)
        asked = np.flatnonzero((context >= 0) & (word >= 0))
        if not len(asked) or not self.levels[level].entries.size:
            return out
        keys, back = np.unique(context[asked] * len(self.words) + word[asked], return_inverse=True)
        above = keys // len(self.words)
        new = np.diff(above, prepend=-1) > 0  # the keys are in order, so equal contexts stand together
        above, of = above[new], np.cumsum(new) - 1
        pointers = self.levels[level].pointers
        out[asked] = self.levels[level].entries.find(pointers[above][of], pointers[above + 1][of], keys)[back]
        return out

    def add_level(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add the n-grams ``keys`` (sorted ``context * words + word``) one word longer than the last level's."""
        contexts = self.levels[-1].entries.size if self.levels else len(self.words)
        pointers = np.searchsorted(keys // max(1, len(self.words)), np.arange(contexts + 1))
        self.levels.append(Level(EliasFano.encode(keys), EliasFano.encode(pointers), *quantise(values)))

    def word_ids(self, hashes: np.ndarray) -> np.ndarray:
        return lookup(self.words, hashes)

    def to_bytes(self) -> bytes:
        """All arrays one after the other, aligned, behind a header that says where each lies."""
        arrays = {"words": self.words, "unigram": self.unigram, "value": self.value}
        sizes = []
        for n, level in enumerate(self.levels):
            sizes.append([[c.size, c.low_bits] for c in (level.entries, level.pointers)])
            arrays |= {f"{n}.e.{k}": v for k, v in level.entries.parts.items()}
            arrays |= {f"{n}.p.{k}": v for k, v in level.pointers.parts.items()}
            arrays |= {f"{n}.{k}": getattr(level, k) for k in _LEVEL_ARRAYS}
        places, at = {}, 0
        for name, a in arrays.items():
            places[name] = [at, a.dtype.str, len(a)]
            at += -(-a.nbytes // 64) * 64
        head = json.dumps({"arrays": places, "levels": sizes}).encode()
        parts = [len(head).to_bytes(8, "little"), head, b" " * (-(len(head) + 8) % 64)]
        for a in arrays.values():
            parts += [a.tobytes(), b"\0" * (-a.nbytes % 64)]
        return b"".join(parts)

    @classmethod
    def open(cls, path: str) -> "Trie":
        """Map the file; pages are read when a lookup touches them."""
        raw = np.asarray(np.memmap(path, np.uint8, "r"))
        size = int.from_bytes(raw[:8].tobytes(), "little")
        head = json.loads(raw[8:8 + size].tobytes())
        begin = -(-(size + 8) // 64) * 64
        arrays = {k: raw[begin + at:begin + at + n * np.dtype(kind).itemsize].view(kind) for k, (at, kind, n) in head["arrays"].items()}
        trie = cls.__new__(cls)
        for name in ("words", "unigram", "value"):
            setattr(trie, name, arrays[name])
        trie.levels = []
        for n, codes in enumerate(head["levels"]):
            sequences = [EliasFano({k: arrays[f"{n}.{kind}.{k}"] for k in ("low", "high", "ones")}, *c) for kind, c in zip("ep", codes)]
            trie.levels.append(Level(*sequences, *(arrays[f"{n}.{k}"] for k in _LEVEL_ARRAYS)))
        return trie


_LEVEL_ARRAYS = ("value", "scale")
