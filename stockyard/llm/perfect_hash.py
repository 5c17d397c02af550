"""A minimal perfect hash: gives each of n known byte strings its own number below n, and any other string none."""

from __future__ import annotations

import numpy as np

from stockyard.llm.words import U, Words, mix

_PER_BUCKET = 4
_TRIED = 64


class PerfectHash:
    """Hash and displace: every bucket of keys has one number that sends all its keys to free places.

    The keys themselves are stored in their places, so a string that is not a key is told apart for
    certain. Keys hold no white space and no capital A-Z.
    """

    def __init__(self, keys: list[bytes]):
        hashes = self._hashes(keys)
        _, at = np.unique(hashes, return_index=True)
        self.clashing = {keys[i]: i for i in set(range(len(keys))) - set(at.tolist())} if len(at) < len(keys) else {}
        self.size, self.keys = len(at), np.empty(len(keys), object)
        self.moves = np.zeros(len(at) // _PER_BUCKET + 1, np.int64)
        free = np.ones(self.size, bool)
        buckets = self._buckets(hashes[at])
        order = np.argsort(buckets, kind="stable")
        groups = np.split(at[order], np.flatnonzero(np.diff(buckets[order])) + 1) if len(at) else []
        for group in sorted(groups, key=len, reverse=True):
            h = hashes[group]
            bucket = self._buckets(h[:1])[0]
            if len(group) == 1:  # these come last and take the places that are left
                break
            move, places = self._fitting(h, free)
            self._put(bucket, move, group, places, free, keys)
        left = iter(np.flatnonzero(free).tolist())
        for group in groups:
            if len(group) == 1:
                place = next(left)
                self._put(self._buckets(hashes[group])[0], -1 - place, group, np.array([place]), free, keys)
        for place, key in enumerate(self.clashing, self.size):
            self.clashing[key], self.keys[place] = place, key

    def _fitting(self, hashes: np.ndarray, free: np.ndarray) -> tuple[int, np.ndarray]:
        """The first number that sends all keys of a bucket to different free places."""
        begin = 1
        while True:
            places = self._places(hashes[:, None], np.arange(begin, begin + _TRIED)[None, :])
            apart = (np.diff(np.sort(places, axis=0), axis=0) > 0).all(0)
            fits = np.flatnonzero(apart & free[places].all(0))
            if len(fits):
                return begin + int(fits[0]), places[:, fits[0]]
            begin += _TRIED

    def _put(self, bucket: int, move: int, group: np.ndarray, places: np.ndarray, free: np.ndarray, keys: list[bytes]) -> None:
        self.moves[bucket], free[places] = move, False
        for place, i in zip(places.tolist(), group.tolist()):
            self.keys[place] = keys[i]

    @staticmethod
    def _hashes(keys: list[bytes]) -> np.ndarray:
        return Words([b"\n".join(keys)]).hashes

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % U(len(self.moves))).astype(np.int64)

    def _places(self, hashes: np.ndarray, moves) -> np.ndarray:
        return (mix(hashes + np.asarray(moves).astype(U)) % U(self.size)).astype(np.int64)

    def find(self, strings: list[bytes]) -> np.ndarray:
        """The number of each string, or -1 where it is not a key."""
        if not self.size or not strings:
            return np.full(len(strings), -1)
        hashes = self._hashes(strings)
        moves = self.moves[self._buckets(hashes)]
        places = np.where(moves < 0, -1 - moves, self._places(hashes, moves))
        asked = np.empty(len(strings), object)
        asked[:] = strings
        places[self.keys[places] != asked] = -1
        if self.clashing:
            places = np.where(places < 0, [self.clashing.get(s, -1) for s in strings], places)
        return places
