"""What a worker process remembers about words it has seen: sorted arrays instead of a dictionary."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Words remembered at most; then the memory starts anew, which costs time but changes no result.
LIMIT = 1_000_000


class Memo:
    """Lists of whole numbers by 64-bit key."""

    def __init__(self, limit: int = LIMIT) -> None:
        self.limit = limit
        self._clear()

    def _clear(self) -> None:
        self.keys, self.slot = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.begin, self.pool = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def slots(self, keys: np.ndarray, compute: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """The slot of each of the distinct ``keys``; ``compute`` gets the places of new ones and returns their lists, joined, and the lengths."""
        if len(self.keys) + len(keys) > self.limit:
            self._clear()
        place = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        if len(self.keys):
            known = self.keys[np.minimum(place, len(self.keys) - 1)] == keys
        new = np.flatnonzero(~known)
        if len(new):
            values, lengths = compute(new)
            fresh = np.arange(len(new)) + len(self.begin) - 1
            self.begin = np.concatenate([self.begin, self.begin[-1] + np.cumsum(lengths)])
            self.pool = np.concatenate([self.pool, values.astype(np.int32)])
            order = np.argsort(keys[new], kind="stable")
            where = np.searchsorted(self.keys, keys[new][order])
            self.keys, self.slot = np.insert(self.keys, where, keys[new][order]), np.insert(self.slot, where, fresh[order])
            place = np.searchsorted(self.keys, keys)
        return self.slot[place]

    def lengths(self, slots: np.ndarray) -> np.ndarray:
        return self.begin[slots + 1] - self.begin[slots]

    def lists(self, slots: np.ndarray) -> np.ndarray:
        """The lists of the slots, one after another."""
        return self.pool[ranges(self.begin[slots], self.lengths(slots))]


def ranges(begin: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """begin[0], begin[0] + 1, ... for ``lengths[0]`` numbers, then the same from begin[1], and so on."""
    return np.arange(lengths.sum()) + np.repeat(begin - np.cumsum(lengths) + lengths, lengths)
