"""An n-gram trie in Elias-Fano form.

The first level holds the words, the second the words seen before each of them,
the third those seen before these pairs, and so on.  Sorted numbers are split into low bits, stored as they are, and high bits,
stored in unary; so are the pointers from one level to the next.  Smoothed log
probabilities are quantised to 16 bits.  All levels lie in one memory-mapped
file.
"""

from __future__ import annotations

import tempfile

import numpy as np

#: Log10 values are stored in steps of 1 / _STEPS from _LEAST up.
_STEPS, _LEAST = 2500, -16.0


def quantise(log10: np.ndarray) -> np.ndarray:
    return np.clip(np.rint((log10 - _LEAST) * _STEPS), 0, 65535).astype(np.uint16)


def restore(code: np.ndarray) -> np.ndarray:
    return code / _STEPS + _LEAST


def mapped(arrays: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The arrays, read through a memory map of an unnamed file that vanishes with them."""
    with tempfile.TemporaryFile() as file:
        places = {}
        for name, array in arrays.items():
            file.write(bytes(-file.tell() % 8))
            places[name] = file.tell()
            file.write(np.ascontiguousarray(array).data if array.size else b"")
        file.write(bytes(8))
        file.flush()
        whole = np.memmap(file, mode="r")
    return {name: np.ndarray(a.shape, a.dtype, buffer=whole, offset=places[name]) for name, a in arrays.items()}


class EliasFano:
    """A sorted list of whole numbers below ``universe``."""

    def __init__(self, values: np.ndarray, universe: int) -> None:
        values = values.astype(np.uint64)
        self.n = len(values)
        self.shift = max(0, (universe // max(1, self.n)).bit_length() - 1)
        kind = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if np.dtype(t).itemsize * 8 >= self.shift)
        low = (values & np.uint64((1 << self.shift) - 1)).astype(kind)
        self.most = (universe - 1) >> self.shift
        bits = np.zeros((self.n + self.most + 1 + 64) // 64 * 64, bool)
        bits[(values >> np.uint64(self.shift)).astype(np.int64) + np.arange(self.n)] = True
        high = np.packbits(bits, bitorder="little").view("<u8")
        zeros = 64 - np.bitwise_count(high).astype(np.int64)
        self.levels = {"low": low, "high": high, "zeros": np.cumsum(zeros) - zeros}

    def before(self, high: np.ndarray) -> np.ndarray:
        """How many numbers have high bits below ``high``."""
        k = np.maximum(high - 1, 0)
        word = np.searchsorted(self.levels["zeros"], k, side="right") - 1
        left, rest = k - self.levels["zeros"][word], ~self.levels["high"][word]
        at = np.zeros(len(k), np.int64)
        for width in (32, 16, 8, 4, 2, 1):  # the place of the zero number ``left`` within its 64 bits
            below = np.bitwise_count((rest >> at.astype(np.uint64)) & np.uint64((1 << width) - 1)).astype(np.int64)
            over = left >= below
            left, at = np.where(over, left - below, left), np.where(over, at + width, at)
        return np.where(high > 0, word * 64 + at - k, 0)

    def successor(self, values: np.ndarray, begin: np.ndarray | int = 0, end: np.ndarray | int | None = None) -> np.ndarray:
        """The first place from ``begin`` on, and before ``end``, whose number is not below the value; else ``end``."""
        high, low = (values >> np.uint64(self.shift)).astype(np.int64), values & np.uint64((1 << self.shift) - 1)
        a = np.maximum(self.before(np.minimum(high, self.most + 1)), begin)
        b = np.minimum(self.before(np.minimum(high + 1, self.most + 1)), self.n if end is None else end)
        b = np.maximum(a, b)
        while (open_ := np.flatnonzero(a < b)).size:
            middle = (a[open_] + b[open_]) // 2
            small = self.levels["low"][middle] < low[open_]
            a[open_[small]] = middle[small] + 1
            b[open_[~small]] = middle[~small]
        return a

    def get(self, places: np.ndarray) -> np.ndarray:
        """The numbers at the places."""
        ones = np.arange(len(self.levels["zeros"])) * 64 - self.levels["zeros"]
        word = np.searchsorted(ones, places, side="right") - 1
        left, rest = places - ones[word], self.levels["high"][word]
        at = np.zeros(len(places), np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count((rest >> at.astype(np.uint64)) & np.uint64((1 << width) - 1)).astype(np.int64)
            over = left >= below
            left, at = np.where(over, left - below, left), np.where(over, at + width, at)
        high = (word * 64 + at - places).astype(np.uint64)
        return (high << np.uint64(self.shift)) | self.levels["low"][places].astype(np.uint64)


class NgramTrie:
    """Quantised log10 values of words, and of words in ever longer contexts.

    ``words`` are sorted 64-bit hashes.  Each of ``contexts`` is one further level:
    sorted numbers made of a place in the level above and the 32-bit number of the
    word before, with their values.
    """

    def __init__(self, words: np.ndarray, word_log: np.ndarray, contexts: list[tuple[np.ndarray, np.ndarray]]) -> None:
        self.keys, self.pointers = [EliasFano(words, 1 << 64)], []
        for keys, _ in contexts:
            above = self.keys[-1].n
            self.pointers.append(EliasFano(np.searchsorted(keys >> np.uint64(32), np.arange(above + 1)), len(keys) + 1))
            self.keys.append(EliasFano(keys, max(1, above) << 32))
        lists = self.keys + self.pointers
        values = {f"log.{k}": quantise(log) for k, log in enumerate([word_log, *(log for _, log in contexts)])}
        levels = mapped({f"{k}.{name}": a for k, part in enumerate(lists) for name, a in part.levels.items()} | values)
        for k, part in enumerate(lists):
            part.levels = {name: levels[f"{k}.{name}"] for name in part.levels}
        self.logs = [levels[name] for name in values]

    def find_words(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each word, or -1."""
        place = self.keys[0].successor(hashes)
        known = np.flatnonzero(place < self.keys[0].n)
        known = known[self.keys[0].get(place[known]) == hashes[known]]
        out = np.full(len(hashes), -1)
        out[known] = place[known]
        return out

    def find(self, level: int, above: np.ndarray, context: np.ndarray) -> np.ndarray:
        """The place of each context below a place of the level above, or -1; a place above may be -1 itself."""
        out = np.full(len(above), -1)
        known = np.flatnonzero(above >= 0)
        value = above[known].astype(np.uint64) << np.uint64(32) | context[known].astype(np.uint64)
        begin, end = (self.pointers[level - 1].get(above[known] + k).astype(np.int64) for k in (0, 1))
        place = self.keys[level].successor(value, begin, end)
        inside = np.flatnonzero(place < end)
        inside = inside[self.keys[level].get(place[inside]) == value[inside]]
        out[known[inside]] = place[inside]
        return out

    def log10(self, level: int, place: np.ndarray, otherwise: np.ndarray | float) -> np.ndarray:
        """The values at the places of a level, and ``otherwise`` where the place is -1."""
        out = np.array(np.broadcast_to(otherwise, len(place)), float)
        found = np.flatnonzero(place >= 0)
        out[found] = restore(self.logs[level][place[found]])
        return out
