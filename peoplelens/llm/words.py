"""Words of whole text columns as NumPy arrays.

The text operators look at every word of every document.  Here a slice of an
Arrow text column is lower-cased, cut into words and hashed with a few array
operations, so a task handles megabytes of text without a Python loop over
words.  A word is a run of bytes outside a separator set; bytes of non-ASCII
characters are never separators.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text per slice: the arrays made from a slice take about ten times as much.
SLICE_BYTES = 4 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def separators(chars: bytes) -> np.ndarray:
    """Lookup table that marks the bytes outside words."""
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return table


#: Space, tab and the line breaks: everything else belongs to a word.
BLANKS = separators(b" \t\n\x0b\x0c\r")
#: All ASCII but letters and digits.
NON_ALNUM = separators(bytes(b for b in range(128) if not chr(b).isalnum()))
#: All ASCII but letters.
NON_ALPHA = separators(bytes(b for b in range(128) if not chr(b).isalpha()))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    return h


@dataclass
class Words:
    """Words of consecutive texts: ``data[start[i]:end[i]]`` is word i; text k has words ``first[k]`` to ``first[k + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, eight bytes a step."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight = np.ndarray(len(padded) - 7, dtype="<u8", buffer=padded, strides=(1,))
        length = self.end - self.start
        h = mix(length.astype(np.uint64))
        at, left, live = self.start, length, slice(None)
        while len(at):
            keep = np.minimum(left, 8).astype(np.uint64) * np.uint64(8)
            part = eight[at] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - keep))
            h[live] = mix(h[live] ^ (part * np.uint64(0xD6E8FEB86659FD93)))
            more = np.flatnonzero(left > 8)
            live = more if isinstance(live, slice) else live[more]
            at, left = at[more] + 8, left[more] - 8
        return h


def text_bytes(column: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, A-Z lower-cased, and where each text begins and ends; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return (_LOWER[raw] if lower else raw), at - at[0]


def cut_words(column: pa.Array, outside: np.ndarray, lower: bool = True) -> Words:
    """The words of each text of the column."""
    data, at = text_bytes(column, lower)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~outside[data]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    filled = at[:-1][np.diff(at) > 0]  # a word never runs on into the next text
    begins[filled] = inside[filled + 1]
    ends[filled[1:] - 1] = inside[filled[1:]]
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, at))


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """The column in slices of about ``size`` bytes of whole texts, with the first row of each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = np.asarray(pc.binary_length(column).fill_null(0), dtype=np.int64)
    block = np.cumsum(lengths) // size
    edges = [0, *(np.flatnonzero(np.diff(block)) + 1), len(column)]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield int(a), column.slice(a, b - a)


def ngrams(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every n consecutive words of each text, and where each text's run begins.

    A text with fewer than n words, but not none, has one: its whole sequence.
    """
    counts = np.diff(first)
    made = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(made)])
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], made)
    size = np.repeat(np.minimum(counts, n), made)
    out = np.full(len(at), n, dtype=np.uint64)
    for k in range(n):
        some = slice(None) if counts.size == 0 or size.min(initial=n) > k else np.flatnonzero(size > k)
        out[some] = mix(out[some] * np.uint64(0x2545F4914F6CDD1D) + hashes[at[some] + k])
    return out, begin
