"""Periodic runs in texts: stretches in which the same few words repeat over and over.

A run has a period of q words: words q apart are equal.  In a run of at least
``TIMES`` periods, every word occurs that often, so a word that is rarer within
its segment can be part of no run there and splits it.  The parts are counted
anew until nothing splits.  What survives is scanned lag by lag: short lags
word by word, long ones block by block, as a run of four periods holds two
whole blocks in a row that equal the next ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from peoplelens.llm.frames import per_text
from peoplelens.llm.memo import ranges
from peoplelens.llm.words import BLANKS, Words, cut_words, mix

#: Periods and words that a run has at least.
TIMES, WORDS = 4, 6
#: Lags up to this one are scanned word by word.
SHORT = 32
#: Blocks compared at a time.
_BLOCKS = 1_000_000

RESULT = "struct<n_words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def split_segments(codes: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, end) of the segments of consecutive texts in which every word occurs TIMES times at least.

    Text k has the words ``codes[begin[k] : begin[k + 1]]``.
    """
    start, end = begin[:-1], begin[1:]
    kept_start, kept_end = [], []
    while True:
        long = end - start >= WORDS
        start, end = start[long], end[long]
        if not len(start):
            break
        size = end - start
        at, segment = ranges(start, size), np.repeat(np.arange(len(start)), size)
        _, which, times = np.unique(segment * (codes.max(initial=0) + 1) + codes[at], return_inverse=True, return_counts=True)
        rare = times[which] < TIMES
        whole = np.bincount(segment, rare, len(start)) == 0
        kept_start.append(start[whole])
        kept_end.append(end[whole])
        some = ~rare & ~whole[segment]
        at, segment = at[some], segment[some]
        new = np.concatenate([[True], (np.diff(at) != 1) | (np.diff(segment) != 0)]) if len(at) else np.zeros(0, bool)
        start = at[new]
        end = at[np.append(new[1:], True)] + 1 if len(at) else at
    start, end = np.concatenate([np.zeros(0, np.int64), *kept_start]), np.concatenate([np.zeros(0, np.int64), *kept_end])
    order = np.argsort(start)
    return start[order], end[order]


def _block_repeats(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, lag), by rising lag: two blocks of ``lag`` words from the place on probably equal the two that begin one block later."""
    if not len(start):
        return
    step = np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)
    power = np.concatenate([[np.uint64(1)], np.cumprod(np.full(len(codes), step, np.uint64))])
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(codes.astype(np.uint64)) * power[:-1])])
    lag, last = SHORT + 1, int((end - start).max()) // TIMES
    while lag <= last:
        some = np.flatnonzero(end - start >= TIMES * lag)
        lags = max(1, min(lag, last + 1 - lag, _BLOCKS * lag // int((end - start)[some].sum() + 1)))
        own, q = np.repeat(some, lags), np.tile(np.arange(lag, lag + lags), len(some))
        count = np.maximum(0, (end[own] - start[own]) // q - 2)
        turn = ranges(np.zeros(len(own), np.int64), count)
        own, q = np.repeat(own, count), np.repeat(q, count)
        at = start[own] + turn * q
        same = (total[at + 2 * q] - total[at]) * power[q] == total[at + 3 * q] - total[at + q]
        at, q = at[same], q[same]
        order = np.lexsort((at, q))
        yield at[order], q[order]
        lag += lags


def _reach(codes: np.ndarray, at: int, lag: int, low: int, high: int) -> tuple[int, int]:
    """The stretch around ``at``, within ``low`` and ``high``, whose words equal those ``lag`` further on."""
    right, size = at, 64
    while right < high - lag:
        stop = min(right + size, high - lag)
        other = np.flatnonzero(codes[right:stop] != codes[right + lag : stop + lag])
        right = right + int(other[0]) if len(other) else stop
        if len(other):
            break
        size *= 2
    left, size = at, 64
    while left > low:
        stop = max(left - size, low)
        other = np.flatnonzero(codes[stop:left] != codes[stop + lag : left + lag])
        left = stop + int(other[-1]) + 1 if len(other) else stop
        if len(other):
            break
        size *= 2
    return left, right


def find_runs(codes: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Every run of consecutive texts, as rows (start, length, period) in order of start and period.

    A run can't be extended, and its period is the smallest that its words have.
    """
    start, end = split_segments(codes, begin)
    size = end - start
    at = ranges(start, size)
    gap = np.repeat(np.arange(len(start)), size)  # a different code after every segment keeps runs apart
    flat = np.full(len(at) + len(start), -1)
    flat[np.arange(len(at)) + gap] = codes[at]
    edges = np.flatnonzero(flat == -1)
    flat[edges] = -1 - np.arange(len(edges))
    low = np.concatenate([[0], edges[:-1] + 1]) if len(edges) else edges
    shift = start - low  # from places in ``flat`` back to words

    far = np.zeros(len(flat), np.int64)  # how far the longest run found so far reaches from every place
    found = [np.zeros((0, 3), np.int64)]

    def add(first: np.ndarray, stop: np.ndarray, lag: int) -> None:
        inner = far[first] >= stop  # periods of a multiple lie within the run of the smallest one
        first, stop = first[~inner], stop[~inner]
        found.append(np.stack([first, stop - first, np.full(len(first), lag)], axis=1))
        place = ranges(first, stop - first)
        np.maximum.at(far, place, np.repeat(stop, stop - first))

    for lag in range(1, min(SHORT, int(size.max(initial=0)) // TIMES) + 1):
        same = np.concatenate([[False], flat[:-lag] == flat[lag:], [False]])
        change = np.flatnonzero(same[1:] != same[:-1])
        first, stop = change[::2], change[1::2] + lag
        long = stop - first >= max(WORDS, TIMES * lag)
        add(first[long], stop[long], lag)
    for at, q in _block_repeats(flat, low, edges):
        while len(at):
            open_ = far[at] < at + 3 * q
            at, q = at[open_], q[open_]
            if not len(at):
                break
            lag, k = int(q[0]), int(np.searchsorted(low, at[0], side="right")) - 1
            first, stop = _reach(flat, int(at[0]), lag, int(low[k]), int(edges[k]))
            if stop + lag - first >= TIMES * lag:
                add(np.array([first]), np.array([stop + lag]), lag)
            past = (q != lag) | (at > stop)
            at, q = at[past], q[past]
    runs = np.concatenate(found)
    runs[:, 0] += shift[np.searchsorted(low, runs[:, 0], side="right") - 1] if len(runs) else 0
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def join_words(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    size = (words.end - words.start)[keep]
    text = words.text_of[keep]
    last = np.append(text[1:] != text[:-1], True)[: len(text)]
    begin = np.concatenate([[0], np.cumsum(size + ~last)])
    data = np.full(begin[-1], 32, np.uint8)
    data[ranges(begin[:-1], size)] = words.data[ranges(words.start[keep], size)]
    offsets = begin[np.searchsorted(text, np.arange(len(words.first)))]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def repetitions(column: pa.Array) -> pa.Array:
    """Words, runs and the text without repetitions, per text."""
    words = cut_words(column, BLANKS, lower=False)
    _, codes = np.unique(words.hashes(), return_inverse=True)
    runs = find_runs(codes, words.first)
    begin, length, period = runs.T
    text = np.searchsorted(words.first, begin, side="right") - 1
    edge = np.bincount(begin + period, minlength=len(codes) + 1) - np.bincount(begin + length, minlength=len(codes) + 1)
    keep = np.flatnonzero(np.cumsum(edge)[:-1] == 0)
    spans = pa.StructArray.from_arrays([pa.array(begin - words.first[text]), pa.array(length), pa.array(period)], fields=list(_RUN))
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(column) + 1)), pa.int32()), spans)
    return pa.StructArray.from_arrays([pa.array(words.counts.astype(np.int64)), lists, join_words(words, keep)], names=["n_words", "runs", "collapsed"])


def periodic_runs(text: Column) -> Column:
    """The runs of each text as a struct of ``n_words``, ``runs`` and ``collapsed``.

    Words are separated by blanks and compared exactly; ``start`` counts words
    from 0.  A run has at least four periods and six words.  Runs may overlap,
    and come in order of start and period.  ``collapsed`` is the text with only
    the first period of every run, its words joined by single spaces.  A null,
    empty or blank text has no words, no runs and an empty ``collapsed``.
    """
    return per_text(repetitions, RESULT)(text)
