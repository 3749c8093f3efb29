"""Benchmark decontamination with suffix arrays over the training words.

Each task turns the words of its documents into a suffix array, a few
megabytes of text per shard, and binary-searches every distinct window of the
benchmark's suffixes in it.  Words that no benchmark item has cannot be part of a
match, so only runs of known words enter the array.  No document leaves its
task: the only data that moves is the benchmark, in blocks of bounded size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peoplelens.llm.frames import per_text, spread
from peoplelens.llm.memo import ranges
from peoplelens.llm.words import NON_ALNUM, cut_words, ngrams

#: Consecutive words that count as a leak; a shorter item leaks as a whole.
WINDOW = 10
#: Benchmark text sent to the executors at a time.
BLOCK_BYTES = 8 << 20
#: Documents' text per suffix array.
SHARD_BYTES = 16 << 20
#: Words whose longest matches are worked out at a time, and findings of items listed at a time.
_GROUP, _LIST = 500_000, 4_000_000

RESULT = "struct<items: array<string>, matches: array<struct<item: string, word: bigint, item_word: bigint, n_words: bigint>>>"
_SPAN = pa.struct([("item", pa.string()), ("word", pa.int64()), ("item_word", pa.int64()), ("n_words", pa.int64())])


@dataclass
class Tests:
    """The benchmark's words as codes, item after item, and its distinct windows.

    A window is searched once, however many items hold it: it begins at
    ``start`` in ``codes``, has ``size`` words, and is part of the items
    ``holders[held[k] : held[k + 1]]``.
    """

    window: int
    vocabulary: np.ndarray
    codes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    size: np.ndarray
    held: np.ndarray
    holders: np.ndarray
    names: np.ndarray

    @classmethod
    def of(cls, names: list[str | None], texts: list[str | None], window: int) -> Tests:
        words = cut_words(pa.array(texts, pa.large_string()), NON_ALNUM)
        hashes = words.hashes()
        vocabulary, codes = np.unique(hashes, return_inverse=True)
        grams, begin = ngrams(hashes, words.first, window)
        item = np.repeat(np.arange(len(texts)), np.diff(begin))
        _, one, which = np.unique(grams, return_index=True, return_inverse=True)
        held, holders = np.divmod(np.unique(which * np.int64(len(texts) + 1) + item), len(texts) + 1)
        start = words.first[item] + np.arange(len(item)) - begin[item]
        size = np.minimum(words.counts, window)[item]
        return cls(window, vocabulary, codes + 1, words.first, start[one], size[one], np.searchsorted(held, np.arange(len(one) + 1)), holders, np.array(names, dtype=object))


def suffix_array(codes: np.ndarray, depth: int, levels: list[np.ndarray] | None = None) -> np.ndarray:
    """Positions in the order of their suffixes, compared over ``depth`` words at least, by doubling.

    ``levels``, if given, receives every suffix's rank by its first 1, 2, 4, ... words.
    """
    rank = codes.astype(np.int64)
    done = 1
    while True:
        if levels is not None:
            levels.append(rank.astype(np.int32))
        after = np.zeros_like(rank)
        after[: len(rank) - done] = rank[done:]
        key = rank * (rank.max(initial=0) + 2) + after
        order = np.argsort(key, kind="stable")
        fresh = np.concatenate([[False], np.diff(key[order]) != 0])
        rank[order] = np.cumsum(fresh) + 1
        done *= 2
        if done >= depth or fresh.sum() == len(order) - 1:
            if levels is not None:
                levels.append(rank.astype(np.int32))
            return order


def _bound(codes: np.ndarray, order: np.ndarray, at: int, word: np.ndarray, low: np.ndarray, high: np.ndarray, after: bool) -> np.ndarray:
    """First place in each range of the suffix array whose word ``at`` is not before (or is after) ``word``."""
    low, high = low.copy(), high.copy()
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        there = codes[order[middle] + at]
        right = there <= word[open_] if after else there < word[open_]
        low[open_[right]] = middle[right] + 1
        high[open_[~right]] = middle[~right]
    return low


def search(codes: np.ndarray, order: np.ndarray, tests: Tests) -> tuple[np.ndarray, np.ndarray]:
    """Every (window, position) at which a benchmark window stands among ``codes``; no more than one window of each size per position."""
    live = np.arange(len(tests.start))
    low, high = np.zeros(len(live), np.int64), np.full(len(live), len(order))
    padded = np.concatenate([codes, np.zeros(tests.window + 1, codes.dtype)])
    for at in range(tests.window):
        grow = live[(tests.size[live] > at)]
        word = tests.codes[tests.start[grow] + at]
        first = _bound(padded, order, at, word, low[grow], high[grow], False)
        high[grow] = _bound(padded, order, at, word, first, high[grow], True)
        low[grow] = first
        live = live[low[live] < high[live]]
    found = high[live] - low[live]
    return np.repeat(live, found), order[ranges(low[live], found)]


def _in_common(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the suffixes at ``a`` and ``b`` have in common."""
    total = np.zeros(len(a), np.int64)
    for k in reversed(range(len(levels))):
        total += (levels[k][a + total] == levels[k][b + total]).astype(np.int64) << k
    return total


def _longest(codes: np.ndarray, starts: np.ndarray, items: np.ndarray, tests: Tests) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The longest match from each of the ``starts`` with any of the ``items``: its words, item and place there.

    Both sides are sorted together, so a suffix's longest match is with the item suffix next to it.
    """
    counts = tests.first[items + 1] - tests.first[items]
    theirs = np.insert(tests.codes[ranges(tests.first[items], counts)], np.cumsum(counts), 0)
    both = np.concatenate([codes, theirs])
    gaps = np.flatnonzero(both == 0)
    both[gaps] = len(tests.vocabulary) + 2 + np.arange(len(gaps))  # all different: nothing matches across a gap
    levels: list[np.ndarray] = []
    order = suffix_array(both, int(counts.max()) + 1, levels)
    turn, stored = np.arange(len(order)), order >= len(codes)
    place = np.empty_like(order)
    place[order] = turn
    before = np.maximum.accumulate(np.where(stored, turn, -1))[place[starts]]
    after = np.minimum.accumulate(np.where(stored, turn, len(order))[::-1])[::-1][place[starts]]
    size, there = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
    for beside in (before, after):
        some = np.flatnonzero((beside >= 0) & (beside < len(order)))
        common = _in_common(levels, starts[some], order[beside[some]])
        better = common > size[some]
        size[some[better]], there[some[better]] = common[better], order[beside[some[better]]] - len(codes)
    begin = np.concatenate([[0], np.cumsum(counts + 1)])
    item = np.searchsorted(begin, there, side="right") - 1
    return size, items[item], there - begin[item]


def _extend(codes: np.ndarray, starts: np.ndarray, windows: np.ndarray, tests: Tests) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The longest match from every place at which a whole window begins, one stretch of matching words after another."""
    edge = np.bincount(starts, minlength=len(codes) + 1) - np.bincount(starts + tests.window, minlength=len(codes) + 1)
    inside = np.flatnonzero(np.cumsum(edge)[:-1] > 0)
    stretch = np.cumsum(np.concatenate([[0], np.diff(inside) != 1]))
    spot = np.arange(len(inside)) + stretch  # a gap between stretches
    group = (np.searchsorted(stretch, stretch) // _GROUP)[np.searchsorted(inside, starts)]
    out = np.zeros((3, len(starts)), np.int64)
    for g in np.unique(group):
        some = np.flatnonzero(group == g)
        a, b = np.searchsorted(inside, starts[some[0]]), np.searchsorted(inside, starts[some[-1]] + tests.window)
        own = np.zeros(spot[b - 1] - spot[a] + 2, np.int64)
        own[spot[a:b] - spot[a]] = codes[inside[a:b]]
        asked = np.unique(windows[some])
        items = np.unique(tests.holders[ranges(tests.held[asked], tests.held[asked + 1] - tests.held[asked])])
        out[:, some] = _longest(own, spot[np.searchsorted(inside, starts[some])] - spot[a], items, tests)
    return out[0], out[1], out[2]


def _items(text: np.ndarray, window: np.ndarray, tests: Tests) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (text, item) for windows found in texts."""
    text, window = np.divmod(np.unique(text * np.int64(len(tests.start)) + window), len(tests.start))
    times = tests.held[window + 1] - tests.held[window]
    found = np.zeros(0, np.int64)
    for some in np.split(np.arange(len(text)), np.flatnonzero(np.diff(np.cumsum(times) // _LIST)) + 1):
        pairs = np.repeat(text[some], times[some]) * np.int64(len(tests.names)) + tests.holders[ranges(tests.held[window[some]], times[some])]
        found = np.unique(np.concatenate([found, pairs]))
    return np.divmod(found, len(tests.names))


def find_tests(column: pa.Array, tests: Tests) -> pa.Array:
    """Per text: the items with a window in it, and the longest verbatim matches that no other one holds."""
    words = cut_words(column, NON_ALNUM)

    def result(item_text=(), item=(), text=(), spans=None) -> pa.Array:
        to = lambda of: pa.array(np.searchsorted(of, np.arange(len(column) + 1)), pa.int32())
        items = pa.ListArray.from_arrays(to(item_text), pa.array(tests.names[np.asarray(item, np.int64)], pa.string()))
        spans = pa.array([], _SPAN) if spans is None else pa.StructArray.from_arrays(spans, fields=list(_SPAN))
        return pa.StructArray.from_arrays([items, pa.ListArray.from_arrays(to(text), spans)], names=["items", "matches"])

    if not len(words.start) or not len(tests.start):
        return result()
    hashes = words.hashes()
    bits = np.zeros(1 << 20, bool)
    bits[(tests.vocabulary >> np.uint64(44)).astype(np.int64)] = True
    maybe = np.flatnonzero(bits[(hashes >> np.uint64(44)).astype(np.int64)])
    place = np.minimum(np.searchsorted(tests.vocabulary, hashes[maybe]), len(tests.vocabulary) - 1)
    known = tests.vocabulary[place] == hashes[maybe]
    at, code = maybe[known], place[known] + 1
    if not len(at):
        return result()
    text = np.searchsorted(words.first, at, side="right") - 1
    run = np.cumsum(np.concatenate([[True], (np.diff(at) != 1) | (np.diff(text) != 0)])) - 1
    long = np.bincount(run)[run] >= tests.size.min()
    at, code, run = at[long], code[long], run[long]
    if not len(at):
        return result()
    spot = np.arange(len(at)) + np.concatenate([[0], np.cumsum(np.diff(run) != 0)])  # a gap between runs
    codes = np.zeros(spot[-1] + 1, np.int64)
    codes[spot] = code
    window, found = search(codes, suffix_array(codes, tests.window), tests)
    if not len(found):
        return result()
    text_of = lambda places: np.searchsorted(words.first, at[np.searchsorted(spot, places)], side="right") - 1
    item_text, item = _items(text_of(found), window, tests)

    # from each place, the largest window; whole ones may be part of a longer match
    order = np.lexsort((-tests.size[window], found))
    order = order[np.concatenate([[True], np.diff(found[order]) != 0])]
    found, window = found[order], window[order]
    size, holder, inner = tests.size[window].copy(), tests.holders[tests.held[window]], np.zeros(len(found), np.int64)
    whole = np.flatnonzero(size == tests.window)
    if len(whole):
        size[whole], holder[whole], inner[whole] = _extend(codes, found[whole], window[whole], tests)
    end = found + size
    widest = end > np.concatenate([[0], np.maximum.accumulate(end)[:-1]])
    found, size, holder, inner = found[widest], size[widest], holder[widest], inner[widest]
    text, word = text_of(found), at[np.searchsorted(spot, found)]
    return result(item_text, item, text, [pa.array(tests.names[holder], pa.string()), pa.array(word - words.first[text]), pa.array(inner), pa.array(size)])


def benchmark_matches(text: Column, benchmark: DataFrame, item: str = "item_id", item_text: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> Column:
    """What each text shares with the benchmark, as a struct of ``items`` and ``matches``.

    ``items`` are the ids of all items with a window in the text, in order.
    ``matches`` has every stretch of the text that stands verbatim in an item and
    isn't part of a longer one, as (item, word, item_word, n_words), with one of
    the items that hold it.  Words are runs of letters and digits without regard
    to the case of A-Z; ``word`` and ``item_word`` count from 0.  A match has
    ``window`` words at least; an item with fewer words matches as a whole.  Null
    and empty texts on either side match nothing, and an item without an id is
    named in ``matches`` alone, as null.
    """
    spark = benchmark.sparkSession
    rows = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    found = []
    for k in range(blocks):
        block = rows.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).toPandas()
        tests = spark.sparkContext.broadcast(Tests.of([None if x is None else str(x) for x in block["item"]], list(block["text"]), window))
        found.append(per_text(lambda column, tests=tests: find_tests(column, tests.value), RESULT, SHARD_BYTES)(text))
    items = F.concat(*(one["items"] for one in found))
    return F.struct(F.array_sort(F.array_distinct(F.filter(items, lambda x: x.isNotNull()))).alias("items"), F.concat(*(one["matches"] for one in found)).alias("matches"))


def covered(matches: pa.Array) -> pa.Array:
    """Per text: how many words its matches cover, each counted once."""
    if isinstance(matches, pa.ChunkedArray):
        matches = matches.combine_chunks()
    text, spans = np.asarray(pc.list_parent_indices(matches), np.int64), matches.flatten()
    begin = np.asarray(spans.field("word"), np.int64)
    end = begin + np.asarray(spans.field("n_words"), np.int64)
    order = np.lexsort((begin, text))
    text, far = text[order], int(end.max(initial=0)) + 1
    begin, end = begin[order] + text * far, end[order] + text * far
    before = np.concatenate([[0], np.maximum.accumulate(end)[:-1]]) if len(end) else end
    return pa.array(np.bincount(text, np.maximum(0, end - np.maximum(begin, before)), len(matches)).astype(np.int64))


covered.__annotations__ = {"matches": pa.Array, "return": pa.Array}


def count_words(column: pa.Array) -> pa.Array:
    """Words of letters and digits per text."""
    return pa.array(cut_words(column, NON_ALNUM).counts.astype(np.int64))


def contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row per document: its words, the words inside benchmark passages, the items they come from and the matches."""
    found = spread(docs.withColumn("n_words", per_text(count_words, "bigint")(F.col(text))), key, "n_words", result=benchmark_matches(F.col(text), benchmark, **options))
    return found.select(key, "n_words", F.arrow_udf(covered, "bigint")("matches").alias("n_hit"), "items", "matches")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents, with all their columns, that share no window with any benchmark item."""
    return docs.filter(F.size(benchmark_matches(F.col(text), benchmark, **options)["matches"]) == 0)
