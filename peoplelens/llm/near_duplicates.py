"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

Two permutations give a whole signature: the first scatters a text's shingles
over a universe of places, the second is a table of ranks that is read one
place further for every coordinate.  Documents that agree on a band of
coordinates are candidates, and every link is confirmed on the full shingle
sets.  Texts with equal sets are one node from the start, so thousands of
copies cost no more than one.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peoplelens.llm.components import components
from peoplelens.llm.frames import per_text, spread
from peoplelens.llm.words import BLANKS, cut_words, mix, ngrams

SHINGLE = 5
#: Shared shingles per hundred in either text from which two documents are linked.
PERCENT = 80
#: At a similarity of 0.8, all bands miss a pair once in 40,000; at 0.85 once in 2,500,000.
BANDS, ROWS = 20, 4
UNIVERSE = 1 << 20
#: Shingles of one side that a task compares at a time.
_LOAD = 2_000_000
#: Documents compared with one copy of a bucket's first document.
_SHARE = 10_000

SIGNATURE = "struct<n_shingles: bigint, sum: bigint, mixed_sum: bigint, bands: array<bigint>>"


@cache
def ranks() -> np.ndarray:
    """The second permutation, its beginning repeated so that a run of coordinates never wraps around."""
    order = np.random.default_rng(11).permutation(UNIVERSE).astype(np.uint32)
    return np.concatenate([order, order[: BANDS * ROWS]])


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text in order of their hash, and where each text's begin."""
    words = cut_words(column, BLANKS)
    grams, first = ngrams(words.hashes(), words.first, size)
    sets = [np.unique(grams[a:b]) for a, b in zip(first.tolist(), first[1:].tolist())]
    return np.concatenate(sets) if sets else grams, np.cumsum([0, *map(len, sets)])


def signatures(column: pa.Array, size: int) -> pa.Array:
    """Set size, two sums that identify the set, and the band keys of each text."""
    grams, first = shingle_sets(column, size)
    counts, filled = np.diff(first), np.flatnonzero(np.diff(first))
    keys = np.zeros((len(filled), BANDS), np.uint64)
    places = (mix(grams) >> np.uint64(44)).astype(np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(ranks(), BANDS * ROWS)
    for row, k in enumerate(filled):
        least = windows[places[first[k]]].copy()
        for a in range(first[k], first[k + 1], 4096):
            np.minimum(least, windows[places[a : min(a + 4096, first[k + 1])]].min(axis=0), out=least)
        band = least.reshape(BANDS, ROWS).astype(np.uint64)
        key = np.arange(BANDS, dtype=np.uint64)
        for r in range(ROWS):
            key = mix(key * np.uint64(0x2545F4914F6CDD1D) + band[:, r])
        keys[row] = key
    sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x)]) for x in (grams, mix(grams + np.uint64(1)))]
    sums = [(s[first[1:]] - s[first[:-1]]).view(np.int64) for s in sums]
    bands = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum((counts > 0) * BANDS)]), pa.int32()), pa.array(keys.view(np.int64).ravel()))
    return pa.StructArray.from_arrays([pa.array(counts.astype(np.int64)), *map(pa.array, sums), bands], names=["n_shingles", "sum", "mixed_sum", "bands"])


def alike(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether two sorted shingle sets share enough."""
    small, large = sorted((left, right), key=len)
    if 100 * len(small) < percent * len(large):
        return False
    place = np.minimum(np.searchsorted(large, small), len(large) - 1)
    both = int((large[place] == small).sum())
    return 100 * both >= percent * (len(left) + len(right) - both)


def _confirm(size: int, percent: int):
    def run(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for k in range(0, len(left), 256):
            (a, a_first), (b, b_first) = (shingle_sets(x.slice(k, 256), size) for x in (left, right))
            out += [alike(a[a_first[i] : a_first[i + 1]], b[b_first[i] : b_first[i + 1]], percent) for i in range(len(a_first) - 1)]
        return pa.array(out, pa.bool_())

    run.__annotations__ = {"left": pa.Array, "right": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "boolean")


def _bridges(size: int, percent: int):
    """Links between different components of one bucket: each probe against all members, no more than one link per pair of components."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        grams, first = shingle_sets(pa.array(rows["text"], pa.large_string()), size)
        _, grams = np.unique(grams, return_inverse=True)
        counts, nodes = np.diff(first), rows["node"].to_numpy()
        _, part = np.unique(rows["component"].to_numpy(), return_inverse=True)
        found = []
        for i in np.flatnonzero(rows["probe"].to_numpy()):
            if (part == part[i]).all():
                break
            mark = np.zeros(int(grams.max()) + 1, np.int32)
            mark[grams[first[i] : first[i + 1]]] = 1
            both = np.add.reduceat(mark[grams], first[:-1])
            linked = (100 * both >= percent * (counts + counts[i] - both)) & (part != part[i])
            for other in np.unique(part[linked]):
                found.append((nodes[i], nodes[np.flatnonzero(linked & (part == other))[0]]))
                part[part == other] = part[i]
        return pd.DataFrame(found, columns=["a", "b"])

    return run


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """(``key``, n_shingles, component): the group of near duplicates that each document belongs to.

    Words are lower-cased (A-Z) and separated by blanks; a document's set has
    its distinct runs of ``shingle`` words, or its whole sequence if it has
    fewer words.  Two documents are linked when they share ``percent`` of the
    shingles in either; a group is all that links reach, named by its smallest
    id.  A document without words is linked with nothing, nor is a row without
    an id.  Rows that share an id count as one document.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    signed = spread(rows, "id", result=per_text(lambda column: signatures(column, shingle), SIGNATURE)(F.col("text"))).persist(StorageLevel.DISK_ONLY)
    same = ["n_shingles", "sum", "mixed_sum"]
    sets = signed.filter("id IS NOT NULL AND n_shingles > 0").groupBy(*same).agg(F.min("id").alias("node"), F.first("bands").alias("bands")).persist(StorageLevel.DISK_ONLY)

    # each bucket's members against its first document
    members = sets.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.min("node").alias("head"), F.count("*").alias("size")).filter("size > 1")
    entries = members.join(buckets, "bucket").persist(StorageLevel.DISK_ONLY)
    # only texts that share a bucket travel on
    texts = rows.withColumnRenamed("id", "node").join(entries.select("node").distinct(), "node", "left_semi").persist(StorageLevel.DISK_ONLY)
    pairs = entries.filter("node != head").select("head", "node").distinct()
    copies = pairs.groupBy("head").agg(F.ceil(F.count("*") / _SHARE).alias("copies"))
    heads = copies.join(texts.select(F.col("node").alias("head"), F.col("text").alias("head_text")), "head").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    pairs = pairs.join(copies, "head").withColumn("copy", F.pmod(F.xxhash64("node"), F.col("copies")))
    links = pairs.join(texts, "node").join(heads.drop("copies"), ["head", "copy"]).filter(_confirm(shingle, percent)(F.col("text"), F.col("head_text"))).select(F.col("head").alias("a"), F.col("node").alias("b"))
    first = components(links)

    # what is still apart within a bucket: members outside its largest component against all others
    named = entries.join(first.withColumnRenamed("component", "found"), "node", "left").withColumn("component", F.coalesce("found", "node"))
    parts = named.groupBy("bucket", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("load"), F.bit_xor(F.xxhash64("node")).alias("members"))
    parts = parts.groupBy("bucket").agg(F.bit_xor("members").alias("members"), F.count("*").alias("parts"), F.max_by("component", F.struct("n", "component")).alias("main"), F.max(F.struct("n", "component", "load"))["load"].alias("main_load"), F.sum("load").alias("load"))
    parts = parts.filter("parts > 1").dropDuplicates(["members", "load"])  # bands often agree on a bucket's members
    parts = parts.select("bucket", "main", F.ceil(F.col("load") / _LOAD).alias("blocks"), F.ceil((F.col("load") - F.col("main_load")) / _LOAD).alias("turns"))
    apart = named.join(parts, "bucket").withColumn("probe", F.col("component") != F.col("main"))
    block, turn = F.pmod(F.xxhash64("node"), F.col("blocks")), F.pmod(F.xxhash64("node", F.lit(1)), F.col("turns"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    stored = apart.withColumn("block", block).withColumn("turn", every("turns")).withColumn("probe", F.col("probe") & (F.col("turn") == turn))
    probes = apart.filter("probe").withColumn("turn", turn).withColumn("block", every("blocks")).filter(F.col("block") != block)
    work = stored.unionByName(probes).select("bucket", "block", "turn", "node", "component", "probe").join(texts, "node")
    bridges = work.groupBy("bucket", "block", "turn").applyInPandas(_bridges(shingle, percent), "a bigint, b bigint")

    whole = components(first.select(F.col("node").alias("a"), F.col("component").alias("b")).union(bridges))
    groups = sets.select(*same, "node").join(whole, "node", "left").select(*same, F.coalesce("component", "node").alias("component"))
    found = signed.drop("bands").join(groups, same, "left")
    return found.select(F.col("id").alias(key), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component"))


def remove_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents, with all their columns, without those that a group's smallest id stands for.

    Where rows share an id, each of their texts counts as a document of its own
    under a number made from both, and equal texts as one.
    """
    numbered, number = docs, key
    shared = docs.filter(F.col(key).isNotNull()).groupBy(key).count().filter("count > 1").select(key)
    if not shared.isEmpty():
        number = next(name for name in map("_number{}".format, range(len(docs.columns) + 1)) if name not in docs.columns)
        alone = docs.join(shared, key, "left_anti").withColumn(number, F.col(key).cast("bigint"))
        again = docs.join(shared, key, "left_semi").dropDuplicates([key, text]).withColumn(number, F.xxhash64(key, text))
        numbered = alone.unionByName(again)
    gone = near_duplicates(numbered, number, text, **options).filter(F.col(number) != F.col("component")).select(number).distinct()
    return numbered.join(gone, number, "left_anti").select(*docs.columns)
