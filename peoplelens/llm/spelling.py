"""Spelling variants: frequent words grouped with the rarer ones that differ from them by one letter.

Every word's possible edits are generated and looked up in Bloom filters over
the vocabulary, one per word length, which every task holds.  Only edits that a
filter lets through are shuffled to the vocabulary itself, where the join
removes the filter's mistakes.  Since words that differ by one letter are each
other's neighbours, a word only generates its shorter neighbours and those with
a later letter in place of one of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peoplelens.llm.components import checkpoint
from peoplelens.llm.words import mix

#: Runs of Latin letters, as a Java regular expression.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Filter bits per word, in blocks of 64; a word sets this many bits of one block.
BITS, PROBES = 16, 5
#: Blocks of all filters together (32 MB).  A vocabulary of more than 16 million
#: words gets fewer bits each: more edits reach the join, and the result stays the same.
MOST_BLOCKS = 1 << 22
#: Edits generated at a time.
_EDITS = 2_000_000


def latin_words(text: Column) -> Column:
    """The runs of Latin letters in a text, A-Z in lower case."""
    upper = "".join(map(chr, range(65, 91)))
    return F.regexp_extract_all(F.translate(text, upper, upper.lower()), F.lit(LETTERS), F.lit(0))


def vocabulary(docs: DataFrame, text: str = "text", letters: int = 5, times: int = 3) -> DataFrame:
    """(word, n): the words of at least ``letters`` letters that occur at least ``times`` times in all texts together."""
    words = docs.select(F.explode(latin_words(F.col(text))).alias("word")).filter(F.length("word") >= letters)
    return words.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= times)


def letter_codes(words: list[str]) -> np.ndarray:
    """Code points of equally long words, one row per word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def _terms(codes: np.ndarray, place: np.ndarray | int) -> np.ndarray:
    return mix(codes.astype(np.uint64) << np.uint64(32) | np.asarray(place, np.uint64))


def word_hashes(codes: np.ndarray) -> np.ndarray:
    """A sum of one term per letter and place, so that an edit's hash follows from its word's."""
    return _terms(codes, np.arange(codes.shape[1])).sum(axis=1, dtype=np.uint64)


def block_and_bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """A word's block of the filter, and its bits there."""
    h = mix(hashes)
    bits = np.zeros(h.shape, np.uint64)
    for k in range(PROBES):
        bits |= np.uint64(1) << ((h >> np.uint64(6 * k)) & np.uint64(63))
    return ((h >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64), bits


@dataclass
class Filters:
    """A blocked Bloom filter per word length, and the letters that occur."""

    blocks: dict[int, np.ndarray]
    letters: np.ndarray

    def holds(self, hashes: np.ndarray, length: int) -> np.ndarray:
        own = self.blocks.get(length)
        if own is None:
            return np.zeros(hashes.shape, bool)
        block, bits = block_and_bits(hashes, len(own))
        return own[block] & bits == bits

    def edits(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(rows, edits) for equally long words: shorter neighbours, and those with a later letter, that a filter holds."""
        codes = letter_codes(words)
        size = codes.shape[1]
        hashes = word_hashes(codes)
        own, moved = _terms(codes, np.arange(size)), _terms(codes[:, 1:], np.arange(size - 1))
        text = lambda x: np.ascontiguousarray(x).view(f"<U{x.shape[1]}")[:, 0]
        ahead = np.zeros(len(words), np.uint64)
        behind = moved.sum(axis=1, dtype=np.uint64)
        for k in range(size):
            # without letter k; of equal letters in a row only the last is left out
            held = self.holds(ahead + behind, size - 1)
            if k + 1 < size:
                held &= codes[:, k] != codes[:, k + 1]
            rows = np.flatnonzero(held)
            if len(rows) and size > 1:
                yield rows, text(np.delete(codes[rows], k, axis=1))
            ahead += own[:, k]
            if k + 1 < size:
                behind -= moved[:, k]
            # with another letter in place of letter k
            rows, letter = np.nonzero(codes[:, k, None] < self.letters)
            held = self.holds(hashes[rows] - own[rows, k] + _terms(self.letters, k)[letter], size)
            rows, letter = rows[held], letter[held]
            if len(rows):
                new = codes[rows]
                new[:, k] = self.letters[letter]
                yield rows, text(new)


def build_filters(words: DataFrame) -> Filters:
    """Filters over the column ``word``, put together by Spark; no more than MOST_BLOCKS blocks reach the driver."""
    sizes = {r["size"]: r["count"] for r in words.groupBy(F.length("word").alias("size")).count().collect()}
    share = min(1.0, MOST_BLOCKS * 64 / BITS / max(1, sum(sizes.values())))
    blocks = {size: ceil(n * share * BITS / 64) for size, n in sizes.items()}

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, some in batch.groupby(batch["word"].str.len())["word"]:
                block, bits = block_and_bits(word_hashes(letter_codes(some.tolist())), blocks[size])
                yield pd.DataFrame({"size": size, "block": block, "bits": bits.view(np.int64)})

    placed = words.select("word").mapInPandas(place, "size int, block bigint, bits bigint")
    found = placed.groupBy("size", "block").agg(F.bit_or("bits").alias("bits")).toPandas()
    out = {size: np.zeros(n, np.uint64) for size, n in blocks.items()}
    for size, some in found.groupby("size"):
        out[size][some["block"].to_numpy()] = some["bits"].to_numpy().view(np.uint64)
    letters = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).filter("letter != ''").distinct()
    return Filters(out, np.array(sorted(ord(r["letter"]) for r in letters.collect()), np.uint32))


def neighbours(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): every pair of words that differ by one inserted, deleted or replaced letter, once each way."""
    filters = words.sparkSession.sparkContext.broadcast(build_filters(words))

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, some in batch.groupby(batch["word"].str.len()):
                step = max(1, _EDITS // (len(filters.value.letters) + 1))
                for k in range(0, len(some), step):
                    part = some.iloc[k : k + step]
                    for rows, edits in filters.value.edits(part["word"].tolist()):
                        yield pd.DataFrame({"word": part["word"].to_numpy()[rows], "n": part["n"].to_numpy()[rows], "near": edits})

    maybe = words.mapInPandas(probe, "word string, n bigint, near string")
    pairs = maybe.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").select("word", "n", "near", "near_n")
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``form`` from each word ends.

    Each form occurs at least twice as often as its word, so a path has no more
    steps than the largest ``form_n`` has binary digits; each join doubles the
    steps that every word has gone.
    """
    most = forms.agg(F.max("form_n")).first()[0] or 1
    now = forms.select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(max(2, most.bit_length())))):
        further = now.select(F.col("word").alias("root"), F.col("root").alias("further"))
        now = checkpoint(now.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    return now


def spelling_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Every word of a vocabulary (word, n) with the more frequent spelling that it is probably a variant of.

    Returns (word, form, root, n, n_near, form_n).  Words are near if they differ
    by exactly one inserted, deleted or replaced letter; ``n_near`` counts a
    word's near ones.  ``form`` is the most frequent of them (ties: the smallest
    in code-point order) if it occurs at least ``ratio`` times as often as the
    word, else null; ``ratio`` is 2 at least.  ``root`` follows the forms to the
    last, and is the word itself if it has none.  Words must be distinct; rows
    with a null or empty word are left out, and other columns are ignored.
    """
    # a word has about a thousand edits, so even a small vocabulary is dealt to many tasks
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = checkpoint(words.select("word", "n").filter("word != ''").repartition(tasks))
    best = neighbours(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    named = words.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"), "best.form", (-F.col("best.less")).alias("form_n"))
    enough = F.col("form_n") >= ratio * F.col("n")
    named = checkpoint(named.withColumns({"form": F.when(enough, F.col("form")), "form_n": F.when(enough, F.col("form_n"))}))
    found = named.join(roots(named.filter("form IS NOT NULL")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
