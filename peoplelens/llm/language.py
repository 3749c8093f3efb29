"""Language identification by the probability of a text over all its segmentations.

Each language has a unigram distribution over the pieces of a fixed public
vocabulary.  A word's probability is the sum over every way to cut it into
pieces, found with the forward algorithm; a text's is the product over its
words.  A word is a run of letters in any script; where a script has no spaces,
a run of more than LONGEST bytes counts as several words.  The distributions
are learned by expectation maximisation from the word counts of a bounded
sample of labelled documents.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peoplelens.llm.frames import per_text
from peoplelens.llm.memo import ranges
from peoplelens.llm.words import NON_ALPHA, Words, cut_words, mix

#: Size of the vocabulary's longest piece.
PIECE_BYTES = 33
#: Labelled documents per language that the distributions are learned from.
DOCS_PER_LANGUAGE = 1500
ROUNDS = 3
#: Bytes of a word at most; a longer run of letters is several words.
LONGEST = 1024
#: Numbers in the lattices that are walked at a time, over all languages.
_CELLS = 4_000_000
#: Everything between words, as a Java regular expression.
BETWEEN = r"[^\p{L}\p{M}]+"


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every place of ``data`` as one number, with zeros after the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(padded) - 7, dtype="<u8", buffer=padded, strides=(1,))


def _numbers(eight: np.ndarray, at: np.ndarray, size: int, spaced: bool = False) -> np.ndarray:
    """A number for the ``size`` bytes from each place: the bytes themselves, or a hash of more than eight.

    If ``spaced``, a space stands for the first byte.
    """
    key = eight[at]
    if spaced:
        key = (key & ~np.uint64(255)) | np.uint64(32)
    if size <= 8:
        return key & np.uint64((1 << (8 * size)) - 1)
    key = mix(key ^ np.uint64(size << 56))
    for k in [*range(8, size - 8, 8), size - 8]:
        key = mix(key ^ eight[at + k])
    return key


def piece_numbers(pieces: list[bytes]) -> np.ndarray:
    """The 64-bit number by which each piece is looked up."""
    sizes = np.array([len(p) for p in pieces])
    eight, at = _eights(np.frombuffer(b"".join(pieces), np.uint8)), np.cumsum(sizes) - sizes
    out = np.zeros(len(pieces), np.uint64)
    for size in np.unique(sizes):
        out[sizes == size] = _numbers(eight, at[sizes == size], int(size))
    return out


@cache
def vocabulary(path: str) -> np.ndarray:
    """The pieces that can be part of a lower-case word with the space before it, as sorted 64-bit numbers."""
    with open(path, "rb") as lines:
        pieces = {base64.b64decode(line.split()[0]) for line in lines}
    pieces |= {bytes([b]) for b in range(256)}
    fits = [p for p in pieces if not NON_ALPHA[list(p[1:] if p[:1] == b" " else p)].any()]
    if max(map(len, fits)) > PIECE_BYTES:
        raise ValueError(f"{path} has pieces of more than {PIECE_BYTES} bytes")
    return np.unique(piece_numbers(fits))


@dataclass
class Lattice:
    """All vocabulary pieces inside given words; each word has a space before it."""

    pieces: np.ndarray

    def __post_init__(self) -> None:
        self.bits = np.zeros(1 << 20, bool)
        self.bits[self._slot(self.pieces)] = True

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)

    def steps(self, words: Words, chosen: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(end, length, rows, piece numbers) for every end from 1 up; ``chosen`` words must come longest first."""
        eight = _eights(np.concatenate([np.full(1, 32, np.uint8), words.data]))
        at, size = words.start[chosen], words.end[chosen] - words.start[chosen] + 1
        for end in range(1, int(size.max(initial=0)) + 1):
            live = int(np.searchsorted(-size, -end, side="right"))
            for length in range(1, min(end, PIECE_BYTES) + 1):
                keys = _numbers(eight, at[:live] + (end - length), length, spaced=end == length)
                rows = np.flatnonzero(self.bits[self._slot(keys)])
                place = np.minimum(np.searchsorted(self.pieces, keys[rows]), len(self.pieces) - 1)
                known = self.pieces[place] == keys[rows]
                if known.any():
                    yield end, length, rows[known], place[known]

    def log_likelihood(self, words: Words, chosen: np.ndarray, p: np.ndarray) -> np.ndarray:
        """Log probability of each chosen word (longest first) under each column of ``p``, over all segmentations."""
        size = words.end[chosen] - words.start[chosen] + 1
        turn = min(PIECE_BYTES, int(size.max(initial=0))) + 1
        ring = np.zeros((turn, len(chosen), p.shape[1]))
        ring[0] = 1
        scale, out = np.zeros((2, len(chosen), p.shape[1]))
        now = 0
        for end, length, rows, pieces in self.steps(words, chosen):
            if end != now:
                if now and now % 8 == 0:  # long words would underflow, and what a long piece goes back to overflow
                    live = int(np.searchsorted(-size, -end, side="right"))
                    unit = ring[now % turn, :live] * 1e150
                    ring[:, :live] /= unit
                    scale[:live] += np.log(unit)
                now = end
                ring[end % turn] = 0
            ring[end % turn, rows] += ring[(end - length) % turn, rows] * p[pieces]
            done = rows[size[rows] == end]
            out[done] = ring[end % turn, done]
        return np.log(out) + scale

    def expected(self, words: Words, chosen: np.ndarray, weight: np.ndarray, log_p: np.ndarray) -> np.ndarray:
        """Expected uses of each piece in the chosen words (longest first), each counted ``weight`` times."""
        size = words.end[chosen] - words.start[chosen] + 1
        steps = list(self.steps(words, chosen))
        ahead = np.full((int(size.max(initial=0)) + 1, len(chosen)), -np.inf)
        ahead[0] = 0
        for end, length, rows, pieces in steps:
            ahead[end, rows] = np.logaddexp(ahead[end, rows], ahead[end - length, rows] + log_p[pieces])
        total = ahead[size, np.arange(len(chosen))]
        back = np.full_like(ahead, -np.inf)
        back[size, np.arange(len(chosen))] = 0
        out = np.zeros(len(self.pieces))
        for end, length, rows, pieces in reversed(steps):
            through = log_p[pieces] + back[end, rows]
            back[end - length, rows] = np.logaddexp(back[end - length, rows], through)
            np.add.at(out, pieces, weight[rows] * np.exp(ahead[end - length, rows] + through - total[rows]))
        return out


def letter_words(column: pa.Array) -> Words:
    """The words of each text; a run of more than LONGEST bytes is cut between characters."""
    words = cut_words(column, NON_ALPHA)
    parts = -(-(words.end - words.start) // LONGEST)
    if parts.max(initial=1) == 1:
        return words
    first = np.concatenate([[0], np.cumsum(parts)])
    start = np.repeat(words.start, parts) + (np.arange(first[-1]) - np.repeat(first[:-1], parts)) * LONGEST
    for _ in range(3):
        start -= (words.data[start] & 0xC0) == 0x80
    end = np.append(start[1:], 0)
    end[first[1:] - 1] = words.end
    return Words(words.data, start, end, first[words.first])


def _longest_first(words: Words, chosen: np.ndarray, columns: int = 1) -> Iterator[np.ndarray]:
    """The chosen words in groups whose lattices fit into _CELLS numbers for each of ``columns`` distributions."""
    size = words.end[chosen] - words.start[chosen] + 2
    order = np.argsort(-size, kind="stable")
    at = 0
    while at < len(order):
        some = order[at : at + max(1, _CELLS // (columns * int(size[order[at]])))]
        yield chosen[some]
        at += len(some)


@dataclass
class LanguageModel:
    """Piece log probabilities per language: one row per piece of the vocabulary, one column per language."""

    languages: list[str]
    pieces: np.ndarray
    log_p: np.ndarray

    def log_likelihood(self, column: pa.Array) -> np.ndarray:
        """Log probability of each lower-case text under each language."""
        words = letter_words(column)
        _, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        places = words.text_of[np.argsort(which, kind="stable")]  # the texts of each distinct word's places
        begin = np.concatenate([[0], np.cumsum(np.bincount(which, minlength=len(first)))])
        lattice, out, p = Lattice(self.pieces), np.zeros((len(column), len(self.languages))), np.exp(self.log_p)
        number = np.zeros(len(words.start), np.int64)
        number[first] = np.arange(len(first))
        for some in _longest_first(words, first, len(self.languages)):
            scores, own = lattice.log_likelihood(words, some, p), number[some]
            times = begin[own + 1] - begin[own]
            texts = places[ranges(begin[own], times)]
            for k in range(len(self.languages)):
                out[:, k] += np.bincount(texts, np.repeat(scores[:, k], times), len(column))
        return out

    def predict(self, column: pa.Array) -> pa.Array:
        """The likeliest language of each lower-case text and its share of the probability."""
        scores = self.log_likelihood(column)
        share = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(np.array(self.languages, dtype=object)[scores.argmax(axis=1)], pa.string()), pa.array(share)], names=["language", "score"]
        )


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", path: str | None = None, docs_per_language: int = DOCS_PER_LANGUAGE, rounds: int = ROUNDS) -> LanguageModel:
    """Piece distributions for every language of ``labelled``.

    Learned from about ``docs_per_language`` whole documents of each language,
    chosen by a hash of their text; rows without text or language are left out.
    """
    path = path or vocabulary_path()
    pieces = vocabulary(path)
    labelled = labelled.select(F.col(lang).alias("lang"), F.lower(text).alias("text")).dropna()
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], pieces, np.zeros((len(pieces), 0)))
    share = F.element_at(F.create_map(*(F.lit(x) for k in languages for x in (k, min(1.0, docs_per_language / sizes[k])))), F.col("lang"))
    counts = (
        labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))
        .select("lang", F.explode(F.split("text", BETWEEN)).alias("word"))
        .filter("word != ''")
        .groupBy("lang", "word")
        .agg(F.count("*").cast("double").alias("n"))
        .cache()
    )
    log_p = np.full((len(pieces), len(languages)), -np.log(len(pieces)))
    for _ in range(rounds):
        now = labelled.sparkSession.sparkContext.broadcast(log_p)

        def expect(batches: Iterator[pd.DataFrame], now=now, languages=languages, path=path) -> Iterator[pd.DataFrame]:
            lattice = Lattice(vocabulary(path))
            for batch in batches:
                for name, part in batch.groupby("lang"):
                    words = letter_words(pa.array(part["word"], pa.large_string()))
                    weight = part["n"].to_numpy()[words.text_of]
                    out = np.zeros(len(lattice.pieces))
                    for some in _longest_first(words, np.arange(len(words.start))):
                        out += lattice.expected(words, some, weight[some], now.value[:, languages.index(name)])
                    used = np.flatnonzero(out)
                    yield pd.DataFrame({"lang": name, "piece": used, "n": out[used]})

        found = counts.mapInPandas(expect, "lang string, piece bigint, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
        uses = np.full(log_p.shape, 0.05)
        uses[found["piece"], found["lang"].map(languages.index).to_numpy(dtype=int)] += found["n"]
        log_p = np.log(uses / uses.sum(axis=0))
    counts.unpersist()
    return LanguageModel(languages, pieces, log_p)


def identify(text: Column, model: LanguageModel, spark) -> Column:
    """The language of each text and its probability among the learned ones, as a struct (language, score).

    A null text, one without any letter, and any text when no language was
    learned is ``und`` with score 0.
    """
    nothing = F.struct(F.lit("und").alias("language"), F.lit(0.0).alias("score"))
    if not model.languages:
        return nothing
    shared = spark.sparkContext.broadcast(model)
    found = per_text(lambda column: shared.value.predict(column), "struct<language: string, score: double>")(F.regexp_replace(F.lower(text), BETWEEN, " "))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), found).otherwise(nothing)
