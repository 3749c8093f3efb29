"""Quality classifier: logistic regression on hashed word n-grams.

A text's n-grams are taken over its words and over the words' shapes (which
kinds of characters follow each other, and whether the word repeats the one
before), so the classifier also judges words it never saw.  It is trained with
follow-the-regularised-leader updates on a bounded sample; scoring is a sparse
dot product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peoplelens.llm.frames import per_text
from peoplelens.llm.words import BLANKS, Words, cut_words, mix

#: Weights; an n-gram's hash names its weight.
SIZE = 1 << 18
#: Labelled documents to learn from, in blocks that are trained side by side and averaged.
TRAIN_DOCS = 16_000
BLOCKS = 8
EPOCHS = 3

_KIND = np.arange(256, dtype=np.uint64)  # a sign is a kind of its own
_KIND[ord("A") : ord("Z") + 1] = 1
_KIND[ord("a") : ord("z") + 1] = 2
_KIND[128:] = 2
_KIND[ord("0") : ord("9") + 1] = 3


def shapes(words: Words) -> np.ndarray:
    """A hash of each word's shape: its character kinds without repeats, and whether it equals the word before in its text."""
    if not len(words.start):
        return np.zeros(0, np.uint64)
    kind = _KIND[words.data]
    turn = np.concatenate([[True], np.diff(kind) != 0])
    turn[words.start] = True
    turn &= ~BLANKS[words.data]
    at = np.flatnonzero(turn)
    first = np.searchsorted(at, words.start)
    order = np.arange(len(at)) - np.repeat(first, np.diff(np.append(first, len(at))))
    shape = np.add.reduceat(mix(kind[at] + np.minimum(order, 7).astype(np.uint64) * np.uint64(256) + np.uint64(1)), first)
    same, text = words.hashes(), words.text_of
    same = np.concatenate([[False], (same[1:] == same[:-1]) & (text[1:] == text[:-1])])
    return mix(shape + same.astype(np.uint64))


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The weight number of every n-gram of every text, text by text, and where each text's begin."""
    words = cut_words(column, BLANKS, lower=False)
    shape, text = shapes(words), words.text_of
    grams, owner = [], []
    for salt, values, longest in ((1, cut_words(column, BLANKS).hashes(), 2), (2, shape, 3)):
        gram = np.full(len(values), salt, np.uint64)
        for n in range(1, longest + 1):
            gram = mix(gram[: len(values) - n + 1] * np.uint64(0x2545F4914F6CDD1D) + values[n - 1 :])
            inside = text[: len(gram)] == text[n - 1 :]
            grams.append(gram[inside] % np.uint64(SIZE))
            owner.append(text[: len(gram)][inside])
    order = np.argsort(np.concatenate(owner), kind="stable")
    return np.concatenate(grams)[order].astype(np.int64), np.searchsorted(np.concatenate(owner)[order], np.arange(len(column) + 1))


@dataclass
class Leader:
    """State of the follow-the-regularised-leader updates."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.1

    def __post_init__(self) -> None:
        self.z, self.n = np.zeros(SIZE + 1), np.zeros(SIZE + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= self.l1, 0.0, -(z - np.sign(z) * self.l1) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def learn(self, at: np.ndarray, value: np.ndarray, label: int) -> None:
        w = self.weights(at)
        g = (1 / (1 + np.exp(-np.clip(w @ value, -35, 35))) - label) * value
        step = (np.sqrt(self.n[at] + g * g) - np.sqrt(self.n[at])) / self.alpha
        self.z[at] += g - step * w
        self.n[at] += g * g


#: A text's n-grams share this much weight; the last weight is the constant's.
_MASS = 20.0


def _train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = []
    for batch in batches:
        grams, first = features(pa.array(batch["text"], pa.large_string()))
        for k, label in enumerate(batch["label"]):
            at, count = np.unique(grams[first[k] : first[k + 1]], return_counts=True)
            rows.append((np.append(at, SIZE).astype(np.int32), np.append(count * (_MASS / max(1, count.sum())), 1.0).astype(np.float32), int(label)))
    if rows:
        leader = Leader()
        for _ in range(EPOCHS):
            for row in rows:
                leader.learn(*row)
        w = leader.weights()
        used = np.flatnonzero(w)
        yield pd.DataFrame({"at": np.append(used, -1), "w": np.append(w[used], 1.0)})  # -1 counts the blocks


def learn_quality(labelled: DataFrame, text: str = "text", label: str = "quality", docs: int = TRAIN_DOCS) -> np.ndarray:
    """Weights that tell label 1 from 0, learned from about ``docs`` whole documents chosen by a hash of their text.

    Rows without a label are left out; a null text counts as empty.  Without
    any labelled row all weights are 0, so every score is 0.5.
    """
    labelled = labelled.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(label).cast("int").alias("label")).filter("label IS NOT NULL")
    share = min(1.0, docs / max(1, labelled.count()))
    key = F.xxhash64("text")
    sample = labelled.filter(F.pmod(key, F.lit(1 << 20)) < share * (1 << 20)).repartition(BLOCKS, F.hash("text")).sortWithinPartitions(key, "label")
    found = sample.mapInPandas(_train, "at bigint, w double").groupBy("at").agg(F.sum("w").alias("w")).toPandas()
    weights = np.zeros(SIZE + 1)
    blocks = found.loc[found["at"] < 0, "w"].sum()
    found = found[found["at"] >= 0]
    weights[found["at"]] = found["w"] / max(1.0, blocks)
    return weights


def score(column: pa.Array, weights: np.ndarray) -> pa.Array:
    """The probability of label 1 for each text."""
    grams, first = features(column)
    total = np.concatenate([[0.0], np.cumsum(weights[grams])])
    count = np.diff(first)
    return pa.array(1 / (1 + np.exp(-np.clip(weights[SIZE] + (total[first[1:]] - total[first[:-1]]) * _MASS / np.maximum(count, 1), -35, 35))))


def quality(text: Column, weights: np.ndarray, spark) -> Column:
    """The probability that a text is of good quality; null and empty texts get the classifier's constant."""
    shared = spark.sparkContext.broadcast(weights)
    return per_text(lambda column: score(column, shared.value), "double")(text)
