"""Spelling variants against brute force on made-up words."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from peoplelens.llm import spelling


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def brute_force(counts: dict[str, int]) -> dict[str, tuple]:
    forms = {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        forms[word] = (best if best and counts[best] >= 2 * n else None, len(others))
    out = {}
    for word, (form, n_near) in forms.items():
        root = word
        while forms[root][0]:
            root = forms[root][0]
        out[word] = (form, root, counts[word], n_near, counts.get(form))
    return out


@pytest.fixture(scope="module")
def counts() -> dict[str, int]:
    dice = random.Random(4)
    out = {"aaaaa": 3, "aaaaaa": 7, "aaaaaaa": 14, "aaaaaaaa": 28, "straße": 5, "strasse": 50, "hello": 9, "hallo": 9, "hullo": 4, "über": 6, "uber": 3}
    for _ in range(60):
        word = "".join(dice.choice("abcdeé") for _ in range(dice.randint(5, 9)))
        out[word] = dice.randint(3, 900)
        for _ in range(4):
            k = dice.randrange(len(word))
            word = dice.choice([word[:k] + word[k + 1 :], word[:k] + dice.choice("abcdeéz") + word[k:], word[:k] + dice.choice("abcdeéz") + word[k + 1 :]])
            out.setdefault(word, dice.randint(3, 400))
    return out


def test_variants_equal_brute_force(spark, counts):
    words = spark.createDataFrame([(w, n, "x", "y") for w, n in counts.items()], "word string, n bigint, form string, root string")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(words).collect()}
    assert found == brute_force(counts)


def test_results_stay_the_same_with_crowded_filters(spark, counts, monkeypatch):
    monkeypatch.setattr(spelling, "MOST_BLOCKS", 8)
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    found = spelling.spelling_variants(words).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == brute_force(counts)


def test_filters_hold_every_word_and_few_others():
    dice = np.random.default_rng(1)
    codes = np.unique(dice.integers(97, 123, (20_000, 8)).astype(np.uint32), axis=0)
    inside, outside = codes[::2], codes[1::2]
    blocks = np.zeros(len(inside) * spelling.BITS // 64, np.uint64)
    block, bits = spelling.block_and_bits(spelling.word_hashes(inside), len(blocks))
    np.bitwise_or.at(blocks, block, bits)
    filters = spelling.Filters({8: blocks}, np.zeros(0, np.uint32))
    assert filters.holds(spelling.word_hashes(inside), 8).all()
    assert filters.holds(spelling.word_hashes(outside), 8).mean() < 0.03


def test_vocabulary_counts_latin_words_of_all_texts(spark):
    texts = ["Hello hello HELLO ÀÉÎÕÜ", None, "", "1hello-hello_ÀÉÎÕÜ! àéîõü", "ÀÉÎÕÜ four four four four", "hello" * 3000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    want = Counter({"hello": 5, "ÀÉÎÕÜ": 3})
    assert {r.word: r.n for r in spelling.vocabulary(docs).collect()} == want
    assert spelling.spelling_variants(spelling.vocabulary(docs.limit(0))).count() == 0
