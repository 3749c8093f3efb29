"""Language identification of long texts, scripts without spaces and many languages."""

from __future__ import annotations

import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from peoplelens.llm import language


def random_model(languages: int) -> language.LanguageModel:
    pieces = language.vocabulary(language.vocabulary_path())
    p = np.random.default_rng(1).dirichlet(np.ones(len(pieces)), languages)
    return language.LanguageModel([f"l{k}" for k in range(languages)], pieces, np.log(p).T.copy())


def test_long_runs_of_letters_are_cut_between_characters():
    texts = ["é" * 1500 + " b", "", "a" * 1024, "a" * 1025, None, "日本" * 700]
    words = language.letter_words(pa.array(texts))
    parts = [bytes(words.data[a:b]).decode() for a, b in zip(words.start, words.end)]
    assert words.counts.tolist() == [4, 0, 1, 2, 0, 5]
    assert "".join(parts) == "".join(t or "" for t in texts).replace(" ", "")
    assert max(len(p.encode()) for p in parts) <= language.LONGEST + 3


def test_a_text_is_the_sum_of_its_words_however_often_they_repeat():
    model = random_model(3)
    texts = ["the cat and the dog and the cat", "the", "cat", "and", "dog"]
    found = model.log_likelihood(pa.array(texts))
    assert found[0] == pytest.approx(3 * found[1] + 2 * found[2] + 2 * found[3] + found[4])


def test_a_megabyte_without_spaces_takes_seconds():
    dice = np.random.default_rng(2)
    text = "".join(map(chr, dice.integers(0x4E00, 0x5A00, 350_000)))
    begin = time.process_time()
    assert np.isfinite(random_model(4).log_likelihood(pa.array([text]))).all()
    assert time.process_time() - begin < 60


def test_memory_stays_bounded_with_forty_languages():
    dice = np.random.default_rng(3)
    column = pa.array([" ".join("".join(map(chr, dice.integers(97, 123, n))) for n in dice.integers(2, 14, 300)) for _ in range(1500)])
    model = random_model(40)
    tracemalloc.start()
    model.log_likelihood(column)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 350 << 20


def test_punctuation_of_any_script_separates_words(spark):
    rows = [(k, text, lang) for k, (text, lang) in enumerate([("これは本です。とても良い", "ja"), ("这是一本书，非常好", "zh")] * 20)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.learn_languages(docs)
    asked = spark.createDataFrame([("良い、本です",), ("非常好！这是书",), ("。，！",)], "text string")
    assert [r[0].language for r in asked.select(language.identify(F.col("text"), model, spark)).collect()] == ["ja", "zh", "und"]
