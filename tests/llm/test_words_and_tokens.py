"""Tokenisation, encoding and counting against the tokenizers library and plain Python."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from peoplelens.llm import bpe, token_counts
from peoplelens.llm.ngram_trie import EliasFano
from peoplelens.llm.words import BLANKS, cut_words, ngrams

# made up for the tests: blanks of all kinds, special tokens, long runs, scripts without spaces
TEXTS = ["", None, " ", "\n\n", "  a  b\n\n c ", "x<|endoftext|> y\n\n<|endoftext|><|startoftext|>", "it's don't  I'll\t z \x1c d\x85 e　 f", "ab" * 3000, "日本語 テキスト 🙂🙂 é", "Á É ΣΑΣ İ ſ", "the the the"]


def noise(n: int) -> list[str]:
    letters = [*" \n\t\r\xa0 \x85ab'sé1²½.,🙂́", "<|endoftext|>", "the ", " of"]
    dice = random.Random(3)
    return ["".join(dice.choice(letters) for _ in range(dice.randint(0, 25))) for _ in range(n)]


def test_words_match_plain_python():
    texts = TEXTS + noise(300)
    words = cut_words(pa.array(texts), BLANKS, lower=False)
    found = [bytes(words.data[a:b]).decode() for a, b in zip(words.start, words.end)]
    want = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    assert [found[a:b] for a, b in zip(words.first, words.first[1:])] == want
    assert len(set(words.hashes().tolist())) == len(set(found))
    grams, first = ngrams(words.hashes(), words.first, 3)
    assert np.diff(first).tolist() == [max(1, len(w) - 2) if w else 0 for w in want]


def test_encoding_is_the_librarys_and_decodes_to_the_text():
    library, encoder = Tokenizer.from_file(bpe.vocabulary_path()), bpe.Encoder(bpe.vocabulary_path())
    texts = TEXTS + noise(1500)
    ids, begin = encoder.encode(pa.array(texts))
    for text, a, b in zip(texts, begin, begin[1:]):
        assert ids[a:b].tolist() == library.encode(text or "", add_special_tokens=False).ids, repr(text)
        assert encoder.decode(ids[a:b]) == (text or "")


def test_a_forgotten_word_memory_changes_nothing():
    encoder = bpe.Encoder(bpe.vocabulary_path())
    texts = pa.array(noise(200))
    want = encoder.encode(texts)[0].tolist()
    encoder.memo.limit = 5
    assert encoder.encode(texts)[0].tolist() == want


def test_token_counts_are_the_librarys(spark):
    library = Tokenizer.from_file(token_counts.tokenizer_path())
    texts = TEXTS + noise(500)
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id bigint, text string, n_tokens string")
    found = {r[0]: r[1] for r in rows.select("doc_id", token_counts.token_count(F.col("text"))).collect()}
    assert found == {k: len(library.encode(t or "", add_special_tokens=False).ids) for k, t in enumerate(texts)}


def test_token_counts_refuse_a_tokenizer_that_keeps_blanks():
    with pytest.raises(ValueError):
        token_counts.load(bpe.vocabulary_path())


@pytest.mark.parametrize("n, universe", [(0, 10), (1, 1), (5, 7), (800, 1 << 64), (3000, 1 << 20)])
def test_elias_fano_keeps_and_finds_its_numbers(n, universe):
    dice = np.random.default_rng(1)
    values = np.sort(dice.integers(0, universe - 1, n, dtype=np.uint64, endpoint=True))
    coded = EliasFano(values, universe)
    assert (coded.get(np.arange(n)) == values).all()
    ask = np.concatenate([values, dice.integers(0, universe - 1, 50, dtype=np.uint64, endpoint=True)])
    assert (coded.successor(ask) == np.searchsorted(values, ask)).all()
