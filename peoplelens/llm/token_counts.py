"""Token counts of whole texts under a public tokenizer.

Texts are cut at white space, which the tokenizer drops, so that no token
crosses a cut.  Each distinct word of a slice is encoded once, in batches of
similar size, and only lengths come back.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from tokenizers import Tokenizer

from peoplelens.llm.frames import per_text
from peoplelens.llm.memo import Memo
from peoplelens.llm.words import BLANKS, cut_words

#: Bytes of words per call of the tokenizer.
BATCH_BYTES = 1 << 18
_SLICE = 16 << 20


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@cache
def load(path: str) -> tuple[Tokenizer, Memo]:
    """The tokenizer, set to add nothing and cut nothing, and this process's memory of its words."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probe = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    if probe("a b\n c") != probe("a") + probe("b") + probe("c"):
        raise ValueError(f"{path} keeps white space, so texts can't be cut there")
    return tokenizer, Memo()


def count(column: pa.Array, path: str) -> pa.Array:
    """Tokens of each text."""
    tokenizer, memo = load(path)
    words = cut_words(column, BLANKS, lower=False)
    keys, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)

    def encode(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        start, end = words.start[first[new]], words.end[first[new]]
        data, lengths = words.data.tobytes(), []
        edges = np.flatnonzero(np.diff(np.cumsum(end - start) // BATCH_BYTES)) + 1
        for a, b in zip(np.split(start, edges), np.split(end, edges)):
            batch = [data[x:y].decode() for x, y in zip(a.tolist(), b.tolist())]
            lengths += [len(e) for e in tokenizer.encode_batch_fast(batch, add_special_tokens=False)]
        return np.array(lengths), np.ones(len(new), np.int64)

    tokens = memo.lists(memo.slots(keys, encode))[which] if len(keys) else np.zeros(0)
    return pa.array(np.bincount(words.text_of, tokens, len(column)).astype(np.int64))


def token_count(text: Column, path: str | None = None) -> Column:
    """Tokens per text, without special tokens added; null and empty texts have none.

    Special tokens' strings inside a text count as the tokenizer reads them by
    default.  The tokenizer must drop white space.
    """
    path = path or tokenizer_path()
    return per_text(lambda column: count(column, path), "bigint", _SLICE)(text)
