"""Byte-pair encoding and decoding with a segment tree over pair ranks.

The leaves of a word's tree hold the merge rank of each pair of neighbouring
symbols, and every node the lowest rank below it, leftmost first.  The root
names the next merge; a merge changes three leaves and the nodes above them.
Many words' trees are worked on side by side as rows of arrays.
"""

from __future__ import annotations

import json
import os
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column

from peoplelens.llm.frames import per_text
from peoplelens.llm.memo import Memo, ranges
from peoplelens.llm.words import Words, text_bytes

#: The split into words of byte-level vocabularies.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_NONE = np.iinfo(np.int64).max
#: Leaves of trees that are held at a time.
_LEAVES = 1 << 18

_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
#: First bytes of characters that can't be white space.
_SOLID = ~_WHITE
_SOLID[128:192] = False
_SOLID[[0xC2, 0xE1, 0xE2, 0xE3]] = False


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary: its own, or else the next free one from 256."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(rest)}


class Encoder:
    """A byte-level BPE vocabulary."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        char = byte_characters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        texts = {i: bytes(char[c] for c in token) for token, i in vocab.items() if token not in self.special} | {i: t.encode() for t, i in self.special.items()}
        parts = [texts.get(i, b"") for i in range(max(texts) + 1)]
        self.text_length = np.array([len(p) for p in parts])
        self.text_begin = np.cumsum(self.text_length) - self.text_length
        self.text = np.frombuffer(b"".join(parts), np.uint8)
        self.byte_id = np.zeros(256, np.int64)
        for c, b in char.items():
            self.byte_id[b] = vocab[c]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], dtype=np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs])
        order = np.argsort(keys, kind="stable")
        self.pairs, self.ranks = keys[order], order
        self.bits = np.zeros(1 << 20, bool)
        self.bits[self._slot(self.pairs)] = True
        self.split = regex.compile(SPLIT)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.solid = _SOLID.copy()
        self.solid[[t.encode()[0] for t in self.special]] = False  # the split starts anew after a special token
        self.memo = Memo()

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, or a number above all ranks."""
        keys = left << 32 | right
        out = np.full(len(keys), _NONE >> 32)
        maybe = np.flatnonzero((left >= 0) & (right >= 0) & self.bits[self._slot(keys)])
        place = np.minimum(np.searchsorted(self.pairs, keys[maybe]), len(self.pairs) - 1)
        known = self.pairs[place] == keys[maybe]
        out[maybe[known]] = self.ranks[place[known]]
        return out

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all words, one word after another, and how many each has."""
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        done, counts = [np.zeros(0, np.int64)], np.ones(len(words), np.int64)
        order = np.argsort(sizes, kind="stable")
        at = 0
        while at < len(order):
            width = max(2, 1 << int(sizes[order[at]] - 1).bit_length())
            stop = min(int(np.searchsorted(sizes[order], width, side="right")), at + max(1, _LEAVES // width))
            some = order[at:stop]
            ids, counts[some] = self._merge_side_by_side([words[k] for k in some], sizes[some], width)
            done.append(ids)
            at = stop
        begin = np.zeros(len(words), np.int64)
        begin[order] = np.cumsum(counts[order]) - counts[order]
        return np.concatenate(done)[ranges(begin, counts)], counts

    def _merge_side_by_side(self, words: list[bytes], sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The same for words of up to ``width`` bytes, a power of two: row r of each array belongs to word r."""
        rows = np.arange(len(words))
        symbol = np.full((len(words), width + 1), -1, np.int64)
        inside = np.arange(width + 1) < sizes[:, None]
        symbol[inside] = self.byte_id[np.frombuffer(b"".join(words), np.uint8)]
        after = np.broadcast_to(np.minimum(np.arange(1, width + 2), width), symbol.shape).copy()
        before = np.broadcast_to(np.arange(-1, width), symbol.shape).copy()
        tree = np.full((len(words), 2 * width), _NONE)
        place = np.arange(width)
        leaf = lambda rank, at: np.where(rank < _NONE >> 32, rank << 32 | at, _NONE)
        tree[:, width:] = leaf(self._rank(symbol[:, :-1].ravel(), symbol[:, 1:].ravel()).reshape(-1, width), place)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        while len(rows := rows[tree[rows, 1] < _NONE]):
            best = tree[rows, 1]
            at = best & 0xFFFFFFFF
            gone = after[rows, at]
            right, left = after[rows, gone], before[rows, at]
            symbol[rows, at], symbol[rows, gone] = self.merged[best >> 32], -1
            after[rows, at], before[rows, right] = right, at
            tree[rows, width + gone] = _NONE
            tree[rows, width + at] = leaf(self._rank(symbol[rows, at], symbol[rows, right]), at)
            has = left >= 0
            some, left = rows[has], left[has]
            tree[some, width + left] = leaf(self._rank(symbol[some, left], symbol[some, at[has]]), left)
            node = [(rows, width + gone), (rows, width + at), (some, width + left)]
            for _ in range(width.bit_length() - 1):
                node = [(r, x >> 1) for r, x in node]
                for r, x in node:
                    tree[r, x] = np.minimum(tree[r, 2 * x], tree[r, 2 * x + 1])
        live = symbol >= 0
        return symbol[live], live.sum(axis=1)

    def _pieces(self, text: str) -> list[str | int]:
        """The words of a text by the vocabulary's split, and the ids of special tokens written in it."""
        if self.cut is None or not any(s in text for s in self.special):
            return self.split.findall(text)
        return [x for part in self.cut.split(text) for x in ([self.special[part]] if part in self.special else self.split.findall(part))]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts, one text after another, and where each text's begin."""
        chunks = safe_chunks(column, self.solid)
        keys, first, which = np.unique(chunks.hashes(), return_index=True, return_inverse=True)

        def compute(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            data = chunks.data.tobytes()
            pieces = [self._pieces(data[a:b].decode()) for a, b in zip(chunks.start[first[new]].tolist(), chunks.end[first[new]].tolist())]
            words = {w: k for k, w in enumerate(dict.fromkeys(p for some in pieces for p in some if isinstance(p, str)))}
            ids, n = self.merge([w.encode() for w in words])
            # special tokens follow the words in the same pool
            special = {i: len(words) + k for k, i in enumerate(self.special.values())}
            ids, n = np.concatenate([ids, list(special)]).astype(np.int64), np.concatenate([n, np.ones(len(special), np.int64)])
            flat = np.array([words[p] if isinstance(p, str) else special[p] for some in pieces for p in some])
            begin = np.cumsum(n) - n
            owner = np.repeat(np.arange(len(pieces)), [len(some) for some in pieces])
            return ids[ranges(begin[flat], n[flat])], np.bincount(owner, n[flat], len(pieces)).astype(np.int64)

        if not len(keys):
            return np.zeros(0, np.int32), np.zeros(len(column) + 1, np.int64)
        slots = self.memo.slots(keys, compute)[which]
        return self.memo.lists(slots), np.concatenate([[0], np.cumsum(self.memo.lengths(slots))])[chunks.first]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, special tokens included."""
        return self.text[ranges(self.text_begin[ids], self.text_length[ids])].tobytes().decode("utf-8", "replace")


def safe_chunks(column: pa.Array, solid: np.ndarray) -> Words:
    """Texts cut where the split always cuts, whatever stands around: at the last blank before a ``solid`` byte."""
    data, at = text_bytes(column, lower=False)
    last = np.zeros(len(data), bool)
    last[:-1] = _WHITE[data[:-1]] & solid[data[1:]]
    last[at[1:][at[1:] > 0] - 1] = False
    cut = last.copy()
    cut[1:] |= last[:-1] & (data[:-1] != 32)
    cut[at[:-1][np.diff(at) > 0]] = True
    start = np.flatnonzero(cut)
    return Words(data, start, np.append(start[1:], len(data)) if len(start) else start, np.searchsorted(start, at))


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


load = cache(Encoder)


def _encode(column: pa.Array, path: str) -> pa.Array:
    ids, begin = load(path).encode(column)
    return pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(ids, pa.int32()))


def encode(text: Column, path: str | None = None) -> Column:
    """The token ids of each whole text; null and empty texts have none.

    Special tokens' strings inside a text become those tokens, and none are added.
    """
    path = path or vocabulary_path()
    return per_text(lambda column: _encode(column, path), "array<int>")(text)
