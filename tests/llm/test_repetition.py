"""Periodic runs against brute force on made-up texts."""

from __future__ import annotations

import hashlib
import random
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from peoplelens.llm import queries, repetition


def brute_force(words: list[str]) -> list[tuple[int, int, int]]:
    out = []
    for q in range(1, len(words) // 4 + 1):
        a = 0
        while a + q < len(words):
            b = a
            while b + q < len(words) and words[b] == words[b + q]:
                b += 1
            stretch = words[a : b + q]
            if b > a and len(stretch) >= max(6, 4 * q) and not any(stretch[p:] == stretch[:-p] for p in range(1, q)):
                out.append((a, len(stretch), q))
            a = b + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {k for a, n, q in runs for k in range(a + q, a + n)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


def made_up(dice: random.Random) -> list[str]:
    words: list[str] = []
    for _ in range(dice.randint(0, 6)):
        part = [dice.choice("abcdefgh"[: dice.randint(1, 8)]) for _ in range(dice.choice([1, 2, 3, 7, 40, 70]))]
        words += part * dice.choice([1, 1, 3, 4, 5, 9]) + part[: dice.randint(0, len(part))]
    return words


@pytest.mark.parametrize("seed", range(8))
def test_runs_equal_brute_force(seed):
    dice = random.Random(seed)
    texts = [made_up(dice) for _ in range(25)]
    column = pa.array([" ".join(t) for t in texts])
    for words, row in zip(texts, repetition.repetitions(column).to_pylist()):
        want = brute_force(words)
        assert [(r["start"], r["length"], r["period"]) for r in row["runs"]] == want
        assert (row["n_words"], row["collapsed"]) == (len(words), collapse(words, want))


def test_long_texts_take_seconds():
    dice = np.random.default_rng(0)
    common = " ".join(f"w{k}" for k in dice.integers(0, 50, 400_000))
    unit = " ".join(f"v{k}" for k in dice.integers(0, 500, 9_000))
    begin = time.process_time()
    found = repetition.repetitions(pa.array(["x " * 300_000, f"{common} {unit} {unit} {unit} {unit} w1"])).to_pylist()
    assert time.process_time() - begin < 60
    assert found[0]["runs"] == [{"start": 0, "length": 300_000, "period": 1}] and found[0]["collapsed"] == "x"
    assert {"start": 400_000, "length": 36_000, "period": 9_000} in found[1]["runs"]


def test_odd_rows_and_clashing_columns(spark):
    rows = [(1, None, 0), (2, "", 0), (3, " \t\n", 0), (4, "É  é é a a a a a a", 0), (4, "É  é é a a a a a a", 0), (None, "A a A a A a A a", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs int")
    found = docs.select("doc_id", "runs", repetition.periodic_runs(F.col("text")).alias("x")).collect()
    assert [(r.x.n_words, [tuple(x) for x in r.x.runs], r.x.collapsed) for r in found] == [
        (0, [], ""), (0, [], ""), (0, [], ""), (8, [(2, 6, 1)], "É é é a"), (8, [(2, 6, 1)], "É é é a"), (8, [(0, 8, 2)], "A a"),
    ]
    assert docs.limit(0).select(repetition.periodic_runs(F.col("text"))).count() == 0


def test_report_names_the_run_with_most_periods(spark):
    texts = ["a b a b a b a b c c c c c c", "a a a a a a z b b b b b b", "plain words", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert [tuple(r) for r in queries.repetition_report(docs).orderBy("doc_id").collect()] == [
        (0, 2, 8, 6, 1, 6000, sha("0,8,2\n8,6,1\n"), sha("a b c")),
        (1, 2, 0, 6, 1, 6000, sha("0,6,1\n7,6,1\n"), sha("a z b")),
        (2, 0, None, None, None, None, sha(""), sha("plain words")),
        (3, 0, None, None, None, None, sha(""), sha("")),
    ]
