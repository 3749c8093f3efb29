"""Benchmark passages in texts that repeat words and passages, against brute force."""

from __future__ import annotations

import random
import time

import pyarrow as pa
import pytest

from peoplelens.llm import decontaminate


def common(a: list[str], b: list[str]) -> int:
    n = 0
    while n < min(len(a), len(b)) and a[n] == b[n]:
        n += 1
    return n


def brute_force(text: str, items: dict[str, str], window: int) -> tuple[list[str], list[tuple[int, int]]]:
    """Items found, and (word, length) of the longest matches that no earlier one holds."""
    words, names, spans, reach = text.split(), set(), [], 0
    for p in range(len(words)):
        best = 0
        for name, item in items.items():
            own = item.split()
            size = min(window, len(own))
            for q in range(len(own) - size + 1 if own else 0):
                n = common(words[p:], own[q:])
                if n >= size:
                    names.add(name)
                    best = max(best, n)
        if best and p + best > reach:
            spans.append((p, best))
            reach = p + best
    return sorted(names), spans


@pytest.mark.parametrize("seed", range(6))
def test_longest_matches_equal_brute_force(seed):
    dice = random.Random(seed)
    line = lambda n: " ".join(dice.choice("aab" if seed % 2 else "abcd") for _ in range(n))
    items = {f"i{k}": line(dice.choice([0, 1, 3, 5, 9, 30])) for k in range(5)}
    texts = [line(dice.randint(0, 60)) for _ in range(12)] + [" ".join([line(4), items["i0"], line(3), items["i4"]])] * 2
    tests = decontaminate.Tests.of(list(items), list(items.values()), 4)
    found = decontaminate.find_tests(pa.array(texts), tests).to_pylist()
    for text, row in zip(texts, found):
        names, spans = brute_force(text, items, 4)
        assert (sorted(row["items"]), [(m["word"], m["n_words"]) for m in row["matches"]]) == (names, spans)
        for m in row["matches"]:
            assert text.split()[m["word"] : m["word"] + m["n_words"]] == items[m["item"]].split()[m["item_word"] : m["item_word"] + m["n_words"]]


def test_equal_words_on_both_sides_take_seconds():
    tests = decontaminate.Tests.of(["a", "b"], ["x " * 10_000, "y z"], decontaminate.WINDOW)
    begin = time.process_time()
    found = decontaminate.find_tests(pa.array(["x " * 100_000, None, "y z"]), tests)
    assert time.process_time() - begin < 20
    assert found.field("items").to_pylist() == [["a"], [], ["b"]]
    assert decontaminate.covered(found.field("matches")).to_pylist() == [100_000, 0, 2]
