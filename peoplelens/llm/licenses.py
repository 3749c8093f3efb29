"""Licence scan: ordered signature rules over whole texts.

One pass of a keyword automaton finds which keywords a text has; only the
rules of those keywords run.  A detection that lies within another of the
same or a higher priority is suppressed, so "GPL version 3" isn't reported
again as "GPL".
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peoplelens.llm.frames import per_text, spread
from peoplelens.llm.license_rules import GROUPS, PHRASES
from peoplelens.llm.words import NON_ALNUM, cut_words

RESULT = (
    "struct<n_words: bigint, phrases: array<struct<label: string, word: bigint>>, "
    "detections: array<struct<label: string, word: bigint, n_words: bigint, confidence: double>>>"
)
_PHRASE = pa.struct([("label", pa.string()), ("word", pa.int64())])
_DETECTION = pa.struct([("label", pa.string()), ("word", pa.int64()), ("n_words", pa.int64()), ("confidence", pa.float64())])
_RESULT = pa.struct([("n_words", pa.int64()), ("phrases", pa.list_(_PHRASE)), ("detections", pa.list_(_DETECTION))])


@cache
def rules() -> tuple[list[tuple[int, str, re.Pattern, float]], ahocorasick.Automaton]:
    """The compiled rules as (priority, label, pattern, confidence), and an automaton from keywords to rule numbers."""
    made, by_keyword = [], {}
    for priority, (lines, confidence) in enumerate(GROUPS):
        for line in lines.strip().splitlines():
            label, keyword, pattern = (x.strip() for x in line.split("|", 2))
            by_keyword.setdefault(keyword.encode().decode("latin-1"), []).append(len(made))
            made.append((priority, label, re.compile(rb"(?<![^ \n])" + f"(?:{pattern})".encode() + rb"(?![^ \n])"), confidence))
    keywords = ahocorasick.Automaton()
    for phrase in PHRASES:
        by_keyword.setdefault(phrase, [])
    for keyword, numbers in by_keyword.items():
        keywords.add_word(keyword, (keyword, numbers))
    keywords.make_automaton()
    return made, keywords


def plain_words(column: pa.Array) -> tuple[bytes, np.ndarray, np.ndarray]:
    """All texts in one string, a text a line and a space between words; where each text begins; words per text."""
    words = cut_words(column, NON_ALNUM)
    size = words.end - words.start + 1
    begin = np.cumsum(size) - size
    line = np.concatenate([begin, [size.sum()]])[words.first] + np.arange(len(words.first))  # an empty text still has its line
    out = np.full(int(size.sum()) + len(column), 32, np.uint8)
    inside = ~NON_ALNUM[words.data]
    shift = begin + words.text_of - words.start
    lengths = words.end - words.start
    out[np.flatnonzero(inside) + np.repeat(shift, lengths)] = words.data[inside]
    out[line[1:] - 1] = 10
    return out.tobytes(), line, words.counts


def surviving(found: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Detections (begin, end, priority, rule) that don't lie within another of the same or a higher priority."""
    reach: dict[int, int] = {}
    out = []
    for d in sorted(set(found), key=lambda d: (d[0], -d[1], d[2], d[3])):
        if max((end for p, end in reach.items() if p <= d[2]), default=-1) < d[1]:
            out.append(d)
        reach[d[2]] = max(reach.get(d[2], -1), d[1])
    return out


def scan(column: pa.Array) -> pa.Array:
    """Words, counted phrases and licence detections of each text."""
    blob, line, counts = plain_words(column)
    made, keywords = rules()
    todo: dict[int, set[int]] = {}
    phrases: dict[int, list[tuple[int, str]]] = {}
    for last, (keyword, numbers) in keywords.iter(blob.decode("latin-1")):
        text = int(np.searchsorted(line, last, side="right")) - 1
        todo.setdefault(text, set()).update(numbers)
        at = last + 1 - len(keyword)
        if keyword in PHRASES and blob[at - 1 : at] in (b"", b" ", b"\n") and blob[last + 1 : last + 2] in (b" ", b"\n"):
            phrases.setdefault(text, []).append((at, PHRASES[keyword]))
    rows = [{"n_words": int(n), "phrases": [], "detections": []} for n in counts]
    for text, numbers in todo.items():
        begin, end = int(line[text]), int(line[text + 1])
        found = [(m.start(), m.end(), made[k][0], k) for k in numbers for m in made[k][2].finditer(blob, begin, end)]
        word, seen = 0, begin
        place = {}
        for at in sorted({d[0] for d in found} | {p for p, _ in phrases.get(text, ())}):
            word, seen = word + blob.count(b" ", seen, at), at
            place[at] = word
        rows[text]["phrases"] = [{"label": label, "word": place[at]} for at, label in phrases.get(text, ())]
        rows[text]["detections"] = [
            {"label": made[k][1], "word": place[a], "n_words": blob.count(b" ", a, b) + 1, "confidence": made[k][3]} for a, b, _, k in surviving(found)
        ]
    return pa.array(rows, _RESULT)


def licenses(text: Column) -> Column:
    """The licence scan of a text column, as a struct.

    ``n_words`` counts runs of letters and digits; ``phrases`` has every place
    of the counted phrases; ``detections`` the rules' findings that survive
    suppression.  ``word`` counts from 0.  Null and empty texts have no words
    and no findings.
    """
    return per_text(scan, RESULT)(text)


def license_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its words, phrase places, detections, labels and the highest confidence (0 without any)."""
    labels = lambda *columns: F.array_join(F.array_sort(F.array_distinct(F.concat(*(F.transform(c, lambda x: x["label"]) for c in columns)))), ",")
    return spread(docs, key, result=licenses(F.col(text))).select(
        "*",
        labels("phrases").alias("phrase_labels"),
        labels("phrases", "detections").alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda d: d["confidence"])), F.lit(0.0)).alias("confidence"),
    )
