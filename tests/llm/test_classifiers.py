"""Licence detections and quality scores against plain versions that try everything, text by text."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from peoplelens.llm import licenses, quality
from peoplelens.llm.license_rules import PHRASES
from peoplelens.llm.words import BLANKS, cut_words, mix

#: Notices made up for the tests from well-known licence wording.
NOTICES = [
    "Licensed under the Apache License, Version 2.0",
    "GNU General Public License, version 2 only",
    "# released under the terms of the MIT License",
    "GNU General Public License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version",
    "CC BY",
    "CC BY-SA 4.0",
    "the apache license",
    "Mozilla Public License, v. 2.0",
    "SPDX-License-Identifier: MIT",
]


def test_license_scan_equals_trying_every_rule_everywhere(spark):
    dice = random.Random(4)
    piece = lambda: dice.choice([*NOTICES, "plain words", "license", "\u00e9t\u00e9 by", "\n//", "cc", "by"])
    texts = [None, "", "!?", "mit license", *(" ".join(piece() for _ in range(dice.randint(1, 12))) for _ in range(80))]
    found = licenses.license_report(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).orderBy("doc_id").collect()
    made, _ = licenses.rules()
    detected = 0
    for text, row in zip(texts, found):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        phrases = [(label, k) for k in range(len(words)) for phrase, label in PHRASES.items() if words[k : k + len(phrase.split())] == phrase.split()]
        plain = " ".join(words).encode()
        hits = {(m.start(), m.end(), priority, k) for k, (priority, _, rule, _) in enumerate(made) for m in rule.finditer(plain)}
        within = lambda a, b: b[2] <= a[2] and b[0] <= a[0] and a[1] <= b[1] and (b[:2] != a[:2] or b[2:] < a[2:])
        kept = [(made[h[3]][1], plain[: h[0]].count(b" ")) for h in hits if not any(within(h, other) for other in hits)]
        assert row.n_words == len(words)
        assert sorted((p.label, p.word) for p in row.phrases) == sorted(phrases)
        assert sorted((d.label, d.word) for d in row.detections) == sorted(kept)
        assert row.labels == ",".join(sorted({label for label, _ in phrases + kept}))
        detected += len(kept)
    assert detected > 50


def test_quality_score_is_the_dot_product_of_each_texts_n_grams(spark):
    dice = random.Random(6)
    texts = ["", " \n", "One", "the the THE 12,5 x-ray", *(" ".join(dice.choice(["ab", "Ab1", "!!", "of", "\u00e9t\u00e9"]) for _ in range(dice.randint(1, 30))) for _ in range(30))]
    weights = np.random.default_rng(1).standard_normal(quality.SIZE + 1)
    rows = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id bigint, text string")
    found = dict(map(tuple, rows.select("doc_id", quality.quality(F.col("text"), weights, spark)).collect()))
    assert found[-1] == found[0]
    for k, text in enumerate(texts):
        one = pa.array([text], pa.large_string())
        grams = []
        for salt, values, longest in ((1, cut_words(one, BLANKS).hashes(), 2), (2, quality.shapes(cut_words(one, BLANKS, lower=False)), 3)):
            for n in range(1, longest + 1):
                for at in range(len(values) - n + 1):
                    gram = np.array([salt], np.uint64)
                    for value in values[at : at + n]:
                        gram = mix(gram * np.uint64(0x2545F4914F6CDD1D) + value)
                    grams.append(int(gram[0] % np.uint64(quality.SIZE)))
        total = weights[quality.SIZE] + 20 * sum(weights[g] for g in grams) / max(1, len(grams))
        assert math.isclose(found[k], 1 / (1 + math.exp(-total)), rel_tol=1e-9)
