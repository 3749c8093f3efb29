"""Document operators against brute force on small made-up texts, with odd rows."""

from __future__ import annotations

import base64
import datetime as dt
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from peoplelens.llm import components, decontaminate, language, language_model, licenses, near_duplicates, neighbours, pseudonyms, quality

WORDS = "the of and to in is that it was for on are with as his they at be this from".split()
SCHEMA = "doc_id bigint, text string, lang string, node string, id string"


def sentence(dice: random.Random, n: int, words: list[str] = WORDS) -> str:
    return " ".join(dice.choice(words) + dice.choice(["", "", "ing", "ed", "s"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Copies, edited copies, chains of edits, and rows without text."""
    dice = random.Random(5)
    out: list[str | None] = [None, "", " ", "one", "One", "one two", "x " * 9000]
    for _ in range(25):
        words = sentence(dice, dice.randint(20, 90)).split()
        out.append(" ".join(words))
        for _ in range(dice.randint(0, 7)):
            for _ in range(dice.choice([0, 1, 1, 2])):
                words[dice.randrange(len(words))] = f"w{dice.randrange(1000)}"
            out.append(" ".join(words).upper() if dice.random() < 0.2 else " ".join(words))
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names the operators use inside."""
    return spark.createDataFrame([(k, t, "en", "x", "y") for k, t in enumerate(texts)], SCHEMA)


def roots(n: int, links) -> list[int]:
    least = list(range(n))
    for _ in range(n):
        before = list(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
        if least == before:
            return least
    return least


def test_components_of_chains_stars_and_loops(spark):
    dice = random.Random(2)
    links = [(k, k + 1) for k in range(40)] + [(50, k) for k in range(51, 80)] + [(90, 90)] + [(dice.randrange(100, 160), dice.randrange(100, 160)) for _ in range(45)]
    found = dict(map(tuple, components.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert found == {k: r for k, r in enumerate(roots(160, links)) if k != r}


@pytest.mark.parametrize("shingle, percent", [(3, 85), (5, 80)])
def test_near_duplicates_are_all_links_and_no_others(docs, texts, shingle, percent):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[k : k + shingle]) for k in range(max(1, len(w) - shingle + 1))} if w else set())
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    found = {r.doc_id: (r.n_shingles, r.component) for r in near_duplicates.near_duplicates(docs, shingle=shingle, percent=percent).collect()}
    assert found == {k: (len(sets[k]), r) for k, r in enumerate(roots(len(sets), links))}


def test_near_duplicates_keep_every_column_and_rows_without_id(docs):
    more = docs.union(docs.limit(3)).union(docs.limit(1).withColumn("doc_id", F.lit(None).cast("bigint")))
    kept = near_duplicates.remove_near_duplicates(more)
    assert kept.columns == docs.columns and kept.filter("doc_id IS NULL").count() == 1
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_go_by_their_own_text_where_ids_repeat(spark):
    dice = random.Random(8)
    first, other, third = (sentence(dice, 60) for _ in range(3))
    rows = [(1, first), (2, first + " more"), (2, other), (3, third), (3, third), (3, third.upper())]
    kept = near_duplicates.remove_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(r.text.lower().removesuffix(" more") for r in kept) == sorted([first, other, third])


def test_contamination_covers_every_benchmark_window(spark, docs, texts):
    items = [(1, " ".join(texts[8].split()[3:20])), (2, "one two"), (3, None), (4, "!"), (5, texts[12]), (5, texts[12]), (None, texts[20])]
    found = {r.doc_id: r for r in decontaminate.contamination(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()}
    cut = lambda t: re.findall(r"[0-9a-z]+", (t or "").lower())
    for k, text in enumerate(texts):
        words, hit, names = cut(text), set(), set()
        for name, item in items:
            w = cut(item)
            size = min(10, len(w))
            for at in range(len(w) - size + 1 if w else 0):
                places = [p for p in range(len(words) - size + 1) if words[p : p + size] == w[at : at + size]]
                hit |= {p + q for p in places for q in range(size)}
                names |= {str(name)} if places and name else set()
        assert (found[k].n_words, found[k].n_hit, found[k]["items"]) == (len(words), len(hit), sorted(names))
    split = decontaminate.contamination(docs, spark.createDataFrame(items, "item_id bigint, text string"), block_bytes=100)
    assert {r.doc_id: r.n_hit for r in split.collect()} == {k: r.n_hit for k, r in found.items()}
    assert decontaminate.remove_contaminated(docs, spark.createDataFrame([], "item_id bigint, text string")).count() == len(texts)


@pytest.mark.parametrize("part, common", [(language_model.PART, language_model.COMMON), (300, 400)])
def test_language_model_follows_its_formula(monkeypatch, docs, texts, part, common):
    monkeypatch.setattr(language_model, "COMMON", common)
    scored = {r.doc_id: r for r in language_model.score_documents(docs, "doc_id % 3 != 0", prior=8.0, part=part).collect()}
    cut = [["<start>", *re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), "<end>"] for t in texts]
    count, runs = Counter(), Counter()
    for k, t in enumerate(cut):
        if k % 3:
            count.update(t)
            runs.update(tuple(t[a:b]) for b in range(1, len(t) + 1) for a in range(max(0, b - 3), b))
    total = sum(n for w, n in count.items() if w != "<start>")
    often = {w: n for w, n in count.items() if n * common > total or w == "<start>"}
    assert part != 300 or len(often) < len(count)
    own = lambda w: (count[w] + 1) / (total + len(count) - 1 + 1)

    def after_one(v, w):
        m = max(8.0, often.get(v, 0) ** language_model.GROWTH)
        return (runs[v, w] + m * own(w)) / (count[v] + m)

    def after_two(u, v, w):
        if v not in often:
            return (runs[u, v, w] + runs[v, w] + 8.0 * own(w)) / (runs[u, v] + count[v] + 8.0)
        m = max(8.0, (often.get(u, 0) * often[v] / total) ** language_model.GROWTH)
        return (runs[u, v, w] + m * after_one(v, w)) / (runs[u, v] + m)

    for k, t in enumerate(cut):
        row = scored[k]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(t) - 1, sum(count[w] > 0 for w in t[1:]), total)
        assert row.base_score == pytest.approx(sum(math.log10(own(w)) for w in t[1:]))
        want = math.log10(after_one(*t[:2])) + sum(math.log10(after_two(*t[a : a + 3])) for a in range(len(t) - 2))
        assert row.score == pytest.approx(want, abs=4e-4 * len(t))
    assert language_model.score_documents(docs.limit(0), "true").count() == 0


def test_language_model_scores_repeated_rows_one_by_one(docs, texts):
    scored = language_model.score_documents(docs.union(docs), "doc_id % 3 != 0").collect()
    assert Counter((r.doc_id, r.n_tokens) for r in scored) == {(k, len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) + 1): 2 for k, t in enumerate(texts)}


def test_segmentations_are_summed_exactly():
    pieces = language.vocabulary(language.vocabulary_path())
    p = np.random.default_rng(0).dirichlet(np.ones(len(pieces)))
    model = language.LanguageModel(["a"], pieces, np.log(p)[:, None])
    known = dict(zip(pieces.tolist(), np.log(p)))
    with open(language.vocabulary_path(), "rb") as lines:
        whole = {base64.b64decode(line.split()[0]) for line in lines} | {bytes([b]) for b in range(256)}
    letters = [x for x in whole if re.fullmatch(rb" ?[A-Za-z\x80-\xff]*", x)]
    assert len(pieces) == len(letters) and max(map(len, letters)) > 8

    def total(word: str) -> float:
        data, ahead = b" " + word.encode(), [0.0]
        for end in range(1, len(data) + 1):
            ways = [ahead[end - n] + known[int(language.piece_numbers([piece])[0])] for n in range(1, end + 1) if (piece := data[end - n : end]) in whole]
            ahead.append(float(np.logaddexp.reduce(ways)))
        return ahead[-1]

    texts = ["the cat", "x" * 200, "über", "", "international responsibilities", "возможность действительно", "ありがとうございます" * 9, "\U000e0001" * 60]
    assert model.log_likelihood(pa.array(texts))[:, 0] == pytest.approx([sum(map(total, t.split())) for t in texts])


def test_languages_of_unseen_documents(spark):
    dice = random.Random(1)
    rows = [(k, sentence(dice, 30, words), lang) for k, (lang, words) in enumerate([("en", WORDS), ("de", "der und nicht ein zu mit auf für ist über".split())] * 60)]
    rows += [(900, None, "en"), (901, "12 %%", None), (902, "", "de")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.learn_languages(docs.filter("doc_id < 80"))
    found = {r[0]: r[1] for r in docs.select("doc_id", language.identify(F.col("text"), model, spark)).collect()}
    assert all(found[k].language == lang for k, _, lang in rows if 80 <= k < 900)
    assert all(found[k].language == "und" and found[k].score == 0 for k in (900, 901, 902))
    nothing = language.learn_languages(docs.limit(0))
    assert docs.select(language.identify(F.col("text"), nothing, spark).alias("x")).filter("x.language != 'und'").count() == 0


def test_quality_of_unseen_documents(spark):
    dice = random.Random(4)
    rows = [(k, t if good else t.upper().replace(" ", "!! "), good) for k in range(300) for t, good in [(sentence(dice, 25), k % 3 != 0)]]
    rows = [(k, t, int(good)) for k, t, good in rows] + [(900, None, None), (901, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    weights = quality.learn_quality(docs.filter("doc_id < 200"))
    found = {r[0]: r[1] for r in docs.select("doc_id", quality.quality(F.col("text"), weights, spark)).collect()}
    assert all((found[k] >= 0.5) == bool(good) for k, _, good in rows if 200 <= k < 900)
    assert 0 <= found[900] == found[901] <= 1
    assert not quality.learn_quality(docs.limit(0)).any()


def test_license_rules_prefer_the_wider_finding(spark):
    texts = ["Released under the MIT\n# License. See GPL v3!", "GNU General Public License, version 3; the Apache-License", "mitlicense", None, "x " * 5000 + "CC BY"]
    rows = licenses.license_report(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == ["gpl-3.0,mit", "apache,gpl,gpl-3.0", "", "", "cc-by"]
    assert [[p.word for p in r.phrases] for r in rows] == [[3], [0, 7], [], [], [5000]]
    assert [r.confidence for r in rows] == [1.0, 0.8, 0.0, 0.0, 0.6]


def test_pseudonyms_keep_format_validity_and_links(spark):
    key = b"k" * 32
    # invented values: a test card number, a made-up account and dates
    new, kinds = pseudonyms.replace("4111 1111 1111 1111 4111111111111111 4111111111111112 29.02.1980 1980-02-29 31.02.1980 DE89370400440532013000 10.1.2.3 a.b1@mail.example", key)
    card, again, bad, day, iso, none, iban, ip, mail = new[:19], *new[20:].split(" ")
    assert kinds == ["card", "card", "date", "date", "iban", "ip", "email"]
    assert card.replace(" ", "") == again != "4111111111111111" and pseudonyms.luhn(again[:-1]) == int(again[-1])
    assert bad == "4111111111111112" and none == "31.02.1980"
    assert dt.date.fromisoformat(iso) == dt.datetime.strptime(day, "%d.%m.%Y").date() != dt.date(1980, 2, 29)
    assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1 and iban[:2] == "DE"
    assert re.fullmatch(r"(\d{1,3}\.){3}\d{1,3}", ip) and re.fullmatch(r"[a-z]\.[a-z]\d@mail\.example", mail)
    assert sorted(pseudonyms.permute(k, 10, 7, key, "x") for k in range(70)) == list(range(70))
    rows = spark.createDataFrame([(None,), ("",), ("nothing here",)], "text string").select(pseudonyms.pseudonymise(F.col("text"), key).alias("x")).collect()
    assert [(r.x.text, r.x.kinds) for r in rows] == [(None, []), ("", []), ("nothing here", [])]


@pytest.mark.parametrize("account", ["AT61 1904 3002 3457 3201", "BE68 5390 0754 7034", "ES91 2100 0418 4502 0005 1332", "DE89 3704 0044 0532 0130 00", "SE4550000000058398257466"])
@pytest.mark.parametrize("after", ["", " BIC", " EUR", " 12", " IBAN", " KONTONUMMER", " BKAUATWW", " Bank", ", EUR"])
def test_account_numbers_end_where_their_country_says(account, after):
    # the published example numbers of each country, with made-up words after them
    alone, _ = pseudonyms.replace(account, b"k")
    assert alone != account and pseudonyms.replace(f"to {account}{after}", b"k") == (f"to {alone}{after}", ["iban"])


def test_values_beside_an_account_number_are_found():
    # a test card number and example account numbers
    card, account = "4111 1111 1111 1111", "AT61 1904 3002 3457 3201"
    assert pseudonyms.replace(f"{account} {card}", b"k")[1] == ["iban", "card"]
    assert pseudonyms.replace(f"ID12 3456 7890 {account}", b"k")[1] == ["iban"]
    wrong = "AT61 1904 3002 3457 3202 BIC"
    assert pseudonyms.replace(wrong, b"k") == (wrong, [])


def test_nearest_vectors_find_brute_forces_neighbours(spark):
    dice = np.random.default_rng(3)
    vectors = dice.standard_normal((600, 12)).round(3)
    vectors[100:140] = vectors[100]  # a common vector
    rows = [(k, v.tolist(), 0) for k, v in enumerate(vectors)] + [(700, None, 0), (720, [0.0] * 12, 0), (740, [float("nan")] * 12, 0), (760, [1.0, None] * 6, 0), (780, [1.0], 0)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, cell int"), "vec_id % 20 = 0", k=10).collect()
    scores, hits = vectors @ vectors.T, 0
    for query in range(0, 600, 20):
        want = [k for k in np.lexsort((np.arange(600), -scores[query].round(9))) if k != query][:10]
        mine = sorted((r.rank, r.id, r.score) for r in found if r.query == query)
        assert [r for r, _, _ in mine] == list(range(1, 11)) and all(s == pytest.approx(scores[query, k]) for _, k, s in mine)
        hits += len({k for _, k, _ in mine} & set(want))
    assert hits >= 0.95 * 300 and len(found) == 300
    assert neighbours.nearest(spark.createDataFrame([], "vec_id bigint, embedding array<double>"), "true").count() == 0


def test_nearest_vectors_across_partitions_and_blocks_of_queries(spark):
    """Partitions of about 150 vectors, each searched for blocks of some 40 queries."""
    vectors = np.random.default_rng(3).standard_normal((2400, 12))
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), "vec_id % 4 = 0", k=10, cell_size=150, block_size=40).collect()
    scores = vectors[::4] @ vectors.T
    scores[np.arange(600), np.arange(0, 2400, 4)] = -np.inf
    true = {(4 * q, int(v)) for q, best in enumerate(np.argsort(-scores, axis=1)[:, :10]) for v in best}
    assert len(found) == len(true) == len({(r["query"], r.id) for r in found})
    assert len(true & {(r["query"], r.id) for r in found}) >= 0.95 * len(true)
    assert all(abs(r.score - scores[r["query"] // 4, r.id]) < 1e-9 for r in found)
