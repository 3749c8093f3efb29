"""Restricted tables, analysts' reports, groups that can't be worked out, calibrated scores and reports over time."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pandas as pd
import pytest
from builders import frame, hris
from conftest import check_against_sql
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from peoplelens.functions.similarity import token_ratio
from peoplelens.operators import calibration, dashboard, proposals, suppression
from peoplelens.plans import jobs, pipeline
from peoplelens.schemas import TABLES
from peoplelens.session import shared_dir
from peoplelens.sources.extracts import csv_sink, csv_source, read_table
from peoplelens.sources.tables import read_stored


@pytest.mark.parametrize("which", ["medium", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.mailbox_corrections, proposals.MAILBOX_CORRECTIONS_SQL),
        (pipeline.publish_report, pipeline.DEPARTMENT_SUMMARY_SQL),
    ],
)
def test_report_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    check_against_sql(job(spark, folder), folder, sql)


def test_the_scorecard_broadcasts_no_people(spark, medium):
    report = jobs.department_scorecard(spark, medium)
    report.collect()
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [EmployeeID" in plan and "SortMergeJoin [Email" in plan
    assert "BroadcastHashJoin [EmployeeID" not in plan and "BroadcastHashJoin [Email" not in plan


def test_tables_about_individuals_lie_apart(spark, small):
    pipeline.integrate_and_validate(spark, small)
    scored = hris(spark, [{"EmployeeID": 1, "AnnualSalary": 1000}]).selectExpr("*", "0.9D AS AttritionRiskScore", "'High' AS RiskSegment")
    flags = spark.createDataFrame([], "Department string, AnomalyFlag int, IsAnomaly boolean, Flag boolean")
    try:
        pipeline.publish_executive_report(scored, flags)
    except AnalysisException:  # the flags' columns don't matter here; the roster is stored before they are read
        pass
    general, partners = (set(os.listdir(shared_dir(spark, part))) for part in ("tables", "hr_partners"))
    assert {"data_quality_report", "high_risk_roster"} <= partners
    assert not {"data_quality_report", "high_risk_roster"} & general and "validation_summary" in general


def test_analysts_report_is_stored_and_written_alike(spark, small, tmp_path):
    sql = "SELECT HireSource, count(*) AS n, max(HireDate) AS latest FROM ats_export GROUP BY HireSource"
    stored = pipeline.publish_report(spark, small, sql, "by_source", str(tmp_path))
    rows = sorted(map(tuple, stored.collect()), key=str)
    assert len(glob.glob(f"{tmp_path}/by_source/*.csv")) == 1
    assert sorted(map(tuple, csv_source(spark, f"{tmp_path}/by_source", stored.schema).collect()), key=str) == rows
    for wrong in ("SELECT nothing FROM ats_export", "SELECT assert_true(HireSource IS NULL) AS n FROM ats_export"):
        with pytest.raises(PySparkException):
            pipeline.publish_report(spark, small, wrong, "by_source", str(tmp_path))
    assert sorted(map(tuple, read_stored(spark, "by_source").collect()), key=str) == rows
    assert sorted(map(tuple, csv_source(spark, f"{tmp_path}/by_source", stored.schema).collect()), key=str) == rows


def test_report_lies_in_the_folder_of_the_callers_session(spark, small, tmp_path):
    own = spark.newSession()
    own._jsparkSession.sessionState().conf().setConfString("spark.checkpoint.dir", str(tmp_path))
    assert pipeline.publish_report(own, small).count() > 0 and (tmp_path / "peoplelens" / "tables" / "dept_summary_sql").is_dir()


def test_extracts_without_line_breaks_are_read_in_parts(spark, tmp_path):
    rows = spark.range(60_000).selectExpr("id", "repeat('x, \"y\" ', 5) AS text")
    csv_sink(rows.coalesce(1), str(tmp_path / "a"))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500000")
    try:
        parts = csv_source(spark, str(tmp_path / "a"), rows.schema, line_breaks=False)
        whole = csv_source(spark, str(tmp_path / "a"), rows.schema)
        assert parts.rdd.getNumPartitions() > whole.rdd.getNumPartitions() == 1
        assert parts.exceptAll(rows).isEmpty() and parts.count() == whole.count() == 60_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def rank(rows: list[list[int]]) -> int:
    rows, done = [[Fraction(x) for x in r] for r in rows], 0
    for c in range(len(rows[0]) if rows else 0):
        pivot = next((r for r in range(done, len(rows)) if rows[r][c]), None)
        if pivot is None:
            continue
        rows[done], rows[pivot] = rows[pivot], rows[done]
        for r in range(done + 1, len(rows)):
            share = rows[r][c] / rows[done][c]
            rows[r] = [x - share * y for x, y in zip(rows[r], rows[done])]
        done += 1
    return done


@pytest.mark.parametrize("seed", range(4))
def test_no_withheld_group_follows_from_those_shown(spark, seed):
    dice = random.Random(seed)
    staff = [{"EmployeeID": k, "Department": dice.choice(["A", "A", "A", "B", "B", None, "C"]), "TenureYears": dice.choice([0.5, 2.0, 2.0, 4.0, 9.0]), "Attrition": dice.choice(["Yes", "No", None])} for k in range(dice.choice([6, 30, 70]))]
    data = hris(spark, staff)
    shown = {(r.GroupedBy, r.Department, r.TenureBand): r.Headcount for r in suppression.complementary_suppression(data).collect()}
    people = data.select("EmployeeID", "Department", suppression.tenure_band().alias("band")).collect()
    groups: dict[tuple, Counter] = defaultdict(Counter)
    for p in people:
        for name in (("company", None, None), ("department", p.Department, None), ("tenure", None, p.band), ("both", p.Department, p.band)):
            groups[name][p.Department, p.band] += 1
    cells = sorted({(p.Department, p.band) for p in people}, key=str)
    vector = {g: [int(c in own) for c in cells] for g, own in groups.items()}
    size = {g: sum(own.values()) for g, own in groups.items()}
    follows = lambda given: any(rank(given + [vector[g]]) == rank(given) for g in groups if size[g] < 5) if given else False
    levels = ["company", "department", "tenure", "both"]
    given, want = [], {}
    for g in sorted((g for g in groups if size[g] >= 5), key=lambda g: (-size[g], levels.index(g[0]), g[1] is not None, g[1] or "", g[2] is not None, g[2] or "")):
        if not follows([*given, vector[g]]):
            given.append(vector[g])
            want[g] = size[g]
    assert shown == want


@pytest.mark.parametrize("seed", range(2))
def test_the_cube_equals_separate_queries_and_gives_no_small_slice_away(spark, seed):
    dice = random.Random(seed)
    staff = [{"EmployeeID": k, "Department": dice.choice(["A", "A", "B", None]), "WorkMode": dice.choice(["Remote", "Office", "Office"]), "TenureYears": dice.choice([0.5, 2.0, 2.0, 9.0]), "Attrition": dice.choice(["Yes", "No"])} for k in range(90)]
    score = (F.col("EmployeeID") % 10) / 10
    scored = hris(spark, staff).withColumn("AttritionRiskScore", score).withColumn("RiskSegment", F.when(score > 0.6, "High").otherwise("Low"))
    by = ["Department", "TenureBand", "WorkMode"]
    shown = {(r.GroupedBy, *(r[c] for c in by)): (r.Headcount, r.HighRiskCount, round(r.AttritionRate, 9), round(r.AvgRiskScore, 9)) for r in dashboard.dashboard_cube(scored).collect()}
    banded = scored.withColumn("TenureBand", suppression.tenure_band()).cache()
    people = banded.select(*by).collect()
    cells = sorted({tuple(p) for p in people}, key=str)
    vectors, sizes = {}, {}
    for kept in range(8):
        some = [c for k, c in enumerate(by) if kept >> k & 1]
        for r in dashboard.dashboard_measures(banded, by=tuple(some)).collect():
            name = (", ".join(some), *(r[c] if c in some else None for c in by))
            vectors[name] = [int(all(c not in some or cell[k] == r[c] for k, c in enumerate(by))) for cell in cells]
            sizes[name] = r.Headcount
            assert name not in shown or shown[name] == (r.Headcount, r.HighRiskCount, round(r.AttritionRate, 9), round(r.AvgRiskScore, 9))
    assert ("", None, None, None) in shown and set(shown) <= set(sizes) and any(n < 5 for n in sizes.values())
    given = [[Fraction(x) for x in vectors[name]] for name in shown]
    known = rank([list(v) for v in given])
    for name, n in sizes.items():
        follows = rank([list(v) for v in given] + [[Fraction(x) for x in vectors[name]]]) == known
        assert n >= 5 or not follows
    assert dashboard.dashboard_cube(scored.limit(0)).count() == 0


def test_a_single_small_department_hides_another(spark):
    staff = [{"EmployeeID": k, "Department": d, "TenureYears": 2.0} for k, d in enumerate("A" * 9 + "B" * 7 + "C" * 3)]
    shown = {(r.GroupedBy, r.Department) for r in suppression.complementary_suppression(hris(spark, staff)).collect()}
    assert ("company", None) in shown and ("department", "A") in shown and not {d for _, d in shown} & {"B", "C"}
    assert suppression.complementary_suppression(hris(spark, [])).count() == 0


def calibrated(points: list[tuple[float, float]]) -> dict[float, float]:
    """Least-squares never-falling values by pooling neighbours that fall; made for small lists."""
    by_score = defaultdict(list)
    for x, y in points:
        by_score[x].append(y)
    pools: list[list] = []
    for x in sorted(by_score):
        pools.append([sum(by_score[x]), len(by_score[x]), [x]])
        while len(pools) > 1 and pools[-2][0] / pools[-2][1] >= pools[-1][0] / pools[-1][1]:
            y, n, xs = pools.pop()
            pools[-1] = [pools[-1][0] + y, pools[-1][1] + n, pools[-1][2] + xs]
    return {x: y / n for y, n, xs in pools for x in xs}


def test_probabilities_follow_what_happened(spark):
    dice = random.Random(3)
    first, last = dt.date(2025, 12, 31), dt.date(2026, 12, 31)
    history, spells, points = [], [], []
    for k in range(300):
        x, left = round(dice.random(), 1) or 0.1, dice.random() < 0.4
        history += [{"EmployeeID": k, "RunDate": first, "AttritionRiskScore": x}, {"EmployeeID": k, "RunDate": last, "AttritionRiskScore": round(dice.uniform(0.01, 1), 4)}]
        spells.append({"EmployeeID": k, "WorkerType": "Employee", "HireDate": dt.date(2020, 1, 1), "SeparationDate": dt.date(2026, 3, 1) if left else None, "SeparationType": "Voluntary" if left else None})
        points.append((x, float(left)))
    table = lambda name, rows: frame(spark, TABLES[name], rows)
    found = calibration.calibrated_risk(table("score_history", history), table("employment", spells)).collect()
    curve = calibrated(points)
    xs = sorted(curve)
    assert len(found) == sum(1 for s in spells if not s["SeparationDate"])
    for r in found:
        x = min(max(r.AttritionRiskScore, xs[0]), xs[-1])
        a, b = max(v for v in xs if v <= x), min(v for v in xs if v >= x)
        want = curve[a] if a == b else curve[a] + (curve[b] - curve[a]) * (x - a) / (b - a)
        assert r.ResignationProbability == pytest.approx(want)
    early = calibration.calibrated_risk(table("score_history", history), table("employment", spells), as_of="2026-01-31").collect()
    assert len(early) == 300 and {r.ResignationProbability for r in early} == {None}


def proposed(people: list[tuple[int, str]], records: list[tuple[int, str]]) -> set[tuple[int, int]]:
    """All pairs in order of their score and ids, each accepted if both sides are free."""
    plain = lambda name: " ".join((name or "").lower().split())
    scored = [(-token_ratio(plain(x), plain(y)), a, b) for a, x in people for b, y in records]
    used_a, used_b, out = set(), set(), set()
    for less, a, b in sorted(s for s in scored if s[0] <= -0.75):
        if a not in used_a and b not in used_b:
            used_a.add(a), used_b.add(b), out.add((a, b))
    return out


@pytest.mark.parametrize("seed", range(3))
def test_proposed_records_equal_a_greedy_pairing(spark, monkeypatch, seed):
    monkeypatch.setattr(proposals, "BLOCK", 20)
    dice = random.Random(seed)
    first, last = ["Ann", "Anna", "Hanna", "Jo", "Joe", "Li", "Émile", "Иван"], ["Lee", "Leeds", "Li", "Smith", "Smyth", "Петров"]
    name = lambda: dice.choice([None, " "] + [f"{dice.choice(first)} {dice.choice(last)}" for _ in range(20)] + [f" {dice.choice(first).upper()}  {dice.choice(last)}"] * 4)
    people, records = [(k, name() or "") for k in range(45)], [(k, name()) for k in range(500, 540)]
    bridge = frame(spark, TABLES["id_bridge"], [{"EmployeeID": k, "TrueName": n, "CandidateID": None if k % 2 else k + 9000} for k, n in people] + [{"EmployeeID": 99, "TrueName": "Ann Lee", "CandidateID": 700}])
    ats = frame(spark, TABLES["ats_export"], [{"CandidateID": k, "CandidateName": n} for k, n in records] + [{"CandidateID": 700, "CandidateName": "Ann Lee"}])
    staff = hris(spark, [{"EmployeeID": k} for k in [*range(45), 99]])
    found = proposals.identity_candidates(staff, bridge, ats).collect()
    assert {(r.EmployeeID, r.CandidateID) for r in found} == proposed(people, records) and len(found) > 10


def test_no_similar_pair_is_ruled_out():
    dice = random.Random(7)
    names = pd.Series(["".join(dice.choice("abc ") for _ in range(dice.randint(1, 14))) for _ in range(150)])
    pairs = set(zip(*(x.tolist() for x in proposals.maybe_similar(names, names, 0.75))))
    assert {(a, b) for a, x in enumerate(names) for b, y in enumerate(names) if token_ratio(x, y) >= 0.75} <= pairs


def test_names_with_the_same_letters_in_another_order_are_ruled_out():
    dice = random.Random(3)
    names = pd.Series(["".join(dice.sample("abcdefg", 7)) for _ in range(150)])
    assert 150 <= len(proposals.maybe_similar(names, names, 0.75)[0]) < 1000


def test_long_names_and_other_scripts_are_compared_too():
    names = pd.Series(["иван петров", "Émile".lower(), "ana maria " * 8, "ana maria " * 7 + "lee", "x"])
    pairs = set(zip(*(x.tolist() for x in proposals.maybe_similar(names, names, 0.75))))
    assert pairs >= {(k, k) for k in range(5)} | {(2, 3), (3, 2)}
