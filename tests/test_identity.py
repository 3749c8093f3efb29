"""Identity matching and keys: known name pairs, the similarity against difflib, email rules."""

from __future__ import annotations

from difflib import SequenceMatcher
from fractions import Fraction

import builders
import pytest

from peoplelens.functions.similarity import name_similarity, token_ratio
from peoplelens.operators import identity, integration
from peoplelens.plans import jobs

# Made-up pairs, each for one case, with the ratio worked out by hand.
KNOWN_PAIRS = [
    ("Anabel", "Anne", Fraction(6, 10), "OK"),  # exactly at the limit
    ("Anabell", "Anne", Fraction(6, 11), "REVIEW"),  # just below it
    ("Ottto", "Otto", Fraction(8, 9), "OK"),  # a repeated letter
    ("Nora", "Aron", Fraction(2, 8), "REVIEW"),  # the letters in reverse
    ("Ivo", "Ulf", Fraction(0), "REVIEW"),  # nothing in common
]


@pytest.mark.parametrize("true,nick,score,status", KNOWN_PAIRS)
def test_known_nickname_scores(spark, true, nick, score, status):
    # Made-up people for the test.
    people = builders.hris(spark, [{"EmployeeID": 1}])
    bridge = builders.bridge(spark, [{"EmployeeID": 1, "CandidateID": 11, "TrueName": f"{true} Lee"}])
    ats = builders.ats(spark, [{"CandidateID": 11, "CandidateName": f"{nick} Lee", "Department": "X"}])
    row = integration.matched_sources(people, bridge, ats).first()
    assert row["NameMatchScore"] == pytest.approx(float(score), abs=1e-15)
    assert row["MatchStatus"] == status


def test_ratio_is_asymmetric_and_handles_blanks():
    assert token_ratio("tide", "diet") == 0.25
    assert token_ratio("diet", "tide") == 0.5
    assert token_ratio("abcde", "abcxy") == 0.6
    assert name_similarity(None, "Ann") == 0.0
    assert name_similarity("   ", "Ann") == 0.0
    assert name_similarity("  ANN   Lee", "ann") == 1.0
    assert name_similarity("Dr. Ann Lee", "Ann Lee") == token_ratio("dr.", "ann")


def test_missing_tracker_record_scores_zero_and_is_kept(spark):
    people = builders.hris(spark, [{"EmployeeID": 1}, {"EmployeeID": 2}])
    bridge = builders.bridge(spark, [{"EmployeeID": 1, "CandidateID": None, "TrueName": "Ann Lee"}])
    ats = builders.ats(spark, [])
    rows = {r["EmployeeID"]: r for r in integration.matched_sources(people, bridge, ats).collect()}
    assert set(rows) == {1, 2}
    assert all(r["NameMatchScore"] == 0.0 and r["MatchStatus"] == "REVIEW" for r in rows.values())


def test_name_match_equals_difflib_on_every_row(spark, odd):
    h, b, a = jobs.extracts(spark, odd, "hris_export", "id_bridge", "ats_export")
    rows = integration.matched_sources(h, b, a).select("TrueName", "CandidateName", "NameMatchScore").collect()
    assert len(rows) == h.count()
    for r in rows:
        ta = r["TrueName"].lower().split() if r["TrueName"] else []
        tb = r["CandidateName"].lower().split() if r["CandidateName"] else []
        want = SequenceMatcher(None, ta[0], tb[0], autojunk=False).ratio() if ta and tb else 0.0
        assert r["NameMatchScore"] == want


def test_review_rows_stay_in_the_main_table(spark, medium):
    h, b, a, c = jobs.extracts(spark, medium, "hris_export", "id_bridge", "ats_export", "case_log")
    ready = integration.analytics_ready(h, b, a, c)
    assert ready.count() == h.count() == ready.select("EmployeeID").distinct().count()
    assert len(ready.columns) == 23
    assert not {"TrueName", "CandidateName", "Email"} & set(ready.columns)
    matched = integration.matched_sources(h, b, a)
    report = integration.data_quality_report(matched)
    flagged = ready.where("MatchStatus = 'REVIEW'").count()
    assert report.count() == flagged > 0
    summary = integration.validation_summary(matched).first()
    assert summary["Total"] == summary["Passed"] + summary["Flagged"] == h.count()
    assert summary["Flagged"] == flagged
    assert summary["PassRate"] == summary["Passed"] / summary["Total"]


@pytest.mark.parametrize(
    "name,key",
    [
        ("Dr. Ann O'Neil", "dr.oneil@company.com"),
        ("Cher", "cher@company.com"),
        ("123", None),
        ("Zoé Ran", "zo.ran@company.com"),
        ("Ed O'Nil", "ed.onil@company.com"),
        ("  Mary   Ann  Smith-Jones ", "mary.smithjones@company.com"),
        ("Жанна Петрова", None),
    ],
)
def test_email_key_rule(spark, name, key):
    # Made-up names for the test.
    df = builders.bridge(spark, [{"EmployeeID": 1, "TrueName": name}])
    assert identity.email_key(df).first()["EmailKey"] == key


def test_namesakes_share_cases_without_extra_rows(spark):
    people = builders.hris(spark, [{"EmployeeID": 1, "Attrition": "No"}, {"EmployeeID": 2, "Attrition": "Yes"}])
    bridge = builders.bridge(
        spark,
        [
            {"EmployeeID": 1, "TrueName": "Ann Lee", "Email": "ann.lee@company.com"},
            {"EmployeeID": 2, "TrueName": "Ann Lee", "Email": "ann.lee@company.com"},
        ],
    )
    cases = builders.cases(
        spark,
        [{"Email": "ann.lee@company.com", "TicketCategory": "Pay", "DaysToResolve": 3, "Escalated": 1}] * 3
        + [{"Email": "Ann.Lee@company.com", "TicketCategory": "Pay"}],
    )
    got = {r["EmployeeID"]: r["TicketCount"] for r in integration.tickets_per_employee(cases, bridge).collect()}
    assert got == {1: 3, 2: 3}
    attached = integration.attach_tickets(people, bridge, cases).collect()
    assert len(attached) == 2
    assert all(r["EscalatedTickets"] == 3 and r["AvgResolveDays"] == 3.0 for r in attached)
    audit = identity.shared_email_audit(bridge, cases).collect()
    assert [(r["Email"], r["Employees"], r["Cases"]) for r in audit] == [("ann.lee@company.com", 2, 3)]
    unmatched = identity.unmatched_cases_report(cases, bridge).collect()
    assert [(r["Email"], r["Cases"]) for r in unmatched] == [("Ann.Lee@company.com", 1)]
