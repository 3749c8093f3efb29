"""Edge cases of the reports on small hand-built rows (all values made up for the tests)."""

from __future__ import annotations

import pytest

import builders

from peoplelens.functions.expressions import risk_segment
from peoplelens.operators import anomaly, governance, reports
from peoplelens.operators.evaluation import precision_at_k, roc_auc


def test_employee_without_cases_lands_in_top_band_unless_corrected(spark):
    people = builders.hris(spark, [{"EmployeeID": 1, "Attrition": "Yes"}, {"EmployeeID": 2, "Attrition": "No"}])
    bridge = builders.bridge(spark, [{"EmployeeID": 1, "Email": "a@x"}, {"EmployeeID": 2, "Email": "b@x"}])
    cases = builders.cases(spark, [{"Email": "a@x"}] * 2)
    default = {r["TicketBand"]: r["Employees"] for r in reports.ticket_vs_attrition(people, bridge, cases).collect()}
    fixed = {
        r["TicketBand"]: r["Employees"]
        for r in reports.ticket_vs_attrition(people, bridge, cases, missing_as_zero=True).collect()
    }
    assert default == {"1-3 tickets": 1, "8+ tickets": 1}
    assert fixed == {"1-3 tickets": 1, "0 tickets": 1}


def test_tenure_bands_and_promotion_boundary(spark):
    tenures = [0.5, 1.0, 2.0, 5.0, 10.0, None]
    people = builders.hris(
        spark,
        [{"EmployeeID": i, "TenureYears": t, "Department": "D", "YearsSinceLastPromotion": 3.0} for i, t in enumerate(tenures)],
    )
    bands = {r["TenureBand"]: r["Headcount"] for r in reports.turnover_by_tenure(people).collect()}
    assert bands == {"0-1 years": 1, "1-2 years": 1, "2-5 years": 1, "5-10 years": 1, "10+ years": 2}
    gap = reports.promotion_gap(people).first()
    assert gap["StagnantCount"] == 0 and gap["AvgYearsSincePromo"] == 3.0


def test_case_and_null_semantics_of_leavers_and_groups(spark):
    people = builders.hris(
        spark,
        [
            {"EmployeeID": 1, "Department": "Finance", "Attrition": "yes"},
            {"EmployeeID": 2, "Department": "Finance ", "Attrition": "Yes"},
            {"EmployeeID": 3, "Department": None, "Attrition": None},
        ],
    )
    rows = {r["Department"]: (r["Headcount"], r["Attritions"]) for r in reports.turnover_by_department(people).collect()}
    assert rows == {"Finance": (1, 0), "Finance ": (1, 1), None: (1, 0)}
    assert reports.turnover_by_department(people).schema["Attritions"].dataType.typeName() == "long"


def test_one_leaver_in_32_rounds_half_up(spark):
    people = builders.hris(
        spark, [{"EmployeeID": i, "Department": "D", "Attrition": "Yes" if i == 0 else "No"} for i in range(32)]
    )
    assert reports.turnover_by_department(people).first()["TurnoverRatePct"] == 3.13


def test_no_overtime_and_zero_salary_give_null_ratios(spark):
    people = builders.hris(
        spark,
        [{"EmployeeID": 1, "Department": "D", "AnnualSalary": 0, "OverTime": "No"},
         {"EmployeeID": 2, "Department": "D", "AnnualSalary": 50000, "OverTime": "No"}],
    )
    assert reports.overtime_by_department(people).first()["OvertimeAttritionPct"] is None
    comp = reports.compensation_by_department(people).first()
    assert comp["SalaryRangePct"] is None and comp["AvgSalary"] == 25000.0


def test_segments_are_right_closed(spark):
    df = spark.createDataFrame([(0.0,), (0.33,), (0.66,), (1.0,), (None,), (1.5,)], "s double")
    got = [r[0] for r in df.select(risk_segment("s")).collect()]
    assert got == [None, "Low", "Medium", "High", None, None]


def test_zscores_need_two_departments_with_spread(spark):
    one = spark.createDataFrame([("A", 5, 0.4, 2.0, 3.0, 1)], "Department string, Headcount long, AttritionRate double, AvgEngagement double, AvgTickets double, HighRiskCount long")
    flags = anomaly.anomaly_flags(one).first()
    assert flags["AttritionRate_z"] is None and flags["AnomalyFlag"] is False
    same = spark.createDataFrame(
        [("A", 5, 0.4, 2.0, 3.0, 1), ("B", 5, 0.4, 2.0, 3.0, 1)],
        "Department string, Headcount long, AttritionRate double, AvgEngagement double, AvgTickets double, HighRiskCount long",
    )
    assert all(r["AnomalyFlag"] is False for r in anomaly.anomaly_flags(same).collect())


def test_known_department_zscores(spark):
    # Made up: two departments at one value and one three spreads above, so each z-score is 2 / sqrt(3).
    rows = [("Care", 50, 0.1, 2.5, 1.0, 0), ("Lab", 20, 0.1, 2.5, 1.0, 0), ("Yard", 10, 0.4, 2.5, 4.0, 0)]
    signals = spark.createDataFrame(rows, "Department string, Headcount long, AttritionRate double, AvgEngagement double, AvgTickets double, HighRiskCount long")
    got = {r["Department"]: r for r in anomaly.anomaly_flags(signals).collect()}
    assert got["Yard"]["AttritionRate_z"] == pytest.approx(2 / 3**0.5)
    assert got["Yard"]["AvgTickets_z"] == pytest.approx(2 / 3**0.5)
    assert [d for d, r in got.items() if r["AnomalyFlag"]] == ["Yard"]
    alert = anomaly.anomaly_alerts(anomaly.anomaly_flags(signals)).first()
    assert alert["message"] == "*** ALERT: Yard — attrition 40.0% ***"


def test_small_groups_are_withheld(spark):
    people = builders.hris(
        spark, [{"EmployeeID": i, "Department": "Four" if i < 4 else "Five", "EngagementScore": 3} for i in range(9)]
    )
    kept = [r["Department"] for r in governance.tier1_view(people).collect()]
    assert kept == ["Five"]
    assert not governance.RESTRICTED_COLUMNS & set(governance.tier1_view(people).columns)


def test_ranking_metrics_with_heavy_ties(spark):
    # One score shared by most rows: the tie is split by id, not by task.
    rows = [(i, 0.5, 1 if i % 3 == 0 else 0) for i in range(1, 301)] + [(1000 + i, 0.9, 1) for i in range(20)]
    df = spark.createDataFrame(rows, "EmployeeID long, AttritionRiskScore double, Label int")
    k = int(0.15 * len(rows))
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))[:k]
    p = precision_at_k(df).first()
    assert p["K"] == k and abs(p["Precision"] - sum(r[2] for r in ordered) / k) < 1e-12
    pos = [r[1] for r in rows if r[2] == 1]
    neg = [r[1] for r in rows if r[2] == 0]
    want = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    assert abs(roc_auc(df).first()["AUC"] - want) < 1e-12
    tiny = df.limit(6)
    assert precision_at_k(tiny).first()["Precision"] is None


def test_period_headcount_excludes_contractors_and_broken_spells(spark):
    import datetime as dt

    from peoplelens.operators import periods

    d = dt.date
    spells = spark.createDataFrame(
        [(1, "Employee", d(2024, 1, 1), None, None, None),
         (2, "Contractor", d(2024, 1, 1), None, None, None),
         (3, "Employee", d(2025, 3, 1), d(2025, 1, 1), "Voluntary", True),
         (4, "Employee", d(2024, 5, 1), d(2025, 6, 30), "Voluntary", True),
         (5, None, d(2024, 1, 1), None, None, None)],
        "EmployeeID long, WorkerType string, HireDate date, SeparationDate date, SeparationType string, Regretted boolean",
    )
    cal = spark.createDataFrame([(1, "year", d(2025, 1, 1), d(2025, 12, 31))], "PeriodID long, PeriodType string, PeriodStart date, PeriodEnd date")
    assert periods.period_headcount(spells, cal).first()["Headcount"] == 1
    t = periods.period_turnover(spells, cal).first()
    assert (t["Opening"], t["Closing"], t["Separations"], t["Regretted"]) == (2, 1, 1, 1)
    assert t["TurnoverRate"] == 1 / 1.5
