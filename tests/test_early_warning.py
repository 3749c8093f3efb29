"""Cases before resignations, alerts on mailboxes whose cases pile up, and department figures kept up to date."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from builders import bridge, cases, frame, hris
from conftest import check_against_sql, rows_equal
from pyspark.sql import functions as F

from peoplelens.operators import forewarning, history, reports, rolling
from peoplelens.plans import jobs
from peoplelens.schemas import CASE_LOG, EMPLOYMENT
from peoplelens.streaming import surges


@pytest.mark.parametrize("which", ["small", "medium", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.cases_before_resignation, forewarning.CASES_BEFORE_RESIGNATION_SQL),
        (surges.case_surge_alerts, surges.CASE_SURGE_ALERTS_SQL),
    ],
)
def test_report_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    check_against_sql(job(spark, folder), folder, sql)


def test_leavers_are_compared_with_those_who_stay(spark):
    day = dt.date
    spells = [
        {"EmployeeID": 1, "WorkerType": "Employee", "HireDate": day(2020, 1, 1), "SeparationDate": day(2026, 7, 1), "SeparationType": "Voluntary"},
        {"EmployeeID": 2, "WorkerType": "Employee", "HireDate": day(2020, 1, 1)},
        {"EmployeeID": 3, "WorkerType": "Employee", "HireDate": day(2025, 7, 6)},  # exactly 360 days by 1 July
        {"EmployeeID": 4, "WorkerType": "Employee", "HireDate": day(2025, 7, 7)},
    ]
    people = [{"EmployeeID": k, "Email": f"p{k}@company.com"} for k in (1, 2, 4)]
    opened = [(1, dt.datetime(2026, 6, 30, 12)), (2, dt.datetime(2026, 6, 1)), (2, dt.datetime(2026, 6, 2)), (2, dt.datetime(2026, 5, 31)), (4, dt.datetime(2026, 6, 9))]
    filed = [{"Email": f"p{k}@company.com", "OpenedAt": at} for k, at in opened]
    find = lambda e, c: [tuple(r) for r in forewarning.cases_before_resignation(frame(spark, EMPLOYMENT, e), bridge(spark, people), cases(spark, c)).orderBy("WindowNumber").collect()]
    got = find(spells, filed * 2)
    assert got[:3] == [(1, 1, 1.0, 0.5), (2, 1, 0.0, 0.5), (3, 1, 0.0, 0.0)] and len(got) == 12
    assert find([], filed) == find(spells[1:], []) == [(w, 0, None, None) for w in range(1, 13)]
    assert find(spells[:1], filed)[0] == (1, 1, 1.0, None)


def test_surges_come_out_alike_in_any_order_and_after_a_stop(spark, tmp_path):
    dice, start = random.Random(5), dt.datetime(2026, 1, 1)
    rows = [{"Email": dice.choice(["a@x.org", "A@x.org", "busy@x.org", "busy@x.org", None]), "OpenedAt": start + dt.timedelta(days=dice.randrange(400))} for _ in range(150)]
    rows += [{"Email": "edge@x.org", "OpenedAt": start + dt.timedelta(days=d)} for d in (0, 1, 2, 9, 10, 11)] + [{"Email": "edge@x.org"}]

    def arrive(folder, batch, some):
        frame(spark, CASE_LOG, some).coalesce(1).write.parquet(f"{tmp_path}/{folder}/landed-{batch}")
        part = next((tmp_path / folder / f"landed-{batch}").glob("part-*.parquet"))
        (tmp_path / folder / "case_log.parquet").mkdir(exist_ok=True)
        (tmp_path / folder / "case_log.parquet" / f"{batch}.parquet").write_bytes(part.read_bytes())

    def alerts(folder):
        return sorted(map(tuple, surges.case_surge_alerts(spark, str(tmp_path / folder), files_per_batch=1).collect()))

    arrive("whole", 0, rows)
    dice.shuffle(rows)
    for k in range(4):
        arrive("parts", k, rows[k::4])
        if k in (1, 3):
            found = alerts("parts")
    assert found == alerts("whole") == alerts("parts")
    edge = [(a, b, n) for email, a, b, n in found if email == "edge@x.org"]
    assert edge == [(start + dt.timedelta(days=d), start + dt.timedelta(days=d + 2), 3) for d in (0, 9)]


def test_mailboxes_that_share_a_state_keep_their_own_surges(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(surges, "GROUPS", 2)
    start = dt.datetime(2026, 1, 1)
    rows = [{"Email": f"{k}@x.org", "OpenedAt": start + dt.timedelta(days=d + k)} for k in range(20) for d in range(k % 5)]
    frame(spark, CASE_LOG, rows).write.parquet(f"{tmp_path}/case_log.parquet")
    found = {tuple(r) for r in surges.case_surge_alerts(spark, str(tmp_path)).collect()}
    assert found == {(f"{k}@x.org", start + dt.timedelta(days=k), start + dt.timedelta(days=k + k % 5 - 1), k % 5) for k in range(20) if k % 5 >= 3}


def test_changed_employees_alone_give_the_reports_of_all(spark):
    """Every run's figures equal the full reports over all employees as they stand."""
    dice = random.Random(2)
    versions, totals = history.no_versions(spark), rolling.no_totals(spark)
    for d in (1, 2, 3):
        some = dice.sample(range(12), 8)
        staff = [
            {"EmployeeID": k, "Department": dice.choice(["A", "B", None]), "AnnualSalary": dice.choice([0, 5, 9, None]), "EngagementScore": dice.choice([1, 2, 4, None]),
             "OverTime": dice.choice(["Yes", "no"]), "Attrition": dice.choice(["Yes", "No", None]), "YearsSinceLastPromotion": dice.choice([3.0, 3.1, None])}
            for k in some
        ]
        started = history.new_versions(versions, hris(spark, staff).withColumn("RunDate", F.lit(dt.date(2026, 1, d))))
        versions = versions.unionByName(started.drop("Replaced"))
        totals = rolling.updated_totals(totals, started)
        now = history.with_end_dates(versions).where("ValidTo IS NULL").drop("ValidFrom", "ValidTo")
        got = rolling.department_figures(totals)
        for report in (reports.turnover_by_department, reports.compensation_by_department, reports.engagement_by_department, reports.overtime_by_department, reports.promotion_gap):
            full = report(now)
            shared = [c for c in full.columns if c in got.columns]
            assert len(shared) > 2
            rows_equal(got.select(shared).collect(), full.select(shared).collect())
