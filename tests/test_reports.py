"""The departmental reports against DuckDB SQL stating the same results, on clean and dirty extracts."""

from __future__ import annotations

import datetime as dt
import math
from fractions import Fraction

import pytest
from conftest import check_against_sql

from peoplelens.operators import drift, movement, periods, reports
from peoplelens.plans import jobs
from peoplelens.functions.expressions import round_ratio
from peoplelens.schemas import EMPLOYMENT, FISCAL_PERIODS

CASES = [
    ("turnover_overall", reports.TURNOVER_OVERALL_SQL),
    ("turnover_by_department", reports.TURNOVER_BY_DEPARTMENT_SQL),
    ("turnover_by_tenure", reports.TURNOVER_BY_TENURE_SQL),
    ("turnover_by_department_and_tenure", reports.TURNOVER_BY_DEPARTMENT_AND_TENURE_SQL),
    ("compensation_by_department", reports.COMPENSATION_BY_DEPARTMENT_SQL),
    ("engagement_by_department", reports.ENGAGEMENT_BY_DEPARTMENT_SQL),
    ("overtime_by_department", reports.OVERTIME_BY_DEPARTMENT_SQL),
    ("time_to_hire", reports.TIME_TO_HIRE_SQL),
    ("hire_source_effectiveness", reports.HIRE_SOURCE_EFFECTIVENESS_SQL),
    ("promotion_gap", reports.PROMOTION_GAP_SQL),
    ("ticket_vs_attrition", reports.TICKET_VS_ATTRITION_SQL),
    ("ticket_vs_attrition_corrected", reports.TICKET_VS_ATTRITION_CORRECTED_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_report_matches_sql(spark, request, name, sql, which):
    folder = request.getfixturevalue(which)
    check_against_sql(getattr(jobs, name)(spark, folder), folder, sql, ordered=True)


HISTORY = [
    ("period_headcount", periods.PERIOD_HEADCOUNT_SQL),
    ("period_turnover", periods.PERIOD_TURNOVER_SQL),
    ("rehire_turnover", periods.REHIRE_TURNOVER_SQL),
    ("case_resolution_backlog", movement.CASE_RESOLUTION_BACKLOG_SQL),
    ("model_score_drift", drift.MODEL_SCORE_DRIFT_SQL),
    ("hire_department_moves", movement.HIRE_DEPARTMENT_MOVES_SQL),
]


@pytest.mark.parametrize("name,sql", HISTORY, ids=[c[0] for c in HISTORY])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_history_matches_sql(spark, request, name, sql, which):
    folder = request.getfixturevalue(which)
    check_against_sql(getattr(jobs, name)(spark, folder), folder, sql)


def test_overlapping_and_same_day_spells_count_each_person_once(spark):
    # Made-up spells: two that overlap, one that ends on its first day, and a return on the day of leaving.
    day = dt.date.fromisoformat
    rows = [(1, "2025-01-01", "2025-03-01"), (1, "2025-02-01", None), (2, "2025-01-05", "2025-01-05"), (3, "2025-01-01", "2025-01-20"), (3, "2025-01-20", None)]
    spells = spark.createDataFrame([(i, "Employee", day(a), b and day(b), "Voluntary" if b else None, None) for i, a, b in rows], EMPLOYMENT)
    months = [(k, "month", day(a), day(b)) for k, (a, b) in enumerate([("2025-01-01", "2025-01-31"), ("2025-02-01", "2025-02-28"), ("2025-03-01", "2025-03-31")])]
    calendar = spark.createDataFrame(months, FISCAL_PERIODS)
    assert [r["Headcount"] for r in periods.period_headcount(spells, calendar).collect()] == [2, 2, 2]
    assert [(r["Opening"], r["Closing"], r["Separations"]) for r in periods.period_turnover(spells, calendar).collect()] == [(0, 2, 2), (2, 2, 0), (2, 2, 1)]
    groups = {(r["PeriodID"], r["HireGroup"]): r["Closing"] for r in periods.rehire_turnover(spells, calendar).collect()}
    assert groups[0, "Rehire"] == 1 and groups[0, "First hire"] == 1


def test_ratios_of_large_sums_are_exact(spark):
    rows = [(10**13 + k * 7919, 10**6 + k * 104729) for k in range(300)]
    got = spark.createDataFrame(rows, "n long, d long").select(round_ratio("n", "d", 2).alias("r")).collect()
    for (n, d), r in zip(rows, got):
        assert r["r"] == math.floor(Fraction(100 * n, d) + Fraction(1, 2)) / 100


def test_headcounts_sum_to_rows(spark, medium):
    total = jobs.turnover_overall(spark, medium).first()["TotalEmployees"]
    for name in ("turnover_by_department", "turnover_by_tenure", "ticket_vs_attrition", "ticket_vs_attrition_corrected"):
        df = getattr(jobs, name)(spark, medium)
        col = "Employees" if "ticket" in name else "Headcount"
        assert sum(r[col] for r in df.collect()) == total


def test_corrected_bands_agree_on_middle_bands(spark, medium):
    a = {r["TicketBand"]: r["Employees"] for r in jobs.ticket_vs_attrition(spark, medium).collect()}
    b = {r["TicketBand"]: r["Employees"] for r in jobs.ticket_vs_attrition_corrected(spark, medium).collect()}
    assert "0 tickets" not in a
    for band in ("1-3 tickets", "4-7 tickets"):
        assert a.get(band) == b.get(band)
    assert a["8+ tickets"] == b.get("8+ tickets", 0) + b.get("0 tickets", 0)


def test_rounding_is_exact_half_up(spark):
    from pyspark.sql import functions as F

    from peoplelens.functions.expressions import pct, round_ratio

    df = spark.createDataFrame([(1, 32), (1, 8), (49, 400), (0, 0), (5, None), (-1, 8)], "n long, d long")
    got = df.select(pct("n", "d", 2).alias("p"), round_ratio("n", "d", 2, mode="half_even").alias("e")).collect()
    # 100/32 = 3.125 -> 3.13 half up; 1/8 = 0.125 -> 0.13 half up, 0.12 half even
    assert [r["p"] for r in got] == [3.13, 12.5, 12.25, None, None, -12.5]
    assert [r["e"] for r in got][:3] == [0.03, 0.12, 0.12]
    assert df.select(F.lit(1)).count() == 6
