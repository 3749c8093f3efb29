"""Tables published from the trained model, employee history, and reports over several people systems."""

from __future__ import annotations

import datetime as dt

import pytest
from builders import frame
from conftest import check_against_sql
from pyspark.sql import functions as F

from peoplelens.operators import backtest, drivers, history, reconcile, scorecard
from peoplelens.plans import attrition, jobs, publish
from peoplelens.schemas import HRIS
from peoplelens.sources.tables import read_stored


@pytest.mark.parametrize("which", ["medium", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.risk_score_backtest, backtest.RISK_SCORE_BACKTEST_SQL),
        (jobs.department_scorecard, scorecard.DEPARTMENT_SCORECARD_SQL),
        (jobs.reconcile_people_sources, reconcile.RECONCILE_PEOPLE_SOURCES_SQL),
    ],
)
def test_report_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    check_against_sql(job(spark, folder), folder, sql)


def test_history_starts_a_version_only_for_changed_values(spark):
    day = lambda d: dt.date(2026, 1, d)

    def run(d, *staff):
        return frame(spark, HRIS, list(staff)).withColumn("RunDate", F.lit(day(d)))

    runs = [
        run(1, {"EmployeeID": 1, "Department": "Ops", "Age": 30}, {"EmployeeID": 2}),
        run(2, {"EmployeeID": 1, "Age": 30}),
        run(3, {"EmployeeID": 1, "Department": "ops"}, {"EmployeeID": 2}, {"EmployeeID": 3, "Age": 40}),
    ]
    versions = history.no_versions(spark)
    for r in [*runs, runs[-1]]:
        versions = versions.unionByName(history.new_versions(versions, r).drop("Replaced"))
    got = history.with_end_dates(versions).select("EmployeeID", "ValidFrom", "ValidTo", "Department", "Age").collect()
    assert sorted(map(tuple, got), key=str) == [
        (1, day(1), day(3), "Ops", 30),
        (1, day(3), None, "ops", 30),
        (2, day(1), None, None, None),
        (3, day(3), None, None, 40),
    ]


def test_model_tables_agree_with_each_other(spark, small):
    employees = spark.read.parquet(f"{small}/hris_export.parquet").count()
    fact = publish.publish_dashboard(spark, small)
    assert fact.count() == employees == fact.select("EmployeeID").distinct().count()
    stored = read_stored(spark, "dashboard_measures").agg(F.sum("Headcount"), F.sum("HighRiskCount")).first()
    assert tuple(stored) == (employees, fact.where("RiskSegment = 'High'").count())

    view = publish.publish_partner_view(spark, small)
    assert view.count() == 3 * employees == view.select("EmployeeID", "Driver").distinct().count()
    explained = drivers.employee_drivers(attrition.attributions(spark, small), n=3)
    both = explained.join(view.withColumnRenamed("Contribution", "shown"), ["EmployeeID", "Rank"])
    assert both.count() == explained.count()
    assert both.where("Feature != Driver OR abs(Contribution - shown) > 1e-9").isEmpty()

    first, again = (publish.trained_model_log(spark, small, "2098-01-01").collect() for _ in range(2))
    assert first == again and first[0]["TrainRows"] + first[0]["TestRows"] == employees and first[0]["AUC"] > 0.5
    assert read_stored(spark, "trained_model_log").where("RunDate = '2098-01-01'").count() == 1
