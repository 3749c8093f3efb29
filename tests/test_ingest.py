"""Landing, staging, merging, streaming and round trips: laws on real and made-up rows."""

from __future__ import annotations

import datetime as dt
import json

import builders
import pytest
from pyspark.sql import functions as F

from peoplelens.operators.upsert import employee_upsert
from peoplelens.plans import jobs
from peoplelens.plans.pipeline import deliver_alerts
from peoplelens.schemas import API_LANDING, CASE_LOG
from peoplelens.sources.extracts import csv_round_trip
from peoplelens.sources.tables import read_stored, store_table
from peoplelens.streaming import cases as case_streams


def _landing(spark, bodies):
    ts = dt.datetime(2026, 12, 31, 2, 0, 0)
    rows = [
        (i, ep, dt.date(2026, 12, 31), ts + dt.timedelta(seconds=i), status, body)
        for i, (ep, status, body) in enumerate(bodies, start=1)
    ]
    return spark.createDataFrame(rows, API_LANDING)


def _env(records, total=None):
    return json.dumps({"source": "hr", "total_records": len(records) if total is None else total, "data": records})


def test_merge_keeps_current_values_for_nulls_and_inserts_new(spark):
    current = builders.hris(spark, [{"EmployeeID": 1, "Age": 40, "Department": "A", "WorkMode": "Remote"}])
    staged = spark.createDataFrame(
        [(dt.date(2026, 12, 31), 1, 41, None, None), (dt.date(2027, 1, 1), 1, None, "B", None), (dt.date(2027, 1, 1), 2, 25, "C", None)],
        "RunDate date, EmployeeID long, Age long, Department string, WorkMode string",
    )
    for c in current.columns:
        if c not in staged.columns:
            staged = staged.withColumn(c, F.lit(None).cast(dict(current.dtypes)[c]))
    merged = {r["EmployeeID"]: r for r in employee_upsert(current, staged).collect()}
    assert (merged[1]["Age"], merged[1]["Department"], merged[1]["WorkMode"]) == (41, "B", "Remote")
    assert (merged[2]["Age"], merged[2]["Department"]) == (25, "C")
    again = employee_upsert(employee_upsert(current, staged), staged)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, employee_upsert(current, staged).collect()))


def test_streamed_case_aggregates_equal_batch(spark, odd):
    (cases,) = jobs.extracts(spark, odd, "case_log")
    streamed = case_streams.stream_ticket_summary(spark, odd)
    batch = case_streams.mailbox_summary(cases)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    daily = case_streams.stream_case_volume_daily(spark, odd)
    want = case_streams.daily_volume(cases)
    assert daily.exceptAll(want).count() == 0 and want.exceptAll(daily).count() == 0
    assert daily.agg(F.sum("Cases")).first()[0] == cases.where("OpenedAt IS NOT NULL").count()


def test_incremental_ingest_resumes_without_loss_or_doubling(spark, odd):
    (cases,) = jobs.extracts(spark, odd, "case_log")
    first = case_streams.incremental_case_ingest(cases, "t_case_store", "t_case_progress", stop_after=3)
    assert 0 < first.count() < cases.count()
    done = case_streams.incremental_case_ingest(cases, "t_case_store", "t_case_progress")
    again = case_streams.incremental_case_ingest(cases, "t_case_store", "t_case_progress")
    for got in (done, again):
        assert got.exceptAll(cases).count() == 0 and cases.exceptAll(got).count() == 0


def test_incremental_ingest_takes_in_rows_that_arrive_later(spark):
    # Made-up cases: a second one for a month that is already stored, and one for a new month.
    row = lambda who, month: (who, "Pay", 1, 0, dt.datetime(2025, month, 2), dt.datetime(2025, month, 3))
    first = spark.createDataFrame([row("a", 1), row("b", 2)], CASE_LOG)
    case_streams.incremental_case_ingest(first, "t_late_store", "t_late_progress")
    later = spark.createDataFrame([row("a", 1), row("a", 1), row("b", 2), row("c", 3)], CASE_LOG)
    got = case_streams.incremental_case_ingest(later, "t_late_store", "t_late_progress")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, later.collect()))


def test_an_earlier_result_stays_readable(spark):
    first = store_table(spark.range(3), "t_versions")
    second = store_table(spark.range(5), "t_versions")
    assert (first.count(), second.count(), spark.table("t_versions").count()) == (3, 5, 5)


def test_each_run_delivers_its_alerts_once(spark):
    flags = spark.createDataFrame([("Yard", 10, 0.4, 4.0, True)], "Department string, Headcount long, AttritionRate double, AvgTickets double, AnomalyFlag boolean")
    for run in ("t-run-1", "t-run-2", "t-run-2"):
        deliver_alerts(flags, run)
    assert read_stored(spark, "alert_outbox").where("RunDate LIKE 't-run-%'").count() == 2


def test_csv_round_trip_keeps_spaces_nulls_and_microseconds(spark, scratch):
    # Made-up case rows for the test: padded and upper-case mailboxes, NULLs, quotes and commas.
    ts = dt.datetime(2025, 3, 4, 5, 6, 7, 123456)
    rows = [
        (" padded@company.com ", 'Pay, "bonus"', 3, 1, ts, ts),
        ("UPPER@COMPANY.COM", None, None, None, None, ts),
        (None, "", 0, 0, ts, ts),
        ("a@company.com", "Line\nbreak", 1, 0, ts, ts),
    ] * 2
    df = spark.createDataFrame(rows, CASE_LOG)
    back = csv_round_trip(df, f"{scratch}/csv_case_log")
    assert back.schema == df.schema
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_approximations_stay_within_their_bounds(spark, request, which):
    from peoplelens.operators import summaries

    folder = request.getfixturevalue(which)
    cases, ats = jobs.extracts(spark, folder, "case_log", "ats_export")
    exact = cases.select("Email").where("Email IS NOT NULL").distinct().count()
    est = summaries.approx_distinct_mailboxes(cases).first()["ApproxDistinctEmails"]
    assert abs(est - exact) <= 0.05 * exact
    checks = [
        (summaries.approx_time_to_hire_quantiles(ats), ats, "HireSource", "TimeToHireDays", {"P25": 0.25, "P50": 0.5, "P75": 0.75}),
        (summaries.approx_resolve_days_median(cases), cases, "TicketCategory", "DaysToResolve", {"P50": 0.5, "P90": 0.9}),
    ]
    for result, source, group, value, qs in checks:
        values: dict = {}
        for r in source.where(F.col(value).isNotNull()).select(group, value).collect():
            values.setdefault(r[0], []).append(r[1])
        got = result.collect()
        assert {r[group] for r in got} == set(values)
        for r in got:
            vs = sorted(values[r[group]])
            n = len(vs)
            answers = [r[name] for name in qs]
            assert answers == sorted(answers)
            for name, q in qs.items():
                a = r[name]
                target = -(-q * n // 1)
                ranks = [i + 1 for i, v in enumerate(vs) if v == a]
                assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
            if "Cases" in result.columns:
                assert r["Cases"] == n


def test_merged_batches_are_not_read_again(spark, scratch):
    import os

    arrive, checkpoint, root = (os.path.join(scratch, f"merging_{name}") for name in ("arriving", "checkpoint", "tables"))
    schema = "Email string, n long"

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(arrive)
        totals = stream.groupBy("Email").agg(F.sum("n").alias("total"))
        return case_streams.publish_changes(totals, ["Email"], "merging_totals", checkpoint, root, merge_after=2)

    want = {}
    for turn in range(4):
        for k in range(2):
            rows = [("early", 1)] if turn == 0 else [(None, turn), (f"m{k}", 10)]
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(arrive)
            for email, n in rows:
                want[email] = want.get(email, 0) + n
        found = run()
        assert {r.Email: r.total for r in found.collect()} == want
        assert {r.Email: r.total for r in run().collect()} == want  # nothing new has arrived
    assert not [f for f in found.inputFiles() if "/batch=0/" in f]
