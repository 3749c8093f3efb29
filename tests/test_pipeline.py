"""Published stages and the restartable nightly refresh."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from peoplelens.plans import nightly, pipeline
from peoplelens.sources.tables import read_stored


def test_sql_reports_are_stored_and_written_as_csv(spark, small, scratch):
    listing = {r["Report"]: r["Rows"] for r in pipeline.publish_sql_reports(spark, small, f"{scratch}/csv").collect()}
    assert len(listing) == 10
    for name, rows in listing.items():
        stored = spark.table(name)
        assert stored.count() == rows
        back = spark.read.option("header", "true").schema(stored.schema).csv(f"{scratch}/csv/{name}")
        assert back.columns == stored.columns
        assert back.exceptAll(stored).count() == 0 and stored.exceptAll(back).count() == 0
    again = {r["Report"]: r["Rows"] for r in pipeline.publish_sql_reports(spark, small, f"{scratch}/csv").collect()}
    assert again == listing


def test_load_source_tables_replaces_each_table(spark, small):
    first = {r["Table"]: r["Rows"] for r in pipeline.load_source_tables(spark, small).collect()}
    second = {r["Table"]: r["Rows"] for r in pipeline.load_source_tables(spark, small).collect()}
    assert first == second
    for table, rows in first.items():
        assert rows == spark.read.parquet(os.path.join(small, f"{table}.parquet")).count()


def test_nightly_refresh_resumes_after_a_stop(spark, small, odd):
    run = "2099-01-01"
    partial = nightly.nightly_refresh(spark, small, run_date=run, stop_after=4).collect()
    assert [r["Stage"] for r in partial] == [s for s, _ in nightly._stages(spark, small, run)][:4]
    # Another folder's tables replace this run's between the stop and the restart.
    pipeline.load_source_tables(spark, odd)
    pipeline.integrate_and_validate(spark, odd)
    full = nightly.nightly_refresh(spark, small, run_date=run).collect()
    assert [r["Position"] for r in full] == list(range(1, 10))
    log = read_stored(spark, nightly.LOG).where((F.col("RunDate") == run) & (F.col("Source") == os.path.abspath(small)))
    assert log.select("Stage").distinct().count() == 9
    for table in ("hris_export", "analytics_ready"):
        here = spark.read.parquet(os.path.join(small, "hris_export.parquet")).select("EmployeeID")
        assert read_stored(spark, table).select("EmployeeID").exceptAll(here).isEmpty()
    outbox = read_stored(spark, "alert_outbox").where(F.col("RunDate") == run)
    alerts = outbox.count()
    flagged = read_stored(spark, "anomaly_flags").where("AnomalyFlag").count()
    assert alerts == flagged
    again = nightly.nightly_refresh(spark, small, run_date=run).collect()
    assert again == full
    assert read_stored(spark, "alert_outbox").where(F.col("RunDate") == run).count() == alerts
    scored = read_stored(spark, "attrition_scored")
    assert scored.count() == spark.read.parquet(os.path.join(small, "hris_export.parquet")).count()
    summary = [r["Metric"] for r in read_stored(spark, "executive_summary").collect()]
    assert len(summary) == 6
