"""Multi-step stages that publish tables: integration, reports, anomalies, the executive report.

Each stage reads its inputs, writes its outputs as stored tables (replacing
the previous run's, except for append-only outboxes and logs) and returns
the rows it is defined to return.  Stored outputs are read back from
storage, so a later stage never recomputes an earlier stage's lineage.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peoplelens.operators import anomaly, executive, integration, reports
from peoplelens.sources.extracts import csv_sink, read_table
from peoplelens.sources.tables import append_new, read_stored, store_table, table_location
from peoplelens.session import shared_dir

SOURCE_TABLES = ["hris_export", "ats_export", "id_bridge", "case_log"]


def load_source_tables(spark: SparkSession, folder: str, names: list[str] = SOURCE_TABLES) -> DataFrame:
    """Store each extract (read with its declared schema) as a table; ``Table, Rows`` from the stored copies."""
    counts = None
    for name in names:
        stored = store_table(read_table(spark, folder, name), name)
        one = stored.agg(F.count(F.lit(1)).alias("Rows")).select(F.lit(name).alias("Table"), "Rows")
        counts = one if counts is None else counts.unionByName(one)
    return counts


DEPARTMENT_SUMMARY_SQL = """
SELECT Department, COUNT(*) AS Headcount, SUM(CASE WHEN Attrition = 'Yes' THEN 1 ELSE 0 END) AS Attritions,
       AVG(AnnualSalary) AS AvgSalary, AVG(EngagementScore) AS AvgEngagement
FROM hris_export GROUP BY Department
"""


def publish_report(spark: SparkSession, folder: str, sql: str = DEPARTMENT_SUMMARY_SQL, table: str = "dept_summary_sql", csv_root: str | None = None) -> DataFrame:
    """Publish the result of an analyst's query as the stored table ``table`` and as one headed CSV; return the stored rows.

    The query may read the four source extracts under their names.  It runs
    once: the CSV is written from the stored rows.  An earlier report of that
    name is replaced only when the query has succeeded.
    """
    # A session of its own, so that the extracts' names hide no view of the caller's.
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    for name in SOURCE_TABLES:
        read_table(session, folder, name).createOrReplaceTempView(name)
    store_table(session.sql(sql), table, os.path.dirname(table_location(spark, table)))  # the caller's folder, which the new session may not know
    stored = read_stored(spark, table)
    csv_sink(stored.coalesce(1), f"{csv_root or shared_dir(spark, 'reports_csv')}/{table}")
    return stored


def publish_sql_reports(spark: SparkSession, folder: str, csv_root: str | None = None) -> DataFrame:
    """Run the ten SQL reports once each; store each as a table and a headed CSV; ``Report, Rows``."""
    tables = {n: read_table(spark, folder, n) for n in SOURCE_TABLES}
    csv_root = csv_root or shared_dir(spark, "reports_csv")
    counts = None
    for name in reports.SQL_REPORTS:
        stored = store_table(reports.run_sql_report(name, tables), name)
        csv_sink(stored.coalesce(1), f"{csv_root}/{name}")
        one = stored.agg(F.count(F.lit(1)).alias("Rows")).select(F.lit(name).alias("Report"), "Rows")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def integrate_and_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store ``analytics_ready``, the ``data_quality_report`` and the ``validation_summary``.

    Returns the stored analytics-ready table: one row per HR record, doubtful
    identity matches flagged 'REVIEW' and kept.
    """
    h, b, a, c = (read_table(spark, folder, n) for n in ("hris_export", "id_bridge", "ats_export", "case_log"))
    # The matched rows feed three outputs. They hold names and emails, so they are kept for this job only.
    matched = integration.matched_sources(h, b, a).persist(StorageLevel.DISK_ONLY)
    store_table(integration.data_quality_report(matched), "data_quality_report")
    store_table(integration.validation_summary(matched), "validation_summary")
    ready = integration.drop_identity(integration.attach_tickets(matched, b, c)).select(*integration.READY_COLUMNS)
    stored = store_table(ready, "analytics_ready")
    matched.unpersist()
    return stored


def publish_anomalies(scored: DataFrame, run_date: str | None = None) -> DataFrame:
    """Store the department ``anomaly_flags`` and deliver each alert once per run date to the outbox."""
    flags = store_table(anomaly.anomaly_flags(anomaly.department_signals(scored)), "anomaly_flags")
    deliver_alerts(flags, run_date or dt.date.today().isoformat())
    return flags


def deliver_alerts(flags: DataFrame, run: str) -> DataFrame:
    """Append one alert per flagged department to the ``alert_outbox``, once per run; return the run's alerts."""
    alerts = anomaly.anomaly_alerts(flags)
    append_new(alerts.withColumn("RunDate", F.lit(run)), "alert_outbox", ["RunDate", "department"])
    return alerts


def publish_executive_report(scored: DataFrame, flags: DataFrame) -> DataFrame:
    """Store the executive summary, the department breakdown and the restricted high-risk roster.

    The scored input feeds three tables, so it is kept (memory, then disk)
    while they are written; a lost executor only recomputes its share.
    """
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store_table(executive.department_breakdown(scored), "department_breakdown")
        store_table(executive.high_risk_roster(scored), "high_risk_roster")
        summary = store_table(executive.executive_summary(scored, flags), "executive_summary")
    finally:
        scored.unpersist()
    order = F.array_position(
        F.array(
            *[
                F.lit(m)
                for m in (
                    "Total Headcount",
                    "Attrition Rate",
                    "High Risk Employees",
                    "Avg Engagement Score (1-4)",
                    "Avg Annual Salary",
                    "Anomalous Departments",
                )
            ]
        ),
        F.col("Metric"),
    )
    return summary.orderBy(order)


LOAD_SOURCE_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS \"Table\", count(*) AS Rows FROM {n}" for n in SOURCE_TABLES
)

PUBLISH_SQL_REPORTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS Report, (SELECT count(*) FROM ({getattr(reports, n.upper() + '_SQL')})) AS Rows"
    for n in reports.SQL_REPORTS
)
