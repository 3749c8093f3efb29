"""The nightly refresh: every stage in dependency order, restartable per run date.

Each stage writes its outputs as stored tables (replacing the previous
run's) and, once they are complete, appends a completion record to
``refresh_log``, which also names the version of every table that it wrote.  A
restarted run for the same date and input folder skips a stage whose tables
are still those versions.  It redoes the stage that was interrupted and any
whose tables another run has replaced since, so the final tables are always
this run's own.  The append-only outputs, the alert outbox and the log of the
trained model, are keyed by run date, so each entry is made once however often
its stage runs.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peoplelens.plans import attrition, ingest, pipeline, publish
from peoplelens.sources.extracts import read_table
from peoplelens.operators.reports import SQL_REPORTS
from peoplelens.sources.tables import append_new, latest_version, read_stored, stored_exists

LOG = "refresh_log"

# The tables that each stage replaces.
OUTPUTS = {
    "ingest_employee_envelopes": ["staged_employees"],
    "ingest_candidate_envelopes": ["staged_candidates", "landing_quarantine"],
    "load_source_tables": pipeline.SOURCE_TABLES,
    "integrate_and_validate": ["data_quality_report", "validation_summary", "analytics_ready"],
    "publish_sql_reports": list(SQL_REPORTS),
    "train_and_score_attrition": ["attrition_scored", "model_metrics"],
    "explain_attrition_model": ["shap_contributions", "shap_feature_importance", "top_drivers"],
    "detect_department_anomalies": ["anomaly_flags"],
    "executive_report": ["department_breakdown", "high_risk_roster", "executive_summary"],
}


def _stages(spark: SparkSession, folder: str, run_date: str) -> list[tuple[str, Callable[[], DataFrame]]]:
    def scored() -> DataFrame:
        return read_stored(spark, "attrition_scored")

    def train_and_score() -> DataFrame:
        attrition.ready_table(spark, folder, read_stored(spark, "analytics_ready"))
        return attrition.train_and_score_attrition(spark, folder)

    def explain() -> DataFrame:
        contributions = attrition.explain_attrition_model(spark, folder)
        publish.log_trained_model(spark, folder, run_date, read_stored(spark, "shap_feature_importance"))
        return contributions

    def anomalies() -> DataFrame:
        return pipeline.publish_anomalies(scored(), run_date)

    def executive_report() -> DataFrame:
        return pipeline.publish_executive_report(scored(), read_stored(spark, "anomaly_flags"))

    return [
        ("ingest_employee_envelopes", lambda: ingest.ingest_employee_envelopes(spark, folder)),
        ("ingest_candidate_envelopes", lambda: ingest.ingest_candidate_envelopes(spark, folder)),
        ("load_source_tables", lambda: pipeline.load_source_tables(spark, folder)),
        ("integrate_and_validate", lambda: pipeline.integrate_and_validate(spark, folder)),
        ("publish_sql_reports", lambda: pipeline.publish_sql_reports(spark, folder)),
        ("train_and_score_attrition", train_and_score),
        ("explain_attrition_model", explain),
        ("detect_department_anomalies", anomalies),
        ("executive_report", executive_report),
    ]


def _versions(spark: SparkSession, stage: str) -> str:
    """The newest version of each of the stage's tables."""
    return ",".join(str(latest_version(spark, table)) for table in OUTPUTS[stage])


def run_date_of(spark: SparkSession, folder: str) -> str:
    """The run being refreshed: the latest nightly pull landed in ``folder``."""
    latest = read_table(spark, folder, "api_landing").agg(F.max("RunDate")).first()[0]
    return latest.isoformat() if latest else "none"


def nightly_refresh(spark: SparkSession, folder: str, run_date: str | None = None, stop_after: int | None = None) -> DataFrame:
    """Run the stages for ``run_date`` in order, skipping completed ones; ``Stage, Position, Rows``.

    ``stop_after`` ends the run after that many stages have run (to resume later).
    """
    run_date = run_date or run_date_of(spark, folder)
    source = os.path.abspath(folder) if "://" not in folder else folder
    this_run = (F.col("RunDate") == run_date) & (F.col("Source") == source)
    done: set[tuple[str, str]] = set()
    if stored_exists(spark, LOG):
        done = {(r["Stage"], r["Versions"]) for r in read_stored(spark, LOG).where(this_run).collect()}
    ran = 0
    for position, (stage, run) in enumerate(_stages(spark, folder, run_date), start=1):
        if (stage, _versions(spark, stage)) in done:
            continue
        if stop_after is not None and ran >= stop_after:
            break
        rows = run().count()
        record = spark.createDataFrame(
            [(run_date, source, stage, position, rows, _versions(spark, stage))],
            "RunDate string, Source string, Stage string, Position int, Rows long, Versions string",
        )
        append_new(record, LOG, ["RunDate", "Source", "Stage", "Versions"])
        ran += 1
    log = read_stored(spark, LOG).where(this_run)
    latest = log.groupBy("Stage", "Position").agg(F.max_by("Rows", "Versions").alias("Rows"))
    return latest.orderBy("Position")
