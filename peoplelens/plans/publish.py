"""Tables published from the trained attrition model: the dashboard, the HR partners' view and the model's log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peoplelens.operators import anomaly, dashboard, drivers, reports
from peoplelens.operators.modelrun import model_quality
from peoplelens.plans import attrition
from peoplelens.sources.extracts import read_table
from peoplelens.sources.tables import append_new, store_table


def publish_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Store the dashboard's fact table and every summary its pages show; return the fact table.

    The measures are computed from the stored fact table, so all pages agree.
    """
    hris, bridge, ats, cases = (read_table(spark, folder, n) for n in attrition.READY_INPUTS)
    scored = attrition.scored_table(spark, folder)
    flags = anomaly.anomaly_flags(anomaly.department_signals(scored))
    sources = reports.hire_source_effectiveness(hris, bridge, ats)
    fact = store_table(dashboard.star_view(scored, flags, sources, details=("TenureYears", "Attrition")), "dashboard_employees")
    store_table(dashboard.dashboard_measures(fact), "dashboard_measures")
    store_table(dashboard.risk_by_tenure(fact), "dashboard_risk_by_tenure")
    store_table(drivers.shap_importance(attrition.attributions(spark, folder)), "dashboard_feature_importance")
    store_table(reports.turnover_by_tenure(hris), "dashboard_turnover_by_tenure")
    store_table(reports.ticket_vs_attrition(hris, bridge, cases), "dashboard_ticket_vs_attrition")
    return fact


def dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Store the dashboard's measures for every slice by department, tenure band and work mode, so that filters need no query of their own."""
    return store_table(dashboard.dashboard_cube(attrition.scored_table(spark, folder)), "dashboard_cube")


def publish_partner_view(spark: SparkSession, folder: str, strongest: int = 3) -> DataFrame:
    """Every employee's risk segment and strongest drivers, one row per driver.

    It shows individuals, so it is stored with the tables restricted to HR partners.
    """
    top = drivers.employee_drivers(attrition.attributions(spark, folder, held_out_only=False), n=strongest)
    people = attrition.scored_table(spark, folder).select("EmployeeID", "Department", "JobRole", "RiskSegment")
    view = people.join(top, "EmployeeID").select(
        "EmployeeID", "Rank", "Department", "JobRole", "RiskSegment", F.col("Feature").alias("Driver"), "Contribution"
    )
    return store_table(view, "partner_view")


def log_trained_model(spark: SparkSession, folder: str, run_date: str, importance: DataFrame) -> DataFrame:
    """Append the model's held-out quality to ``trained_model_log``, once per run date and input folder; return the row."""
    scored = attrition.scored_table(spark, folder)
    trained = scored.agg(F.count_if(~F.col("IsTest")).alias("TrainRows"))
    top = drivers.top_drivers(importance, n=1).select(F.col("Feature").alias("TopDriver"))
    row = model_quality(scored.where("IsTest"), run_date).crossJoin(trained).crossJoin(top).select(
        F.col("RunID").try_cast("date").alias("RunDate"),
        "TrainRows",
        F.col("Rows").alias("TestRows"),
        F.col("Positives").alias("TestLeavers"),
        "AUC",
        "PrecisionAtK",
        "TopDriver",
    )
    stored = store_table(row, "trained_model_quality")
    source = os.path.abspath(folder) if "://" not in folder else folder
    append_new(stored.withColumn("Source", F.lit(source)), "trained_model_log", ["RunDate", "Source"])
    return stored


def trained_model_log(spark: SparkSession, folder: str, run_date: str = "2026-12-31") -> DataFrame:
    """The log's row for ``run_date``: size, held-out quality and strongest driver of the trained model."""
    return log_trained_model(spark, folder, run_date, drivers.shap_importance(attrition.attributions(spark, folder)))
