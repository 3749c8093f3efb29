"""Archived risk scores against the resignations that followed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peoplelens.functions.expressions import risk_segment


def risk_score_backtest(history: DataFrame, employment: DataFrame, as_of: str = "2026-12-31", months: int = 6) -> DataFrame:
    """Per run and risk segment: employees scored, those who resigned within ``months``, their share and the mean score.

    Only runs whose following ``months`` are over by ``as_of`` count, and only
    people employed on the run date with a score in (0, 1].
    """
    counted = scored_staff(history, employment, months).where(F.col("Horizon") <= F.to_date(F.lit(as_of)))
    left = F.col("Resigned")
    return counted.groupBy("RunDate", risk_segment("AttritionRiskScore").alias("RiskSegment")).agg(
        F.count(F.lit(1)).alias("Employees"),
        F.count_if(left).alias("Leavers"),
        F.avg(left.cast("double")).alias("LeaverRate"),
        F.avg("AttritionRiskScore").alias("MeanScore"),
    )


def scored_staff(history: DataFrame, employment: DataFrame, months: int = 6) -> DataFrame:
    """Archived scores of people employed on the run date, and whether they ``Resigned`` by the ``Horizon`` ``months`` later.

    Scores outside (0, 1] don't count.  An employee's few spells travel as one
    list, so each score stays one row.
    """
    spells = employment.where("WorkerType = 'Employee'").groupBy("EmployeeID").agg(
        F.collect_list(F.struct("HireDate", "SeparationDate", "SeparationType")).alias("spells")
    )
    run, horizon, score = F.col("RunDate"), F.add_months("RunDate", months), F.col("AttritionRiskScore")
    active = lambda s: (s["HireDate"] <= run) & (s["SeparationDate"].isNull() | (s["SeparationDate"] > run))
    resigned = lambda s: F.coalesce((s["SeparationType"] == "Voluntary") & (s["SeparationDate"] <= horizon), F.lit(False))
    scored = history.where((score > 0) & (score <= 1))
    counted = scored.join(spells, "EmployeeID").withColumn("spells", F.filter("spells", active)).where(F.size("spells") > 0)
    return counted.select("EmployeeID", "RunDate", "AttritionRiskScore", horizon.alias("Horizon"), F.exists("spells", resigned).alias("Resigned"))


RISK_SCORE_BACKTEST_SQL = """
WITH counted AS (
  SELECT h.RunDate, h.EmployeeID, any_value(h.AttritionRiskScore) AS x,
         bool_or(coalesce(e.SeparationType = 'Voluntary' AND e.SeparationDate <= h.RunDate + INTERVAL 6 MONTH, false)) AS resigned
  FROM score_history h JOIN employment e ON e.EmployeeID = h.EmployeeID AND e.WorkerType = 'Employee'
   AND e.HireDate <= h.RunDate AND (e.SeparationDate IS NULL OR e.SeparationDate > h.RunDate)
  WHERE h.RunDate + INTERVAL 6 MONTH <= DATE '2026-12-31' AND h.AttritionRiskScore > 0 AND h.AttritionRiskScore <= 1
  GROUP BY h.RunDate, h.EmployeeID)
SELECT RunDate, CASE WHEN x <= 0.33 THEN 'Low' WHEN x <= 0.66 THEN 'Medium' ELSE 'High' END AS RiskSegment,
       count(*) AS Employees, count(*) FILTER (WHERE resigned) AS Leavers, avg(resigned::INT) AS LeaverRate, avg(x) AS MeanScore
FROM counted GROUP BY ALL
"""
