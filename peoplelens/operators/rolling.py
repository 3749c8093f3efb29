"""Department figures kept up to date from changed employees alone.

Totals are held per department and salary.  An employee's new version is added to
them and the version that it replaces is taken out, so a run reads the changes and
the totals, never all employees.  Since salaries are part of the key, the lowest
and highest are still known after somebody leaves a department.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peoplelens.functions.expressions import is_leaver, is_yes, pct, round_ratio
from peoplelens.sources.envelopes import STAGED_EMPLOYEES_SQL

KEYS = ["Department", "AnnualSalary"]


def _counted(value: Callable[[str], Column]) -> dict[str, Column]:
    """What one version of an employee adds to its department's totals."""
    score = value("EngagementScore")
    one_if = lambda condition: F.coalesce(condition, F.lit(False)).cast("long")
    return {
        "Headcount": F.lit(1).cast("long"),
        "Attritions": one_if(is_leaver(value("Attrition"))),
        "EngagementSum": F.coalesce(score, F.lit(0)).cast("long"),
        "Engagements": one_if(score.isNotNull()),
        "LowEngagement": one_if(score <= 2),
        "Overtime": one_if(is_yes(value("OverTime"))),
        "Stagnant": one_if(value("YearsSinceLastPromotion") > 3),
    }


MEASURES = ["Headcount", "Attritions", "EngagementSum", "Engagements", "LowEngagement", "Overtime", "Stagnant"]


def no_totals(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], ", ".join(["Department string", "AnnualSalary long", *[f"{m} long" for m in MEASURES]]))


def updated_totals(totals: DataFrame, versions: DataFrame) -> DataFrame:
    """``totals`` after new employee ``versions``, each with the one it ``Replaced`` (NULL for new employees)."""
    new, old = F.col, lambda c: F.col(f"Replaced.{c}")
    added = versions.select(*[new(k).alias(k) for k in KEYS], *[v.alias(m) for m, v in _counted(new).items()])
    removed = versions.where("Replaced IS NOT NULL").select(*[old(k).alias(k) for k in KEYS], *[(-v).alias(m) for m, v in _counted(old).items()])
    return totals.unionByName(added).unionByName(removed).groupBy(*KEYS).agg(*[F.sum(m).alias(m) for m in MEASURES]).where("Headcount > 0")


def department_figures(totals: DataFrame) -> DataFrame:
    """Headcount, turnover, pay, engagement, overtime and promotion figures per department."""
    paid = F.when(F.col("AnnualSalary").isNotNull(), F.col("Headcount"))
    summed = totals.groupBy("Department").agg(
        *[F.sum(m).alias(m) for m in MEASURES],
        F.min("AnnualSalary").alias("MinSalary"),
        F.max("AnnualSalary").alias("MaxSalary"),
        F.sum(F.col("AnnualSalary") * paid).alias("SalarySum"),
        F.sum(paid).alias("Salaries"),
    )
    return summed.select(
        "Department",
        "Headcount",
        "Attritions",
        pct("Attritions", "Headcount", 2).alias("TurnoverRatePct"),
        "MinSalary",
        round_ratio("SalarySum", "Salaries", 0).alias("AvgSalary"),
        "MaxSalary",
        round_ratio("EngagementSum", "Engagements", 2).alias("AvgEngagement"),
        pct("LowEngagement", "Headcount", 1).alias("LowEngagementPct"),
        pct("Overtime", "Headcount", 1).alias("OvertimePct"),
        pct("Stagnant", "Headcount", 1).alias("StagnantPct"),
    )


INCREMENTAL_REPORTS_SQL = f"""
WITH staged AS ({STAGED_EMPLOYEES_SQL}),
runs AS (SELECT DISTINCT RunDate AS run FROM staged),
staff AS (
  SELECT run, EmployeeID, arg_max(Department, RunDate) AS Department, arg_max(AnnualSalary, RunDate) AS pay,
         arg_max(Attrition, RunDate) AS Attrition, arg_max(EngagementScore, RunDate) AS score,
         arg_max(OverTime, RunDate) AS OverTime, arg_max(YearsSinceLastPromotion, RunDate) AS years
  FROM runs JOIN staged ON RunDate <= run GROUP BY run, EmployeeID),
counted AS (
  SELECT run, Department, count(*) AS n, count(*) FILTER (WHERE Attrition = 'Yes') AS gone,
         min(pay) AS low, max(pay) AS high, CAST(sum(pay) AS BIGINT) AS pays, count(pay) AS paid,
         CAST(sum(score) AS BIGINT) AS scores, count(score) AS scored, count(*) FILTER (WHERE score <= 2) AS unhappy,
         count(*) FILTER (WHERE OverTime = 'Yes') AS busy, count(*) FILTER (WHERE years > 3) AS stuck
  FROM staff GROUP BY run, Department)
SELECT run AS RunDate, Department, n AS Headcount, gone AS Attritions, CAST((20000 * gone + n) // (2 * n) AS DOUBLE) / 100 AS TurnoverRatePct,
       low AS MinSalary, CASE WHEN paid > 0 THEN CAST((2 * pays + paid) // (2 * paid) AS DOUBLE) END AS AvgSalary, high AS MaxSalary,
       CASE WHEN scored > 0 THEN CAST((200 * scores + scored) // (2 * scored) AS DOUBLE) / 100 END AS AvgEngagement,
       CAST((2000 * unhappy + n) // (2 * n) AS DOUBLE) / 10 AS LowEngagementPct,
       CAST((2000 * busy + n) // (2 * n) AS DOUBLE) / 10 AS OvertimePct,
       CAST((2000 * stuck + n) // (2 * n) AS DOUBLE) / 10 AS StagnantPct
FROM counted
"""
