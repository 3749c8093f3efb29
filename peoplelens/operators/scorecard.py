"""Headcount, turnover, cases and engagement side by side per department and fiscal period.

Joins on people and mailboxes are merge joins.  Files hold these tables so tightly
that Spark takes them for small enough to broadcast, which fills the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peoplelens.operators.governance import MINIMUM_GROUP, suppress_small_groups
from peoplelens.operators.periods import daily_changes, employee_spells, per_period


def _staff_measures(hris: DataFrame, employment: DataFrame, periods: DataFrame) -> DataFrame:
    """Headcounts, separations and mean engagement; people are counted per engagement score, so the mean needs no second pass."""
    staff = hris.where("Department IS NOT NULL").select("EmployeeID", "Department", "EngagementScore").hint("merge")
    groups = ("Department", "EngagementScore")
    counts = per_period(daily_changes(employee_spells(employment).join(staff, "EmployeeID"), *groups), periods, *groups)
    answered = F.sum(F.when(F.col("EngagementScore").isNotNull(), F.col("Closing")))
    return counts.where("Department IS NOT NULL").groupBy("PeriodID", "Department").agg(
        F.sum("Closing").alias("Headcount"),
        F.sum("Opening").alias("Opening"),
        F.sum("Separations").alias("Separations"),
        F.try_divide(F.sum(F.col("EngagementScore") * F.col("Closing")).cast("double"), answered).alias("AvgEngagement"),
    )


def _case_counts(hris: DataFrame, bridge: DataFrame, cases: DataFrame, periods: DataFrame) -> DataFrame:
    """Cases per period and department; each mailbox sends one row per day into the join."""
    opened = F.to_date(F.to_utc_timestamp("OpenedAt", F.current_timezone()))
    daily = cases.where("Email IS NOT NULL AND OpenedAt IS NOT NULL").groupBy("Email", opened.alias("Day")).agg(F.count(F.lit(1)).alias("cases"))
    staff = hris.where("Department IS NOT NULL").select("EmployeeID", "Department").hint("merge")
    owners = bridge.where("Email IS NOT NULL").join(staff, "EmployeeID").groupBy("Email", "Department").agg(F.count(F.lit(1)).alias("people"))
    per_day = daily.join(owners.hint("merge"), "Email").groupBy("Department", "Day").agg(F.sum(F.col("cases") * F.col("people")).alias("cases"))
    inside = F.col("Day").between(F.col("PeriodStart"), F.col("PeriodEnd"))
    return periods.join(per_day, inside).groupBy("PeriodID", "Department").agg(F.sum("cases").alias("Cases"))


def department_scorecard(
    hris: DataFrame, employment: DataFrame, bridge: DataFrame, cases: DataFrame, periods: DataFrame, minimum: int = MINIMUM_GROUP
) -> DataFrame:
    """One row per fiscal period and department with at least ``minimum`` people on the period's last day."""
    staff = suppress_small_groups(_staff_measures(hris, employment, periods), "Headcount", minimum)
    count = F.coalesce("Cases", F.lit(0).cast("long"))
    return staff.join(_case_counts(hris, bridge, cases, periods), ["PeriodID", "Department"], "left").select(
        "PeriodID",
        "Department",
        "Headcount",
        "Separations",
        (F.col("Separations") / ((F.col("Headcount") + F.col("Opening")) / 2.0)).alias("TurnoverRate"),
        count.alias("Cases"),
        (count / F.col("Headcount")).alias("CasesPerEmployee"),
        "AvgEngagement",
    )


DEPARTMENT_SCORECARD_SQL = """
WITH s AS (
  SELECT e.*, h.Department, h.EngagementScore FROM employment e JOIN hris_export h USING (EmployeeID)
  WHERE WorkerType = 'Employee' AND (SeparationDate IS NULL OR SeparationDate >= HireDate) AND h.Department IS NOT NULL),
closing AS (
  SELECT PeriodID, Department, count(*) AS Headcount, avg(EngagementScore) AS AvgEngagement
  FROM (SELECT DISTINCT PeriodID, Department, EmployeeID, EngagementScore FROM fiscal_periods
        JOIN s ON HireDate <= PeriodEnd AND (SeparationDate IS NULL OR SeparationDate > PeriodEnd))
  GROUP BY ALL HAVING count(*) >= 5),
opening AS (
  SELECT PeriodID, Department, count(DISTINCT EmployeeID) AS n FROM fiscal_periods
  JOIN s ON HireDate < PeriodStart AND (SeparationDate IS NULL OR SeparationDate >= PeriodStart) GROUP BY ALL),
separated AS (
  SELECT PeriodID, Department, count(*) AS n FROM fiscal_periods JOIN s ON SeparationDate BETWEEN PeriodStart AND PeriodEnd GROUP BY ALL),
filed AS (
  SELECT PeriodID, h.Department, count(*) AS n FROM case_log c JOIN id_bridge b ON b.Email = c.Email
  JOIN hris_export h ON h.EmployeeID = b.EmployeeID
  JOIN fiscal_periods ON CAST(timezone('UTC', c.OpenedAt) AS DATE) BETWEEN PeriodStart AND PeriodEnd GROUP BY ALL)
SELECT c.PeriodID, c.Department, Headcount, coalesce(x.n, 0) AS Separations,
       coalesce(x.n, 0) / ((Headcount + coalesce(o.n, 0)) / 2.0) AS TurnoverRate, coalesce(f.n, 0) AS Cases,
       coalesce(f.n, 0) / Headcount AS CasesPerEmployee, AvgEngagement
FROM closing c LEFT JOIN opening o USING (PeriodID, Department)
LEFT JOIN separated x USING (PeriodID, Department) LEFT JOIN filed f USING (PeriodID, Department)
"""
