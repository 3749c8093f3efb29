"""Headcount and turnover per fiscal period, and the median time to hire.

Spells are never paired with periods.  Each spell adds the days that no earlier
spell of the same person covers: one more head at their start, one less at
their end.  Summed per date, these changes fill a table no longer than the
calendar, and a headcount is their running total up to a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peoplelens.functions.expressions import count_when

def employee_spells(employment: DataFrame) -> DataFrame:
    """Spells of employees proper that do not end before they start."""
    return employment.where(
        (F.col("WorkerType") == "Employee")
        & (F.col("SeparationDate").isNull() | (F.col("SeparationDate") >= F.col("HireDate")))
    ).select("EmployeeID", "HireDate", "SeparationDate", "SeparationType", "Regretted")


def daily_changes(spells: DataFrame, *by: str) -> DataFrame:
    """Per date (and group): the change in distinct people with an active spell, and the separations."""
    earlier = Window.partitionBy("EmployeeID", *by).orderBy("HireDate", "SeparationDate").rowsBetween(Window.unboundedPreceding, -1)
    end = F.coalesce("SeparationDate", F.lit("9999-12-31").cast("date"))
    start = F.greatest("HireDate", F.max(end).over(earlier))
    new = spells.select("*", start.alias("_start"), end.alias("_end"))
    heads = new.where("_start < _end").select(*by, F.explode(F.array(F.struct(F.col("_start").alias("Day"), F.lit(1).alias("Change")), F.struct(F.col("_end").alias("Day"), F.lit(-1).alias("Change")))).alias("e"))
    voluntary = F.col("SeparationType") == "Voluntary"
    left = spells.where("SeparationDate IS NOT NULL").groupBy(*by, F.col("SeparationDate").alias("Day")).agg(
        F.count(F.lit(1)).alias("Separations"),
        count_when(voluntary).alias("Voluntary"),
        count_when(F.col("SeparationType") == "Involuntary").alias("Involuntary"),
        count_when(voluntary & F.coalesce(F.col("Regretted"), F.lit(False))).alias("Regretted"),
    )
    return heads.groupBy(*by, "e.Day").agg(F.sum("e.Change").alias("Change")).unionByName(left, allowMissingColumns=True)


def per_period(changes: DataFrame, periods: DataFrame, *by: str) -> DataFrame:
    """Opening and closing headcount and the separations of every period; both inputs are as short as the calendar."""
    day, inside = F.col("Day"), F.col("Day") >= F.col("PeriodStart")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return periods.join(changes, day <= F.col("PeriodEnd"), "left").groupBy("PeriodID", *by).agg(
        total(F.when(~inside, F.col("Change"))).alias("Opening"),
        total("Change").alias("Closing"),
        *[total(F.when(inside, F.col(c))).alias(c) for c in ("Separations", "Voluntary", "Involuntary", "Regretted")],
    )


def period_headcount(employment: DataFrame, periods: DataFrame) -> DataFrame:
    """Employees (contractors, interns and unknown types excluded) active on each period's last day."""
    counts = per_period(daily_changes(employee_spells(employment)), periods).select("PeriodID", F.col("Closing").alias("Headcount"))
    return periods.select("PeriodID", "PeriodType", "PeriodStart", "PeriodEnd").join(counts, "PeriodID").orderBy("PeriodID")


def period_turnover(employment: DataFrame, periods: DataFrame) -> DataFrame:
    """Separations over average headcount per period, split voluntary / involuntary / regretted."""
    out = per_period(daily_changes(employee_spells(employment)), periods)
    avg_hc = (F.col("Opening") + F.col("Closing")) / 2.0
    rates = {
        "TurnoverRate": "Separations",
        "VoluntaryRate": "Voluntary",
        "InvoluntaryRate": "Involuntary",
        "RegrettedRate": "Regretted",
    }
    for name, c in rates.items():
        out = out.withColumn(name, F.when(avg_hc > 0, F.col(c) / avg_hc))
    return out.orderBy("PeriodID")


def rehire_turnover(employment: DataFrame, periods: DataFrame) -> DataFrame:
    """Turnover of rehired employees and of first-time hires per period.

    A spell is a rehire when an earlier one of the same employee, as an
    employee too, ended by its start; a change of worker type is none.
    """
    spells = employee_spells(employment)
    before = Window.partitionBy("EmployeeID").orderBy("HireDate").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    history = F.collect_list(F.struct("HireDate", "SeparationDate")).over(before)
    again = F.exists(history, lambda s: (s["HireDate"] < F.col("HireDate")) & F.coalesce(s["SeparationDate"] <= F.col("HireDate"), F.lit(False)))
    spells = spells.withColumn("HireGroup", F.when(again, "Rehire").otherwise("First hire"))
    groups = periods.withColumn("HireGroup", F.explode(F.array(F.lit("First hire"), F.lit("Rehire"))))
    found = per_period(daily_changes(spells, "HireGroup"), periods, "HireGroup")
    out = groups.select("PeriodID", "HireGroup").join(found, ["PeriodID", "HireGroup"], "left").fillna(0)
    average = (F.col("Opening") + F.col("Closing")) / 2.0
    return out.select("PeriodID", "HireGroup", "Opening", "Closing", "Separations", F.when(average > 0, F.col("Separations") / average).alias("TurnoverRate"))


def median_time_to_hire(hires: DataFrame) -> DataFrame:
    """Median days to hire per current department over linked hires (even counts average the middle two)."""
    return hires.groupBy("Department").agg(
        F.count(F.lit(1)).alias("Hires"),
        F.median("TimeToHireDays").alias("MedianDaysToHire"),
    )


_SPELLS_SQL = """(SELECT * FROM employment WHERE WorkerType = 'Employee'
         AND (SeparationDate IS NULL OR SeparationDate >= HireDate))"""


def _headcount_on_sql(day: str) -> str:
    return (
        f"(SELECT count(DISTINCT s.EmployeeID) FROM {_SPELLS_SQL} s "
        f"WHERE s.HireDate <= {day} AND (s.SeparationDate IS NULL OR s.SeparationDate > {day}))"
    )


PERIOD_HEADCOUNT_SQL = f"""
SELECT p.PeriodID, p.PeriodType, p.PeriodStart, p.PeriodEnd, {_headcount_on_sql("p.PeriodEnd")} AS Headcount
FROM fiscal_periods p ORDER BY p.PeriodID
"""

PERIOD_TURNOVER_SQL = f"""
WITH c AS (
  SELECT p.PeriodID,
         {_headcount_on_sql("(p.PeriodStart - INTERVAL 1 DAY)::DATE")} AS Opening,
         {_headcount_on_sql("p.PeriodEnd")} AS Closing,
         (SELECT count(*) FROM {_SPELLS_SQL} s WHERE s.SeparationDate BETWEEN p.PeriodStart AND p.PeriodEnd) AS Separations,
         (SELECT count(*) FROM {_SPELLS_SQL} s WHERE s.SeparationDate BETWEEN p.PeriodStart AND p.PeriodEnd
            AND s.SeparationType = 'Voluntary') AS Voluntary,
         (SELECT count(*) FROM {_SPELLS_SQL} s WHERE s.SeparationDate BETWEEN p.PeriodStart AND p.PeriodEnd
            AND s.SeparationType = 'Involuntary') AS Involuntary,
         (SELECT count(*) FROM {_SPELLS_SQL} s WHERE s.SeparationDate BETWEEN p.PeriodStart AND p.PeriodEnd
            AND s.SeparationType = 'Voluntary' AND s.Regretted) AS Regretted
  FROM fiscal_periods p)
SELECT PeriodID, Opening, Closing, Separations, Voluntary, Involuntary, Regretted,
       CASE WHEN Opening + Closing = 0 THEN NULL ELSE Separations / ((Opening + Closing) / 2.0) END AS TurnoverRate,
       CASE WHEN Opening + Closing = 0 THEN NULL ELSE Voluntary / ((Opening + Closing) / 2.0) END AS VoluntaryRate,
       CASE WHEN Opening + Closing = 0 THEN NULL ELSE Involuntary / ((Opening + Closing) / 2.0) END AS InvoluntaryRate,
       CASE WHEN Opening + Closing = 0 THEN NULL ELSE Regretted / ((Opening + Closing) / 2.0) END AS RegrettedRate
FROM c ORDER BY PeriodID
"""

MEDIAN_TIME_TO_HIRE_SQL = """
SELECT h.Department, count(*) AS Hires, median(a.TimeToHireDays)::DOUBLE AS MedianDaysToHire
FROM hris_export h JOIN id_bridge b ON h.EmployeeID = b.EmployeeID
JOIN ats_export a ON a.CandidateID = b.CandidateID
GROUP BY h.Department
"""

_GROUPED_SQL = """(SELECT *, CASE WHEN EXISTS (SELECT 1 FROM s e WHERE e.EmployeeID = s.EmployeeID
    AND e.HireDate < s.HireDate AND e.SeparationDate <= s.HireDate) THEN 'Rehire' ELSE 'First hire' END AS HireGroup FROM s)"""

REHIRE_TURNOVER_SQL = f"""
WITH s AS (SELECT * FROM {_SPELLS_SQL}), g AS {_GROUPED_SQL}, c AS (
  SELECT PeriodID, h.HireGroup,
    (SELECT count(DISTINCT EmployeeID) FROM g WHERE g.HireGroup = h.HireGroup AND HireDate < PeriodStart
       AND (SeparationDate IS NULL OR SeparationDate >= PeriodStart)) AS Opening,
    (SELECT count(DISTINCT EmployeeID) FROM g WHERE g.HireGroup = h.HireGroup AND HireDate <= PeriodEnd
       AND (SeparationDate IS NULL OR SeparationDate > PeriodEnd)) AS Closing,
    (SELECT count(*) FROM g WHERE g.HireGroup = h.HireGroup AND SeparationDate BETWEEN PeriodStart AND PeriodEnd) AS Separations
  FROM fiscal_periods, (VALUES ('First hire'), ('Rehire')) h(HireGroup))
SELECT *, CASE WHEN Opening + Closing = 0 THEN NULL ELSE Separations / ((Opening + Closing) / 2.0) END AS TurnoverRate FROM c
"""
