"""Internal movement and returns: department moves since hire, rehires, open cases.

Rehires rank each employee's spells by hire date with a window partitioned
by ``EmployeeID``; a partition holds one employee's spells, a handful of
rows, so no window task grows with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def hire_department_moves(hires: DataFrame) -> DataFrame:
    """Employees per (department at hire, current department) pair where the two differ.

    Both must be known, and spellings that differ only in case or outer spaces are one department.
    """
    name = lambda c: F.lower(F.trim(c))
    moved = hires.where(name("HireDepartment") != name("Department"))
    return (
        moved.groupBy("HireDepartment", "Department")
        .agg(F.count(F.lit(1)).alias("Employees"))
        .orderBy(F.col("Employees").desc(), F.col("HireDepartment").asc_nulls_first(), F.col("Department").asc_nulls_first())
    )


HIRE_DEPARTMENT_MOVES_SQL = """
SELECT a.Department AS HireDepartment, h.Department, count(*) AS Employees
FROM hris_export h JOIN id_bridge b ON h.EmployeeID = b.EmployeeID
JOIN ats_export a ON a.CandidateID = b.CandidateID
WHERE lower(trim(a.Department)) <> lower(trim(h.Department))
GROUP BY 1, 2
ORDER BY Employees DESC, HireDepartment ASC NULLS FIRST, h.Department ASC NULLS FIRST
"""


def rehires(employment: DataFrame) -> DataFrame:
    """Employees with more than one spell: spells, latest hire and days since the previous separation."""
    w = Window.partitionBy("EmployeeID").orderBy("HireDate")
    ranked = employment.select(
        "EmployeeID",
        "HireDate",
        F.lag("SeparationDate").over(w).alias("_prev_sep"),
        F.row_number().over(w).alias("_n"),
        F.count(F.lit(1)).over(Window.partitionBy("EmployeeID")).alias("Spells"),
    )
    latest = ranked.where((F.col("Spells") > 1) & (F.col("_n") == F.col("Spells")))
    return latest.select(
        "EmployeeID",
        "Spells",
        F.col("HireDate").alias("LatestHireDate"),
        F.datediff("HireDate", "_prev_sep").cast("long").alias("DaysAway"),
    )


REHIRES_SQL = """
SELECT EmployeeID, Spells, HireDate AS LatestHireDate, CAST(HireDate - prev_sep AS BIGINT) AS DaysAway
FROM (SELECT EmployeeID, HireDate,
             lag(SeparationDate) OVER (PARTITION BY EmployeeID ORDER BY HireDate) AS prev_sep,
             row_number() OVER (PARTITION BY EmployeeID ORDER BY HireDate) AS n,
             count(*) OVER (PARTITION BY EmployeeID) AS Spells
      FROM employment)
WHERE Spells > 1 AND n = Spells
"""


def open_case_backlog(cases: DataFrame) -> DataFrame:
    """Cases still open (no resolution days yet) per category, with the oldest opening time."""
    return (
        cases.where(F.col("DaysToResolve").isNull())
        .groupBy("TicketCategory")
        .agg(F.count(F.lit(1)).alias("OpenCases"), F.min("OpenedAt").alias("OldestOpenedAt"))
        .orderBy(F.col("OpenCases").desc(), F.col("TicketCategory").asc_nulls_first())
    )


OPEN_CASE_BACKLOG_SQL = """
SELECT TicketCategory, count(*) AS OpenCases, min(OpenedAt) AS OldestOpenedAt
FROM case_log WHERE DaysToResolve IS NULL GROUP BY TicketCategory
ORDER BY OpenCases DESC, TicketCategory ASC NULLS FIRST
"""


def case_resolution_backlog(register: DataFrame, periods: DataFrame) -> DataFrame:
    """Cases open at the end of each fiscal period, per category and age band.

    Cases are first totalled by opening and closing day, so what meets the
    periods is bounded by the calendar.  Cases without an opening time, or
    closed before it, are never open.
    """
    day = lambda c: F.to_date(F.to_utc_timestamp(F.col(c), F.current_timezone()))
    valid = register.where("OpenedAt IS NOT NULL AND (ClosedAt IS NULL OR ClosedAt >= OpenedAt)")
    daily = valid.groupBy("TicketCategory", day("OpenedAt").alias("_opened"), day("ClosedAt").alias("_closed")).agg(F.count(F.lit(1)).alias("_n"), F.min("OpenedAt").alias("_first"))
    end = F.col("PeriodEnd")
    still_open = (F.col("_opened") <= end) & (F.col("_closed").isNull() | (F.col("_closed") > end))
    age = F.datediff(end, "_opened")
    band = F.when(age <= 7, "0-7 days").when(age <= 30, "8-30 days").when(age <= 90, "31-90 days").otherwise("91+ days")
    found = daily.join(F.broadcast(periods.select("PeriodID", "PeriodEnd")), still_open)
    return found.groupBy("PeriodID", "TicketCategory", band.alias("AgeBand")).agg(F.sum("_n").alias("OpenCases"), F.min("_first").alias("OldestOpenedAt"))


CASE_RESOLUTION_BACKLOG_SQL = """
SELECT PeriodID, TicketCategory,
       CASE WHEN age <= 7 THEN '0-7 days' WHEN age <= 30 THEN '8-30 days' WHEN age <= 90 THEN '31-90 days' ELSE '91+ days' END AS AgeBand,
       count(*) AS OpenCases, min(OpenedAt) AS OldestOpenedAt
FROM (SELECT PeriodID, TicketCategory, OpenedAt, PeriodEnd - CAST(timezone('UTC', OpenedAt) AS DATE) AS age
      FROM case_register JOIN fiscal_periods ON timezone('UTC', OpenedAt) < PeriodEnd + INTERVAL 1 DAY
       AND (ClosedAt IS NULL OR timezone('UTC', ClosedAt) >= PeriodEnd + INTERVAL 1 DAY)
      WHERE ClosedAt IS NULL OR ClosedAt >= OpenedAt)
GROUP BY ALL
"""
