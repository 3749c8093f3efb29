"""The ten departmental SQL reports and their close relatives.

Each report is one ``groupBy().agg()``, which Spark runs as a partial
aggregation inside every scan task followed by a final aggregation after
one shuffle of at most (groups x tasks) rows.  Group keys are compared
exactly as stored: 'Finance', 'finance' and 'Finance ' are three groups, and
NULL is a group of its own.  Ratios are exact and rounded half up.

Each ``*_SQL`` constant is a DuckDB query over the raw extracts (views named
after the tables) that states the same result; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peoplelens.functions.expressions import (
    count_when,
    is_leaver,
    is_yes,
    pct,
    round_ratio,
    tenths,
    tenure_band,
    ticket_band,
)
from peoplelens.operators.integration import employee_hires, tickets_per_employee


def _ordered(df: DataFrame, metric: str, key: str | list[str], ascending: bool = False) -> DataFrame:
    keys = [key] if isinstance(key, str) else key
    first = F.col(metric).asc_nulls_last() if ascending else F.col(metric).desc_nulls_last()
    return df.orderBy(first, *[F.col(k).asc_nulls_first() for k in keys])


def turnover_overall(hris: DataFrame) -> DataFrame:
    """Company-wide headcount, leavers and turnover rate (percent, 2 places)."""
    return hris.agg(
        F.count(F.lit(1)).alias("TotalEmployees"),
        count_when(is_leaver()).alias("TotalAttrition"),
    ).select("TotalEmployees", "TotalAttrition", pct("TotalAttrition", "TotalEmployees", 2).alias("TurnoverRatePct"))


TURNOVER_OVERALL_SQL = """
SELECT count(*) AS TotalEmployees,
       count(*) FILTER (WHERE Attrition = 'Yes') AS TotalAttrition,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST((2 * 10000 * count(*) FILTER (WHERE Attrition = 'Yes') + count(*)) // (2 * count(*)) AS DOUBLE) / 100
       END AS TurnoverRatePct
FROM hris_export
"""


def turnover_by_department(hris: DataFrame) -> DataFrame:
    """Headcount, leavers and turnover rate per department, highest rate first."""
    agg = hris.groupBy("Department").agg(
        F.count(F.lit(1)).alias("Headcount"),
        count_when(is_leaver()).alias("Attritions"),
    )
    out = agg.select("Department", "Headcount", "Attritions", pct("Attritions", "Headcount", 2).alias("TurnoverRatePct"))
    return _ordered(out, "TurnoverRatePct", "Department")


TURNOVER_BY_DEPARTMENT_SQL = """
SELECT Department, Headcount, Attritions,
       CAST((2 * 10000 * Attritions + Headcount) // (2 * Headcount) AS DOUBLE) / 100 AS TurnoverRatePct
FROM (SELECT Department, count(*) AS Headcount,
             count(*) FILTER (WHERE Attrition = 'Yes') AS Attritions
      FROM hris_export GROUP BY Department)
ORDER BY TurnoverRatePct DESC NULLS LAST, Department ASC NULLS FIRST
"""


_TENURE_BAND_SQL = """CASE WHEN TenureYears < 1 THEN '0-1 years' WHEN TenureYears < 2 THEN '1-2 years'
            WHEN TenureYears < 5 THEN '2-5 years' WHEN TenureYears < 10 THEN '5-10 years'
            ELSE '10+ years' END"""


def turnover_by_tenure(hris: DataFrame) -> DataFrame:
    """Headcount and turnover rate per tenure band, highest rate first."""
    agg = hris.groupBy(tenure_band().alias("TenureBand")).agg(
        F.count(F.lit(1)).alias("Headcount"),
        count_when(is_leaver()).alias("Attritions"),
    )
    out = agg.select("TenureBand", "Headcount", pct("Attritions", "Headcount", 2).alias("TurnoverRatePct"))
    return _ordered(out, "TurnoverRatePct", "TenureBand")


TURNOVER_BY_TENURE_SQL = f"""
SELECT TenureBand, Headcount,
       CAST((2 * 10000 * Attritions + Headcount) // (2 * Headcount) AS DOUBLE) / 100 AS TurnoverRatePct
FROM (SELECT {_TENURE_BAND_SQL} AS TenureBand, count(*) AS Headcount,
             count(*) FILTER (WHERE Attrition = 'Yes') AS Attritions
      FROM hris_export GROUP BY 1)
ORDER BY TurnoverRatePct DESC NULLS LAST, TenureBand ASC NULLS FIRST
"""


def turnover_by_department_and_tenure(hris: DataFrame) -> DataFrame:
    """Headcount and turnover per (department, tenure band), highest rate first."""
    agg = hris.groupBy("Department", tenure_band().alias("TenureBand")).agg(
        F.count(F.lit(1)).alias("Headcount"),
        count_when(is_leaver()).alias("Attritions"),
    )
    out = agg.select(
        "Department", "TenureBand", "Headcount", "Attritions", pct("Attritions", "Headcount", 2).alias("TurnoverRatePct")
    )
    return _ordered(out, "TurnoverRatePct", ["Department", "TenureBand"])


TURNOVER_BY_DEPARTMENT_AND_TENURE_SQL = f"""
SELECT Department, TenureBand, Headcount, Attritions,
       CAST((2 * 10000 * Attritions + Headcount) // (2 * Headcount) AS DOUBLE) / 100 AS TurnoverRatePct
FROM (SELECT Department, {_TENURE_BAND_SQL} AS TenureBand, count(*) AS Headcount,
             count(*) FILTER (WHERE Attrition = 'Yes') AS Attritions
      FROM hris_export GROUP BY 1, 2)
ORDER BY TurnoverRatePct DESC NULLS LAST, Department ASC NULLS FIRST, TenureBand ASC NULLS FIRST
"""


def compensation_by_department(hris: DataFrame) -> DataFrame:
    """Salary minimum, mean (whole dollars), maximum and range per department."""
    agg = hris.groupBy("Department").agg(
        F.count(F.lit(1)).alias("Headcount"),
        F.min("AnnualSalary").alias("MinSalary"),
        F.sum("AnnualSalary").alias("_sum"),
        F.count("AnnualSalary").alias("_n"),
        F.max("AnnualSalary").alias("MaxSalary"),
    )
    out = agg.select(
        "Department",
        "Headcount",
        "MinSalary",
        round_ratio("_sum", "_n", 0).alias("AvgSalary"),
        "MaxSalary",
        pct(F.col("MaxSalary") - F.col("MinSalary"), "MinSalary", 1).alias("SalaryRangePct"),
    )
    return _ordered(out, "AvgSalary", "Department")


COMPENSATION_BY_DEPARTMENT_SQL = """
SELECT Department, Headcount, MinSalary,
       CASE WHEN n = 0 THEN NULL ELSE CAST((2 * s + n) // (2 * n) AS DOUBLE) END AS AvgSalary,
       MaxSalary,
       CASE WHEN MinSalary IS NULL OR MinSalary = 0 THEN NULL
            ELSE CAST((2 * 1000 * (MaxSalary - MinSalary) + MinSalary) // (2 * MinSalary) AS DOUBLE) / 10 END AS SalaryRangePct
FROM (SELECT Department, count(*) AS Headcount, min(AnnualSalary) AS MinSalary,
             CAST(sum(AnnualSalary) AS BIGINT) AS s, count(AnnualSalary) AS n, max(AnnualSalary) AS MaxSalary
      FROM hris_export GROUP BY Department)
ORDER BY AvgSalary DESC NULLS LAST, Department ASC NULLS FIRST
"""


def engagement_by_department(hris: DataFrame) -> DataFrame:
    """Mean engagement (2 places) and the share scoring 2 or less, highest share first."""
    agg = hris.groupBy("Department").agg(
        F.sum("EngagementScore").alias("_sum"),
        F.count("EngagementScore").alias("_n"),
        count_when(F.col("EngagementScore") <= 2).alias("LowEngagementCount"),
        F.count(F.lit(1)).alias("Headcount"),
    )
    out = agg.select(
        "Department",
        round_ratio("_sum", "_n", 2).alias("AvgEngagement"),
        "LowEngagementCount",
        "Headcount",
        pct("LowEngagementCount", "Headcount", 1).alias("LowEngagementPct"),
    )
    return _ordered(out, "LowEngagementPct", "Department")


ENGAGEMENT_BY_DEPARTMENT_SQL = """
SELECT Department,
       CASE WHEN n = 0 THEN NULL ELSE CAST((2 * 100 * s + n) // (2 * n) AS DOUBLE) / 100 END AS AvgEngagement,
       LowEngagementCount, Headcount,
       CAST((2 * 1000 * LowEngagementCount + Headcount) // (2 * Headcount) AS DOUBLE) / 10 AS LowEngagementPct
FROM (SELECT Department, CAST(sum(EngagementScore) AS BIGINT) AS s, count(EngagementScore) AS n,
             count(*) FILTER (WHERE EngagementScore <= 2) AS LowEngagementCount, count(*) AS Headcount
      FROM hris_export GROUP BY Department)
ORDER BY LowEngagementPct DESC NULLS LAST, Department ASC NULLS FIRST
"""


def overtime_by_department(hris: DataFrame) -> DataFrame:
    """Overtime share per department and turnover among overtime staff."""
    ot = is_yes("OverTime")
    agg = hris.groupBy("Department").agg(
        F.count(F.lit(1)).alias("Headcount"),
        count_when(ot).alias("OvertimeCount"),
        count_when(ot & is_leaver()).alias("_ot_leavers"),
    )
    out = agg.select(
        "Department",
        "Headcount",
        "OvertimeCount",
        pct("OvertimeCount", "Headcount", 1).alias("OvertimePct"),
        pct("_ot_leavers", "OvertimeCount", 1).alias("OvertimeAttritionPct"),
    )
    return _ordered(out, "OvertimePct", "Department")


OVERTIME_BY_DEPARTMENT_SQL = """
SELECT Department, Headcount, OvertimeCount,
       CAST((2 * 1000 * OvertimeCount + Headcount) // (2 * Headcount) AS DOUBLE) / 10 AS OvertimePct,
       CASE WHEN OvertimeCount = 0 THEN NULL
            ELSE CAST((2 * 1000 * ot_leavers + OvertimeCount) // (2 * OvertimeCount) AS DOUBLE) / 10 END AS OvertimeAttritionPct
FROM (SELECT Department, count(*) AS Headcount,
             count(*) FILTER (WHERE OverTime = 'Yes') AS OvertimeCount,
             count(*) FILTER (WHERE OverTime = 'Yes' AND Attrition = 'Yes') AS ot_leavers
      FROM hris_export GROUP BY Department)
ORDER BY OvertimePct DESC NULLS LAST, Department ASC NULLS FIRST
"""


def time_to_hire(hris: DataFrame, bridge: DataFrame, ats: DataFrame) -> DataFrame:
    """Hires and mean/min/max days to hire per current department, slowest first."""
    hires = employee_hires(hris, bridge, ats)
    agg = hires.groupBy("Department").agg(
        F.count(F.lit(1)).alias("Hires"),
        F.sum("TimeToHireDays").alias("_sum"),
        F.count("TimeToHireDays").alias("_n"),
        F.min("TimeToHireDays").alias("MinDays"),
        F.max("TimeToHireDays").alias("MaxDays"),
    )
    out = agg.select("Department", "Hires", round_ratio("_sum", "_n", 1).alias("AvgDaysToHire"), "MinDays", "MaxDays")
    return _ordered(out, "AvgDaysToHire", "Department")


_HIRES_SQL = """(SELECT h.EmployeeID, h.Department, h.JobRole, h.Attrition, a.CandidateID, a.HireSource,
               a.TimeToHireDays, a.HireDate, a.Department AS HireDepartment
        FROM hris_export h JOIN id_bridge b ON h.EmployeeID = b.EmployeeID
        JOIN ats_export a ON a.CandidateID = b.CandidateID)"""

TIME_TO_HIRE_SQL = f"""
SELECT Department, Hires,
       CASE WHEN n = 0 THEN NULL ELSE CAST((2 * 10 * s + n) // (2 * n) AS DOUBLE) / 10 END AS AvgDaysToHire,
       MinDays, MaxDays
FROM (SELECT Department, count(*) AS Hires, CAST(sum(TimeToHireDays) AS BIGINT) AS s, count(TimeToHireDays) AS n,
             min(TimeToHireDays) AS MinDays, max(TimeToHireDays) AS MaxDays
      FROM {_HIRES_SQL} GROUP BY Department)
ORDER BY AvgDaysToHire DESC NULLS LAST, Department ASC NULLS FIRST
"""


def hire_source_effectiveness(hris: DataFrame, bridge: DataFrame, ats: DataFrame) -> DataFrame:
    """Hires, leavers and attrition rate per recruiting channel, lowest attrition first."""
    hires = employee_hires(hris, bridge, ats)
    agg = hires.groupBy("HireSource").agg(
        F.count(F.lit(1)).alias("TotalHires"),
        count_when(is_leaver()).alias("Attritions"),
    )
    out = agg.select("HireSource", "TotalHires", "Attritions", pct("Attritions", "TotalHires", 2).alias("AttritionRatePct"))
    return _ordered(out, "AttritionRatePct", "HireSource", ascending=True)


HIRE_SOURCE_EFFECTIVENESS_SQL = f"""
SELECT HireSource, TotalHires, Attritions,
       CAST((2 * 10000 * Attritions + TotalHires) // (2 * TotalHires) AS DOUBLE) / 100 AS AttritionRatePct
FROM (SELECT HireSource, count(*) AS TotalHires, count(*) FILTER (WHERE Attrition = 'Yes') AS Attritions
      FROM {_HIRES_SQL} GROUP BY HireSource)
ORDER BY AttritionRatePct ASC NULLS LAST, HireSource ASC NULLS FIRST
"""


def promotion_gap(hris: DataFrame, years: float = 3) -> DataFrame:
    """Years since promotion and the share stagnant for over ``years``, highest share first."""
    y = F.col("YearsSinceLastPromotion")
    agg = hris.groupBy("Department").agg(
        F.sum(tenths(y)).alias("_tenths"),
        F.count(y).alias("_n"),
        count_when(y > F.lit(years)).alias("StagnantCount"),
        F.count(F.lit(1)).alias("Headcount"),
    )
    out = agg.select(
        "Department",
        round_ratio("_tenths", F.col("_n") * 10, 2).alias("AvgYearsSincePromo"),
        "StagnantCount",
        "Headcount",
        pct("StagnantCount", "Headcount", 1).alias("StagnantPct"),
    )
    return _ordered(out, "StagnantPct", "Department")


PROMOTION_GAP_SQL = """
SELECT Department,
       CASE WHEN n = 0 THEN NULL ELSE CAST((2 * 100 * t + 10 * n) // (2 * 10 * n) AS DOUBLE) / 100 END AS AvgYearsSincePromo,
       StagnantCount, Headcount,
       CAST((2 * 1000 * StagnantCount + Headcount) // (2 * Headcount) AS DOUBLE) / 10 AS StagnantPct
FROM (SELECT Department, CAST(sum(CAST(round(YearsSinceLastPromotion * 10) AS BIGINT)) AS BIGINT) AS t,
             count(YearsSinceLastPromotion) AS n,
             count(*) FILTER (WHERE YearsSinceLastPromotion > 3) AS StagnantCount, count(*) AS Headcount
      FROM hris_export GROUP BY Department)
ORDER BY StagnantPct DESC NULLS LAST, Department ASC NULLS FIRST
"""


def ticket_vs_attrition(
    hris: DataFrame, bridge: DataFrame, cases: DataFrame, missing_as_zero: bool = False
) -> DataFrame:
    """Attrition rate per HR-case volume band.

    By default an employee without matched cases keeps a NULL count, which
    fails every band test and lands in '8+ tickets'; that is the report's
    long-standing definition, kept so figures stay comparable over time.
    ``missing_as_zero=True`` counts them as 0.
    """
    tickets = tickets_per_employee(cases, bridge)
    joined = hris.select("EmployeeID", "Attrition").join(tickets, "EmployeeID", "left")
    count = F.col("TicketCount")
    if missing_as_zero:
        count = F.coalesce(count, F.lit(0))
    agg = joined.groupBy(ticket_band(count).alias("TicketBand")).agg(
        F.count(F.lit(1)).alias("Employees"),
        count_when(is_leaver()).alias("_leavers"),
    )
    out = agg.select("TicketBand", "Employees", pct("_leavers", "Employees", 2).alias("AttritionRatePct"))
    return _ordered(out, "AttritionRatePct", "TicketBand")


def _ticket_vs_attrition_sql(count_expr: str) -> str:
    return f"""
SELECT TicketBand, Employees,
       CAST((2 * 10000 * leavers + Employees) // (2 * Employees) AS DOUBLE) / 100 AS AttritionRatePct
FROM (SELECT CASE WHEN {count_expr} = 0 THEN '0 tickets' WHEN {count_expr} BETWEEN 1 AND 3 THEN '1-3 tickets'
                  WHEN {count_expr} BETWEEN 4 AND 7 THEN '4-7 tickets' ELSE '8+ tickets' END AS TicketBand,
             count(*) AS Employees, count(*) FILTER (WHERE h.Attrition = 'Yes') AS leavers
      FROM hris_export h LEFT JOIN
           (SELECT b.EmployeeID, count(*) AS TicketCount
            FROM case_log c JOIN id_bridge b ON c.Email = b.Email GROUP BY b.EmployeeID) t
        ON h.EmployeeID = t.EmployeeID
      GROUP BY 1)
ORDER BY AttritionRatePct DESC NULLS LAST, TicketBand ASC NULLS FIRST
"""


TICKET_VS_ATTRITION_SQL = _ticket_vs_attrition_sql("t.TicketCount")
TICKET_VS_ATTRITION_CORRECTED_SQL = _ticket_vs_attrition_sql("coalesce(t.TicketCount, 0)")


# The ten reports published together, in their customary order.
SQL_REPORTS = [
    "turnover_overall",
    "turnover_by_department",
    "turnover_by_tenure",
    "compensation_by_department",
    "engagement_by_department",
    "overtime_by_department",
    "time_to_hire",
    "hire_source_effectiveness",
    "promotion_gap",
    "ticket_vs_attrition",
]


def run_sql_report(name: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Run one of the ten reports by name over the raw extracts."""
    h, b, a, c = (tables.get(k) for k in ("hris_export", "id_bridge", "ats_export", "case_log"))
    if name in ("time_to_hire", "hire_source_effectiveness"):
        return globals()[name](h, b, a)
    if name == "ticket_vs_attrition":
        return ticket_vs_attrition(h, b, c)
    return globals()[name](h)
