"""Endpoint summaries, frequency tables and case-desk profiles.

Everything that goes through the crosswalk email starts from the
per-mailbox (or per mailbox-and-category) pre-aggregate, so the skewed
shared mailbox contributes one row per task to the shuffle, never its raw
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peoplelens.functions.expressions import pct, round_ratio
from peoplelens.functions.sqltext import half_even
from peoplelens.operators.integration import mailbox_totals


def hiring_source_summary(ats: DataFrame) -> DataFrame:
    """Per channel: candidates with an id and mean days to hire (1 place, half to even)."""
    agg = (
        ats.where(F.col("HireSource").isNotNull())
        .groupBy("HireSource")
        .agg(
            F.count("CandidateID").alias("Count"),
            F.sum("TimeToHireDays").alias("_sum"),
            F.count("TimeToHireDays").alias("_n"),
        )
    )
    return agg.select("HireSource", "Count", round_ratio("_sum", "_n", 1, mode="half_even").alias("AvgTimeToHire"))


HIRING_SOURCE_SUMMARY_SQL = f"""
SELECT HireSource, Count, {half_even("s", "n", 1)} AS AvgTimeToHire
FROM (SELECT HireSource, count(CandidateID) AS Count, CAST(sum(TimeToHireDays) AS BIGINT) AS s,
             count(TimeToHireDays) AS n
      FROM ats_export WHERE HireSource IS NOT NULL GROUP BY HireSource)
"""


def ticket_summary(cases: DataFrame) -> DataFrame:
    """Per mailbox as stored: categorised cases, escalations and mean days (2 places, half to even)."""
    totals = mailbox_totals(cases)
    return totals.select(
        "Email",
        "TicketCount",
        F.coalesce(F.col("EscalatedTickets"), F.lit(0).cast("long")).alias("EscalatedCount"),
        round_ratio("_resolve_sum", "_resolve_n", 2, mode="half_even").alias("AvgResolveDays"),
    )


TICKET_SUMMARY_SQL = f"""
SELECT Email, TicketCount, EscalatedCount, {half_even("s", "n", 2)} AS AvgResolveDays
FROM (SELECT Email, count(TicketCategory) AS TicketCount, CAST(coalesce(sum(Escalated), 0) AS BIGINT) AS EscalatedCount,
             CAST(sum(DaysToResolve) AS BIGINT) AS s, count(DaysToResolve) AS n
      FROM case_log WHERE Email IS NOT NULL GROUP BY Email)
"""


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency table of the non-NULL values of ``column``, most common first."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("Count"))
        .orderBy(F.col("Count").desc(), F.col(column).asc())
    )


def value_counts_sql(table: str, column: str) -> str:
    return (
        f"SELECT {column}, count(*) AS Count FROM {table} WHERE {column} IS NOT NULL "
        f"GROUP BY {column} ORDER BY Count DESC, {column}"
    )


def case_log_profile(cases: DataFrame, hris: DataFrame, bridge: DataFrame) -> DataFrame:
    """One row: total cases, distinct mailboxes, bridged employees and cases per employee."""
    case_stats = cases.agg(
        F.count(F.lit(1)).alias("TotalTickets"),
        F.count_distinct("Email").alias("DistinctEmails"),
    )
    employees = hris.select("EmployeeID").join(bridge.select("EmployeeID"), "EmployeeID", "left_semi").agg(
        F.count(F.lit(1)).alias("Employees")
    )
    return case_stats.crossJoin(employees).select(
        "TotalTickets",
        "DistinctEmails",
        "Employees",
        round_ratio("TotalTickets", "Employees", 1, mode="half_even").alias("TicketsPerEmployee"),
    )


CASE_LOG_PROFILE_SQL = f"""
SELECT t.TotalTickets, t.DistinctEmails, e.Employees,
       {half_even("t.TotalTickets", "e.Employees", 1)} AS TicketsPerEmployee
FROM (SELECT count(*) AS TotalTickets, count(DISTINCT Email) AS DistinctEmails FROM case_log) t,
     (SELECT count(*) AS Employees FROM hris_export h
      WHERE EXISTS (SELECT 1 FROM id_bridge b WHERE b.EmployeeID = h.EmployeeID)) e
"""


def _cases_by_employee_department(cases: DataFrame, bridge: DataFrame, hris: DataFrame, *keys: str) -> DataFrame:
    """Per-(mailbox, keys) case totals carried to the employees' departments."""
    per_mailbox = (
        cases.where(F.col("Email").isNotNull())
        .groupBy("Email", *keys)
        .agg(
            F.count(F.lit(1)).alias("Cases"),
            F.count(F.when(F.col("Escalated") == 1, F.lit(1))).alias("EscalatedCases"),
        )
    )
    people = bridge.select("EmployeeID", "Email").join(hris.select("EmployeeID", "Department"), "EmployeeID", "inner")
    return per_mailbox.join(people, "Email", "inner")


def escalation_rate_by_department(cases: DataFrame, bridge: DataFrame, hris: DataFrame) -> DataFrame:
    """Matched cases and the escalated share per employee department (1 place, half up)."""
    matched = _cases_by_employee_department(cases, bridge, hris)
    agg = matched.groupBy("Department").agg(
        F.sum("Cases").alias("Cases"), F.sum("EscalatedCases").alias("EscalatedCases")
    )
    return agg.select(
        "Department", "Cases", "EscalatedCases", pct("EscalatedCases", "Cases", 1).alias("EscalationPct")
    ).orderBy(F.col("EscalationPct").desc_nulls_last(), F.col("Department").asc_nulls_first())


ESCALATION_RATE_BY_DEPARTMENT_SQL = """
SELECT Department, Cases, EscalatedCases,
       CAST((2 * 1000 * EscalatedCases + Cases) // (2 * Cases) AS DOUBLE) / 10 AS EscalationPct
FROM (SELECT h.Department, count(*) AS Cases, count(*) FILTER (WHERE c.Escalated = 1) AS EscalatedCases
      FROM case_log c JOIN id_bridge b ON c.Email = b.Email JOIN hris_export h ON h.EmployeeID = b.EmployeeID
      GROUP BY h.Department)
ORDER BY EscalationPct DESC NULLS LAST, Department ASC NULLS FIRST
"""


def ticket_category_by_department(cases: DataFrame, bridge: DataFrame, hris: DataFrame) -> DataFrame:
    """Matched cases per (employee department, case category)."""
    matched = _cases_by_employee_department(cases, bridge, hris, "TicketCategory")
    return (
        matched.groupBy("Department", "TicketCategory")
        .agg(F.sum("Cases").alias("Cases"))
        .orderBy(F.col("Department").asc_nulls_first(), F.col("Cases").desc(), F.col("TicketCategory").asc_nulls_first())
    )


TICKET_CATEGORY_BY_DEPARTMENT_SQL = """
SELECT h.Department, c.TicketCategory, count(*) AS Cases
FROM case_log c JOIN id_bridge b ON c.Email = b.Email JOIN hris_export h ON h.EmployeeID = b.EmployeeID
GROUP BY h.Department, c.TicketCategory
ORDER BY h.Department ASC NULLS FIRST, Cases DESC, c.TicketCategory ASC NULLS FIRST
"""


def case_volume(cases: DataFrame, bridge: DataFrame) -> DataFrame:
    """Cases opened per employee per calendar month (UTC), late arrivals in their opening month."""
    opened_utc = F.to_utc_timestamp(F.col("OpenedAt"), F.current_timezone())
    per_mailbox = (
        cases.where(F.col("Email").isNotNull() & F.col("OpenedAt").isNotNull())
        .groupBy("Email", F.trunc(F.to_date(opened_utc), "month").alias("Month"))
        .agg(F.count(F.lit(1)).alias("Cases"))
    )
    return bridge.select("EmployeeID", "Email").join(per_mailbox, "Email", "inner").select("EmployeeID", "Month", "Cases")


CASE_VOLUME_SQL = """
SELECT b.EmployeeID, CAST(date_trunc('month', timezone('UTC', c.OpenedAt)) AS DATE) AS Month, count(*) AS Cases
FROM case_log c JOIN id_bridge b ON c.Email = b.Email
WHERE c.OpenedAt IS NOT NULL
GROUP BY 1, 2
"""


def approx_distinct_mailboxes(cases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL mailboxes (relative standard deviation ``rsd``)."""
    return cases.agg(F.approx_count_distinct("Email", rsd).cast("long").alias("ApproxDistinctEmails"))


def approx_quantiles(
    df: DataFrame, value: str, by: str, quantiles: dict[str, float], accuracy: int = 10000
) -> DataFrame:
    """Per-group quantile answers from mergeable sketches (rank error 1/accuracy)."""
    probs = list(quantiles.values())
    agg = (
        df.where(F.col(value).isNotNull())
        .groupBy(by)
        .agg(F.percentile_approx(value, probs, accuracy).alias("_q"), F.count(F.lit(1)).alias("_n"))
    )
    cols = [F.col("_q")[i].cast("long").alias(name) for i, name in enumerate(quantiles)]
    return agg.select(by, "_n", *cols)


def approx_time_to_hire_quantiles(ats: DataFrame) -> DataFrame:
    """Quartiles of days to hire per recruiting channel (NULL channel as a group)."""
    q = approx_quantiles(ats, "TimeToHireDays", "HireSource", {"P25": 0.25, "P50": 0.5, "P75": 0.75})
    return q.select("HireSource", "P25", "P50", "P75")


def approx_resolve_days_median(cases: DataFrame) -> DataFrame:
    """Median and 90th percentile of resolution days per case category."""
    q = approx_quantiles(cases, "DaysToResolve", "TicketCategory", {"P50": 0.5, "P90": 0.9})
    return q.select("TicketCategory", F.col("_n").alias("Cases"), "P50", "P90")
