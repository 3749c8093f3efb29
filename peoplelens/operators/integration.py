"""Bringing the HR, crosswalk, tracker and case-desk records together.

The three systems use three keys: ``EmployeeID`` (HR), ``CandidateID``
(tracker) and ``Email`` (case desk); the crosswalk ``id_bridge`` maps them.
Every join is a single-column equi-join, so NULL keys never match.

The case log is the largest table and one shared mailbox files about a tenth
of it.  It is therefore always aggregated per ``Email`` first (partial
aggregation happens inside the scan tasks), and only the per-mailbox rows,
one per mailbox, reach the join.  No join ever sees the hot key's raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peoplelens.functions.similarity import first_name_similarity
from peoplelens.schemas import HRIS_COLUMNS


def employee_hires(hris: DataFrame, bridge: DataFrame, ats: DataFrame) -> DataFrame:
    """Employees linked to their tracker record; those without one drop out."""
    people = hris.select("EmployeeID", "Department", "JobRole", "Attrition")
    keys = bridge.select("EmployeeID", "CandidateID").where(F.col("CandidateID").isNotNull())
    hires = ats.select(
        "CandidateID", "HireSource", "TimeToHireDays", "HireDate", F.col("Department").alias("HireDepartment")
    )
    return people.join(keys, "EmployeeID", "inner").join(hires, "CandidateID", "inner").select(
        "EmployeeID",
        "Department",
        "JobRole",
        "Attrition",
        "CandidateID",
        "HireSource",
        "TimeToHireDays",
        "HireDate",
        "HireDepartment",
    )


def integrate_sources(hris: DataFrame, bridge: DataFrame, ats: DataFrame) -> DataFrame:
    """Every employee once, with crosswalk keys and the tracker's name, source, days and date."""
    keys = bridge.select("EmployeeID", "CandidateID", "TrueName", "Email")
    hires = ats.select("CandidateID", "CandidateName", "HireSource", "TimeToHireDays", "HireDate")
    return (
        hris.select(*HRIS_COLUMNS)
        .join(keys, "EmployeeID", "left")
        .join(hires, "CandidateID", "left")
        .select(
            *HRIS_COLUMNS,
            "CandidateID",
            "TrueName",
            "Email",
            "CandidateName",
            "HireSource",
            "TimeToHireDays",
            "HireDate",
        )
    )


def mailbox_totals(cases: DataFrame) -> DataFrame:
    """Per-mailbox case totals: the pre-aggregate every email join starts from.

    ``Cases`` counts all rows, ``TicketCount`` rows with a category,
    ``EscalatedTickets`` the sum of known escalation flags, and
    ``_resolve_sum``/``_resolve_n`` carry the mean's parts.
    """
    return (
        cases.where(F.col("Email").isNotNull())
        .groupBy("Email")
        .agg(
            F.count(F.lit(1)).alias("Cases"),
            F.count("TicketCategory").alias("TicketCount"),
            F.sum("Escalated").cast("long").alias("EscalatedTickets"),
            F.count(F.when(F.col("Escalated") == 1, F.lit(1))).alias("EscalatedCases"),
            F.sum("DaysToResolve").alias("_resolve_sum"),
            F.count("DaysToResolve").alias("_resolve_n"),
        )
    )


def tickets_per_employee(cases: DataFrame, bridge: DataFrame) -> DataFrame:
    """Matched case rows per employee (all rows counted), employees with at least one.

    ``id_bridge`` holds one row per ``EmployeeID``, so joining the per-mailbox
    totals to it yields each employee once; namesakes sharing a mailbox each
    receive all of its cases.
    """
    totals = mailbox_totals(cases).select("Email", F.col("Cases").alias("TicketCount"))
    return bridge.select("EmployeeID", "Email").join(totals, "Email", "inner").select("EmployeeID", "TicketCount")


def attach_tickets(employees: DataFrame, bridge: DataFrame, cases: DataFrame) -> DataFrame:
    """Add unrounded ``TicketCount, EscalatedTickets, AvgResolveDays`` to every employee.

    ``employees`` needs ``EmployeeID``; when it already carries ``Email``
    that column is used, otherwise the crosswalk supplies it.  Employees
    without cases get zeros.
    """
    totals = mailbox_totals(cases).select(
        "Email",
        "TicketCount",
        "EscalatedTickets",
        (F.col("_resolve_sum") / F.col("_resolve_n")).alias("AvgResolveDays"),
    )
    base = employees
    drop_email = False
    if "Email" not in employees.columns:
        base = employees.join(bridge.select("EmployeeID", "Email"), "EmployeeID", "left")
        drop_email = True
    out = base.join(totals, "Email", "left").withColumns(
        {
            "TicketCount": F.coalesce(F.col("TicketCount"), F.lit(0).cast("long")),
            "EscalatedTickets": F.coalesce(F.col("EscalatedTickets"), F.lit(0).cast("long")),
            "AvgResolveDays": F.coalesce(F.col("AvgResolveDays"), F.lit(0.0)),
        }
    )
    return out.drop("Email") if drop_email else out


def name_match(df: DataFrame, left: str = "TrueName", right: str = "CandidateName", threshold: float = 0.6) -> DataFrame:
    """Add ``NameMatchScore`` and ``MatchStatus`` ('OK' at or above ``threshold``, else 'REVIEW').

    The score compares the lower-cased first tokens of the two names with
    the Ratcliff/Obershelp ratio, the left name first; it is 0.0 when either
    name is missing or blank.  Scoring runs in Arrow batches inside the
    same stage as the join output, so it adds no shuffle.
    """
    score = first_name_similarity(F.col(left), F.col(right))
    return df.withColumn("NameMatchScore", score).withColumn(
        "MatchStatus", F.when(F.col("NameMatchScore") >= threshold, F.lit("OK")).otherwise(F.lit("REVIEW"))
    )


def drop_identity(df: DataFrame) -> DataFrame:
    """Remove the columns that identify a person by name or mailbox."""
    return df.drop("TrueName", "CandidateName", "Email")


READY_COLUMNS = [
    *HRIS_COLUMNS,
    "CandidateID",
    "HireSource",
    "TimeToHireDays",
    "HireDate",
    "NameMatchScore",
    "MatchStatus",
    "TicketCount",
    "EscalatedTickets",
    "AvgResolveDays",
]


def matched_sources(hris: DataFrame, bridge: DataFrame, ats: DataFrame) -> DataFrame:
    """``integrate_sources`` plus the identity-match score and status."""
    return name_match(integrate_sources(hris, bridge, ats))


def analytics_ready(hris: DataFrame, bridge: DataFrame, ats: DataFrame, cases: DataFrame) -> DataFrame:
    """The 23-column, one-row-per-employee table the model and reports read.

    Integrates the sources with left joins, scores identity matches (doubtful
    ones stay in, flagged 'REVIEW'), attaches case totals by email and
    removes names and emails.
    """
    matched = matched_sources(hris, bridge, ats)
    return drop_identity(attach_tickets(matched, bridge, cases)).select(*READY_COLUMNS)


def data_quality_report(matched: DataFrame) -> DataFrame:
    """The identity matches that need review, with both names and the score.

    A restricted output (it holds names); the rows also stay in the main table.
    """
    return matched.where(F.col("MatchStatus") == "REVIEW").select(
        "EmployeeID", "TrueName", "CandidateName", "NameMatchScore"
    )


def validation_summary(matched: DataFrame) -> DataFrame:
    """One row: ``Total, Passed, Flagged, PassRate`` (unrounded fraction)."""
    agg = matched.agg(
        F.count(F.lit(1)).alias("Total"),
        F.count_if(F.col("MatchStatus") == "OK").alias("Passed"),
        F.count_if(F.col("MatchStatus") == "REVIEW").alias("Flagged"),
    )
    return agg.withColumn("PassRate", F.try_divide(F.col("Passed").cast("double"), F.col("Total")))


EMPLOYEE_HIRES_SQL = """
SELECT h.EmployeeID, h.Department, h.JobRole, h.Attrition, a.CandidateID, a.HireSource,
       a.TimeToHireDays, a.HireDate, a.Department AS HireDepartment
FROM hris_export h JOIN id_bridge b ON h.EmployeeID = b.EmployeeID
JOIN ats_export a ON a.CandidateID = b.CandidateID
"""

INTEGRATE_SOURCES_SQL = """
SELECT h.*, b.CandidateID, b.TrueName, b.Email, a.CandidateName, a.HireSource, a.TimeToHireDays, a.HireDate
FROM hris_export h LEFT JOIN id_bridge b ON h.EmployeeID = b.EmployeeID
LEFT JOIN ats_export a ON a.CandidateID = b.CandidateID
"""

TICKETS_PER_EMPLOYEE_SQL = """
SELECT b.EmployeeID, count(*) AS TicketCount
FROM case_log c JOIN id_bridge b ON c.Email = b.Email
GROUP BY b.EmployeeID
"""

ATTACH_TICKETS_SQL = """
SELECT h.EmployeeID,
       count(c.TicketCategory) AS TicketCount,
       CAST(coalesce(sum(c.Escalated), 0) AS BIGINT) AS EscalatedTickets,
       coalesce(avg(c.DaysToResolve), 0.0) AS AvgResolveDays
FROM hris_export h LEFT JOIN id_bridge b ON h.EmployeeID = b.EmployeeID
LEFT JOIN case_log c ON c.Email = b.Email
GROUP BY h.EmployeeID
"""
