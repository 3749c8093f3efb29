"""Identity keys and audits of the crosswalk between the three systems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peoplelens.functions.expressions import email_key as email_key_expr


def email_key(people: DataFrame, name_col: str = "TrueName", domain: str = "company.com") -> DataFrame:
    """``EmployeeID, EmailKey``: the directory's email rule applied to each legal name."""
    return people.select("EmployeeID", email_key_expr(name_col, domain).alias("EmailKey"))


EMAIL_KEY_SQL = """
WITH t AS (
  SELECT EmployeeID,
         string_split_regex(trim(lower(regexp_replace(TrueName, '[^A-Za-z ]', '', 'g'))), ' +') AS tok
  FROM id_bridge)
SELECT EmployeeID,
       CASE WHEN tok[1] = '' THEN NULL
            WHEN len(tok) >= 2 THEN tok[1] || '.' || tok[len(tok)] || '@company.com'
            ELSE tok[1] || '@company.com' END AS EmailKey
FROM t
"""


def identity_crosswalk(people: DataFrame, candidate_offset: int = 9000, domain: str = "company.com") -> DataFrame:
    """The three-key crosswalk built from a people list of ``EmployeeID, TrueName``."""
    return people.select(
        "EmployeeID",
        (F.col("EmployeeID") + F.lit(candidate_offset)).alias("CandidateID"),
        "TrueName",
        email_key_expr("TrueName", domain).alias("Email"),
    )


IDENTITY_CROSSWALK_SQL = (
    "SELECT k.EmployeeID, b.EmployeeID + 9000 AS CandidateID, b.TrueName, k.EmailKey AS Email "
    "FROM id_bridge b JOIN (" + EMAIL_KEY_SQL + ") k ON b.EmployeeID = k.EmployeeID"
)


def _mailbox_case_counts(cases: DataFrame) -> DataFrame:
    """Case rows per mailbox value as stored, NULL kept as one value."""
    return cases.groupBy("Email").agg(F.count(F.lit(1)).alias("Cases"))


def shared_email_audit(bridge: DataFrame, cases: DataFrame) -> DataFrame:
    """Crosswalk emails held by two or more employees, with the cases each namesake inherits."""
    shared = (
        bridge.where(F.col("Email").isNotNull())
        .groupBy("Email")
        .agg(F.count_distinct("EmployeeID").alias("Employees"))
        .where(F.col("Employees") >= 2)
    )
    counts = _mailbox_case_counts(cases.where(F.col("Email").isNotNull()))
    return (
        shared.join(counts, "Email", "left")
        .select("Email", "Employees", F.coalesce(F.col("Cases"), F.lit(0).cast("long")).alias("Cases"))
        .orderBy(F.col("Employees").desc(), "Email")
    )


SHARED_EMAIL_AUDIT_SQL = """
SELECT s.Email, s.Employees, coalesce(c.Cases, 0) AS Cases
FROM (SELECT Email, count(DISTINCT EmployeeID) AS Employees FROM id_bridge
      WHERE Email IS NOT NULL GROUP BY Email HAVING count(DISTINCT EmployeeID) >= 2) s
LEFT JOIN (SELECT Email, count(*) AS Cases FROM case_log GROUP BY Email) c ON s.Email = c.Email
ORDER BY s.Employees DESC, s.Email
"""


def unmatched_cases_report(cases: DataFrame, bridge: DataFrame) -> DataFrame:
    """Case mailboxes (NULL included) equal to no crosswalk email, with their case counts."""
    known = bridge.where(F.col("Email").isNotNull()).select("Email").distinct()
    return (
        _mailbox_case_counts(cases)
        .join(known, "Email", "left_anti")
        .orderBy(F.col("Cases").desc(), F.col("Email").asc_nulls_first())
    )


UNMATCHED_CASES_REPORT_SQL = """
SELECT Email, count(*) AS Cases FROM case_log c
WHERE Email IS NULL OR NOT EXISTS (SELECT 1 FROM id_bridge b WHERE b.Email = c.Email)
GROUP BY Email
ORDER BY Cases DESC, Email ASC NULLS FIRST
"""
