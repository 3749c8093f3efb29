"""Audience tiers and small-group suppression.

Tier 1 (all leaders) sees only aggregates over five or more people.  Tier 2
(HR partners) sees individual risk segments and drivers.  Pay, names,
emails and tracker ids (tier 3) appear in neither: the views are built from
an allow-list of columns, so a new sensitive column upstream cannot leak.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peoplelens.functions.expressions import count_when, is_leaver, pct, round_ratio

MINIMUM_GROUP = 5

# Columns that identify a person or reveal pay; no shareable view may hold one.
RESTRICTED_COLUMNS = {"AnnualSalary", "TrueName", "CandidateName", "Email", "CandidateID"}


def suppress_small_groups(report: DataFrame, size_col: str = "Headcount", minimum: int = MINIMUM_GROUP) -> DataFrame:
    """Withhold every row whose group holds fewer than ``minimum`` people."""
    return report.where(F.col(size_col) >= minimum)


def tier1_view(hris: DataFrame, minimum: int = MINIMUM_GROUP) -> DataFrame:
    """All-leaders view: department headcount, turnover and engagement, groups of ``minimum`` or more."""
    agg = (
        hris.where(F.col("Department").isNotNull())
        .groupBy("Department")
        .agg(
            F.count(F.lit(1)).alias("Headcount"),
            count_when(is_leaver()).alias("_leavers"),
            F.sum("EngagementScore").alias("_eng"),
            F.count("EngagementScore").alias("_eng_n"),
        )
    )
    view = agg.select(
        "Department",
        "Headcount",
        pct("_leavers", "Headcount", 2).alias("TurnoverRatePct"),
        round_ratio("_eng", "_eng_n", 2).alias("AvgEngagement"),
    )
    return suppress_small_groups(view, "Headcount", minimum)


def tier2_view(scored: DataFrame, drivers: DataFrame) -> DataFrame:
    """HR-partner view: each employee's segment and strongest driver, no pay or identity."""
    top = drivers.where(F.col("Rank") == 1).select("EmployeeID", F.col("Feature").alias("TopDriver"))
    return scored.select("EmployeeID", "Department", "JobRole", "RiskSegment").join(top, "EmployeeID", "left")


ENGAGEMENT_BY_DEPARTMENT_SUPPRESSED_SQL = """
SELECT Department,
       CASE WHEN n = 0 THEN NULL ELSE CAST((2 * 100 * s + n) // (2 * n) AS DOUBLE) / 100 END AS AvgEngagement,
       LowEngagementCount, Headcount,
       CAST((2 * 1000 * LowEngagementCount + Headcount) // (2 * Headcount) AS DOUBLE) / 10 AS LowEngagementPct
FROM (SELECT Department, CAST(sum(EngagementScore) AS BIGINT) AS s, count(EngagementScore) AS n,
             count(*) FILTER (WHERE EngagementScore <= 2) AS LowEngagementCount, count(*) AS Headcount
      FROM hris_export GROUP BY Department)
WHERE Headcount >= 5
ORDER BY LowEngagementPct DESC NULLS LAST, Department ASC NULLS FIRST
"""

TIER1_VIEW_SQL = """
SELECT Department, Headcount,
       CAST((2 * 10000 * leavers + Headcount) // (2 * Headcount) AS DOUBLE) / 100 AS TurnoverRatePct,
       CASE WHEN n = 0 THEN NULL ELSE CAST((2 * 100 * s + n) // (2 * n) AS DOUBLE) / 100 END AS AvgEngagement
FROM (SELECT Department, count(*) AS Headcount, count(*) FILTER (WHERE Attrition = 'Yes') AS leavers,
             CAST(sum(EngagementScore) AS BIGINT) AS s, count(EngagementScore) AS n
      FROM hris_export WHERE Department IS NOT NULL GROUP BY Department)
WHERE Headcount >= 5
"""
