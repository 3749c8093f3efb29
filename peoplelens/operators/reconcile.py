"""Records on which the people systems disagree, listed for review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peoplelens.functions.expressions import is_leaver


def _issues(rows: DataFrame, found: list[tuple[str, str, str, Column]]) -> DataFrame:
    """One row per record and issue, from (source, id column, issue, condition)."""
    issue = lambda source, key, text: F.struct(F.lit(source).alias("Source"), F.col(key).alias("RecordID"), F.lit(text).alias("Issue"))
    listed = F.array_compact(F.array(*[F.when(condition, issue(source, key, text)) for source, key, text, condition in found]))
    return rows.select(F.explode(listed).alias("i")).select("i.*")


def reconcile_people_sources(hris: DataFrame, bridge: DataFrame, ats: DataFrame, employment: DataFrame) -> DataFrame:
    """``Source, RecordID, Issue`` for every record that another system contradicts or lacks.

    Each pair of systems meets in one join on its shared key.  An employee counts
    as separated when the spell with the latest hire date has ended.
    """
    spells = employment.groupBy("EmployeeID").agg(
        F.count("SeparationDate").alias("separations"),
        F.max_by("SeparationDate", "HireDate").isNotNull().alias("gone"),
        F.count_if(F.col("SeparationDate") < F.col("HireDate")).alias("reversed"),
    )
    staff = hris.select("EmployeeID", is_leaver().alias("leaver"))
    known = bridge.select("EmployeeID", "CandidateID", F.lit(True).alias("bridged"))
    people = staff.join(known, "EmployeeID", "full").join(spells, "EmployeeID", "left")
    in_hr, bridged = F.col("leaver").isNotNull(), F.col("bridged").isNotNull()
    by_employee = _issues(
        people,
        [
            ("hris_export", "EmployeeID", "no crosswalk", in_hr & ~bridged),
            ("hris_export", "EmployeeID", "no employment spell", in_hr & F.col("separations").isNull()),
            ("hris_export", "EmployeeID", "leaver without separation", F.col("leaver") & (F.coalesce("separations", F.lit(0)) == 0)),
            ("hris_export", "EmployeeID", "separated but not a leaver", ~F.col("leaver") & F.col("gone")),
            ("id_bridge", "EmployeeID", "not in HR export", bridged & ~in_hr),
            ("id_bridge", "EmployeeID", "no candidate id", bridged & F.col("CandidateID").isNull()),
        ],
    )
    hires = ats.select("CandidateID", F.lit(True).alias("tracked"))
    candidates = known.where("CandidateID IS NOT NULL").join(hires, "CandidateID", "full")
    by_candidate = _issues(
        candidates,
        [
            ("id_bridge", "EmployeeID", "no tracker record", F.col("tracked").isNull()),
            ("ats_export", "CandidateID", "no crosswalk", F.col("bridged").isNull()),
        ],
    )
    by_spell = _issues(spells, [("employment", "EmployeeID", "ends before it starts", F.col("reversed") > 0)])
    return by_employee.unionByName(by_candidate).unionByName(by_spell)


RECONCILE_PEOPLE_SOURCES_SQL = """
SELECT 'hris_export' AS Source, EmployeeID AS RecordID, 'no crosswalk' AS Issue FROM hris_export
WHERE EmployeeID NOT IN (SELECT EmployeeID FROM id_bridge)
UNION ALL SELECT 'hris_export', EmployeeID, 'no employment spell' FROM hris_export
WHERE EmployeeID NOT IN (SELECT EmployeeID FROM employment)
UNION ALL SELECT 'hris_export', EmployeeID, 'leaver without separation' FROM hris_export
WHERE Attrition = 'Yes' AND EmployeeID NOT IN (SELECT EmployeeID FROM employment WHERE SeparationDate IS NOT NULL)
UNION ALL SELECT 'hris_export', EmployeeID, 'separated but not a leaver' FROM hris_export
WHERE Attrition IS DISTINCT FROM 'Yes' AND EmployeeID IN (
  SELECT EmployeeID FROM (SELECT *, rank() OVER (PARTITION BY EmployeeID ORDER BY HireDate DESC) AS r FROM employment)
  WHERE r = 1 AND SeparationDate IS NOT NULL)
UNION ALL SELECT 'id_bridge', EmployeeID, 'not in HR export' FROM id_bridge
WHERE EmployeeID NOT IN (SELECT EmployeeID FROM hris_export)
UNION ALL SELECT 'id_bridge', EmployeeID, 'no candidate id' FROM id_bridge WHERE CandidateID IS NULL
UNION ALL SELECT 'id_bridge', EmployeeID, 'no tracker record' FROM id_bridge
WHERE CandidateID IS NOT NULL AND CandidateID NOT IN (SELECT CandidateID FROM ats_export)
UNION ALL SELECT 'ats_export', CandidateID, 'no crosswalk' FROM ats_export
WHERE CandidateID NOT IN (SELECT CandidateID FROM id_bridge WHERE CandidateID IS NOT NULL)
UNION ALL SELECT DISTINCT 'employment', EmployeeID, 'ends before it starts' FROM employment WHERE SeparationDate < HireDate
"""
