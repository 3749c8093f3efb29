"""Dashboard measures and the star-shaped reporting model.

The scored employee table is the fact; department flags and hiring-channel
results are dimensions with one row per department or channel.  The
dimensions are joined many-to-one with left joins; Spark's adaptive
execution broadcasts them when they are small and falls back to a
sort-merge join when they are not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peoplelens.functions.expressions import count_when, is_leaver, tenure_band
from peoplelens.operators.governance import MINIMUM_GROUP
from peoplelens.operators.suppression import withhold


def _measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("Headcount"),
        F.avg(is_leaver().cast("double")).alias("AttritionRate"),
        count_when(F.col("RiskSegment") == "High").alias("HighRiskCount"),
        F.avg("AttritionRiskScore").alias("AvgRiskScore"),
    ]


def dashboard_measures(scored: DataFrame, by: tuple[str, ...] = ("Department",), where: Column | None = None) -> DataFrame:
    """Headcount, attrition rate, high-risk count and mean risk score for any grouping or slice."""
    rows = scored if where is None else scored.where(where)
    return rows.groupBy(*by).agg(*_measures())


def dashboard_cube(scored: DataFrame, by: tuple[str, ...] = ("Department", "TenureBand", "WorkMode"), minimum: int = MINIMUM_GROUP) -> DataFrame:
    """The dashboard's measures for every slice by any of ``by``, from one pass over the employees.

    ``GroupedBy`` names the columns that make up a row's slice, so that a NULL in
    one of them is a category and a NULL in another means all employees.  Slices of
    fewer than ``minimum`` people are left out, and so is every slice from which the
    size of one could be worked out.
    """
    named = F.array_join(F.array_compact(F.array(*(F.when(F.grouping(c) == 0, F.lit(c)) for c in by))), ", ")
    rows = scored.withColumn("TenureBand", tenure_band()).select(*by, "Attrition", "RiskSegment", "AttritionRiskScore")
    slices = rows.cube(*by).agg(named.alias("GroupedBy"), F.grouping_id().alias("Level"), *_measures())
    return withhold(slices, list(by), minimum).select("GroupedBy", *by, "Headcount", "AttritionRate", "HighRiskCount", "AvgRiskScore")


def risk_by_tenure(scored: DataFrame) -> DataFrame:
    """Mean risk score per tenure band (NULL tenure in '10+ years')."""
    return scored.groupBy(tenure_band().alias("TenureBand")).agg(
        F.count(F.lit(1)).alias("Headcount"), F.avg("AttritionRiskScore").alias("AvgRiskScore")
    )


def star_view(scored: DataFrame, flags: DataFrame, hire_sources: DataFrame, details: tuple[str, ...] = ()) -> DataFrame:
    """The fact with its department's anomaly flag and its channel's attrition rate.

    ``scored`` needs ``EmployeeID, Department, HireSource, AttritionRiskScore,
    RiskSegment``; NULL keys match nothing, so the NULL-channel row of the
    channel report never joins.  ``details`` names further columns to keep.
    """
    dept = flags.select("Department", "AnomalyFlag").where(F.col("Department").isNotNull())
    source = hire_sources.select("HireSource", F.col("AttritionRatePct").alias("SourceAttritionRatePct")).where(
        F.col("HireSource").isNotNull()
    )
    return (
        scored.select("EmployeeID", "Department", *details, "HireSource", "AttritionRiskScore", "RiskSegment")
        .join(dept, "Department", "left")
        .join(source, "HireSource", "left")
        .select(
            "EmployeeID",
            "Department",
            *details,
            "HireSource",
            "AttritionRiskScore",
            "RiskSegment",
            "AnomalyFlag",
            "SourceAttritionRatePct",
        )
    )
