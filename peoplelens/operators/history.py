"""Versions of employee records across the nightly API runs.

A run starts a new version of an employee only where a value it sends differs
from the current one; what it leaves out or sends as NULL stays as it is.
Versions are only ever added: the date on which one ends is the start of the
next, worked out when the history is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peoplelens.schemas import HRIS, HRIS_COLUMNS

VALUES = [c for c in HRIS_COLUMNS if c != "EmployeeID"]


def no_versions(spark: SparkSession) -> DataFrame:
    """An empty table of versions: ``EmployeeID, ValidFrom`` and the employee's values."""
    return spark.createDataFrame([], HRIS).select("EmployeeID", F.lit(None).cast("date").alias("ValidFrom"), *VALUES)


def new_versions(versions: DataFrame, run: DataFrame) -> DataFrame:
    """The versions that one run's staged records start, given those of all earlier runs.

    ``Replaced`` holds the values that were current before; NULL for a new employee.
    """
    current = versions.groupBy("EmployeeID").agg(F.max_by(F.struct(*VALUES), "ValidFrom").alias("Replaced"))
    after = {c: F.coalesce(F.col(c), F.col(f"Replaced.{c}")) for c in VALUES}
    merged = run.join(current, "EmployeeID", "left").select(
        "EmployeeID", F.col("RunDate").alias("ValidFrom"), *[v.alias(c) for c, v in after.items()], "Replaced"
    )
    same = F.struct(*VALUES).eqNullSafe(F.col("Replaced"))
    return merged.where(F.col("Replaced").isNull() | ~same)


def with_end_dates(versions: DataFrame) -> DataFrame:
    """The history with ``ValidTo``, NULL for each employee's current version."""
    following = F.lead("ValidFrom").over(Window.partitionBy("EmployeeID").orderBy("ValidFrom"))
    return versions.select("EmployeeID", "ValidFrom", following.alias("ValidTo"), *VALUES)
