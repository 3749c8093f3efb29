"""Record filters served by the HR-system and tracker endpoints.

Equality is exact (case and spaces count); a missing or empty parameter
applies no filter.  The filters are plain predicates, so Spark pushes them
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _equal_filters(df: DataFrame, **filters: str | None) -> DataFrame:
    for column, value in filters.items():
        if value:
            df = df.where(F.col(column) == F.lit(value))
    return df


def filter_employees(hris: DataFrame, department: str | None = None, attrition: str | None = None) -> DataFrame:
    """HR records matching the optional department and attrition filters, ANDed."""
    return _equal_filters(hris, Department=department, Attrition=attrition)


def filter_candidates(ats: DataFrame, department: str | None = None) -> DataFrame:
    """Tracker records matching the optional department filter."""
    return _equal_filters(ats, Department=department)


FILTER_EMPLOYEES_SQL = "SELECT * FROM hris_export WHERE Department = 'Finance' AND Attrition = 'Yes'"
FILTER_CANDIDATES_SQL = "SELECT * FROM ats_export WHERE Department = 'Technology'"
