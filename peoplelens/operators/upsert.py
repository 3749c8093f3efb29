"""Merging staged API records into the current employee table.

Applying runs one after another, where a non-NULL staged value overwrites
and a NULL keeps the current value, leaves every column at its latest
non-NULL value in run order (the current table counting as the earliest
run).  That is a single ``groupBy(EmployeeID)`` with ``max_by`` per column:
one shuffle, no per-run loop, and the result does not depend on the order
in which runs or their pages arrived.  Applying a run twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peoplelens.schemas import HRIS_COLUMNS


def latest_values(rows: DataFrame, key: str, columns: list[str], order: str) -> DataFrame:
    """Per ``key``: each column's last non-NULL value in ``order`` (NULL when never set)."""
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(c) for c in columns]
    return rows.groupBy(key).agg(*aggs)


def employee_upsert(current: DataFrame, staged: DataFrame, key: str = "EmployeeID") -> DataFrame:
    """The employee table after applying the staged runs in ``RunDate`` order."""
    cols = [c for c in HRIS_COLUMNS if c != key]
    base = current.select(key, *cols, F.lit(0).cast("long").alias("_order"))
    runs = staged.select(key, *cols, (F.unix_date("RunDate").cast("long") + F.lit(1_000_000)).alias("_order"))
    merged = latest_values(base.unionByName(runs), key, cols, "_order")
    return merged.select(*HRIS_COLUMNS)


def employee_upsert_sql(staged_sql: str) -> str:
    """DuckDB SQL stating the same result: the HR export updated by ``staged_sql`` rows in RunDate order."""
    cols = [c for c in HRIS_COLUMNS if c != "EmployeeID"]
    picks = ",\n       ".join(f"arg_max({c}, o) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in cols)
    return f"""
SELECT EmployeeID,
       {picks}
FROM (SELECT *, 0 AS o FROM hris_export
      UNION ALL BY NAME
      SELECT * EXCLUDE (RunDate), 1000000 + (RunDate - DATE '1970-01-01') AS o FROM ({staged_sql}))
GROUP BY EmployeeID
"""
