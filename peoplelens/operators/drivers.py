"""Feature attributions: global importance and each employee's own drivers.

Attributions arrive in long form, one row per (employee, feature).  Global
importance is a 19-group aggregate (partial sums in every task, one tiny
shuffle); per-employee drivers rank the 19 rows of each employee, a group
whose size is bounded by the number of features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peoplelens.schemas import FEATURES


def shap_importance(contributions: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """``Feature, MeanAbsSHAP`` for every feature, most important first; unused features get 0."""
    means = contributions.groupBy("Feature").agg(F.avg(F.abs("Contribution")).alias("MeanAbsSHAP"))
    catalog = contributions.sparkSession.createDataFrame([(f,) for f in features], "Feature string")
    return (
        catalog.join(means, "Feature", "left")
        .select("Feature", F.coalesce(F.col("MeanAbsSHAP"), F.lit(0.0)).alias("MeanAbsSHAP"))
        .orderBy(F.col("MeanAbsSHAP").desc(), F.col("Feature").asc())
    )


def top_drivers(importance: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most important features as ``Rank, Feature, MeanAbsSHAP``."""
    top = importance.orderBy(F.col("MeanAbsSHAP").desc(), F.col("Feature").asc()).limit(n)
    # ``top`` has at most n rows, so this ordered window is a tiny single task.
    w = Window.orderBy(F.col("MeanAbsSHAP").desc(), F.col("Feature").asc())
    return top.select(F.row_number().over(w).cast("int").alias("Rank"), "Feature", "MeanAbsSHAP")


def employee_drivers(contributions: DataFrame, n: int = 3) -> DataFrame:
    """Each employee's ``n`` strongest drivers by absolute contribution, ties by feature name."""
    w = Window.partitionBy("EmployeeID").orderBy(F.abs("Contribution").desc(), F.col("Feature").asc())
    ranked = contributions.select(
        "EmployeeID", F.row_number().over(w).cast("int").alias("Rank"), "Feature", "Contribution"
    )
    return ranked.where(F.col("Rank") <= n)
