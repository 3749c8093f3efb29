"""Ranking quality of a risk score: ROC AUC and precision among the top k.

Both are exact and distributed.  Rows are first aggregated per distinct
score (the map-side combine makes a heavily tied score cheap), then ranked
with range-bucketed prefix sums; no step puts the whole table, or a whole
tie group, in one task.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peoplelens.functions.ranking import prefix_sums


def _per_score(scored: DataFrame, score: str, label: str) -> DataFrame:
    return (
        scored.where(F.col(score).isNotNull())
        .groupBy(score)
        .agg(
            F.count_if(F.col(label) == 1).alias("pos"),
            F.count_if(F.col(label) != 1).alias("neg"),
            F.count(F.lit(1)).alias("n"),
        )
    )


def roc_auc(scored: DataFrame, score: str = "AttritionRiskScore", label: str = "Label") -> DataFrame:
    """One row ``Positives, Negatives, AUC``: P(positive outscores negative), ties worth half."""
    per = prefix_sums(_per_score(scored, score, label), score, ["neg"])
    agg = per.agg(
        F.sum("pos").alias("Positives"),
        F.sum("neg").alias("Negatives"),
        F.sum(F.col("pos").cast("double") * (F.col("neg_before") + F.col("neg") * 0.5)).alias("_wins"),
    )
    return agg.select(
        F.coalesce(F.col("Positives"), F.lit(0)).cast("long").alias("Positives"),
        F.coalesce(F.col("Negatives"), F.lit(0)).cast("long").alias("Negatives"),
        F.when(
            (F.col("Positives") > 0) & (F.col("Negatives") > 0),
            F.col("_wins") / (F.col("Positives").cast("double") * F.col("Negatives")),
        ).alias("AUC"),
    )


def precision_at_k(
    scored: DataFrame,
    score: str = "AttritionRiskScore",
    label: str = "Label",
    key: str = "EmployeeID",
    fraction: float = 0.15,
) -> DataFrame:
    """One row ``K, Precision``: the leaver share among the ``floor(fraction * n)``
    highest scores, ties broken by smaller ``key``; NULL precision when K is 0.
    """
    rows = scored.where(F.col(score).isNotNull())
    # One row per distinct score, reused by the count, the ranges and the boundary search.
    groups = _per_score(rows, score, label).persist()
    try:
        n = groups.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        k = int(Fraction(str(fraction)) * n)
        if k == 0:
            return rows.agg(F.lit(0).cast("long").alias("K"), F.lit(None).cast("double").alias("Precision"))
        per = prefix_sums(groups, score, ["n", "pos"], descending=True)
        # The one score group that holds the k-th row.
        boundary = per.where((F.col("n_before") < k) & (F.col("n_before") + F.col("n") >= k)).first()
    finally:
        groups.unpersist()
    s_star = boundary[score]
    take = k - boundary["n_before"]
    pos_above = boundary["pos_before"]
    tie = rows.where(F.col(score) == F.lit(s_star)).select(key, (F.col(label) == 1).cast("long").alias("_pos"))
    tie = tie.withColumn("_one", F.lit(1))
    ranked = prefix_sums(tie, key, ["_one"])
    hit = ranked.where(F.col("_one_before") < take).agg(F.coalesce(F.sum("_pos"), F.lit(0)).alias("_tie_pos"))
    return hit.select(
        F.lit(k).cast("long").alias("K"),
        ((F.col("_tie_pos") + F.lit(pos_above)) / F.lit(k)).cast("double").alias("Precision"),
    )
