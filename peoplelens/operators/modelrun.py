"""The append-only model run log that model governance asks for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peoplelens.operators.evaluation import precision_at_k, roc_auc
from peoplelens.sources.tables import append_new, store_table


def model_quality(
    scored: DataFrame, run_id: str, score: str = "AttritionRiskScore", label: str = "Label", fraction: float = 0.15
) -> DataFrame:
    """One row ``RunID, Rows, Positives, AUC, PrecisionAtK`` for a scored table."""
    auc = roc_auc(scored, score, label).select("AUC")
    top = precision_at_k(scored, score, label, fraction=fraction).select(F.col("Precision").alias("PrecisionAtK"))
    counts = scored.agg(
        F.count(F.lit(1)).alias("Rows"), F.count_if(F.col(label) == 1).alias("Positives")
    )
    return counts.crossJoin(auc).crossJoin(top).select(
        F.lit(run_id).alias("RunID"), "Rows", "Positives", "AUC", "PrecisionAtK"
    )


def model_run_log(scored: DataFrame, run_id: str, table: str = "model_run_log") -> DataFrame:
    """Append this run's quality row to the log (once per ``run_id``) and return this run's row.

    The row is computed once and stored before it is appended, so the log
    and the returned row hold the same numbers; earlier runs' rows are
    never touched.
    """
    row = store_table(model_quality(scored, run_id), f"_{table}_current")
    append_new(row, table, ["RunID"])
    return row
