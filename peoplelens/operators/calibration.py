"""From a risk score to the probability that an employee resigns within six months."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peoplelens.operators.backtest import scored_staff


def calibrated_risk(history: DataFrame, employment: DataFrame, as_of: str = "2026-12-31", months: int = 6) -> DataFrame:
    """Every scored employee of the latest run with their ``ResignationProbability``.

    It is learnt from all archived runs whose following ``months`` are over by
    ``as_of``, as the never-falling function of the score that is closest to what
    happened: straight between the scores seen, level outside them.  Equal scores
    are counted together first, so the fit sees one row per distinct score.
    Without any such run the probability is NULL.
    """
    today = F.to_date(F.lit(as_of))
    staff = scored_staff(history, employment, months).where(F.col("RunDate") <= today)
    latest = staff.join(F.broadcast(history.where(F.col("RunDate") <= today).agg(F.max("RunDate").alias("RunDate"))), "RunDate", "left_semi")
    columns = ["EmployeeID", "RunDate", "AttritionRiskScore"]
    outcomes = staff.where(F.col("Horizon") <= today).groupBy("AttritionRiskScore").agg(
        F.avg(F.col("Resigned").cast("double")).alias("label"), F.count(F.lit(1)).cast("double").alias("weight")
    )
    if outcomes.isEmpty():
        return latest.select(*columns, F.lit(None).cast("double").alias("ResignationProbability"))
    vector = VectorAssembler(inputCols=["AttritionRiskScore"], outputCol="features")
    curve = IsotonicRegression(weightCol="weight", predictionCol="ResignationProbability").fit(vector.transform(outcomes))
    return curve.transform(vector.transform(latest)).select(*columns, "ResignationProbability")
