"""Change of the attrition risk score between two archived runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peoplelens.functions.expressions import risk_segment


def model_score_drift(history: DataFrame, from_run: str | None = None, to_run: str | None = None) -> DataFrame:
    """Per department: rows, mean score and segment shares of two runs and their changes.

    By default the two latest runs are compared; with fewer than two there are
    no rows.  Scores outside (0, 1] don't count.  A department missing from one
    run has no employees and no mean there, and no changes.
    """
    latest = [str(r["RunDate"]) for r in history.select("RunDate").distinct().orderBy(F.desc("RunDate")).limit(2).collect()]
    to_run = to_run or (latest[0] if latest else None)
    from_run = from_run or (latest[1] if len(latest) > 1 else None)
    score, run = F.col("AttritionRiskScore"), F.col("RunDate")
    at = {"From": run == F.to_date(F.lit(from_run)), "To": run == F.to_date(F.lit(to_run))}
    both = F.lit(from_run is not None and to_run is not None)
    rows = history.where(both & (at["From"] | at["To"]) & (score > 0) & (score <= 1)).withColumn("_segment", risk_segment(score))
    share = lambda side, segment: F.avg(F.when(at[side], (F.col("_segment") == segment).cast("double")))
    return rows.groupBy("Department").agg(
        *[F.count_if(at[side]).alias(f"{side}Employees") for side in at],
        *[F.avg(F.when(at[side], score)).alias(f"{side}MeanScore") for side in at],
        (F.avg(F.when(at["To"], score)) - F.avg(F.when(at["From"], score))).alias("MeanScoreChange"),
        *[(share("To", s) - share("From", s)).alias(f"{s}ShareChange") for s in ("Low", "Medium", "High")],
    )


_SHARE_CHANGES = ", ".join(
    f"avg(CASE WHEN n = 1 THEN (s = '{s}')::INT END) - avg(CASE WHEN n = 2 THEN (s = '{s}')::INT END) AS {s}ShareChange" for s in ("Low", "Medium", "High")
)

MODEL_SCORE_DRIFT_SQL = f"""
WITH r AS (SELECT RunDate, row_number() OVER (ORDER BY RunDate DESC) AS n FROM (SELECT DISTINCT RunDate FROM score_history)),
h AS (SELECT Department, AttritionRiskScore AS x, n,
        CASE WHEN AttritionRiskScore <= 0.33 THEN 'Low' WHEN AttritionRiskScore <= 0.66 THEN 'Medium' ELSE 'High' END AS s
      FROM score_history JOIN r USING (RunDate)
      WHERE n <= 2 AND (SELECT count(*) FROM r) > 1 AND AttritionRiskScore > 0 AND AttritionRiskScore <= 1)
SELECT Department, count(*) FILTER (WHERE n = 2) AS FromEmployees, count(*) FILTER (WHERE n = 1) AS ToEmployees,
       avg(x) FILTER (WHERE n = 2) AS FromMeanScore, avg(x) FILTER (WHERE n = 1) AS ToMeanScore,
       avg(x) FILTER (WHERE n = 1) - avg(x) FILTER (WHERE n = 2) AS MeanScoreChange, {_SHARE_CHANGES}
FROM h GROUP BY Department
"""
