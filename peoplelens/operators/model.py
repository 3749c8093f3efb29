"""The attrition model: features, encoding, split, weights, training and scoring.

The model is an MLlib gradient-boosted tree classifier with log loss, fitted
by histograms (see ``boosting``).  Everything around it is a DataFrame job: the stratified hold-out is chosen by a seeded
hash of the employee id, the class weights come from a two-row aggregate,
and scoring is a ``model.transform`` over every employee.

Text features are coded 0..n-1 in ascending code-point order of their
values, fitted on all rows, with missing text as the category ``'nan'``;
the codes are used as ordered numbers.  Missing numbers become -1 before
training, because MLlib trees have no missing-value branch.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peoplelens.functions.expressions import is_leaver, risk_segment
from peoplelens.operators.boosting import fit_classifier
from peoplelens.operators.forest import evaluate, margin_parts
from peoplelens.schemas import CATEGORICAL, FEATURES

# Ship this module's code with the scoring function, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MISSING_TEXT = "nan"
MISSING_NUMBER = -1.0


def model_features(ready: DataFrame) -> DataFrame:
    """``EmployeeID, Label`` and the 19 features, values and types unchanged."""
    return ready.select("EmployeeID", is_leaver().cast("int").alias("Label"), *FEATURES)


def category_labels(df: DataFrame, columns: list[str] = CATEGORICAL) -> dict[str, list[str]]:
    """Distinct values of each text column (NULL as 'nan'), sorted by code point.

    Spark compares strings by their UTF-8 bytes, which is code-point order.
    Only the distinct values reach the driver: their number is bounded by
    each column's set of categories, not by the rows.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("c"), F.coalesce(F.col(c), F.lit(MISSING_TEXT)).alias("v")) for c in columns])
    values = df.select(F.inline(pairs)).distinct().orderBy("c", "v").collect()
    labels: dict[str, list[str]] = {c: [] for c in columns}
    for r in values:
        labels[r["c"]].append(r["v"])
    return labels


def category_indexer(labels: dict[str, list[str]]) -> StringIndexerModel:
    """A fitted indexer coding each text column by position in its sorted labels."""
    cols = list(labels)
    return StringIndexerModel.from_arrays_of_labels(
        [labels[c] for c in cols],
        inputCols=[f"_{c}_text" for c in cols],
        outputCols=[f"{c}Code" for c in cols],
        handleInvalid="keep",
    )


def _fill_text(columns: list[str]) -> SQLTransformer:
    fills = ", ".join(f"coalesce(`{c}`, '{MISSING_TEXT}') AS `_{c}_text`" for c in columns)
    return SQLTransformer(statement=f"SELECT *, {fills} FROM __THIS__")


def encode_categories(df: DataFrame, columns: list[str] = CATEGORICAL) -> DataFrame:
    """``EmployeeID`` and ``<col>Code`` (int) for each text column."""
    indexer = category_indexer(category_labels(df, columns))
    coded = indexer.transform(_fill_text(columns).transform(df))
    return coded.select("EmployeeID", *[F.col(f"{c}Code").cast("int").alias(f"{c}Code") for c in columns])


def _test_rows(n: F.Column, test_size: float) -> F.Column:
    """round(test_size * n) in exact arithmetic (test_size given in hundredths)."""
    hundredths = int(round(test_size * 100))
    return ((n * hundredths * 2 + 100) / 200).cast("long") if hundredths else F.lit(0).cast("long")


def stratified_split(
    df: DataFrame, label: str = "Label", key: str = "EmployeeID", test_size: float = 0.2, seed: int = 42, bits: int = 10
) -> DataFrame:
    """Add ``IsTest``: exactly ``round(test_size * n)`` rows of each label class, chosen by seed.

    Rows are ordered by a seeded 64-bit hash of the key (then the key), and
    the first rows of each class in that order are held out.  The order is
    ranked without a single-task window: the hash's top ``bits`` cut the
    rows into equal ranges, the few (class, range) counts give each range's
    offset, and ranks are completed inside each range.  The choice depends
    only on the seed and the rows, never on partitioning.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    rows = df.withColumn("_h", h).withColumn("_range", F.shiftright(F.col("_h"), 64 - bits))
    totals = rows.groupBy(label, "_range").agg(F.count(F.lit(1)).alias("_in_range"))
    # (classes x 2^bits) rows at most: cheap to rank on one task.
    w = Window.partitionBy(label).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    class_w = Window.partitionBy(label)
    offsets = totals.select(
        label,
        "_range",
        F.coalesce(F.sum("_in_range").over(w), F.lit(0)).alias("_offset"),
        _test_rows(F.sum("_in_range").over(class_w), test_size).alias("_hold"),
    )
    within = Window.partitionBy(label, "_range").orderBy("_h", key)
    ranked = rows.join(F.broadcast(offsets), [label, "_range"], "inner").withColumn(
        "_rank", F.col("_offset") + F.row_number().over(within)
    )
    return ranked.withColumn("IsTest", F.col("_rank") <= F.col("_hold")).drop("_h", "_range", "_offset", "_hold", "_rank")


def class_weights(train: DataFrame, label: str = "Label") -> DataFrame:
    """``Label, TrainRows, Weight``: stayers weigh 1, leavers weigh stayers / leavers (NULL without leavers)."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("TrainRows"))
    return _weights_from_counts(counts, label)


def _weights_from_counts(counts: DataFrame, label: str) -> DataFrame:
    """Attach the weights to the per-class counts with one two-row aggregate."""
    ratio = counts.agg(
        F.try_divide(
            F.sum(F.when(F.col(label) == 0, F.col("TrainRows"))).cast("double"),
            F.sum(F.when(F.col(label) == 1, F.col("TrainRows"))),
        ).alias("_ratio")
    )
    return counts.crossJoin(ratio).select(
        F.col(label).cast("int").alias("Label"),
        "TrainRows",
        F.when(F.col(label) == 0, F.lit(1.0)).otherwise(F.col("_ratio")).alias("Weight"),
    )


def with_weights(train: DataFrame, label: str = "Label") -> DataFrame:
    """Add ``Weight`` to each training row from its class."""
    weights = class_weights(train, label).select(F.col("Label").alias(label), "Weight")
    return train.join(F.broadcast(weights), label, "left")


NUMERIC = [f for f in FEATURES if f not in CATEGORICAL]


def feature_columns() -> list[str]:
    """The model's input columns, in feature order."""
    return [f"_{f}_num" for f in FEATURES]


def feature_pipeline(labels: dict[str, list[str]]) -> list:
    """Stages turning the 19 raw features into the ``features`` vector.

    Codes pass through an arithmetic expression, which drops the indexer's
    nominal metadata: the trees then split codes as ordered numbers instead
    of as unordered categories.
    """
    nums = [f"coalesce(CAST(`{c}` AS DOUBLE), {MISSING_NUMBER}) AS `_{c}_num`" for c in NUMERIC]
    codes = [f"(`{c}Code` + 0.0) AS `_{c}_num`" for c in labels]
    return [
        _fill_text(list(labels)),
        category_indexer(labels),
        SQLTransformer(statement=f"SELECT *, {', '.join(nums + codes)} FROM __THIS__"),
        VectorAssembler(inputCols=feature_columns(), outputCol="features", handleInvalid="keep"),
    ]


def train_attrition_model(
    train: DataFrame,
    labels: dict[str, list[str]],
    trees: int = 300,
    depth: int = 4,
    step: float = 0.05,
    seed: int = 42,
    max_bins: int = 64,
) -> PipelineModel:
    """Fit the class-weighted boosted trees (log loss) on weighted training rows."""
    settings = GBTClassifier(
        featuresCol="features",
        labelCol="Label",
        weightCol="Weight",
        maxIter=trees,
        maxDepth=depth,
        stepSize=step,
        lossType="logistic",
        seed=seed,
        maxBins=max_bins,
        subsamplingRate=1.0,
        featureSubsetStrategy="all",
    )
    stages = feature_pipeline(labels)
    # A class that is alone has no ratio to weigh by.
    data = PipelineModel(stages=stages[:-1]).transform(train.withColumn("Weight", F.coalesce("Weight", F.lit(1.0))))
    return PipelineModel(stages=[*stages, fit_classifier(data, feature_columns(), settings)])


def score_attrition(model: PipelineModel, df: DataFrame, cuts: tuple[float, float] = (0.33, 0.66)) -> DataFrame:
    """Add ``AttritionRiskScore`` (probability of leaving) and ``RiskSegment`` to every row.

    The trees are those of the fitted model, evaluated on Arrow batches, which is
    much faster than MLlib's walk through every tree row by row.
    """
    *_, assembler, trees = model.stages
    shared = df.sparkSession.sparkContext.broadcast(margin_parts(trees.toDebugString))

    @F.pandas_udf("double")
    def probability(*columns: pd.Series) -> pd.Series:
        margin = evaluate(shared.value, np.array([c.to_numpy(np.float64) for c in columns]), 1)[0]
        return pd.Series(1.0 / (1.0 + np.exp(-2.0 * margin)))

    inputs = PipelineModel(stages=model.stages[:-2]).transform(df)
    scored = inputs.select(*df.columns, probability(*assembler.getInputCols()).alias("AttritionRiskScore"))
    return scored.withColumn("RiskSegment", risk_segment("AttritionRiskScore", cuts))


CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT CASE WHEN Attrition = 'Yes' THEN 1 ELSE 0 END AS Label, count(*) AS n FROM hris_export GROUP BY 1),
t AS (SELECT Label, n - (2 * n + 5) // 10 AS TrainRows FROM c)
SELECT CAST(Label AS INTEGER) AS Label, TrainRows,
       CASE WHEN Label = 0 THEN 1.0
            ELSE (SELECT CAST(TrainRows AS DOUBLE) FROM t WHERE Label = 0)
                 / nullif((SELECT TrainRows FROM t WHERE Label = 1), 0) END AS Weight
FROM t
"""
