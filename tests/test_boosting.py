"""The histogram booster: the same trees as MLlib's own fit, with the same statistics."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from peoplelens.operators import boosting


def _rows(spark, n=3000):
    """Made-up rows for the test: two columns of few values, one of many, and a noisy label."""
    r = np.random.default_rng(5)
    a, b, c = r.integers(0, 9, n), r.integers(0, 5, n), r.integers(0, 400, n) / 80
    label = (a + 2 * b + c + r.normal(0, 3, n) > 11).astype(float)
    rows = [(int(i), float(x), float(y), float(z), float(w), 1.0 + 1.5 * float(w)) for i, (x, y, z, w) in enumerate(zip(a, b, c, label))]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double, Label double, Weight double")
    return VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df).repartition(3, "id").cache()


def test_trees_equal_those_of_mllib(spark, monkeypatch):
    monkeypatch.setattr(boosting, "RENEWED_EVERY", 2)
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 1000)
    rows = _rows(spark)
    settings = GBTClassifier(labelCol="Label", weightCol="Weight", maxIter=5, maxDepth=3, stepSize=0.1, seed=1, maxBins=32)
    want, got = settings.fit(rows), boosting.fit_classifier(rows, ["a", "b", "c"], settings)
    assert list(got.treeWeights) == list(want.treeWeights)
    assert np.allclose(got.featureImportances.toArray(), want.featureImportances.toArray())
    score = lambda fitted: fitted.transform(rows).select("id", vector_to_array("probability")[1].alias("p")).orderBy("id").toPandas()["p"]
    assert np.allclose(score(got), score(want), atol=1e-9)


def test_rows_of_one_class_are_not_split(spark):
    rows = _rows(spark, 200).where(F.col("Label") == 0)
    settings = GBTClassifier(labelCol="Label", weightCol="Weight", maxIter=2, maxDepth=2)
    fitted = boosting.fit_classifier(rows, ["a", "b", "c"], settings)
    assert [tree.numNodes for tree in fitted.trees] == [1, 1]


def test_columns_that_share_a_field_are_counted_apart():
    """Made-up codes: every column's histogram equals a plain count, though columns of few values are counted together."""
    r = np.random.default_rng(3)
    sizes, n = [64, 5, 3, 60, 2, 17, 1, 5, 8], 2000
    places, widths = boosting._fields([np.arange(size - 1) for size in sizes])
    assert len(widths) < len(sizes) / 2
    codes = [r.integers(0, size, n) for size in sizes]
    fields = np.zeros((len(widths), n), np.uint16)
    for code, (field, first, _) in zip(codes, places):
        fields[field] |= code.astype(np.uint16) << first
    weight, target = r.random(n), r.normal(size=n)
    block = fields, np.ones(n, np.int8), weight, target, np.zeros(n), 0.0
    features, cuts, lighter = np.array([5, 1, 0]), np.array([8, 2, boosting.ALL_LEFT]), np.array([1, 0])
    node = 2 * (codes[5] > 8) + np.where(codes[5] > 8, 0, codes[1] > 2)
    [(found, _)] = boosting._histograms([block], features, cuts, lighter, 2, 64, places, widths)
    for column, code in enumerate(codes):
        for parent, side in enumerate(lighter):
            rows = node == 2 * parent + side
            assert np.allclose(found[0, column, parent], np.bincount(code[rows], weight[rows], 64))
            assert np.allclose(found[1, column, parent], np.bincount(code[rows], (weight * target)[rows], 64))
