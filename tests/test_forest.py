"""Forests evaluated on whole columns: the same results as MLlib's walk, with few lookups per tree."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array

from peoplelens.operators import forest, model
from peoplelens.plans import attrition


def _full_tree(r, depth):
    """A made-up tree in which every path has ``depth`` splits."""
    splits = {i: (int(r.integers(5)), float(r.random())) for i in range((1 << depth) - 1)}
    leaves = []
    for leaf in range(1 << depth):
        path, node = [], 0
        for level in reversed(range(depth)):
            left = not leaf >> level & 1
            path.append((node, left))
            node = 2 * node + (1 if left else 2)
        leaves.append(([path], np.array([[0.0], [r.normal()]]), [0]))
    return splits, leaves


def test_a_tree_of_depth_four_takes_two_lookups_per_row():
    r = np.random.default_rng(2)
    columns = r.random((5, 300))
    for depth, lookups in ((0, 1), (1, 1), (3, 1), (4, 2), (9, None)):
        splits, leaves = _full_tree(r, depth)
        parts = forest.cut_tree(splits, leaves)
        assert lookups in (None, len(parts))
        holds = lambda x, path: all((x[splits[node][0]] <= splits[node][1]) == left for node, left in path)
        want = [next(table[1, 0] for (path,), table, _ in leaves if holds(x, path)) for x in columns.T]
        assert np.allclose(forest.evaluate(parts, columns, 1)[0], want)


def test_margins_equal_those_of_mllib(spark):
    """Made-up rows; some branches end early, and NaN goes to the right."""
    r = np.random.default_rng(4)
    rows = [(float(a), float(b), float(a * b + r.normal(0, 0.2) > 0.3)) for a, b in r.random((400, 2))]
    data = VectorAssembler(inputCols=["a", "b"], outputCol="features", handleInvalid="keep").transform(
        spark.createDataFrame([*rows, (float("nan"), 0.5, 1.0)], "a double, b double, label double"))
    fitted = GBTClassifier(maxIter=6, maxDepth=4, stepSize=0.3, minInstancesPerNode=20).fit(data.where("NOT isnan(a)"))
    found = fitted.transform(data).select("a", "b", vector_to_array("rawPrediction")[1].alias("margin")).toPandas()
    parts = forest.margin_parts(fitted.toDebugString)
    assert np.allclose(forest.evaluate(parts, found[["a", "b"]].to_numpy().T, 1)[0], found["margin"], atol=1e-12)


def test_employees_are_split_once_for_fit_and_scores(spark, small, monkeypatch):
    calls, split = [], model.stratified_split
    monkeypatch.setattr(attrition, "TREES", 2)
    monkeypatch.setattr(model, "stratified_split", lambda *args, **more: calls.append(1) or split(*args, **more))
    scored = attrition.scored_table(spark, small)
    assert scored.where("IsTest").count() > 0
    assert len(calls) == 1
