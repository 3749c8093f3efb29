"""Model steps: split laws, weights, encoding, training invariants and exact tree Shapley values."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from peoplelens.operators import evaluation, integration, model, treeshap
from peoplelens.plans import attrition, jobs
from peoplelens.schemas import FEATURES

# --- exact tree Shapley values on a hand-made tree -----------------------------------------

# x0 <= 0.5 ? (x1 <= 2 ? (x0 <= 0.2 ? 1 : 2) : 3) : (x2 <= 1 ? 4 : 5); covers on each node.
NODES = {
    0: dict(leftChild=1, rightChild=2, featureIndex=0, threshold=0.5, cover=10.0, prediction=0.0),
    1: dict(leftChild=3, rightChild=4, featureIndex=1, threshold=2.0, cover=6.0, prediction=0.0),
    2: dict(leftChild=7, rightChild=8, featureIndex=2, threshold=1.0, cover=4.0, prediction=0.0),
    3: dict(leftChild=5, rightChild=6, featureIndex=0, threshold=0.2, cover=4.0, prediction=0.0),
    4: dict(leftChild=-1, rightChild=-1, featureIndex=-1, threshold=None, cover=2.0, prediction=3.0),
    5: dict(leftChild=-1, rightChild=-1, featureIndex=-1, threshold=None, cover=1.0, prediction=1.0),
    6: dict(leftChild=-1, rightChild=-1, featureIndex=-1, threshold=None, cover=3.0, prediction=2.0),
    7: dict(leftChild=-1, rightChild=-1, featureIndex=-1, threshold=None, cover=1.5, prediction=4.0),
    8: dict(leftChild=-1, rightChild=-1, featureIndex=-1, threshold=None, cover=2.5, prediction=5.0),
}


def _expect(x, known, node=0):
    """E[f(x) | x_known] following the tree's cover (the path-dependent expectation)."""
    n = NODES[node]
    if n["leftChild"] < 0:
        return n["prediction"]
    left, right = n["leftChild"], n["rightChild"]
    if n["featureIndex"] in known:
        return _expect(x, known, left if x[n["featureIndex"]] <= n["threshold"] else right)
    return (
        NODES[left]["cover"] * _expect(x, known, left) + NODES[right]["cover"] * _expect(x, known, right)
    ) / n["cover"]


def _brute_force(x, m):
    phi = np.zeros(m)
    for i in range(m):
        others = [j for j in range(m) if j != i]
        for r in range(m):
            for s in itertools.combinations(others, r):
                w = math.factorial(len(s)) * math.factorial(m - len(s) - 1) / math.factorial(m)
                phi[i] += w * (_expect(x, set(s) | {i}) - _expect(x, set(s)))
    return phi


def _tree_rows(weight_tree_id=0):
    return [dict(treeID=weight_tree_id, id=k, **v) for k, v in NODES.items()]


@pytest.mark.parametrize("x", [[0.1, 1.0, 0.0], [0.3, 3.0, 2.0], [0.9, 0.0, 0.5], [0.9, 5.0, 3.0], [0.5, 2.0, 1.0]])
def test_leaf_tables_equal_brute_force_shapley(x):
    ex = treeshap.explainer_from_nodes(_tree_rows(), [1.0], 4)
    got = ex.margin_contributions(np.array([x + [7.0]]))[0]
    want = list(_brute_force(x, 3)) + [0.0]
    assert np.allclose(got, want, atol=1e-12)
    assert math.isclose(ex.base_margin, _expect(x, set()), abs_tol=1e-12)
    assert math.isclose(ex.base_margin + got.sum(), _expect(x, {0, 1, 2}), abs_tol=1e-12)


def test_tree_weights_scale_contributions():
    rows = _tree_rows(0) + _tree_rows(1)
    ex = treeshap.explainer_from_nodes(rows, [1.0, 0.5], 3)
    one = treeshap.explainer_from_nodes(_tree_rows(), [1.0], 3)
    x = np.array([[0.3, 3.0, 2.0]])
    assert np.allclose(ex.margin_contributions(x), 1.5 * one.margin_contributions(x))
    assert np.allclose(ex.contributions(x), 2 * ex.margin_contributions(x))


# --- split, weights and encoding -----------------------------------------------------------


def _split(spark, folder, seed=42):
    return {r["EmployeeID"]: (r["Label"], r["IsTest"]) for r in jobs_split(spark, folder, seed).collect()}


def jobs_split(spark, folder, seed):
    hris = jobs.extracts(spark, folder, "hris_export")[0]
    labelled = hris.select("EmployeeID", (F.col("Attrition") == "Yes").cast("int").alias("Label")).fillna(0, ["Label"])
    return model.stratified_split(labelled, seed=seed)


def test_split_holds_out_exactly_a_fifth_per_class(spark, medium):
    split = _split(spark, medium)
    for label in (0, 1):
        n = sum(1 for v in split.values() if v[0] == label)
        test = sum(1 for v in split.values() if v[0] == label and v[1])
        assert test == int(n / 5 + 0.5)


def test_split_ignores_partitioning_and_depends_on_seed(spark, medium):
    a = _split(spark, medium)
    hris = jobs.extracts(spark, medium, "hris_export")[0]
    shuffled = hris.repartition(7, "Age").select(
        "EmployeeID", (F.col("Attrition") == "Yes").cast("int").alias("Label")
    ).fillna(0, ["Label"])
    b = {r["EmployeeID"]: (r["Label"], r["IsTest"]) for r in model.stratified_split(shuffled).collect()}
    assert a == b
    assert a != _split(spark, medium, seed=7)


def test_class_weights_balance_training_classes(spark, medium):
    weights = {r["Label"]: r for r in attrition.class_weights(spark, medium).collect()}
    assert weights[0]["Weight"] == 1.0
    assert math.isclose(weights[1]["Weight"] * weights[1]["TrainRows"], weights[0]["TrainRows"])


def test_encoding_is_code_point_order_with_missing_as_nan(spark):
    # Made-up categories for the test, including variant spellings and a NULL.
    df = spark.createDataFrame(
        [(1, "Finance "), (2, "Finance"), (3, "finance"), (4, None), (5, "Field Ops")], "EmployeeID long, Department string"
    )
    codes = {r["EmployeeID"]: r["DepartmentCode"] for r in model.encode_categories(df, ["Department"]).collect()}
    order = sorted(["Finance ", "Finance", "finance", "nan", "Field Ops"])
    assert codes == {1: order.index("Finance "), 2: order.index("Finance"), 3: order.index("finance"),
                     4: order.index("nan"), 5: order.index("Field Ops")}


# --- a small forest on the smallest folder --------------------------------------------------


@pytest.fixture(scope="module")
def small_fit(spark, small, scratch):
    ready = integration.analytics_ready(*jobs.extracts(spark, small, "hris_export", "id_bridge", "ats_export", "case_log"))
    rows = model.stratified_split(model.model_features(ready)).cache()
    labels = model.category_labels(rows)
    train = model.with_weights(rows.where(~F.col("IsTest")))
    fitted = model.train_attrition_model(train, labels, trees=12)
    path = f"{scratch}/small_model"
    fitted.write().overwrite().save(path)
    return rows, fitted, path


def test_scores_are_probabilities_and_segments_follow(small_fit):
    rows, fitted, _ = small_fit
    scored = model.score_attrition(fitted, rows).collect()
    assert len(scored) == rows.count()
    for r in scored:
        s = r["AttritionRiskScore"]
        assert 0.0 <= s <= 1.0
        want = None if s <= 0 or s > 1 else "Low" if s <= 0.33 else "Medium" if s <= 0.66 else "High"
        assert r["RiskSegment"] == want


def test_held_out_auc_beats_chance(small_fit):
    rows, fitted, _ = small_fit
    test = model.score_attrition(fitted, rows.where(F.col("IsTest")))
    assert evaluation.roc_auc(test).first()["AUC"] > 0.6


def test_saved_model_scores_identically(small_fit):
    rows, fitted, path = small_fit
    again = PipelineModel.load(path)
    a = {r["EmployeeID"]: r["AttritionRiskScore"] for r in model.score_attrition(fitted, rows).collect()}
    b = {r["EmployeeID"]: r["AttritionRiskScore"] for r in model.score_attrition(again, rows).collect()}
    assert a == b


def test_contributions_add_up_to_log_odds(spark, small_fit):
    rows, fitted, path = small_fit
    gbt = fitted.stages[-1]
    stage = [p for p in attrition._list_dir(spark, f"{path}/stages") if "GBT" in p][0]
    ex = treeshap.load_explainer(spark, stage, list(gbt.treeWeights), len(FEATURES))
    test = rows.where(F.col("IsTest"))
    prep = PipelineModel(stages=fitted.stages[:-1])
    inputs = prep.transform(test).select("EmployeeID", *model.feature_columns())
    contrib = treeshap.shap_values(inputs, ex, "EmployeeID", model.feature_columns(), FEATURES)
    sums = contrib.groupBy("EmployeeID").agg(F.sum("Contribution").alias("s"), F.count(F.lit(1)).alias("n"))
    logodds = fitted.transform(test).select("EmployeeID", (vector_to_array("rawPrediction")[1] * 2).alias("lo"))
    got = sums.join(logodds, "EmployeeID").collect()
    assert len(got) == test.count()
    for r in got:
        assert r["n"] == len(FEATURES)
        assert abs(ex.base_value + r["s"] - r["lo"]) < 1e-6
    used = {leaf_f for leaf in ex.leaves for leaf_f in leaf.features}
    unused = [FEATURES[i] for i in range(len(FEATURES)) if i not in used]
    if unused:
        zero = contrib.where(F.col("Feature").isin(unused)).agg(F.max(F.abs("Contribution"))).first()[0]
        assert zero == 0.0


def test_codes_follow_code_point_order_on_real_rows(spark, odd):
    from peoplelens.schemas import CATEGORICAL

    ready = integration.analytics_ready(*jobs.extracts(spark, odd, "hris_export", "id_bridge", "ats_export", "case_log"))
    codes = model.encode_categories(ready).collect()
    raw = {r["EmployeeID"]: r for r in ready.select("EmployeeID", *CATEGORICAL).collect()}
    assert len(codes) == len(raw)
    for c in CATEGORICAL:
        values = sorted({(raw[r["EmployeeID"]][c] if raw[r["EmployeeID"]][c] is not None else "nan") for r in codes})
        for r in codes:
            v = raw[r["EmployeeID"]][c]
            assert r[f"{c}Code"] == values.index(v if v is not None else "nan")
        assert {r[f"{c}Code"] for r in codes} == set(range(len(values)))


def test_model_features_keep_values_and_label(spark, odd):
    ready = integration.analytics_ready(*jobs.extracts(spark, odd, "hris_export", "id_bridge", "ats_export", "case_log"))
    feats = model.model_features(ready)
    assert feats.columns == ["EmployeeID", "Label", *FEATURES]
    assert dict(feats.dtypes)["Label"] == "int"
    rows = {r["EmployeeID"]: r for r in feats.collect()}
    for r in ready.collect():
        f = rows[r["EmployeeID"]]
        assert f["Label"] == (1 if r["Attrition"] == "Yes" else 0)
        assert all(f[c] == r[c] for c in FEATURES)


def test_only_those_asked_for_are_explained(spark, small, monkeypatch):
    monkeypatch.setattr(attrition, "TREES", 3)
    asked = []
    explained = attrition._explained
    monkeypatch.setattr(attrition, "_explained", lambda s, f, people: asked.append(people.count()) or explained(s, f, people))
    scored = attrition.scored_table(spark, small)
    held_out, everybody = scored.where("IsTest").count(), scored.count()
    ids = lambda df: df.groupBy("EmployeeID").count().where(F.col("count") == len(FEATURES)).count()
    assert ids(attrition.attributions(spark, small)) == held_out
    assert asked == [held_out]
    assert ids(attrition.attributions(spark, small, held_out_only=False)) == everybody
    assert asked == [held_out, everybody - held_out]
