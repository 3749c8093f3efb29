"""Attrition model jobs: split, weights, training, scoring and explanation.

The model is fitted once per input folder and saved under the shared
folder, keyed by the inputs' paths, sizes and modification times.  Every
later job (and a restarted run) loads the saved model instead of refitting,
so scores and attributions stay identical from one job to the next.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peoplelens.functions.expressions import is_leaver
from peoplelens.operators import drivers, evaluation, integration, model, treeshap
from peoplelens.schemas import FEATURES
from peoplelens.session import ensure_checkpoint_dir, shared_dir
from peoplelens.sources.extracts import read_table, table_path
from peoplelens.sources.tables import store_table

READY_INPUTS = ("hris_export", "id_bridge", "ats_export", "case_log")
TREES, DEPTH, STEP, SEED = 300, 4, 0.05, 42


def _fs_status(spark: SparkSession, path: str) -> tuple[int, int]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    total, latest = 0, 0
    for st in fs.listStatus(p) if fs.getFileStatus(p).isDirectory() else [fs.getFileStatus(p)]:
        total += st.getLen()
        latest = max(latest, st.getModificationTime())
    return total, latest


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def data_signature(spark: SparkSession, folder: str, names=READY_INPUTS) -> str:
    """A short key naming this exact set of input files."""
    parts = [os.path.abspath(folder) if "://" not in folder else folder]
    for n in names:
        size, mtime = _fs_status(spark, table_path(folder, n))
        parts.append(f"{n}:{size}:{mtime}")
    parts.append(f"{TREES}:{DEPTH}:{STEP}:{SEED}")
    return hashlib.sha256("|".join(parts).encode()).hexdigest()[:16]


def ready_table(spark: SparkSession, folder: str, integrated: DataFrame | None = None) -> DataFrame:
    """The analytics-ready table for ``folder``, built once (or taken from ``integrated``) and read back from storage."""
    key = data_signature(spark, folder)
    root = shared_dir(spark, "model_inputs", key)
    path = os.path.join(root, "analytics_ready")
    if not _exists(spark, os.path.join(path, "_SUCCESS")):
        if integrated is None:
            integrated = integration.analytics_ready(*(read_table(spark, folder, n) for n in READY_INPUTS))
        integrated.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def labelled(df: DataFrame) -> DataFrame:
    return df.withColumn("Label", is_leaver().cast("int"))


def split_table(spark: SparkSession, folder: str) -> DataFrame:
    """The analytics-ready table with ``Label`` and ``IsTest`` (seed 42, 20% per class), split once and read back from storage."""
    path = shared_dir(spark, "model_inputs", data_signature(spark, folder), "split")
    if not _exists(spark, os.path.join(path, "_SUCCESS")):
        ready = labelled(ready_table(spark, folder))
        split = model.stratified_split(ready, test_size=0.2, seed=SEED).select(*ready.columns, "IsTest")
        split.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def fitted_model(spark: SparkSession, folder: str) -> tuple[PipelineModel, str]:
    """The saved model for ``folder``, fitting and saving it on first use."""
    ensure_checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark, "checkpoints"))
    path = shared_dir(spark, "models", data_signature(spark, folder))
    done = os.path.join(path, "_FITTED")
    if not _exists(spark, done):
        rows = split_table(spark, folder).select("EmployeeID", "Label", *FEATURES, "IsTest")
        labels = model.category_labels(rows)
        train = model.with_weights(rows.where(~F.col("IsTest")))
        fitted = model.train_attrition_model(train, labels, trees=TREES, depth=DEPTH, step=STEP, seed=SEED)
        fitted.write().overwrite().save(path)
        spark.createDataFrame([(1,)], "done int").write.mode("overwrite").parquet(done)
    return PipelineModel.load(path), path


def scored_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every employee with ``IsTest``, ``AttritionRiskScore`` and ``RiskSegment``, scored once per model."""
    path = shared_dir(spark, "model_outputs", data_signature(spark, folder), "scored")
    if not _exists(spark, os.path.join(path, "_SUCCESS")):
        fitted, _ = fitted_model(spark, folder)
        model.score_attrition(fitted, split_table(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- jobs ---------------------------------------------------------------------------------


def model_features(spark: SparkSession, folder: str) -> DataFrame:
    return model.model_features(ready_table(spark, folder))


def encode_categories(spark: SparkSession, folder: str) -> DataFrame:
    return model.encode_categories(ready_table(spark, folder))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    hris = labelled(read_table(spark, folder, "hris_export")).select("EmployeeID", "Label")
    return model.stratified_split(hris, test_size=0.2, seed=SEED).select("EmployeeID", "Label", "IsTest")


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    train = stratified_split(spark, folder).where(~F.col("IsTest"))
    return model.class_weights(train)


def _quality(test: DataFrame) -> DataFrame:
    auc = evaluation.roc_auc(test).select(F.col("AUC").alias("TestAUC"))
    top = evaluation.precision_at_k(test, fraction=0.15).select(F.col("Precision").alias("PrecisionAtTop15"))
    return auc.crossJoin(top)


def train_attrition_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit (or load) the model and summarise it: size, split and held-out quality."""
    scored = scored_table(spark, folder)
    sizes = scored.agg(
        F.count_if(~F.col("IsTest")).alias("TrainRows"), F.count_if(F.col("IsTest")).alias("TestRows")
    )
    return sizes.crossJoin(_quality(scored.where(F.col("IsTest")))).select(
        F.lit(TREES).cast("int").alias("Trees"),
        F.lit(DEPTH).cast("int").alias("MaxDepth"),
        F.lit(STEP).cast("double").alias("StepSize"),
        "TrainRows",
        "TestRows",
        "TestAUC",
        "PrecisionAtTop15",
    )


def train_and_score_attrition(spark: SparkSession, folder: str) -> DataFrame:
    """Score every employee; store ``attrition_scored`` and the held-out ``model_metrics``."""
    scored = scored_table(spark, folder)
    ready_cols = integration.READY_COLUMNS
    store_table(scored.select(*ready_cols, "AttritionRiskScore", "RiskSegment"), "attrition_scored")
    store_table(_quality(scored.where(F.col("IsTest"))), "model_metrics")
    return scored.select("EmployeeID", "IsTest", "AttritionRiskScore", "RiskSegment")


def attributions(spark: SparkSession, folder: str, held_out_only: bool = True) -> DataFrame:
    """Tree Shapley attributions of the held-out employees, or of all, worked out once per model.

    The others, four times as many, are explained only when somebody asks for them.
    """
    outputs = shared_dir(spark, "model_outputs", data_signature(spark, folder), "attributions")
    parts = {"held_out": "left_semi"} if held_out_only else {"held_out": "left_semi", "others": "left_anti"}
    for name, join in parts.items():
        if not _exists(spark, os.path.join(outputs, name, "_SUCCESS")):
            held_out = scored_table(spark, folder).where("IsTest").select("EmployeeID")
            people = model_features(spark, folder).join(held_out, "EmployeeID", join)
            _explained(spark, folder, people).write.mode("overwrite").parquet(os.path.join(outputs, name))
    return spark.read.parquet(*[os.path.join(outputs, name) for name in parts])


def _explained(spark: SparkSession, folder: str, people: DataFrame) -> DataFrame:
    """The saved model's attributions for the features of ``people``."""
    fitted, path = fitted_model(spark, folder)
    stage_dirs = [d for d in _list_dir(spark, os.path.join(path, "stages")) if "GBT" in os.path.basename(d)]
    explainer = treeshap.load_explainer(spark, stage_dirs[0], list(fitted.stages[-1].treeWeights), len(FEATURES))
    inputs = PipelineModel(stages=fitted.stages[:-1]).transform(people).select("EmployeeID", *model.feature_columns())
    return treeshap.shap_values(inputs, explainer, "EmployeeID", model.feature_columns(), FEATURES)


def explain_attrition_model(spark: SparkSession, folder: str) -> DataFrame:
    """Attributions of every held-out employee; stores importance and top drivers."""
    contributions = store_table(attributions(spark, folder), "shap_contributions")
    importance = store_table(drivers.shap_importance(contributions), "shap_feature_importance")
    store_table(drivers.top_drivers(importance, n=5), "top_drivers")
    return contributions


def _list_dir(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [st.getPath().toString() for st in fs.listStatus(p)]
