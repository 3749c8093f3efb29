"""Session helpers: the shared working folder and sensible defaults."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or the SparkContext's
    checkpoint directory).  Jobs write intermediate tables, saved models,
    stream checkpoints and progress markers there, so a lost executor or a
    restarted job finds them again.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        # Without a checkpoint folder, fall back to the warehouse, which a
        # cluster also shares between its nodes.
        base = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_work")
    if base.startswith("file:"):
        base = base[len("file:") :]
    return os.path.join(base, "peoplelens", *parts)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext at ``spark.checkpoint.dir`` when it has none."""
    if spark.sparkContext.getCheckpointDir() is None:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if base:
            spark.sparkContext.setCheckpointDir(base)


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows of ``df`` read back from the shared folder, so that later steps never repeat the work behind them."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark, "checkpoints"))
    return df.checkpoint()


def build_session(app: str = "peoplelens", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs assume (UTC, ANSI, adaptive execution)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark
