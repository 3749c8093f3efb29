"""Stored result tables.

A stored table is Parquet under a shared root folder, registered in the
session catalog as an external table of the same name.  Every write goes to
a folder of its own, and the table is the newest complete one: results read
earlier stay readable, and a job that dies while writing loses nothing.  The
returned DataFrame is read back from storage, so downstream stages start from
the stored rows rather than recomputing the lineage (and survive lost
executors).
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession

from peoplelens.session import shared_dir


#: Tables that show individuals, their names or their pay.  They lie in a folder
#: of their own, which the cluster's administrators open to HR partners alone.
RESTRICTED = {"data_quality_report", "high_risk_roster", "partner_view", "identity_candidates", "resignation_probabilities", "mailbox_corrections", "case_surge_alerts"}


def tables_root(spark: SparkSession) -> str:
    return shared_dir(spark, "tables")


def table_location(spark: SparkSession, name: str, root: str | None = None) -> str:
    home = shared_dir(spark, "hr_partners") if name in RESTRICTED else tables_root(spark)
    return os.path.join(root or home, name)


def _register(spark: SparkSession, name: str, path: str, schema=None) -> None:
    """Point the catalog entry ``name`` at ``path`` (dropping an external entry keeps its files).

    Passing the known schema spares the catalog a pass over the file footers.
    """
    if spark.catalog.tableExists(name):
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


def latest_version(spark: SparkSession, name: str, root: str | None = None) -> str | None:
    """The folder of the newest complete write of the table ``name``, if there is any."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    base = hadoop.Path(table_location(spark, name, root))
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [s.getPath() for s in fs.listStatus(base)] if fs.exists(base) else []
    done = sorted(p.getName() for p in found if p.getName().startswith("write-") and fs.exists(hadoop.Path(p, "_SUCCESS")))
    return os.path.join(table_location(spark, name, root), done[-1]) if done else None


def store_table(df: DataFrame, name: str, root: str | None = None, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as the table ``name`` (replacing or appending) and return the stored rows."""
    spark = df.sparkSession
    path = latest_version(spark, name, root) if mode == "append" else None
    path = path or os.path.join(table_location(spark, name, root), f"write-{time.time_ns():020d}")
    df.write.mode("append").parquet(path)
    _register(spark, name, path, df.schema)
    return spark.read.schema(df.schema).parquet(path)


def read_stored(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    return spark.read.parquet(latest_version(spark, name, root) or table_location(spark, name, root))


def stored_exists(spark: SparkSession, name: str, root: str | None = None) -> bool:
    return latest_version(spark, name, root) is not None


def append_new(df: DataFrame, name: str, keys: list[str], root: str | None = None) -> DataFrame:
    """Append the rows of ``df`` whose ``keys`` the table does not hold yet; return the stored table.

    Running the same step twice therefore appends nothing the second time:
    an append-only log or outbox receives each entry exactly once.  The new
    rows are staged first, so the table is never read and written by the
    same job.
    """
    spark = df.sparkSession
    if not stored_exists(spark, name, root):
        return store_table(df, name, root, mode="overwrite")
    known = read_stored(spark, name, root).select(*keys).distinct()
    staging = os.path.join(os.path.dirname(table_location(spark, name, root)), "_staging", name)
    df.join(known, keys, "left_anti").write.mode("overwrite").parquet(staging)
    return store_table(spark.read.parquet(staging), name, root, mode="append")
