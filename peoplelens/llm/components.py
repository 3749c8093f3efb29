"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peoplelens.session import ensure_checkpoint_dir, shared_dir


#: Makes Spark delete a query's shuffle files when it has ended, not when its objects happen to be collected.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint(df: DataFrame) -> DataFrame:
    """The rows of ``df``, stored in the shared checkpoint folder so that no later loss of an executor repeats their work.

    What was shuffled on the way is of no more use then, and its files are deleted.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark, "checkpoints"))
    before = spark.conf.get(_CLEAN_UP, None)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        return df.checkpoint()
    finally:
        spark.conf.unset(_CLEAN_UP) if before is None else spark.conf.set(_CLEAN_UP, before)


def _to_least(links: DataFrame) -> DataFrame:
    """(node, other, least): every link with the smallest node at the link's ``node`` or among its partners."""
    least = links.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return links.join(least, "node")


def _settled(links: DataFrame) -> bool:
    """Whether every node has one link only, and that to a node without any of its own."""
    ends = links.select("node", F.lit(1).alias("links"), F.lit(0).alias("least")).union(links.select("other", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("links").alias("links"), F.max("least").alias("least")).filter("links > 1 OR links = 1 AND least = 1").isEmpty()


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every linked node but a component's smallest, by which it is named.

    Every round first moves each node's larger partners to its smallest one,
    then its smaller partners, which halves the distances and never gathers a
    node's partners in one place.  Rounds go on until every node is linked with its
    component's smallest alone.
    """
    now = checkpoint(links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct())
    while not _settled(now):
        both = now.union(now.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _to_least(both).filter("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        small = _to_least(large)
        small = small.select(F.col("other").alias("node"), F.col("least").alias("other")).union(small.select("node", F.col("least").alias("other")))
        now = checkpoint(small.filter("node != other").distinct())
    return now.select("node", F.col("other").alias("component"))
