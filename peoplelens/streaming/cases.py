"""Case-log streams: running mailbox totals, daily volumes and incremental ingest.

The streaming jobs read the case extract as a file stream, keep their
aggregation state in a checkpoint under the shared folder, and write the rows
that a micro-batch changed from ``foreachBatch``.  Replaying a batch after a
restart rewrites the same rows in the same place: nothing is lost or doubled.

Daily volumes keep one state row per (day, category), a number bounded by
the calendar rather than by the rows, so no watermark drops late arrivals:
a case opened two months before it lands still counts on its own day.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peoplelens.functions.expressions import count_when
from peoplelens.schemas import CASE_LOG
from peoplelens.session import shared_dir
from peoplelens.sources.tables import read_stored, store_table, stored_exists, table_location


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def file_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType, files_per_batch: int = 1000) -> DataFrame:
    """A file stream over the ``name`` extract files arriving in ``folder``.

    ``<folder>/<name>.parquet`` may be a directory of part files, or the
    files may land side by side as ``<name>*.parquet``; either way each new
    file is picked up once, at most ``files_per_batch`` per micro-batch.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    table_dir = f"{folder}/{name}.parquet"
    if _is_dir(spark, table_dir):
        return reader.parquet(table_dir)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(folder)


def latest_rows(spark: SparkSession, schema: T.StructType, keys: list[str], table: str, root: str | None, merge_after: int) -> DataFrame:
    """The latest row of every key among the batches published to ``table``.

    Once more than ``merge_after`` batches have come in since the last merge, the
    latest rows are stored as ``<table>_merged``, and later reads start from
    there: what is read grows with the keys, not with the batches ever published.
    """
    changes, merged = table_location(spark, table, root), f"{table}_merged"
    path, fs = _fs(spark, changes)
    published = [int(s.getPath().getName().removeprefix("batch=")) for s in fs.listStatus(path)] if fs.exists(path) else []
    earlier = read_stored(spark, merged, root) if stored_exists(spark, merged, root) else None
    upto = earlier.agg(F.max("batch")).first()[0] if earlier is not None else None
    new = [f"{changes}/batch={b}" for b in sorted(published) if upto is None or b > upto]

    with_batch = T.StructType([*schema, T.StructField("batch", T.LongType())])
    rows = spark.read.schema(with_batch).option("basePath", changes).parquet(*new) if new else spark.createDataFrame([], with_batch)
    if earlier is not None:
        rows = rows.unionByName(earlier)
    values = F.struct(*(c for c in schema.names if c not in keys))
    latest = rows.groupBy(*keys).agg(F.max_by(values, "batch").alias("_latest"), F.max("batch").alias("batch")).select(*keys, "_latest.*", "batch")
    if len(new) > merge_after:
        latest = store_table(latest, merged, root)
    return latest.select(*schema.names)


def publish_changes(
    result: DataFrame, keys: list[str], table: str, checkpoint: str, root: str | None = None, merge_after: int = 50
) -> DataFrame:
    """Run a streaming aggregation until its input is drained; the latest row of every key.

    Each batch adds the rows that it changed to ``table``, in a folder of its
    own that a replay of the batch overwrites.  Batches are merged only after
    the run, when none of them can be replayed any more.
    """
    spark = result.sparkSession
    changes = table_location(spark, table, root)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/batch={batch_id}")

    query = (
        result.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_rows(spark, result.schema, keys, table, root, merge_after)


def mailbox_summary(cases: DataFrame) -> DataFrame:
    """Per mailbox as stored: cases, categorised cases, escalations, mean days (unrounded)."""
    agg = (
        cases.where(F.col("Email").isNotNull())
        .groupBy("Email")
        .agg(
            F.count(F.lit(1)).alias("Cases"),
            F.count("TicketCategory").alias("TicketCount"),
            F.sum("Escalated").alias("_esc"),
            F.avg("DaysToResolve").alias("AvgResolveDays"),
        )
    )
    return agg.select(
        "Email",
        "Cases",
        "TicketCount",
        F.coalesce(F.col("_esc"), F.lit(0)).cast("long").alias("EscalatedCount"),
        "AvgResolveDays",
    )


def daily_volume(cases: DataFrame) -> DataFrame:
    """Cases and escalations per UTC opening day and category (NULL category a group)."""
    day = F.to_date(F.to_utc_timestamp(F.col("OpenedAt"), F.current_timezone()))
    return (
        cases.where(F.col("OpenedAt").isNotNull())
        .groupBy(day.alias("Day"), "TicketCategory")
        .agg(F.count(F.lit(1)).alias("Cases"), count_when(F.col("Escalated") == 1).alias("Escalated"))
    )


def stream_ticket_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mailbox totals maintained from the arriving case rows."""
    stream = file_stream(spark, folder, "case_log", CASE_LOG)
    key = _folder_key(folder)
    checkpoint = shared_dir(spark, "streams", "ticket_summary_changes", key)
    return publish_changes(mailbox_summary(stream), ["Email"], f"stream_ticket_summary_changes_{key}", checkpoint)


def stream_case_volume_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Cases per opening day and category maintained from the arriving case rows."""
    stream = file_stream(spark, folder, "case_log", CASE_LOG)
    key = _folder_key(folder)
    checkpoint = shared_dir(spark, "streams", "case_volume_changes", key)
    return publish_changes(daily_volume(stream), ["Day", "TicketCategory"], f"stream_case_volume_changes_{key}", checkpoint)


def _folder_key(folder: str) -> str:
    import hashlib

    return hashlib.sha256((folder if "://" in folder else os.path.abspath(folder)).encode()).hexdigest()[:12]


# --- restartable batch ingest ------------------------------------------------------------


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_batches(spark: SparkSession, progress: str) -> set[str]:
    """Batch keys recorded as committed under the ``progress`` folder."""
    p, fs = _fs(spark, progress)
    if not fs.exists(p):
        return set()
    return {st.getPath().getName() for st in fs.listStatus(p)}


def commit_batch(spark: SparkSession, progress: str, key: str) -> None:
    """Record ``key`` as committed: an empty marker file, created atomically."""
    p, fs = _fs(spark, f"{progress}/{key}")
    fs.create(p, True).close()


def incremental_case_ingest(
    cases: DataFrame, target: str, progress: str, unit: str = "month", stop_after: int | None = None
) -> DataFrame:
    """Append ``cases`` to the stored ``target`` in ascending ``LoadedAt`` batches.

    Each batch (one per ``unit`` of LoadedAt, monthly by default) is the
    range ``start <= LoadedAt < next start``, a predicate the Parquet scan
    pushes down, so a batch reads only its own row groups when the extract
    arrives in load order.  It is written to its own folder and only then
    committed with a marker file under the ``progress`` folder.  Folder and
    marker carry the batch's row count in the source: a restart skips
    committed batches, redoes the one in flight, and takes a batch in again
    when rows have arrived in it since, so every source row lands exactly
    once.  ``stop_after`` ends the run after that many new batches (to resume
    later).  Returns the stored table, committed batches only.
    """
    spark = cases.sparkSession
    # One row per batch: bounded by the calendar, not by the rows.
    batches = cases.groupBy(F.date_trunc(unit, "LoadedAt").alias("start")).count().where("start IS NOT NULL").orderBy("start").collect()
    log = shared_dir(spark, "progress", progress)
    done = committed_batches(spark, log)
    root = shared_dir(spark, "tables", target)
    stored, written = [], 0
    for i, batch in enumerate(batches):
        start = batch["start"].strftime("%Y%m%d%H%M%S")
        key = f"{start}-{batch['count']}"
        if key not in done:
            if stop_after is not None and written >= stop_after:
                earlier = [k for k in done if k.startswith(f"{start}-")]
                stored += [max(earlier, key=lambda k: int(k.rsplit("-", 1)[1]))] if earlier else []
                continue
            cond = F.col("LoadedAt") >= F.lit(batch["start"])
            if i + 1 < len(batches):
                cond = cond & (F.col("LoadedAt") < F.lit(batches[i + 1]["start"]))
            cases.where(cond).write.mode("overwrite").parquet(os.path.join(root, f"batch={key}"))
            commit_batch(spark, log, key)
            written += 1
        stored.append(key)
    if not stored:
        return spark.createDataFrame([], CASE_LOG)
    return spark.read.schema(CASE_LOG).parquet(*(os.path.join(root, f"batch={k}") for k in stored))


STREAM_TICKET_SUMMARY_SQL = """
SELECT Email, count(*) AS Cases, count(TicketCategory) AS TicketCount,
       CAST(coalesce(sum(Escalated), 0) AS BIGINT) AS EscalatedCount, avg(DaysToResolve) AS AvgResolveDays
FROM case_log WHERE Email IS NOT NULL GROUP BY Email
"""

STREAM_CASE_VOLUME_DAILY_SQL = """
SELECT CAST(timezone('UTC', OpenedAt) AS DATE) AS Day, TicketCategory, count(*) AS Cases,
       count(*) FILTER (WHERE Escalated = 1) AS Escalated
FROM case_log WHERE OpenedAt IS NOT NULL GROUP BY 1, 2
"""
