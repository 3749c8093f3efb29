"""The current employee table kept up to date from arriving API responses.

Accepted responses are parsed as they arrive; per employee the stream keeps,
for each column, the latest non-NULL value in (run date, fetch time,
response id) order.  A retried page of an earlier run that arrives after a
later run therefore never overwrites the later values: the state is the
same whatever the arrival order or batch boundaries.  Rejected responses go
to a quarantine table through an append-only file sink with its own
checkpoint (exactly once).  The published table is the HR export with the
state's values laid over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peoplelens.schemas import API_LANDING, HRIS, HRIS_COLUMNS
from peoplelens.sources.extracts import read_table
from peoplelens.session import shared_dir
from peoplelens.sources.envelopes import HRIS_ENDPOINT, _record_type, classify_responses
from peoplelens.sources.tables import store_table, table_location
from peoplelens.streaming.cases import _folder_key, file_stream, publish_changes


def accepted_employee_records(landing: DataFrame) -> DataFrame:
    """Employee records of usable responses with their (RunDate, FetchedAt, ResponseID) order."""
    usable = classify_responses(landing.where(F.col("Endpoint").startswith(HRIS_ENDPOINT))).where(
        F.col("Reason").isNull()
    )
    envelope = f"struct<data: array<{_record_type(HRIS, text_dates=True).simpleString()}>>"
    rows = usable.select(
        "RunDate", "FetchedAt", "ResponseID", F.explode(F.from_json("Body", envelope)["data"]).alias("r")
    ).select("RunDate", "FetchedAt", "ResponseID", "r.*")
    return rows.where(F.col("EmployeeID").isNotNull())


def employee_state(records: DataFrame) -> DataFrame:
    """Per employee, each column's latest non-NULL staged value."""
    order = F.struct("RunDate", "FetchedAt", "ResponseID")
    cols = [c for c in HRIS_COLUMNS if c != "EmployeeID"]
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c) for c in cols]
    return records.groupBy("EmployeeID").agg(*aggs)


def overlay(current: DataFrame, state: DataFrame) -> DataFrame:
    """The current table with non-NULL state values laid over it; unseen employees inserted."""
    s = state.alias("s")
    c = current.alias("c")
    joined = c.join(s, F.col("c.EmployeeID") == F.col("s.EmployeeID"), "full_outer")
    cols = [F.coalesce(F.col("c.EmployeeID"), F.col("s.EmployeeID")).alias("EmployeeID")]
    cols += [F.coalesce(F.col(f"s.{n}"), F.col(f"c.{n}")).alias(n) for n in HRIS_COLUMNS if n != "EmployeeID"]
    return joined.select(*cols)


def stream_employee_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Apply landed responses as they arrive; return the current employee table."""
    key = _folder_key(folder)
    landing = file_stream(spark, folder, "api_landing", API_LANDING)
    rejected = classify_responses(landing).where(F.col("Reason").isNotNull())
    quarantine = (
        rejected.writeStream.format("parquet")
        .option("path", table_location(spark, f"stream_quarantine_{key}"))
        .option("checkpointLocation", shared_dir(spark, "streams", "quarantine", key))
        .trigger(availableNow=True)
        .start()
    )
    state = publish_changes(
        employee_state(accepted_employee_records(landing)),
        ["EmployeeID"],
        f"stream_employee_changes_{key}",
        shared_dir(spark, "streams", "employee_changes", key),
    )
    quarantine.awaitTermination()
    current = read_table(spark, folder, "hris_export")
    return store_table(overlay(current, state), f"stream_employees_{key}")
