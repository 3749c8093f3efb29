"""Alerts on mailboxes whose HR cases pile up, kept up to date while cases arrive.

The state of a mailbox is its runs of cases: where each begins and ends, and how
many cases it has.  Runs lie apart, so their number is bounded by the calendar.
Joining runs gives the same result in any order, so cases may arrive late and in
batches of any size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from peoplelens.schemas import CASE_LOG
from peoplelens.session import shared_dir
from peoplelens.sources.tables import store_table
from peoplelens.streaming.cases import _folder_key, file_stream, publish_changes

RUN = ["first", "last", "cases"]
_DAY = 86_400_000_000  # microseconds
#: Mailboxes share this many states, as calling Python for each mailbox takes far longer than joining its runs.
GROUPS = 1 << 14


def surges(cases: DataFrame, gap_days: int = 7, at_least: int = 3) -> DataFrame:
    """Per mailbox, as a stream: all its surges (``first``, ``last``, ``cases``: three lists), whenever they change.

    A surge is a run of ``at_least`` cases, each opened less than ``gap_days`` after
    the one before.  Cases without a mailbox or an opening time don't count.  Each
    task joins its own cases to runs before they are sent on, so a mailbox with a
    large share of all cases reaches its state as a few rows.
    """
    gap = gap_days * _DAY

    def within_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for cases in batches:
            cases = cases.sort_values(["Email", "first"], ignore_index=True)
            before = cases.shift()
            run = ((cases["Email"] != before["Email"]) | (cases["first"] - before["last"] >= gap)).cumsum()
            yield cases.groupby(run).agg({"Email": "first", "first": "min", "last": "max", "cases": "sum"})

    def update(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        runs = list(zip(*state.get)) if state.exists else []
        arrived = [run for batch in batches for run in zip(*(batch[c].tolist() for c in ["Email", *RUN]))]
        joined: list[tuple[str, int, int, int]] = []
        for email, first, last, n in sorted(runs + arrived):
            if joined and joined[-1][0] == email and first - joined[-1][2] < gap:
                _, begin, end, so_far = joined.pop()
                first, last, n = begin, max(end, last), so_far + n
            joined.append((email, first, last, n))
        state.update(tuple(map(list, zip(*joined))))
        touched = {run[0] for run in arrived}
        before, found = ({email: [] for email in touched} for _ in range(2))
        for side, some in ((before, runs), (found, joined)):
            for email, *run in some:
                if email in touched and run[2] >= at_least:
                    side[email].append(run)
        changed = [(email, *map(list, zip(*found[email]))) for email in sorted(touched) if found[email] != before[email]]
        if changed:
            yield pd.DataFrame(changed, columns=["Email", *RUN])

    opened = F.unix_micros("OpenedAt")
    single = cases.where("Email IS NOT NULL AND OpenedAt IS NOT NULL").select("Email", opened.alias("first"), opened.alias("last"), F.lit(1).cast("long").alias("cases"))
    lists = ", ".join(f"{c} array<bigint>" for c in RUN)
    return (
        single.mapInPandas(within_task, single.schema)
        .withColumn("group", F.pmod(F.xxhash64("Email"), F.lit(GROUPS)))
        .groupBy("group")
        .applyInPandasWithState(update, f"Email string, {lists}", f"Email array<string>, {lists}", "update", GroupStateTimeout.NoTimeout)
    )


def case_surge_alerts(spark: SparkSession, folder: str, gap_days: int = 7, at_least: int = 3, files_per_batch: int = 1000) -> DataFrame:
    """One alert per surge of a mailbox's cases, for HR partners; stored as ``case_surge_alerts``.

    The outbox holds what each batch changed.  A late case may lengthen a surge or
    join two: the mailbox's newest entry then takes the place of its earlier ones.
    """
    key = f"{_folder_key(folder)}_{gap_days}_{at_least}"
    found = surges(file_stream(spark, folder, "case_log", CASE_LOG, files_per_batch), gap_days, at_least)
    outbox = publish_changes(found, ["Email"], f"case_surge_changes_{key}", shared_dir(spark, "streams", "case_surge_changes", key), shared_dir(spark, "hr_partners"))
    alerts = outbox.select("Email", F.inline(F.arrays_zip(*RUN))).select(
        "Email", F.timestamp_micros("first").alias("StartedAt"), F.timestamp_micros("last").alias("EndedAt"), F.col("cases").alias("Cases")
    )
    return store_table(alerts, "case_surge_alerts")


CASE_SURGE_ALERTS_SQL = """
WITH opened AS (
  SELECT Email, OpenedAt, OpenedAt - lag(OpenedAt) OVER (PARTITION BY Email ORDER BY OpenedAt) < INTERVAL 168 HOUR AS follows
  FROM case_log WHERE Email IS NOT NULL AND OpenedAt IS NOT NULL),
runs AS (
  SELECT Email, OpenedAt, count(*) FILTER (WHERE follows IS NOT TRUE)
    OVER (PARTITION BY Email ORDER BY OpenedAt ROWS UNBOUNDED PRECEDING) AS run FROM opened)
SELECT Email, min(OpenedAt) AS StartedAt, max(OpenedAt) AS EndedAt, count(*) AS Cases
FROM runs GROUP BY Email, run HAVING count(*) >= 3
"""
