"""Department anomaly detection and the alert outbox.

Each department is compared with all departments: its attrition rate and
mean case load become z-scores (sample standard deviation, every department
weighing once), and a department is flagged when both exceed a threshold.
The comparison runs over the per-department aggregate, which holds one row
per department, so the all-departments statistics are a one-row aggregate
cross-joined back (a broadcast of one row, not a pairing of rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peoplelens.functions.expressions import count_when, is_leaver, percent_text, round_ratio


def department_signals(scored: DataFrame) -> DataFrame:
    """Per department (NULL left out): headcount, attrition rate, engagement, case load, high-risk count."""
    return (
        scored.where(F.col("Department").isNotNull())
        .groupBy("Department")
        .agg(
            F.count(F.lit(1)).alias("Headcount"),
            F.avg(is_leaver().cast("double")).alias("AttritionRate"),
            F.avg("EngagementScore").alias("AvgEngagement"),
            F.avg("TicketCount").alias("AvgTickets"),
            count_when(F.col("RiskSegment") == "High").alias("HighRiskCount"),
        )
    )


def zscores(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``<col>_z`` = (x - mean) / sample deviation over all rows; NULL with < 2 rows or no spread."""
    stats = df.agg(
        *[F.avg(c).alias(f"_{c}_mean") for c in columns],
        *[F.stddev_samp(c).alias(f"_{c}_sd") for c in columns],
    )
    out = df.crossJoin(F.broadcast(stats))
    for c in columns:
        sd = F.col(f"_{c}_sd")
        z = F.when(sd.isNotNull() & (sd > 0) & ~F.isnan(sd), (F.col(c) - F.col(f"_{c}_mean")) / sd)
        out = out.withColumn(f"{c}_z", z)
    return out.drop(*[f"_{c}_mean" for c in columns], *[f"_{c}_sd" for c in columns])


def anomaly_flags(signals: DataFrame, threshold: float = 0.8) -> DataFrame:
    """z-scores of attrition rate and case load, and ``AnomalyFlag`` when both exceed ``threshold``."""
    z = zscores(signals, ["AttritionRate", "AvgTickets"])
    flag = F.coalesce((F.col("AttritionRate_z") > threshold) & (F.col("AvgTickets_z") > threshold), F.lit(False))
    return z.withColumn("AnomalyFlag", flag).select(
        "Department",
        "Headcount",
        "AttritionRate",
        "AvgEngagement",
        "AvgTickets",
        "HighRiskCount",
        "AttritionRate_z",
        "AvgTickets_z",
        "AnomalyFlag",
    )


def anomaly_alerts(flags: DataFrame) -> DataFrame:
    """One alert per flagged department: the three values, a JSON payload and a readable message.

    The message shows the attrition rate as a percent with one decimal,
    rounded half to even from the exact leaver count (recovered as
    ``rate * headcount``, which is exact for any realistic headcount).
    """
    flagged = flags.where(F.col("AnomalyFlag"))
    leavers = F.round(F.col("AttritionRate") * F.col("Headcount")).cast("long")
    tenths = round_ratio(leavers, F.col("Headcount"), 1, scale=100, mode="half_even") * 10
    return flagged.select(
        F.col("Department").alias("department"),
        F.col("AttritionRate").alias("attrition_rate"),
        F.col("AvgTickets").alias("avg_tickets"),
        F.to_json(
            F.struct(
                F.col("Department").alias("department"),
                F.col("AttritionRate").alias("attrition_rate"),
                F.col("AvgTickets").alias("avg_tickets"),
            )
        ).alias("payload"),
        F.concat(
            F.lit("*** ALERT: "),
            F.col("Department"),
            F.lit(" — attrition "),
            percent_text(F.round(tenths).cast("long")),
            F.lit(" ***"),
        ).alias("message"),
    )
