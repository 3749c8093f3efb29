"""The leadership report: headline metrics, department sheet and high-risk roster.

Numbers are rounded half to even, exactly, from integer sums, then
formatted as text: percents with one decimal, dollars with thousands
separators and no decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peoplelens.functions.expressions import count_when, fixed_text, is_leaver, money, percent_text, round_ratio


def _thousandths_to_tenths_pct(leavers: str, headcount: str) -> F.Column:
    """Attrition share rounded half to even to 3 places, as tenths of a percent."""
    return (round_ratio(leavers, headcount, 3, mode="half_even") * 1000).cast("long")


def department_breakdown(scored: DataFrame) -> DataFrame:
    """Per department (NULL left out): headcount, attrition %, mean salary ($), engagement, high-risk count."""
    agg = (
        scored.where(F.col("Department").isNotNull())
        .groupBy("Department")
        .agg(
            F.count(F.lit(1)).alias("Headcount"),
            count_when(is_leaver()).alias("_leavers"),
            F.sum("AnnualSalary").alias("_pay"),
            F.count("AnnualSalary").alias("_pay_n"),
            F.sum("EngagementScore").alias("_eng"),
            F.count("EngagementScore").alias("_eng_n"),
            count_when(F.col("RiskSegment") == "High").alias("HighRiskCount"),
        )
    )
    pay3 = round_ratio("_pay", "_pay_n", 3, mode="half_even")
    # Shown without decimals: a second half-to-even step from the 3-place value.
    pay_whole = round_ratio(F.round(pay3 * 1000).cast("long"), F.lit(1000), 0, mode="half_even")
    return agg.select(
        "Department",
        "Headcount",
        percent_text(_thousandths_to_tenths_pct("_leavers", "Headcount")).alias("AttritionRate"),
        F.when(F.col("_pay_n") > 0, money(pay_whole)).alias("AvgSalary"),
        round_ratio("_eng", "_eng_n", 3, mode="half_even").alias("AvgEngagement"),
        "HighRiskCount",
    ).orderBy("Department")


def executive_summary(scored: DataFrame, flags: DataFrame) -> DataFrame:
    """Six ``Metric, Value`` rows: headcount, attrition rate, high-risk count, engagement, salary, flagged departments."""
    people = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        count_when(is_leaver()).alias("leavers"),
        count_when(F.col("RiskSegment") == "High").alias("high"),
        F.sum("EngagementScore").alias("eng"),
        F.count("EngagementScore").alias("eng_n"),
        F.sum("AnnualSalary").alias("pay"),
        F.count("AnnualSalary").alias("pay_n"),
    )
    flagged = flags.agg(count_when(F.col("AnomalyFlag")).alias("flagged"))
    one = people.crossJoin(flagged)
    rate_tenths = (round_ratio("leavers", "rows", 1, scale=100, mode="half_even") * 10).cast("long")
    values = one.select(
        F.col("rows").cast("string").alias("Total Headcount"),
        percent_text(rate_tenths).alias("Attrition Rate"),
        F.col("high").cast("string").alias("High Risk Employees"),
        fixed_text(round_ratio("eng", "eng_n", 2, mode="half_even"), 2).alias("Avg Engagement Score (1-4)"),
        money(round_ratio("pay", "pay_n", 0, mode="half_even")).alias("Avg Annual Salary"),
        F.col("flagged").cast("string").alias("Anomalous Departments"),
    )
    metrics = values.columns
    stacked = values.unpivot([], metrics, "Metric", "Value")
    order = F.array_position(F.array(*[F.lit(m) for m in metrics]), F.col("Metric"))
    return stacked.orderBy(order).select("Metric", "Value")


ROSTER_COLUMNS = [
    "EmployeeID",
    "Department",
    "JobRole",
    "TenureYears",
    "AnnualSalary",
    "JobSatisfaction",
    "EngagementScore",
    "OverTime",
    "AttritionRiskScore",
]


def high_risk_roster(scored: DataFrame) -> DataFrame:
    """High-segment employees with role, tenure, pay and survey scores, highest risk first.

    Restricted to HR partners: it holds pay.
    """
    return (
        scored.where(F.col("RiskSegment") == "High")
        .select(*ROSTER_COLUMNS)
        .orderBy(F.col("AttritionRiskScore").desc(), F.col("EmployeeID").asc())
    )
