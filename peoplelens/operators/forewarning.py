"""Do HR cases warn of resignations?  Leavers and stayers who filed cases in the months before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Length of a window in days, how many there are, and the service in days that they cover.
DAYS, WINDOWS = 30, 12
SERVICE = DAYS * WINDOWS


def filing_starts(cases: DataFrame, bridge: DataFrame) -> DataFrame:
    """For every employee with cases, the days from which a window of ``DAYS`` days holds one.

    ``filed`` lists them as ranges that don't overlap.  Cases are first reduced to
    distinct days (UTC) per mailbox, so the list is bounded by the calendar.
    """
    day = F.to_date(F.to_utc_timestamp("OpenedAt", F.current_timezone()))
    opened = cases.where("Email IS NOT NULL AND OpenedAt IS NOT NULL").select("Email", day.alias("last")).distinct()
    before = F.lag("last").over(Window.partitionBy("Email").orderBy("last"))
    ranges = opened.withColumn("first", F.greatest(F.date_sub("last", DAYS - 1), F.date_add(before, 1)))
    filed = ranges.groupBy("Email").agg(F.collect_list(F.struct("first", "last")).alias("filed"))
    return bridge.select("EmployeeID", "Email").join(filed, "Email").drop("Email")


def staying(employment: DataFrame, first: Column, last: Column) -> DataFrame:
    """The days between ``first`` and ``last`` on which each employee has served long enough and stays on, as separate ranges."""
    spells = employment.where("WorkerType = 'Employee'").select(
        "EmployeeID",
        F.greatest(first, F.date_add("HireDate", SERVICE)).alias("first"),
        F.least(last, F.date_sub("SeparationDate", 1)).alias("last"),
    )
    earlier = Window.partitionBy("EmployeeID").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    apart = spells.where("first <= last").withColumn("first", F.greatest("first", F.date_add(F.max("last").over(earlier), 1)))
    return apart.where("first <= last")


def _steps(first: Column, last: Column) -> Column:
    """One person more from ``first`` on, and one less after ``last``."""
    return F.inline(F.array(F.struct(first.alias("day"), F.lit(1).alias("step")), F.struct(F.date_add(last, 1).alias("day"), F.lit(-1).alias("step"))))


def cases_before_resignation(employment: DataFrame, bridge: DataFrame, cases: DataFrame, year: int = 2026) -> DataFrame:
    """Shares of leavers and of stayers who filed an HR case, per 30-day window before a resignation in ``year``.

    Window 1 is the 30 days before the day of leaving.  A leaver is compared with
    everybody who had served 360 days by then and stayed on; the stayers' share is
    the mean over all leavers.  Stayers are never paired with leavers: each adds a
    step where they begin or cease to count, and running sums over the days of the
    year give how many there were on each.  Always 12 rows; a share is NULL where
    there is nobody to count.
    """
    first, last = F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.make_date(F.lit(year), F.lit(12), F.lit(31))
    windows = F.explode(F.sequence(F.lit(1), F.lit(WINDOWS))).alias("WindowNumber")
    filed = filing_starts(cases, bridge)
    stayers = staying(employment, first, last)

    present = stayers.select(_steps(F.col("first"), F.col("last"))).groupBy("day").agg(F.sum("step").alias("stayers"))
    shift = F.col("WindowNumber") * DAYS
    start = F.greatest("first", F.date_add("range.first", shift))
    end = F.least("last", F.date_add("range.last", shift))
    cases_near = stayers.join(filed, "EmployeeID").select("first", "last", F.explode("filed").alias("range")).select("*", windows)
    filing = cases_near.where(start <= end).select("WindowNumber", _steps(start, end)).groupBy("WindowNumber", "day").agg(F.sum("step").alias("stayers_filed"))

    resigned = employment.where("WorkerType = 'Employee' AND SeparationType = 'Voluntary'").where(
        F.col("SeparationDate").between(first, last) & (F.col("SeparationDate") >= F.date_add("HireDate", SERVICE))
    )
    leavers = resigned.join(filed, "EmployeeID", "left").select(F.col("SeparationDate").alias("day"), "filed", windows)
    begins = F.date_sub("day", shift)
    has_filed = F.exists("filed", lambda r: begins.between(r["first"], r["last"]))
    left = leavers.groupBy("WindowNumber", "day").agg(F.count(F.lit(1)).alias("leavers"), F.count_if(has_filed).alias("leavers_filed"))

    steps = left.unionByName(filing, True).unionByName(present.select("*", windows), True)
    daily = steps.groupBy("WindowNumber", "day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in steps.columns[2:]])
    so_far = Window.partitionBy("WindowNumber").orderBy("day")
    counted = daily.select("WindowNumber", "leavers", "leavers_filed", *[F.sum(c).over(so_far).alias(c) for c in ("stayers", "stayers_filed")])
    compared = F.when(F.col("stayers") > 0, F.col("leavers"))
    shares = counted.groupBy("WindowNumber").agg(
        F.sum("leavers").alias("Leavers"),
        F.try_divide(F.sum("leavers_filed"), F.sum("leavers")).alias("LeaverShare"),
        F.try_divide(F.sum(compared * F.try_divide("stayers_filed", "stayers")), F.sum(compared)).alias("StayerShare"),
    )
    every = employment.sparkSession.range(1).select(windows)
    return every.join(shares, "WindowNumber", "left").fillna(0, "Leavers")


CASES_BEFORE_RESIGNATION_SQL = """
WITH windows AS (SELECT CAST(unnest(range(1, 13)) AS INTEGER) AS w),
leavers AS (
  SELECT EmployeeID, SeparationDate AS d FROM employment
  WHERE WorkerType = 'Employee' AND SeparationType = 'Voluntary'
    AND SeparationDate BETWEEN DATE '2026-01-01' AND DATE '2026-12-31' AND SeparationDate >= HireDate + 360),
dates AS (SELECT DISTINCT d FROM leavers),
opened AS (SELECT DISTINCT Email, CAST(timezone('UTC', OpenedAt) AS DATE) AS day FROM case_log WHERE OpenedAt IS NOT NULL),
filed AS (
  SELECT DISTINCT d, w, EmployeeID FROM dates CROSS JOIN windows
  JOIN opened ON day BETWEEN d - 30 * w AND d - 30 * w + 29 JOIN id_bridge USING (Email)),
stayers AS (
  SELECT DISTINCT d, e.EmployeeID FROM dates JOIN employment e
  ON e.WorkerType = 'Employee' AND e.HireDate + 360 <= d AND (e.SeparationDate IS NULL OR e.SeparationDate > d)),
stayed AS (
  SELECT d, w, count(f.EmployeeID) / count(*) AS share
  FROM stayers s CROSS JOIN windows LEFT JOIN filed f USING (d, w, EmployeeID) GROUP BY d, w)
SELECT w AS WindowNumber, count(l.d) AS Leavers,
       CASE WHEN count(l.d) > 0 THEN count(f.d) / count(l.d) END AS LeaverShare, avg(s.share) AS StayerShare
FROM windows LEFT JOIN leavers l ON true LEFT JOIN filed f USING (d, w, EmployeeID) LEFT JOIN stayed s USING (d, w)
GROUP BY w
"""
