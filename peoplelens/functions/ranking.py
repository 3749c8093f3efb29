"""Exact global prefix sums without a single-task window.

A window ordered over a whole table runs in one task.  Instead the rows are
cut into ``buckets`` ordered ranges (boundaries from a quantile sketch, so
each range holds about the same number of rows), each range is totalled,
the running offsets of the few range totals are computed, and the prefix
inside each range is a window partitioned by range.  The result is exact;
only the balance of the ranges is approximate.

The order column must make rows distinct for the prefix to be a rank
(callers aggregate ties first, or order by a unique key).
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_range"


def range_buckets(df: DataFrame, order_col: str, buckets: int = 256, rel_error: float = 0.001) -> DataFrame:
    """Add ``_range``, a bucket number that never decreases as ``order_col`` grows."""
    probs = [i / buckets for i in range(1, buckets)]
    qs = df.stat.approxQuantile(order_col, probs, rel_error) if buckets > 1 else []
    bounds = sorted({float(q) for q in qs})
    splits = [float("-inf"), *bounds, float("inf")]
    if len(splits) < 3:
        return df.withColumn(BUCKET, F.lit(0.0))
    tmp = "_order_as_double"
    b = Bucketizer(splits=splits, inputCol=tmp, outputCol=BUCKET, handleInvalid="keep")
    return b.transform(df.withColumn(tmp, F.col(order_col).cast("double"))).drop(tmp)


def prefix_sums(
    df: DataFrame,
    order_col: str,
    value_cols: list[str],
    descending: bool = False,
    buckets: int = 256,
    inclusive: bool = False,
) -> DataFrame:
    """Add ``<col>_before`` (or ``<col>_through`` when ``inclusive``): the sum of
    ``col`` over all rows that come earlier in ``order_col`` order.

    Ties in ``order_col`` are broken arbitrarily, so aggregate them first.
    """
    key = "_order_key"
    keyed = df.withColumn(key, -F.col(order_col) if descending else F.col(order_col))
    bucketed = range_buckets(keyed, key, buckets)
    totals = bucketed.groupBy(BUCKET).agg(*[F.sum(c).alias(f"_{c}_bucket") for c in value_cols])
    # At most ``buckets`` rows: the running offsets of the ranges are cheap.
    w_all = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        BUCKET, *[F.coalesce(F.sum(f"_{c}_bucket").over(w_all), F.lit(0)).alias(f"_{c}_offset") for c in value_cols]
    )
    upper = 0 if inclusive else -1
    w_in = Window.partitionBy(BUCKET).orderBy(key).rowsBetween(Window.unboundedPreceding, upper)
    suffix = "_through" if inclusive else "_before"
    within = bucketed.select(
        "*", *[F.coalesce(F.sum(c).over(w_in), F.lit(0)).alias(f"_{c}_within") for c in value_cols]
    )
    out = within.join(F.broadcast(offsets), BUCKET, "inner")
    return out.select(
        *df.columns, *[(F.col(f"_{c}_offset") + F.col(f"_{c}_within")).alias(f"{c}{suffix}") for c in value_cols]
    )
