"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peoplelens.llm.words import SLICE_BYTES, slices


def per_text(compute: Callable[[pa.Array], pa.Array], returns: str, size: int = SLICE_BYTES) -> Callable[..., Column]:
    """A column function that applies ``compute`` to whole texts, about ``size`` bytes at a time."""

    def run(column: pa.Array) -> pa.Array:
        parts = [compute(part) for _, part in slices(column, size)]
        return pa.concat_arrays(parts) if parts else compute(column)

    run.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, returns)


def spread(df: DataFrame, *keep: str, result: Column) -> DataFrame:
    """The columns ``keep`` and the fields of the struct ``result``."""
    return df.select(*keep, result.alias("_result")).select(*keep, "_result.*")


def fold(key: str, folds: int) -> Column:
    """A fixed share of rows by their id: the remainder of the id text's CRC-32."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def read(spark, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
