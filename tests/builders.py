"""Small hand-built extracts for edge-case tests; every value here is made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peoplelens.schemas import ATS, CASE_LOG, HRIS, ID_BRIDGE


def frame(spark: SparkSession, schema, rows: list[dict]) -> DataFrame:
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def hris(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return frame(spark, HRIS, rows)


def bridge(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return frame(spark, ID_BRIDGE, rows)


def ats(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return frame(spark, ATS, rows)


def cases(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return frame(spark, CASE_LOG, rows)
