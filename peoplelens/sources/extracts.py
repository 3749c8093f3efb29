"""Reading and writing the people-system extracts.

Parquet is the at-rest form; headed CSV is the import/export form the HR
systems hand over.  Every read declares its schema, so a column that changes
type upstream fails loudly instead of drifting.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peoplelens.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One extract from ``folder/<name>.parquet`` with its declared schema."""
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}


# CSV dialect shared by every extract written or read here: headed,
# comma-separated, double-quote quoting and escaping, NULL as an empty
# unquoted field, timestamps with microseconds and zone offset.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


# A quoted empty field ("") is an empty string, an unquoted one is NULL.  The
# reader would fold both into NULL, so quoted empties are read as this marker
# and turned back into empty strings.
_EMPTY_MARK = "\u0001"


def csv_source(spark: SparkSession, path: str, schema: T.StructType | None = None, line_breaks: bool = True) -> DataFrame:
    """Read a headed CSV extract; infer types only when no schema is given.

    ``line_breaks`` says whether quoted fields may hold line breaks.  Such a file
    has to be read from its beginning, by one task; without them, a large file is
    read by many tasks, a part each.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", line_breaks).option("emptyValue", _EMPTY_MARK)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema).option("enforceSchema", "false")
    df = reader.csv(path)
    return df.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def csv_sink(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headed CSV extract at ``path``, replacing the last one."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def has_line_breaks(df: DataFrame) -> bool:
    """Whether any text in ``df`` holds a line break."""
    texts = [F.col(f.name).rlike(r"[\r\n]") for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return bool(texts) and not df.where(F.greatest(F.lit(False), *texts)).isEmpty()


def csv_round_trip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a CSV extract and read it back with the same schema."""
    csv_sink(df, path)
    return csv_source(df.sparkSession, path, df.schema, line_breaks=has_line_breaks(df))
