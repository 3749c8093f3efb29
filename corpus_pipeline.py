"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes the documents that its predecessor kept.  ``run`` stores every
stage's result as Parquet in the shared checkpoint folder and reads it back for
the next one, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peoplelens.llm import bpe, decontaminate, language, near_duplicates, pseudonyms
from peoplelens.llm.frames import read
from peoplelens.llm.queries import pseudonym_key
from peoplelens.session import shared_dir


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is recognised; those without any letter, or in doubt between languages, go.

    Where no document has a language label, there is nothing to recognise one
    by, and every document with a letter stays.
    """
    model = language.learn_languages(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language.identify(F.col("text"), model, spark)
    return docs.filter((found["language"] != "und") & (found["score"] >= 0.5))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return near_duplicates.remove_near_duplicates(docs)


def unseen_in_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no passage of a benchmark item."""
    return decontaminate.remove_contaminated(docs, read(spark, folder, "benchmark"))


def private_values_replaced(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with pseudonyms for personal values and the length of the new text."""
    text = pseudonyms.pseudonymise(F.col("text"), pseudonym_key(spark))["text"]
    return docs.withColumns({"text": text} | ({"n_chars": F.length(text).cast("bigint")} if "n_chars" in docs.columns else {}))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document."""
    encoded = docs.select("doc_id", "lang", "source", bpe.encode(F.col("text")).alias("token_ids"))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("benchmarks", unseen_in_benchmarks),
    ("pseudonyms", private_values_replaced),
    ("tokens", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``; the last one's result."""
    docs = read(spark, folder, "documents")
    base = shared_dir(spark, "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
