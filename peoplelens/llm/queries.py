"""Jobs over the stored tables: each reads its tables in ``folder`` and returns one result row per document or match."""

from __future__ import annotations

import hashlib
import secrets
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peoplelens.llm import bpe, decontaminate, language, language_model, licenses, near_duplicates, neighbours, pseudonyms, quality, repetition, token_counts, warc
from peoplelens.llm.frames import fold, per_text, read, spread
from peoplelens.session import shared_dir


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, folder, "documents")
    held_out = fold("doc_id", 4) == 2
    model = language.learn_languages(docs.filter(~held_out))
    found = spread(docs.withColumn("held_out", held_out), "doc_id", "held_out", result=language.identify(F.col("text"), model, spark))
    return found.withColumnRenamed("language", "lang_pred")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from two thirds of the labelled ones."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    held_out = fold("doc_id", 3) == 1
    weights = quality.learn_quality(docs.filter(~held_out).join(labels.select("doc_id", "quality"), "doc_id"))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality(F.col("text"), weights, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """The words of every document that also stand in a benchmark item."""
    found = decontaminate.contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "matches",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices of every document."""
    found = licenses.license_report(read(spark, folder, "documents"))
    places = F.transform("phrases", lambda p: p["word"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        F.col("phrase_labels").alias("base_labels"),
        "labels",
        F.col("confidence").alias("score"),
        "detections",
    )


def document_tokens(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    n_bytes = F.coalesce(F.octet_length("text").cast("bigint"), F.lit(0).cast("bigint"))
    counted = read(spark, folder, "documents").select("doc_id", n_bytes.alias("n_bytes"), token_counts.token_count(F.col("text")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    path = bpe.vocabulary_path()

    def digests(column: pa.Array) -> pa.Array:
        encoder = bpe.load(path)
        ids, begin = encoder.encode(column)
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        some = [ids[a:b] for a, b in zip(begin, begin[1:])]
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(begin), pa.int64()), pa.array([sha(",".join(map(str, x.tolist()))) for x in some], pa.string()), pa.array([sha(encoder.decode(x)) for x in some], pa.string())],
            names=["n_tokens", "ids_sha256", "decoded_sha256"],
        )

    result = per_text(digests, "struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")(F.col("text"))
    return spread(read(spark, folder, "documents"), "doc_id", result=result)


def pseudonym_key(spark: SparkSession) -> bytes:
    """The key named by ``spark.peoplelens.pseudonymKey``; without it a new one, so values are linked within one run only."""
    given = spark.conf.get("spark.peoplelens.pseudonymKey", None)
    return hashlib.sha256(given.encode()).digest() if given else secrets.token_bytes(32)


def document_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with pseudonyms for its personal values."""
    found = spread(read(spark, folder, "documents"), "doc_id", result=pseudonyms.pseudonymise(F.col("text"), pseudonym_key(spark)))
    return found.withColumn("n_replaced", F.size("kinds").cast("bigint"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    found = neighbours.nearest(read(spark, folder, "embeddings"), "vec_id % 20 = 0", k=20)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document, over shingles of three words and a similarity of 0.85."""
    found = near_duplicates.near_duplicates(read(spark, folder, "documents"), shingle=3, percent=85)
    return found.select("doc_id", "n_shingles", F.col("component").alias("component_id"), F.coalesce(F.col("doc_id") == F.col("component"), F.lit(True)).alias("kept"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document, learned from six sevenths of them."""
    scored = language_model.score_documents(read(spark, folder, "documents"), "crc32(cast(cast(doc_id AS string) AS binary)) % 7 != 2")
    return scored.select("doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repetition_report(docs: DataFrame) -> DataFrame:
    """The runs of repeated words in every document: how many, the one with most periods, and digests of all runs and of the text without them."""
    found = spread(docs, "doc_id", result=repetition.periodic_runs(F.col("text")))
    # the first of those whose length is the greatest multiple of their period, compared as whole numbers
    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    more = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    most = F.aggregate("runs", none, lambda best, run: F.when(more(best, run), run).otherwise(best))
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    lines = F.transform("runs", lambda run: F.concat(line(run), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "most.*",
        F.expr("most.length * 1000 div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page as its archive record tells it, after all pages were written into packages in the shared folder."""
    packages = warc.write_packages(read(spark, folder, "pages"), shared_dir(spark, "web_archives", uuid.uuid4().hex))
    page = lambda name: F.substring_index(name, ":", -1).try_cast("bigint")
    return warc.read_packages(packages).select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
