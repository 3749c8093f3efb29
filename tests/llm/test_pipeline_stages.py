"""The corpus pipeline from stored documents to token ids."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from peoplelens.llm import bpe


def test_stages_keep_the_columns_and_their_decisions(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count(), name
    ids = corpus_pipeline.run(spark, small).orderBy("doc_id").first()
    assert ids.n_tokens == len(ids.token_ids) > 0
    assert bpe.load(bpe.vocabulary_path()).decode(np.array(ids.token_ids))


def test_documents_without_any_language_label_stay(spark):
    rows = [(1, "some words", None), (2, "12 %", None), (3, None, None), (4, "été", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [1, 4]
