"""The operators as applied to a folder's tables, and the whole corpus pipeline, on made-up documents."""

from __future__ import annotations

import os
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paylake.llm import bpe, queries
from tests.llm.conftest import made_up_texts


@pytest.fixture(scope="module")
def folder(spark, odd_docs, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    extra = spark.createDataFrame([(i, t + (" nastyword indeed" if i % 4 == 0 else ""), "en", "s1", len(t)) for i, t in enumerate(made_up_texts(120, 9), 500)],
                                  "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs = odd_docs.select(extra.columns).unionByName(extra)
    docs.coalesce(2).write.parquet(os.path.join(root, "documents.parquet"))
    docs.where("doc_id is not null").select("doc_id", (F.col("text").contains("nastyword")).cast("int").alias("toxic")).distinct().write.parquet(
        os.path.join(root, "labels.parquet"))
    return root


def test_splits_and_limits_of_the_queries(spark, folder):
    scored = queries.toxicity_scores(spark, folder).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in scored if r.doc_id is not None)
    assert all(r.predicted == (r.score >= 0.7) for r in scored)
    counted = queries.document_token_counts(spark, folder).collect()
    assert all(r.over_limit == (r.n_tokens > 512) for r in counted) and any(r.over_limit for r in counted)
    modelled = queries.language_model_scores(spark, folder).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 10 == 0) for r in modelled if r.doc_id is not None)
    assert len(scored) == len(counted) == len(modelled) == spark.read.parquet(f"{folder}/documents.parquet").count()


def test_the_pipeline_filters_masks_mixes_and_encodes(spark, folder):
    docs = queries.table(spark, folder, "documents")
    columns, kept = docs.columns, docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == columns, name
    rows = corpus_pipeline.run(spark, folder).collect()
    coder = bpe.encoding(bpe.default_ranks())
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(rows) == kept.count() > 0 and not {r.doc_id for r in rows} & {100, 101, 102, 103}
    # The made-up texts hold no secrets, so that what was encoded is the text itself.
    assert all(r.ids == coder.encode_ordinary(texts[r.doc_id]) and r.n_tokens == len(r.ids) for r in rows)
