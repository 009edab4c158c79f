"""The corpus pipeline on the smallest tables."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_the_columns_and_take_effect(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").cache()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, data_dir).cache()
        assert left.columns == docs.columns
        assert 0 < left.count()
        docs = left
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert tokens.count() == docs.count()
    assert tokens.where("token_ids IS NULL").count() == 0
