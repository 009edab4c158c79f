"""Turns raw documents into a mixed and tokenized training corpus, stage by stage.

``run(spark, data_dir)`` reads ``documents`` and ``labels`` from a folder of Parquet tables
and returns the token ids of the documents that remain.  Each stage's result is stored
before the next one reads it, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm import byte_pairs, exact_copies, mixing, near_texts, toxicity
from ledgerflow.llm.queries import RANKS, table, tokenizer_file
from ledgerflow.session import work_dir


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the toxicity model rejects."""
    return toxicity.drop_toxic(docs, table(spark, data_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return exact_copies.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return near_texts.drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out documents until the sources have their target weights."""
    return mixing.take_mix(docs)


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces each text by its token ids."""
    ranks = byte_pairs.read_ranks(tokenizer_file(RANKS))
    return byte_pairs.encode_documents(docs, ranks).select(
        "doc_id", "lang", "source", "token_ids")


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``data_dir``."""
    folder = work_dir(spark, "corpus")
    docs = table(spark, data_dir, "documents")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
