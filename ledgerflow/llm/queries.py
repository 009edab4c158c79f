"""Ready-to-run jobs: each reads its whole table from a folder and applies one operator.

Every function takes the session and the folder that holds the Parquet tables.  Those that
need a vocabulary also take the folder with the tokenizer files, by default the one that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (byte_pairs, exact_copies, language_model, mixing, near_texts,
                            near_vectors, secret_scan, token_files, toxicity, url_rules,
                            warc_archives)

RANKS = "byte_bpe_multi_50k.tiktoken"
WORDS = "word_bpe_49k.json"

#: Sites and site sections that a crawl keeps out or lets in: host, path, action.
CRAWL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
               ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_pair_digests(spark: SparkSession, data_dir: str, tokenizers: str | None = None
                      ) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    ranks = byte_pairs.read_ranks(tokenizer_file(RANKS, tokenizers))
    return byte_pairs.round_trip_digests(table(spark, data_dir, "documents"), ranks)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages the site rules allow."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, action string")
    return url_rules.judge_urls(table(spark, data_dir, "pages").select("page_id", "url"),
                                rules).drop("url")


def wording_scores(spark: SparkSession, data_dir: str, tokenizers: str | None = None
                   ) -> DataFrame:
    """How usual each document's wording is, by a language model of all documents."""
    ranks = byte_pairs.read_ranks(tokenizer_file(RANKS, tokenizers))
    return language_model.backoff_scores(table(spark, data_dir, "documents"), ranks)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have the same text, and which of them stays."""
    return exact_copies.copies(table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to WARC archives and lists the records read back."""
    return warc_archives.archive_round_trip(table(spark, data_dir, "pages")).drop("url")


def near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word n-grams are at least 80 % alike."""
    return near_texts.near_groups(table(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of all documents from a model trained on the labelled ones."""
    return toxicity.toxicity_scores(table(spark, data_dir, "documents"),
                                    table(spark, data_dir, "labels"))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label whose cosine is at least 0.93."""
    return near_vectors.near_vectors(table(spark, data_dir, "embeddings"), recall=0.999)


def token_file_contents(spark: SparkSession, data_dir: str, tokenizers: str | None = None
                        ) -> DataFrame:
    """Writes all documents to token files and lists what they hold."""
    return token_files.token_round_trip(table(spark, data_dir, "documents"),
                                        tokenizer_file(WORDS, tokenizers))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    found = secret_scan.find_secrets(table(spark, data_dir, "documents"))
    secrets, kinds = F.col("secrets"), secret_scan.PATTERNS
    known = secret_scan.of_kind(secrets, *kinds)
    return found.select(
        "doc_id", *[F.size(secret_scan.of_kind(secrets, kind)).cast("long").alias(f"n_{kind}")
                    for kind in kinds],
        F.sha2(secret_scan.listed(known), 256).alias("base_sha256"),
        secret_scan.listed(secrets).alias("spans"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    return mixing.mix(table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"))
