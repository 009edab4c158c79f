"""Exact de-duplication of arriving documents against immutable snapshots.

A snapshot is a table of the distinct texts seen so far, one row per SHA-256 digest,
with a static filter for every bucket of digests.  Arriving texts are first grouped
among themselves; their digests are then screened by the filters, and only those that
pass are looked up in the snapshot's exact buckets and compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.fuse_filter import FuseFilter
from ledgerflow.llm.tasks import whole_row
from ledgerflow.session import work_dir
from ledgerflow.udf import ship_by_value

#: Digests that share a filter; a bucket is built and read by one task.
BUCKET_ROWS = 200_000


def text_digest(text: str = "text") -> Column:
    """Lower-case hex SHA-256 of the text in UTF-8; null counts as empty."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)


def _key(digest: str = "text_sha256") -> Column:
    """A digest's first 60 bits as a number."""
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def build_filters(snapshot: DataFrame, buckets: int) -> DataFrame:
    """The snapshot's filters: (bucket, filter), over its distinct ``text_sha256``."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        made = FuseFilter.build(rows["key"].to_numpy(np.uint64))
        return pd.DataFrame({"bucket": rows["bucket"][:1], "filter": [made.to_bytes()]})

    keys = snapshot.select(_key().alias("key")).withColumn("bucket", F.col("key") % buckets)
    return keys.groupBy("bucket").applyInPandas(build, "bucket long, filter binary")


def screen(arriving: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The distinct arriving digests that a filter lets pass: all known ones, few others."""

    def passed(keys: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if keys.empty or held.empty:
            return keys[["text_sha256"]][:0]
        known = FuseFilter.from_bytes(held["filter"].iloc[0])
        return keys.loc[known.has(keys["key"].to_numpy(np.uint64)), ["text_sha256"]]

    keys = arriving.select("text_sha256", _key().alias("key"),
                           (_key() % buckets).alias("bucket"))
    return (keys.groupBy("bucket").cogroup(filters.groupBy("bucket"))
            .applyInPandas(passed, "text_sha256 string"))


def copies(docs: DataFrame, known: Column | None = None) -> DataFrame:
    """Finds which documents have equal texts.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``known`` marks
    the rows that form the snapshot, the rest arrives as a new batch; by default half of
    all rows, by a hash of their id, are taken as the earlier delivery.  The answer does
    not depend on that split.  Texts are equal when they are identical unchanged; null
    counts as empty.  Returns one row per input row: doc_id, keep_id (the largest doc_id
    with that text, which stays), group_size, kept and text_sha256.  Of rows that repeat
    both id and text one is kept.  A null doc_id is kept only if all ids of its text are
    null.  An empty table gives an empty table.
    """
    spark = docs.sparkSession
    known = (F.xxhash64("doc_id") % 2 == 0) if known is None else F.coalesce(known, F.lit(False))
    # Repeated rows are counted here, so that one of them can be told from the others.
    rows = (docs.select("doc_id", text_digest().alias("text_sha256"), known.alias("known"))
            .groupBy("text_sha256", "doc_id", "known").agg(F.count(F.lit(1)).alias("n")))
    folder = work_dir(spark, "digests")
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    def grouped(part: DataFrame) -> DataFrame:
        return part.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"),
                                               F.sum("n").alias("group_size"))

    snapshot, batch = grouped(rows.where("known")), grouped(rows.where("NOT known"))
    buckets = 1 + snapshot.count() // BUCKET_ROWS
    passed = screen(batch, build_filters(snapshot, buckets), buckets)
    found = (snapshot.select("text_sha256", F.col("keep_id").alias("old_id"),
                             F.col("group_size").alias("old_size"))
             .join(passed, "text_sha256"))
    found = _same_bytes(docs, found, batch)
    old = F.col("old_id")
    merged = batch.join(found, "text_sha256", "left").select(
        "text_sha256", F.greatest("keep_id", old).alias("keep_id"),
        (F.col("group_size") + F.coalesce("old_size", F.lit(0))).alias("group_size"))
    fresh = snapshot.join(found.select("text_sha256"), "text_sha256", "left_anti")
    groups = merged.unionByName(fresh)
    rows = rows.groupBy("text_sha256", "doc_id").agg(F.sum("n").alias("n"))
    return (rows.join(groups, "text_sha256")
            .select("doc_id", "keep_id", "group_size", "text_sha256",
                    F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("copy"))
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1))
                    .alias("kept"), "text_sha256"))


def _same_bytes(docs: DataFrame, found: DataFrame, batch: DataFrame) -> DataFrame:
    """Keeps the digests whose old and new representative texts are the same bytes."""
    pairs = found.join(batch.select("text_sha256", F.col("keep_id").alias("new_id")),
                       "text_sha256")
    wanted = pairs.select("text_sha256", F.explode(F.array("old_id", "new_id")).alias("doc_id"))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                        text_digest().alias("text_sha256"))
    differing = (texts.join(wanted.distinct(), ["text_sha256", "doc_id"], "left_semi")
                 .groupBy("text_sha256").agg(F.min("text").alias("a"), F.max("text").alias("b"))
                 .where("a != b"))
    return found.join(differing, "text_sha256", "left_anti")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact copies, with all their columns.

    Of equal texts the row with the largest doc_id stays, once even if it is repeated.
    """
    stay = (copies(docs.select("doc_id", "text")).where("kept")
            .select(F.col("text_sha256").alias("_sha"), F.col("keep_id").alias("_keep")))
    rows = docs.select(whole_row(docs), text_digest().alias("_sha"))
    return (rows.join(stay, "_sha").where(F.col("_row.doc_id").eqNullSafe(F.col("_keep")))
            .dropDuplicates(["_sha"]).select("_row.*"))


ship_by_value(__name__)
