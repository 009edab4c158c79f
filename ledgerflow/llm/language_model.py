"""Scores documents with a stupid-backoff bigram model counted over all of them.

The model works on the token ids of a byte-level vocabulary, so single tokens have a
table of fixed size, while the table of token pairs grows with the corpus and is
partitioned by hash.  Pairs travel packed: one row holds the pairs that a slice of
documents has in one partition of the table, as sorted numbers.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.byte_pairs import BytePairEncoder
from ledgerflow.llm.tasks import release_memory, shared, slices, texts
from ledgerflow.session import work_dir
from ledgerflow.udf import ship_by_value

BACKOFF = 0.4
#: Text bytes of a slice; its documents are numbered with 16 bits.
SLICE_BYTES = 4 << 20

_PACKED = "part int, slice long, pairs binary, owners binary, counts binary"


def pack(values: np.ndarray) -> bytes:
    """Rising 32-bit numbers as differences, byte by byte, which compresses well."""
    steps = np.diff(values.astype(np.uint32), prepend=np.uint32(0)).astype("<u4")
    return steps.view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack(raw: bytes) -> np.ndarray:
    steps = np.frombuffer(raw, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
    return np.cumsum(steps, dtype=np.uint32)


def _part(pairs: np.ndarray, parts: int) -> np.ndarray:
    return ((pairs * np.uint32(0x9E3779B1)) >> np.uint32(8)) % np.uint32(parts)


def _slices_of_pairs(docs: DataFrame, encoder, parts: int) -> DataFrame:
    """Packed pairs of all documents; part -1 holds their ids, token counts and tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder()
        tokens = max(coder.tokens) + 1
        for part in (p for batch in batches for whole in slices(batch, "text", SLICE_BYTES)
                     for p in (whole.slice(i, 65_536) for i in range(0, whole.num_rows, 65_536))):
            name, found = random.getrandbits(62), []
            ids = []
            for some in slices(part, "text", 1 << 20):
                ids += coder.encode(texts(some, "text"))
            for owner, row in enumerate(ids):
                row = row.astype(np.uint32)
                pairs, n = np.unique(row[:-1] << np.uint32(16) | row[1:], return_counts=True)
                found.append((pairs, np.full(len(pairs), owner, np.uint16), n))
            pairs, owners, counts = (np.concatenate(x) for x in zip(*found, strict=True))
            place = _part(pairs, parts)
            # Stable, so that the documents of a pair stay in their order.
            order = np.argsort(place.astype(np.uint64) << np.uint64(32) | pairs, kind="stable")
            pairs, owners, counts, place = (x[order] for x in (pairs, owners, counts, place))
            cuts = np.searchsorted(place, np.arange(parts + 1))
            rows = [{"part": i, "slice": name, "pairs": pack(pairs[a:b]),
                     "owners": owners[a:b].tobytes(), "counts": counts[a:b].astype("<u4").tobytes()}
                    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
            doc_ids = part["doc_id"].to_pylist()
            single = np.bincount(np.concatenate(ids), minlength=tokens)
            rows.append({"part": -1, "slice": name, "pairs": single.astype("<i8").tobytes(),
                         "owners": np.array([[x or 0, x is not None] for x in doc_ids],
                                            "<i8").tobytes(),
                         "counts": np.array([len(x) for x in ids], "<i8").tobytes()})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("part", pa.int32()), ("slice", pa.int64()), ("pairs", pa.binary()),
                ("owners", pa.binary()), ("counts", pa.binary())]))
        del coder
        release_memory()

    return docs.select("doc_id", "text").mapInArrow(run, _PACKED)


def _summed(pairs: list[np.ndarray], counts: list[np.ndarray], owners: list[np.ndarray]
            ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs with their total counts and numbers of documents."""
    keys, at = np.unique(np.concatenate(pairs), return_inverse=True)
    return (keys, np.bincount(at, np.concatenate(counts), len(keys)),
            np.bincount(at, np.concatenate(owners), len(keys)))


def _pair_tables(packed: DataFrame) -> DataFrame:
    """The counts of all pairs, one packed row per partition of the table.

    Slices are added up in groups first, so that no task holds more than a few slices'
    pairs of one partition at a time.
    """
    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for row in (row for batch in batches for row in batch.to_pylist()):
            pairs, counts = unpack(row["pairs"]), np.frombuffer(row["counts"], "<u4")
            docs = np.ones(len(pairs)) if row["docs"] is None else np.frombuffer(row["docs"], "<f8")
            if row["docs"] is not None:
                counts = np.frombuffer(row["counts"], "<f8")
            held = _summed(*zip((pairs, counts, docs), *([held] if held else []), strict=True))
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([key[0].as_py()], pa.int32()), "pairs": [pack(held[0])], "counts": [held[1].tobytes()],
            "docs": [held[2].tobytes()]})

    schema = "part int, pairs binary, counts binary, docs binary"
    rows = packed.where("part >= 0").select(
        "part", F.pmod("slice", F.lit(16)).alias("some"), "pairs", "counts",
        F.lit(None).cast("binary").alias("docs"))
    partly = rows.groupBy("part", "some").applyInArrow(add, schema)
    return partly.groupBy("part").applyInArrow(add, schema)


def backoff_scores(docs: DataFrame, ranks: dict[bytes, int], parts: int | None = None
                   ) -> DataFrame:
    """Scores each document by how usual its wording is among all documents.

    ``docs`` needs doc_id and text.  A token after another scores the number of such pairs
    by that of the first token, if the pair occurs in at least two documents, and otherwise
    ``BACKOFF`` times the token's share of all tokens; so no document vouches for itself
    alone.  A text's first token only serves as context.  Returns one row per input row:
    doc_id, n_tokens, log_score (the sum of natural logarithms) and perplexity (of their
    mean).  Texts of fewer than two tokens, null ones too, have log_score 0 and a null
    perplexity.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "language-model")
    encoder = shared(spark, BytePairEncoder(ranks))
    if max(ranks.values()) >= 1 << 16:
        raise ValueError("pairs are packed into 32 bits; the vocabulary may have 65,536 tokens")
    parts = parts or max(16, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Rows are large; readers hold a whole row group of them at a time.
    _slices_of_pairs(docs, encoder, parts).write.option("parquet.block.size", 8 << 20).parquet(
        f"{folder}/pairs")
    packed, size = spark.read.parquet(f"{folder}/pairs"), max(ranks.values()) + 1

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, np.int64)
        for counts in (counts for batch in batches for counts in batch["pairs"]):
            total += np.frombuffer(counts, "<i8")
        used = np.flatnonzero(total)
        yield pd.DataFrame({"token": used, "n": total[used]})

    # At most one row per token of the vocabulary.
    single = np.zeros(size)
    for row in (packed.where("part = -1").select("pairs").mapInPandas(tokens, "token long, n long")
                .groupBy("token").agg(F.sum("n").alias("n")).collect()):
        single[row["token"]] = row["n"]
    with np.errstate(divide="ignore"):
        alone = np.log(single) - math.log(max(1.0, single.sum()))
    shares = spark.sparkContext.broadcast((np.log(np.maximum(single, 1)), alone))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begins, lone = shares.value
        keys = logs = None
        for row in (row for batch in batches for i in range(batch.num_rows)
                    for row in batch.slice(i, 1).to_pylist()):
            pairs = unpack(row["pairs"])
            if row["slice"] is None:  # the table of this partition, which sorts first
                total, docs_with = (np.frombuffer(row[x], "<f8") for x in ("counts", "owners"))
                first, second = pairs >> np.uint32(16), pairs & np.uint32(0xFFFF)
                keys, logs = pairs, np.where(docs_with > 1, np.log(total) - begins[first],
                                             math.log(BACKOFF) + lone[second])
                continue
            owners = np.frombuffer(row["owners"], "<u2")
            value = logs[np.searchsorted(keys, pairs)] * np.frombuffer(row["counts"], "<u4")
            yield pa.RecordBatch.from_pydict({
                "slice": [row["slice"]], "scores": [np.bincount(owners, value).tobytes()]})

    tables = _pair_tables(packed).select("part", F.lit(None).cast("long").alias("slice"), "pairs",
                                         F.col("docs").alias("owners"), "counts")
    scored = (tables.unionByName(packed.where("part >= 0")).repartition(parts, "part")
              .sortWithinPartitions("part", F.col("slice").asc_nulls_first())
              .mapInArrow(score, "slice long, scores binary"))

    def add_up(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A slice's documents, with their scores summed over the partitions of the table."""
        members, total = None, np.zeros(0)
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["scores"] is None:
                members = row
                continue
            scores = np.frombuffer(row["scores"])
            if len(scores) > len(total):
                total = np.concatenate([total, np.zeros(len(scores) - len(total))])
            total[:len(scores)] += scores
        ids = np.frombuffer(members["owners"], "<i8").reshape(-1, 2)
        yield pa.RecordBatch.from_pydict({
            "doc_id": pa.array(ids[:, 0], mask=ids[:, 1] == 0),
            "n_tokens": np.frombuffer(members["counts"], "<i8"),
            "log_score": np.concatenate([total, np.zeros(len(ids) - len(total))])})

    members = packed.where("part = -1").select(
        "slice", "owners", "counts", F.lit(None).cast("binary").alias("scores"))
    mean = F.col("log_score") / (F.col("n_tokens") - 1)
    return (members.unionByName(scored, allowMissingColumns=True).groupBy("slice")
            .applyInArrow(add_up, "doc_id long, n_tokens long, log_score double")
            .withColumn("perplexity", F.when(F.col("n_tokens") > 1, F.exp(-mean))))


ship_by_value(__name__)
