"""Mixes sources to target weights by fitting document lengths to a word budget.

Every source gets a share of all words by its weight.  Whole repeats of a source cover
most of its target; for the rest, documents are counted by their exact length, a like
share of every length is taken, and a bounded-knapsack search over the lengths fills
the remaining gap.  Which documents of a length are taken is drawn by a seeded hash.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.llm.tasks import whole_row
from ledgerflow.session import work_dir
from ledgerflow.udf import ship_by_value

#: Sub-ranges of the hash in which the documents of one source and length are counted.
HASH_RANGES = 1024
#: Words of a budget that are left to the knapsack search; like shares cover the rest.
SEARCHED = 4096
#: The longest gap that the search can hold, in words.
WIDEST = 1 << 16


def text_size(text: str = "text") -> Column:
    """Words of a text: runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3
                   ) -> DataFrame:
    """Adds ``target`` to (source, source_size).

    Sources in code-point order, null last, weigh ``weights`` in turn.  They share the
    total size by weight; a target stops at ``most`` times its source's size, and what is
    over is shared again by weight until no target is above.  Capped sources are a prefix
    of the sources ordered by cap per weight, so running sums find them in one pass.
    The input has one row per source, which is all that the two ordered windows hold.
    """
    in_turn = F.array(*[F.lit(float(w)) for w in weights])
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    rows = sizes.withColumn("_weight", F.get(in_turn, place % len(weights)))
    rows = rows.withColumn("_cap", (F.col("source_size") * most).cast("double"))
    by_cap = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").isNull(), "source")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    rows = rows.withColumn(
        "_level", (total - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
        / F.sum("_weight").over(onward))
    fits = F.when(F.col("_level") * F.col("_weight") <= F.col("_cap"), F.col("_level"))
    first = F.first(fits, ignorenulls=True).over(
        by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return rows.withColumn("target", F.least("_cap", F.coalesce(first, F.lit(0.0))
                                             * F.col("_weight"))).select(
        "source", "source_size", "target")


def _closest(sizes: np.ndarray, left: np.ndarray, gap: int) -> np.ndarray:
    """A bounded knapsack: documents of each length whose words come closest to ``gap``.

    Sums are kept for every number of words up to ``gap``, which must not be large.
    """
    taken = np.zeros(len(sizes), np.int64)
    reach = np.full(gap + 1, -1, np.int64)  # the last length used to reach a sum
    reach[0] = -2
    used = np.zeros(gap + 1, np.int64)
    for i in np.argsort(-sizes):
        size = int(sizes[i])
        if reach[gap] != -1:
            break
        if not 0 < size <= gap or not left[i]:
            continue
        used[:] = 0
        for step in range(1, min(int(left[i]), gap // size) + 1):
            at = np.flatnonzero((reach[:-size] != -1) & (reach[size:] == -1)
                                & (used[:-size] == step - 1))
            if not len(at):
                break
            reach[at + size], used[at + size] = i, step
    at = int(np.flatnonzero(reach != -1)[-1])
    while at > 0:
        taken[reach[at]] += 1
        at -= int(sizes[reach[at]])
    return taken


def fill_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come to ``budget``.

    All but the last few thousand words are covered by the same share of every length,
    rounded down; a bounded knapsack over the documents left closes the gap.  A gap wider
    than the search holds, as very long texts leave it, is first searched in coarser steps,
    with lengths rounded up.  The sum never exceeds the budget.
    """
    total = int((sizes * counts).sum())
    if budget >= total:
        return counts.copy()
    taken = (counts * (max(0, budget - SEARCHED) / total)).astype(np.int64)
    gap = budget - int((sizes * taken).sum())
    # Whole documents, longest first, until the gap is one that the search can hold.
    for i in np.argsort(-sizes):
        if gap <= WIDEST:
            break
        more = min(int(counts[i] - taken[i]), (gap - SEARCHED) // max(int(sizes[i]), 1))
        taken[i] += max(0, more)
        gap -= max(0, more) * int(sizes[i])
    step = 0
    while step != 1:
        step = -(-gap // WIDEST) or 1
        more = _closest(-(-sizes // step), counts - taken, gap // step)
        taken += more
        gap -= int((sizes * more).sum())
        if not more.any():
            # Nothing fits in these steps; what is left is searched word by word.
            more = _closest(sizes, counts - taken, min(gap, WIDEST))
            return taken + more
    return taken


def _plan(lengths: pd.DataFrame) -> pd.DataFrame:
    """Whole repeats and the number of extra documents for each length of one source."""
    sizes, counts = lengths["size"].to_numpy(), lengths["n"].to_numpy()
    total, target = int((sizes * counts).sum()), float(lengths["target"].iloc[0])
    repeats = int(target // total) if total else 0
    extra = fill_budget(sizes, counts, int(round(target)) - repeats * total) if total \
        else np.zeros(len(sizes), np.int64)
    return lengths[["source", "size", "source_size", "target"]].assign(
        repeats=repeats, extra=extra)


def _drawn(docs: DataFrame, seed: int, *kept: Column) -> DataFrame:
    """(source, size, draw, range) and ``kept``; ``draw`` is the document's random number."""
    draw = F.xxhash64("doc_id", "text", F.lit(seed))
    rows = docs.select(*kept, F.col("source").alias("_source"), text_size().alias("_size"),
                       draw.alias("_draw"))
    return rows.withColumn("_range", F.pmod(F.shiftright("_draw", 20), F.lit(HASH_RANGES)))


def _same(names: Sequence[str]) -> list[Column]:
    return [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in names]


def _decided(rows: DataFrame, weights: Sequence[float], most: int) -> DataFrame:
    """For each source, length and hash range: repeats, and up to which draw one more copy."""
    ranges = (rows.groupBy("_source", "_size", "_range")
              .agg(F.count(F.lit(1)).alias("n")))
    lengths = ranges.groupBy("_source", "_size").agg(F.sum("n").alias("n"))
    sizes = lengths.groupBy(F.col("_source").alias("source")).agg(
        F.sum(F.col("_size") * F.col("n")).alias("source_size"))
    targets = source_targets(sizes, weights, most).withColumnRenamed("source", "_source")
    lengths = lengths.alias("l").join(targets.alias("r"), _same(["_source"]))
    # One group holds the distinct lengths of a source, never its documents.
    plan = (lengths.select(F.col("l._source").alias("source"), F.col("_size").alias("size"), "n",
                           "source_size", "target").groupBy("source")
            .applyInPandas(_plan, "source string, size long, source_size long, target double, "
                                  "repeats int, extra long")
            .withColumnsRenamed({"source": "_source", "size": "_size"}))
    # Hash ranges that lie wholly among the extra documents, or wholly outside, need no ranking.
    upto = (Window.partitionBy("_source", "_size").orderBy("_range")
            .rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.withColumn("before", F.coalesce(F.sum("n").over(upto), F.lit(0)))
    ranges = (ranges.alias("l").join(plan.alias("r"), _same(["_source", "_size"]))
              .select("l.*", "source_size", "target", "repeats",
                      (F.col("extra") - F.col("before")).alias("left")))
    split = ranges.where("left > 0 AND left < n").select("_source", "_size", "_range", "left")
    key = ["_source", "_size", "_range"]
    place = F.row_number().over(Window.partitionBy(*key).orderBy("_draw"))
    # Rows that repeat id and text share a draw; of those at the cut only some may be taken.
    same = Window.partitionBy(*key, "_draw")
    cuts = (rows.alias("l").join(split.alias("r"), _same(key)).select("l.*", "left")
            .withColumn("place", place)
            .withColumns({"first": F.min("place").over(same), "equal": F.count(F.lit(1)).over(same)})
            .where("place = left").select(
                *key, F.col("_draw").alias("cut"), (F.col("left") - F.col("first") + 1).alias("some"),
                "equal"))
    upper = F.when(F.col("left") >= F.col("n"), F.lit(2**63 - 1)).otherwise(F.col("cut"))
    path = f"{work_dir(rows.sparkSession, 'mix')}/decided"
    (ranges.alias("l").join(cuts.alias("r"), _same(key), "left")
     .select("l.*", upper.alias("upto"), F.when(F.col("some") < F.col("equal"), F.col("some"))
             .alias("some")).write.parquet(path))
    return rows.sparkSession.read.parquet(path)


def _with_copies(rows: DataFrame, decided: DataFrame) -> DataFrame:
    key = ["_source", "_size", "_range"]
    placed = (rows.alias("l").join(decided.alias("r"), _same(key))
              .select("l.*", "source_size", "target", "repeats", "upto", "some"))
    more = F.coalesce((F.col("_draw") <= F.col("upto")).cast("int"), F.lit(0))
    if not decided.where("some IS NOT NULL").isEmpty():
        equal = Window.partitionBy(*key, "_draw").orderBy("_draw")
        at_cut = F.col("some").isNotNull() & (F.col("_draw") == F.col("upto"))
        numbered = placed.where(at_cut).withColumn("nth", F.row_number().over(equal))
        placed = placed.where(~at_cut).withColumn("nth", F.lit(0)).unionByName(numbered)
        more = F.when(F.col("nth") > F.col("some"), F.lit(0)).otherwise(more)
    return placed.withColumn("copies", F.col("repeats") + more).drop("repeats", "upto", "some", "nth")


def mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3, seed: int = 11
        ) -> DataFrame:
    """Decides how often each document enters the mix.

    ``docs`` needs doc_id, text and source.  Returns doc_id, source, size, source_size,
    target and copies, one row per input row.  Targets are those of ``source_targets``;
    no document enters more than ``most`` times.  Which documents of a source and length
    get one more copy depends on ``seed``, their ids and texts alone, so reruns agree; of
    rows that repeat both, as many get one as are needed.  A source without words has target 0, and
    its documents are left out.  An empty table gives an empty table.
    """
    rows = _drawn(docs, seed, F.col("doc_id"))
    decided = _decided(rows.drop("doc_id"), weights, most)
    return _with_copies(rows, decided).select(
        "doc_id", F.col("_source").alias("source"), F.col("_size").alias("size"), "source_size",
        "target", "copies")


def take_mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3, seed: int = 11
             ) -> DataFrame:
    """The mixed documents with all their columns; a document taken twice is there twice."""
    decided = _decided(_drawn(docs, seed), weights, most)
    rows = _drawn(docs, seed, whole_row(docs))
    return (_with_copies(rows, decided).where("copies > 0")
            .select("_row", F.explode(F.sequence(F.lit(1), "copies"))).select("_row.*"))


ship_by_value(__name__)
