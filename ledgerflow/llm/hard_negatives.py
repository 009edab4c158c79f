"""Exact mining of hard negatives through an inverted multi-index.

Two codebooks, one for each half of the vectors, form a grid of cells.  What an anchor can
score with any vector of a cell is bounded by its products with the two centres and by how
far vectors lie from them.  A heap visits the cells in descending order of that bound, as
in a multi-sequence search, and stops where no later cell can change the result.  Spark
brings anchors and cells together in blocks.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType
from pyspark.sql.window import Window

from ledgerflow.llm.tasks import shared
from ledgerflow.session import work_dir
from ledgerflow.udf import ship_by_value

#: Vectors of a cell, and anchors, that a task compares at a time.
BLOCK = 2_048
#: Components are multiplied by this and rounded down, so that scores are whole numbers.
SCALE = 256

_HITS = "query long, upto long, score long, vec_id long"


def whole_numbers(vectors, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones are filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[:len(vector)] = vector
    return np.floor(SCALE * out)


def scores(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """All inner products, exact; those beyond 64 bits become the nearest such number."""
    if np.abs(x).max(initial=0) * np.abs(y).max(initial=0) * max(1, x.shape[1]) < 2 ** 53:
        return (x @ y.T).astype(np.int64)
    exact = np.vectorize(int, otypes=[object])
    limit = (1 << 62) - 1
    return np.clip(exact(x) @ exact(y).T, -limit, limit).astype(np.int64)


@dataclass
class Grid:
    """Centres of both halves, how far their vectors lie from them, and rows in each cell."""

    centres: tuple[np.ndarray, np.ndarray]
    radii: tuple[np.ndarray, np.ndarray] | None = None
    rows: np.ndarray | None = None

    @classmethod
    def fit(cls, sample: np.ndarray, count: int, seed: int = 5, turns: int = 10) -> Grid:
        """K-means on each half of a sample."""
        random, half, centres = np.random.default_rng(seed), sample.shape[1] // 2, []
        for part in (sample[:, :half], sample[:, half:]):
            distinct = np.unique(part, axis=0)
            book = distinct[random.choice(len(distinct), min(count, len(distinct)), replace=False)]
            for _ in range(turns):
                own = cls._nearest(part, book)
                for i in np.unique(own):
                    book[i] = part[own == i].mean(0)
            centres.append(book)
        return cls((centres[0], centres[1]))

    @staticmethod
    def _nearest(part: np.ndarray, book: np.ndarray) -> np.ndarray:
        return ((book ** 2).sum(1) - 2 * part @ book.T).argmin(1)

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.centres[0].shape[1]
        return vectors[:, :half], vectors[:, half:]

    def place(self, vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each half, the nearest centre and the distance to it."""
        out = []
        for part, book in zip(self.halves(vectors), self.centres, strict=True):
            own = self._nearest(part, book)
            out.append((own, np.linalg.norm(part - book[own], axis=1)))
        return out

    def visits(self, vector: np.ndarray) -> Iterator[tuple[float, int]]:
        """Occupied cells with the greatest score possible in them, highest first."""
        bounds, orders = [], []
        for part, book, radius in zip(self.halves(vector[None]), self.centres, self.radii,
                                      strict=True):
            bound = book @ part[0] + np.linalg.norm(part[0]) * radius
            orders.append(np.argsort(-bound, kind="stable"))
            bounds.append(bound[orders[-1]])
        # A cell is put on the heap by the one before it in its row; the first of a row by
        # the row above.  Sums are rounded, for which a little is added.
        room = 1e-9 * (np.abs(bounds[0]).max() + np.abs(bounds[1]).max()) + 1e-6
        heap = [(-bounds[0][0] - bounds[1][0], 0, 0)]
        while heap:
            low, i, j = heapq.heappop(heap)
            cell = int(orders[0][i]) * len(self.centres[1]) + int(orders[1][j])
            if self.rows[cell]:
                yield room - low, cell
            if j + 1 < len(bounds[1]):
                heapq.heappush(heap, (-bounds[0][i] - bounds[1][j + 1], i, j + 1))
            if j == 0 and i + 1 < len(bounds[0]):
                heapq.heappush(heap, (-bounds[0][i + 1] - bounds[1][0], i + 1, 0))


def _first(score: np.ndarray, ids: list, count: int) -> list[tuple[int, int]]:
    """The ``count`` highest scores with their ids, ties by smaller id; ``ids`` has a list of
    ids for each score."""
    if len(score) > count:
        least = np.partition(score, -count)[-count]
        at = np.flatnonzero(score >= least)
    else:
        at = np.arange(len(score))
    found = [(-int(score[i]), int(n)) for i in at for n in ids[i]]
    return [(-s, n) for s, n in heapq.nsmallest(count, found)]


def _compared(queries: DataFrame, classes: DataFrame, width: int, count: int, low: int
              ) -> DataFrame:
    """The first ``count`` rows for each query among those in the cells it visits.

    A query with a null ``upto`` looks for rows of its own label.  The others look for rows
    of other labels that score from ``low`` % of one of the values in ``upto`` up to it.
    """
    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(name))

    visits = queries.withColumn("cell", F.explode("cells")).drop("cells")
    sizes = blocks(classes, "hosts").join(blocks(visits, "guests"), "cell")
    every = {name: F.explode(F.sequence(F.lit(0), F.col(name) - 1)) for name in ("hosts", "guests")}
    part = {name: F.pmod(F.xxhash64("node"), F.col(name)).cast("int") for name in every}
    key = ["cell", "host", "guest"]
    hosts = classes.join(sizes, "cell").withColumn("host", part["hosts"]).withColumn(
        "guest", every["guests"]).select(*key, "label", "embedding", "ids")
    guests = visits.join(sizes, "cell").withColumn("guest", part["guests"]).withColumn(
        "host", every["hosts"]).select(*key, "node", "label", "embedding", "upto")

    def compare(guests: pd.DataFrame, hosts: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(guests) and len(hosts):
            table = scores(whole_numbers(guests["embedding"], width),
                           whole_numbers(hosts["embedding"], width))
            labels, ids = hosts["label"].to_numpy(), hosts["ids"].to_numpy()
            for row, node, label, limits in zip(table, guests["node"], guests["label"],
                                                guests["upto"], strict=True):
                if limits is None:
                    own = np.flatnonzero(labels == label)
                    found += [(node, None, *hit) for hit in _first(row[own], ids[own], count)]
                    continue
                for top in limits:
                    fits = np.flatnonzero((labels != label) & (row <= top)
                                          & (row * 100.0 >= top * float(low)))
                    # Doubles may be off by one at the lower end.
                    fits = fits[[100 * int(s) >= low * int(top) for s in row[fits]]]
                    found += [(node, top, *hit) for hit in _first(row[fits], ids[fits], count)]
        return pd.DataFrame({name: pd.array([f[i] for f in found], dtype="Int64")
                             for i, name in enumerate(("query", "upto", "score", "vec_id"))})

    return guests.groupBy(*key).cogroup(hosts.groupBy(*key)).applyInPandas(compare, _HITS)


def _best(hits: DataFrame, count: int) -> DataFrame:
    """The first ``count`` hits of each query and window."""
    order = Window.partitionBy("query", "upto").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)


def _search(queries: DataFrame, classes: DataFrame, grid, width: int, count: int, low: int,
            first_rows: int, folder: str) -> DataFrame:
    """Exact first ``count`` hits of (node, label, embedding, upto), in two passes.

    The first pass visits the best cells, until they hold ``first_rows`` rows.  What is found
    there tells down to which bound the second one has to go on.
    """
    spark = queries.sparkSession

    def with_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = grid()
        for batch in batches:
            cells = []
            vectors = whole_numbers(batch["embedding"].to_pylist(), width)
            known = batch["reached"].to_pylist()
            for vector, reached in zip(vectors, known, strict=True):
                chosen, seen = [], 0
                for bound, cell in held.visits(vector):
                    if seen >= first_rows if reached is None else bound < reached:
                        break
                    if reached is None or seen >= first_rows:
                        chosen.append(cell)
                    seen += int(held.rows[cell])
                cells.append(chosen)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cells, pa.list_(pa.int64()))],
                [*batch.schema.names, "cells"])

    def passed(rows: DataFrame, name: str) -> DataFrame:
        visits = rows.mapInArrow(with_cells, StructType(
            [*rows.schema.fields, StructField("cells", ArrayType(LongType()))]))
        _compared(visits, classes, width, count, low).write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    start = passed(queries.withColumn("reached", F.lit(None).cast("long")), "first")
    full = _best(start, count).groupBy("query", "upto").agg(
        F.count(F.lit(1)).alias("n"), F.min("score").alias("least")).where(F.col("n") == count)
    # A window with too few hits stays open down to its lower end, or without one to the last cell.
    windows = queries.select("node", F.explode_outer("upto").alias("upto"))
    reached = windows.alias("w").join(full.alias("f"), (F.col("w.node") == F.col("f.query"))
                                      & F.col("w.upto").eqNullSafe(F.col("f.upto")), "left")
    lower = F.floor(F.col("w.upto") * (low / 100)) - 1
    reached = reached.groupBy("w.node").agg(F.min(F.coalesce(
        "f.least", lower, F.lit(-(1 << 62)))).cast("long").alias("reached"))
    rest = passed(queries.join(reached, "node").select(*queries.columns, "reached"), "second")
    return _best(start.union(rest), count)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5,
                   low: int = 80, first_rows: int = 8_192, max_sample: int = 20_000,
                   cell_rows: int = 1_024) -> DataFrame:
    """Hard negatives for each anchor and each of its nearest rows of the same label.

    ``vectors`` needs vec_id, embedding and label; ``anchor`` says which rows are anchors.
    Components are multiplied by ``SCALE`` and rounded down; a score is the whole inner
    product with the anchor.  Higher scores come first, ties by smaller vec_id.  An anchor's
    positives are its first ``positives`` other rows of the same label.  For each, the first
    ``negatives`` rows of other labels are returned that score at least ``low`` % of the
    positive and no more than it: anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.

    Rows with a null id, label or vector, or with a null or non-finite component, take no
    part.  Shorter vectors count as filled up with zeros.  A row that is there several times
    counts once.  Without anchors or partners the result is empty.

    The search is exact for any data.  The codebooks are fitted on about ``max_sample``
    vectors, drawn by hash; every vector is in the index, whose number of cells grows with
    the table.  Rows with equal vector and label are compared once.
    """
    spark, folder = vectors.sparkSession, work_dir(vectors.sparkSession, "hard-negatives")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    finite = F.forall("embedding", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False))
                      & ~F.isnan(v))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        "vec_id", "label", "embedding", F.coalesce(anchor, F.lit(False)).alias("anchor"))
    # Of equal vectors only the smallest ids can be among the first; one more for the anchor itself.
    most = max(positives + 1, negatives)
    same = Window.partitionBy("label", "embedding").orderBy("vec_id")
    classes = (usable.withColumn("place", F.dense_rank().over(same)).where(F.col("place") <= most)
               .groupBy("label", "embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids"))
               .withColumn("node", F.monotonically_increasing_id()))
    classes = stored(classes, "classes")
    anchors = stored(usable.where("anchor").select("vec_id", "label", "embedding").distinct().join(
        classes.drop("ids"), ["label", "embedding"]).select("vec_id", "node"), "anchors")

    total, width = classes.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    width = max(2, width or 0)
    draw = F.pmod(F.xxhash64("node"), F.lit(1_000_000))
    share = int(1_000_000 * min(1.0, max_sample / max(total, 1)))
    sample = [r[0] for r in classes.where(draw < max(1, share)).select("embedding").collect()]
    grid = Grid.fit(whole_numbers(sample or [[]], width),
                    max(1, round(math.sqrt(total / cell_rows))))
    placing = shared(spark, grid)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = placing()
        for batch in batches:
            (i, far), (j, far_too) = held.place(whole_numbers(batch["embedding"].to_pylist(), width))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(i * len(held.centres[1]) + j, pa.int64()), pa.array(far),
                 pa.array(far_too)], [*batch.schema.names, "cell", "far_0", "far_1"])

    placed = stored(classes.mapInArrow(place, StructType([
        *classes.schema.fields, StructField("cell", LongType())]).add("far_0", "double")
        .add("far_1", "double")), "placed")
    # One row for each occupied cell.
    grid.rows = np.zeros(len(grid.centres[0]) * len(grid.centres[1]), np.int64)
    grid.radii = tuple(np.zeros(len(book)) for book in grid.centres)
    for cell, rows, *far in placed.groupBy("cell").agg(
            F.count(F.lit(1)), F.max("far_0"), F.max("far_1")).toLocalIterator():
        grid.rows[cell] = rows
        for radius, at, distance in zip(grid.radii, divmod(cell, len(grid.centres[1])), far,
                                        strict=True):
            radius[at] = max(radius[at], distance)

    index = shared(spark, grid)
    asked = stored(classes.join(anchors.select("node").distinct(), "node").select(
        "node", "label", "embedding"), "asked")
    near = stored(_search(asked.withColumn("upto", F.lit(None).cast("array<long>")), placed, index,
                          width, positives + 1, low, first_rows, f"{folder}/positives"), "near")
    pairs = anchors.join(near.withColumnRenamed("vec_id", "positive_id"),
                         F.col("node") == F.col("query")).where("vec_id != positive_id")
    nearest = Window.partitionBy("vec_id", "node").orderBy(F.desc("score"), "positive_id")
    pairs = pairs.withColumn("nth", F.row_number().over(nearest)).where(
        F.col("nth") <= positives).select("vec_id", "node", "positive_id", "score")
    windows = near.where("score >= 0").groupBy(F.col("query").alias("node")).agg(
        F.collect_set("score").alias("upto"))
    found = _search(asked.join(windows, "node"), placed, index, width, negatives, low, first_rows,
                    f"{folder}/negatives")
    found = found.select(F.col("query").alias("node"), F.col("upto").alias("score"),
                         F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"),
                         F.col("score").alias("negative_score"))
    return pairs.join(found, ["node", "score"]).select(
        F.col("vec_id").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"),
        "negative_id", F.col("score").alias("positive_score"), "negative_score")


ship_by_value(__name__)
