"""Near-duplicate embeddings through an inverted multi-index.

Two codebooks, one for each half of the vectors, form a grid of cells.  A vector visits the
nearest cells in order, by how far it lies from them, up to a distance at which enough
pairs of similar vectors meet: one of the two must visit the other's cell.  Those that meet
are compared in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from ledgerflow.llm.components import components, spanning_links
from ledgerflow.session import work_dir
from ledgerflow.udf import ship_by_value

#: Vectors that a task compares with as many others at a time.
BLOCK = 2_048

LINKS = "node long, other long, links long"


@dataclass
class MultiIndex:
    """Codebooks for both halves of unit vectors, and how far a vector looks for others."""

    books: tuple[np.ndarray, np.ndarray]
    reach: float

    @classmethod
    def fit(cls, unit: np.ndarray, centres: int, similarity: float, seed: int = 3,
            turns: int = 12, recall: float = 1.0) -> MultiIndex:
        """K-means on each half of a sample of unit vectors.

        The difference of two vectors at the wanted similarity has squared length
        ``2 - 2 * similarity``.  The squared distances of both vectors to the planes between
        their cells add up to no more, so one of them is within half of it; that far no pair
        is lost.  With a lower ``recall`` the reach is measured instead: it is what that
        share of similar pairs needs, both of those in the sample and of pairs made up at
        just the wanted similarity.
        """
        random, dims = np.random.default_rng(seed), unit.shape[1]
        books = []
        for half in (unit[:, :dims // 2], unit[:, dims // 2:]):
            distinct = np.unique(half, axis=0)
            k = min(centres, len(distinct))
            book = distinct[random.choice(len(distinct), k, replace=False)]
            for _ in range(turns):
                own = _distances(half, book).argmin(1)
                for j in range(k):
                    if (own == j).any():
                        book[j] = half[own == j].mean(0)
            books.append(book)
        index = cls((books[0], books[1]), 1 - similarity + 1e-9)  # room for rounding
        if recall < 1 and centres > 1:
            index.reach = min(index.reach, max(
                np.quantile(index.needed(x, y), recall) + 1e-9
                for x, y in (_sample_pairs(unit, similarity), _made_pairs(unit, similarity, random))
                if len(x)))
        return index

    def apart(self, unit: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each half, the own centre and the squared distances to the cells of all centres.

        The distance is that to the plane halfway between the own centre and the other.
        """
        half, out = len(self.books[0][0]), []
        for part, book in zip((unit[:, :half], unit[:, half:]), self.books, strict=True):
            d = _distances(part, book)
            nearest, row = d.argmin(1), np.arange(len(part))
            between = np.sqrt(np.maximum(_distances(book, book), 1e-18))[nearest]
            bound = np.maximum(0, d - d[row, nearest][:, None]) / (2 * between)
            bound[row, nearest] = 0
            out.append((nearest, bound ** 2))
        return out

    def needed(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How far one of two vectors must look to visit the cell of the other."""
        row, sides = np.arange(len(x)), (self.apart(x), self.apart(y))
        there, back = (sum(far[row, other] for (_, far), (other, _) in zip(a, b, strict=True))
                       for a, b in (sides, sides[::-1]))
        return np.minimum(there, back)

    def visits(self, unit: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each vector's own cell, and the cells it visits, its own first."""
        (own, far), (own_too, far_too) = self.apart(unit)
        width, cells = len(self.books[1]), []
        for a, b in zip(far, far_too, strict=True):
            i, j = np.flatnonzero(a <= self.reach), np.flatnonzero(b <= self.reach)
            total = a[i][:, None] + b[j]
            found = (i[:, None] * width + j)[total <= self.reach]
            cells.append(found[np.argsort(total[total <= self.reach], kind="stable")])
        return own * width + own_too, cells


def _sample_pairs(unit: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Similar pairs of the sample, one for each vector that has a partner."""
    left, right, step = [], [], 128  # a few rows at a time, since this runs on the driver
    for start in range(0, len(unit), step):
        product = unit[start:start + step] @ unit.T
        row = np.arange(len(product))
        product[row, row + start] = -1
        # The least similar partner needs the widest search.
        partner = np.where(product >= similarity, product, 2).argmin(1)
        found = row[product[row, partner] >= similarity]
        left.append(found + start)
        right.append(partner[found])
    return unit[np.concatenate(left)], unit[np.concatenate(right)]


def _made_pairs(unit: np.ndarray, similarity: float, random: np.random.Generator
                ) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of the sample with others at just this similarity, in random directions."""
    some = unit[:BLOCK]
    turn = random.normal(size=some.shape)
    turn -= (turn * some).sum(1)[:, None] * some
    turn /= np.maximum(np.linalg.norm(turn, axis=1)[:, None], 1e-300)
    return some, similarity * some + math.sqrt(1 - similarity ** 2) * turn


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum(0, (x ** 2).sum(1)[:, None] - 2 * x @ y.T + (y ** 2).sum(1))


def _unit(vectors) -> np.ndarray:
    x = np.array([np.asarray(v, np.float64) for v in vectors])
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def near_vectors(vectors: DataFrame, similarity: float = 0.93, max_sample: int = 20_000,
                 cell_rows: int = 4_096, recall: float = 1.0) -> DataFrame:
    """Links vectors of equal label whose cosine is at least ``similarity``.

    ``vectors`` needs vec_id, embedding and label.  Returns one row per input row: vec_id,
    n_links (other rows linked directly), component_id (the smallest vec_id reachable by
    links, its own included) and kept (whether that is itself).  Null labels, and vectors
    that are null, empty, zero or hold null or non-finite values, link with nothing.
    Vectors of different lengths do not link.  Null ids are never the smallest.

    Identical vectors count as one with a weight.  The codebooks are fitted on about
    ``max_sample`` vectors drawn by hash; every vector is indexed, and the number of cells
    grows with the table.  With ``recall`` 1 no link is lost; in many dimensions a vector then
    visits most cells.  A lower one is the share of similar pairs of the sample that must
    meet, for which few cells do.  Cells are cut into
    blocks that meet pairwise, so no task holds more than two blocks.  A block passes on
    counts and a spanning part of its links, never all pairs.
    """
    spark = vectors.sparkSession
    folder = work_dir(spark, "near-vectors")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    values = F.col("embedding")
    usable = (F.col("label").isNotNull() & (F.size(values) > 0) & F.forall(
        values, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(v))
        & F.exists(values, lambda v: v != 0))
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(usable, F.lit(False))
                          .alias("usable"))
    node = F.xxhash64("label", "embedding")
    classes = stored(rows.where("usable").groupBy("label", "embedding").agg(
        F.count(F.lit(1)).alias("weight"), F.min("vec_id").alias("least"))
        .withColumn("node", node), "classes")

    found = []
    widths = [r["width"] for r in classes.select(F.size("embedding").alias("width")).distinct()
              .collect()]
    for width in widths:
        own = classes.where(F.size("embedding") == width)
        total = own.count()
        draw = F.pmod(F.xxhash64("node"), F.lit(1_000_000))
        sample = own.where(draw < max(1, int(1_000_000 * min(1.0, max_sample / total))))
        sample = [r["embedding"] for r in sample.select("embedding").collect()] \
            or [own.first()["embedding"]]
        centres = max(1, round(math.sqrt(total / cell_rows)))
        index = MultiIndex.fit(_unit(sample), centres, similarity, recall=recall)
        path = f"{folder}/placed-{width}"
        _placed(own, index).write.parquet(path)
        found.append(_compared(spark.read.parquet(path), spark.read.parquet(path), similarity))
    if not found:
        found = [spark.createDataFrame([], LINKS)]
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    links = stored(links, "links")
    counts = links.where("links > 0").groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(links.where("other IS NOT NULL").select(
        F.col("node").alias("a"), F.col("other").alias("b")))
    joined = (classes.select("node", "weight", "least").join(counts, "node", "left")
              .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    least = joined.groupBy("root").agg(F.min("least").alias("component_id"))
    joined = joined.join(least, "root").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        "component_id")
    marked = rows.select("vec_id", F.when(F.col("usable"), node).alias("node"))
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return marked.join(joined, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))


def _placed(classes: DataFrame, index: MultiIndex) -> DataFrame:
    """Adds each vector's own cell (home) and the cells it visits (near)."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, BLOCK) for i in range(0, batch.num_rows, BLOCK)):
                own, near = index.visits(_unit(part["embedding"].to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(own.astype(np.int32)),
                     pa.array([x.astype(np.int32) for x in near],
                              pa.list_(pa.int32()))],
                    [*part.schema.names, "home", "near"])

    rows = classes.select("label", "node", "weight", "embedding")
    return rows.mapInArrow(place, StructType([
        *rows.schema.fields, StructField("home", IntegerType()),
        StructField("near", ArrayType(IntegerType()))]))


def _compared(placed: DataFrame, hosts: DataFrame, similarity: float) -> DataFrame:
    """Compares every vector with those in the cells it visits; both tables are the same."""
    blocks = (placed.groupBy("label", F.col("home").alias("cell"))
              .agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")))
    part = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    # A resident lies in one block of its cell; a visitor, residents included, meets them all.
    # Visitors are cut into blocks too, by the same hash.
    visitors = (placed.withColumn("cell", F.explode("near")).join(blocks, ["label", "cell"])
                .withColumn("mine", part).withColumn("block", every))
    residents = (hosts.withColumn("cell", F.col("home")).join(blocks, ["label", "cell"])
                 .withColumn("block", part).withColumn("mine", every))
    key = ["label", "cell", "block", "mine"]

    def compare(guests: pd.DataFrame, hosts: pd.DataFrame) -> pd.DataFrame:
        made = []
        if len(guests) and len(hosts):
            x, y = _unit(guests["embedding"]), _unit(hosts["embedding"])
            a, b = guests["node"].to_numpy(), hosts["node"].to_numpy()
            weight = hosts["weight"].to_numpy()
            homes, home = np.unique(guests["home"].to_numpy(), return_inverse=True)
            back = np.array([np.isin(homes, near) for near in hosts["near"]])
            for i in range(0, len(a), 1_024):
                hits = x[i:i + 1_024] @ y.T >= similarity
                hits &= a[i:i + 1_024, None] != b
                if not hits.any():
                    continue
                rows = a[i:i + 1_024]
                made += [(n, None, int(c)) for n, c in zip(rows, hits @ weight, strict=True) if c]
                # Where the host does not visit the guest's cell, its own count is made here.
                single = hits & ~back[:, home[i:i + 1_024]].T
                other = guests["weight"].to_numpy()[i:i + 1_024] @ single
                made += [(n, None, int(c)) for n, c in zip(b, other, strict=True) if c]
                made += [(n, m, 0) for n, m in spanning_links(hits, rows, b)]
        return pd.DataFrame({"node": pd.Series([m[0] for m in made], dtype="int64"),
                             "other": pd.array([m[1] for m in made], dtype="Int64"),
                             "links": pd.Series([m[2] for m in made], dtype="int64")})

    return (visitors.select(*key, "node", "weight", "embedding", "home").groupBy(*key)
            .cogroup(residents.select(*key, "node", "weight", "embedding", "near").groupBy(*key))
            .applyInPandas(compare, LINKS))


ship_by_value(__name__)
