"""Connected components of a link table, kept distributed throughout."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import checkpoint_root
from ledgerflow.udf import ship_by_value


def _to_least(edges: DataFrame) -> DataFrame:
    """Links every node's larger neighbours, and itself, to its least neighbour."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("_low"))
    least = least.select("a", F.least("a", "_low").alias("_low"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("_low").alias("b")).distinct())


def _to_least_smaller(edges: DataFrame) -> DataFrame:
    """Links every node and its smaller neighbours to the least of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("_low"))
    moved = down.join(least, "a").where("b != _low").select(F.col("b").alias("a"),
                                                            F.col("_low").alias("b"))
    return moved.union(least.select("a", F.col("_low").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Labels the nodes of undirected ``edges`` (a, b) with their component.

    Returns (node, root), where ``root`` is the component's least node; nodes that no
    edge names are absent, and so are edges to oneself or with a null end.  Two steps
    alternate until nothing changes: every node hands its larger neighbours to its
    least one, then its smaller ones.  Each step only groups and joins, so a node with
    very many links is reduced on the map side and split by adaptive joins.  The links
    are checkpointed after each round, which cuts the lineage and survives lost
    executors.
    """
    checkpoint_root(edges.sparkSession)
    edges = (edges.select("a", "b").where("a != b").distinct()).checkpoint()
    before = None
    while True:
        edges = _to_least_smaller(_to_least(edges)).checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
                        ).first()
        if now == before or not now[0]:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def spanning_links(hits: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> list[tuple]:
    """Pairs of ``rows`` and ``columns``, enough to keep connected what the hits connect."""
    left, edges = hits.any(1), []
    free = hits.any(0)
    while left.any():
        frontier = np.flatnonzero(left)[:1]
        left[frontier] = False
        while len(frontier):
            reached = []
            for i in frontier:
                new = np.flatnonzero(hits[i] & free)
                free[new] = False
                edges += [(rows[i], columns[j]) for j in new]
                for j in new:
                    more = np.flatnonzero(hits[:, j] & left)
                    left[more] = False
                    edges += [(rows[m], columns[j]) for m in more]
                    reached += more.tolist()
            frontier = reached
    return edges


ship_by_value(__name__)
