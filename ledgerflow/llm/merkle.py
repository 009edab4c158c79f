"""A Merkle manifest of a dataset: one root hash for all rows and a proof for each row.

Every row has a digest, its leaf.  The leaves of a source form a tree, and the roots of all
sources form another one above them.  A level is made by a pivot: conditional aggregates
spread the children of each parent over as many columns as a parent has slots; all columns
together are hashed for the parent, and all but the own one are a child's siblings.  Proofs
are handed down from the root, so that each level is joined once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.llm.tasks import whole_row
from ledgerflow.session import work_dir

FANOUT = 3

_STEP = "struct<before:string,after:string>"


def digest(*texts: Column) -> Column:
    """Lower-case hex SHA-256 of the texts put together."""
    return F.sha2(F.concat(*texts), 256)


def row_digest(*values: Column) -> Column:
    """The digest of a row's values.

    Each value is written as its length in bytes, a colon and its text, so that no two
    different rows give the same text; null is a hyphen.
    """
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t),
                               F.lit("-")) for t in texts])


@dataclass
class _Tree:
    """Stored levels of many trees at once.

    ``leaves`` has tree, place, size (leaves of the tree), digest and row.  Each level above
    has tree, place, size (nodes of the tree on that level), digest and the children's
    columns ``child_<slot>``; on the first level also their rows, ``row_<slot>``.
    """

    leaves: DataFrame
    levels: list[DataFrame]

    def roots(self) -> DataFrame:
        """(tree, digest): the one node that remains of each tree."""
        out = self.leaves.where("size = 1").select("tree", "digest")
        for level in self.levels:
            out = out.union(level.where("size = 1").select("tree", "digest"))
        return out


def _placed(rows: DataFrame, folder: str) -> DataFrame:
    """Adds to (tree, order, digest, row) each row's place in its tree and the tree's size.

    Rows are sorted over many tasks; a tree may span several, and the number of its rows
    in earlier tasks is added to the place in the own one.
    """
    spark = rows.sparkSession
    rows.withColumn("tie", F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
    order = [F.col("tree"), F.col("order").asc_nulls_first(), F.col("digest"), F.col("tie")]
    (spark.read.parquet(f"{folder}/rows").repartitionByRange(*order)
     .sortWithinPartitions(*order).drop("order", "tie")
     .withColumn("at", F.monotonically_increasing_id()).write.parquet(f"{folder}/sorted"))
    # The upper bits of the number are the task's.
    ordered = spark.read.parquet(f"{folder}/sorted").withColumn("task", F.shiftright("at", 33))
    runs = ordered.groupBy("tree", "task").agg(F.count(F.lit(1)).alias("n"),
                                               F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("tree", "task", F.sum("n").over(tree).alias("size"),
                       (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return ordered.join(runs, ["tree", "task"]).select(
        "tree", (F.col("at") + F.col("shift")).alias("place"), "size", "digest", "row")


def _grown(rows: DataFrame, fanout: int, folder: str) -> _Tree:
    """Builds the trees over (tree, order, digest, row), level by level."""
    spark = rows.sparkSession
    _placed(rows, folder).write.parquet(f"{folder}/leaves")
    leaves = spark.read.parquet(f"{folder}/leaves")
    nodes, levels = leaves, []
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        slot = F.col("place") % fanout
        spread = [F.first(F.when(slot == i, F.col(c)), ignorenulls=True).alias(f"{name}_{i}")
                  for c, name in (("digest", "child"), ("row", "row")) if c in nodes.columns
                  for i in range(fanout)]
        path = f"{folder}/level-{len(levels) + 1}"
        (nodes.where("size > 1")
         .groupBy("tree", F.floor(F.col("place") / fanout).alias("place"),
                  F.ceil(F.col("size") / fanout).alias("size")).agg(*spread)
         .withColumn("digest", F.sha2(F.concat_ws("", *[f"child_{i}" for i in range(fanout)]), 256))
         .write.parquet(path))
        levels.append(spark.read.parquet(path))
        nodes = levels[-1].select("tree", "place", "size", "digest")
        largest = -(-largest // fanout)
    return _Tree(leaves, levels)


def _handed_down(tree: _Tree, tops: DataFrame, fanout: int) -> DataFrame:
    """(row, top, path) of every leaf; ``tops`` has tree, top and the path above its root."""
    reached = None
    for number in range(len(tree.levels), 0, -1):
        level = tree.levels[number - 1]
        held = level.where("size = 1").join(tops, "tree")
        if reached is not None:
            held = held.unionByName(level.join(reached, ["tree", "place"]))
        names = [f"child_{i}" for i in range(fanout)]
        children = F.array(*[F.struct(
            (F.col("place") * fanout + i).alias("place"), F.col(names[i]).alias("digest"),
            F.struct(F.concat_ws("", *names[:i]).alias("before"),
                     F.concat_ws("", *names[i + 1:]).alias("after")).alias("step"),
            *([F.col(f"row_{i}").alias("row")] if number == 1 else [])) for i in range(fanout)])
        reached = held.select("tree", "top", "path", F.explode(children).alias("child")).where(
            "child.digest IS NOT NULL").select(
            "tree", "top", F.concat(F.array("child.step"), "path").alias("path"), "child.place",
            *(["child.row"] if number == 1 else []))
    alone = tree.leaves.where("size = 1").join(tops, "tree").select("row", "top", "path")
    return alone if reached is None else alone.union(reached.select("row", "top", "path"))


def prove(rows: DataFrame, leaf: str = "leaf", group: str = "source", order: str = "doc_id",
          fanout: int = FANOUT) -> DataFrame:
    """Adds subroot, root and path to rows that have a digest in ``leaf``.

    Rows of one ``group`` form a tree in ascending ``order``, nulls first, ties by digest.
    While several nodes remain, every ``fanout`` consecutive ones are hashed together, the
    last ones by themselves; what remains is the group's ``subroot``.  The subroots in the
    order of their groups, null first and others by their bytes, give ``root`` likewise.
    ``path`` lists for each level, from the leaf up, the digests before and after the own
    node.  Every row is a leaf, repeated rows too; an empty table gives an empty one.
    Columns of ``rows`` with the names of the three new ones are replaced.

    A large group is sorted and hashed by many tasks; no task holds more than a parent's
    children at a time.
    """
    spark, folder = rows.sparkSession, work_dir(rows.sparkSession, "manifest")
    kept = rows.drop("subroot", "root", "path")
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    lower = _grown(kept.select(named.alias("tree"), F.col(order).alias("order"),
                               F.col(leaf).alias("digest"), whole_row(kept).alias("row")),
                   fanout, f"{folder}/rows")
    upper = _grown(lower.roots().select(
        F.lit("").alias("tree"), F.col("tree").alias("order"), "digest",
        F.struct("tree", "digest").alias("row")), fanout, f"{folder}/groups")
    above = upper.roots().select("tree", F.col("digest").alias("top"),
                                 F.array().cast(f"array<{_STEP}>").alias("path"))
    tops = _handed_down(upper, above, fanout).select(
        "row.tree", F.struct(F.col("row.digest").alias("subroot"), F.col("top").alias("root"))
        .alias("top"), "path")
    tops.write.parquet(f"{folder}/tops")
    return _handed_down(lower, spark.read.parquet(f"{folder}/tops"), fanout).select(
        "row.*", "top.*", "path")


def proof_digest(path: str = "path") -> Column:
    """The digest of all siblings on a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""),
                  256)


def folded(leaf: str, path: str = "path") -> Column:
    """The root that a leaf leads to with the siblings on its path."""
    return F.aggregate(path, F.col(leaf), lambda node, s: digest(s["before"], node, s["after"]))


def verify(rows: DataFrame, held: str, names: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Checks what someone holds of each row against a manifest.

    ``rows`` has leaf and ``held``, the digests of the original row and of the held copy.
    Returns ``names``, leaf, subroot, root, proof_sha256 (the digest of the row's siblings),
    folded_root (the root that the held copy leads to) and verified (whether it is the
    manifest's).
    """
    return prove(rows).select(
        *names, "leaf", "subroot", "root", proof_digest().alias("proof_sha256"),
        folded(held).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
