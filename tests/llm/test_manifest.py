"""The Merkle manifest against trees built by hand."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from ledgerflow.llm import merkle


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree_root(nodes, fanout=3):
    while len(nodes) > 1:
        nodes = [sha(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0]


def test_row_digest(spark):
    rows = spark.createDataFrame([(1, "é", None), (None, "", "1")], "a long, b string, c string")
    found = rows.select(merkle.row_digest(*map(F.col, "abc"))).collect()
    assert [r[0] for r in found] == [sha("1:12:é-"), sha("-0:1:1")]


def test_roots_and_proofs(spark):
    sources = {None: 1, "": 2, "a": 3, "b": 4, "z": 10, "é": 28}
    rows = [(n, s, sha(str(s), str(n)), "kept") for s, count in sources.items()
            for n in [None, *range(1, count)]]
    rows += [rows[-1]] * 5  # repeated rows are leaves too
    table = spark.createDataFrame(rows, "doc_id long, source string, leaf string, root string")
    for fanout in (2, 3):
        found = merkle.prove(table.repartition(5), fanout=fanout).withColumn(
            "held", F.when(F.col("doc_id") == 2, F.lit("other")).otherwise(F.col("leaf"))).select(
            "*", merkle.folded("held").alias("folded")).collect()
        assert len(found) == len(rows)
        roots = [tree_root([r[2] for r in sorted(rows, key=lambda r: r[0] or 0) if r[1] == s], fanout)
                 for s in sources]
        for row in found:
            assert row["subroot"] == roots[list(sources).index(row["source"])]
            assert row["root"] == tree_root(roots, fanout)
            assert (row["folded"] == row["root"]) == (row["doc_id"] != 2)


def test_proof_lists_siblings_from_left_to_right(spark):
    leaves = [sha(str(n)) for n in range(5)]
    table = spark.createDataFrame(
        [(n, "only", leaf) for n, leaf in enumerate(leaves)], "doc_id long, source string, leaf string")
    rows = {r["doc_id"]: r for r in merkle.verify(table.withColumn("held", F.col("leaf")), "held")
            .collect()}
    right = sha(leaves[3], leaves[4])
    assert rows[1]["proof_sha256"] == sha(leaves[0], leaves[2], right)
    assert rows[3]["proof_sha256"] == sha(leaves[4], sha(*leaves[:3]))
    assert all(r["verified"] for r in rows.values())


def test_no_rows(spark):
    table = spark.createDataFrame([], "doc_id long, source string, leaf string")
    assert merkle.prove(table).columns == ["doc_id", "source", "leaf", "subroot", "root", "path"]
    assert merkle.prove(table).count() == 0
