"""Hard negatives against a search over all rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ledgerflow.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<double>, label int, extra string"


def expected(rows, anchors):
    usable = {(r[0], r[2], tuple(r[1])) for r in rows
              if None not in r[:3] and None not in r[1] and np.isfinite(r[1]).all()}
    wide = max(len(v) for _, _, v in usable)
    whole = {(i, label, tuple(int(np.floor(256 * x)) for x in v) + (0,) * (wide - len(v)))
             for i, label, v in usable}
    out = set()
    for anchor, label, vector in whole:
        if anchor not in anchors:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, v, strict=True)), i, other)
                        for i, other, v in whole)
        for score, positive, _ in [r for r in ranked if r[2] == label and r[1] != anchor][:5]:
            fits = [r for r in ranked if r[2] != label and 80 * -score <= 100 * -r[0] <= 100 * -score]
            out |= {(anchor, positive, n + 1, i, -score, -s) for n, (s, i, _) in enumerate(fits[:5])}
    return out


def test_equals_search_over_all_rows(spark):
    random = np.random.default_rng(8)
    centres = random.normal(size=(12, 10))
    rows = [(i, (centres[i % 12] + random.normal(size=10) * 0.4).round(2).tolist(), i % 5, "x")
            for i in range(700)]
    rows += [(700 + i, rows[3][1], i % 3, "x") for i in range(60)]  # equal vectors
    rows += [rows[0], (800, None, 1, "x"), (801, [None] * 10, 1, "x"), (802, [1.0] * 4, 1, "x"),
             (803, [float("nan")] * 10, 1, "x"), (804, [0.0] * 10, 1, "x"), (805, [], 1, "x"),
             (806, [1.0] * 10, None, "x"), (None, [1.0] * 10, 1, "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    anchors = {i for i in range(0, 806, 9)} | {802, 804}
    # Small cells and a short first pass, so that the search must go on by its bounds.
    found = mining.hard_negatives(table, F.col("vec_id").isin(anchors), first_rows=40, cell_rows=12)
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found)) > 500
    assert set(found) == expected(rows, anchors)


def test_bounds_come_in_order_and_hold():
    random = np.random.default_rng(2)
    vectors = mining.whole_numbers(random.normal(size=(900, 6)), 6)
    grid = mining.Grid.fit(vectors, 7)
    (i, far), (j, far_too) = grid.place(vectors)
    cell = i * 7 + j
    grid.rows = np.bincount(cell, minlength=49)
    grid.radii = tuple(np.array([d[own == c].max(initial=0) for c in range(7)])
                       for own, d in ((i, far), (j, far_too)))
    for vector in vectors[:20]:
        visits = list(grid.visits(vector))
        assert len(visits) == (grid.rows > 0).sum()
        assert [b for b, _ in visits] == sorted((b for b, _ in visits), reverse=True)
        assert all((vectors[cell == c] @ vector).max() <= bound for bound, c in visits)


def test_large_values_and_empty_tables(spark):
    huge = mining.scores(np.array([[1e300, 1.0], [2.0 ** 40, 1.0]]), np.array([[2.0 ** 20, 3.0]]))
    assert huge.tolist() == [[(1 << 62) - 1], [2 ** 60 + 3]]
    none = mining.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True))
    assert none.count() == 0
