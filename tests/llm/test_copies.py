"""Exact and near duplicates against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ledgerflow.llm import exact_copies, near_texts
from ledgerflow.llm.components import components
from ledgerflow.llm.fuse_filter import FuseFilter


def test_filter_holds_all_keys_and_few_others():
    random = np.random.default_rng(1)
    for n in (1, 2, 10, 1_000, 40_000):
        keys = random.integers(0, 2**63, n, np.uint64)
        held = FuseFilter.from_bytes(FuseFilter.build(keys).to_bytes())
        assert held.has(keys).all()
        assert held.has(random.integers(0, 2**63, 50_000, np.uint64)).mean() < 0.01


def test_exact_copies(documents):
    texts = ["a", "a", "A", None, "", "b ", "b", "a", "c", "c", "d", "d"]
    ids = [1, 2, 3, 4, 5, 6, 7, 8, 9, 9, None, 10]
    docs = documents(texts, ids).withColumnRenamed("lang", "keep_id")
    for known in (None, F.lit(True), F.lit(False), F.col("doc_id") < 5):
        rows = exact_copies.copies(docs, known).collect()
        found = sorted((r["doc_id"] or 0, r["keep_id"], r["group_size"], r["kept"]) for r in rows)
        assert found == [(0, 10, 2, False), (1, 8, 3, False), (2, 8, 3, False), (3, 3, 1, True),
                         (4, 5, 2, False), (5, 5, 2, True), (6, 6, 1, True), (7, 7, 1, True),
                         (8, 8, 3, True), (9, 9, 2, False), (9, 9, 2, True), (10, 10, 2, True)]
    left = exact_copies.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [3, 5, 6, 7, 8, 9, 10]
    assert exact_copies.copies(documents([])).count() == 0


def test_components(spark):
    edges = [(1, 2), (2, 3), (9, 3), (5, 4), (7, 7), (8, None), (20, 21), (21, 22), (22, 23),
             (23, 24), (24, 25)]
    rows = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in rows} == {
        1: 1, 2: 1, 3: 1, 9: 1, 4: 4, 5: 4, 20: 20, 21: 20, 22: 20, 23: 20, 24: 20, 25: 20}
    assert len(rows) == 12


def _brute_groups(texts, ids):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words
                    else {text or ""})
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if texts[i] == texts[j] or len(a & b) >= 0.8 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return {ids[i]: min(ids[j] for j in range(len(ids)) if group[j] == group[i])
            for i in range(len(ids))}


def test_near_groups(documents, prose):
    texts = ["", None, "one", "One", "two words", "  ", "one two three four five"]
    for seed in range(12):
        words = prose(seed, 120).split()
        texts.append(" ".join(words))
        for change in range(seed):  # a chain and a star of edited copies
            words = list(words if seed % 2 else texts[-1 - change].split())
            words[(17 * change + 3) % 120] = f"edit{change}"
            texts.append(" ".join(words))
    texts += [texts[8]] * 3
    ids = [1000 - i for i in range(len(texts))]
    rows = near_texts.near_groups(documents(texts, ids)).collect()
    assert {r["doc_id"]: r["group_id"] for r in rows} == _brute_groups(
        [t or "" for t in texts], ids)
    left = near_texts.drop_near_copies(documents(texts, ids))
    assert sorted(r["doc_id"] for r in left.collect()) == sorted({r["group_id"] for r in rows})


def test_links_of_near_texts_are_all_counted(documents, prose, monkeypatch):
    texts = [prose(50, 40), prose(51, 200)]
    for seed, copies in ((60, 1), (61, 2), (62, 30)):
        words = prose(seed, 150).split()
        for i in range(copies + 1):  # edits in one to three places: most copies are alike
            edited = list(words)
            for place in range(i % 4):
                edited[(i * 7 + 41 * place) % 150] = f"edit{i}"
            texts.append(" ".join(edited))
    texts += texts[5:9]
    sets = [{tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    want = {i: sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for i, a in enumerate(sets)}
    assert len(set(want.values())) > 4
    for block in (near_texts.COUNTED, 4):
        monkeypatch.setattr(near_texts, "COUNTED", block)
        rows = near_texts.near_groups(documents(texts)).collect()
        assert {r["doc_id"]: r["n_links"] for r in rows} == want


def test_near_groups_of_odd_tables(documents, prose):
    assert near_texts.near_groups(documents([])).count() == 0
    texts = [prose(1, 50), prose(2, 50), prose(3, 50), prose(3, 50)]
    left = near_texts.drop_near_copies(documents(texts, [None, None, 7, 7]))
    assert sorted(r["text"] for r in left.collect()) == sorted(set(texts))


def test_bands_reach_the_recall():
    for similarity, recall in ((0.8, 0.999), (0.5, 0.9), (0.95, 0.99)):
        bands, rows = near_texts.choose_bands(similarity, recall)
        assert bands * rows <= 128
        assert 1 - (1 - similarity ** rows) ** bands >= recall
