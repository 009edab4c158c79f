"""Language model, toxicity, embeddings and source mix."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest

from ledgerflow.llm import language_model, mixing, near_vectors, toxicity
from ledgerflow.llm.byte_pairs import BytePairEncoder, read_ranks


def test_backoff_scores(documents, prose):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    texts = [prose(i, 5 + 7 * i) for i in range(25)] + [None, "", "x", "x x", prose(3, 26)]
    encoder = BytePairEncoder(ranks)
    ids = [x.tolist() for x in encoder.encode([t or "" for t in texts])]
    single, pairs, within = Counter(), Counter(), Counter()
    for row in ids:
        single.update(row)
        pairs.update(zip(row, row[1:], strict=False))
        within.update(set(zip(row, row[1:], strict=False)))
    total = sum(single.values())
    rows = language_model.backoff_scores(documents(texts), ranks, parts=5).collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = ids[row["doc_id"]]
        expected = sum(math.log(pairs[a, b] / single[a]) if within[a, b] > 1
                       else math.log(language_model.BACKOFF * single[b] / total)
                       for a, b in zip(own, own[1:], strict=False))
        assert row["n_tokens"] == len(own)
        assert row["log_score"] == pytest.approx(expected)
        assert (row["perplexity"] is None) == (len(own) < 2)
    assert language_model.backoff_scores(documents([]), ranks).count() == 0


def test_toxicity_on_held_out_texts(spark, documents, prose):
    # Made-up texts: the toxic ones hold a listed insult or an invented word stem.
    texts, toxic = [], []
    for i in range(600):
        words = prose(i, 60).split()
        if i % 4 == 0:
            words[10:10] = ["you", "idiot"] if i % 8 else ["zorg" + words[0], "zorg" + words[1]]
        texts.append(" ".join(words))
        toxic.append(int(i % 4 == 0))
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    docs = documents([*texts, None, "", "idiot"])
    rows = toxicity.toxicity_scores(docs, labels).collect()
    assert len(rows) == 603
    held = [r for r in rows if r["held_out"] and r["doc_id"] < 600]
    assert len(held) > 100
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in rows)
    assert sum(r["predicted"] == toxic[r["doc_id"]] for r in held) >= 0.97 * len(held)
    left = toxicity.drop_toxic(docs, labels)
    assert left.columns == docs.columns
    assert 430 <= left.count() <= 465


def test_toxicity_without_labels(spark, documents):
    labels = spark.createDataFrame([(0, None), (None, 1), (1, 0)], "doc_id long, toxic int")
    docs = documents(["a", None])
    assert {r["score"] for r in toxicity.toxicity_scores(docs, labels).collect()} == {0.0}
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == 2


def test_near_vectors(spark):
    random = np.random.default_rng(5)
    vectors = []
    for group in range(40):
        centre = random.normal(size=16)
        for _ in range(group % 7 + 1):
            vectors.append((centre + random.normal(size=16) * 0.12).tolist())
    vectors += [vectors[3]] * 3 + [[2 * x for x in vectors[3]], [0.0] * 16, None, [],
                                   [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15,
                                   [1.0, 0.0], [1.0, 0.1]]
    labels = [None if i % 11 == 0 else i % 2 for i in range(len(vectors))]
    rows = [(1000 - i, v, label) for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: r for r in near_vectors.near_vectors(table, cell_rows=4).collect()}

    def linked(a, b):
        (_, x, p), (_, y, q) = a, b
        if p is None or p != q or not x or not y or len(x) != len(y) or None in x or None in y:
            return False
        size = np.linalg.norm(x) * np.linalg.norm(y)
        return bool(np.isfinite(size) and size and np.dot(x, y) / size >= 0.93)

    links = {a[0]: {b[0] for b in rows if a[0] != b[0] and linked(a, b)} for a in rows}
    assert sum(map(len, links.values())) > 60
    for vec_id, direct in links.items():
        reached, front = {vec_id}, {vec_id}
        while front:
            front = set().union(*(links[i] for i in front)) - reached
            reached |= front
        assert found[vec_id]["n_links"] == len(direct)
        assert found[vec_id]["component_id"] == min(reached)
        assert found[vec_id]["kept"] == (vec_id == min(reached))
    assert near_vectors.near_vectors(table.limit(0)).count() == 0


def test_one_of_two_similar_vectors_visits_the_cell_of_the_other():
    random = np.random.default_rng(6)
    sample = random.normal(size=(400, 64))
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    index = near_vectors.MultiIndex.fit(sample, 8, 0.93)
    book, pairs = index.books[0], []
    for vector in sample:  # pairs that differ only along the line between two centres
        own, other = np.argsort(((vector[:32] - book) ** 2).sum(1))[:2]
        line = (book[other] - book[own]) / np.linalg.norm(book[other] - book[own])
        middle = vector.copy()
        middle[:32] += line * (line @ ((book[own] + book[other]) / 2 - vector[:32]))
        step = np.concatenate([line, np.zeros(32)]) * 0.182
        pairs.append([middle - step, middle + step])
    pairs = np.array(pairs)
    pairs /= np.linalg.norm(pairs, axis=2, keepdims=True)
    pairs = pairs[(pairs[:, 0] * pairs[:, 1]).sum(1) >= 0.93]
    (home, near), (home_too, near_too) = index.visits(pairs[:, 0]), index.visits(pairs[:, 1])
    assert (home != home_too).sum() > 50
    assert all(b in some or a in others for a, b, some, others in zip(
        home, home_too, near, near_too, strict=True))


def test_share_of_vectors_compared_falls_as_the_table_grows():
    random, shares = np.random.default_rng(7), []
    for count in (2_000, 32_000):
        first = random.normal(size=(count // 2, 32))
        second = first + random.normal(size=first.shape) * np.linalg.norm(first, axis=1)[:, None] * 0.06
        vectors = np.concatenate([first, second])
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        centres = round(np.sqrt(count / 256))
        index = near_vectors.MultiIndex.fit(vectors[::count // 2_000], centres, 0.93, recall=0.99)
        home, near = index.visits(vectors)
        rows = np.bincount(home, minlength=centres ** 2)
        shares.append(np.mean([rows[cells].sum() for cells in near]) / count)
        half = count // 2
        pairs = [i for i in range(half) if vectors[i] @ vectors[half + i] >= 0.93]
        met = [home[half + i] in near[i] or home[i] in near[half + i] for i in pairs]
        assert len(pairs) > 0.5 * half and np.mean(met) >= 0.97
    assert shares[1] < shares[0] / 2 < 0.5


def test_budget_is_met_exactly_where_lengths_allow():
    random = np.random.default_rng(2)
    for _ in range(30):
        sizes = np.unique(random.integers(1, 400, 60))
        counts = random.integers(1, 30, len(sizes))
        budget = int(random.integers(0, (sizes * counts).sum() + 1))
        taken = mixing.fill_budget(sizes, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all()
        assert budget - 2 <= (sizes * taken).sum() <= budget
    assert mixing.fill_budget(np.array([10]), np.array([5]), 34).tolist() == [3]


def test_mix(documents, prose):
    sources = ["b", None, "a", "c", "é"] * 60
    sizes = [(7 * i) % 40 * (5 if s == "b" else 1) for i, s in enumerate(sources)]
    docs = documents([prose(i, n) for i, n in enumerate(sizes)], sources=sources)
    rows = mixing.mix(docs).collect()
    total, held = sum(sizes), Counter()
    for source, size in zip(sources, sizes, strict=True):
        held[source] += size
    weight, target, capped = {"a": 1, "b": 2, "c": 3, "é": 1, None: 2}, {}, set()
    while True:
        rest = total - sum(3 * held[s] for s in capped)
        free = sum(w for s, w in weight.items() if s not in capped)
        target = {s: 3 * held[s] if s in capped else rest * w / free for s, w in weight.items()}
        over = {s for s in target if target[s] > 3 * held[s]}
        if not over:
            break
        capped |= over
    taken = Counter()
    for row in rows:
        assert row["size"] == sizes[row["doc_id"]]
        assert row["source_size"] == held[row["source"]]
        assert row["target"] == pytest.approx(target[row["source"]])
        assert 0 <= row["copies"] <= 3
        taken[row["source"]] += row["size"] * row["copies"]
    # The lengths of source b are multiples of five.
    assert all(abs(taken[s] - target[s]) <= (5 if s == "b" else 1) for s in target)
    again = {r["doc_id"]: r["copies"] for r in mixing.mix(docs.repartition(3)).collect()}
    assert again == {r["doc_id"]: r["copies"] for r in rows}
    assert mixing.take_mix(docs).count() == sum(again.values())
    assert mixing.mix(documents([])).count() == 0
    assert mixing.mix(documents(["", None], sources=["a", None])).count() == 2


def test_very_long_texts_and_equal_rows_come_near_the_target(documents):
    assert mixing.fill_budget(np.array([69_000]), np.array([5]), 210_000).tolist() == [3]
    sizes, counts = np.array([70_001, 150_000, 900_000]), np.array([9, 9, 3])
    for budget in (71_000, 299_000, 1_200_000, 3_333_333):
        taken = mixing.fill_budget(sizes, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all()
        assert budget - 70_001 < (sizes * taken).sum() <= budget
    # 300 rows of one id and text, in a source whose target is no multiple of their words.
    docs = documents(["a b c d"] * 300 + ["x " * 500] * 2, ids=[7] * 300 + [8, 9],
                     sources=["b"] * 300 + ["a", "c"])
    rows = mixing.mix(docs, weights=(1, 1.1, 1)).where("source = 'b'").collect()
    assert sum(r["size"] * r["copies"] for r in rows) == pytest.approx(rows[0]["target"], abs=4)
    assert rows[0]["target"] % 1_200 > 10
    assert mixing.take_mix(docs, weights=(1, 1.1, 1)).where("source = 'b'").count() == sum(
        r["copies"] for r in rows)
