"""Builders of small document tables for the tests of this folder."""

from __future__ import annotations

import random

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    def make(texts, ids=None, sources=None):
        ids = range(len(texts)) if ids is None else ids
        sources = ["web"] * len(texts) if sources is None else sources
        return spark.createDataFrame(
            [(i, t, None, s, len(t or "")) for i, t, s in zip(ids, texts, sources, strict=True)],
            DOCUMENT)
    return make


@pytest.fixture
def prose():
    """Made-up text: random words from a small list."""
    words = [a + b for a in ("ka", "lo", "mi", "nu", "re", "sa", "to", "vi") for b in
             ("ba", "de", "fi", "go", "hu", "ja", "ke", "li", "mo", "na")]

    def make(seed: int, count: int) -> str:
        draw = random.Random(seed)
        return " ".join(draw.choice(words) for _ in range(count))
    return make
