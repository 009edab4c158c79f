"""Secret scans against plain regular expressions, and the randomness tests.

All credentials here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import secret_scan
from ledgerflow.llm.secret_scan import ENCODINGS, PATTERNS, find_secrets

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")


def known(text):
    out = []
    for kind, (pattern, least) in enumerate(
            [(ASSIGN, 6), ("(AKIA[A-Z0-9]+)", 20), ("([0-9a-f]+)", 24)]):
        out += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text, re.ASCII)
                if len(m[1]) >= least]
    return sorted(out)


def test_known_forms(documents):
    hexes = "0123456789abcdef" * 2
    texts = [None, "", "a", "token=abc", "token=token:abcdef", f"x{hexes}y{hexes}",
             "PassWord = 'hunter-22'; api_key:\"k3y_with/slash=\" \U0001f511 secret=ümlaut",
             f"AKIA{'Q7' * 8} AKIA{'Q7' * 7} AKIAAKIA{'Z' * 12}", "tokentoken  ==abcdefg",
             f"token={hexes}", "\n".join(["secret: aaaaaa"] * 3_000), "ſecret=abcdef toKen=abcdef",
             "long " * 200_000 + "password=abcdef"]
    rows = find_secrets(documents(texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        base = [tuple(s) for s in row["secrets"] if s["kind"] < len(PATTERNS)]
        assert base == known(texts[row["doc_id"]] or ""), row["doc_id"]
    assert find_secrets(documents([])).count() == 0


def test_random_strings_are_told_from_words(documents, prose):
    draw = random.Random(4)
    texts, places = [], []
    for i in range(240):
        encoding = ENCODINGS[i % len(ENCODINGS)]
        value = "".join(draw.choice(encoding.alphabet) for _ in range(draw.randint(24, 60)))
        value = value.upper() if encoding.name in ("hex", "base32") else value
        word = prose(i, 12).replace(" ", "")
        texts.append(f"{word} {value}; {word.title()}/{word}")
        places.append((len(word) + 1, len(word) + 1 + len(value)))
    hits = wrong = 0
    for row in find_secrets(documents(texts)).collect():
        found = {(s["start"], s["end"]) for s in row["secrets"]}
        hits += places[row["doc_id"]] in found
        wrong += len(found - {places[row["doc_id"]]})
    assert hits >= 0.93 * len(texts)
    assert wrong <= 0.05 * hits


@pytest.mark.parametrize("encoding", ENCODINGS, ids=lambda e: e.name)
def test_probabilities_of_random_strings_are_spread_evenly(spark, encoding):
    draw = random.Random(1)
    values = [("".join(draw.choice(encoding.alphabet) for _ in range(48)),) for _ in range(1_000)]
    p = [r[0] for r in spark.createDataFrame(values, "v string").select(
        secret_scan.randomness(F.col("v"), encoding)).collect()]
    for limit in (0.1, 0.5, 0.9):
        assert sum(x < limit for x in p) / len(p) == pytest.approx(limit, abs=0.07)
