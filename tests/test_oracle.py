"""Every batch job against its DuckDB statement, on the small and the odd tables."""

from __future__ import annotations

import os

import pytest

from ledgerflow.plans import batch
from ledgerflow.plans.batch_sql import SQL
from tests.conftest import data_dir, duck, duck_rows, spark_rows

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_oracle(spark, name, folder):
    path = data_dir(folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    got = spark_rows(getattr(batch, name)(spark, path))
    want = duck_rows(duck(path), SQL[name])
    assert len(got) == len(want)
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:5]
