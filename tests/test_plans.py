"""Physical plans: filters and pruning reach the scan, Python only where needed."""

from __future__ import annotations

import inspect

import pytest

from ledgerflow.operators import ledger
from ledgerflow.plans import batch
from ledgerflow.sources import stores
from tests.conftest import data_dir
from tests.helpers import ledger_df, opening

PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas",
                "PythonUDF")
# Jobs whose returned plan still contains the admission fold.  The settlement jobs
# store their decisions once and return plans over what was already computed.
ADMISSION = {"funds_check_ordered", "hot_sender_tail_report"}
JOBS = [name for name, fn in inspect.getmembers(batch, inspect.isfunction)
        if fn.__module__ == batch.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_account_is_pushed_into_the_scan(spark):
    p = plan(batch.account_balance(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(institution_id), IsNotNull(user_id), " \
           "EqualTo(institution_id,0007), EqualTo(user_id," in p


def test_balances_read_only_the_columns_they_need(spark):
    p = plan(batch.user_balances(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<institution_id:string,user_id:string,net_change:string," \
           "posted_epoch:bigint>" in p


def test_one_bank_prunes_the_ledger_store(spark, tmp_path):
    store = stores.LedgerStore(str(tmp_path / "ledger"))
    stores.append_ledger(ledger_df(spark, [opening("0003", "5", 1), opening("00003", "5", 2)]),
                         store)
    p = plan(stores.read_ledger(spark, store, "0003"))
    assert "PartitionFilters: [isnotnull(bank_part" in p and "(bank_part#" in p
    assert "b0003" in p


def test_top_recipients_limits_each_bank_before_the_shuffle(spark):
    p = plan(batch.top_recipients(spark, data_dir("sf0.001")))
    assert p.count("WindowGroupLimit") >= 2


@pytest.mark.parametrize("name", JOBS)
def test_python_runs_only_for_ordered_admission(spark, name):
    df = getattr(batch, name)(spark, data_dir("sf0.001"))
    has_python = any(node in plan(df) for node in PYTHON_NODES)
    assert has_python == (name in ADMISSION), name


def test_normalize_is_one_projection(spark):
    raw = batch.tables.read_ledger_entries(spark, data_dir("sf0.001"))
    p = plan(ledger.normalize(raw))
    assert "Exchange" not in p and "*(1) Project" in p
