"""Streams fed in several micro-batches end where one batch pass ends, also
across a restart on the same checkpoint."""

from __future__ import annotations

import random
import time
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.operators import admission, balances, ledger
from ledgerflow.schemas import RAW_LEDGER
from ledgerflow.sources.stores import LedgerStore
from ledgerflow.streaming import jobs

ONCE = {"availableNow": True}


def feed(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)
    time.sleep(0.05)


def in_turn(events, balances):
    """Plain admission of (time, kind, payment_id, account, amount); kind 0 is a credit."""
    out, seq = [], {}
    for _, kind, payment, account, amount in events:
        balance = balances.get(account)
        if kind == 0:
            balances[account] = (balance or 0) + amount
            continue
        seq[account] = seq.get(account, 0) + 1
        status = ("no_balance" if balance is None else
                  "accepted" if balance >= amount else "insufficient_funds")
        if status == "accepted":
            balances[account] = balance - amount
        out.append((payment, seq[account], status, None if balance is None else Decimal(balance)))
    return sorted(out)


def test_balance_upsert_over_batches_equals_user_balances_and_replays_harmlessly(spark, tmp_path):
    rows = [("0001", "a", "10.5", 100, "x"), ("0001", "a", "-2", 200, "x"),
            (None, "a", "3", 300, "x"), ("0001", "b", "abc", 150, "x"),
            ("0001", "a", "1", 50, "late"), ("00001", "a", "7", None, "x")]
    raw = spark.createDataFrame(rows, RAW_LEDGER)
    src, table, ck = str(tmp_path / "in"), str(tmp_path / "table"), str(tmp_path / "ck")
    for i in range(3):
        feed(raw.filter(F.col("posted_epoch").isNull() if i == 2 else
                        (F.col("posted_epoch") % 2 == i) & F.col("posted_epoch").isNotNull()), src)
    stream = spark.readStream.schema(RAW_LEDGER).option("maxFilesPerTrigger", 1).parquet(src)
    jobs.start_balance_upsert(ledger.normalize(stream), table, ck, ONCE).awaitTermination()
    accounts = jobs.account_table(table)
    versions = accounts.versions(spark)
    assert len(versions) == 3
    assert spark.read.parquet(f"{table}/v={2:020d}").count() == 1  # only the account it touched
    got = sorted(map(str, accounts.read(spark).collect()))
    want = sorted(map(str, balances.user_balances(ledger.normalize(raw)).collect()))
    assert got == want
    # Re-running a committed batch id leaves the table as it is.
    jobs.start_balance_upsert(ledger.normalize(stream), table, ck, ONCE).awaitTermination()
    assert accounts.versions(spark) == versions
    assert sorted(map(str, accounts.read(spark).collect())) == want


def test_user_monitor_over_batches(spark, tmp_path):
    rows = [("0001", "a", "10", 100, "x"), ("0001", "a", "-20", 10, "x"),
            ("0002", "b", "5", 50, "x"), ("0001", "c", None, 70, "x")]
    raw = spark.createDataFrame(rows, RAW_LEDGER)
    src, table, ck = str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "ck")
    feed(raw.limit(2), src)
    feed(raw.filter(F.col("user_id") != "a"), src)
    stream = spark.readStream.schema(RAW_LEDGER).option("maxFilesPerTrigger", 1).parquet(src)
    jobs.start_user_monitor(ledger.normalize(stream), table, ck, ONCE).awaitTermination()
    got = [(r.user_id, r.balance) for r in jobs.account_table(table).read(spark)
           .orderBy(*jobs.user_balance_order()).collect()]
    assert got == [("c", None), ("a", Decimal("-10.00")), ("b", Decimal("5.00"))]
