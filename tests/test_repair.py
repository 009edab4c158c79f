"""Corrections, replays, joint settlement and money traces against brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import audit, ledger
from ledgerflow.operators.gridlock import settle_together
from ledgerflow.operators.reports import hot_sender_tail
from ledgerflow.operators.tracing import trace_money
from ledgerflow.plans import batch, streams
from ledgerflow.plans.repair import correct_ledger, post_missed_credits
from ledgerflow.schemas import TOPIC_RECORD
from ledgerflow.sources import stores
from ledgerflow.sources.keyed import KeyedTable
from ledgerflow.sources.stores import LedgerStore, RecordsLost, TopicStore
from ledgerflow.streaming.saved_state import monitor_lag, saved_balances
from tests.conftest import data_dir, spark_rows
from tests.helpers import EPOCH, T0, ledger_df, money, payments_df, ts

UTC = dt.timezone.utc


def largest_set(queue, balances):
    """Tries every combination of queue beginnings; returns the one with most payments."""
    senders = sorted({p[2] for p in queue})
    own = {s: sorted((p for p in queue if p[2] == s), key=lambda p: (p[1], p[0])) for s in senders}
    best = []
    for lengths in itertools.product(*[range(len(own[s]) + 1) for s in senders]):
        chosen = [p for s, n in zip(senders, lengths, strict=True) for p in own[s][:n]]
        left = dict(balances)
        for _, _, sender, recipient, amount in chosen:
            left[sender] = left.get(sender, 0) - amount
            left[recipient] = left.get(recipient, 0) + amount
        if all(left[p[2]] >= 0 for p in chosen) and len(chosen) >= len(best):
            best, after = chosen, left
    return {p[0]: (p in best, Decimal(after.get(p[2], 0))) for p in queue}


def test_joint_settlement_is_the_largest_valid_set(spark):
    rng, queue, want = random.Random(3), [], {}
    totals = []
    for case in range(40):  # independent cases, each with users of its own
        users = [f"{case}-{i}" for i in range(4)]
        balances = {u: rng.randint(-5, 20) for u in users[:3]}
        rows = [(case * 100 + i, rng.randint(0, 5), rng.choice(users), rng.choice(users),
                 rng.choice([0, 5, 10, 20, 30])) for i in range(8)]
        want |= largest_set(rows, balances)
        queue += rows
        totals += [("0001", u, money(b)) for u, b in balances.items()]
    found = settle_together(
        payments_df(spark, [(p, t, "0001", s, "0001", r, a) for p, t, s, r, a in queue]),
        spark.createDataFrame(totals, "institution_id string, user_id string, balance decimal(28,2)"))
    got = {r.payment_id: (r.settled, r.sender_balance) for r in found.collect()}
    assert got == want
    assert 50 < sum(settled for settled, _ in want.values()) < len(want)
    assert settle_together(payments_df(spark, []), spark.createDataFrame(
        [], "institution_id string, user_id string, balance decimal(28,2)")).count() == 0


def debit(sender, recipient, amount, at):
    return ("0001", sender, -amount, at, f"{ledger.debit_prefix()}0001-{recipient}")


def credit(sender, recipient, amount, at, fraction="5"):
    return ("0001", recipient, amount, at,
            f"{ledger.credit_prefix()}0001 -- {sender} at {EPOCH + at}.{fraction}")


def test_trace_finds_earliest_times_and_fewest_payments(spark):
    rng = random.Random(9)
    payments = [(rng.choice("abcdefgh"), rng.choice("abcdefghij"), rng.randint(0, 12))
                for _ in range(40)]
    payments += [("a", "x", 3), ("x", "y", 3), ("y", "x", 3), ("q", "z", 1), ("a", "w", -1)]
    reached, hops, start = {"a": 0}, {}, T0.replace(tzinfo=UTC)
    for n in itertools.count(1):
        step = dict(reached)
        for sender, recipient, at in payments:
            if sender in reached and at >= reached[sender]:
                step[recipient] = min(at, step.get(recipient, at))
        for user in step:
            hops.setdefault(user, n)
        if step == reached:
            break
        reached = step
    rows = [debit(s, r, 5, at) for s, r, at in payments] * 2 + [debit("a", "free", 0, 5)]
    found = trace_money(ledger_df(spark, rows), "0001", "a", start).collect()
    got = {r.user_id: (int(r.reached_at.replace(tzinfo=UTC).timestamp()) - EPOCH, r.hops)
           for r in found}
    assert got == {u: (at, hops[u]) for u, at in reached.items() if u != "a"}
    assert {"x", "y"} <= got.keys() and not {"z", "w", "free"} & got.keys()
    later = trace_money(ledger_df(spark, rows), "0001", "a", start + dt.timedelta(seconds=99))
    assert later.count() == 0


def test_corrections_balance_every_payment_and_are_made_once(spark, tmp_path):
    store = LedgerStore(str(tmp_path / "ledger"))
    stores.append_ledger(ledger_df(spark, [
        debit("a", "b", 5, 1), credit("a", "b", 5, 1),  # complete
        debit("a", "b", 6, 2), credit("c", "b", 7, 3),  # one side only
        debit("a", "b", 8, 4), credit("a", "b", 8, 4), credit("a", "b", 8, 4),  # credited twice
        credit("a", "c", 9, 5), credit("a", "c", 9, 5), credit("a", "c", 9, 5, "7"),
        debit("a-1", "b-2 -- c", 1, 6)]), store)
    made = {(r.correction, r.user_id, int(r.amount)): (r.entries, int(r.net_change))
            for r in correct_ledger(spark, store).collect()}
    assert made == {("post_credit", "b", 6): (1, 6), ("post_debit", "c", 7): (1, -7),
                    ("reverse_credit", "b", 8): (1, -8), ("post_debit", "a", 9): (2, -18),
                    ("reverse_credit", "c", 9): (1, -9), ("post_credit", "b-2 -- c", 1): (1, 1)}
    assert stores.read_ledger(spark, store).agg(F.sum("net_change")).first()[0] == 0
    assert correct_ledger(spark, store).count() == 0
    # The missing credit comes after all, so the one posted for it is taken back.
    stores.append_ledger(ledger_df(spark, [credit("a", "b", 6, 2)]), store)
    assert [int(r.net_change) for r in correct_ledger(spark, store).collect()] == [-6]
    assert correct_ledger(spark, store).count() == 0


def records(spark, folder, rows):
    """rows: (partition, offset, seconds after T0, user, amount) of one bank's topic."""
    spark.createDataFrame(
        [("institutionId_0002", part, offset, ts(at), f"1774396838.5,0001,a,0002,{user},{amount}")
         for part, offset, at, user, amount in rows], TOPIC_RECORD).write.parquet(
        f"{folder}/topic_records.parquet")
    return TopicStore.dump(str(folder), "topic_records.parquet")


def test_replay_posts_what_is_missing_from_a_position_on(spark, tmp_path):
    rows = [(0, 0, 0, "u", 1), (0, 2, 10, "u", 2), (0, 5, 8, "u", 3), (0, 6, 20, "u", 4),
            (0, 9, 30, "u", 4), (1, 0, 50, "u", 5)]
    source, store = records(spark, tmp_path / "all", rows), LedgerStore(str(tmp_path / "ledger"))
    stores.append_ledger(ledger_df(spark, [
        ("0002", "u", 2, 0, "Sent via HUB from 0001 -- a at 1774396838.5")]), store)
    since = ts(10).replace(tzinfo=UTC)
    posted = post_missed_credits(spark, source, store, since).collect()
    assert sorted((int(r.net_change), r.posted_at) for r in posted) == [(4, ts(20)), (5, ts(50))]
    assert post_missed_credits(spark, source, store, since).count() == 0
    offsets = '{"institutionId_0002": {"0": 5, "1": -1}}'
    assert [int(r.net_change) for r in post_missed_credits(
        spark, source, store, starting_offsets=offsets).collect()] == [3]


def test_deleted_records_stop_a_replay_unless_allowed(spark, tmp_path):
    source = records(spark, tmp_path, [(0, 6, 20, "u", 4), (1, 0, 50, "u", 5)])
    for position in ({"since": ts(10).replace(tzinfo=UTC)},
                     {"starting_offsets": '{"institutionId_0002": {"0": 5}}'},
                     {"starting_offsets": '{"institutionId_0007": {"0": 3}}'}):
        with pytest.raises(RecordsLost):
            stores.read_topics(spark, source, prefix="", streaming=False, **position)
        assert stores.read_topics(spark, source, prefix="", streaming=False,
                                  fail_on_data_loss=False, **position).count() == 2
    kept = stores.read_topics(spark, source, prefix="", since=ts(30).replace(tzinfo=UTC))
    assert kept.isStreaming


def test_tail_report(spark):
    rows = [("0001", "a", i + 1, s) for i, s in enumerate(
        ["accepted", "insufficient_funds", "accepted", "insufficient_funds", "accepted"])]
    rows += [("0001", "b", 1, "no_balance"), ("0001", "c", 1, "accepted")]
    table = spark.createDataFrame(
        rows, "sender_institution_id string, sender_user_id string, seq long, status string")
    assert sorted(tuple(r)[1:] for r in hot_sender_tail(table).collect()) == [
        ("a", 5, 2, 3, 2), ("b", 1, None, 0, 0), ("c", 1, None, 0, 0)]


def test_keyed_table_compacts_and_keeps_the_newest_rows(spark, tmp_path):
    table, want = KeyedTable(str(tmp_path / "t"), ["k"], compact_every=3), {}
    assert table.read(spark) is None
    for version in range(14):
        rows = {None if k == 0 else k: version for k in (version % 3, version % 5)}
        want |= rows
        table.write(spark.createDataFrame(list(rows.items()), "k int, n int"), version)
        if version == 9:  # written again after a failure
            table.write(spark.createDataFrame(list(rows.items()), "k int, n int"), version)
        assert {r.k: r.n for r in table.read(spark).collect()} == want
    assert len(table.versions(spark)) < 14
    assert table.touched(spark.createDataFrame([(None,), (77,)], "k int"), 14).count() == 1


def test_lag_of_a_monitor_that_never_ran(spark, tmp_path):
    led = ledger_df(spark, [("0001", "a", 5, 0, "x"), (None, "b", None, 0, "x")])
    lag = monitor_lag(saved_balances(spark, str(tmp_path)), led).collect()
    assert sorted((r.user_id, r.saved_balance, r.ledger_balance, int(r.behind)) for r in lag) == [
        ("a", None, Decimal(5), 5), ("b", None, None, 0)]


def test_streams_end_with_the_liquidity_of_a_settled_batch(spark):
    path = data_dir("sf0.001")
    live = streams.end_to_end_stream(spark, path).select("institution_id", "balance")
    assert spark_rows(live) == spark_rows(
        batch.settlement_to_liquidity(spark, path).select("institution_id", "balance"))


def test_notes_are_split_like_the_messages_they_came_from(spark):
    rows = [debit("a", "b-c", 1, 0), credit("x -- y", "b", 1, 0), credit("x at y", "b", 1, 0),
            ("0001", "a", 1, 0, "Sent via HUB from 0001 -- nobody"), ("0001", "a", 1, 0, "sent via HUB to 1"),
            ("0001", "a", 1, 0, None)]
    found = audit.payment_sides(ledger_df(spark, rows)).collect()
    assert sorted((r.sender_user_id, r.recipient_user_id) for r in found) == [
        ("a", "b-c"), ("x -- y", "b"), ("x at y", "b")]
