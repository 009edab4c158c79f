"""Payment histories, pass-through money, pseudonyms and live alerts."""

from __future__ import annotations

import hashlib
import hmac
import random
from collections import deque

from pyspark.sql import functions as F

from ledgerflow.operators import audit, balances, ledger, privacy, risk
from ledgerflow.plans import batch
from ledgerflow.schemas import RAW_LEDGER
from ledgerflow.sources import tables
from ledgerflow.streaming.alerts import overdue_payments, start_overdue_watch
from tests.conftest import data_dir, spark_rows
from tests.helpers import (EPOCH, ledger_df, money, payments_df, raw_ledger_df,
                           rows_by_operator)

SECRET = b"made up for this test"


def stays(entries):
    """(passed on within a day, mean stay) of (amount, time) pairs, cent by cent."""
    came, left, found = deque(), deque(), []
    for amount, at in sorted(entries, key=lambda e: e[1]):
        (came if amount > 0 else left).extend([at] * abs(amount))
    while came and left:
        found.append(left.popleft() - came.popleft())
    found = [s for s in found if s >= 0]
    return sum(s <= 86_400 for s in found), sum(found) / len(found) if found else None


def test_money_is_followed_cent_by_cent(spark):
    rng, rows = random.Random(4), []
    for user in range(30):
        rows += [("0001", str(user), rng.choice([-7, -5, -3, -1, 2, 4, 9]),
                  rng.randrange(0, 400_000, 20_000), "") for _ in range(rng.randint(1, 40))]
    rows += [(None, "x", 5, 1, ""), ("0001", "y", None, 1, ""), ("0001", "z", 5, None, "")]
    want = {}
    for user in {r[1] for r in rows[:-3]}:
        own = [(a, t) for _, u, a, t, _ in rows if u == user]
        received = sum(a for a, _ in own if a > 0)
        if received:
            passed, mean = stays(own)
            want[user] = (money(received), money(-sum(a for a, _ in own if a < 0)), money(passed),
                          round(passed / received, 9), mean and round(mean, 6))
    entries = ledger_df(spark, rows)
    for busy in (0, 100_000):  # every account cut into parts, and none
        got = {r.user_id: (r.received, r.paid_out, r.passed_on, round(r.passed_share, 9),
                           r.mean_stay_seconds and round(r.mean_stay_seconds, 6))
               for r in risk.pass_through_accounts(entries, busy=busy).collect()}
        assert got == want
    assert risk.pass_through_accounts(entries.limit(0)).count() == 0


def test_money_paid_out_before_it_came_has_no_stay(spark):
    # 5 came in after 5 had left, and then more left: no cent has a stay.
    entries = ledger_df(spark, [("1", "a", -5, 0, ""), ("1", "a", 5, 10, ""), ("1", "a", -3, 20, "")])
    for busy in (0, 100_000):
        row, = risk.pass_through_accounts(entries, busy=busy).collect()
        assert row[2:] == (money(5), money(8), money(0), 0.0, None)


def test_later_payments_change_no_features(spark):
    rng = random.Random(5)
    rows = [(i, rng.randrange(0, 200_000, 1_800), "1", rng.choice("abc"), "1", rng.choice("abc"),
             rng.randint(0, 9)) for i in range(80)]
    none = ledger_df(spark, [])

    def features(some):
        return {r.payment_id: r for r in risk.payment_features(payments_df(spark, some), none).collect()}

    everything = features(rows + rows[:5])
    assert len(everything) == len(rows)
    early = [r for r in rows if r[1] <= 90_000]
    assert features(early) == {r[0]: everything[r[0]] for r in early}
    pay, at, _, sender, _, recipient, _ = rows[7]
    before = [r for r in rows if r[1] < at]
    assert everything[pay][1:] == (
        sum(r[3] == sender and r[1] >= at - 3600 for r in before),
        money(sum(r[6] for r in before if r[3] == sender and r[1] >= at - 86_400)),
        money(max((r[6] for r in before if r[3] == sender), default=None)),
        any(r[3] == sender and r[5] == recipient for r in before),
        len({r[3] for r in before if r[5] == recipient and r[1] >= at - 86_400}))


def test_features_of_many_days_move_each_payment_few_times(spark):
    rng, day = random.Random(6), 86_400
    sent = [(i, rng.randrange(0, 7 * day, 1_800), "1", rng.choice("abc"), "1", rng.choice("abcd"),
             rng.randint(0, 9)) for i in range(200)]
    debits = [("1", rng.choice("abc"), -rng.randint(0, 12), rng.randrange(0, 7 * day, 1_800),
               f"{ledger.debit_prefix()}1-{rng.choice('abcd')}") for _ in range(200)]
    paid = [(at, s, r, a) for _, at, _, s, _, r, a in sent] + [
        (at, s, note[-1], -a) for _, s, a, at, note in debits]
    rows, moved = rows_by_operator(
        risk.payment_features(payments_df(spark, sent), ledger_df(spark, debits)),
        "Exchange", "shuffleRecordsWritten")
    got = {r.payment_id: tuple(r)[1:] for r in rows}
    for pay, at, _, sender, _, recipient, _ in sent:
        before = [p for p in paid if p[0] < at]
        own = [p for p in before if p[1] == sender]
        assert got[pay] == (
            sum(p[0] >= at - 3_600 for p in own), money(sum(p[3] for p in own if p[0] >= at - day)),
            money(max((p[3] for p in own), default=None)), any(p[2] == recipient for p in own),
            len({p[1] for p in before if p[2] == recipient and p[0] >= at - day}))
    assert moved < 10 * len(paid)


def test_stress_work_does_not_grow_with_the_banks(spark):
    rng, banks = random.Random(7), [str(b) for b in range(30)]
    entries = [("x", "u", rng.randint(-60, 40), t, "") for t in range(0, 4_000, 7)]
    # Made up for this test: some credits take money away.
    entries += [("x", "u", rng.choice([1, 5, 50, 50, 50, -9] if bank == "3" else [1, 5, 50]),
                 rng.randrange(4_000), f"{ledger.credit_prefix()}{bank} -- v at {EPOCH}.5")
                for bank in banks for _ in range(8)]
    rows, made = rows_by_operator(risk.bank_failure_stress(ledger_df(spark, entries)),
                                  "Generate", "numOutputRows")
    seconds = sorted({e[3] for e in entries})

    def low(without=None):
        lost = f"{ledger.credit_prefix()}{without} -- "
        kept = [e for e in entries if not e[4].startswith(lost)]
        return min(sum(e[2] for e in kept if e[3] <= s) for s in seconds)

    assert {r.failed_institution_id: (r.low_actual, r.low_stressed) for r in rows} == {
        b: (money(low()), money(low(b))) for b in banks}
    assert made < len(entries)


def test_export_keeps_balances_and_matches(spark):
    raw = tables.read_ledger_entries(spark, data_dir("sf0.001"))
    copy = batch.pseudonymized_ledger_export(spark, data_dir("sf0.001"), SECRET)
    assert copy.schema == RAW_LEDGER and copy.count() == raw.count()

    def renamed(df, *sides):
        return df.withColumns({f"{s}user_id": privacy.pseudonym(
            SECRET, F.col(f"{s}institution_id"), F.col(f"{s}user_id")) for s in sides})

    before, after = ledger.normalize(raw), ledger.normalize(copy)
    assert spark_rows(balances.user_balances(after)) == spark_rows(
        renamed(balances.user_balances(before), ""))
    assert spark_rows(audit.debit_credit_reconciliation(after)) == spark_rows(
        renamed(audit.debit_credit_reconciliation(before), "sender_", "recipient_"))
    # Each export without a secret has one of its own.
    a, b = (batch.pseudonymized_ledger_export(spark, data_dir("sf0.001")) for _ in range(2))
    assert a.join(b, "user_id", "left_semi").count() == 0


def test_notes_name_nobody(spark):
    def name(bank, user):
        text = (f"{len(bank.encode())}:{bank}" if bank is not None else "-") + user
        return hmac.new(SECRET, text.encode(), hashlib.sha256).hexdigest()[:32]

    notes = {  # made up for this test
        "opening balance": "opening balance",
        "sent via HUB to 02-a-b": f"sent via HUB to 02-{name('02', 'a-b')}",
        "Sent via HUB from 02 -- Jo at 5 at 17.25":
            f"Sent via HUB from 02 -- {name('02', 'Jo at 5')} at 17.25",
        "Sent via HUB from 02 -- Jo at noon": None, "sent via HUB to Jo": None,
        "SENT VIA HUB TO 02-Jo": None, "refund for Jo": None, "": None, None: None}
    rows = [("ü1", "Jo", "--5", 7, note) for note in notes] + [(None, "Jo", None, None, None),
                                                             ("1", None, "x", 1, None)]
    got = privacy.pseudonymize(raw_ledger_df(spark, rows), SECRET).collect()
    assert [r.note for r in got] == [*notes.values(), None, None]
    assert [r.user_id for r in got] == [name("ü1", "Jo")] * len(notes) + [name(None, "Jo"), None]
    assert tuple(got[0])[2:4] == ("--5", 7)


def test_alerts_come_and_go_while_the_stream_runs(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / n) for n in ("ledger", "table", "checkpoint"))

    def arrive(*rows):
        ledger_df(spark, rows).coalesce(1).write.mode("append").parquet(source)

    def debit(user, at=0):
        return ("1", user, -5, at, f"{ledger.debit_prefix()}2-r")

    def credit(user, posted, sent=0):
        return ("2", "r", 5, posted, f"{ledger.credit_prefix()}1 -- {user} at {EPOCH + sent}.5")

    def alerts():
        return {r.sender_user_id: (r.debits, r.in_time, r.late)
                for r in overdue_payments(spark, table).collect()}

    def watch():
        stream = spark.readStream.schema(ledger_df(spark, []).schema).parquet(source)
        return start_overdue_watch(stream, table, checkpoint, trigger={"processingTime": "0 seconds"})

    assert overdue_payments(spark, table) is None
    arrive(debit("a"), debit("b"), debit("c"), credit("c", 600), ("9", "q", 1, 600, None))
    query = watch()
    try:
        query.processAllAvailable()
        assert alerts() == {}  # nobody is due yet
        arrive(("9", "q", 1, 601, None), credit("b", 700))
        query.processAllAvailable()
        assert alerts() == {"a": (1, 0, 0), "b": (1, 0, 1)}
    finally:
        query.stop()
    arrive(credit("a", 30), debit("b"), credit("b", None))  # posted in time, but read only now
    query = watch()
    try:
        query.processAllAvailable()
        assert alerts() == {"b": (2, 0, 2)}
    finally:
        query.stop()
