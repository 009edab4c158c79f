"""Operators without a SQL statement, checked against brute force in Python."""

from __future__ import annotations

import math
import os
import random
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.operators import admission, estimates, messages, ordering
from ledgerflow.plans import batch
from ledgerflow.schemas import PAYMENT, SENDER
from tests.conftest import data_dir
from tests.helpers import ledger_df, opening, payments_df


def brute_admission(openings: dict, pays: list) -> dict:
    """pays: (payment_id, t, sender, amount); ordered per sender by (t, id)."""
    out, state = {}, {}
    for pid, t, sender, amount in sorted(pays, key=lambda p: (p[2], p[1], p[0])):
        bal = state.get(sender, openings.get(sender))
        if bal is None:
            out[pid] = ("no_balance", None)
        elif bal >= amount:
            out[pid] = ("accepted", bal)
            bal -= amount
        else:
            out[pid] = ("insufficient_funds", bal)
        state[sender] = bal
    return out


@pytest.mark.parametrize(("seed", "folded"), [(1, 1_000), (2, 1_000), (3, 20), (4, 0)])
def test_ordered_admission_matches_brute_force_across_batches(spark, seed, folded):
    rng = random.Random(seed)
    senders = [("0001", "hot")] + [("000" + str(rng.randint(1, 3)), str(u)) for u in range(6)]
    openings = {s: Decimal(rng.randint(0, 40000)) / 100 for s in senders[:-1]}
    pays = []
    for pid in range(400):
        s = senders[0] if rng.random() < 0.4 else rng.choice(senders)
        pays.append((pid, rng.randint(0, 50), s, Decimal(rng.randint(0, 9000)) / 100))
    led = ledger_df(spark, [opening(b, u, v) for (b, u), v in openings.items()])
    reqs = payments_df(spark, [(p, t, s[0], s[1], "0009", "r", a) for p, t, s, a in pays])
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        judged = admission.admit(reqs, led, folded=folded).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    got = {r.payment_id: (r.status, r.balance) for r in judged}
    assert len(judged) == len(pays)
    assert got == brute_admission(openings, pays)
    accepted = [p for p in pays if got[p[0]][0] == "accepted"]
    assert all(got[p[0]][1] - p[3] >= 0 for p in accepted)


def test_chunked_running_sum_matches_one_window(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", "c"]), rng.randint(0, 9), rng.randint(0, 10 ** 6),
             None if rng.random() < 0.1 else rng.randint(-50, 50)) for _ in range(500)]
    df = spark.createDataFrame(rows, "k string, day int, t long, v long")
    order = [F.col("day"), F.col("t"), F.col("v")]
    got = ordering.chunked_running_sum(df, ["k"], F.col("day"), order, {"run": F.col("v")})
    w = Window.partitionBy("k").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("run", F.sum(F.coalesce("v", F.lit(0))).over(w))
    key = ["k", "day", "t", "v", "run"]
    assert sorted(map(tuple, got.select(key).collect()), key=str) == \
        sorted(map(tuple, want.select(key).collect()), key=str)


def test_global_positions_match_a_sort(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 30), str(rng.randint(0, 5)), str(i)) for i in range(300)]
    df = spark.createDataFrame(rows, "balance int, institution_id string, user_id string")
    order = [F.col("balance"), F.col("institution_id"), F.col("user_id")]
    got = ordering.rank_in_order(df.repartition(5), order).collect()
    want = sorted(rows)
    assert sorted((r.position, (r.balance, r.institution_id, r.user_id)) for r in got) == \
        [(i + 1, r) for i, r in enumerate(want)]


def test_exact_percentiles_are_nearest_rank(spark):
    rng = random.Random(11)
    rows = [(rng.choice(["x", "y"]), rng.randint(-3000, 90000)) for _ in range(997)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r.g: r for r in estimates.exact_percentiles(
        df, "g", "v", [50, 95, 99], F.floor(F.col("v") / 1000)).collect()}
    for g in ("x", "y"):
        vals = sorted(v for k, v in rows if k == g)
        for p in (50, 95, 99):
            rank = math.ceil(p * len(vals) / 100)
            assert got[g][f"p{p}"] == vals[rank - 1]


ID = st.text(alphabet=st.characters(blacklist_characters=",", blacklist_categories=("Cs",)),
             min_size=1, max_size=8)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ids=st.tuples(ID, ID, ID, ID),
       cents=st.integers(min_value=0, max_value=10 ** 17),
       micros=st.integers(min_value=0, max_value=4 * 10 ** 15))
def test_decode_inverts_encode(spark, ids, cents, micros):
    import datetime as dt
    amount = Decimal(cents) / 100
    sent = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)
    pay = spark.createDataFrame([(1, sent, *ids, amount)], PAYMENT)
    msg = messages.encode(pay).select(F.lit("central_topic").alias("topic"),
                                      F.lit(0).alias("record_partition"),
                                      F.lit(0).cast("bigint").alias("record_offset"),
                                      F.lit(sent).alias("record_time"),
                                      F.col("message").alias("value"))
    back = messages.decode(msg).first()
    assert back.reject_reason is None
    assert (back.sender_institution_id, back.sender_user_id, back.recipient_institution_id,
            back.recipient_user_id) == ids
    assert back.amount == amount and back.sent_at == sent


def small(name):
    path = data_dir(name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_sample_sizes_and_reproducibility(spark, folder):
    path = small(folder)
    s1 = batch.audit_sample(spark, path, seed=5)
    s2 = batch.audit_sample(spark, path, seed=5)
    s3 = batch.audit_sample(spark, path, seed=6)
    ids1 = sorted(r.payment_id for r in s1.collect())
    assert ids1 == sorted(r.payment_id for r in s2.collect())
    assert ids1 != sorted(r.payment_id for r in s3.collect())
    assert len(ids1) == len(set(ids1))
    valid = batch.payments.distinct_requests(batch.payments.valid_payments(
        batch._requests(spark, path)))
    pop = {r.sender_institution_id: r["count"] for r in
           valid.groupBy("sender_institution_id").count().collect()}
    drawn = {r.sender_institution_id: r["count"] for r in
             s1.groupBy("sender_institution_id").count().collect()}
    assert drawn == {b: max(1, math.ceil(n / 100)) for b, n in pop.items()}
    assert s1.join(valid, "payment_id", "left_anti").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_hold_their_bounds(spark, folder):
    path = small(folder)
    reqs = batch._requests(spark, path).filter(
        F.col("sender_institution_id").isNotNull() & F.col("sender_user_id").isNotNull())
    exact = {(r[0], r[1]): r[2] for r in reqs.groupBy(
        "sender_institution_id", F.to_date("sent_at")).agg(
        F.countDistinct("sender_user_id")).collect()}
    for r in batch.approx_active_senders(spark, path).collect():
        n = exact[(r.sender_institution_id, r.day)]
        assert abs(r.senders - n) <= 0.05 * n

    bals = batch.user_balances(spark, path).filter(
        F.col("institution_id").isNotNull() & F.col("balance").isNotNull()).collect()
    per_bank = {}
    for b in bals:
        per_bank.setdefault(b.institution_id, []).append(b.balance)
    for r in batch.approx_balance_quantiles(spark, path).collect():
        vals = per_bank[r.institution_id]
        n = len(vals)
        assert r.accounts == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            assert sum(x < v for x in vals) <= q * n + 0.01 * n
            assert sum(x <= v for x in vals) >= q * n - 0.01 * n

    raw = batch.tables.read_ledger_entries(spark, path).filter(
        F.col("note").startswith("Sent via HUB from ") & F.col("institution_id").isNotNull()
        & F.col("user_id").isNotNull())
    total = raw.count()
    counts = {(r[0], r[1]): r[2] for r in raw.groupBy("institution_id", "user_id").count().collect()}
    got = {(r.institution_id, r.user_id): r for r in batch.approx_heavy_recipients(spark, path).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * total} <= set(got)
    for k, r in got.items():
        assert counts[k] >= 0.009 * total
        assert abs(r.credits_estimate - counts[k]) <= 0.001 * total


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_replay_matches_brute_force(spark, folder):
    from tests.conftest import duck
    from ledgerflow.plans.batch_sql import PENDING, REQUESTS, TYPED, _with
    path = small(folder)
    con = duck(path)
    pend = con.execute(_with(TYPED, REQUESTS, PENDING) + """
        SELECT payment_id, sent_at, sender_institution_id, sender_user_id,
               recipient_institution_id, recipient_user_id, amount FROM pending""").fetchall()
    bal = {(r[0], r[1]): r[2] for r in con.execute(_with(TYPED, REQUESTS, PENDING) +
                                                   "SELECT * FROM sender_balance").fetchall()}
    want = {}
    for day in sorted({p[1].date() for p in pend}):
        todays = sorted((p for p in pend if p[1].date() == day),
                        key=lambda p: (p[2], p[3], p[1], p[0]))
        running, seqs, effects = {}, {}, []
        for pid, sent, sb, su, rb, ru, amount in todays:
            k = (sb, su)
            b = running[k] if k in running else bal.get(k)
            seqs[k] = seqs.get(k, 0) + 1
            if b is None:
                want[pid] = (day, seqs[k], None, "no_balance")
            elif b >= amount:
                want[pid] = (day, seqs[k], b, "accepted")
                b -= amount
                effects += [(k, -amount), ((rb, ru), amount)]
            else:
                want[pid] = (day, seqs[k], b, "insufficient_funds")
            running[k] = b
        for k, v in effects:
            bal[k] = v if bal.get(k) is None else bal[k] + v
    got = {r.payment_id: (r.day, r.seq, r.balance, r.status)
           for r in batch.daily_settlement_replay(spark, path).collect()}
    assert got == want


def test_audit_sample_is_the_k_smallest_keys_of_each_bank(spark):
    path = small("sf0.01")
    valid = batch.payments.distinct_requests(batch.payments.valid_payments(
        batch._requests(spark, path)))
    rows = valid.select("sender_institution_id", "payment_id",
                        F.xxhash64(F.lit(9), F.col("payment_id")).alias("k")).collect()
    per_bank = {}
    for r in rows:
        per_bank.setdefault(r.sender_institution_id, []).append((r.k % (1 << 64), r.payment_id))
    want = set()
    for keys in per_bank.values():
        keys.sort()
        want |= {pid for _, pid in keys[:max(1, math.ceil(len(keys) / 100))]}
    got = {r.payment_id for r in batch.audit_sample(spark, path, seed=9).collect()}
    assert got == want


def test_a_sender_is_judged_in_one_task_when_joins_change_at_run_time(spark, tmp_path):
    payments = spark.range(8_000, numPartitions=4).select(
        F.lit("1").alias("sender_institution_id"), (F.col("id") % 5).cast("string").alias("sender_user_id"),
        F.timestamp_seconds("id").alias("sent_at"), F.col("id").alias("payment_id"),
        F.lit(1).cast("long").alias("amount_cents"))
    payments.write.parquet(str(tmp_path / "payments"))
    payments = spark.read.parquet(str(tmp_path / "payments"))
    balances = payments.groupBy(*SENDER).agg(
        F.lit("100").alias("balance_cents"), F.min("amount_cents").alias("smallest"))
    # The join is planned as a sorted one; its small side is broadcast once its size is known.
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "100k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        judged = admission._fold(payments.join(balances, SENDER), None).collect()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert {r.payment_id for r in judged if r.status == admission.ACCEPTED} == set(range(500))
