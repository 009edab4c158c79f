"""Admission: judging payments against the sender's balance.

``check_funds`` judges every payment alone against one snapshot.  ``admit``
takes each sender's payments in (sent_at, payment_id) order, and an accepted
payment lowers the balance the next one meets, while a refused one does not:
with 100 available, 80, 50 and 20 give accepted, refused, accepted.  That is
not a running sum (a window sum would refuse the third), so in general it is
a sequential fold per sender.  Most of it is decided in parallel, exactly:

1. Amounts are never negative, so a sender's running total P only grows.
   Every payment with P <= opening balance is accepted (nothing before it was
   refused), and the first one past it is the first refusal.  P is computed
   as a running sum split by hour of ``sent_at`` (``chunked_running_sum``),
   so a hot sender is spread over many tasks.
2. After the first refusal the balance r can only fall.  If r is below every
   remaining amount of the sender, all of them are refused at r.
3. The remaining payments of most senders go through the fold:
   brought together and sorted by sender (Spark's external
   sorter, which spills), and folded by ``mapInPandas`` over the sorted Arrow
   batches with the sender's state carried from batch to batch, so memory
   per task is one batch however many payments a sender has.
4. A sender with more than ``FOLDED`` of them would hold up its task.  Its
   payments are decided in rounds that each spread over many tasks, and each
   round at least halves the balance's power of two (``_accepted_in_rounds``).

``admit_with_credits`` also takes money that comes in between the payments.  Balances then
rise as well as fall, so only the first step carries over: until the first refusal the
balance is still a running sum of everything before.  From there on an account's events
are folded in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ledgerflow.operators.ordering import chunked_running_sum
from ledgerflow.operators.payments import distinct_requests, reject_reason
from ledgerflow.schemas import ACCOUNT, SENDER, TOTAL
from ledgerflow.session import work_dir
from ledgerflow.udf import ship_by_value

ship_by_value(__name__)

ACCEPTED = "accepted"
INSUFFICIENT = "insufficient_funds"
NO_BALANCE = "no_balance"
CANCELLED = "cancelled"

#: Payments of one sender that a single task folds in order.
FOLDED = 1_000_000

_WALK_FIELDS = [
    T.StructField("consumed_cents", T.LongType()),
    T.StructField("status", T.StringType()),
]


def sender_balances(ledger: DataFrame) -> DataFrame:
    """Each account's balance keyed as a sender (NULL amounts skipped)."""
    return (ledger.groupBy(*ACCOUNT).agg(F.sum("net_change").alias("balance"))
            .withColumnRenamed("institution_id", "sender_institution_id")
            .withColumnRenamed("user_id", "sender_user_id"))


def _with_balance(pending: DataFrame, ledger: DataFrame | None,
                  balances: DataFrame | None = None) -> DataFrame:
    if balances is None:
        balances = sender_balances(ledger)
    # Left join on the exact sender key.  The pending side may be skewed toward a
    # hot sender; the balance side has one row per account, so adaptive execution
    # can split the skewed partition or broadcast a small balance side on its
    # measured size.
    return pending.join(balances.select(*SENDER, "balance"), SENDER, "left")


def check_funds(pending: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each payment alone against the snapshot; equality accepts."""
    joined = _with_balance(pending, ledger)
    status = (F.when(F.col("balance").isNull(), F.lit(NO_BALANCE))
              .when(F.col("balance") < F.col("amount"), F.lit(INSUFFICIENT))
              .otherwise(F.lit(ACCEPTED)))
    return joined.select("payment_id", *SENDER, "amount",
                         F.col("balance").cast(TOTAL).alias("balance"),
                         status.alias("status"))


def _walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold over one partition's rows, sorted by sender then (sent_at, payment_id).

    ``balance_cents`` of a sender's first row is its starting balance in whole
    cents (exact text, read into a Python int, so it cannot overflow).  State
    carried across batches: the current sender, its starting balance and the
    cents consumed by acceptances so far.
    """
    key = None
    start = None
    consumed = 0
    for pdf in batches:
        n = len(pdf)
        if n == 0:
            continue
        inst = pdf["sender_institution_id"].tolist()
        user = pdf["sender_user_id"].tolist()
        amounts = pdf["amount_cents"].tolist()
        balances = pdf["balance_cents"].tolist()
        used = [0] * n
        status = [None] * n
        for i in range(n):
            k = (inst[i], user[i])
            if k != key:
                key = k
                b = balances[i]
                start = None if b is None else int(b)
                consumed = 0
            used[i] = consumed
            if start is None:
                status[i] = NO_BALANCE
            elif start - consumed >= amounts[i]:
                status[i] = ACCEPTED
                consumed += amounts[i]
            else:
                status[i] = INSUFFICIENT
        yield pdf.assign(consumed_cents=used, status=status)


def _in_turn(rows: DataFrame, *order: str) -> DataFrame:
    """Each sender's rows in one task and in ``order``, as a fold over them needs.

    Numbering the rows makes that a requirement of the plan.  A mere ``repartition`` is a wish:
    after a join by sender it is left out, and the join may then be changed to one that
    leaves a sender's rows in several tasks, each of which would start with its whole balance.
    """
    turn = F.row_number().over(Window.partitionBy(*SENDER).orderBy(*order))
    return rows.withColumn("_turn", turn).sortWithinPartitions(*SENDER, *order)


def _fold(rows: DataFrame, partitions: int | None) -> DataFrame:
    """The sequential fold over ``rows`` (sender keys, sent_at, payment_id,
    amount_cents, balance_cents as the sender's starting balance, ...).

    Without ``partitions`` adaptive execution sizes the shuffle by the data."""
    spread = rows if partitions is None else rows.repartition(partitions, *SENDER)
    ordered = _in_turn(spread, "sent_at", "payment_id")
    return ordered.mapInPandas(_walk, T.StructType(ordered.schema.fields + _WALK_FIELDS))


def _accepted_in_rounds(rest: DataFrame) -> DataFrame:
    """Sender and ``seq`` of the payments in ``rest`` that the balance ``_r`` covers in turn.

    With a balance of at least 2^k and less than 2^(k+1) cents, every amount below 2^k
    is accepted as long as the balance stays at 2^k or more, and the first larger amount
    that fits takes it below.  A running sum of the small amounts therefore decides all
    payments up to the one that takes the balance below 2^k; the next round goes on
    after it.  Amounts above the balance never fit again and leave.  There are no more
    rounds than the balance has bits, and ``_slice`` spreads each over many tasks.
    """
    spark, folder = rest.sparkSession, work_dir(rest.sparkSession, "admission-rounds")
    rows = rest.select(*SENDER, "seq", "_slice",
                       (F.col("amount") * 100).cast("bigint").alias("_amount"),
                       (F.col("_r") * 100).cast("bigint").alias("_left"))
    small = (F.col("_amount") < F.col("_level")) | (F.col("_amount") == 0)
    for number in count():
        open_rows = rows.filter("_amount <= _left").withColumn("_level", F.expr(
            "if(_left = 0, 0L, shiftleft(1L, length(bin(_left)) - 1))"))
        summed = chunked_running_sum(
            open_rows.withColumn("_small", small), SENDER, F.col("_slice"), [F.col("seq")],
            {"_sum": F.when(F.col("_small"), F.col("_amount")).cast("decimal(20,0)")})
        met = F.col("_left") - F.col("_sum") + F.when(
            F.col("_small"), F.col("_amount")).otherwise(F.lit(0))
        after = F.col("_met") - F.col("_amount")
        (summed.withColumn("_met", met)
         .withColumn("_ends", F.when(F.col("_small"), after < F.col("_level"))
                     .otherwise(after >= 0))
         .select(*SENDER, "seq", "_slice", "_amount", "_small", "_ends", after.alias("_after"))
         .write.parquet(f"{folder}/rows/{number}"))
        stored = spark.read.parquet(f"{folder}/rows/{number}")
        if stored.isEmpty():
            return spark.read.parquet(f"{folder}/accepted").select(*SENDER, "seq")
        ends = stored.filter("_ends").groupBy(*SENDER).agg(
            F.min("seq").alias("_end"),
            F.min_by("_after", "seq").cast("bigint").alias("_left"))
        judged = stored.join(ends, SENDER, "left")
        (judged.filter("seq = _end or _small and (_end is null or seq < _end)")
         .select(*SENDER, "seq").write.parquet(f"{folder}/accepted/round={number}"))
        rows = judged.filter("seq > _end").select(*SENDER, "seq", "_slice", "_amount", "_left")


def _judge_in_rounds(rest: DataFrame, cols: list[str]) -> DataFrame:
    """Status and balance met of senders with very many payments."""
    accepted = _accepted_in_rounds(rest).withColumn("_ok", F.lit(True))
    spent = F.when(F.col("_ok"), F.col("amount")).otherwise(F.lit(0))
    judged = chunked_running_sum(rest.join(accepted, [*SENDER, "seq"], "left"), SENDER,
                                 F.col("_slice"), [F.col("seq")], {"_spent": spent})
    return judged.select(
        *cols, "seq", (F.col("_r") - F.col("_spent") + spent).cast(TOTAL).alias("balance"),
        F.when(F.col("_ok"), F.lit(ACCEPTED)).otherwise(F.lit(INSUFFICIENT)).alias("status"))


def admit(pending: DataFrame, ledger: DataFrame | None, partitions: int | None = None,
          balances: DataFrame | None = None,
          chunk: F.Column | None = None, folded: int = FOLDED) -> DataFrame:
    """Ordered admission of ``pending`` (distinct, valid, not cancelled) payments.

    Amounts must be non-negative, as validation guarantees; the parallel
    prefix rule depends on running totals that never fall.
    Returns the pending columns plus ``seq``, ``balance`` (the running balance
    the payment met, NULL for ``no_balance``) and ``status``.  Credits of the
    same batch are not spendable.  ``balances`` (sender keys and ``balance``)
    may be given instead of a ledger; ``chunk`` (default: the hour of
    ``sent_at``) splits each sender's running totals across tasks.  Senders with more
    than ``folded`` payments left after their first refusal are decided in rounds.  The
    payments with their running totals are stored once, since several steps read them.
    """
    if chunk is None:
        chunk = F.date_trunc("hour", F.col("sent_at"))
    cols = pending.columns
    if balances is None:
        balances = sender_balances(ledger)
    ranked = chunked_running_sum(
        pending, SENDER, chunk, [F.col("sent_at"), F.col("payment_id")],
        {"seq": F.lit(1), "_total": F.col("amount")},
        per_key=balances.select(*SENDER, "balance")).withColumn("_slice", chunk)
    stored = f"{work_dir(pending.sparkSession, 'admission')}/ranked"
    ranked.write.parquet(stored)
    ranked = pending.sparkSession.read.schema(ranked.schema).parquet(stored)
    ranked = ranked.withColumn("_before", F.col("_total") - F.col("amount"))
    covered = F.col("_total") <= F.col("balance")
    in_tail = F.col("balance").isNotNull() & ~covered

    # The tail: from each sender's first refusal on.  _r is the balance left then,
    # _min the smallest amount still to come.
    reach = ranked.filter(in_tail).groupBy(*SENDER).agg(
        (F.max("balance") - F.min("_before")).alias("_r"), F.min("amount").alias("_min"),
        F.count(F.lit(1)).alias("_n"))
    judged = ranked.filter(in_tail).join(reach, SENDER)
    undecided = F.col("_r") >= F.col("_min")
    # Nothing before the tail depends on it, so those payments are not joined.
    status = F.when(F.col("balance").isNull(), F.lit(NO_BALANCE)).otherwise(F.lit(ACCEPTED))
    decided = ranked.filter(~in_tail).select(
        *cols, "seq", (F.col("balance") - F.col("_before")).cast(TOTAL).alias("balance"),
        status.alias("status")).unionByName(judged.filter(~undecided).select(
            *cols, "seq", F.col("_r").cast(TOTAL).alias("balance"),
            F.lit(INSUFFICIENT).alias("status")))

    carry = [c for c in cols if c != "amount"]
    rest = judged.filter(undecided & (F.col("_n") <= folded)).select(
        *carry, "seq",
        (F.col("amount") * 100).cast("bigint").alias("amount_cents"),
        (F.col("_r") * 100).cast("decimal(38,0)").cast("string").alias("balance_cents"))
    in_turn = _fold(rest, partitions)
    left = ((F.col("balance_cents").cast("decimal(38,0)") - F.col("consumed_cents")) / 100)
    walked = in_turn.select(
        *carry, (F.col("amount_cents") / 100).cast("decimal(18,2)").alias("amount"),
        "seq", left.cast(TOTAL).alias("balance"), "status").select(
        *cols, "seq", "balance", "status")
    parts = decided.unionByName(walked)
    if not reach.filter((F.col("_r") >= F.col("_min")) & (F.col("_n") > folded)).isEmpty():
        parts = parts.unionByName(_judge_in_rounds(
            judged.filter(undecided & (F.col("_n") > folded)), cols))
    return parts.withColumn("seq", F.col("seq").cast("bigint"))


def _walk_with_credits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold over one partition's events, sorted by account and place.

    ``start_cents`` of an account's first event is the balance it meets.  Credits have no
    payment and only raise the balance.
    """
    key, balance = None, 0
    for events in batches:
        met, accepted = [], []
        for bank, user, start, cents, pays in zip(
                events["sender_institution_id"], events["sender_user_id"], events["start_cents"],
                events["_cents"], events["_pays"], strict=True):
            if (bank, user) != key:
                key, balance = (bank, user), int(start)
            fits = bool(pays) and balance >= cents
            met.append(str(balance))
            accepted.append(fits)
            balance += -int(cents) if fits else 0 if pays else int(cents)
        out = events.assign(met_cents=met, accepted=accepted)
        yield out[out["_pays"]]


def admit_with_credits(pending: DataFrame, credits: DataFrame, balances: DataFrame,
                       chunk_unit: str = "hour") -> DataFrame:
    """Ordered admission where money that comes in can be spent at once.

    ``pending`` has distinct, valid payments, ``balances`` the sender keys and ``balance``,
    ``credits`` the same keys (of the account credited), ``credited_at`` and ``amount``.  An
    account's credits and payments take effect in the order of their times; at equal times
    credits come first, then payments by payment_id.  Credits may be negative.  Accepted
    payments credit nobody here.  Returns the pending columns plus ``seq`` (place among the
    sender's payments), ``balance`` (what the payment met; NULL, with ``no_balance``, as long
    as neither the opening balance nor a credit gives one) and ``status``.

    Everything up to an account's first refusal is decided by running sums that are split by
    ``chunk_unit`` of time.  What follows is sorted by Spark and folded batch by batch, so a
    task's memory does not grow with an account.
    """
    spark, cols = pending.sparkSession, pending.columns
    money = credits.where("amount IS NOT NULL").select(
        *SENDER, F.col("credited_at").alias("_at"), (F.col("amount") * 100).cast("long")
        .alias("_cents"), F.lit(False).alias("_pays"))
    events = pending.select(
        *SENDER, F.col("sent_at").alias("_at"), (F.col("amount") * 100).cast("long")
        .alias("_cents"), F.lit(True).alias("_pays"), F.col("payment_id").alias("_id"),
        F.struct(*cols).alias("_row")).unionByName(money, allowMissingColumns=True)
    known_from = money.groupBy(*SENDER).agg(F.min("_at").alias("_first_credit"))
    opening = balances.select(*SENDER, (F.col("balance") * 100).cast("decimal(38,0)").alias("_opening"))
    known = F.coalesce(F.col("_opening").isNotNull() | (F.col("_at") >= F.col("_first_credit")),
                       F.lit(False))
    events = (events.join(opening, SENDER, "left").join(known_from, SENDER, "left")
              .withColumn("_known", known).drop("_first_credit"))
    effect = F.when(~F.col("_pays"), F.col("_cents")).when(F.col("_known"), -F.col("_cents"))
    chunk = F.date_trunc(chunk_unit, F.col("_at"))
    placed = chunked_running_sum(
        events, SENDER, chunk, [F.col("_at"), F.col("_pays"), F.col("_id")],
        {"_place": F.lit(1), "seq": F.col("_pays").cast("int"),
         "_total": effect.cast("decimal(38,0)")})
    left = F.coalesce("_opening", F.lit(0)) + F.col("_total")
    stored = f"{work_dir(spark, 'admission-credits')}/placed"
    placed.withColumn("_left", left.cast("decimal(38,0)")).drop("_opening", "_total").write.parquet(stored)
    placed = spark.read.parquet(stored)

    refused = placed.where("_pays AND _known AND _left < 0").groupBy(*SENDER).agg(
        F.min("_place").alias("_stop"),
        F.min_by(F.col("_left") + F.col("_cents"), "_place").cast("string").alias("start_cents"))
    judged = placed.join(refused, SENDER, "left")

    def decided(rows: DataFrame, met: F.Column, status: F.Column) -> DataFrame:
        return rows.select("_row.*", F.col("seq").cast("bigint").alias("seq"),
                           (met / 100).cast(TOTAL).alias("balance"), status.alias("status"))

    before = decided(
        judged.where("_pays AND (_stop IS NULL OR _place < _stop)"),
        F.when(F.col("_known"), F.col("_left") + F.col("_cents")),
        F.when(F.col("_known"), F.lit(ACCEPTED)).otherwise(F.lit(NO_BALANCE)))
    rest = judged.where("_place >= _stop").select(
        *SENDER, "_place", "_cents", "_pays", "start_cents", "seq", F.col("_row.payment_id").alias("_id"))
    rest = _in_turn(rest, "_place")
    walked = (rest.mapInPandas(
        _walk_with_credits, T.StructType([*rest.schema.fields,
                                          T.StructField("met_cents", T.StringType()),
                                          T.StructField("accepted", T.BooleanType())]))
        .select(F.col("_id").alias("payment_id"), "met_cents", "accepted"))
    after = decided(
        judged.where("_pays AND _place >= _stop").withColumn("payment_id", F.col("_row.payment_id"))
        .join(walked, "payment_id"), F.col("met_cents").cast("decimal(38,0)"),
        F.when(F.col("accepted"), F.lit(ACCEPTED)).otherwise(F.lit(INSUFFICIENT)))
    return before.unionByName(after)


def decide(requests: DataFrame, cancellations: DataFrame, ledger: DataFrame,
           partitions: int | None = None) -> DataFrame:
    """The status of every distinct payment_id of a batch, and the balance it met.

    First that applies: the validation reason, ``cancelled``, then ordered
    admission (``no_balance``, ``accepted``, ``insufficient_funds``).
    Returns ``payment_id, status, balance`` plus the request's columns and seq.
    """
    distinct = distinct_requests(requests)
    cancelled_ids = cancellations.select("payment_id").distinct().withColumn(
        "_cancelled", F.lit(True))
    flagged = (distinct.withColumn("_reason", reject_reason())
               .join(cancelled_ids, "payment_id", "left")
               .withColumn("_pre", F.coalesce(F.col("_reason"),
                                              F.when(F.col("_cancelled"), F.lit(CANCELLED))))
               .drop("_reason", "_cancelled"))
    pending = flagged.filter(F.col("_pre").isNull()).drop("_pre")
    judged = admit(pending, ledger, partitions)
    stopped = (flagged.filter(F.col("_pre").isNotNull())
               .withColumn("seq", F.lit(None).cast("bigint"))
               .withColumn("balance", F.lit(None).cast(TOTAL))
               .withColumnRenamed("_pre", "status"))
    return judged.unionByName(stopped)
