"""What fraud and liquidity desks ask of the ledger: payment histories, money that only
passes through, and banks that depend on another one.

Sliding windows are written as running sums: a payment adds its amount when it is made and
takes it off again when it leaves the window.  The sums are made for spans of two days, each
of which also gets the payments of the day before it, so a busy account is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.functions import starts_with, utc_day
from ledgerflow.operators.audit import payment_sides
from ledgerflow.operators.ledger import credit_prefix
from ledgerflow.operators.ordering import chunked_running_sum
from ledgerflow.operators.payments import distinct_requests, valid_payments
from ledgerflow.operators.reports import per_second_running
from ledgerflow.schemas import ACCOUNT, MONEY, PAYMENT_IDS, RECIPIENT, SENDER, TOTAL
from ledgerflow.session import work_dir

HOUR, DAY = 3_600_000_000, 86_400_000_000  # microseconds
SPAN = 2 * DAY


def _stored(rows: DataFrame, path: str) -> DataFrame:
    """The rows written to ``path`` and read back, so that all readers see the same ones."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _span(micros: Column) -> Column:
    return F.floor(micros / F.lit(SPAN))


def _by_span(payments: DataFrame, side: list[str], *columns: str) -> DataFrame:
    """Payments dealt out by account and span: each to its own span, and also to the next one
    if that begins within a day.  ``asks`` tells which are requests of the span itself."""
    at = F.col("at")
    spans = payments.select(*side, *columns, "at", "payment_id", F.explode(
        F.sequence(_span(at), _span(at + DAY))).alias("span"))
    return spans.withColumn("asks", F.col("payment_id").isNotNull() & (F.col("span") == _span(at))) \
        .repartition(*side, "span")


def _seen(dealt: DataFrame, side: list[str], changes: list[dict[str, Column]],
          **seen: Column) -> DataFrame:
    """What each request sees of the ``changes`` made before it on its ``side``.

    Every payment makes all changes, each a time ``at`` and what it adds.  A request comes
    before all changes of its own time, so that it sees earlier ones only.
    """
    def row(change: dict[str, Column], payment_id: Column) -> Column:
        return F.struct(payment_id.alias("payment_id"), *[v.alias(k) for k, v in change.items()])

    made = F.array(*[row(c, F.lit(None).cast("long")) for c in changes])
    empty = {k: F.lit(None) for k in changes[0]} | {"at": F.col("at")}
    asked = F.array(row(empty, F.col("payment_id")))
    rows = dealt.select(*side, "span", F.inline(
        F.when(F.col("asks"), F.concat(made, asked)).otherwise(made)))
    so_far = Window.partitionBy(*side, "span").orderBy("at", F.col("payment_id").isNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return rows.select(*side, "span", "payment_id", *[v.over(so_far).alias(k) for k, v in seen.items()]) \
        .where("payment_id IS NOT NULL")


def payment_features(requests: DataFrame, ledger: DataFrame, network: str = "HUB") -> DataFrame:
    """For each valid request, what its sender and recipient had done before it was sent.

    Payments are the ledger's hub debits and the valid requests themselves, each payment id
    once.  Only those made before ``sent_at`` count, so nothing later changes a row.

    * ``sender_payments_hour``, ``sender_amount_day``: the sender's payments within an hour,
      and their total within a day;
    * ``sender_largest``: its largest amount so far, NULL if it has not paid before;
    * ``known_recipient``: whether it has paid this recipient before;
    * ``recipient_senders_day``: accounts that paid the recipient within a day.  An account
      counts from its payment until a day later or its next payment, which counts from then.
    """
    debits = payment_sides(ledger, network).where("is_debit").select(
        F.lit(None).cast("long").alias("payment_id"), *PAYMENT_IDS, "amount",
        (F.col("sent_second") * 1_000_000).alias("at"))
    sent = distinct_requests(valid_payments(requests)).select(
        "payment_id", *PAYMENT_IDS, "amount", F.unix_micros("sent_at").alias("at"))
    # Read several times below, so notes are split only once.
    payments = _stored(debits.unionByName(sent),
                       f"{work_dir(ledger.sparkSession, 'payment-features')}/payments")
    at, amount, none = F.col("at"), F.col("amount"), F.lit(None)

    sending = _seen(
        _by_span(payments, SENDER, "amount"), SENDER,
        [{"at": at, "hour": F.lit(1), "day": amount.cast(TOTAL), "largest": amount},
         {"at": at + HOUR, "hour": F.lit(-1), "day": none, "largest": none},
         {"at": at + DAY, "hour": none, "day": -amount.cast(TOTAL), "largest": none}],
        sender_payments_hour=F.sum("hour"), sender_amount_day=F.sum("day"), _largest=F.max("largest"))
    earlier = Window.partitionBy(*SENDER).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    largest = payments.groupBy(*SENDER, _span(at).alias("span")).agg(
        F.max("amount").alias("_most")).select(
        *SENDER, "span", F.max("_most").over(earlier).alias("_before"))
    sending = sending.join(largest, [*SENDER, "span"]).withColumn(
        "sender_largest", F.greatest("_largest", "_before"))

    pair = Window.partitionBy(*RECIPIENT, "span", *SENDER).orderBy("at")
    receiving = _seen(
        _by_span(payments, RECIPIENT, *SENDER).withColumn("next", F.lead("at").over(pair)), RECIPIENT,
        [{"at": at, "senders": F.lit(1)}, {"at": F.least(at + DAY, "next"), "senders": F.lit(-1)}],
        recipient_senders_day=F.sum("senders"))

    first = payments.groupBy(*PAYMENT_IDS).agg(F.min("at").alias("first"))
    known = payments.where("payment_id IS NOT NULL").join(first, PAYMENT_IDS).select(
        "payment_id", (F.col("first") < at).alias("known_recipient"))

    features = {"sender_payments_hour": "long", "sender_amount_day": TOTAL, "sender_largest": MONEY,
                "known_recipient": "boolean", "recipient_senders_day": "long"}
    seen = sending.select("payment_id", *list(features)[:3])
    for more in (known, receiving.select("payment_id", "recipient_senders_day")):
        seen = seen.join(more, "payment_id")
    return seen.select("payment_id", *[
        (F.col(k) if k in ("sender_largest", "known_recipient") else F.coalesce(k, F.lit(0)))
        .cast(kind).alias(k) for k, kind in features.items()])


#: Parts into which the money of a busy account is cut, and the entries that make it busy.
PARTS, BUSY = 64, 100_000


def pass_through_accounts(ledger: DataFrame, within: int = 86_400, busy: int = BUSY) -> DataFrame:
    """How soon the money that each account receives leaves it again, first in, first out.

    The n-th cent paid out is the n-th cent received.  Laid end to end, the entries of either
    direction cut an account's money into stretches that came in together and left together;
    a stretch stays from the one time to the other.  Money paid out before it came in has no
    stay.  ``passed_on`` is what stayed for at most ``within`` seconds.  Accounts that
    received nothing are left out.

    Accounts with more than ``busy`` seconds of entries are cut at quantiles of their money
    into parts that are worked on separately.
    """
    folder = work_dir(ledger.sparkSession, "pass-through")
    entries = ledger.where("net_change != 0").dropna(subset=[*ACCOUNT, "posted_at"])
    seconds = entries.groupBy(*ACCOUNT, (F.col("net_change") > 0).alias("is_in"),
                              F.unix_seconds("posted_at").alias("at")).agg(
        F.sum(F.abs("net_change")).cast(TOTAL).alias("money"))
    ends = chunked_running_sum(seconds, [*ACCOUNT, "is_in"], F.floor(F.col("at") / 86_400),
                               [F.col("at")], {"end": F.col("money")}).withColumn(
        "end", F.col("end").cast(TOTAL))
    # The cuts are estimates that may differ when made again, so both are stored.
    ends = _stored(ends, f"{folder}/ends")
    cuts = ends.groupBy(*ACCOUNT).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("end", [i / PARTS for i in range(1, PARTS)], 1_000).alias("_cuts"))
    cuts = _stored(cuts.where(F.col("_n") > busy).drop("_n"), f"{folder}/cuts")
    parted = ends.join(cuts, ACCOUNT, "left").withColumn("part", F.coalesce(
        F.size(F.filter("_cuts", lambda cut: cut < F.col("end"))), F.lit(0))).drop("_cuts")

    # What a part needs of its neighbours: where the money before it ends, and which entries
    # the money at its own end belongs to.
    came, left = F.when(F.col("is_in"), F.col("at")), F.when(~F.col("is_in"), F.col("at"))
    parts = Window.partitionBy(*ACCOUNT).orderBy("part")
    later = Window.partitionBy(*ACCOUNT).orderBy(F.desc("part")).rowsBetween(
        Window.unboundedPreceding, -1)
    edges = parted.groupBy(*ACCOUNT, "part").agg(
        F.max("end").alias("_end"), F.min(came).alias("_came"), F.min(left).alias("_left")).select(
        *ACCOUNT, "part", F.coalesce(F.lag("_end").over(parts), F.lit(0)).alias("_start"),
        F.last("_came", True).over(later).alias("_next_came"),
        F.last("_left", True).over(later).alias("_next_left"))
    part = Window.partitionBy(*ACCOUNT, "part")
    up, down = part.orderBy("end", "is_in"), part.orderBy(F.desc("end"), F.desc("is_in"))
    onward = down.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = parted.repartition(*ACCOUNT, "part").select(
        "*", F.lag("end").over(up).alias("_before"), F.last(came, True).over(onward).alias("came"),
        F.last(left, True).over(onward).alias("left")).join(edges, [*ACCOUNT, "part"])
    length = F.col("end") - F.coalesce("_before", "_start")
    stay = F.coalesce("left", "_next_left") - F.coalesce("came", "_next_came")
    # Where both directions end at the same cent, the second stretch is empty and has no stay.
    stayed = stretches.withColumn("length", length.cast(TOTAL)).withColumn(
        "stay", F.when((stay >= 0) & (F.col("length") > 0), stay).cast("decimal(12,0)"))

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast(TOTAL)

    weighted = F.sum(F.col("length") * F.col("stay")).cast("double")
    out = stayed.groupBy(*ACCOUNT).agg(
        total(F.when(F.col("is_in"), F.col("money"))).alias("received"),
        total(F.when(~F.col("is_in"), F.col("money"))).alias("paid_out"),
        total(F.when(F.col("stay") <= within, F.col("length"))).alias("passed_on"),
        (weighted / F.sum(F.when(F.col("stay").isNotNull(), F.col("length"))).cast("double"))
        .alias("mean_stay_seconds"))
    return out.where("received > 0").select(
        *ACCOUNT, "received", "paid_out", "passed_on",
        (F.col("passed_on").cast("double") / F.col("received").cast("double")).alias("passed_share"),
        "mean_stay_seconds")


def bank_failure_stress(ledger: DataFrame, network: str = "HUB") -> DataFrame:
    """Each bank's lowest liquidity of a day, had another bank's payments not arrived that day.

    One row for each bank that fails, day, and other bank that misses a credit; ``runs_short``
    tells whether that alone takes it below zero.  A failed bank is looked at for one day at
    a time: earlier days, and what others pay to it, stay as they were.

    Entries are first summed by second.  While no missing credit is negative, what is missing
    only grows, so the lowest stressed liquidity follows from the lowest actual one from each
    missing credit on.  A day is cut where a negative credit is missing, and each part looked
    at in this way.  The work grows with the credits, not with the banks that may fail.
    """
    dated = ledger.where("institution_id IS NOT NULL AND posted_at IS NOT NULL")
    seconds = per_second_running(dated, ["institution_id"]).select(
        "institution_id", utc_day("second").alias("day"), "second", "running")
    prefix = credit_prefix(network)
    rest = F.substr("note", F.lit(len(prefix) + 1))
    failed = F.substring_index(rest, " -- ", 1)
    missing = (dated.where(starts_with("note", prefix) & rest.contains(" -- "))
               .where(failed != F.col("institution_id"))
               .groupBy("institution_id", F.date_trunc("second", "posted_at").alias("second"),
                        failed.alias("failed"))
               .agg(F.coalesce(F.sum("net_change"), F.lit(0)).alias("missing")))
    # Both lists are as long as the number of banks at most.
    by_second = missing.groupBy("institution_id", "second").agg(
        F.map_from_entries(F.collect_list(F.struct("failed", "missing"))).alias("_missing"))
    by_day = missing.groupBy("institution_id", utc_day("second").alias("day")).agg(
        F.collect_set("failed").alias("_failed"))
    key = ["failed_institution_id", "institution_id", "day"]
    day = Window.partitionBy("institution_id", "day").orderBy("second")
    onward = Window.partitionBy("institution_id", "day", "_part").orderBy(F.desc("second"))
    # Each bank's day is spread out where it is worked on, and not shuffled again.
    parts = (seconds.join(by_second, ["institution_id", "second"], "left")
             .join(by_day, ["institution_id", "day"]).repartition("institution_id", "day")
             .withColumn("_cut", (F.row_number().over(day) == 1) | F.coalesce(
                 F.exists(F.map_values("_missing"), lambda m: m < 0), F.lit(False)))
             .withColumn("_part", F.count(F.when(F.col("_cut"), 1)).over(day))
             .withColumn("low", F.min("running").over(onward)))
    # A part begins with a row for each failed bank; after that only missing credits count.
    stressed = (parts.withColumn("failed_institution_id", F.explode(
                    F.when(F.col("_cut"), F.col("_failed")).otherwise(F.map_keys("_missing"))))
                .withColumn("missing", F.try_element_at("_missing", "failed_institution_id"))
                .withColumn("stressed", F.col("low") - F.coalesce(
                    F.sum("missing").over(Window.partitionBy(*key).orderBy("second")), F.lit(0))))
    return stressed.groupBy(*key).agg(
        F.sum("missing").cast(TOTAL).alias("missing"), F.min("low").cast(TOTAL).alias("low_actual"),
        F.min("stressed").cast(TOTAL).alias("low_stressed")).select(
        "failed_institution_id", "day", "institution_id", "missing", "low_actual", "low_stressed",
        ((F.col("low_stressed") < 0) & (F.col("low_actual") >= 0)).alias("runs_short"))
