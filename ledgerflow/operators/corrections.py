"""Corrections of a ledger in which one side of a payment is missing or posted twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import starts_with
from ledgerflow.operators.audit import PAYMENT_KEY, payment_sides
from ledgerflow.schemas import MONEY, TOTAL

#: Begins the note of every correcting entry; the kind and the payment's key follow.
NOTE = "correction "
POST_DEBIT, POST_CREDIT, REVERSE_CREDIT = "post_debit", "post_credit", "reverse_credit"


def _unit(correction: Column, amount: Column) -> Column:
    """What one correcting entry adds to the account."""
    return F.when(correction == POST_CREDIT, amount).otherwise(-amount)


def _needed(ledger: DataFrame, network: str) -> DataFrame:
    """(note, entries) for each payment key and correction that the hub entries call for."""
    note = F.when(~F.col("is_debit"), F.col("note"))
    keys = payment_sides(ledger, network).groupBy(*PAYMENT_KEY).agg(
        F.count(F.when(F.col("is_debit"), F.lit(1))).alias("debits"),
        F.count(note).alias("credits"), F.countDistinct(note).alias("payments"))
    # Credits with equal notes are one payment.
    due = F.greatest("debits", "payments")
    made = F.array(*[F.struct(F.lit(kind).alias("kind"), entries.alias("entries")) for kind, entries in (
        (POST_DEBIT, due - F.col("debits")), (POST_CREDIT, due - F.col("credits")),
        (REVERSE_CREDIT, F.col("credits") - due))])
    key = F.to_json(F.array(*[F.col(k).cast("string") for k in PAYMENT_KEY]))
    return (keys.where("debits != credits").select(key.alias("key"), F.explode(made).alias("made"))
            .where("made.entries > 0")
            .select(F.concat(F.lit(NOTE), "made.kind", F.lit(" "), "key").alias("note"), "made.entries"))


def _described(rows: DataFrame) -> DataFrame:
    """Reads kind and payment key back from the note."""
    text = F.substr("note", F.lit(len(NOTE) + 1))
    key = F.from_json(F.substr(text, F.instr(text, " ") + F.lit(1)), "array<string>")
    rows = rows.withColumn("_key", key).withColumn("correction", F.substring_index(text, " ", 1))
    rows = rows.withColumns({name: F.get("_key", i) for i, name in enumerate(PAYMENT_KEY)})
    return rows.withColumns({"amount": F.col("amount").cast(MONEY),
                             "sent_second": F.col("sent_second").cast("long")}).drop("_key")


def corrections(ledger: DataFrame, network: str = "HUB") -> DataFrame:
    """What has to be posted so that both sides of every payment are there once.

    One row per payment key and kind: ``post_debit`` and ``post_credit`` add a missing side,
    ``reverse_credit`` takes back a credit that was posted again.  Returns the key,
    correction, institution_id and user_id (the account corrected), entries (how many),
    net_change (their sum) and note, which names kind and key.

    Correcting entries that the ledger already holds are set off by their notes, so after a
    correction nothing is left to do.  If a side arrives after all that a correction stands
    for, that correction is taken back: its row has the opposite sign.
    """
    posted = _described(ledger.where(starts_with("note", NOTE)).select("note", "net_change"))
    again = F.when(F.col("net_change") == _unit(F.col("correction"), F.col("amount")), F.lit(-1))
    rows = _needed(ledger, network).unionByName(
        posted.select("note", again.otherwise(F.lit(1)).cast("long").alias("entries")))
    left = _described(rows.groupBy("note").agg(F.sum("entries").alias("_left")).where("_left != 0"))
    debit = F.col("correction") == POST_DEBIT
    return left.where("_left > 0 OR amount != 0").select(
        *PAYMENT_KEY, "correction",
        *[F.when(debit, F.col(f"sender_{c}")).otherwise(F.col(f"recipient_{c}")).alias(c)
          for c in ("institution_id", "user_id")],
        F.abs("_left").alias("entries"),
        (F.col("_left") * _unit(F.col("correction"), F.col("amount"))).cast(TOTAL).alias("net_change"),
        "note")


def correcting_entries(rows: DataFrame) -> DataFrame:
    """The ledger entries of ``corrections``, dated by the current time."""
    return rows.withColumn("_n", F.explode(F.sequence(F.lit(1).cast("long"), "entries"))).select(
        "institution_id", "user_id", (F.col("net_change") / F.col("entries")).cast(MONEY)
        .alias("net_change"), F.date_trunc("second", F.current_timestamp()).alias("posted_at"), "note")
