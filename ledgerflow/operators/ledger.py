"""Ledger entries: typing raw rows, shaping debits and credits, posting.

A ledger is append-only; an entry is ``(institution_id, user_id, net_change,
posted_at, note)`` and a balance is always a sum of entries.  Debits are
written by the sending bank and dated by the send time; credits are written
by the receiving bank and dated by the time the message reached its topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import (epoch_text, epoch_timestamp, parse_cents,
                                   parse_whole_dollars)
from ledgerflow.schemas import LEDGER

LEDGER_COLUMNS = [f.name for f in LEDGER.fields]
NETWORK = "HUB"
OPENING_NOTE = "opening balance"


def debit_prefix(network: str = NETWORK) -> str:
    return f"sent via {network} to "


def credit_prefix(network: str = NETWORK) -> str:
    return f"Sent via {network} from "


def normalize(raw: DataFrame, whole_dollars: bool = False) -> DataFrame:
    """Type raw ledger rows: amount text to exact cents, epoch seconds to a timestamp.

    With ``whole_dollars`` each amount is truncated toward zero to an INT, as
    legacy balance monitors counted.  Ids and notes keep their text.
    """
    amount = parse_whole_dollars("net_change") if whole_dollars else parse_cents("net_change")
    return raw.select(
        "institution_id", "user_id", amount.alias("net_change"),
        epoch_timestamp("posted_epoch").alias("posted_at"), "note")


def debit_entries(accepted: DataFrame, network: str = NETWORK,
                  keep_payment_id: bool = True) -> DataFrame:
    """The sender's ``-amount`` entry for each accepted payment, dated by its
    send time cut to the second; note ``sent via <network> to <bank>-<user>``."""
    cols = [F.col("payment_id")] if keep_payment_id else []
    return accepted.select(
        *cols,
        F.col("sender_institution_id").alias("institution_id"),
        F.col("sender_user_id").alias("user_id"),
        (-F.col("amount")).cast(LEDGER["net_change"].dataType).alias("net_change"),
        F.date_trunc("second", F.col("sent_at")).alias("posted_at"),
        F.concat(F.lit(debit_prefix(network)), F.col("recipient_institution_id"), F.lit("-"),
                 F.col("recipient_user_id")).alias("note"))


def credit_note(sent_at_text: F.Column, network: str = NETWORK) -> F.Column:
    return F.concat(F.lit(credit_prefix(network)), F.col("sender_institution_id"),
                    F.lit(" -- "), F.col("sender_user_id"), F.lit(" at "), sent_at_text)


def credit_entries(decoded: DataFrame, network: str = NETWORK,
                   keep_position: bool = True, keep: list[str] | None = None) -> DataFrame:
    """Recipients' credits from decoded, well-formed bank-topic records.

    Dated by the record time cut to the second, not by the send time; the
    note quotes the send time exactly as it travelled.
    """
    ok = decoded.filter(F.col("reject_reason").isNull()
                        & F.col("topic").startswith("institutionId_"))
    pos = [F.col("topic"), F.col("record_partition"), F.col("record_offset")] \
        if keep_position else []
    return ok.select(
        *pos,
        F.col("recipient_institution_id").alias("institution_id"),
        F.col("recipient_user_id").alias("user_id"),
        F.col("amount").alias("net_change"),
        F.date_trunc("second", F.col("record_time")).alias("posted_at"),
        credit_note(F.col("sent_at_raw"), network).alias("note"), *(keep or []))


def payment_credit_entries(accepted: DataFrame, network: str = NETWORK,
                           record_time: str = "sent_at") -> DataFrame:
    """Credits for accepted payments of a batch.  The record time defaults to
    the send time, so the credit is dated by ``sent_at`` cut to the second."""
    return accepted.select(
        F.col("recipient_institution_id").alias("institution_id"),
        F.col("recipient_user_id").alias("user_id"),
        F.col("amount").alias("net_change"),
        F.date_trunc("second", F.col(record_time)).alias("posted_at"),
        credit_note(epoch_text("sent_at"), network).alias("note"))


def post(ledger: DataFrame, *batches: DataFrame) -> DataFrame:
    """Prior entries plus this batch's debits and credits, every copy kept
    (a UNION ALL of the writers' appends)."""
    out = ledger.select(*LEDGER_COLUMNS)
    for batch in batches:
        out = out.unionByName(batch.select(*LEDGER_COLUMNS))
    return out


def account_entries(ledger: DataFrame, institution: str, user: str) -> DataFrame:
    """One account's entries: both ids compared as exact strings."""
    return ledger.filter((F.col("institution_id") == F.lit(institution))
                         & (F.col("user_id") == F.lit(user)))


def compact(ledger: DataFrame, cutoff) -> DataFrame:
    """Entries before ``cutoff`` collapsed into one opening entry per account.

    Accounts need both ids; everything else (later entries, NULL times, NULL
    ids) is kept unchanged.  Each account's total is unchanged.
    """
    cut = F.lit(cutoff).cast("timestamp")
    old = (F.col("posted_at") < cut) & F.col("institution_id").isNotNull() \
        & F.col("user_id").isNotNull()
    old = F.coalesce(old, F.lit(False))
    opening = ledger.filter(old).groupBy("institution_id", "user_id").agg(
        F.sum("net_change").alias("net_change")).select(
        "institution_id", "user_id", F.col("net_change").cast("decimal(28,2)"),
        cut.alias("posted_at"), F.lit(OPENING_NOTE).alias("note"))
    kept = ledger.filter(~old).select("institution_id", "user_id",
                                      F.col("net_change").cast("decimal(28,2)"), "posted_at",
                                      "note")
    return opening.unionByName(kept)
