"""Data-quality audits: duplicates, unmatched sides, unknown banks, id collisions.

Each audit is a grouping on the natural key of the thing that may be
repeated or missing, so the work is one partially aggregated shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import (canonical_id, epoch_timestamp, parse_epoch_seconds,
                                   starts_with)
from ledgerflow.operators.ledger import OPENING_NOTE, credit_prefix, debit_prefix
from ledgerflow.operators.messages import HUB_TOPIC, MALFORMED
from ledgerflow.schemas import ACCOUNT, MONEY, TOTAL


def hub_message_dedup(records: DataFrame) -> DataFrame:
    """Each distinct hub payload once, keeping its earliest record
    (record_time, then partition, then offset) and the number of copies."""
    hub = records.filter((F.col("topic") == HUB_TOPIC) & F.col("value").isNotNull())
    first = F.min(F.struct("record_time", "record_partition", "record_offset"))
    return hub.groupBy("value").agg(first.alias("_first"), F.count(F.lit(1)).alias("copies")) \
        .select("value", "_first.record_partition", "_first.record_offset",
                "_first.record_time", "copies")


def duplicate_credits(raw_ledger: DataFrame, network: str = "HUB") -> DataFrame:
    """Hub credits posted more than once.  The note names the sender and the
    exact send time, so equal (account, stored amount text, note) rows are the
    same payment credited again."""
    credits = raw_ledger.filter(starts_with("note", credit_prefix(network)))
    posted = epoch_timestamp("posted_epoch")
    return (credits.groupBy(*ACCOUNT, "net_change", "note")
            .agg(F.count(F.lit(1)).alias("copies"), F.min(posted).alias("first_posted_at"),
                 F.max(posted).alias("last_posted_at"))
            .filter(F.col("copies") > 1))


PAYMENT_KEY = ["sender_institution_id", "sender_user_id", "recipient_institution_id",
               "recipient_user_id", "amount", "sent_second"]


def payment_sides(ledger: DataFrame, network: str = "HUB") -> DataFrame:
    """The ledger's hub debits and credits, one row per entry, each with its payment's key.

    A debit ``sent via HUB to R-U`` and a credit ``Sent via HUB from X -- Y at Z``
    describe the same payment when sender, recipient, amount and send second
    agree.  R ends before the first hyphen, X before the first `` -- `` and Y before the
    last `` at ``.  Adds ``is_debit``, ``posted_at`` and ``note``.  Entries from which a part
    of the key is missing are left out.  The ledger is read once and each note split once.
    """
    note, own = F.col("note"), [F.col("institution_id"), F.col("user_id")]
    is_debit = starts_with("note", debit_prefix(network))
    rest = F.when(is_debit, F.substr(note, F.lit(len(debit_prefix(network)) + 1))).otherwise(
        F.substr(note, F.lit(len(credit_prefix(network)) + 1)))
    named = (ledger.filter(is_debit | starts_with("note", credit_prefix(network)))
             .withColumn("is_debit", is_debit)
             .withColumn("_part", F.when(is_debit, F.split(rest, "-", 2))
                         .otherwise(F.split(rest, " -- ", 2)))
             # Generated columns are not put into later expressions, each of which would
             # parse the amount and split the note again.
             .select(F.inline(F.array(F.struct("*")))))
    tail = F.get("_part", 1)
    sent = F.when(tail.contains(" at "), F.substring_index(tail, " at ", -1))
    user = F.when(F.col("is_debit"), tail).otherwise(
        F.substr(tail, F.lit(1), F.length(tail) - F.length(sent) - F.lit(4)))
    other = [F.get("_part", 0), user]
    second = F.when(F.col("is_debit"), F.unix_seconds("posted_at")).otherwise(
        F.unix_seconds(parse_epoch_seconds(sent)))
    amount = F.when(F.col("is_debit"), -F.col("net_change")).otherwise(F.col("net_change"))
    sides = named.select(
        *[F.when(F.col("is_debit"), mine).otherwise(theirs).alias(name)
          for name, mine, theirs in zip(PAYMENT_KEY, own, other)],
        *[F.when(F.col("is_debit"), theirs).otherwise(mine).alias(name)
          for name, mine, theirs in zip(PAYMENT_KEY[2:], own, other)],
        amount.cast(MONEY).alias("amount"), second.alias("sent_second"), "is_debit", "posted_at",
        "note")
    return sides.dropna(subset=PAYMENT_KEY)


def debit_credit_reconciliation(ledger: DataFrame, network: str = "HUB") -> DataFrame:
    """Payments whose hub debit and hub credit counts differ.

    Both sides are counted per payment key in one grouping; no join of the two is needed.
    """
    counted = payment_sides(ledger, network).groupBy(*PAYMENT_KEY).agg(
        F.count(F.when(F.col("is_debit"), F.lit(1))).alias("debits"),
        F.count(F.when(~F.col("is_debit"), F.lit(1))).alias("credits"))
    return counted.filter(F.col("debits") != F.col("credits")).withColumn(
        "issue", F.when(F.col("debits") > F.col("credits"), F.lit("missing_credit"))
        .otherwise(F.lit("missing_debit")))


def ineffective_cancellations(requests: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Cancellations naming no request: how often and first when they came.

    Cancellations are reduced per id first, so the anti join moves one row per
    id rather than every click.
    """
    per_id = cancellations.groupBy("payment_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.min("cancelled_at").alias("first_cancelled_at"))
    return per_id.join(requests.select("payment_id"), "payment_id", "left_anti")


def bank_screening(requests: DataFrame, institutions: DataFrame) -> DataFrame:
    """Requests involving a bank unknown to the hub or suspended from it; one row
    per payment and issue, with the offending bank id."""
    distinct = requests.dropDuplicates(["payment_id"]).select(
        "payment_id", "sender_institution_id", "recipient_institution_id")
    banks = institutions.select(F.col("institution_id").alias("_bank"),
                                F.col("status").alias("_status"))
    issues = []
    for side in ("sender", "recipient"):
        col = f"{side}_institution_id"
        j = distinct.select("payment_id", F.col(col).alias("bank_id")).filter(
            F.col("bank_id").isNotNull()).join(banks, F.col("bank_id") == F.col("_bank"), "left")
        issue = (F.when(F.col("_bank").isNull(), F.lit(f"unknown_{side}_bank"))
                 .when(F.col("_status") == "suspended", F.lit(f"suspended_{side}_bank")))
        issues.append(j.select("payment_id", issue.alias("issue"), "bank_id"))
    out = issues[0].unionByName(issues[1])
    return out.filter(F.col("issue").isNotNull())


def padded_id_collisions(raw_ledger: DataFrame) -> DataFrame:
    """Distinct accounts whose ids differ only by leading zeros.

    Each group holds only the zero-padding variants of one account, so the
    sorted list of variants is small; the grouping itself is partial.
    """
    accounts = (raw_ledger.filter(F.col("institution_id").isNotNull()
                                  & F.col("user_id").isNotNull())
                .select(*ACCOUNT).distinct())
    keyed = accounts.select(canonical_id("institution_id").alias("canonical_institution"),
                            canonical_id("user_id").alias("canonical_user"),
                            F.concat_ws("/", "institution_id", "user_id").alias("_acct"))
    grouped = keyed.groupBy("canonical_institution", "canonical_user").agg(
        F.count(F.lit(1)).alias("variants"), F.sort_array(F.collect_list("_acct")).alias("accounts"))
    return grouped.filter(F.col("variants") >= 2)


def accounts_without_opening(ledger: DataFrame, network: str = "HUB") -> DataFrame:
    """Accounts with entries but no opening balance, such as those an incoming
    credit created."""
    entries = ledger.filter(F.col("institution_id").isNotNull() & F.col("user_id").isNotNull())
    per_account = entries.groupBy(*ACCOUNT).agg(
        F.max(F.coalesce(F.col("note") == OPENING_NOTE, F.lit(False))).alias("_opened"),
        F.min("posted_at").alias("first_posted_at"),
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(starts_with("note", credit_prefix(network)), F.lit(1))).alias("credits"),
        F.sum("net_change").alias("balance"))
    return per_account.filter(~F.col("_opened")).select(
        *ACCOUNT, "first_posted_at", "entries", F.col("credits").cast("bigint").alias("credits"),
        F.col("balance").cast(TOTAL).alias("balance"))


def malformed_message_report(decoded: DataFrame) -> DataFrame:
    """Per topic: malformed messages, how many had no value at all, and the
    earliest one (record_time, then partition, then offset)."""
    bad = decoded.filter(F.col("reject_reason") == MALFORMED)
    first = F.min(F.struct(F.col("_record_time_full"), F.col("record_partition"),
                           F.col("record_offset"), F.col("_value")))
    return bad.groupBy("topic").agg(
        F.count(F.lit(1)).alias("malformed"),
        F.count(F.when(F.col("_value").isNull(), F.lit(1))).alias("null_values"),
        first.alias("_first")).select(
        "topic", "malformed", F.col("null_values").cast("bigint").alias("null_values"),
        F.col("_first.record_partition").alias("first_offset_partition"),
        F.col("_first.record_offset").alias("first_offset"),
        F.col("_first._value").alias("first_value"))


def quarantine_report(requests: DataFrame) -> DataFrame:
    """Requests rejected by validation, per sending bank and reason: how many,
    their total amount, and the earliest one (by sent_at, then payment_id).

    Client retries count once (distinct payment_id).
    """
    from ledgerflow.operators.payments import distinct_requests, reject_reason
    rejected = distinct_requests(requests).withColumn("reject_reason", reject_reason()).filter(
        F.col("reject_reason").isNotNull())
    first = F.min(F.struct("sent_at", "payment_id"))
    return rejected.groupBy("sender_institution_id", "reject_reason").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("amount").cast(TOTAL).alias("amount"),
        first.alias("_first")).select(
        "sender_institution_id", "reject_reason", "requests", "amount",
        F.col("_first.sent_at").alias("first_sent_at"),
        F.col("_first.payment_id").alias("first_payment_id"))
