"""The hub's wire format: six comma-separated fields, no quoting or header.

    <send epoch seconds>.<microseconds>,<sender bank>,<sender user>,<recipient bank>,<recipient user>,<amount>

Encoding runs only on validated payments (no NULL field, no comma in an id),
so the field count is always six.  Decoding accepts whatever the broker
holds and flags what it cannot read instead of failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import amount_text, epoch_text, parse_cents, parse_epoch_seconds
from ledgerflow.operators.payments import valid_payments
from ledgerflow.schemas import PAYMENT_IDS

HUB_TOPIC = "central_topic"
BANK_TOPIC_PREFIX = "institutionId_"
MALFORMED = "malformed"
FIELDS = ["sent_at_raw", "sender_institution_id", "sender_user_id",
          "recipient_institution_id", "recipient_user_id", "amount_raw"]


def preview_text() -> F.Column:
    """The five business fields joined by commas, without a time."""
    return F.concat_ws(",", *[F.col(c) for c in PAYMENT_IDS], amount_text("amount"))


def message_text() -> F.Column:
    return F.concat_ws(",", epoch_text("sent_at"), preview_text())


def preview(payments: DataFrame) -> DataFrame:
    """``payment_id, preview`` for each valid payment; copies kept."""
    return valid_payments(payments).select("payment_id", preview_text().alias("preview"))


def encode(payments: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``payment_id, message`` (the six-field hub message) for each valid payment."""
    extra = [F.col(c) for c in (keep or [])]
    return valid_payments(payments).select("payment_id", message_text().alias("message"),
                                           *extra)


def _fields(value: F.Column) -> F.Column:
    return F.split(value, ",", -1)


def decode(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Split topic records into the six payment fields and flag malformed ones.

    A record is ``malformed`` unless it has exactly six fields and both the
    time and the amount read as numbers.  Missing fields are NULL, extra ones
    ignored, ids are kept untrimmed.  ``record_time`` is cut to whole seconds.
    """
    parts = records.withColumn("_f", _fields(F.col("value")))
    decoded = parts.select(
        "topic", "record_partition", "record_offset",
        F.get("_f", 0).alias("sent_at_raw"),
        parse_epoch_seconds(F.get("_f", 0)).alias("sent_at"),
        *[F.get("_f", i + 1).alias(c) for i, c in enumerate(PAYMENT_IDS)],
        parse_cents(F.get("_f", 5)).alias("amount"),
        F.date_trunc("second", F.col("record_time")).alias("record_time"),
        F.size("_f").alias("_n"),
        F.col("record_time").alias("_record_time_full"),
        F.col("value").alias("_value"),
        *(keep or []),
    )
    ok = (F.col("_n") == 6) & F.col("sent_at").isNotNull() & F.col("amount").isNotNull()
    return decoded.withColumn(
        "reject_reason", F.when(F.coalesce(ok, F.lit(False)), F.lit(None).cast("string"))
        .otherwise(F.lit(MALFORMED)))


DECODED_COLUMNS = ["topic", "record_partition", "record_offset", "sent_at_raw", "sent_at",
                   *PAYMENT_IDS, "amount", "record_time", "reject_reason"]


def decode_public(records: DataFrame) -> DataFrame:
    """``decode`` restricted to its documented columns."""
    return decode(records).select(*DECODED_COLUMNS)


def route_topic(prefix: str = BANK_TOPIC_PREFIX) -> F.Column:
    """The destination topic: prefix plus the fourth field exactly as written.

    Only that field is read, so other malformations do not stop routing;
    NULL when the value is NULL or has fewer than four fields.
    """
    return F.concat(F.lit(prefix), F.get(_fields(F.col("value")), 3))


def route(records: DataFrame, prefix: str = BANK_TOPIC_PREFIX) -> DataFrame:
    """Hub records with ``topic`` replaced by the destination bank topic."""
    return records.withColumn("topic", route_topic(prefix))
