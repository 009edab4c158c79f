"""Declared schemas.  Every read uses one, so ids are never inferred as numbers."""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TOTAL = T.DecimalType(28, 2)

ACCOUNT = ["institution_id", "user_id"]
SENDER = ["sender_institution_id", "sender_user_id"]
RECIPIENT = ["recipient_institution_id", "recipient_user_id"]
PAYMENT_IDS = SENDER + RECIPIENT

# Ledger rows as both writers store them: amount as signed text, time as epoch seconds.
RAW_LEDGER = T.StructType([
    T.StructField("institution_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("net_change", T.StringType()),
    T.StructField("posted_epoch", T.LongType()),
    T.StructField("note", T.StringType()),
])

# Typed ledger entries, the form every balance is computed from.
LEDGER = T.StructType([
    T.StructField("institution_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("net_change", MONEY),
    T.StructField("posted_at", T.TimestampType()),
    T.StructField("note", T.StringType()),
])

PAYMENT = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("sender_institution_id", T.StringType()),
    T.StructField("sender_user_id", T.StringType()),
    T.StructField("recipient_institution_id", T.StringType()),
    T.StructField("recipient_user_id", T.StringType()),
    T.StructField("amount", MONEY),
])

CANCELLATION = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("cancelled_at", T.TimestampType()),
])

TOPIC_RECORD = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("record_partition", T.IntegerType()),
    T.StructField("record_offset", T.LongType()),
    T.StructField("record_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

INSTITUTION = T.StructType([
    T.StructField("institution_id", T.StringType()),
    T.StructField("bank_name", T.StringType()),
    T.StructField("routing_number", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("joined_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
])

TABLES = {
    "ledger_entries": RAW_LEDGER,
    "payment_requests": PAYMENT,
    "cancellations": CANCELLATION,
    "topic_records": TOPIC_RECORD,
    "institutions": INSTITUTION,
}
