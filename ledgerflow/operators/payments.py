"""Payment drafts: forming, validating, cancelling and de-duplicating requests.

Every function is a column-level transformation or a key join, so it works
the same on a batch table and on a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.schemas import MONEY, PAYMENT, PAYMENT_IDS

PAYMENT_COLUMNS = [f.name for f in PAYMENT.fields]

# Reasons a request is rejected before any balance is looked at, in the order checked.
MISSING_FIELD = "missing_field"
NEGATIVE_AMOUNT = "negative_amount"
INVALID_ID = "invalid_id"


def build_payments(requests: DataFrame, **columns: str) -> DataFrame:
    """Typed payment rows.  ``columns`` maps a payment column to a differently
    named source column; unset fields stay NULL and nothing is trimmed,
    padded, filled in or rejected here."""
    present = set(requests.columns)
    out = []
    for field in PAYMENT.fields:
        source = columns.get(field.name, field.name)
        if source in present:
            out.append(F.col(source).try_cast(field.dataType).alias(field.name))
        else:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
    return requests.select(*out)


def reject_reason() -> F.Column:
    """The first reason a request must be rejected, or NULL if it is valid.

    Zero amounts, self-payments, unknown accounts and ids with spaces or
    leading zeros are valid: white space is significant and never trimmed.
    An id that is empty or holds a comma would break the comma-separated
    message, so it is invalid.
    """
    ids = [F.col(c) for c in PAYMENT_IDS]
    missing = F.col("amount").isNull()
    for c in ids:
        missing = missing | c.isNull()
    bad_id = F.lit(False)
    for c in ids:
        bad_id = bad_id | (c == "") | c.contains(",")
    return (F.when(missing, F.lit(MISSING_FIELD))
            .when(F.col("amount") < 0, F.lit(NEGATIVE_AMOUNT))
            .when(bad_id, F.lit(INVALID_ID)))


def validate(payments: DataFrame) -> DataFrame:
    """Adds ``reject_reason``; copies are kept."""
    return payments.withColumn("reject_reason", reject_reason())


def valid_payments(payments: DataFrame) -> DataFrame:
    return payments.filter(reject_reason().isNull())


def rejected_payments(payments: DataFrame) -> DataFrame:
    """The quarantine: rejected rows with their reason."""
    return validate(payments).filter(F.col("reject_reason").isNotNull())


def drop_cancelled(payments: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Drafts whose payment_id no cancellation names.

    A left anti join: repeated cancellations act once, cancellations naming no
    request are ignored, and the time of cancelling does not matter.  On a
    stream the cancellations are a static side.
    """
    return payments.join(cancellations.select("payment_id"), "payment_id", "left_anti")


def distinct_requests(payments: DataFrame) -> DataFrame:
    """One row per payment_id.  Client retries repeat a whole row exactly, so
    any copy stands for all of them."""
    return payments.dropDuplicates(["payment_id"])


def request_dedup(requests: DataFrame) -> DataFrame:
    """Each request once, with ``copies`` = how many times it was submitted.

    Copies are identical rows, so grouping on every column is exact and is
    reduced map-side before the shuffle.
    """
    return requests.groupBy(*PAYMENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def pending_payments(requests: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Distinct, valid and not cancelled: what admission has to judge."""
    return drop_cancelled(distinct_requests(valid_payments(requests)), cancellations)


def money(c: str) -> F.Column:
    return F.col(c).cast(MONEY)
