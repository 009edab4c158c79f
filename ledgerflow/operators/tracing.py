"""Following money from one account through the payments of a ledger."""

from __future__ import annotations

import datetime as dt
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.audit import payment_sides
from ledgerflow.schemas import ACCOUNT, RECIPIENT, SENDER
from ledgerflow.session import work_dir


def trace_money(ledger: DataFrame, institution: str, user: str, start: dt.datetime,
                network: str = "HUB") -> DataFrame:
    """Every account that money of one account may have reached since ``start``, and when.

    A chain begins with a payment by the source at ``start`` or later; each further one is
    made by the account that the previous one paid, in the same second or later.  Payments
    are the ledger's debits of more than 0.  Returns institution_id, user_id, reached_at
    (the earliest second at which a chain ends there) and hops (the fewest payments of any
    chain that does).  The source itself is left out.

    Each round extends chains by one payment, only from accounts that the round before
    reached for the first time or earlier than known.  The first round that reaches an
    account gives its hops, the last one its time.  Rounds are stored, so none is repeated
    when an executor is lost.
    """
    spark, folder = ledger.sparkSession, work_dir(ledger.sparkSession, "trace")
    first = int(start.replace(tzinfo=start.tzinfo or dt.timezone.utc).timestamp())
    (payment_sides(ledger, network)
     .where(F.col("is_debit") & (F.col("amount") > 0) & (F.col("sent_second") >= first))
     .select(*SENDER, *RECIPIENT, "sent_second").distinct().write.parquet(f"{folder}/payments"))
    payments = spark.read.parquet(f"{folder}/payments")
    source = (F.col("institution_id") == institution) & (F.col("user_id") == user)
    schema = "institution_id string, user_id string, at long"
    front, known = spark.createDataFrame([(institution, user, first)], schema), None
    for hops in count(1):
        reached = (payments.join(front.toDF(*SENDER, "at"), SENDER)
                   .where("sent_second >= at").groupBy(*RECIPIENT)
                   .agg(F.min("sent_second").alias("at")).toDF(*ACCOUNT, "at").where(~source))
        if known is not None:
            reached = (reached.join(known.withColumnRenamed("at", "_known"), ACCOUNT, "left")
                       .where("_known IS NULL OR at < _known").select(*ACCOUNT, "at"))
        reached.write.parquet(f"{folder}/reached/hops={hops}")
        front = spark.read.schema(schema).parquet(f"{folder}/reached/hops={hops}")
        rounds = spark.read.schema(f"{schema}, hops long").parquet(f"{folder}/reached")
        known = rounds.groupBy(*ACCOUNT).agg(F.min("at").alias("at"))
        if front.isEmpty():
            return rounds.groupBy(*ACCOUNT).agg(
                F.timestamp_seconds(F.min("at")).alias("reached_at"), F.min("hops").alias("hops"))
