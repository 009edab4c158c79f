"""Settling refused payments together, so that money coming in pays for money going out."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.ordering import chunked_running_sum
from ledgerflow.schemas import ACCOUNT, PAYMENT, RECIPIENT, SENDER, TOTAL
from ledgerflow.session import work_dir


def _by_account(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """What accounts send or receive in all, under the sender's column names."""
    return rows.groupBy(*[F.col(k).alias(s) for k, s in zip(keys, SENDER)]).agg(
        F.sum("_moved").alias(name))


def settle_together(queue: DataFrame, balances: DataFrame) -> DataFrame:
    """The largest set of queued payments that can settle at one moment.

    ``queue`` has distinct payments, ``balances`` institution_id, user_id and balance (0
    where NULL or absent).  A sender's payments are taken in (sent_at, payment_id) order
    without skipping any, and every account that sends one must end with at least 0, all
    payments of the set counted.  Returns the queue with ``settled`` and ``sender_balance``,
    the sender's balance after the set has settled.

    The search starts with the whole queue and cuts each sender's part to the longest one
    that its balance and its incoming money cover.  Less money then comes in elsewhere, so
    this is repeated until nothing is cut any more.  What is left is the largest set, since
    no payment of any valid set is ever cut.  A sender's running total is made once, over
    many tasks; each round then groups and joins totals per account.
    """
    spark, folder = queue.sparkSession, work_dir(queue.sparkSession, "gridlock")
    within = (F.col(SENDER[0]) == F.col(RECIPIENT[0])) & (F.col(SENDER[1]) == F.col(RECIPIENT[1]))
    # A payment to oneself moves nothing.
    rows = queue.select(*PAYMENT.fieldNames()).withColumn(
        "_moved", F.when(within, F.lit(0)).otherwise(F.col("amount")).cast(TOTAL))
    start = balances.select(*[F.col(a).alias(s) for a, s in zip(ACCOUNT, SENDER)],
                            F.col("balance").alias("_start"))
    ranked = chunked_running_sum(rows, SENDER, F.date_trunc("hour", "sent_at"),
                                 [F.col("sent_at"), F.col("payment_id")], {"_total": F.col("_moved")},
                                 per_key=start)
    ranked.fillna(0, ["_start"]).write.parquet(f"{folder}/queue")
    held = spark.read.parquet(f"{folder}/queue")
    settled, before = held, held.count()
    for number in count():
        received = _by_account(settled, RECIPIENT, "_in")
        covered = F.col("_total") <= F.col("_start") + F.coalesce("_in", F.lit(0))
        settled.join(received, SENDER, "left").where(covered).drop("_in").write.parquet(
            f"{folder}/round-{number}")
        settled = spark.read.schema(held.schema).parquet(f"{folder}/round-{number}")
        now = settled.count()
        if now == before:
            break
        before = now
    done = settled.select("payment_id", F.lit(True).alias("settled"))
    balance = (F.col("_start") + F.coalesce("_in", F.lit(0)) - F.coalesce("_out", F.lit(0)))
    return (held.join(_by_account(settled, RECIPIENT, "_in"), SENDER, "left")
            .join(_by_account(settled, SENDER, "_out"), SENDER, "left")
            .join(done, "payment_id", "left")
            .select(*PAYMENT.fieldNames(), F.coalesce("settled", F.lit(False)).alias("settled"),
                    balance.cast(TOTAL).alias("sender_balance")))
