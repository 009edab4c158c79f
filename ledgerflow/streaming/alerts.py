"""Live alerts on payments that were debited but not credited in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators.audit import PAYMENT_KEY, payment_sides
from ledgerflow.operators.ledger import NETWORK
from ledgerflow.sources.keyed import KeyedTable
from ledgerflow.streaming.jobs import keep_table


def payment_table(path: str) -> KeyedTable:
    """Counts of debits and credits per payment; the row without a key holds the latest time."""
    return KeyedTable(path, PAYMENT_KEY)


def payment_progress(ledger: DataFrame, limit: int, network: str = NETWORK) -> DataFrame:
    """Per payment key its debits, and its credits posted within ``limit`` seconds of sending or
    ``late``; one more row, without a key, has the latest posting time of all entries."""
    sides = payment_sides(ledger, network).withColumn("second", F.unix_seconds("posted_at"))
    in_time = F.coalesce(F.col("second") <= F.col("sent_second") + limit, F.lit(False))
    kind = (F.when(F.col("is_debit"), "debit").when(in_time, "in_time").otherwise("late"))
    clock = ledger.select(
        *[F.lit(None).cast(sides.schema[k].dataType).alias(k) for k in PAYMENT_KEY],
        F.lit("clock").alias("kind"), F.unix_seconds("posted_at").alias("second"))
    rows = sides.select(*PAYMENT_KEY, kind.alias("kind"), "second").unionByName(clock)
    counts = [F.count(F.when(F.col("kind") == k, F.lit(1))).alias(name)
              for k, name in (("debit", "debits"), ("in_time", "in_time"), ("late", "late"))]
    return rows.groupBy(*PAYMENT_KEY).agg(*counts, F.max("second").alias("latest"))


def start_overdue_watch(ledger_stream: DataFrame, path: str, checkpoint: str, limit: int = 600,
                        trigger: dict | None = None, network: str = NETWORK) -> StreamingQuery:
    """Follows the typed ledger and keeps a ``payment_table``, from which ``overdue_payments``
    reads the alerts at any time.

    The counts are streaming state under the checkpoint, so a restart counts nothing twice.
    There is no watermark: a credit that was posted in time but arrives late still counts.
    """
    return keep_table(payment_progress(ledger_stream, limit, network), payment_table(path),
                      checkpoint, trigger)


def overdue_payments(spark: SparkSession, path: str, limit: int = 600) -> DataFrame | None:
    """Payments with fewer credits in time than debits, once the ledger has moved past their
    limit; None before the watch has stored anything.  ``limit`` is that of the watch.

    An alert goes away when its credit turns out to have been posted in time.
    """
    rows = payment_table(path).read(spark)
    if rows is None:
        return None
    now = rows.where("sent_second IS NULL").select(F.max("latest")).scalar()
    return rows.where((F.col("debits") > F.col("in_time"))
                      & (F.col("sent_second") + limit < now)).drop("latest")
