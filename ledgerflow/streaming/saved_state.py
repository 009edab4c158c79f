"""Reading what a balance monitor had saved when it stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.balances import user_balances
from ledgerflow.schemas import ACCOUNT, TOTAL
from ledgerflow.sources.files import exists


def saved_balances(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Each account's balance and last_activity in the state of a user monitor.

    The state store under ``checkpoint`` is only read, so the monitor can resume from it.
    A monitor that has not finished a micro-batch has saved no account.
    """
    if not exists(spark, f"{checkpoint.rstrip('/')}/commits/0"):
        return spark.createDataFrame([], "institution_id string, user_id string, "
                                         f"balance {TOTAL.simpleString()}, last_activity timestamp")
    state = spark.read.format("statestore").load(checkpoint)
    # A running sum has no value until it has met a readable amount.
    return state.select("key.*", F.when(~F.col("value.isEmpty"), F.col("value.sum")).cast(TOTAL)
                        .alias("balance"), F.col("value.max").alias("last_activity"))


def monitor_lag(saved: DataFrame, ledger: DataFrame) -> DataFrame:
    """How far each account of the ledger is behind in a monitor's saved balances.

    ``saved_balance`` and ``saved_activity`` are NULL for accounts the monitor never saw;
    ``behind`` is the ledger's balance less the saved one, a NULL counting as 0.
    """
    now = user_balances(ledger).select(*ACCOUNT, F.col("balance").alias("ledger_balance"),
                                       F.lit(True).alias("_there"))
    held = saved.select(*ACCOUNT, F.col("balance").alias("saved_balance"),
                        F.col("last_activity").alias("saved_activity"))
    # Each side has one row per account, NULL ids included, which a join would not match.
    both = held.unionByName(now, allowMissingColumns=True).groupBy(*ACCOUNT).agg(
        *[F.max(c).alias(c) for c in ("saved_balance", "saved_activity", "ledger_balance", "_there")])
    behind = F.coalesce("ledger_balance", F.lit(0)) - F.coalesce("saved_balance", F.lit(0))
    return both.filter("_there").select(
        *ACCOUNT, "saved_balance", "saved_activity", F.col("ledger_balance").cast(TOTAL)
        .alias("ledger_balance"), behind.cast(TOTAL).alias("behind"))
