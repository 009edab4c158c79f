"""Balances and liquidity: sums of ledger entries.

Aggregations are partial before the shuffle, so a hot account or a big bank
costs one combined row per task rather than a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.operators.ledger import account_entries
from ledgerflow.operators.ordering import rank_in_order
from ledgerflow.schemas import ACCOUNT


def _totals(ledger: DataFrame, keys: list[str]) -> DataFrame:
    return ledger.groupBy(*keys).agg(F.sum("net_change").alias("balance"),
                                     F.max("posted_at").alias("last_activity"))


def user_balances(ledger: DataFrame) -> DataFrame:
    """Each account's balance and latest entry time; NULL ids form their own group."""
    return _totals(ledger, ACCOUNT)


def institution_liquidity(ledger: DataFrame) -> DataFrame:
    """Each bank's total balance and latest entry time, all banks in one pass."""
    return _totals(ledger, ["institution_id"])


def account_balance(ledger: DataFrame, institution: str, user: str) -> DataFrame:
    """Exactly one row; the balance is NULL, not zero, for an account without entries."""
    return (account_entries(ledger, institution, user)
            .agg(F.sum("net_change").alias("balance"))
            .select(F.lit(institution).alias("institution_id"),
                    F.lit(user).alias("user_id"), "balance"))


def balance_as_of(ledger: DataFrame, as_of) -> DataFrame:
    """Balances counting only entries posted at or before ``as_of``."""
    return user_balances(ledger.filter(F.col("posted_at") <= F.lit(as_of).cast("timestamp")))


def lowest_balances(balances: DataFrame, n: int | None = None) -> DataFrame:
    """Balances from lowest up (NULL first), ties by institution then user, with
    a 1-based ``position``; only the first ``n`` when given.

    With ``n`` Spark plans a per-task top-n before one small merge, so no task
    holds more than n rows per input partition.  Without it the positions come
    from a distributed global sort (see ``rank_in_order``).
    """
    order = [F.col("balance").asc_nulls_first(), F.col("institution_id").asc_nulls_first(),
             F.col("user_id").asc_nulls_first()]
    cols = [*ACCOUNT, "balance", "last_activity"]
    if n is not None:
        top = balances.orderBy(*order).limit(n)
        return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint")
                          .alias("position"), *cols)
    return rank_in_order(balances.select(*cols), order, "position").select("position", *cols)
