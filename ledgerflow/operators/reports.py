"""Reports over the typed ledger: statements, daily balances, liquidity, flows.

Every report starts from typed entries (``ledger.normalize``) and is a chain
of partial aggregations and windows.  Running totals over a whole account or
bank are split by day (``ordering.chunked_running_sum``) or computed over
per-second / per-day aggregates, so neither a hot merchant nor a big bank
becomes one oversized task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.functions import starts_with, utc_day
from ledgerflow.operators.ledger import credit_prefix, debit_prefix
from ledgerflow.operators.ordering import chunked_running_sum
from ledgerflow.schemas import ACCOUNT, SENDER, TOTAL


def _zero() -> Column:
    return F.lit(0).cast(TOTAL)


def _day(c: str = "posted_at") -> Column:
    return utc_day(F.col(c))


def _dated(ledger: DataFrame, *keys: str) -> DataFrame:
    cond = F.col("posted_at").isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return ledger.filter(cond)


def account_statement(ledger: DataFrame) -> DataFrame:
    """Each account's entries in posting order with the running balance after each.

    Order: posted_at, note, net_change (NULLs first).  ``entry_no`` and
    ``running_balance`` are running sums split by posting hour, so a hot
    account's entries are spread over many window partitions.
    """
    entries = _dated(ledger, *ACCOUNT)
    order = [F.col("posted_at").asc_nulls_first(), F.col("note").asc_nulls_first(),
             F.col("net_change").asc_nulls_first()]
    out = chunked_running_sum(entries, ACCOUNT, F.date_trunc("hour", "posted_at"), order,
                              {"entry_no": F.lit(1), "running_balance": F.col("net_change")})
    return out.select(*ACCOUNT, F.col("entry_no").cast("bigint").alias("entry_no"),
                      "posted_at", "net_change",
                      "note", F.col("running_balance").cast(TOTAL).alias("running_balance"))


def _fill_days(daily: DataFrame, keys: list[str], last_day: Column,
               carry: dict[str, Column], zero_on_gap: list[str]) -> DataFrame:
    """Expand sparse per-day rows into every day up to ``last_day``.

    ``daily`` has one row per key and day with entries.  Running totals in
    ``carry`` are computed over those sparse rows (one row per active day, so
    small), then each row is repeated for the following quiet days with the
    columns in ``zero_on_gap`` set to 0.
    """
    w = Window.partitionBy(*keys).orderBy("day")
    running = daily.select(
        "*", *[F.sum(v).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias(k)
               for k, v in carry.items()],
        F.coalesce(F.date_sub(F.lead("day").over(w), 1), last_day).alias("_until"))
    expanded = running.select(
        "*", F.posexplode(F.sequence(F.col("day"), F.col("_until"))).alias("_gap", "_d"))
    cols = [F.col("_d").alias("day")]
    out = expanded.select(
        *keys, *cols, *[F.col(k) for k in carry],
        *[F.when(F.col("_gap") == 0, F.col(c)).otherwise(F.lit(0).cast(daily.schema[c].dataType))
          .alias(c) for c in zero_on_gap])
    return out


def daily_account_balances(ledger: DataFrame) -> DataFrame:
    """Every account's end-of-day balance for each day from its first entry to the
    date of the latest entry in the whole ledger, quiet days included."""
    entries = _dated(ledger, *ACCOUNT)
    last_day = ledger.select(F.max(_day())).scalar()
    daily = entries.groupBy(*ACCOUNT, _day().alias("day")).agg(
        F.sum(F.coalesce(F.col("net_change"), _zero())).alias("_net"),
        F.count(F.lit(1)).alias("entries"))
    out = _fill_days(daily, ACCOUNT, last_day, {"balance": F.col("_net")}, ["entries"])
    return out.select(*ACCOUNT, "day", F.col("balance").cast(TOTAL).alias("balance"),
                      F.col("entries").cast("bigint").alias("entries"))


def institution_daily_liquidity(ledger: DataFrame) -> DataFrame:
    """Each bank's daily inflow, outflow, closing liquidity and entry count,
    every day from its first entry to the ledger's last day."""
    entries = _dated(ledger, "institution_id")
    last_day = ledger.select(F.max(_day())).scalar()
    amount = F.coalesce(F.col("net_change"), _zero())
    daily = entries.groupBy("institution_id", _day().alias("day")).agg(
        F.sum(F.when(amount > 0, amount).otherwise(_zero())).alias("inflow"),
        F.sum(F.when(amount < 0, -amount).otherwise(_zero())).alias("outflow"),
        F.sum(amount).alias("_net"),
        F.count(F.lit(1)).alias("entries"))
    out = _fill_days(daily, ["institution_id"], last_day, {"closing_balance": F.col("_net")},
                     ["inflow", "outflow", "entries"])
    return out.select("institution_id", "day",
                      F.col("inflow").cast(TOTAL).alias("inflow"),
                      F.col("outflow").cast(TOTAL).alias("outflow"),
                      F.col("closing_balance").cast(TOTAL).alias("closing_balance"),
                      F.col("entries").cast("bigint").alias("entries"))


def per_second_running(entries: DataFrame, keys: list[str]) -> DataFrame:
    """Running total per key after each second that has entries.

    Entries of one second apply together, so they are summed first; the
    running total is then split by day, which bounds a window partition to
    86,400 rows whatever the volume.
    """
    seconds = entries.groupBy(*keys, F.date_trunc("second", "posted_at").alias("second")).agg(
        F.sum(F.coalesce(F.col("net_change"), _zero())).alias("_net"))
    return chunked_running_sum(seconds, keys, utc_day("second"), [F.col("second")],
                               {"running": F.col("_net")})


def intraday_liquidity_low(ledger: DataFrame) -> DataFrame:
    """Each bank's lowest running liquidity within each day, the earliest second
    it was reached, and the closing liquidity of the day."""
    running = per_second_running(_dated(ledger, "institution_id"), ["institution_id"])
    daily = running.groupBy("institution_id", utc_day("second").alias("day")).agg(
        F.min(F.struct("running", "second")).alias("_low"),
        F.max_by("running", "second").alias("closing_balance"))
    return daily.select("institution_id", "day",
                        F.col("_low.running").cast(TOTAL).alias("low_balance"),
                        F.col("_low.second").alias("low_at"),
                        F.col("closing_balance").cast(TOTAL).alias("closing_balance"))


def overdraft_audit(ledger: DataFrame) -> DataFrame:
    """Accounts whose running balance fell below zero after some second with
    entries: when it first did, how low it went, and where it ended."""
    running = per_second_running(_dated(ledger, *ACCOUNT), ACCOUNT)
    per_account = running.groupBy(*ACCOUNT).agg(
        F.min(F.when(F.col("running") < 0, F.col("second"))).alias("first_negative_at"),
        F.min("running").alias("lowest_balance"),
        F.max_by("running", "second").alias("final_balance"))
    return per_account.filter(F.col("first_negative_at").isNotNull()).select(
        *ACCOUNT, "first_negative_at",
        F.col("lowest_balance").cast(TOTAL).alias("lowest_balance"),
        F.col("final_balance").cast(TOTAL).alias("final_balance"))


def interbank_flows(ledger: DataFrame, network: str = "HUB") -> DataFrame:
    """Payments sent from each bank to each bank per day, from the ledger's debits.

    The recipient bank is the note's text after the debit prefix up to the
    first '-'.  Same-bank pairs are included.
    """
    prefix = debit_prefix(network)
    debits = ledger.filter(starts_with("note", prefix) & F.col("institution_id").isNotNull()
                           & F.col("net_change").isNotNull() & F.col("posted_at").isNotNull())
    rest = F.substring(F.col("note"), len(prefix) + 1, 1 << 30)
    return (debits.groupBy(F.col("institution_id").alias("sender_institution_id"),
                           F.substring_index(rest, "-", 1).alias("recipient_institution_id"),
                           _day().alias("day"))
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.sum(-F.col("net_change")).cast(TOTAL).alias("amount")))


def net_settlement_positions(ledger: DataFrame, network: str = "HUB") -> DataFrame:
    """Each bank's daily multilateral net position from hub debits and credits."""
    is_debit = starts_with("note", debit_prefix(network))
    is_credit = starts_with("note", credit_prefix(network))
    hub = ledger.filter((is_debit | is_credit) & F.col("institution_id").isNotNull()
                        & F.col("net_change").isNotNull() & F.col("posted_at").isNotNull())
    daily = hub.groupBy("institution_id", _day().alias("day")).agg(
        F.sum(F.when(is_debit, -F.col("net_change")).otherwise(_zero())).alias("sent"),
        F.sum(F.when(is_credit, F.col("net_change")).otherwise(_zero())).alias("received"))
    return daily.select("institution_id", "day", F.col("sent").cast(TOTAL).alias("sent"),
                        F.col("received").cast(TOTAL).alias("received"),
                        (F.col("received") - F.col("sent")).cast(TOTAL).alias("net"))


def top_recipients(ledger: DataFrame, n: int = 10, network: str = "HUB") -> DataFrame:
    """Each bank's top ``n`` accounts by money received through the hub.

    ``row_number() <= n`` lets Spark insert a per-partition group limit before
    the shuffle, so at most n rows per bank leave each task.
    """
    credits = ledger.filter(starts_with("note", credit_prefix(network))
                            & F.col("institution_id").isNotNull() & F.col("user_id").isNotNull()
                            & F.col("net_change").isNotNull())
    per_account = credits.groupBy(*ACCOUNT).agg(F.sum("net_change").alias("received"),
                                                F.count(F.lit(1)).alias("credits"))
    w = Window.partitionBy("institution_id").orderBy(F.col("received").desc(),
                                                     F.col("user_id").asc())
    ranked = per_account.withColumn("position", F.row_number().over(w))
    return ranked.filter(F.col("position") <= n).select(
        "institution_id", F.col("position").cast("bigint").alias("position"), "user_id",
        F.col("received").cast(TOTAL).alias("received"),
        F.col("credits").cast("bigint").alias("credits"))


def dormant_accounts(ledger: DataFrame, as_of: dt.datetime | str | None = None,
                     idle: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Funded accounts with no activity in the ``idle`` period before ``as_of``
    (default: the latest posting time in the ledger)."""
    entries = _dated(ledger, *ACCOUNT)
    as_of_col = (ledger.select(F.max("posted_at")).scalar() if as_of is None
                 else F.lit(as_of).cast("timestamp"))
    seen = entries.filter(F.col("posted_at") <= as_of_col)
    per_account = seen.groupBy(*ACCOUNT).agg(F.max("posted_at").alias("last_activity"),
                                             F.sum("net_change").alias("balance"))
    idle_us = int(idle.total_seconds() * 1_000_000)
    gap_us = F.unix_micros(as_of_col) - F.unix_micros(F.col("last_activity"))
    return (per_account.filter((gap_us > F.lit(idle_us)) & (F.col("balance") > 0))
            .select(*ACCOUNT, "last_activity", F.col("balance").cast(TOTAL).alias("balance"),
                    F.floor(gap_us / F.lit(86_400_000_000)).cast("bigint").alias("idle_days")))


def refusal_summary(decisions: DataFrame) -> DataFrame:
    """Payments and money per sending bank and decision status."""
    return decisions.groupBy("sender_institution_id", "status").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(TOTAL).alias("amount"))


def bilateral_net_positions(flows: DataFrame) -> DataFrame:
    """Per day and pair of different banks (bank_a < bank_b): what each paid the
    other through the hub and the net (positive when bank_a paid more).

    Input: ``interbank_flows`` rows; same-bank flows are left out.
    """
    pairs = flows.filter(F.col("sender_institution_id") != F.col("recipient_institution_id"))
    a = F.least("sender_institution_id", "recipient_institution_id")
    b = F.greatest("sender_institution_id", "recipient_institution_id")
    a_pays = F.col("sender_institution_id") == a
    out = pairs.groupBy("day", a.alias("bank_a"), b.alias("bank_b")).agg(
        F.sum(F.when(a_pays, F.col("amount")).otherwise(_zero())).alias("a_to_b"),
        F.sum(F.when(~a_pays, F.col("amount")).otherwise(_zero())).alias("b_to_a"))
    return out.select("day", "bank_a", "bank_b", F.col("a_to_b").cast(TOTAL).alias("a_to_b"),
                      F.col("b_to_a").cast(TOTAL).alias("b_to_a"),
                      (F.col("a_to_b") - F.col("b_to_a")).cast(TOTAL).alias("net"))


def hot_sender_tail(admitted: DataFrame) -> DataFrame:
    """Per sender: payments, the first one refused for lack of funds, and what came after it.

    Only payments after a sender's first refusal depend on the decisions before them, so
    ``tail_payments`` tells which senders keep ordered admission busy.  All before it were
    accepted, which leaves the rest of the accepted ones for the tail.
    """
    accepted = F.count(F.when(F.col("status") == "accepted", F.lit(1)))
    first = F.min(F.when(F.col("status") == "insufficient_funds", F.col("seq")))
    return admitted.groupBy(*SENDER).agg(
        F.count(F.lit(1)).alias("payments"), first.alias("first_refused_seq"),
        accepted.alias("_accepted")).select(
        *SENDER, "payments", "first_refused_seq",
        F.coalesce(F.col("payments") - F.col("first_refused_seq"), F.lit(0)).alias("tail_payments"),
        F.coalesce(F.col("_accepted") - F.col("first_refused_seq") + 1, F.lit(0))
        .alias("tail_accepted"))
