"""Batch jobs over the hub's tables in ``data_dir``.

Each function reads only the tables it needs, with declared schemas, and
returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import (admission, audit, balances, estimates, ledger, messages,
                                  payments, privacy, reports, risk, settlement, tracing)
from ledgerflow.schemas import SENDER
from ledgerflow.session import work_dir
from ledgerflow.sources import tables

HOT_INSTITUTION = "0007"
HOT_USER = "1000000000007"
UTC = dt.timezone.utc


def typed_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.normalize(tables.read_ledger_entries(spark, data_dir))


def _requests(spark, data_dir):
    return payments.build_payments(tables.read_requests(spark, data_dir))


def _inputs(spark, data_dir):
    return (_requests(spark, data_dir), tables.read_cancellations(spark, data_dir),
            typed_ledger(spark, data_dir))


# --- requests -------------------------------------------------------------------------

def payment_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return _requests(spark, data_dir)


def payment_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests; the rejected ones are kept, with their reason, in a quarantine
    folder of this run."""
    requests = _requests(spark, data_dir)
    payments.rejected_payments(requests).write.parquet(
        f"{work_dir(spark, 'validation')}/quarantine")
    return payments.validate(requests)


def payment_cancel(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.drop_cancelled(_requests(spark, data_dir),
                                   tables.read_cancellations(spark, data_dir))


def request_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.request_dedup(_requests(spark, data_dir))


def ineffective_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.ineffective_cancellations(tables.read_requests(spark, data_dir),
                                           tables.read_cancellations(spark, data_dir))


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.quarantine_report(_requests(spark, data_dir))


def bank_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.bank_screening(tables.read_requests(spark, data_dir),
                                tables.read_institutions(spark, data_dir))


def approx_active_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_active_senders(_requests(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return estimates.audit_sample(_requests(spark, data_dir), seed)


# --- messages -------------------------------------------------------------------------

def message_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.preview(_requests(spark, data_dir))


def message_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.encode(_requests(spark, data_dir))


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode_public(tables.read_topic_records(spark, data_dir))


def message_route(spark: SparkSession, data_dir: str) -> DataFrame:
    hub = tables.read_topic_records(spark, data_dir).filter(
        F.col("topic") == messages.HUB_TOPIC)
    return messages.route(hub).select("record_partition", "record_offset", "topic", "value",
                                      "record_time")


def ledger_credit_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.credit_entries(messages.decode(tables.read_topic_records(spark, data_dir)))


def delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = messages.decode(tables.read_topic_records(spark, data_dir)).filter(
        F.col("reject_reason").isNull())
    lat = decoded.select(
        "topic", (F.unix_micros("_record_time_full") - F.unix_micros("sent_at")).alias("lat"))
    pct = estimates.exact_percentiles(lat, "topic", "lat", [50, 95, 99],
                                      F.floor(F.col("lat") / F.lit(1000)))
    mx = lat.groupBy("topic").agg(F.max("lat").alias("max_us"))
    return pct.join(mx, "topic").select(
        "topic", F.col("n").cast("bigint").alias("records"),
        F.col("p50").cast("bigint").alias("p50_us"), F.col("p95").cast("bigint").alias("p95_us"),
        F.col("p99").cast("bigint").alias("p99_us"), F.col("max_us").cast("bigint"))


def hub_message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.hub_message_dedup(tables.read_topic_records(spark, data_dir))


def malformed_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.malformed_message_report(
        messages.decode(tables.read_topic_records(spark, data_dir)))


# --- ledger ---------------------------------------------------------------------------

def ledger_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_ledger(spark, data_dir)


def ledger_normalize_whole_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.normalize(tables.read_ledger_entries(spark, data_dir), whole_dollars=True)


def account_entries(spark: SparkSession, data_dir: str, institution: str = HOT_INSTITUTION,
                    user: str = HOT_USER) -> DataFrame:
    return ledger.account_entries(typed_ledger(spark, data_dir), institution, user)


def account_balance(spark: SparkSession, data_dir: str, institution: str = HOT_INSTITUTION,
                    user: str = HOT_USER) -> DataFrame:
    return balances.account_balance(typed_ledger(spark, data_dir), institution, user)


def user_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.user_balances(typed_ledger(spark, data_dir))


def institution_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.institution_liquidity(typed_ledger(spark, data_dir))


def lowest_balances(spark: SparkSession, data_dir: str, n: int | None = 20) -> DataFrame:
    return balances.lowest_balances(balances.user_balances(typed_ledger(spark, data_dir)), n)


def whole_dollar_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = ledger.normalize(tables.read_ledger_entries(spark, data_dir), whole_dollars=True)
    per = balances.user_balances(typed)
    return per.select("institution_id", "user_id", F.col("balance").cast("bigint"),
                      "last_activity").orderBy(
        F.col("balance").asc_nulls_first(), F.col("institution_id").asc_nulls_first(),
        F.col("user_id").asc_nulls_first())


def balance_as_of(spark: SparkSession, data_dir: str,
                  as_of: dt.datetime = dt.datetime(2026, 3, 15, tzinfo=UTC)) -> DataFrame:
    return balances.balance_as_of(typed_ledger(spark, data_dir), as_of)


def account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.account_statement(typed_ledger(spark, data_dir))


def daily_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_account_balances(typed_ledger(spark, data_dir))


def institution_daily_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.institution_daily_liquidity(typed_ledger(spark, data_dir))


def intraday_liquidity_low(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.intraday_liquidity_low(typed_ledger(spark, data_dir))


def interbank_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.interbank_flows(typed_ledger(spark, data_dir))


def net_settlement_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.net_settlement_positions(typed_ledger(spark, data_dir))


def bilateral_net_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.bilateral_net_positions(reports.interbank_flows(typed_ledger(spark, data_dir)))


def top_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_recipients(typed_ledger(spark, data_dir))


def dormant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dormant_accounts(typed_ledger(spark, data_dir))


def overdraft_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.overdraft_audit(typed_ledger(spark, data_dir))


def duplicate_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.duplicate_credits(tables.read_ledger_entries(spark, data_dir))


def debit_credit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.debit_credit_reconciliation(typed_ledger(spark, data_dir))


def ledger_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger repaired where one side of a payment is missing or doubled; the entries
    posted for it go to a store of this run, next to the table."""
    from ledgerflow.plans.repair import correct_ledger
    from ledgerflow.sources.stores import LedgerStore
    store = LedgerStore(f"{work_dir(spark, 'corrected')}/ledger", (data_dir, "ledger_entries.parquet"))
    return correct_ledger(spark, store).drop("note")


def fraud_money_trace(spark: SparkSession, data_dir: str, institution: str = HOT_INSTITUTION,
                      user: str = HOT_USER,
                      start: dt.datetime = dt.datetime(2026, 3, 20, tzinfo=UTC)) -> DataFrame:
    return tracing.trace_money(typed_ledger(spark, data_dir), institution, user, start)


def padded_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.padded_id_collisions(tables.read_ledger_entries(spark, data_dir))


def accounts_without_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.accounts_without_opening(typed_ledger(spark, data_dir))


def approx_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_balance_quantiles(balances.user_balances(typed_ledger(spark, data_dir)))


def approx_heavy_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.heavy_recipients(tables.read_ledger_entries(spark, data_dir))


def compact_ledger_table(spark: SparkSession, table: str, cutoff) -> DataFrame:
    """Replace a versioned ledger table by its compaction, atomically.

    The compacted ledger is written as the next version; readers keep seeing
    the previous version until the new one is complete and committed.
    """
    from ledgerflow.sources import versioned
    current = versioned.committed_versions(spark, table)
    if not current:
        raise FileNotFoundError(f"no committed ledger version under {table}")
    compacted = ledger.compact(versioned.read_version(spark, table, current[-1]), cutoff)
    versioned.write_version(compacted, table, current[-1] + 1)
    return versioned.read_latest(spark, table)


def ledger_compaction(spark: SparkSession, data_dir: str,
                      cutoff: dt.datetime = dt.datetime(2026, 3, 25, tzinfo=UTC)) -> DataFrame:
    """The typed ledger stored as a versioned table, then replaced by its compaction."""
    from ledgerflow.sources import versioned
    table = f"{work_dir(spark, 'ledger-table')}/ledger"
    versioned.write_version(typed_ledger(spark, data_dir), table, 0)
    return compact_ledger_table(spark, table, cutoff)


# --- admission and settlement ---------------------------------------------------------

def funds_check(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs, cancels, typed = _inputs(spark, data_dir)
    return admission.check_funds(payments.pending_payments(reqs, cancels), typed)


def funds_check_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs, cancels, typed = _inputs(spark, data_dir)
    admitted = admission.admit(payments.pending_payments(reqs, cancels), typed)
    return admitted.select("payment_id", *SENDER, "seq", "amount", "balance", "status")


def hot_sender_tail_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hot_sender_tail(funds_check_ordered(spark, data_dir))


def _settlement(spark, data_dir) -> tuple[settlement.Settlement, DataFrame]:
    """A settled batch; its decisions are stored, since debits, credits and counts all read them."""
    reqs, cancels, typed = _inputs(spark, data_dir)
    stored = f"{work_dir(spark, 'decisions')}/decided"
    admission.decide(reqs, cancels, typed).write.parquet(stored)
    return settlement.settle_from_decisions(spark.read.parquet(stored), typed), typed


def _submitted(spark, data_dir, post_credits: bool):
    """Run the batch through ``submission`` into fresh folders: the ledger store
    starts with the typed ledger; returns (layout, typed ledger, decisions)."""
    from ledgerflow.plans.submission import submit_batch
    from ledgerflow.sources import stores
    from ledgerflow.streaming.pipeline import HubLayout
    reqs, cancels, typed = _inputs(spark, data_dir)
    layout = HubLayout(work_dir(spark, "settlement"))
    stores.append_ledger(typed, layout.ledger)
    decisions = submit_batch(spark, reqs, cancels, typed, layout, post_credits)
    return layout, typed, decisions


def payment_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decisions as written by a full submission (quarantine, decisions, hub
    messages and debits all written)."""
    _, _, decisions = _submitted(spark, data_dir, post_credits=False)
    return decisions.select("payment_id", "status", "balance")


def ledger_debit_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    s, _ = _settlement(spark, data_dir)
    return s.debits


def ledger_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    s, _ = _settlement(spark, data_dir)
    return s.postings


def transfer_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balances before and after, the after side read back from the ledger store
    the settlement wrote."""
    from ledgerflow.sources import stores
    layout, typed, _ = _submitted(spark, data_dir, post_credits=True)
    return settlement.compare_ledgers(typed, stores.read_ledger(spark, layout.ledger))


def settlement_to_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Liquidity read from the ledger store after the settlement wrote to it."""
    from ledgerflow.sources import stores
    layout, _, _ = _submitted(spark, data_dir, post_credits=True)
    return balances.institution_liquidity(stores.read_ledger(spark, layout.ledger)).select(
        "institution_id", F.col("balance").cast("decimal(28,2)").alias("balance"),
        "last_activity")


def gridlock_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments that a batch refused for lack of funds, settled together where they cover
    each other; the entries of those settled are posted."""
    from ledgerflow.plans.submission import settle_refused
    layout, _, decisions = _submitted(spark, data_dir, post_credits=True)
    return settle_refused(spark, decisions, layout).select(
        "payment_id", *SENDER, "amount", "settled", "sender_balance")


def conservation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    s, typed = _settlement(spark, data_dir)
    return settlement.conservation_check(typed, s)


def refusal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    s, _ = _settlement(spark, data_dir)
    return reports.refusal_summary(s.decisions)


def daily_settlement_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs, cancels, typed = _inputs(spark, data_dir)
    return settlement.daily_replay(payments.pending_payments(reqs, cancels), typed)


# --- risk and export ------------------------------------------------------------------

def payment_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a fraud model reads about each valid payment request."""
    return risk.payment_features(_requests(spark, data_dir), typed_ledger(spark, data_dir))


def pass_through_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.pass_through_accounts(typed_ledger(spark, data_dir))


def bank_failure_stress_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.bank_failure_stress(typed_ledger(spark, data_dir))


def pseudonymized_ledger_export(spark: SparkSession, data_dir: str,
                                secret: bytes | None = None) -> DataFrame:
    """The ledger written under pseudonyms to a folder of its own, and read back.

    Without a ``secret`` one is drawn for this export and forgotten, so that it can't be
    linked to other exports.
    """
    out = f"{work_dir(spark, 'export')}/ledger"
    privacy.pseudonymize(tables.read_ledger_entries(spark, data_dir),
                         secret or secrets.token_bytes(32)).write.parquet(out)
    return spark.read.parquet(out)
