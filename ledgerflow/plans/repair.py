"""Jobs that bring a ledger store in order; each can be repeated without harm."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import starts_with
from ledgerflow.operators import corrections, ledger, messages
from ledgerflow.session import work_dir
from ledgerflow.sources import stores
from ledgerflow.sources.stores import LedgerStore, TopicStore

CREDIT = ["institution_id", "user_id", "net_change", "note"]


def correct_ledger(spark: SparkSession, store: LedgerStore, network: str = ledger.NETWORK
                   ) -> DataFrame:
    """Posts what ``corrections`` finds missing or doubled, and returns it."""
    found = f"{work_dir(spark, 'corrections')}/found"
    corrections.corrections(stores.read_ledger(spark, store), network).write.parquet(found)
    posted = spark.read.parquet(found)
    stores.append_ledger(corrections.correcting_entries(posted), store)
    return posted


def post_missed_credits(spark: SparkSession, source: TopicStore, store: LedgerStore,
                        since: dt.datetime | None = None, starting_offsets: str = "earliest",
                        fail_on_data_loss: bool = True, network: str = ledger.NETWORK) -> DataFrame:
    """Replays the bank topics and posts each credit that the ledger lacks; returns them.

    Reading starts at ``since`` or at given offsets (see ``stores.read_topics``), and fails
    if records from there on were deleted, unless told to go on.  A credit is there if the
    ledger has an entry with its account, amount and note.  Records that give the same entry
    post it once, dated by the earliest of them.
    """
    records = stores.read_topics(
        spark, source, prefix=messages.BANK_TOPIC_PREFIX, starting_offsets=starting_offsets,
        since=since, fail_on_data_loss=fail_on_data_loss, streaming=False)
    credits = (ledger.credit_entries(messages.decode(records), network, keep_position=False)
               .groupBy(*CREDIT).agg(F.min("posted_at").alias("posted_at")))
    held = stores.read_ledger(spark, store).where(
        starts_with("note", ledger.credit_prefix(network))).select(*CREDIT)
    found = f"{work_dir(spark, 'missed-credits')}/found"
    credits.join(held, CREDIT, "left_anti").select(*stores.LEDGER_COLUMNS).write.parquet(found)
    missed = spark.read.parquet(found)
    stores.append_ledger(missed, store)
    return missed
