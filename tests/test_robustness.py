"""Odd inputs and repeated runs: folder tables, bad messages, batches submitted twice."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import ledger, messages, reports
from ledgerflow.plans import batch, streams
from ledgerflow.schemas import TOPIC_RECORD
from ledgerflow.sources import stores
from ledgerflow.sources.stores import LedgerStore, TopicStore
from ledgerflow.streaming import jobs
from tests.conftest import TABLES, data_dir, spark_rows
from tests.helpers import ledger_df, raw_ledger_df, ts

ONCE = {"availableNow": True}


@pytest.fixture(scope="module")
def folder_tables(spark, tmp_path_factory):
    """The smallest tables, each as a folder of three files."""
    target = str(tmp_path_factory.mktemp("folders"))
    for name in TABLES:
        spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet")).repartition(
            3).write.parquet(f"{target}/{name}.parquet")
    return target


@pytest.mark.parametrize("job", [
    streams.topic_stream_read, streams.ledger_tail, streams.hub_router, streams.bank_receiver,
    streams.liquidity_monitor, streams.balance_snapshot_upsert, streams.hourly_volume_stream,
    streams.stream_funds_check], ids=lambda job: job.__name__)
def test_streams_read_tables_of_many_files(spark, folder_tables, job):
    rows = spark_rows(job(spark, folder_tables))
    assert rows and rows == spark_rows(job(spark, data_dir("sf0.001")))


def test_bad_messages_stop_no_job(spark, tmp_path):
    # Made-up messages with times and bank ids that no bank would send.
    values = ["9e28,0001,a,0002,b,1", "-1e15,0001,a,0002,b,1", "1774396838.5,0001,a,0002,b,2",
              f"1774396838.5,0001,a,{'x' * 300},b,3"]
    rows = [("central_topic", 0, i, ts(i), v) for i, v in enumerate(values)]
    rows += [(f"institutionId_{v.split(',')[3]}", 0, i, ts(i), v) for i, v in enumerate(values)]
    source, out = str(tmp_path / "in"), str(tmp_path)
    records = spark.createDataFrame(rows, TOPIC_RECORD)
    records.write.parquet(f"{source}/topic_records.parquet")
    assert messages.decode(records).where("reject_reason IS NOT NULL").count() == 4

    dump, topics, store = (TopicStore.dump(source, "topic_records.parquet"),
                           TopicStore(f"{out}/topics"), LedgerStore(f"{out}/ledger"))
    jobs.start_router(spark, dump, topics, f"{out}/c1", f"{out}/r1", ONCE).await_termination()
    long = "institutionId_" + "x" * 300
    assert stores.read_topics(spark, topics, topics=[long], streaming=False).count() == 1
    jobs.start_receiver(spark, dump, store, f"{out}/c2", f"{out}/r2", trigger=ONCE
                        ).await_termination()
    assert sorted(int(r["net_change"]) for r in stores.read_ledger(spark, store).collect()) == [2, 3]
    assert stores.read_ledger(spark, store, "x" * 300).count() == 1
    assert streams.hourly_volume_stream(spark, source).count() == 2
    assert batch.delivery_latency(spark, source).count() == 3


def test_unreadable_posting_times_are_null(spark):
    raw = raw_ledger_df(spark, [("1", "a", "5", 10**16, "x"), ("1", "a", "5", -10**16, "x")])
    assert [r["posted_at"] for r in ledger.normalize(raw).collect()] == [None, None]


def test_dormant_accounts_count_from_the_latest_entry_of_the_table(spark):
    day = 86_400
    rows = [("0001", "a", 5, 0, "x"), (None, "b", 5, 9 * day, "x")]
    assert [r["idle_days"] for r in reports.dormant_accounts(ledger_df(spark, rows)).collect()] == [9]


def test_days_are_utc_in_any_session(spark):
    late = dt.datetime(2026, 3, 25, 23, 30)
    zone = spark.conf.get("spark.sql.session.timeZone")
    entries = ledger_df(spark, [("0001", "a", 5, 11.5 * 3600, "x")])
    assert entries.first()["posted_at"].replace(tzinfo=None) == late
    try:
        for name in ("America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", name)
            fixed = entries.withColumn("posted_at", F.timestamp_seconds(F.lit(1774481400)))
            days = reports.institution_daily_liquidity(fixed).select(
                F.col("day").cast("string")).collect()
            assert days[0][0] == "2026-03-25"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
