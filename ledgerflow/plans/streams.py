"""Streaming jobs run over the hub's tables until every record is consumed.

Each function starts the job on the tables of ``data_dir`` read as streams,
with the ``availableNow`` trigger (all input, then stop), under fresh
checkpoint and output folders inside the session's checkpoint root, and
returns what the job wrote, read back as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import balances, ledger, messages, payments
from ledgerflow.operators.admission import ACCEPTED, admit
from ledgerflow.operators.settlement import hub_messages
from ledgerflow.schemas import RAW_LEDGER, SENDER, TOPIC_RECORD
from ledgerflow.session import work_dir
from ledgerflow.sources import stores, tables, versioned
from ledgerflow.sources.stores import LedgerStore, TopicStore
from ledgerflow.streaming import jobs
from ledgerflow.streaming.admission import AdmissionStore, credit_stream, start_admission
from ledgerflow.streaming.alerts import overdue_payments, payment_progress, start_overdue_watch

ONCE = {"availableNow": True}


def sized(spark: SparkSession):
    """State partitions for jobs run here: one per core of the cluster."""
    return jobs.state_partitions(spark, spark.sparkContext.defaultParallelism)


def hub_dump(data_dir: str) -> TopicStore:
    return TopicStore.dump(data_dir, "topic_records.parquet")


def _ledger_stream(spark, data_dir, max_files_per_trigger=None) -> DataFrame:
    return stores.read_raw_ledger(spark, data_dir, "ledger_entries.parquet", streaming=True,
                                  max_files_per_trigger=max_files_per_trigger)


def load_ledger(spark: SparkSession, data_dir: str, store: LedgerStore) -> None:
    """Load the typed ``ledger_entries`` table into a ledger store (batch append)."""
    stores.append_ledger(ledger.normalize(tables.read_ledger_entries(spark, data_dir)), store)


def topic_stream_read(spark: SparkSession, data_dir: str,
                      topics: tuple[str, ...] = (messages.HUB_TOPIC,),
                      prefix: str | None = messages.BANK_TOPIC_PREFIX) -> DataFrame:
    """Subscribe to the named topics and every topic starting with ``prefix``."""
    work = work_dir(spark, "topic-read")
    stream = stores.read_topics(spark, hub_dump(data_dir), topics=list(topics), prefix=prefix)
    (stream.writeStream.format("parquet").option("path", f"{work}/out")
     .option("checkpointLocation", f"{work}/checkpoint").trigger(**ONCE).start()
     .awaitTermination())
    return spark.read.schema(TOPIC_RECORD).parquet(f"{work}/out")


def topic_fanout_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the hub topic as a stream, append rows to their topics, read all back."""
    work = work_dir(spark, "fanout")
    routed = messages.route(stores.read_topics(spark, hub_dump(data_dir),
                                               topics=[messages.HUB_TOPIC]))
    sink = TopicStore(f"{work}/topics")
    stores.write_topics(routed.filter(F.col("topic").isNotNull()), sink,
                        f"{work}/checkpoint", "router", ONCE).awaitTermination()
    return stores.read_topics(spark, sink, prefix="", streaming=False).select(
        "topic", "value", "record_time")


def hub_router(spark: SparkSession, data_dir: str) -> DataFrame:
    work = work_dir(spark, "router")
    sink = TopicStore(f"{work}/topics")
    jobs.start_router(spark, hub_dump(data_dir), sink, f"{work}/checkpoint",
                      f"{work}/rejects", ONCE).await_termination()
    return stores.read_topics(spark, sink, prefix="", streaming=False).select(
        "topic", "value", "record_time")


def bank_receiver(spark: SparkSession, data_dir: str, institution: str | None = None
                  ) -> DataFrame:
    work = work_dir(spark, "receiver")
    store = LedgerStore(f"{work}/ledger")
    jobs.start_receiver(spark, hub_dump(data_dir), store, f"{work}/checkpoint",
                        f"{work}/rejects", institution, ONCE).await_termination()
    return stores.read_ledger(spark, store)


def receiver_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    work = work_dir(spark, "receiver-dedup")
    store = LedgerStore(f"{work}/ledger")
    with sized(spark):
        job = jobs.start_dedup_receiver(spark, hub_dump(data_dir), store, f"{work}/checkpoint",
                                        f"{work}/rejects", trigger=ONCE)
    job.await_termination()
    return stores.read_ledger(spark, store)


def ledger_stream_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed entries loaded in batch, receiver credits appended as a stream,
    the whole store read back together."""
    work = work_dir(spark, "ledger-stream-append")
    store = LedgerStore(f"{work}/ledger")
    load_ledger(spark, data_dir, store)
    jobs.start_receiver(spark, hub_dump(data_dir), store, f"{work}/checkpoint",
                        f"{work}/rejects", None, ONCE).await_termination()
    return stores.read_ledger(spark, store)


def ledger_scan(spark: SparkSession, data_dir: str, institution: str | None = None
                ) -> DataFrame:
    """A snapshot of one bank's ledger (or all banks'), read where it is stored."""
    store = LedgerStore(f"{data_dir}/ledger", (data_dir, "ledger_entries.parquet"))
    return stores.read_ledger(spark, store, institution)


def ledger_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed ledger plus this batch's debits, appended in batch and read back."""
    store = LedgerStore(f"{work_dir(spark, 'ledger-append')}/ledger")
    load_ledger(spark, data_dir, store)
    reqs = payments.build_payments(tables.read_requests(spark, data_dir))
    typed = ledger.normalize(tables.read_ledger_entries(spark, data_dir))
    pending = payments.pending_payments(reqs, tables.read_cancellations(spark, data_dir))
    accepted = admit(pending, typed).filter(F.col("status") == ACCEPTED)
    stores.append_ledger(ledger.debit_entries(accepted, keep_payment_id=False), store)
    return stores.read_ledger(spark, store)


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted payments published to the hub topic, read back from it."""
    sink = TopicStore(f"{work_dir(spark, 'publish')}/topics")
    reqs = payments.build_payments(tables.read_requests(spark, data_dir))
    typed = ledger.normalize(tables.read_ledger_entries(spark, data_dir))
    pending = payments.pending_payments(reqs, tables.read_cancellations(spark, data_dir))
    accepted = admit(pending, typed).filter(F.col("status") == ACCEPTED)
    stores.publish(hub_messages(accepted), sink, writer="submission")
    return stores.read_topics(spark, sink, topics=[messages.HUB_TOPIC], streaming=False).select(
        "topic", "value", "record_time")


def ledger_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    work = work_dir(spark, "ledger-tail")
    jobs.start_ledger_tail(_ledger_stream(spark, data_dir), f"{work}/out",
                           f"{work}/checkpoint", ONCE).awaitTermination()
    return spark.read.schema(RAW_LEDGER).parquet(f"{work}/out")


def _monitor_result(spark, work, query, result: DataFrame) -> DataFrame:
    """The table that a monitor of ``result`` left; empty if there was nothing to read."""
    query.awaitTermination()
    found = versioned.read_latest(spark, f"{work}/table")
    return spark.createDataFrame([], result.schema) if found is None else found


def _account_result(spark, work, query, typed: DataFrame) -> DataFrame:
    """The balance table that a job left; empty if there was nothing to read."""
    query.awaitTermination()
    found = jobs.account_table(f"{work}/table").read(spark)
    return spark.createDataFrame([], balances.user_balances(typed).schema) if found is None \
        else found


def user_balance_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    work = work_dir(spark, "user-monitor")
    typed = ledger.normalize(_ledger_stream(spark, data_dir))
    with sized(spark):
        q = jobs.start_user_monitor(typed, f"{work}/table", f"{work}/checkpoint", ONCE)
    return _account_result(spark, work, q, typed).orderBy(*jobs.user_balance_order())


def liquidity_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    work = work_dir(spark, "liquidity-monitor")
    typed = ledger.normalize(_ledger_stream(spark, data_dir))
    with sized(spark):
        q = jobs.start_liquidity_monitor(typed, f"{work}/table", f"{work}/checkpoint", ONCE)
    return _monitor_result(spark, work, q, balances.institution_liquidity(typed)).orderBy(
        F.col("institution_id").asc_nulls_first())


def monitor_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The liquidity aggregate emitted whole to a table sink, replacing each emission."""
    work = work_dir(spark, "monitor-snapshot")
    typed = ledger.normalize(_ledger_stream(spark, data_dir))
    with sized(spark):
        q = jobs.monitor(balances.institution_liquidity(typed), f"{work}/table",
                         f"{work}/checkpoint", ONCE)
    return _monitor_result(spark, work, q, balances.institution_liquidity(typed))


def balance_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    work = work_dir(spark, "balance-upsert")
    typed = ledger.normalize(_ledger_stream(spark, data_dir))
    q = jobs.start_balance_upsert(typed, f"{work}/table", f"{work}/checkpoint", ONCE)
    return _account_result(spark, work, q, typed)


def overdue_credit_alerts(spark: SparkSession, data_dir: str, limit: int = 600) -> DataFrame:
    """Payments whose recipients were not credited within ``limit`` seconds, as the watch
    over the ledger lists them."""
    work = work_dir(spark, "overdue")
    typed = ledger.normalize(_ledger_stream(spark, data_dir))
    with sized(spark):
        q = start_overdue_watch(typed, f"{work}/payments", f"{work}/checkpoint", limit, ONCE)
    q.awaitTermination()
    found = overdue_payments(spark, f"{work}/payments", limit)
    return spark.createDataFrame([], payment_progress(typed, limit).drop("latest").schema) \
        if found is None else found


def hourly_volume_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    work = work_dir(spark, "hourly-volume")
    hub = stores.read_topics(spark, hub_dump(data_dir), topics=[messages.HUB_TOPIC])
    with sized(spark):
        q = jobs.monitor(jobs.hourly_volume(hub), f"{work}/table", f"{work}/checkpoint", ONCE)
    return _monitor_result(spark, work, q, jobs.hourly_volume(hub))


def _admitted(spark: SparkSession, data_dir: str, credits: DataFrame | None = None) -> DataFrame:
    """Decisions on the request table read as a stream."""
    store = AdmissionStore(work_dir(spark, "stream-admission"))
    requests = payments.build_payments(tables.stream_table(spark, data_dir, "payment_requests"))
    with sized(spark):
        job = start_admission(spark, requests, tables.read_cancellations(spark, data_dir),
                              ledger.normalize(tables.read_ledger_entries(spark, data_dir)), store,
                              credits, ONCE)
    job.awaitTermination()
    return store.read(spark).select("payment_id", *SENDER, "seq", "amount", "balance", "status")


def stream_funds_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered admission over the request table read as a stream."""
    return _admitted(spark, data_dir)


def admit_with_credit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered admission where credits from the bank topics, a second stream, can be spent
    as soon as they arrive."""
    return _admitted(spark, data_dir, credit_stream(stores.read_topics(
        spark, hub_dump(data_dir), prefix=messages.BANK_TOPIC_PREFIX)))


def end_to_end_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole chain over the tables: requests arrive as a stream, the ledger
    store starts with the typed ledger; returns the live liquidity once every
    stage has drained."""
    from ledgerflow.streaming.pipeline import HubLayout, drain, start_pipeline
    layout = HubLayout(work_dir(spark, "hub"))
    load_ledger(spark, data_dir, layout.ledger)
    requests = payments.build_payments(tables.stream_table(spark, data_dir, "payment_requests"))
    # The live monitor refreshes every second here instead of every 30 seconds, so
    # draining does not wait on the display interval.
    with sized(spark):
        job, stages = start_pipeline(spark, requests,
                                     tables.read_cancellations(spark, data_dir), layout,
                                     monitor_trigger={"processingTime": "1 second"})
    try:
        drain(stages)
    finally:
        job.stop()
    return versioned.read_latest(spark, layout.liquidity)
