"""The hub's long-running jobs as Structured Streaming queries.

Every job takes its session, sources, sinks and a checkpoint folder of its
own as arguments; each query keeps its checkpoint apart from its data, so a
restart resumes from the saved position with nothing lost or doubled.  Bad
input never stops a job: unroutable or malformed records go, raw, to a
rejects location.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators import balances, ledger, messages
from ledgerflow.schemas import ACCOUNT, TOPIC_RECORD, TOTAL
from ledgerflow.sources import stores, versioned
from ledgerflow.sources.keyed import KeyedTable
from ledgerflow.sources.stores import LedgerStore, TopicStore

DEFAULT_MONITOR_TRIGGER = {"processingTime": "30 seconds"}


@contextmanager
def state_partitions(spark: SparkSession, n: int | None):
    """Start stateful queries inside this block to give them ``n`` state
    partitions.  A query takes the setting once, when it is first started on
    a new checkpoint (Spark copies the session then), so the caller's session
    is restored right after."""
    if n is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


@dataclass
class Job:
    """The streaming queries that make up one job."""

    queries: list[StreamingQuery] = field(default_factory=list)

    def await_termination(self) -> None:
        for q in self.queries:
            q.awaitTermination()

    def process_all_available(self) -> None:
        for q in self.queries:
            q.processAllAvailable()

    def stop(self) -> None:
        for q in self.queries:
            q.stop()


def _raw_records(df: DataFrame) -> DataFrame:
    return df.select(*[f.name for f in TOPIC_RECORD.fields])


def _write_rejects(df: DataFrame, path: str, checkpoint: str, trigger: dict | None,
                   name: str | None) -> StreamingQuery:
    w = (df.writeStream.outputMode("append").format("parquet").option("path", path)
         .option("checkpointLocation", checkpoint))
    if name:
        w = w.queryName(name)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def start_router(spark: SparkSession, source: TopicStore, sink: TopicStore, checkpoint: str,
                 rejects: str, trigger: dict | None = None,
                 prefix: str = messages.BANK_TOPIC_PREFIX, writer: str = "router",
                 starting_offsets: str = "earliest", fail_on_data_loss: bool = True) -> Job:
    """Move hub records to the topic of the bank named in their fourth field.

    Stateless: the payload and record time pass through unchanged.  Records
    with no value or fewer than four fields cannot be routed and are written
    to ``rejects``.
    """
    hub = stores.read_topics(spark, source, topics=[messages.HUB_TOPIC],
                             starting_offsets=starting_offsets,
                             fail_on_data_loss=fail_on_data_loss)
    routed = hub.withColumn("topic", messages.route_topic(prefix))
    good = routed.filter(F.col("topic").isNotNull())
    bad = _raw_records(hub.filter(messages.route_topic(prefix).isNull()))
    return Job([
        stores.write_topics(good, sink, f"{checkpoint}/routed", writer, trigger),
        _write_rejects(bad, rejects, f"{checkpoint}/rejects", trigger, None),
    ])


def receiver_credits(records: DataFrame, network: str = ledger.NETWORK) -> tuple[DataFrame,
                                                                                 DataFrame]:
    """(credits, malformed raw records) from bank-topic records."""
    decoded = messages.decode(records)
    credits = ledger.credit_entries(decoded, network, keep_position=False)
    bad = decoded.filter(F.col("reject_reason").isNotNull()).select(
        "topic", "record_partition", "record_offset",
        F.col("_record_time_full").alias("record_time"), F.col("_value").alias("value"))
    return credits, bad


def _bank_topics(spark, source, institution, starting_offsets, fail_on_data_loss):
    if institution is None:
        return stores.read_topics(spark, source, prefix=messages.BANK_TOPIC_PREFIX,
                                  starting_offsets=starting_offsets,
                                  fail_on_data_loss=fail_on_data_loss)
    return stores.read_topics(spark, source, topics=[messages.BANK_TOPIC_PREFIX + institution],
                              starting_offsets=starting_offsets,
                              fail_on_data_loss=fail_on_data_loss)


def start_receiver(spark: SparkSession, source: TopicStore, store: LedgerStore, checkpoint: str,
                   rejects: str, institution: str | None = None, trigger: dict | None = None,
                   network: str = ledger.NETWORK, writer: str = "receiver",
                   starting_offsets: str = "earliest", fail_on_data_loss: bool = True) -> Job:
    """Decode bank-topic records and post each recipient's credit to the ledger.

    All banks' topics by default, one bank's when ``institution`` is given.
    Credits are appended exactly once (checkpointed file sink); malformed
    records go raw to ``rejects``.
    """
    records = _bank_topics(spark, source, institution, starting_offsets, fail_on_data_loss)
    credits, bad = receiver_credits(records, network)
    return Job([
        stores.write_ledger(credits, store, f"{checkpoint}/credits", writer, trigger),
        _write_rejects(bad, rejects, f"{checkpoint}/rejects", trigger, None),
    ])


def start_dedup_receiver(spark: SparkSession, source: TopicStore, store: LedgerStore,
                         checkpoint: str, rejects: str, institution: str | None = None,
                         trigger: dict | None = None, network: str = ledger.NETWORK,
                         writer: str = "receiver", starting_offsets: str = "earliest",
                         fail_on_data_loss: bool = True) -> Job:
    """The bank receiver, crediting each (topic, payload) once, however late a
    copy arrives.

    A streaming aggregation keyed by (topic, payload) keeps the earliest
    record time; in update mode each micro-batch yields only the payloads it
    touched.  Their credits go to a table keyed the same way, so a copy that was
    recorded earlier than the one already credited corrects that credit's
    ``posted_at`` and adds none.  State is one row per payload, kept in the JVM
    state store.
    """
    records = _bank_topics(spark, source, institution, starting_offsets, fail_on_data_loss)
    decoded = messages.decode(records)
    ok = decoded.filter(F.col("reject_reason").isNull()
                        & F.col("topic").startswith(messages.BANK_TOPIC_PREFIX))
    # current_timestamp() is the micro-batch's own time, fixed in the offset log
    # and reused when a batch is replayed.
    seen = ok.withColumn("_batch_time", F.current_timestamp()).groupBy(
        "topic", F.col("_value").alias("value")).agg(
        F.min("_record_time_full").alias("record_time"),
        (F.min("_batch_time") != F.max("_batch_time")).alias("again"))
    table = store.keyed_writer(writer)

    def post(batch: DataFrame, batch_id: int) -> None:
        decoded = messages.decode(batch.select(
            "topic", F.lit(None).cast("int").alias("record_partition"),
            F.lit(None).cast("bigint").alias("record_offset"), "record_time", "value", "again"),
            keep=["again"])
        table.write(ledger.credit_entries(decoded, network, keep_position=False,
                                          keep=["topic", "_value", "again"]), batch_id)

    w = (seen.writeStream.outputMode("update").option("checkpointLocation",
                                                      f"{checkpoint}/credits")
         .foreachBatch(post))
    if trigger:
        w = w.trigger(**trigger)
    _, bad = receiver_credits(records, network)
    return Job([w.start(), _write_rejects(bad, rejects, f"{checkpoint}/rejects", trigger, None)])


def monitor(aggregate: DataFrame, sink: str | None = None, checkpoint: str | None = None,
            trigger: dict | None = None, order: list | None = None) -> StreamingQuery:
    """Emit a whole running aggregate on a fixed trigger (default 30 seconds).

    With ``sink=None`` each emission is printed to the console; with a folder,
    each emission replaces the previous one as a new committed version of
    that table (see ``sources.versioned``).
    """
    trigger = trigger or DEFAULT_MONITOR_TRIGGER
    out = aggregate.orderBy(*order) if order else aggregate
    w = out.writeStream.outputMode("complete").trigger(**trigger)
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    if sink is None:
        return w.format("console").option("truncate", "false").start()

    written: list[int] = []

    def emit(batch: DataFrame, batch_id: int) -> None:
        # Not the batch id: it starts again at 0 when a monitor restarts without a checkpoint.
        versions = versioned.committed_versions(batch.sparkSession, sink)
        written.append(versions[-1] + 1 if versions else 0)
        versioned.write_version(batch, sink, written[-1])
        versioned.drop_versions(batch.sparkSession, sink, written)

    return w.foreachBatch(emit).start()


def user_balance_order():
    return [F.col("balance").asc_nulls_first(), F.col("institution_id").asc_nulls_first(),
            F.col("user_id").asc_nulls_first()]


def keep_table(aggregate: DataFrame, table: KeyedTable, checkpoint: str | None = None,
               trigger: dict | None = None) -> StreamingQuery:
    """Keeps a running aggregate as a table with one row for each of its groups.

    Every trigger (default 30 seconds) stores only the groups that changed; a reader always
    gets the whole result.
    """
    def emit(batch: DataFrame, batch_id: int) -> None:
        # Not the batch id: it starts again at 0 when a monitor restarts without a checkpoint.
        table.write(batch, max(table.versions(batch.sparkSession), default=-1) + 1)

    w = aggregate.writeStream.outputMode("update").trigger(**(trigger or DEFAULT_MONITOR_TRIGGER))
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    return w.foreachBatch(emit).start()


def start_user_monitor(ledger_stream: DataFrame, sink: str | None = None,
                       checkpoint: str | None = None, trigger: dict | None = None
                       ) -> StreamingQuery:
    """All-time balance and latest activity per account.

    The console shows the whole result at each trigger, lowest balances first.  A folder
    holds it as an ``account_table``, of which a trigger rewrites only the accounts that
    changed; order it when reading.  No watermark: late and out-of-order entries all count
    and nothing expires.
    """
    totals = balances.user_balances(ledger_stream)
    if sink is None:
        return monitor(totals, None, checkpoint, trigger, user_balance_order())
    return keep_table(totals, account_table(sink), checkpoint, trigger)


def account_table(path: str) -> KeyedTable:
    """A stored table of account balances, as the user monitor and the balance upsert keep it."""
    return KeyedTable(path, ACCOUNT)


def start_liquidity_monitor(ledger_stream: DataFrame, sink: str | None = None,
                            checkpoint: str | None = None, trigger: dict | None = None
                            ) -> StreamingQuery:
    """All-time liquidity and latest activity of every bank, in one aggregate."""
    return monitor(balances.institution_liquidity(ledger_stream), sink, checkpoint, trigger,
                   [F.col("institution_id").asc_nulls_first()])


def start_ledger_tail(raw_stream: DataFrame, sink: str | None, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Pass every stored ledger row through unchanged, to the console or a folder."""
    w = raw_stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    if sink is None:
        return w.format("console").start()
    return w.format("parquet").option("path", sink).start()


def start_balance_upsert(ledger_stream: DataFrame, table: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Merge each micro-batch of typed entries into a persistent balance table.

    Each batch's entries are reduced to one row per touched account and added to what the
    table holds for these accounts; other rows are neither read into the merge nor written.
    The new rows are stored under the batch id and the old ones taken from before it, so a
    repeated batch changes nothing.  Read it with ``account_table(table).read(spark)``.
    """
    accounts = account_table(table)

    def merge(batch: DataFrame, batch_id: int) -> None:
        delta = balances.user_balances(batch)
        held = accounts.touched(delta, batch_id)
        merged = delta if held is None else held.unionByName(delta).groupBy(*ACCOUNT).agg(
            F.sum("balance").cast(TOTAL).alias("balance"),
            F.max("last_activity").alias("last_activity"))
        accounts.write(merged, batch_id)

    w = (ledger_stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
         .foreachBatch(merge))
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def hourly_volume(hub_records: DataFrame) -> DataFrame:
    """Hub payments per hour of send time and recipient bank (a streaming aggregate).

    No watermark, so a record counts however late it arrives.
    """
    ok = messages.decode(hub_records).filter(
        (F.col("topic") == messages.HUB_TOPIC) & F.col("reject_reason").isNull())
    agg = ok.groupBy(F.window("sent_at", "1 hour").alias("w"), "recipient_institution_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "recipient_institution_id", "payments", "amount")
