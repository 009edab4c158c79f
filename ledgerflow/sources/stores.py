"""Topic stores and the ledger store.

Topics live in Kafka or, offline, in a folder of Parquet files; the ledger is
a folder of Parquet files partitioned by bank.  Every writer -- a batch
appender or a streaming query -- gets a subfolder of its own: a streaming
file sink keeps a ``_spark_metadata`` log that readers trust, so rows
appended to that folder any other way would be invisible.  Readers union the
writers' subfolders, each read under a declared schema.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from ledgerflow.operators.ledger import normalize
from ledgerflow.schemas import LEDGER, RAW_LEDGER, TOPIC_RECORD
from ledgerflow.sources.files import subfolders
from ledgerflow.sources.keyed import KeyedTable
from ledgerflow.sources.tables import open_files

TOPIC_COLUMNS = [f.name for f in TOPIC_RECORD.fields]
LEDGER_COLUMNS = [f.name for f in LEDGER.fields]
# Partition column of the ledger store.  A prefix keeps '' and NULL bank ids
# apart, which a plain partition value would merge.
BANK_PART = "bank_part"
TOPIC_PART = "topic_part"
# Longest text, in bytes, that names a folder itself; a longer one is replaced by its hash,
# since file systems refuse long names.
_LONGEST_NAME = 60


def _part(text: Column) -> Column:
    """A short, safe partition value for any text; NULL stays NULL."""
    return F.when(F.octet_length(text) <= _LONGEST_NAME, F.concat(F.lit("b"), text)).when(
        text.isNotNull(), F.concat(F.lit("h"), F.md5(text.cast("binary"))))


def _part_name(text: str) -> str:
    """What ``_part`` gives for a known text."""
    raw = text.encode()
    return f"b{text}" if len(raw) <= _LONGEST_NAME else f"h{hashlib.md5(raw).hexdigest()}"


def _gathered(rows: DataFrame, part: str) -> DataFrame:
    """Brings the rows of a partition together before they are written, so that the number
    of files follows the data and not the number of tasks; a large partition is split."""
    return rows.hint("rebalance", F.col(part))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


@dataclass
class TopicStore:
    """Where topic records live.

    ``format="kafka"`` reads and writes a Kafka cluster named in ``options``
    (``kafka.bootstrap.servers`` ...).  ``format="parquet"`` uses ``location``:
    one subfolder per writer, each partitioned by topic.  A raw broker dump
    (one flat Parquet dataset with a ``topic`` column) is read with
    ``dump_glob`` naming its file(s) inside ``location``.
    """

    location: str
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    dump_glob: str | None = None
    single: bool = False

    @classmethod
    def dump(cls, folder: str, file_name: str) -> TopicStore:
        """A raw broker dump: one flat Parquet dataset with a ``topic`` column."""
        return cls(location=folder.rstrip("/"), dump_glob=file_name, single=True)

    def of_writer(self, writer: str) -> TopicStore:
        """Only what one writer appended (one dataset, partitioned by topic)."""
        return TopicStore(self.writer_path(writer), self.format, self.options, single=True)

    def writer_path(self, writer: str) -> str:
        return f"{self.location.rstrip('/')}/{writer}"


def _topic_filter(df: DataFrame, topics: list[str] | None, prefix: str | None) -> DataFrame:
    """Records of the named topics or of any topic starting with ``prefix``."""
    cond = None
    if topics is not None:
        cond = F.col("topic").isin(list(topics))
    if prefix is not None:
        p = F.col("topic").startswith(prefix)
        cond = p if cond is None else (cond | p)
    return df if cond is None else df.filter(cond)


# Topic stores keep the topic as data and are partitioned by a short form of it, which the
# file source places last.
_PARTITIONED_TOPIC_RECORD = StructType([*TOPIC_RECORD.fields,
                                        StructField(TOPIC_PART, StringType())])


def _file_readers(spark: SparkSession, store: TopicStore, streaming: bool,
                  max_files_per_trigger: int | None):
    schema = TOPIC_RECORD if store.dump_glob else _PARTITIONED_TOPIC_RECORD

    def reader():
        r = (spark.readStream if streaming else spark.read).schema(schema)
        if streaming and max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return r
    if store.single:
        if store.dump_glob:
            return [open_files(spark, reader(), store.location, store.dump_glob)]
        return [reader().parquet(store.location)]
    return [reader().parquet(p) for p in subfolders(spark, store.location)]


class RecordsLost(RuntimeError):
    """Records from the chosen position on are no longer there."""


def _from_position(records: DataFrame, stored: DataFrame, starting_offsets: str,
                   since: dt.datetime | None, fail_on_data_loss: bool) -> DataFrame:
    """Only the records of a file store from a position on.

    A broker deletes records from the beginning of a partition, and offsets start at 0.  So
    a partition that now begins behind the position, and not at 0, has lost records.  There
    is one row per partition to compare with.
    """
    partition = ["topic", "record_partition"]
    heads = stored.where("record_offset IS NOT NULL").groupBy(*partition).agg(
        F.min("record_offset").alias("_head"), F.max("record_offset").alias("_end"),
        F.min_by("record_time", "record_offset").alias("_head_time"),
        *([] if since is None else [F.min(F.when(
            F.col("record_time") >= F.lit(since), F.col("record_offset"))).alias("_position")]))
    if since is not None:
        lost = (F.col("_head") > 0) & (F.col("_head_time") > F.lit(since))
    else:
        named = [(topic, int(part), int(offset)) for topic, parts in json.loads(
            starting_offsets).items() for part, offset in parts.items()]
        given = records.sparkSession.createDataFrame(
            named, "topic string, record_partition int, _position long")
        heads = given.join(heads, partition, "full")
        # As in Kafka, -2 is the earliest record and -1 the end.
        heads = heads.withColumn("_position", F.when(F.col("_position") == -1, F.col("_end") + 1)
                                 .when(F.col("_position") == -2, F.lit(0)).otherwise(F.col("_position")))
        lost = (F.col("_position") > 0) & (F.coalesce("_head", F.lit(2**62)) > F.col("_position"))
    if fail_on_data_loss:
        gone = heads.where(lost).select(*partition).limit(5).collect()
        if gone:
            raise RecordsLost("records after the starting position were deleted from "
                              + ", ".join(f"{r[0]}/{r[1]}" for r in gone))
    behind = heads.select(*partition, F.coalesce("_position", F.col("_end") + 1 if since else F.lit(0))
                          .alias("_position"))
    placed = records.join(behind, partition, "left")
    kept = F.coalesce(F.col("record_offset") >= F.col("_position"), F.lit(True))
    if since is not None:  # the position is where the first such record lies; later ones may be older
        kept = kept & (F.col("record_time") >= F.lit(since))
    return placed.where(kept).select(*TOPIC_COLUMNS)


def read_topics(spark: SparkSession, store: TopicStore, topics: list[str] | None = None,
                prefix: str | None = None, starting_offsets: str = "earliest",
                fail_on_data_loss: bool = True, streaming: bool = True,
                max_files_per_trigger: int | None = None, since: dt.datetime | None = None
                ) -> DataFrame:
    """Subscribe to named topics (or every topic starting with ``prefix``).

    Yields ``topic, record_partition, record_offset, record_time, value`` with
    the payload as text.  A new query starts at the earliest record, at ``starting_offsets``
    (Kafka's JSON form, ``{"topic": {"0": 17}}``; partitions not named there from their
    beginning), or with the records of the time ``since`` and later.  By default it fails if
    records from there on were deleted (``RecordsLost`` for file stores).
    """
    if store.format == "kafka":
        r = spark.readStream if streaming else spark.read
        r = r.format("kafka").options(**store.options)
        if prefix is None:
            r = r.option("subscribe", ",".join(topics or []))
        else:
            names = [re.escape(t) for t in (topics or [])] + [re.escape(prefix) + ".*"]
            r = r.option("subscribePattern", "|".join(names))
        if since is None:
            r = r.option("startingOffsets", starting_offsets)
        else:
            r = r.option("startingTimestamp", str(int(since.timestamp() * 1000)))
        r = r.option("failOnDataLoss", str(fail_on_data_loss).lower())
        df = r.load().select(
            "topic", F.col("partition").alias("record_partition"),
            F.col("offset").alias("record_offset"), F.col("timestamp").alias("record_time"),
            F.col("value").cast("string").alias("value"))
        return df if since is None else df.where(F.col("record_time") >= F.lit(since))

    def opened(streaming: bool) -> DataFrame:
        frames = _file_readers(spark, store, streaming, max_files_per_trigger)
        if not frames:
            raise FileNotFoundError(f"no topic data under {store.location}")
        if topics is not None and prefix is None and not store.dump_glob:
            parts = [_part_name(t) for t in topics]
            frames = [f.filter(F.col(TOPIC_PART).isin(parts)) for f in frames]
        return _topic_filter(_union(frames).select(*TOPIC_COLUMNS), topics, prefix)

    if since is None and starting_offsets == "earliest":
        return opened(streaming)
    return _from_position(opened(streaming), opened(False), starting_offsets, since,
                          fail_on_data_loss)


def write_topics(records: DataFrame, store: TopicStore, checkpoint: str, writer: str,
                 trigger: dict | None = None, query_name: str | None = None) -> StreamingQuery:
    """Append each streamed row (``topic, value, record_time``) to the topic it names.

    The file sink is checkpointed and exactly-once; its output is partitioned
    by topic, so 'institutionId_0003' and 'institutionId_00003' stay apart.  A topic may
    be any text, however long.
    """
    out = records.select("topic", "value", "record_time")
    if store.format != "kafka":
        out = out.withColumn(TOPIC_PART, _part(F.col("topic")))
    w = out.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if query_name:
        w = w.queryName(query_name)
    if trigger:
        w = w.trigger(**trigger)
    if store.format == "kafka":
        return w.format("kafka").options(**store.options).start()
    return (w.format("parquet").partitionBy(TOPIC_PART)
            .option("path", store.writer_path(writer)).start())


def publish(records: DataFrame, store: TopicStore, writer: str = "publish",
            mode: str = "append") -> None:
    """Batch write of ``topic, value, record_time`` rows to their topics.

    With ``mode="overwrite"`` a file store replaces what ``writer`` wrote before, which
    makes a repeated batch harmless; Kafka only appends.
    """
    out = records.select("topic", "value", "record_time")
    if store.format == "kafka":
        out.write.format("kafka").options(**store.options).save()
        return
    (_gathered(out.withColumn(TOPIC_PART, _part(F.col("topic"))), TOPIC_PART)
     .write.mode(mode).partitionBy(TOPIC_PART).parquet(store.writer_path(writer)))


@dataclass
class LedgerStore:
    """The ledger: typed entries in Parquet, one subfolder per writer,
    partitioned by bank.  ``batch`` holds batch appends; streaming writers use
    ``streams/<name>``.  ``dump`` may name an existing table of raw entries (its folder and
    file) that belongs to the ledger and is read where it is, without being copied."""

    location: str
    dump: tuple[str, str] | None = None

    @property
    def batch_path(self) -> str:
        return f"{self.location.rstrip('/')}/batch"

    def stream_path(self, writer: str) -> str:
        return f"{self.location.rstrip('/')}/streams/{writer}"

    def keyed_writer(self, writer: str) -> KeyedTable:
        """Credits of a writer that may correct them: one for each topic and payload.

        ``again`` marks rows that replace an earlier one of the same amount.
        """
        return KeyedTable(f"{self.location.rstrip('/')}/keyed/{writer}", ["topic", "_value"])

    def paths(self, spark: SparkSession) -> list[str]:
        """The writers' folders that exist: batch appends, then each stream."""
        subs = {p.rstrip("/").rsplit("/", 1)[-1]: p
                for p in subfolders(spark, self.location)}
        out = [subs["batch"]] if "batch" in subs else []
        if "streams" in subs:
            out += subfolders(spark, subs["streams"])
        return out


def _with_bank_part(entries: DataFrame) -> DataFrame:
    return entries.select(*LEDGER_COLUMNS,
                          _part(F.col("institution_id")).alias(BANK_PART))


def _bank_filter(df: DataFrame, institution: str | None) -> DataFrame:
    if institution is None:
        return df
    return df.filter((F.col(BANK_PART) == F.lit(_part_name(institution)))
                     & (F.col("institution_id") == F.lit(institution)))


_STORED = StructType(LEDGER.fields + [StructField(BANK_PART, StringType())])
_KEYED = StructType(LEDGER.fields + [StructField("again", BooleanType())])


def read_ledger(spark: SparkSession, store: LedgerStore, institution: str | None = None,
                streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """A snapshot (or, with ``streaming``, a stream from the first entry) of one
    bank's ledger or of all banks: batch and streaming appends together.

    Read under a declared schema so ids are never re-read as numbers; a given
    bank prunes the scan to its partition.
    """
    frames = []
    if store.dump:
        typed = normalize(read_raw_ledger(spark, *store.dump, streaming, max_files_per_trigger))
        frames.append(typed if institution is None else typed.filter(
            F.col("institution_id") == F.lit(institution)))
    for path in store.paths(spark):
        r = (spark.readStream if streaming else spark.read).schema(_STORED)
        if streaming and max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
        frames.append(_bank_filter(r.parquet(path), institution).select(*LEDGER_COLUMNS))

    for path in subfolders(spark, f"{store.location.rstrip('/')}/keyed"):
        if streaming:
            # A correction only moves a credit in time, so the first row of each is enough.
            rows = spark.readStream.schema(_KEYED).parquet(f"{path}/v=*").filter("NOT again")
        else:
            rows = store.keyed_writer(path.rstrip("/").rsplit("/", 1)[-1]).read(spark)
        if rows is not None:
            frames.append((rows if institution is None else rows.filter(
                F.col("institution_id") == F.lit(institution))).select(*LEDGER_COLUMNS))
    if not frames:
        raise FileNotFoundError(f"no ledger data under {store.location}")
    return _union(frames)


def append_ledger(entries: DataFrame, store: LedgerStore) -> None:
    """Batch append of typed entries, partitioned by bank."""
    (_gathered(_with_bank_part(entries), BANK_PART).write.mode("append").partitionBy(BANK_PART)
     .parquet(store.batch_path))


def write_ledger_batch(entries: DataFrame, path: str) -> None:
    """Write typed entries to ``path`` (replacing it), partitioned by bank; used
    for per-micro-batch folders inside a writer's folder."""
    (_gathered(_with_bank_part(entries), BANK_PART).write.mode("overwrite")
     .partitionBy(BANK_PART).parquet(path))


def write_ledger(entries: DataFrame, store: LedgerStore, checkpoint: str, writer: str,
                 trigger: dict | None = None, query_name: str | None = None) -> StreamingQuery:
    """Checkpointed, exactly-once streaming append of typed entries."""
    w = (_with_bank_part(entries).writeStream.outputMode("append").format("parquet")
         .partitionBy(BANK_PART).option("path", store.stream_path(writer))
         .option("checkpointLocation", checkpoint))
    if query_name:
        w = w.queryName(query_name)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def read_raw_ledger(spark: SparkSession, folder: str, file_name: str,
                    streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw ledger rows (amount as text, epoch seconds) from a Parquet dump."""
    r = (spark.readStream if streaming else spark.read).schema(RAW_LEDGER)
    if streaming and max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return open_files(spark, r, folder, file_name)
