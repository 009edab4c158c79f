"""Reading the hub's raw tables with declared schemas.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``.  A declared
schema keeps ids as text ('0003' stays '0003') and lets Catalyst prune columns
and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def open_files(spark: SparkSession, reader, folder: str, name: str) -> DataFrame:
    """Opens ``name`` inside ``folder`` with a batch or streaming reader.

    A streaming file source watches a folder.  If ``name`` is a folder itself, a table of
    many files, that one is watched; otherwise ``folder`` is, and only files that match
    ``name`` (which may be a pattern) are let through.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name.replace('*', '_')}")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if "*" not in name and files.exists(path) and files.getFileStatus(path).isDirectory():
        return reader.parquet(f"{folder.rstrip('/')}/{name}")
    return reader.option("pathGlobFilter", name).parquet(folder.rstrip("/"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one raw table under its declared schema."""
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one raw table: every existing file, then new ones.

    The table may be one file or a folder of files.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return open_files(spark, reader, data_dir, f"{name}.parquet")


def read_ledger_entries(spark, data_dir):
    return read_table(spark, data_dir, "ledger_entries")


def read_requests(spark, data_dir):
    return read_table(spark, data_dir, "payment_requests")


def read_cancellations(spark, data_dir):
    return read_table(spark, data_dir, "cancellations")


def read_topic_records(spark, data_dir):
    return read_table(spark, data_dir, "topic_records")


def read_institutions(spark, data_dir):
    return read_table(spark, data_dir, "institutions")
