"""Small helpers shared by the functions that run inside Spark tasks."""

from __future__ import annotations

import ctypes
import gc
import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from ledgerflow.udf import ship_by_value


def slices(batch: pa.RecordBatch, column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts a batch so that a text column holds about ``limit`` bytes in each part.

    Python objects for words take many times the room of the text itself; parts
    of bounded size keep a task's memory the same for short and long texts.
    A single text over the limit is a part of its own.
    """
    lengths = pa.compute.fill_null(pa.compute.binary_length(batch[column]), 0).to_pylist()
    start, size = 0, 0
    for i, length in enumerate(lengths):
        if size and size + length > limit:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += length
    if start < batch.num_rows:
        yield batch.slice(start)


def schema_with(df: DataFrame, name: str, kind: DataType) -> StructType:
    """The schema of ``df`` with one more column at its end."""
    return StructType([*df.schema.fields, StructField(name, kind)])


def whole_row(df: DataFrame) -> Column:
    """All columns as one struct, so that helper columns cannot clash with their names."""
    return F.struct(*[F.col(f"`{name}`") for name in df.columns]).alias("_row")


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The column's values, with null as the empty text."""
    return [x or "" for x in batch[column].to_pylist()]


def release_memory() -> None:
    """Hands memory that a task has freed back to the system.

    Python workers live on between tasks; what they keep is missing to later stages.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def shared(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """Broadcasts an object of this package; tasks call the result to get their copy.

    Plain broadcasts name the object's class, which executors without an installed copy
    of the package could not load.
    """
    held = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(held.value)


ship_by_value(__name__)
