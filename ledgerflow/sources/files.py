"""Folders on any file system that Spark can reach."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _opened(spark: SparkSession, path: str):
    """The Hadoop path and its file system."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    place, system = _opened(spark, path)
    return system.exists(place)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Immediate subfolders, sorted; none if ``path`` does not exist."""
    place, system = _opened(spark, path)
    if not system.exists(place):
        return []
    return sorted(s.getPath().toString() for s in system.listStatus(place) if s.isDirectory()
                  and not s.getPath().getName().startswith(("_", ".")))


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Creates ``path``, so that a stream can watch it before its writer has started."""
    place, system = _opened(spark, path)
    system.mkdirs(place)


def remove(spark: SparkSession, path: str) -> None:
    place, system = _opened(spark, path)
    system.delete(place, True)


def write_once(rows: DataFrame, path: str) -> None:
    """Writes a folder that appears as a whole and is never written again.

    Streams that watch the folder above therefore meet its rows once, even if a micro-batch
    is repeated.  This takes a file system that renames folders in one step.
    """
    spark = rows.sparkSession
    if exists(spark, path):
        return
    above, name = path.rstrip("/").rsplit("/", 1)
    hidden = f"{above}/_{uuid.uuid4().hex}"
    rows.write.parquet(hidden)
    place, system = _opened(spark, hidden)
    if not system.rename(place, _opened(spark, path)[0]) and not exists(spark, path):
        raise OSError(f"could not move {hidden} to {name}")
