"""Tables that keep one row per key and are written in changes.

A writer stores only the rows that changed, in a folder ``v=<version>``; readers take the
newest row of each key.  Now and then all rows are written together as ``full=<version>``,
from which reading then starts, so that neither old changes nor their number add up.  A
folder counts once Spark's ``_SUCCESS`` marker is in it.  Writing a version again replaces
it, which makes a repeated micro-batch harmless.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.files import exists, remove, subfolders

VERSION = "_version"


@dataclass
class KeyedTable:
    """One row for each combination of ``keys``, null included, under ``path``."""

    path: str
    keys: list[str]
    #: Changes between two folders that hold all rows.
    compact_every: int = 16
    _made: list[str] = field(default_factory=list)

    def _folder(self, kind: str, version: int) -> str:
        return f"{self.path.rstrip('/')}/{kind}={version:020d}"

    def _committed(self, spark: SparkSession, kind: str) -> list[int]:
        names = [f.rstrip("/").rsplit("/", 1)[-1] for f in subfolders(spark, self.path)]
        found = [int(n.split("=")[1]) for n in names if n.startswith(f"{kind}=")]
        return sorted(v for v in found if exists(spark, f"{self._folder(kind, v)}/_SUCCESS"))

    def versions(self, spark: SparkSession) -> list[int]:
        """Committed versions that are still stored as changes or as all rows."""
        return sorted({*self._committed(spark, "v"), *self._committed(spark, "full")})

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The table as of its newest version, or the newest one under ``before``; None if
        there is none."""
        def older(kind: str) -> list[int]:
            return [v for v in self._committed(spark, kind) if before is None or v < before]

        full = older("full")[-1:]
        changes = [v for v in older("v") if not full or v > full[0]]
        folders = [self._folder("full", v) for v in full] + [self._folder("v", v) for v in changes]
        if not folders:
            return None
        rows = spark.read.parquet(*folders)
        if len(folders) == 1:
            return rows.drop(VERSION)
        names = [c for c in rows.columns if c not in (*self.keys, VERSION)]
        return rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*names), VERSION).alias("_row")).select(*self.keys, "_row.*")

    def touched(self, changes: DataFrame, before: int) -> DataFrame | None:
        """The stored rows whose keys ``changes`` names."""
        rows = self.read(changes.sparkSession, before)
        if rows is None:
            return None
        same = [F.col(f"r.{k}").eqNullSafe(F.col(f"c.{k}")) for k in self.keys]
        return rows.alias("r").join(changes.select(*self.keys).distinct().alias("c"), same,
                                    "left_semi")

    def write(self, changed: DataFrame, version: int) -> None:
        """Stores the new rows of the changed keys as ``version``, which must be the newest."""
        spark = changed.sparkSession
        self._store(changed, "v", version)
        full = [v for v in self._committed(spark, "full") if v < version]
        if len([v for v in self._committed(spark, "v") if not full or v > full[-1]]) \
                > self.compact_every:
            self._store(self.read(spark, version + 1), "full", version)
            # Readers may still hold what the last full version replaced.
            old = [f for f in self._made if full and int(f.rsplit("=", 1)[1]) < full[-1]]
            for folder in old:
                remove(spark, folder)
                self._made.remove(folder)

    def _store(self, rows: DataFrame, kind: str, version: int) -> None:
        folder = self._folder(kind, version)
        rows.withColumn(VERSION, F.lit(version).cast("long")).write.mode("overwrite").parquet(folder)
        if folder not in self._made:
            self._made.append(folder)
