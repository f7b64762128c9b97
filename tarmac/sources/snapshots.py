"""Saved tables that are replaced by newer versions, with a high-water mark.

A snapshot store is a folder holding ``data/version=N`` Parquet partitions and a
``marks`` table of ``(version, position)`` rows: the log position up to which
version N has merged changes.  Writing never overwrites files that a reader
may be scanning; the newest version replaces the older ones for readers, and
readers prune to it by partition.  Re-running a merge with the same changes
finds nothing above the mark and writes an identical version.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tarmac.sources.logs import read_if_written

MARK_SCHEMA = StructType([StructField("version", LongType()), StructField("position", LongType())])


@dataclass(frozen=True)
class SnapshotStore:
    spark: SparkSession
    folder: str

    @property
    def _data(self) -> str:
        return f"{self.folder}/data"

    @property
    def _marks(self) -> str:
        return f"{self.folder}/marks"

    def marks(self) -> DataFrame:
        return read_if_written(self.spark, self._marks, MARK_SCHEMA)

    def latest_version(self) -> int | None:
        """The newest version number (a one-row metadata read), or None when empty."""
        row = self.marks().select(F.max("version")).first()
        return None if row is None else row[0]

    def position(self) -> Column:
        """Scalar subquery: the high-water mark of the newest version."""
        m = self.marks()
        newest = m.select(F.max("version")).scalar()
        return m.where(F.col("version") == newest).select(F.max("position")).scalar()

    def read(self, schema: StructType) -> DataFrame:
        """The newest version, read back with its declared schema."""
        version = self.latest_version()
        if version is None:
            raise FileNotFoundError(f"no snapshot saved in {self.folder}")
        return self.spark.read.schema(schema).parquet(f"{self._data}/version={version}")

    def write(self, df: DataFrame, position: int | Column) -> int:
        """Save ``df`` as the next version, with the position it has merged up to."""
        current = self.latest_version()
        version = 1 if current is None else current + 1
        df.write.mode("overwrite").parquet(f"{self._data}/version={version}")
        mark = self.spark.range(1).select(
            F.lit(version).cast("long").alias("version"),
            (position if isinstance(position, Column) else F.lit(position)).cast("long").alias("position"),
        )
        mark.write.mode("append").parquet(self._marks)
        return version
