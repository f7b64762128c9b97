"""One log that several jobs write to, without rows that a rerun would repeat."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tarmac.sources.logs import read_if_written

FINISHED_SCHEMA = StructType(
    [
        StructField("writer", StringType()),
        StructField("run", StringType()),
        StructField("attempt", LongType()),
        StructField("path", StringType()),
    ]
)


@dataclass(frozen=True)
class SharedLog:
    """A folder of finished runs.

    Each job writes under its own name and names its run, for instance after the
    slice of input it covers.  Rows go to a folder of their own and count once the
    run is entered in the list of finished ones, so readers never see half a run.
    A run that is repeated takes the place of its earlier attempt.  Jobs never touch
    each other's files, so they can write at the same time.
    """

    spark: SparkSession
    folder: str
    schema: StructType

    def finished(self) -> DataFrame:
        """The last attempt of every run: ``writer``, ``run``, ``attempt`` and the ``path`` of its rows."""
        entered = read_if_written(self.spark, f"{self.folder}/finished", FINISHED_SCHEMA)
        last = F.max(F.struct("attempt", "path"))
        return entered.groupBy("writer", "run").agg(last.alias("last")).select("writer", "run", "last.*")

    def write(self, rows: DataFrame, writer: str, run: str = "all") -> None:
        """Append the rows of one run, or replace those of its earlier attempt."""
        path = f"{self.folder}/rows/{uuid.uuid4().hex}"
        rows.select(*self.schema.names).write.parquet(path)
        earlier = self.finished().where((F.col("writer") == writer) & (F.col("run") == run)).first()
        entry = (writer, run, earlier.attempt + 1 if earlier else 1, path)
        self.spark.createDataFrame([entry], FINISHED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.folder}/finished")

    def read(self, writers: Sequence[str] | None = None, run: str | None = None) -> DataFrame:
        """The rows of all finished runs, or of those of some writers, or of one run."""
        runs = self.finished()
        if writers is not None:
            runs = runs.where(F.col("writer").isin(list(writers)))
        if run is not None:
            runs = runs.where(F.col("run") == run)
        paths = [r.path for r in runs.select("path").collect()]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)
