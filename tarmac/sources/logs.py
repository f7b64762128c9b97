"""Reading, appending and materializing keyed logs.

A log is a folder of Parquet files (or any Spark format) carrying the
envelope columns ``k``, ``seq`` and, on changelogs, ``deleted`` beside a flat
payload.  Readers always pass a declared schema, never inference.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_log(spark: SparkSession, path: str, schema: StructType | None = None, fmt: str = "parquet",
             **options) -> DataFrame:
    """Read a whole log from the start."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    if schema is not None:
        df = df.select(*[f.name for f in schema.fields])
    return df


def read_if_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table that some job may still have to write: no rows until then."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        # Only a missing folder means that nothing was written; any other error must not pass for an empty table.
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_log_stream(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                    max_files_per_trigger: int | None = None, **options) -> DataFrame:
    """Read a log as a stream.  The query's checkpoint makes a restarted job
    resume after the last file it committed."""
    reader = spark.readStream.format(fmt).schema(schema).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def append_log(df: DataFrame, path: str, fmt: str = "parquet", **options) -> None:
    """Append records, tombstones included, to a log."""
    df.write.format(fmt).options(**options).mode("append").save(path)


def write_table(df: DataFrame, path: str, sort_by: list[str] | None = None, fmt: str = "parquet") -> None:
    """Write a table whole, replacing what was there.  ``sort_by`` sorts within
    files so that key lookups skip row groups by their min/max statistics."""
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    out.write.format(fmt).mode("overwrite").save(path)


def write_for_lookup(df: DataFrame, path: str, key: str, files: int | None = None) -> DataFrame:
    """Write a table for lookups by ``key`` and return it read back.

    Each file holds a range of keys in order, and a Bloom filter of them.  A lookup
    therefore opens one file that may hold the key, and none of its rows unless it does.  By default there are as many files as the size calls for.
    """
    ranged = (df.repartitionByRange(files, key) if files else df.repartitionByRange(key)).sortWithinPartitions(key)
    ranged.write.option(f"parquet.bloom.filter.enabled#{key}", "true").mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, name: str, path: str, sort_by: list[str] | None = None) -> DataFrame:
    """Save a derived table under ``name`` for later queries and return it read back.

    Reading back cuts the lineage: later jobs start from the saved files, and
    a lost executor never forces the whole derivation to run again.
    """
    write_table(df, path, sort_by)
    saved = df.sparkSession.read.schema(df.schema).parquet(path)
    saved.createOrReplaceTempView(name)
    return saved
