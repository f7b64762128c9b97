"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame

from tarmac.session import work_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_steps: ContextVar[list[str] | None] = ContextVar("steps", default=None)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back: later steps, also after the loss of an
    executor, start from the files and never repeat its work. Its shuffle files go at once."""
    spark = df.sparkSession
    folder = work_dir(spark, name)
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(_CLEANUP, before)
    if (steps := _steps.get()) is not None:
        steps.append(folder)
    return spark.read.schema(df.schema).parquet(folder)


def concluded(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """What ``make`` returns, saved. The steps that it saved on the way are removed."""
    steps: list[str] = []
    outer = _steps.set(steps)
    try:
        result = make()
    finally:
        _steps.reset(outer)
    done = saved(result, name)
    spark = done.sparkSession
    for folder in steps:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return done
