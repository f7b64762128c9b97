"""Gate times as epoch microseconds and back, without loss."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_epoch_micros(c: Column | str) -> Column:
    """Instant to epoch microseconds.  Casting first accepts TIMESTAMP_NTZ
    columns too, read as UTC under the session time zone."""
    col = F.col(c) if isinstance(c, str) else c
    return F.unix_micros(col.cast("timestamp"))


def from_epoch_micros(c: Column | str) -> Column:
    """Epoch microseconds to an instant, the exact inverse of ``to_epoch_micros``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.timestamp_micros(col)
