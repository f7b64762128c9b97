"""Null-safe comparison of records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def differs(a: Column, b: Column) -> Column:
    """True when two values differ; a null and a value differ, two nulls are equal."""
    return ~a.eqNullSafe(b)


def changed_columns(columns: Sequence[str], new: str | None, old: str) -> Column:
    """Names of ``columns`` whose value differs between two structs (or the row and a struct), in order."""
    def get(prefix: str | None, c: str) -> Column:
        return F.col(c) if prefix is None else F.col(f"{prefix}.{c}")

    flags = [F.when(differs(get(new, c), get(old, c)), F.lit(c)) for c in columns]
    return F.array_compact(F.array(*flags))


def any_differs(columns: Sequence[str], left: str, right: str) -> Column:
    """True when any of ``columns`` differs between two structs, nulls compared as values."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | differs(F.col(f"{left}.{c}"), F.col(f"{right}.{c}"))
    return cond
