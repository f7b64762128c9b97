"""Operators that turn keyed change logs into tables.

A changelog is a DataFrame with a key column, a position column (``seq``)
that orders records, a tombstone flag and a flat payload.  "Latest" always
means the highest position, never a time column.

Newest-per-key questions are answered with ``groupBy(key).agg(max_by(...))``:
the aggregate is computed partially in every map task before the shuffle, so
a key holding a large share of the log costs one partial row per task, not one
task holding the whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_records(log: DataFrame, seq: str = "seq") -> DataFrame:
    """One row per position: delivered copies (equal ``seq``) count once."""
    return log.dropDuplicates([seq])


def up_to(log: DataFrame, position: Column | int, seq: str = "seq") -> DataFrame:
    """The log as it stood at ``position``: records at or before it."""
    return log.where(F.col(seq) <= position)


def newest_per_key(log: DataFrame, key: str, seq: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Per key, the record with the highest ``seq`` (tombstones included)."""
    columns = [c for c in (columns or log.columns) if c not in (key,)]
    if seq not in columns:
        columns = [seq, *columns]
    newest = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(seq)).alias("__newest")
    return log.groupBy(key).agg(newest).select(key, *[F.col(f"__newest.{c}").alias(c) for c in columns])


def latest_by_key(
    log: DataFrame,
    key: str = "k",
    seq: str = "seq",
    deleted: str = "deleted",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Changelog to table: the newest whole record per key, deleted keys removed.

    The tombstone test runs after the newest record is chosen; filtering
    tombstones first would resurrect older versions of deleted keys.
    """
    cols = list(columns or [c for c in log.columns if c != key])
    if deleted not in cols:
        cols.append(deleted)
    newest = newest_per_key(log, key, seq, cols)
    return newest.where(~F.col(deleted)).drop(deleted)


def compact(log: DataFrame, key: str = "k", seq: str = "seq") -> DataFrame:
    """Rewrite a changelog without superseded versions.

    Unlike ``latest_by_key`` the last record of a key is kept even when it is
    a tombstone, so a later reader still learns that the key was deleted.
    """
    return newest_per_key(log, key, seq).select(*log.columns)


def live_keys(table: DataFrame, key: str = "k", exclude: Sequence | None = None) -> DataFrame:
    """The keys of a latest-value table, minus reserved keys."""
    out = table.select(key)
    if exclude:
        out = out.where(~F.col(key).isin(list(exclude)))
    return out


def rekey(log: DataFrame, new_key: str, deleted: str = "deleted", keep: Sequence[str] | None = None) -> DataFrame:
    """Consume a changelog as a stream keyed by another column.

    Every version is kept and tombstones are dropped: a stream reader does not
    see deletions.  The following aggregate on ``new_key`` supplies the shuffle.
    """
    out = log.where(~F.col(deleted))
    return out.select(*(keep or [c for c in log.columns if c != deleted]))


def newest_value(column: str, seq: str, cond: Column | None = None) -> Column:
    """Aggregate: the value of ``column`` in the highest-``seq`` row where it is
    non-null (and ``cond`` holds).  Spark's ``max_by`` alone would return the
    null of the newest row; ordering by a position that is null on those rows
    skips them.
    """
    usable = F.col(column).isNotNull()
    if cond is not None:
        usable = usable & cond
    return F.max_by(F.col(column), F.when(usable, F.col(seq)))


def latest_by_offset(
    log: DataFrame,
    by: str,
    seq: str,
    columns: Sequence[str],
    where: Column | None = None,
    key_alias: str | None = None,
    suffix: str = "_AGG",
) -> DataFrame:
    """Per group, the newest non-null value of each column, by position.

    Rows with a null group key join no group.
    """
    rows = log.where(F.col(by).isNotNull())
    if where is not None:
        rows = rows.where(where)
    return rows.groupBy(F.col(by).alias(key_alias or by)).agg(
        *[newest_value(c, seq).alias(c + suffix) for c in columns]
    )


def merge_into_snapshot(
    snapshot: DataFrame,
    changes: DataFrame,
    key: str = "k",
    seq: str = "seq",
    deleted: str = "deleted",
) -> DataFrame:
    """Upsert: per key, the newest change replaces the saved row or deletes it.

    ``snapshot`` is a latest-value table (no tombstone column); ``changes`` is
    a changelog slice.  Keys without changes keep their saved row.  Merging the
    same changes again gives the same table, because the newest change wins
    whether or not it was merged before.
    """
    payload = [c for c in snapshot.columns if c != key]
    saved = snapshot.withColumn(deleted, F.lit(False))
    incoming = changes.select(key, *payload, deleted)
    return latest_by_key(saved.unionByName(incoming.select(*saved.columns)), key, seq, deleted).select(
        *snapshot.columns
    )
