"""Applying sparse patches to a changelog, in log order, without iteration.

The patch job reads a changelog and an order log and feeds its own output back
into the changelog: every applied order becomes the new state of its key, so
patches accumulate.  In batch this loop needs no iteration.  Merge both logs;
per key in position order, each order then meets

- the *record* in force: the newest changelog record at or before it (a full
  replacement or a tombstone), and
- for each mutable field, the newest value among that record and the orders
  after it: ``last non-null`` over a struct that is present on the record
  (even when its value is null, since a record replaces the state whole) and on
  orders that set the field.

Both are running last-non-null scans, computed by ``keyed_scan``, which splits
hot keys, so one busy key never lands in one task.  One extra exclusive scan
gives the previous position, which tells the first order after a record apart
from later ones (needed when the record in force must be deleted on contact).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.scan import DEFAULT_SPLIT_ROWS, keyed_scan

# Outcome names of the walk.
NO_KEY = "no_key"
NO_RECORD = "no_flight"
DELETED = "deleted"
DELETE_ON_CONTACT = "sentinel_delete"
APPLIED = "applied"
RECORD = "record"


def merge_patch(order: str | None, state: str, mutable: Sequence[str], keep: Sequence[str]) -> dict[str, Column]:
    """Field expressions of a patched record: order values where non-null,
    else the state's; ``keep`` fields always come from the state."""
    def get(prefix, c):
        return F.col(c) if prefix is None else F.col(f"{prefix}.{c}")

    out = {c: get(state, c) for c in keep}
    out.update({c: F.coalesce(get(order, c), get(state, c)) for c in mutable})
    return out


def patch_walk(
    records: DataFrame,
    orders: DataFrame,
    fields: Sequence[str],
    keep: Sequence[str],
    delete_when: Callable[[Callable[[str], Column]], Column],
    key: str = "k",
    seq: str = "seq",
    deleted: str = "deleted",
    split_rows: int = DEFAULT_SPLIT_ROWS,
    include_records: bool = False,
    carry: Sequence[str] = (),
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Walk each key's records and orders together in position order.

    ``records`` is a changelog (key, seq, deleted, fields); ``orders`` carries
    key, seq and fields, already validated.  ``keep`` lists fields an order
    can never change.  ``delete_when(get)`` is a predicate on the record in
    force (``get(name)`` gives one of its fields): the first order that meets
    such a record deletes the key instead of patching it.

    Returns one row per order with a non-null key: ``seq``, ``key``,
    ``outcome`` and the emitted row's ``deleted`` flag and fields (null unless
    the outcome is ``applied``).  Orders with a null key have outcome
    ``no_key``.  Copies (a repeated ``seq``) count once.  With
    ``include_records`` the changelog's own records (copies removed in the
    same shuffle) come along with outcome ``record``, as stored.  ``carry``
    names further columns of both inputs that each row keeps as they are.  ``order`` names those among them (or ``seq``)
    that order the walk, an integer first, where an order takes effect elsewhere
    than at its own position.
    """
    mutable = [c for c in fields if c not in keep]
    rec = records.select(key, seq, F.lit(True).alias("__rec"), F.col(deleted).alias("__del"), *fields, *carry)
    ords = orders.select(
        key, seq, F.lit(False).alias("__rec"), F.lit(None).cast("boolean").alias("__del"), *fields, *carry
    )
    merged = rec.unionByName(ords.where(F.col(key).isNotNull()))

    state_fields = [F.col(seq).alias("at"), F.col("__del").alias("deleted"), *[F.col(c) for c in keep]]
    needed = set(keep)
    inclusive = {"__state": F.when(F.col("__rec"), F.struct(*state_fields))}
    for c in mutable:
        inclusive[f"__v_{c}"] = F.when(F.col("__rec") | F.col(c).isNotNull(), F.struct(F.col(c).alias("v")))
    exclusive = {"__prev": F.col(seq)}
    first, *ties = order or [seq]
    scanned = keyed_scan(merged, key, first, inclusive, exclusive, ties=ties, split_rows=split_rows, dedupe=True)

    def state(name: str) -> Column:
        if name not in needed and name not in ("at", "deleted"):
            raise KeyError(f"{name} is not kept in the state; add it to keep")
        return F.col(f"__state.{name}")

    hit = delete_when(state)
    outcome = (
        F.when(F.col("__state").isNull(), F.lit(NO_RECORD))
        .when(F.col("__state.deleted"), F.lit(DELETED))
        .when(hit & (F.col("__prev") == F.col("__state.at")), F.lit(DELETE_ON_CONTACT))
        .when(hit, F.lit(DELETED))
        .otherwise(F.lit(APPLIED))
    )
    rows = scanned if include_records else scanned.where(~F.col("__rec"))
    walked = rows.withColumn("outcome", F.when(F.col("__rec"), F.lit(RECORD)).otherwise(outcome))
    applied = F.col("outcome") == APPLIED
    stored = F.col("outcome") == RECORD
    values = {c: F.when(applied, F.col(f"__state.{c}")).when(stored, F.col(c)) for c in keep}
    values.update({c: F.when(applied, F.col(f"__v_{c}.v")).when(stored, F.col(c)) for c in mutable})
    emitted_deleted = (
        F.when(applied, F.lit(False))
        .when(F.col("outcome") == DELETE_ON_CONTACT, F.lit(True))
        .when(stored, F.col("__del"))
    )
    walked = walked.select(
        seq, key, "outcome", emitted_deleted.alias(deleted), *[values[c].alias(c) for c in fields], *carry
    )
    no_key = orders.where(F.col(key).isNull()).dropDuplicates([seq]).select(
        seq,
        key,
        F.lit(NO_KEY).alias("outcome"),
        F.lit(None).cast("boolean").alias(deleted),
        *[F.lit(None).cast(orders.schema[c].dataType).alias(c) for c in fields],
        *carry,
    )
    return walked.unionByName(no_key)


def emitted(walk: DataFrame, key: str = "k", seq: str = "seq", deleted: str = "deleted",
            fields: Sequence[str] = ()) -> DataFrame:
    """The rows a walk appends to the changelog: patched versions and tombstones."""
    return walk.where(F.col("outcome").isin(APPLIED, DELETE_ON_CONTACT)).select(seq, key, deleted, *fields)


def folded_log(walk: DataFrame, key: str = "k", seq: str = "seq", deleted: str = "deleted",
               fields: Sequence[str] = ()) -> DataFrame:
    """The changelog after the fold, from a walk with ``include_records``:
    stored records plus every emitted row."""
    return walk.where(F.col("outcome").isin(RECORD, APPLIED, DELETE_ON_CONTACT)).select(seq, key, deleted, *fields)


def apply_patches(
    records: DataFrame,
    orders: DataFrame,
    fields: Sequence[str],
    keep: Sequence[str],
    delete_when: Callable[[Callable[[str], Column]], Column],
    key: str = "k",
    seq: str = "seq",
    deleted: str = "deleted",
    split_rows: int = DEFAULT_SPLIT_ROWS,
) -> DataFrame:
    """Fold valid orders into a changelog; return the rows the fold appends."""
    walk = patch_walk(records, orders, fields, keep, delete_when, key, seq, deleted, split_rows)
    return emitted(walk, key, seq, deleted, fields)


def preview_patches(
    snapshot: DataFrame,
    orders: DataFrame,
    fields: Sequence[str],
    keep: Sequence[str],
    delete_when: Callable[[Callable[[str], Column]], Column],
    key: str = "k",
    seq: str = "seq",
    deleted: str = "deleted",
) -> DataFrame:
    """Each order applied alone to a fixed snapshot (stream-to-table join).

    No order sees another, as when orders are joined against a table that has
    not caught up with earlier orders yet.  Orders whose key is not in the
    snapshot are dropped.
    """
    mutable = [c for c in fields if c not in keep]
    snap = snapshot.select(key, F.struct(*[F.col(c) for c in fields]).alias("__s"))
    o = orders.select(seq, key, F.struct(*[F.col(c) for c in fields]).alias("__o"))
    joined = o.join(snap, key, "inner")
    hit = F.coalesce(delete_when(lambda name: F.col(f"__s.{name}")), F.lit(False))
    merged = merge_patch("__o", "__s", mutable, keep)
    return joined.select(
        seq,
        key,
        hit.alias(deleted),
        *[F.when(~hit, merged[c]).alias(c) for c in fields],
    )
