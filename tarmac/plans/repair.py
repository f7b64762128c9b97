"""Corrections to the flight log: orders that should not have counted, and orders that came too early.

Both replay the flights concerned, and only those, under the changed rules, compare
the outcome with the current flights, and give one new record per flight that
differs.  Appended to the log, these records make the current flights right.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.compare import any_differs
from tarmac.operators.changelog import newest_per_key
from tarmac.operators.patch import folded_log, patch_walk
from tarmac.operators.scan import DEFAULT_SPLIT_ROWS
from tarmac.operators.validate import validate
from tarmac.plans import write_side as ws
from tarmac.plans.schema import FIELDS, HISTORY_COLUMNS, IMMUTABLE, order_rules, reserved_flight

# Tasks that the rows of one key are spread over where a log is joined to keys.
KEY_PARTS = 8


def _joined(log: DataFrame, keys: DataFrame, how: str = "inner") -> DataFrame:
    """A log joined to a table with one row per key, ``k``.

    The keys are held in memory and the log streams past, the rows of a busy key in several
    tasks. In a plain join by key, one task would sort them all.
    """
    parts = keys.withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(KEY_PARTS - 1))))
    dealt = log.withColumn("__part", F.pmod(F.xxhash64("seq"), F.lit(KEY_PARTS)).cast("int"))
    return dealt.join(parts.hint("shuffle_hash"), ["k", "__part"], how).drop("__part")


def corrections(history: DataFrame, replayed: DataFrame, base: Column, place: str = "seq") -> DataFrame:
    """Records that turn the current flights of ``history`` into those of ``replayed``, for the keys in both.

    ``place`` orders the replayed records.  New positions start above ``base`` and follow those of the
    newest records, which no two keys share.
    """
    state = F.struct("deleted", *[F.when(~F.col("deleted"), F.col(c)).alias(c) for c in FIELDS])
    now = newest_per_key(history.select("k", "seq", state.alias("now")), "k", "seq")
    then = newest_per_key(replayed.select("k", F.col(place).alias("place"), state.alias("then")), "k", "place")
    lowest = history.select(F.min("seq")).scalar()
    changed = now.join(then, "k").where(any_differs(["deleted", *FIELDS], "now", "then"))
    return changed.select((base + F.col("seq") - lowest + 1).alias("seq"), "k", "then.*")


def without_orders(history: DataFrame, flights: DataFrame, orders: DataFrame, faulty: Column, base: Column,
                   split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Corrections that undo the orders for which ``faulty`` holds, as if they had never been sent."""
    keys = validate(orders.where(faulty), order_rules()).select("k").distinct()
    concerned = lambda log: _joined(log, keys, "left_semi")
    replayed = ws.flight_history(concerned(flights), concerned(orders.where(~faulty)), split_rows)
    return corrections(concerned(history), replayed, base)


def with_early_orders(history: DataFrame, flights: DataFrame, orders: DataFrame, base: Column,
                      split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Corrections that let orders count which were sent before their flight existed.

    They take effect directly after the flight's first record, in their own order.  Where
    that record is a tombstone, they stay without effect.
    """
    begins = flights.groupBy("k").agg(F.min(F.struct("seq", "deleted")).alias("begin")).where(~F.col("begin.deleted")).select("k", F.col("begin.seq").alias("begin"))
    valid = validate(orders, order_rules())
    keys = valid.join(begins.hint("shuffle_hash"), "k").where(F.col("seq") < F.col("begin")).select("k", "begin").distinct()
    # A position has two parts: that of a stored record, and the turn among the early orders right after it.
    records = _joined(flights.select(*HISTORY_COLUMNS), keys.select("k"), "left_semi").select("*", F.col("seq").alias("at"), F.lit(0).alias("turn"))
    early = F.col("seq") < F.col("begin")
    placed = _joined(valid, keys).select("seq", "k", *FIELDS, F.greatest("seq", "begin").alias("at"), early.cast("int").alias("turn"))
    order = ["at", "turn", "seq"]
    walk = patch_walk(records, placed, FIELDS, IMMUTABLE, reserved_flight, split_rows=split_rows, include_records=True,
                      carry=order[:2], order=order)
    replayed = folded_log(walk, fields=[*FIELDS, *order[:2]]).withColumn("place", F.struct(*order))
    return corrections(_joined(history, keys.select("k"), "left_semi"), replayed, base, "place")
