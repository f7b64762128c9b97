"""Write side: validate partial-update orders and fold them into the flight log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.changelog import distinct_records, latest_by_key
from tarmac.operators.patch import (
    APPLIED,
    DELETE_ON_CONTACT,
    RECORD,
    emitted,
    folded_log,
    patch_walk,
    preview_patches,
)
from tarmac.operators.scan import DEFAULT_SPLIT_ROWS
from tarmac.operators.validate import rejected, validate
from tarmac.plans.schema import FIELDS, HISTORY_COLUMNS, IMMUTABLE, order_rules, reserved_flight

ORDER_COLUMNS = ["seq", "k", "log_ts", *FIELDS]


def valid_orders(orders: DataFrame) -> DataFrame:
    """Orders whose direction is null, L or S and that leave the flight id unset."""
    return distinct_records(validate(orders, order_rules())).select(*ORDER_COLUMNS)


def rejected_orders(orders: DataFrame) -> DataFrame:
    """Orders validation rejects, with the first rule broken ('lsk' before 'knr')."""
    return distinct_records(rejected(orders, order_rules())).select("seq", "k", "LSK", "KNR", "reason")


def flight_records(flights: DataFrame) -> DataFrame:
    """The stored flight log, copies counted once."""
    return distinct_records(flights).select(*HISTORY_COLUMNS)


def order_walk(flights: DataFrame, orders: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS,
               include_records: bool = False, carry: Sequence[str] = ()) -> DataFrame:
    """The patch walk over raw orders: per distinct order its outcome and emitted row.

    Validation is a filter in front of the walk; rejected orders never meet
    a flight.  Copies of a flight record or order are removed inside the walk's
    own shuffle, so they cost no extra exchange.
    """
    valid = validate(orders, order_rules())
    return patch_walk(
        flights.select(*HISTORY_COLUMNS, *carry),
        valid.select("seq", "k", *FIELDS, *carry),
        FIELDS,
        IMMUTABLE,
        reserved_flight,
        split_rows=split_rows,
        include_records=include_records,
        carry=carry,
    )


def applied_orders(flights: DataFrame, orders: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """The flight versions and tombstones the patch job appends to the flight log."""
    return emitted(order_walk(flights, orders, split_rows), fields=FIELDS)


def flight_history(flights: DataFrame, orders: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """The flight log after the patch job: stored records plus every emitted row.

    The stored records come out of the walk's own shuffle, copies removed, so
    the history costs one exchange.
    """
    return folded_log(order_walk(flights, orders, split_rows, include_records=True), fields=FIELDS)


def order_outcomes(flights: DataFrame, orders: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """What became of every distinct raw order.

    Outcomes: 'rejected_lsk', 'rejected_knr', 'no_key', 'no_flight',
    'deleted', 'sentinel_delete', 'applied'.
    """
    return outcomes_of_walk(orders, order_walk(flights, orders, split_rows))


def outcomes_of_walk(orders: DataFrame, walk: DataFrame) -> DataFrame:
    """Outcomes of every distinct raw order, given a walk over the valid ones
    (with or without the stored records)."""
    refused = distinct_records(rejected(orders, order_rules(), "__why")).select(
        "seq", "k", F.concat(F.lit("rejected_"), F.col("__why")).alias("outcome")
    )
    walked = walk.where(F.col("outcome") != RECORD).select("seq", "k", "outcome")
    return refused.unionByName(walked)


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("orders"))


def merged_change_log(flights: DataFrame, orders: DataFrame) -> DataFrame:
    """Flight records and valid orders as one log ordered by position.

    kind: 'flight' (live record), 'tombstone' or 'order'.  This is the input
    of the streaming patch job, which needs each key's records in order.
    """
    recs = flight_records(flights).select(
        "seq", "k", F.when(F.col("deleted"), F.lit("tombstone")).otherwise(F.lit("flight")).alias("kind"), *FIELDS
    )
    ords = valid_orders(orders).select("seq", "k", F.lit("order").alias("kind"), *FIELDS)
    return recs.unionByName(ords)


def stored_snapshot(flights: DataFrame) -> DataFrame:
    """Current flights of the stored log alone, before any order is applied."""
    return latest_by_key(flight_records(flights), "k", "seq", "deleted", ["seq", *FIELDS])


def preview_order_patches(flights: DataFrame, orders: DataFrame) -> DataFrame:
    """Each valid order applied alone to the stored snapshot, never accumulated."""
    return preview_patches(
        stored_snapshot(flights),
        valid_orders(orders),
        FIELDS,
        IMMUTABLE,
        reserved_flight,
    ).select(*HISTORY_COLUMNS)


def emitted_outcomes() -> list[str]:
    return [APPLIED, DELETE_ON_CONTACT]
