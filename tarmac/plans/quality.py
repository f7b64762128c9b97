"""Data-quality and monitoring reports over the flight logs and views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.changelog import distinct_records
from tarmac.plans.schema import DIRECTIONS, FIELDS, LANDING, DEPARTURE, REQUIRED, RESERVED_KNR

# HyperLogLog++ relative standard deviation: 2% error is four deviations.
RELATIVE_ERROR = 0.005


def envelope_violations(flights: DataFrame, orders: DataFrame) -> DataFrame:
    """Rows breaking the log envelope, one per (tbl, seq, rule).

    'seq_shared' (a position in both logs), 'copy_differs' (rows sharing a
    position differ), 'tombstone_payload', 'missing_required', 'null_key'.
    One aggregate by position over both logs answers every rule, so the report
    costs a single shuffle.  Structs order totally (nulls included), so copies
    differ exactly when the smallest and largest row of a position differ; a
    row rule holds for a position when any of its copies breaks it.
    """
    f_row = F.struct(*[F.col(c) for c in flights.columns])
    o_row = F.struct(*[F.col(c) for c in orders.columns])
    payload_set = F.lit(False)
    for c in FIELDS:
        payload_set = payload_set | F.col(c).isNotNull()
    missing = F.lit(False)
    for c in REQUIRED:
        missing = missing | F.col(c).isNull()
    f = flights.select(
        "seq",
        f_row.alias("__f"),
        F.lit(None).cast(orders.select(o_row).schema[0].dataType).alias("__o"),
        (F.col("deleted") & payload_set).alias("__tomb"),
        (~F.col("deleted") & missing).alias("__missing"),
        F.lit(False).alias("__nokey"),
    )
    o = orders.select(
        "seq",
        F.lit(None).cast(flights.select(f_row).schema[0].dataType).alias("__f"),
        o_row.alias("__o"),
        F.lit(False).alias("__tomb"),
        F.lit(False).alias("__missing"),
        F.col("k").isNull().alias("__nokey"),
    )
    per_seq = f.unionByName(o).groupBy("seq").agg(
        F.min("__f").alias("f_lo"), F.max("__f").alias("f_hi"),
        F.min("__o").alias("o_lo"), F.max("__o").alias("o_hi"),
        F.max("__tomb").alias("tomb"), F.max("__missing").alias("missing"), F.max("__nokey").alias("nokey"),
    )
    rules = [
        ("both", "seq_shared", F.col("f_lo").isNotNull() & F.col("o_lo").isNotNull()),
        ("flights", "copy_differs", F.col("f_lo") != F.col("f_hi")),
        ("flight_orders", "copy_differs", F.col("o_lo") != F.col("o_hi")),
        ("flights", "tombstone_payload", F.col("tomb")),
        ("flights", "missing_required", F.col("missing")),
        ("flight_orders", "null_key", F.col("nokey")),
    ]
    found = F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(tbl).alias("tbl"), F.lit(rule).alias("rule")))
        for tbl, rule, cond in rules
    ])
    return per_seq.select("seq", F.explode(F.array_compact(found)).alias("v")).select(
        F.col("v.tbl").alias("tbl"), "seq", F.col("v.rule").alias("rule")
    )


def current_flight_issues(current: DataFrame) -> DataFrame:
    """One row per (k, issue): 'no_aircraft', 'bad_direction', 'sentinel', 'knr_mismatch'."""
    checks = [
        ("no_aircraft", F.col("KKN").isNull()),
        ("bad_direction", ~F.coalesce(F.col("LSK").isin(DIRECTIONS), F.lit(False))),
        ("sentinel", (F.col("KNR") == RESERVED_KNR) & (F.col("k") != 0)),
        ("knr_mismatch", (F.col("KNR") != F.col("k")) & (F.col("KNR") != RESERVED_KNR)),
    ]
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return current.select("k", F.explode(F.array_compact(flags)).alias("issue"))


def aircraft_current_flights(current: DataFrame) -> DataFrame:
    return (
        current.where(F.col("KKN").isNotNull())
        .groupBy("KKN")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count(F.when(F.col("LSK") == LANDING, 1)).alias("landings"),
            F.count(F.when(F.col("LSK") == DEPARTURE, 1)).alias("departures"),
            F.min("STT").alias("first_stt"),
            F.max("STT").alias("last_stt"),
        )
    )


def approx_cardinalities(flights: DataFrame, orders: DataFrame, rsd: float = RELATIVE_ERROR) -> DataFrame:
    """HyperLogLog++ estimates of distinct keys, aircraft and flight ids.

    One pass per log, each a single partial aggregate; copies do not change a
    distinct count.
    """
    f = flights.agg(
        F.approx_count_distinct("k", rsd).alias("flight_keys"),
        F.approx_count_distinct("KKN", rsd).alias("aircraft"),
        F.approx_count_distinct("KNR", rsd).alias("flight_ids"),
    ).select(F.expr("stack(3, 'flight_keys', flight_keys, 'aircraft', aircraft, 'flight_ids', flight_ids)"
                    " AS (measure, value)"))
    o = orders.agg(F.approx_count_distinct("k", rsd).alias("value")).select(
        F.lit("order_keys").alias("measure"), "value"
    )
    return f.unionByName(o).select("measure", F.col("value").cast("double").alias("value"))


def status_board(current: DataFrame) -> DataFrame:
    return current.groupBy("LSK", "SAA").agg(F.count(F.lit(1)).alias("flights"))


def hot_flight_keys(orders: DataFrame, top: int = 20) -> DataFrame:
    """The keys receiving the most distinct orders, with their share.

    Counting is a partial aggregate; the top-k keeps ``top`` rows per task
    before the final sort, so the driver never sees more than ``top`` rows a task.
    """
    keyed = distinct_records(orders).where(F.col("k").isNotNull())
    counts = keyed.groupBy("k").agg(F.count(F.lit(1)).alias("orders"))
    total = keyed.select(F.count(F.lit(1))).scalar()
    ranked = counts.orderBy(F.col("orders").desc(), F.col("k").asc()).limit(top)
    return ranked.select("k", "orders", (F.col("orders") / total).alias("share"))


def key_activity(flights: DataFrame, orders: DataFrame, outcomes: DataFrame, history: DataFrame,
                 current: DataFrame) -> DataFrame:
    """Per key: stored records and tombstones, orders received and applied,
    last history position and whether it is live."""
    f = distinct_records(flights).groupBy("k").agg(
        F.count(F.when(~F.col("deleted"), 1)).alias("flight_records"),
        F.count(F.when(F.col("deleted"), 1)).alias("tombstones"),
    )
    o = outcomes.where(F.col("k").isNotNull()).groupBy("k").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("outcome").isin("applied", "sentinel_delete"), 1)).alias("applied"),
    )
    h = history.groupBy("k").agg(F.max("seq").alias("last_seq"))
    live = current.select("k", F.lit(True).alias("live"))
    keys = f.join(o, "k", "full_outer").where(F.col("k").isNotNull())
    out = keys.join(h, "k", "left").join(live, "k", "left")
    return out.select(
        "k",
        F.coalesce("flight_records", F.lit(0)).cast("bigint").alias("flight_records"),
        F.coalesce("tombstones", F.lit(0)).cast("bigint").alias("tombstones"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("applied", F.lit(0)).cast("bigint").alias("applied"),
        "last_seq",
        F.coalesce("live", F.lit(False)).alias("live"),
    )

