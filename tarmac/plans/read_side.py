"""Read side: current flights, the turnaround view, its history and lookups.

Every read-side table is built from the full flight history (stored records
plus patched versions).  The turnaround view consumes that history as a
stream keyed by aircraft: tombstones are not seen, and a flight whose
direction or aircraft changed still counts through its older versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.compare import any_differs, changed_columns
from tarmac.operators.changelog import compact, latest_by_key, latest_by_offset, live_keys, rekey, up_to
from tarmac.operators.scan import DEFAULT_SPLIT_ROWS, keyed_scan
from tarmac.operators.views import answer_requests, lookup, lookup_any, one_sided, pair_history, pair_latest
from tarmac.plans.schema import DEPARTURE, DIRECTIONS, FIELDS, LANDING, PAIR_COLUMNS, RESERVED_KEY

CURRENT_COLUMNS = ["seq", "k", *FIELDS]
AIRCRAFT_COLUMNS = ["seq", "KKN", "k", "FLA", "KNR", "LSK", "SAA", "STT"]


def current_flights(history: DataFrame) -> DataFrame:
    """The newest whole record per key, deleted keys removed."""
    return latest_by_key(history, "k", "seq", "deleted", ["seq", *FIELDS]).select(*CURRENT_COLUMNS)


def compact_log(flights: DataFrame) -> DataFrame:
    """The stored log without superseded versions; final tombstones kept.

    Copies share their position and values, so the newest-per-key aggregate
    needs no separate de-duplication.
    """
    return compact(flights, "k", "seq")


def live_flight_keys(current: DataFrame) -> DataFrame:
    """Keys of current flights, minus the reserved key: the sampling candidates."""
    return live_keys(current, "k", exclude=[RESERVED_KEY])


def flights_by_aircraft(history: DataFrame) -> DataFrame:
    """The history re-keyed by aircraft: every live version, no tombstones."""
    return rekey(history, "KKN", "deleted", keep=AIRCRAFT_COLUMNS)


def _fed(history: DataFrame) -> DataFrame:
    return flights_by_aircraft(history)


def latest_side(history: DataFrame, side: str) -> DataFrame:
    """Per aircraft, the newest non-null value of each flight column over its
    records in direction ``side`` (exact match)."""
    return latest_by_offset(
        _fed(history), "KKN", "seq", PAIR_COLUMNS, where=F.col("LSK") == F.lit(side), key_alias="KKN_KEY"
    )


def latest_landings(history: DataFrame) -> DataFrame:
    return latest_side(history, LANDING)


def latest_departures(history: DataFrame) -> DataFrame:
    return latest_side(history, DEPARTURE)


def turnarounds(history: DataFrame) -> DataFrame:
    """Per aircraft, its latest landing paired with its latest departure; gate
    times as epoch microseconds.  One aggregate, one shuffle."""
    return pair_latest(_fed(history), "KKN", "LSK", DIRECTIONS, PAIR_COLUMNS, epoch_columns=["STT"])


def unpaired_aircraft(history: DataFrame) -> DataFrame:
    """Aircraft with a latest landing but no departure, or the reverse."""
    return one_sided(_fed(history), "KKN", "LSK", DIRECTIONS, ["KNR", "STT"]).select(
        "KKN", "side", "KNR", "STT"
    )


def turnaround_change_history(history: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """The turnaround row of an aircraft after every history record that feeds it."""
    return pair_history(
        _fed(history), "KKN", "LSK", DIRECTIONS, PAIR_COLUMNS, epoch_columns=["STT"], split_rows=split_rows
    )


def turnaround_lookup(pairs: DataFrame, aircraft: int) -> DataFrame:
    """Gate times of one aircraft's pair: one row, or none."""
    return lookup(pairs, "KKN_L", aircraft, ["STT_L", "STT_S"])


def turnaround_lookup_by_flight(pairs: DataFrame, flight_id: int) -> DataFrame:
    """Pairs containing a flight id on either side."""
    return lookup_any(pairs, ["KNR_L", "KNR_S"], flight_id, ["KKN_L", "KNR_L", "KNR_S", "STT_L", "STT_S"])


def lookup_request_answers(requests: DataFrame, pairs: DataFrame) -> DataFrame:
    """Answer every request against the final turnaround table in one join."""
    return answer_requests(requests, pairs, "KKN", "KKN_L", ["STT_L", "STT_S"]).select(
        "request_id", "KKN", "found", "STT_L", "STT_S"
    )


def flights_as_of(history: DataFrame, position: int | Column) -> DataFrame:
    """Current flights as they stood at ``position``.

    A history row depends only on earlier rows, so cutting the history at a
    position equals running the whole job on the logs up to it.  The filter
    reaches the scan of saved history.
    """
    return current_flights(up_to(history, position))


def turnarounds_as_of(history: DataFrame, position: int | Column) -> DataFrame:
    return turnarounds(up_to(history, position))


def flight_changes_between(history: DataFrame, before: int, after: int) -> DataFrame:
    """Keys added, removed or updated between two positions."""
    a = flights_as_of(history, before).select("k", F.struct(*CURRENT_COLUMNS).alias("b"))
    b = flights_as_of(history, after).select("k", F.struct(*CURRENT_COLUMNS).alias("a"))
    j = a.join(b, "k", "full_outer")
    change = (
        F.when(F.col("b").isNull(), F.lit("added"))
        .when(F.col("a").isNull(), F.lit("removed"))
        .when(any_differs(FIELDS, "a", "b"), F.lit("updated"))
    )
    return j.select(
        "k", change.alias("change"), F.col("b.seq").alias("seq_before"), F.col("a.seq").alias("seq_after")
    ).where(F.col("change").isNotNull())


def cdc_op(previous: str = "__prev") -> Column:
    """Change type of a row against the key's previous row (a struct, null when none)."""
    prev_live = F.col(previous).isNotNull() & ~F.col(f"{previous}.deleted")
    return (
        F.when(~F.col("deleted") & prev_live, F.lit("update"))
        .when(~F.col("deleted"), F.lit("insert"))
        .when(prev_live, F.lit("delete"))
        .otherwise(F.lit("redelete"))
    )


def cdc_changed(previous: str = "__prev") -> Column:
    empty = F.array().cast("array<string>")
    return F.when(cdc_op(previous) == "update", changed_columns(FIELDS, None, previous)).otherwise(empty)


def flight_cdc_feed(history: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS, carry: Sequence[str] = ()) -> DataFrame:
    """Per history row: insert, update, delete or redelete, and the changed columns.

    The previous row of a key is an exclusive running scan, split for hot keys.
    ``carry`` names further columns that each row keeps.
    """
    prev = F.struct(F.col("deleted"), *[F.col(c) for c in FIELDS])
    scanned = keyed_scan(history.select("k", "seq", "deleted", *FIELDS, *carry), "k", "seq", {}, {"__prev": prev},
                         split_rows=split_rows)
    return scanned.select("k", "seq", cdc_op().alias("op"), cdc_changed().alias("changed"), *carry)


def deleted_flights(history: DataFrame, emitted_seqs: DataFrame) -> DataFrame:
    """Keys whose final state is deleted, with the deleting position and cause
    ('order' when the patch job wrote the tombstone, else 'log')."""
    newest = compact(history.select("k", "seq", "deleted"), "k", "seq").where(F.col("deleted"))
    marked = newest.join(emitted_seqs.select("seq", F.lit(True).alias("__emitted")), "seq", "left")
    return marked.select(
        "k",
        F.col("seq").alias("deleted_seq"),
        F.when(F.col("__emitted"), F.lit("order")).otherwise(F.lit("log")).alias("cause"),
    )


def ground_times(pairs: DataFrame) -> DataFrame:
    """Minutes on the ground for pairs whose landing is at or before the departure."""
    return pairs.where(F.col("STT_L") <= F.col("STT_S")).select(
        "KKN_L", "KNR_L", "KNR_S", ((F.col("STT_S") - F.col("STT_L")) / F.lit(60_000_000.0)).alias("ground_minutes")
    )


def anomalies(pairs: DataFrame) -> DataFrame:
    """Pairs of a flight with itself, or whose departure precedes the landing."""
    self_paired = F.coalesce(F.col("KNR_L") == F.col("KNR_S"), F.lit(False))
    departs_first = F.coalesce(F.col("STT_S") < F.col("STT_L"), F.lit(False))
    return pairs.select(
        "KKN_L", "KNR_L", "KNR_S", "STT_L", "STT_S", self_paired.alias("self_paired"),
        departs_first.alias("departs_first"),
    ).where(F.col("self_paired") | F.col("departs_first"))


def stale_pairs(pairs: DataFrame, current: DataFrame) -> DataFrame:
    """Pairs showing a flight id that no current flight carries.

    The current flight ids are reduced to distinct values first, so each probe
    matches at most one row; the semi-join flags come from two left joins.
    """
    ids = current.where(F.col("KNR").isNotNull()).select(F.col("KNR").alias("__id")).distinct()
    left = pairs.join(ids.withColumn("__l", F.lit(True)), pairs["KNR_L"] == F.col("__id"), "left").drop("__id")
    both = left.join(ids.withColumn("__s", F.lit(True)), left["KNR_S"] == F.col("__id"), "left").drop("__id")
    out = both.select(
        "KKN_L", "KNR_L", "KNR_S",
        F.coalesce(F.col("__l"), F.lit(False)).alias("landing_current"),
        F.coalesce(F.col("__s"), F.lit(False)).alias("departure_current"),
    )
    return out.where(~F.col("landing_current") | ~F.col("departure_current"))


def daily_summary(pairs: DataFrame) -> DataFrame:
    """Per UTC day of the landing gate time: pairs, self-pairs, pairs whose
    departure precedes the landing, and the mean and longest ground time in
    minutes over pairs whose landing is at or before the departure."""
    day = F.to_date(F.timestamp_micros(F.col("STT_L")))
    minutes = F.when(F.col("STT_L") <= F.col("STT_S"), (F.col("STT_S") - F.col("STT_L")) / F.lit(60_000_000.0))
    return pairs.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count(F.when(F.col("KNR_L") == F.col("KNR_S"), 1)).alias("self_paired"),
        F.count(F.when(F.col("STT_S") < F.col("STT_L"), 1)).alias("departs_first"),
        F.avg(minutes).alias("mean_ground_minutes"),
        F.max(minutes).alias("max_ground_minutes"),
    )


def aircraft_rotations(history: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Per live history record with an aircraft: the aircraft's previous record
    in position order (its seq, flight id, direction and gate time) and the
    minutes between the two gate times.  An exclusive running scan by aircraft,
    split for hot aircraft, so the busiest aircraft never sits in one task."""
    fed = _fed(history).where(F.col("KKN").isNotNull())
    prev = F.struct(F.col("seq"), F.col("KNR"), F.col("LSK"), F.col("STT"))
    scanned = keyed_scan(fed.select("seq", "KKN", "KNR", "LSK", "STT"), "KKN", "seq", {}, {"__prev": prev},
                         split_rows=split_rows)
    gap = (F.unix_micros("STT") - F.unix_micros("__prev.STT")) / F.lit(60_000_000.0)
    return scanned.select(
        "seq", "KKN", "KNR", "LSK", "STT",
        F.col("__prev.seq").alias("prev_seq"), F.col("__prev.KNR").alias("prev_KNR"),
        F.col("__prev.LSK").alias("prev_LSK"), F.col("__prev.STT").alias("prev_STT"),
        gap.alias("gap_minutes"),
    )

