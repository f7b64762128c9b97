"""Flights along time: versions with their validity, the full gate schedule, and how busy the ground is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.time import from_epoch_micros, to_epoch_micros
from tarmac.operators.scan import DEFAULT_SPLIT_ROWS, keyed_scan
from tarmac.plans.schema import DIRECTIONS, FIELDS, LANDING

# Instants of one stretch of time that a task adds up, about: all traffic shares one running sum.
STRETCH_ROWS = 200_000
MICROS_PER_MINUTE = 60_000_000.0


def flight_versions(history: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Every state of every flight and the positions between which it held.

    Neighbouring records with equal fields form one version, from its first position
    (``valid_from``) to the key's next record that differs (``valid_to``, null while the
    version is current).  A tombstone ends a version and is none itself.
    """
    state = F.struct("deleted", *FIELDS)
    records = history.select("k", "seq", "deleted", *FIELDS)
    seen = keyed_scan(records, "k", "seq", {}, {"before": state}, split_rows=split_rows)
    changes = seen.where(~F.col("before").eqNullSafe(state)).drop("before").withColumn("back", -F.col("seq"))
    # Run backwards, the previous change is the next one.
    ended = keyed_scan(changes, "k", "back", {}, {"valid_to": F.col("seq")}, split_rows=split_rows)
    return ended.where(~F.col("deleted")).select("k", F.col("seq").alias("valid_from"), "valid_to", *FIELDS)


def flights_at(versions: DataFrame, position: int | Column) -> DataFrame:
    """The flights as they stood at ``position``: a filter on saved versions, with no fold."""
    held = (F.col("valid_from") <= position) & (F.col("valid_to").isNull() | (F.col("valid_to") > position))
    return versions.where(held).select("k", *FIELDS)


def turnaround_schedule(current: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Each current landing with its aircraft's onward departure.

    Flights of an aircraft are ordered by gate time; at equal times landings come first,
    then smaller keys.  The departure is the very next flight, if that is one; else its
    columns are null.  Times are epoch microseconds.
    """
    usable = F.col("KKN").isNotNull() & F.col("STT").isNotNull() & F.col("LSK").isin(DIRECTIONS)
    # Backwards in time, so that the next flight is the last one seen; ties are turned around too.
    flights = current.where(usable).select(
        "KKN", "k", "LSK", to_epoch_micros("STT").alias("at"), (-to_epoch_micros("STT")).alias("back"),
        (F.col("LSK") == LANDING).cast("int").alias("lands"), (-F.col("k")).alias("back_k"))
    following = keyed_scan(flights, "KKN", "back", {}, {"next": F.struct("LSK", "k", "at")}, ties=["lands", "back_k"], split_rows=split_rows)
    departure = F.when(F.col("next.LSK") != LANDING, F.col("next"))
    return following.where(F.col("LSK") == LANDING).withColumn("next", departure).select(
        "KKN", F.col("k").alias("k_L"), F.col("at").alias("STT_L"), F.col("next.k").alias("k_S"), F.col("next.at").alias("STT_S"),
        ((F.col("next.at") - F.col("at")) / F.lit(MICROS_PER_MINUTE)).alias("ground_minutes"))


def ground_occupancy(schedule: DataFrame, split_rows: int = STRETCH_ROWS) -> DataFrame:
    """Per UTC hour with traffic: arrivals, departures, the most aircraft on the ground at once, and how many remain.

    An aircraft is on the ground from its landing up to, but not at, its departure.  The number
    on the ground is a running sum over the instants at which it changes; long stretches of time
    are cut into pieces that are summed apart (see ``keyed_scan``).
    """
    stays = schedule.where(F.col("STT_S").isNotNull())
    moves = stays.select(F.inline(F.array(
        F.struct(F.col("STT_L").alias("at"), F.lit(1).alias("arrived"), F.lit(0).alias("left")),
        F.struct(F.col("STT_S").alias("at"), F.lit(0).alias("arrived"), F.lit(1).alias("left")))))
    instants = moves.groupBy("at").agg(F.sum("arrived").alias("arrived"), F.sum("left").alias("left")).withColumn("everywhere", F.lit(0))
    change = F.col("arrived") - F.col("left")
    counted = keyed_scan(instants, "everywhere", "at", {}, running_sum={"present": change}, split_rows=split_rows)
    hour = F.date_trunc("hour", from_epoch_micros("at"))
    hours = counted.groupBy(hour.alias("hour")).agg(
        F.sum("arrived").alias("arrivals"), F.sum("left").alias("departures"), F.max("present").alias("peak"),
        F.max_by("present", "at").alias("remaining"), F.min(F.struct("at", (F.col("present") - change).alias("before"))).alias("first"))
    # Those who came in earlier hours count until the first change, unless that falls on the hour itself.
    early = F.when(F.col("first.at") > to_epoch_micros("hour"), F.col("first.before"))
    return hours.select("hour", "arrivals", "departures", F.greatest("peak", early).alias("peak"), "remaining")


def ground_time_percentiles(changes: DataFrame, percents: tuple[int, ...] = (50, 90, 95), split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Per aircraft, exact percentiles of the ground minutes over all states of its turnaround pair.

    Counts per distinct value are added up in order, so an aircraft with a large share of all
    states is neither gathered in one task nor sorted state by state.
    """
    stays = changes.where(F.col("STT_L") <= F.col("STT_S")).select(F.col("KKN_L").alias("KKN"), (F.col("STT_S") - F.col("STT_L")).alias("stay"))
    counts = stays.groupBy("KKN", "stay").agg(F.count(F.lit(1)).alias("n"))
    ranked = keyed_scan(counts, "KKN", "stay", {}, running_sum={"upto": F.col("n")}, split_rows=split_rows)
    states = stays.groupBy("KKN").agg(F.count(F.lit(1)).alias("states"))
    reached = lambda p: F.min(F.when(F.col("upto") * 100 >= F.col("states") * p, F.col("stay"))) / F.lit(MICROS_PER_MINUTE)
    return ranked.join(states, "KKN").groupBy("KKN").agg(F.first("states").alias("states"), *[reached(p).alias(f"p{p}") for p in percents])
