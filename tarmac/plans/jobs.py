"""Runnable jobs: each takes a session and the folder holding the flight logs.

Every job reads whole tables with declared schemas and returns a DataFrame.
Jobs whose result is a table other jobs read (the validated-order log, the
flight history, current flights, the turnaround table, quarantines, compacted
and merged logs) write it below the session's checkpoint folder and return
it read back; that cuts the lineage, so a lost executor never forces the
write side to run again for the read side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.changelog import up_to
from tarmac.operators.patch import folded_log
from tarmac.operators.scan import keyed_scan
from tarmac.plans import ingest, maintenance, quality, repair, shared, synthetic, timeline
from tarmac.plans import read_side as rs
from tarmac.plans import write_side as ws
from tarmac.plans.schema import FIELDS, HISTORY_SCHEMA
from tarmac.plans.tables import FlightTables, open_tables
from tarmac.session import work_dir
from tarmac.sources.logs import append_log, materialize, write_for_lookup
from tarmac.sources.shared_log import SharedLog
from tarmac.sources.snapshots import SnapshotStore

# Defaults of the parameterized jobs.
DEFAULT_AIRCRAFT = 69999001
DEFAULT_FLIGHT_ID = 999999999937
AS_OF_BEFORE = "2026-03-15T00:00:00Z"
EARLIER_BEFORE = "2026-03-08T00:00:00Z"
FAULTY_FROM, FAULTY_UNTIL = "2026-03-14T00:00:00Z", "2026-03-15T00:00:00Z"
GENERATOR_CLOCK = "2026-03-29T00:00:00Z"


def _save(spark: SparkSession, name: str, df: DataFrame, sort_by: list[str] | None = None) -> DataFrame:
    return materialize(df, name, work_dir(spark, name), sort_by)


def _append(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Append rows to a log below the checkpoint folder and read them back."""
    path = work_dir(spark, name)
    append_log(df, path)
    return spark.read.schema(df.schema).parquet(path)


def _history(t: FlightTables) -> DataFrame:
    return ws.flight_history(t.flights, t.flight_orders)


def _history_until(t: FlightTables, position: int | Column) -> DataFrame:
    """The history up to a position: later records and orders can't change it, so the scans skip them."""
    return ws.flight_history(up_to(t.flights, position), up_to(t.flight_orders, position))


def _saved_history(t: FlightTables) -> DataFrame:
    return _save(t.spark, "flight_history", _history(t), ["k", "seq"])


def _saved_pairs(t: FlightTables, history: DataFrame | None = None) -> DataFrame:
    pairs = rs.turnarounds(history if history is not None else _history(t))
    return _save(t.spark, "turnarounds", pairs, ["KKN_L"])


def position_before(flights: DataFrame, instant: str) -> Column:
    """Scalar subquery: the highest flight-log position logged before ``instant``."""
    return flights.where(F.col("log_ts") < F.lit(instant).cast("timestamp")).select(F.max("seq")).scalar()


# Write side -----------------------------------------------------------------

def validate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Valid orders, appended to the validated-order log."""
    t = open_tables(spark, folder)
    return _append(spark, "validated_orders", ws.valid_orders(t.flight_orders))


def rejected_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected orders with their reason, written to a quarantine table."""
    t = open_tables(spark, folder)
    return _save(spark, "order_quarantine", ws.rejected_orders(t.flight_orders))


def apply_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the patch job emits, appended to the flight log."""
    t = open_tables(spark, folder)
    return _append(spark, "flight_log", ws.applied_orders(t.flights, t.flight_orders))


def flight_history(spark: SparkSession, folder: str) -> DataFrame:
    """The flight log after all orders are applied, written as the new log."""
    return _saved_history(open_tables(spark, folder))


def order_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return ws.order_outcomes(t.flights, t.flight_orders)


def order_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return ws.outcome_counts(ws.order_outcomes(t.flights, t.flight_orders))


def merged_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Flight records and valid orders as one table, sorted by position."""
    t = open_tables(spark, folder)
    return _save(spark, "merged_change_log", ws.merged_change_log(t.flights, t.flight_orders), ["seq"])


def preview_order_patches(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return ws.preview_order_patches(t.flights, t.flight_orders)


def hot_flight_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.hot_flight_keys(open_tables(spark, folder).flight_orders)


def flight_key_activity(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    # One saved walk gives both the history and the outcomes: the fold runs once.
    walk = _save(spark, "order_walk", ws.order_walk(t.flights, t.flight_orders, include_records=True))
    history = folded_log(walk, fields=FIELDS)
    outcomes = ws.outcomes_of_walk(t.flight_orders, walk)
    return quality.key_activity(t.flights, t.flight_orders, outcomes, history, rs.current_flights(history))


# Read side ------------------------------------------------------------------

def current_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Current flights, saved under the name ``current_flights``."""
    t = open_tables(spark, folder)
    return _save(spark, "current_flights", rs.current_flights(_history(t)), ["k"])


def compact_flight_log(spark: SparkSession, folder: str) -> DataFrame:
    """The stored log compacted into a new location; the input is untouched."""
    t = open_tables(spark, folder)
    return _save(spark, "compacted_flight_log", rs.compact_log(t.flights), ["k"])


def live_flight_keys(spark: SparkSession, folder: str) -> DataFrame:
    return rs.live_flight_keys(rs.current_flights(_history(open_tables(spark, folder))))


def flights_by_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    return rs.flights_by_aircraft(_history(open_tables(spark, folder)))


def latest_landings(spark: SparkSession, folder: str) -> DataFrame:
    return rs.latest_landings(_history(open_tables(spark, folder)))


def latest_departures(spark: SparkSession, folder: str) -> DataFrame:
    return rs.latest_departures(_history(open_tables(spark, folder)))


def turnarounds(spark: SparkSession, folder: str) -> DataFrame:
    """The turnaround table, saved under the name ``turnarounds`` for lookups."""
    return _saved_pairs(open_tables(spark, folder))


def turnarounds_from_flight_log(spark: SparkSession, folder: str) -> DataFrame:
    return rs.turnarounds(ws.flight_records(open_tables(spark, folder).flights))


def publish_turnarounds(spark: SparkSession, folder: str, path: str, files: int | None = None) -> DataFrame:
    """The turnaround table, written to ``path`` so that ``turnaround_lookup`` can answer from it."""
    return write_for_lookup(rs.turnarounds(_history(open_tables(spark, folder))), path, "KKN_L", files)


def turnaround_lookup(spark: SparkSession, folder: str, aircraft: int = DEFAULT_AIRCRAFT, published: str | None = None) -> DataFrame:
    """The pair of one aircraft: from a published table, or else from its own records alone."""
    if published:
        return rs.turnaround_lookup(spark.read.parquet(published), aircraft)
    own = _history(open_tables(spark, folder)).where(F.col("KKN") == aircraft)
    return rs.turnaround_lookup(rs.turnarounds(own), aircraft)


def turnaround_lookup_by_flight(spark: SparkSession, folder: str, flight_id: int = DEFAULT_FLIGHT_ID) -> DataFrame:
    return rs.turnaround_lookup_by_flight(_saved_pairs(open_tables(spark, folder)), flight_id)


def lookup_request_answers(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return rs.lookup_request_answers(t.lookup_requests, _saved_pairs(t))


def unpaired_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    return rs.unpaired_aircraft(_history(open_tables(spark, folder)))


def stale_turnarounds(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    history = _saved_history(t)
    return rs.stale_pairs(rs.turnarounds(history), rs.current_flights(history))


def turnaround_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return rs.anomalies(rs.turnarounds(_history(open_tables(spark, folder))))


def turnaround_ground_times(spark: SparkSession, folder: str) -> DataFrame:
    return rs.ground_times(rs.turnarounds(_history(open_tables(spark, folder))))


def aircraft_rotations(spark: SparkSession, folder: str) -> DataFrame:
    """Each aircraft's consecutive flight records, with the gap between gate times."""
    return rs.aircraft_rotations(_saved_history(open_tables(spark, folder)))


def turnaround_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Turnaround pairs per UTC landing day, with anomaly counts and ground times."""
    return rs.daily_summary(rs.turnarounds(_history(open_tables(spark, folder))))


def turnaround_change_history(spark: SparkSession, folder: str) -> DataFrame:
    return rs.turnaround_change_history(_saved_history(open_tables(spark, folder)))


def flight_cdc_feed(spark: SparkSession, folder: str) -> DataFrame:
    return rs.flight_cdc_feed(_saved_history(open_tables(spark, folder)))


def deleted_flights(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    walk = _save(spark, "order_walk", ws.order_walk(t.flights, t.flight_orders, include_records=True))
    history = folded_log(walk, fields=FIELDS)
    emitted = walk.where(F.col("outcome").isin(*ws.emitted_outcomes())).select("seq")
    return rs.deleted_flights(history, emitted)


# Time travel ------------------------------------------------------------------

def flights_as_of(spark: SparkSession, folder: str, position: int | None = None) -> DataFrame:
    t = open_tables(spark, folder)
    p = position if position is not None else position_before(t.flights, AS_OF_BEFORE)
    return rs.flights_as_of(_history_until(t, p), p)


def turnarounds_as_of(spark: SparkSession, folder: str, position: int | None = None) -> DataFrame:
    t = open_tables(spark, folder)
    p = position if position is not None else position_before(t.flights, AS_OF_BEFORE)
    return rs.turnarounds_as_of(_history_until(t, p), p)


def flight_changes_between(spark: SparkSession, folder: str, before: int | None = None,
                           after: int | None = None) -> DataFrame:
    t = open_tables(spark, folder)
    p1 = before if before is not None else position_before(t.flights, EARLIER_BEFORE)
    p2 = after if after is not None else position_before(t.flights, AS_OF_BEFORE)
    return rs.flight_changes_between(_saved_history(t), p1, p2)


def request_positions(logged: DataFrame, requests: DataFrame) -> DataFrame:
    """Per ``request_id`` the log ``position`` up to which a request can have read.

    It lies just below the lowest position logged after the request, or is the
    highest position if nothing was logged later. A producer clock that lags makes a
    record look older than it is, so the newest record with an earlier time would let
    requests see what came after them.
    """
    # Time runs backwards: each request meets the lowest position among later times.
    later = logged.select(F.lit(0).alias("__all"), (F.unix_micros("log_ts") * -2).alias("__t"),
                          (-F.col("seq")).alias("__seq"), F.lit(None).cast("bigint").alias("request_id"))
    asked = requests.select(F.lit(0).alias("__all"), (F.unix_micros("requested_ts") * -2 - 1).alias("__t"),
                            F.lit(None).cast("bigint").alias("__seq"), "request_id")
    met = keyed_scan(later.unionByName(asked), "__all", "__t", {}, running_max={"lowest": F.col("__seq")})
    highest = logged.select(F.max("seq")).scalar()
    return met.where(F.col("request_id").isNotNull()).select(
        "request_id", F.coalesce(-F.col("lowest") - 1, highest).alias("position"))


def lookup_requests_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each request answered with the pair as it stood when it was asked.

    See ``request_positions`` for how much of the log a request saw. Its answer
    is then the aircraft's newest turnaround change at or before that
    position: an as-of join, computed as a scan per aircraft.
    """
    t = open_tables(spark, folder)
    history = _saved_history(t)
    logged = t.flights.select("seq", "log_ts").unionByName(t.flight_orders.select("seq", "log_ts"))
    positions = request_positions(logged, t.lookup_requests)
    requests = t.lookup_requests.join(positions, "request_id")

    changes = rs.turnaround_change_history(history)
    pair_cols = [c for c in changes.columns if c != "seq"]
    feed = changes.select(
        F.col("KKN_L").alias("KKN"), (F.col("seq") * 2).alias("__o"),
        F.struct(*pair_cols).alias("__pair"), F.lit(None).cast("bigint").alias("request_id"),
    )
    probes = requests.where(F.col("KKN").isNotNull()).select(
        "KKN", (F.coalesce(F.col("position"), F.lit(-1)) * 2 + 1).alias("__o"),
        F.lit(None).alias("__pair").cast(feed.schema["__pair"].dataType), "request_id",
    )
    matched = keyed_scan(feed.unionByName(probes), "KKN", "__o", {"pair": F.col("__pair")})
    answers = matched.where(F.col("request_id").isNotNull()).select("request_id", "pair")
    out = requests.join(answers, "request_id", "left")
    return out.select(
        "request_id", "requested_ts", "KKN", "position",
        F.col("pair").isNotNull().alias("found"),
        F.col("pair.KNR_L").alias("KNR_L"), F.col("pair.KNR_S").alias("KNR_S"),
        F.col("pair.STT_L").alias("STT_L"), F.col("pair.STT_S").alias("STT_S"),
    )


def flight_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every state of every flight, saved under the name ``flight_versions``; ``timeline.flights_at`` reads past states from it."""
    return _save(spark, "flight_versions", timeline.flight_versions(_saved_history(open_tables(spark, folder))), ["k", "valid_from"])


# Gate times --------------------------------------------------------------------

def _schedule(t: FlightTables) -> DataFrame:
    return timeline.turnaround_schedule(rs.current_flights(_history(t)))


def turnaround_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Every current landing with its aircraft's onward departure by gate time."""
    return _schedule(open_tables(spark, folder))


def ground_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals, departures and aircraft on the ground, hour by hour."""
    return timeline.ground_occupancy(_save(spark, "turnaround_schedule", _schedule(open_tables(spark, folder))))


def turnaround_ground_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per aircraft, percentiles of the ground minutes over all states of its pair."""
    changes = _save(spark, "turnaround_changes", rs.turnaround_change_history(_saved_history(open_tables(spark, folder))))
    return timeline.ground_time_percentiles(changes)


# Corrections -------------------------------------------------------------------

def _correct(t: FlightTables, log_folder: str | None, run: str, find) -> DataFrame:
    """Bring the flight log up to date, append the corrections that ``find`` derives from it, and return them."""
    log = SharedLog(t.spark, log_folder or work_dir(t.spark, "flight_log"), HISTORY_SCHEMA)
    log.write(_history(t), "history")
    log.write(find(log.read(["history"]), _positions(t)[0]), "corrections", run)
    return log.read(["corrections"], run)


def undo_orders(spark: SparkSession, folder: str, start: str = FAULTY_FROM, end: str = FAULTY_UNTIL,
                log_folder: str | None = None) -> DataFrame:
    """Undo the orders logged from ``start`` on and before ``end``: corrections, appended to the flight log."""
    t = open_tables(spark, folder)
    instant = lambda s: F.lit(s).cast("timestamp")
    faulty = (F.col("log_ts") >= instant(start)) & (F.col("log_ts") < instant(end))
    found = _correct(t, log_folder, f"without orders from {start} until {end}",
                     lambda history, base: repair.without_orders(history, t.flights, t.flight_orders, faulty, base))
    return found.select("seq", "k", *FIELDS)


def recover_early_orders(spark: SparkSession, folder: str, log_folder: str | None = None) -> DataFrame:
    """Apply orders that arrived before their flight: corrections, appended to the flight log."""
    t = open_tables(spark, folder)
    return _correct(t, log_folder, "with early orders", lambda history, base: repair.with_early_orders(history, t.flights, t.flight_orders, base))


# Incremental maintenance -------------------------------------------------------

def upsert_current_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Save current flights as of the mid-month position, then merge the later
    history into the saved table in place (a new version)."""
    t = open_tables(spark, folder)
    history = _saved_history(t)
    p = position_before(t.flights, AS_OF_BEFORE)
    store = SnapshotStore(spark, work_dir(spark, "current_flights_store"))
    store.write(rs.flights_as_of(history, p), p)
    return maintenance.upsert_current(store, history)


def refresh_turnarounds(spark: SparkSession, folder: str) -> DataFrame:
    """Save the latest landing, departure and pair tables as of the mid-month
    position, then bring them up to date with the later history."""
    t = open_tables(spark, folder)
    history = _saved_history(t)
    p = position_before(t.flights, AS_OF_BEFORE)
    root = work_dir(spark, "turnaround_store")
    landing = SnapshotStore(spark, f"{root}/latest_landings")
    departure = SnapshotStore(spark, f"{root}/latest_departures")
    pairs = SnapshotStore(spark, f"{root}/turnarounds")
    cut = up_to(history, p)
    landing.write(rs.latest_landings(cut), p)
    departure.write(rs.latest_departures(cut), p)
    pairs.write(rs.turnarounds(cut), p)
    return maintenance.refresh_turnarounds(landing, departure, pairs, history)


# Ingestion -----------------------------------------------------------------------

def _positions(t: FlightTables) -> tuple[Column, Column]:
    return ingest.next_positions(t.flights, t.flight_orders, t.flight_messages)


def ingest_flight_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed flight records from messages, appended to the flight log with new
    positions; failing messages go to the quarantine."""
    t = open_tables(spark, folder)
    _save(spark, "message_quarantine", ingest.message_rejects(t.flight_messages).where(
        F.col("topic").isNull() | (F.col("topic") != F.lit("flight_orders"))))
    base, first = _positions(t)
    return _append(spark, "flight_log", ingest.accepted_flights(t.flight_messages, base, first))


def ingest_order_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed orders from messages, appended to the raw order log with new positions."""
    t = open_tables(spark, folder)
    _save(spark, "message_quarantine", ingest.message_rejects(t.flight_messages).where(
        F.col("topic").isNull() | (F.col("topic") != F.lit("flights"))))
    base, first = _positions(t)
    rows = ingest.accepted_orders(t.flight_messages, base, first)
    appended = _append(spark, "order_log", rows)
    return appended.select("msg_id", "k", *FIELDS)


def flight_message_rejects(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return _save(spark, "message_quarantine", ingest.message_rejects(t.flight_messages))


def message_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """What senders really send: fields that are unknown, missing or of another type, by day and topic."""
    return ingest.schema_drift(open_tables(spark, folder).flight_messages)


def turnarounds_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest messages, extend both logs, validate and apply orders, pair."""
    t = open_tables(spark, folder)
    _save(spark, "message_quarantine", ingest.message_rejects(t.flight_messages))
    # Only the new records are written; the logs are the stored tables plus them.
    new_flights, new_orders = ingest.new_log_rows(t.flights, t.flight_orders, t.flight_messages)
    flights = t.flights.unionByName(_append(spark, "flight_log", new_flights))
    orders = t.flight_orders.unionByName(_append(spark, "order_log", new_orders))
    history = ws.flight_history(flights, orders)
    return _save(spark, "turnarounds", rs.turnarounds(history), ["KKN_L"])


def shared_flight_log(spark: SparkSession, folder: str, log_folder: str | None = None) -> DataFrame:
    """One flight log written by the load, the ingest and the patch job, and the turnaround table read from it.

    Run again on the same ``log_folder``, each job replaces its own rows. Without one, a new log is begun.
    """
    t = open_tables(spark, folder)
    log = SharedLog(spark, log_folder or work_dir(spark, "shared_flight_log"), shared.SHARED_SCHEMA)
    base, first = _positions(t)
    shared.load_flights(log, t.flights)
    shared.ingest_messages(log, t.flight_messages, base, first)
    shared.patch_flights(log, t.flight_orders, t.flight_messages, base, first)
    _save(spark, "turnarounds", rs.turnarounds(log.read()), ["KKN_L"])
    return log.read()


# Quality and monitoring -------------------------------------------------------------

def log_envelope_violations(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return quality.envelope_violations(t.flights, t.flight_orders)


def current_flight_quality(spark: SparkSession, folder: str) -> DataFrame:
    return quality.current_flight_issues(rs.current_flights(_history(open_tables(spark, folder))))


def aircraft_current_flights(spark: SparkSession, folder: str) -> DataFrame:
    return quality.aircraft_current_flights(rs.current_flights(_history(open_tables(spark, folder))))


def approx_log_cardinalities(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return quality.approx_cardinalities(t.flights, t.flight_orders)


def status_board(spark: SparkSession, folder: str) -> DataFrame:
    return quality.status_board(rs.current_flights(_history(open_tables(spark, folder))))


# Synthetic load ------------------------------------------------------------------------

def sample_live_keys(spark: SparkSession, folder: str, n: int = 1000, seed: int = 0) -> DataFrame:
    t = open_tables(spark, folder)
    candidates = _save(spark, "live_flight_keys", rs.live_flight_keys(rs.current_flights(_history(t))))
    return synthetic.sample_rounds(candidates, n=n, seed=seed)


def generate_orders(spark: SparkSession, folder: str, n: int = 1000, seed: int = 0,
                    clock: str = GENERATOR_CLOCK) -> DataFrame:
    """Synthetic orders for the sampled keys, appended to the raw order log."""
    t = open_tables(spark, folder)
    sample = _save(spark, "sampled_keys", sample_live_keys(spark, folder, n=n, seed=seed))
    base = t.flights.select("seq").unionByName(t.flight_orders.select("seq")).select(F.max("seq")).scalar()
    orders = synthetic.generate_orders(sample, base, seed, F.lit(clock).cast("timestamp"))
    return _append(spark, "order_log", orders)


def generate_flights(spark: SparkSession, folder: str, seed: int = 0, clock: str = GENERATOR_CLOCK) -> DataFrame:
    """A synthetic flight log sized like the stored one, for load tests.

    As many live flights as the stored log has distinct keys, on a fleet as
    large as its distinct aircraft, with positions above every stored one.
    Written as a new log.
    """
    t = open_tables(spark, folder)
    sizes = t.flights.agg(
        F.countDistinct("k").alias("n"), F.countDistinct("KKN").alias("fleet"), F.max("seq").alias("top")
    ).first()
    top = max(sizes.top or 0, t.flight_orders.agg(F.max("seq")).first()[0] or 0)
    flights = synthetic.generate_flights(spark, int(sizes.n), max(1, int(sizes.fleet)), seed,
                                         F.lit(clock).cast("timestamp"), first_seq=top + 1)
    return _append(spark, "generated_flight_log", flights)

