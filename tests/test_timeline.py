"""Versions, schedule, occupancy and ground times against plain loops, with hot keys whole and split."""

import random
from collections import defaultdict

import pytest

from builders import at, flights_df
from test_fold_model import frames, random_logs
from tarmac.plans import read_side as rs
from tarmac.plans import timeline
from tarmac.plans import write_side as ws

MINUTE, HOUR = 60_000_000, 3_600_000_000


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("split_rows", [4, 1_000_000])
def test_versions_answer_for_every_position(spark, split_rows):
    flights, orders = random_logs(random.Random(21), 50, 80, keys=4)
    history = ws.flight_history(*frames(spark, flights, orders)).cache()
    versions = timeline.flight_versions(history, split_rows).cache()
    by_key = defaultdict(list)
    for r in versions.collect():
        by_key[r.k].append(r)
    for own in by_key.values():
        own.sort(key=lambda r: r.valid_from)
        assert all(a.valid_to is not None and a.valid_to <= b.valid_from for a, b in zip(own, own[1:]))
        assert all(a.valid_to < b.valid_from or tuple(a[3:]) != tuple(b[3:]) for a, b in zip(own, own[1:]))
    positions = sorted(r.seq for r in history.collect())
    for p in [positions[0] - 1, *positions[5::30], positions[-1]]:
        assert rows(timeline.flights_at(versions, p)) == rows(rs.flights_as_of(history, p).drop("seq"))


FLIGHTS = [
    (1, 1, False, "a", 7, 1, "L", "s", "10:00"), (2, 2, False, "a", 7, 2, "S", "s", "10:00"),   # lands and leaves at once
    (3, 3, False, "a", 7, 3, "L", "s", "10:30"), (4, 4, False, "a", 7, 4, "L", "s", "10:40"),   # two landings in a row
    (5, 5, False, "a", 7, 5, "S", "s", "12:00"), (6, 6, False, "a", 7, 6, "S", "s", "12:30"),
    (8, 7, False, "a", 9, 8, "L", "s", "11:59"), (9, 8, False, "a", 9, 9, "S", "s", "12:01"),
    (10, 9, False, "a", None, 10, "L", "s", "11:00"), (11, 10, False, "a", 9, 11, "l", "s", "12:00"), (12, 11, False, "a", 9, 12, "L", "s", None),
]


def test_a_morning_at_the_gates(spark):
    schedule = timeline.turnaround_schedule(rs.current_flights(flights_df(spark, FLIGHTS)))
    assert sorted((r.k_L, r.k_S, r.ground_minutes) for r in schedule.collect()) == [(1, 2, 0.0), (3, None, None), (4, 5, 80.0), (8, 9, 2.0)]
    hours = [(r.hour.hour, r.arrivals, r.departures, r.peak, r.remaining) for r in timeline.ground_occupancy(schedule).orderBy("hour").collect()]
    # Aircraft 7 leaves exactly at noon, so it is not there in the hour from noon on, while aircraft 9 still is.
    assert hours == [(10, 2, 1, 1, 1), (11, 1, 0, 2, 2), (12, 0, 2, 1, 0)]


@pytest.mark.parametrize("split_rows", [5, 1_000_000])
def test_random_schedules_equal_plain_loops(spark, split_rows):
    rng = random.Random(22)
    flights = [(k, k, False, "a", rng.choice([1, 1, 1, 2, None]), k, rng.choice("LLSSx"), "s", f"{rng.randrange(24):02}:{rng.choice([0, 0, 1, 30, 59]):02}") for k in range(300)]
    got = timeline.turnaround_schedule(rs.current_flights(flights_df(spark, flights)), split_rows).cache()
    by_aircraft, want = defaultdict(list), set()
    for k, *_, kkn, _, lsk, _, stt in flights:
        if kkn is not None and lsk in "LS":
            by_aircraft[kkn].append((round(at(stt).timestamp() * 1_000_000), lsk, k))
    for kkn, own in by_aircraft.items():
        own.sort()
        for (t, lsk, k), after in zip(own, [*own[1:], None]):
            if lsk == "L":
                leaves = after if after and after[1] == "S" else None
                want.add((kkn, k, t, *((leaves[2], leaves[0], (leaves[0] - t) / MINUTE) if leaves else (None, None, None))))
    assert set(map(tuple, got.collect())) == want

    stays = [(r[2], r[4]) for r in want if r[4] is not None]
    moments = sorted({t for stay in stays for t in stay})
    hours = {}
    for hour in sorted({t // HOUR * HOUR for t in moments}):
        within = lambda t: hour <= t < hour + HOUR
        present = [sum(a <= t < b for a, b in stays) for t in [hour, *filter(within, moments)]]
        hours[hour] = (sum(within(a) for a, _ in stays), sum(within(b) for _, b in stays), max(present), sum(a < hour + HOUR <= b for a, b in stays))
    counted = timeline.ground_occupancy(got, split_rows).collect()
    assert {round(r.hour.timestamp() * 1_000_000): tuple(r[1:]) for r in counted} == hours


@pytest.mark.parametrize("split_rows", [5, 1_000_000])
def test_ground_time_percentiles(spark, split_rows):
    rng = random.Random(23)
    states = [(rng.choice([1, 1, 1, 2, 3]), rng.choice([None, 0, 5]), rng.choice([None, 3, 5, rng.randrange(1000)])) for _ in range(600)] + [(8, 5, 3), (9, 5, 5)]
    changes = spark.createDataFrame([(k, a and a * MINUTE, b and b * MINUTE) for k, a, b in states], "KKN_L long, STT_L long, STT_S long")
    want = {}
    for k in {k for k, *_ in states}:
        own = sorted(b - a for j, a, b in states if j == k and a is not None and b is not None and a <= b)
        if own:
            want[k] = (len(own), *(next(v for v in own if 100 * sum(x <= v for x in own) >= p * len(own)) for p in (50, 90, 95)))
    assert {r.KKN: tuple(r[1:]) for r in timeline.ground_time_percentiles(changes, split_rows=split_rows).collect()} == want
