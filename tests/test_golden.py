"""A scenario small enough to check by hand: every rule of the fold and the
read model appears once."""

import pytest

from builders import at, flights_df, orders_df
from tarmac.functions.time import to_epoch_micros
from tarmac.plans import read_side as rs
from tarmac.plans import write_side as ws

FLIGHTS = [
    (1, 1, False, "aaa", 1, 1, "L", "sch", "10:00"),
    (2, 2, False, "bbb", 1, 2, "S", "sch", "12:00"),
    (3, 3, False, "ccc", 2, 3, "L", "sch", "11:00"),
    (4, 4, False, "ddd", None, 4, "S", "sch", "08:00"),
    (0, 5, False, "zzz", 3, 0, "L", "sch", "09:00"),
    (9, 16, False, "eee", 4, 9, "S", "sch", "14:00"),
    (2, 17, True, None, None, None, None, None, None),
    (9, 21, False, "fff", 4, 9, "S", "new", "15:00"),
]
ORDERS = [
    (1, 6, None, None, None, None, "del", None),      # null direction passes
    (1, 7, None, None, None, None, None, "09:30"),    # accumulates on seq 6
    (2, 8, None, None, None, "N", "xxx", None),       # bad direction
    (2, 9, None, None, 2, None, "yyy", None),         # sets the flight id
    (3, 10, None, None, None, "S", None, None),       # direction flips
    (9, 11, None, None, None, None, "ear", None),     # no flight yet
    (0, 12, None, None, None, None, "one", None),     # reserved flight: deleted
    (0, 13, None, None, None, None, "two", None),     # key now deleted
    (4, 14, None, None, None, None, None, None),      # all null: re-emits
    (2, 15, None, None, None, "l", None, None),       # wrong case
    (2, 18, None, None, None, None, "lat", None),     # key deleted
    (4, 19, None, 3, None, None, None, None),         # aircraft assigned
    (9, 20, None, None, None, None, "old", None),     # replaced by seq 21
    (9, 22, "ggg", None, None, None, None, None),     # on top of seq 21
]


@pytest.fixture
def logs(spark):
    return flights_df(spark, FLIGHTS), orders_df(spark, ORDERS)


def test_applied_orders(logs):
    flights, orders = logs
    got = sorted(tuple(r) for r in ws.applied_orders(flights, orders).collect())
    want = [
        (6, 1, False, "aaa", 1, 1, "L", "del", at("10:00")),
        (7, 1, False, "aaa", 1, 1, "L", "del", at("09:30")),
        (10, 3, False, "ccc", 2, 3, "S", "sch", at("11:00")),
        (12, 0, True, None, None, None, None, None, None),
        (14, 4, False, "ddd", None, 4, "S", "sch", at("08:00")),
        (19, 4, False, "ddd", 3, 4, "S", "sch", at("08:00")),
        (20, 9, False, "eee", 4, 9, "S", "old", at("14:00")),
        (22, 9, False, "ggg", 4, 9, "S", "new", at("15:00")),
    ]
    norm = lambda rows: [(*r[:8], None if r[8] is None else r[8].timestamp()) for r in rows]
    assert norm(got) == norm(want)


def test_outcomes(logs):
    flights, orders = logs
    got = dict((r.seq, r.outcome) for r in ws.order_outcomes(flights, orders).collect())
    assert got == {
        6: "applied", 7: "applied", 8: "rejected_lsk", 9: "rejected_knr", 10: "applied", 11: "no_flight",
        12: "sentinel_delete", 13: "deleted", 14: "applied", 15: "rejected_lsk", 18: "deleted",
        19: "applied", 20: "applied", 22: "applied",
    }


def test_current_flights(logs):
    flights, orders = logs
    current = rs.current_flights(ws.flight_history(flights, orders))
    assert sorted((r.k, r.seq) for r in current.collect()) == [(1, 7), (3, 10), (4, 19), (9, 22)]


def test_turnarounds_and_lookup(spark, logs):
    flights, orders = logs
    pairs = rs.turnarounds(ws.flight_history(flights, orders))
    got = sorted((r.KKN_L, r.KNR_L, r.KNR_S, r.SAA_L, r.SAA_S, r.STT_L, r.STT_S) for r in pairs.collect())
    us = lambda s: int(at(s).timestamp()) * 1_000_000
    assert got == [
        (1, 1, 2, "del", "sch", us("09:30"), us("12:00")),
        (2, 3, 3, "sch", "sch", us("11:00"), us("11:00")),
        (3, 0, 4, "sch", "sch", us("09:00"), us("08:00")),
    ]
    hit = rs.turnaround_lookup(pairs, 1).collect()
    assert [(r.STT_L, r.STT_S) for r in hit] == [(1704101400000000, 1704110400000000)]
    assert rs.turnaround_lookup(pairs, 4).count() == 0


def test_epoch_micros_round_trip(spark):
    from tarmac.functions.time import from_epoch_micros
    df = spark.createDataFrame([(at("09:30"),), (None,)], "t timestamp")
    back = df.select(from_epoch_micros(to_epoch_micros("t")).alias("b"), "t").collect()
    assert all(r.b == r.t for r in back)


def test_envelope_rules(spark):
    from tarmac.plans.quality import envelope_violations

    flights = flights_df(spark, [
        (1, 1, False, "aaa", 1, 1, "L", "sch", "10:00"),
        (1, 1, False, "aaa", 1, 1, "L", "sch", "10:00"),   # an exact copy: fine
        (2, 2, False, "bbb", 1, 2, "S", "sch", "12:00"),
        (2, 2, False, "bbb", 1, 2, "S", "new", "12:00"),   # a copy that differs
        (3, 3, True, "ccc", None, None, None, None, None),  # tombstone with payload
        (4, 4, False, None, None, 4, "L", "sch", "09:00"),  # missing FLA
        (5, 7, False, "eee", 2, 5, "L", "sch", "09:00"),   # position shared with an order
    ])
    orders = orders_df(spark, [(5, 7, None, None, None, None, "x", None), (None, 8, None, None, None, None, "y", None)])
    got = sorted(tuple(r) for r in envelope_violations(flights, orders).collect())
    assert got == [
        ("both", 7, "seq_shared"),
        ("flight_orders", 8, "null_key"),
        ("flights", 2, "copy_differs"),
        ("flights", 3, "tombstone_payload"),
        ("flights", 4, "missing_required"),
    ]
