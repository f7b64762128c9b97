"""The Spark fold, history views and change feed equal a sequential model on
random logs, with and without hot-key splitting."""

import datetime as dt
import random

import pytest

import model
from tarmac.functions.time import to_epoch_micros
from tarmac.plans import read_side as rs
from tarmac.plans import write_side as ws
from tarmac.plans.schema import FLIGHT_LOG_SCHEMA, ORDER_LOG_SCHEMA

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def random_logs(rng: random.Random, n_flights: int, n_orders: int, keys: int):
    seqs = rng.sample(range(1, 20 * (n_flights + n_orders)), n_flights + n_orders)
    text = lambda: rng.choice([None, "a", "b", "cc", " a", "Ä"])
    when = lambda: rng.choice([None, T0 + dt.timedelta(minutes=rng.randrange(10_000))])
    flights, orders = [], []
    for seq in seqs[:n_flights]:
        k = rng.randrange(keys)
        deleted = rng.random() < 0.15
        knr = None if deleted else rng.choice([k, k, 0, k + 100, None])
        row = {"seq": seq, "k": k, "deleted": deleted, "log_ts": T0,
               "FLA": None if deleted else text(), "KKN": None if deleted else rng.choice([None, 1, 2, 3]),
               "KNR": knr, "LSK": None if deleted else rng.choice(["L", "S", "S", "N", None]),
               "SAA": None if deleted else text(), "STT": None if deleted else when()}
        flights.append(row)
        if rng.random() < 0.1:
            flights.append(dict(row))  # a delivered copy
    for seq in seqs[n_flights:]:
        row = {"seq": seq, "k": rng.choice([*range(keys), None]) if rng.random() < 0.1 else rng.randrange(keys),
               "log_ts": T0, "FLA": text(), "KKN": rng.choice([None, None, 1, 4]),
               "KNR": rng.choice([None] * 8 + [7]), "LSK": rng.choice([None, "L", "S", "N", "l", ""]),
               "SAA": text(), "STT": when()}
        orders.append(row)
        if rng.random() < 0.1:
            orders.append(dict(row))
    rng.shuffle(flights)
    rng.shuffle(orders)
    return flights, orders


def frames(spark, flights, orders):
    f = spark.createDataFrame([tuple(r[c] for c in FLIGHT_LOG_SCHEMA.names) for r in flights], FLIGHT_LOG_SCHEMA)
    o = spark.createDataFrame([tuple(r[c] for c in ORDER_LOG_SCHEMA.names) for r in orders], ORDER_LOG_SCHEMA)
    return f, o


def ts(v):
    return None if v is None else round(v.timestamp() * 1_000_000)


def as_rows(dicts, cols):
    return sorted((tuple(ts(d[c]) if c == "STT" else d[c] for c in cols) for d in dicts), key=repr)


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("split_rows", [3, 2_000_000])
def test_fold_equals_sequential_model(spark, seed, split_rows):
    rng = random.Random(seed)
    flights, orders = random_logs(rng, 40, 120, keys=5)
    f, o = frames(spark, flights, orders)
    cols = ["seq", "k", "deleted", *model.FIELDS]
    emitted, outcomes = model.fold(flights, orders)
    got = [r.asDict() for r in ws.applied_orders(f, o, split_rows=split_rows).collect()]
    assert as_rows(got, cols) == as_rows(emitted, cols)
    got_out = {r.seq: r.outcome for r in ws.order_outcomes(f, o, split_rows=split_rows).collect()}
    assert got_out == outcomes


@pytest.mark.parametrize("seed", [4, 5])
@pytest.mark.parametrize("split_rows", [4, 2_000_000])
def test_views_equal_sequential_model(spark, seed, split_rows):
    rng = random.Random(seed)
    flights, orders = random_logs(rng, 50, 100, keys=4)
    f, o = frames(spark, flights, orders)
    hist = model.history(flights, orders)
    history = ws.flight_history(f, o, split_rows=split_rows)

    want_pairs = model.pairs(hist)
    got_pairs = {r.KKN_L: r for r in rs.turnarounds(history).collect()}
    assert set(got_pairs) == set(want_pairs)
    for kkn, sides in want_pairs.items():
        r = got_pairs[kkn]
        for side in "LS":
            for c in ["FLA", "KNR", "LSK", "SAA"]:
                assert r[f"{c}_{side}"] == sides[side].get(c)
            assert r[f"STT_{side}"] == ts(sides[side].get("STT"))

    want_cdc = model.cdc(hist)
    got_cdc = {r.seq: (r.k, r.op, list(r.changed)) for r in rs.flight_cdc_feed(history, split_rows).collect()}
    assert got_cdc == want_cdc

    changes = rs.turnaround_change_history(history, split_rows).collect()
    last = {}
    for r in sorted(changes, key=lambda r: r.seq):
        last[r.KKN_L] = r
    assert {k: tuple(v)[1:] for k, v in last.items()} == {
        k: tuple(v)[:] for k, v in ((r.KKN_L, r) for r in rs.turnarounds(history).collect())
    }


def test_epoch_column_is_exact(spark):
    df = spark.createDataFrame([(T0 + dt.timedelta(microseconds=7),)], "t timestamp")
    assert df.select(to_epoch_micros("t")).first()[0] == ts(T0) + 7


def test_partitioning_changes_nothing(spark):
    rng = random.Random(9)
    flights, orders = random_logs(rng, 60, 200, keys=6)
    f, o = frames(spark, flights, orders)
    cols = ["seq", "k", "deleted", *model.FIELDS]

    def run(fl, od, split_rows):
        hist = ws.flight_history(fl, od, split_rows=split_rows)
        return (
            as_rows([r.asDict() for r in hist.collect()], cols),
            sorted(map(tuple, ws.order_outcomes(fl, od, split_rows=split_rows).collect()), key=repr),
            sorted(map(tuple, rs.turnarounds(hist).collect()), key=repr),
        )

    base = run(f.coalesce(1), o.coalesce(1), 2_000_000)
    assert run(f.repartition(7), o.repartition(5), 2_000_000) == base
    assert run(f.repartition(3, "KKN"), o.repartition(11), 6) == base


def test_rotations_split_equals_whole(spark):
    flights, orders = random_logs(random.Random(13), 80, 160, keys=5)
    f, o = frames(spark, flights, orders)
    history = ws.flight_history(f, o)
    whole = sorted(map(tuple, rs.aircraft_rotations(history).collect()), key=repr)
    split = sorted(map(tuple, rs.aircraft_rotations(history, split_rows=4).collect()), key=repr)
    assert split == whole
    by_aircraft = {}
    for r in whole:
        by_aircraft.setdefault(r[1], []).append(r)
    for rows in by_aircraft.values():
        rows.sort(key=lambda r: r[0])
        assert rows[0][5] is None
        assert all(b[5] == a[0] and b[6] == a[2] for a, b in zip(rows, rows[1:]))
