"""Corrections: appended to the flight log, they lead to the flights of a sequential replay under the changed rules."""

import random

import pytest
from pyspark.sql import functions as F

import model
from builders import flights_df, orders_df, scale_dir
from test_fold_model import as_rows, frames, random_logs
from tarmac.plans import jobs, repair
from tarmac.plans import read_side as rs
from tarmac.plans import write_side as ws
from tarmac.plans.schema import HISTORY_SCHEMA
from tarmac.sources.shared_log import SharedLog

KEYED = ["k", *model.FIELDS]


def current(history):
    last = {}
    for r in sorted(history, key=lambda r: r["seq"]):
        last[r["k"]] = r
    return as_rows([r for r in last.values() if not r["deleted"]], KEYED)


def appended(history, corrections):
    everything = history.unionByName(corrections)
    assert everything.count() == everything.select("seq").distinct().count()
    return as_rows([r.asDict() for r in rs.current_flights(everything).collect()], KEYED)


@pytest.mark.parametrize("seed, split_rows", [(41, 5), (42, 1_000_000)])
def test_undone_orders_leave_no_trace(spark, seed, split_rows):
    flights, orders = random_logs(random.Random(seed), 40, 120, keys=6)
    f, o = frames(spark, flights, orders)
    history = ws.flight_history(f, o).cache()
    found = repair.without_orders(history, f, o, F.col("seq") % 3 == 0, F.lit(10**6), split_rows).cache()
    right = current(model.history(flights, [r for r in orders if r["seq"] % 3]))
    assert appended(history, found) == right
    before = current([r.asDict() for r in history.collect()])
    assert {r.k for r in found.collect()} == {r[0] for r in set(right) ^ set(before)}


@pytest.mark.parametrize("seed, split_rows", [(43, 5), (44, 1_000_000)])
def test_early_orders_count_once_the_flight_exists(spark, seed, split_rows):
    flights, orders = random_logs(random.Random(seed), 12, 150, keys=7)
    f, o = frames(spark, flights, orders)
    history = ws.flight_history(f, o).cache()
    first = {}
    for r in sorted(flights, key=lambda r: r["seq"]):
        first.setdefault(r["k"], r)
    # The model walks positions in order, so early orders move to fractions right after the first record.
    moved = [{**r, "seq": first[r["k"]]["seq"] + r["seq"] / 10**6} if r["k"] in first and not first[r["k"]]["deleted"] and r["seq"] < first[r["k"]]["seq"] else r
             for r in orders]
    assert sum(a is not b for a, b in zip(moved, orders)) > 10
    found = repair.with_early_orders(history, f, o, F.lit(10**6), split_rows)
    assert appended(history, found) == current(model.history(flights, moved))


def test_no_task_sorts_a_busy_flight_to_find_the_flights_concerned(spark, monkeypatch):
    flights, orders = random_logs(random.Random(45), 40, 120, keys=6)
    f, o = frames(spark, flights, orders)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if the keys were many
    try:
        found = repair.without_orders(ws.flight_history(f, o), f, o, F.col("seq") % 3 == 0, F.lit(10**6))
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    semi = [line for line in plan.splitlines() if "Join" in line and "LeftSemi" in line]
    assert semi and not any("SortMergeJoin" in line for line in semi)


def test_two_early_orders_and_a_later_one(spark):
    flights = flights_df(spark, [(1, 10, False, "aaa", 1, 1, "L", "sch", "10:00"), (0, 11, False, "zzz", 1, 0, "L", "sch", "10:00"), (2, 12, True, *[None] * 6)])
    orders = orders_df(spark, [(1, 1, "old", None, None, None, "one", None), (1, 2, "new", None, None, None, None, None), (1, 20, None, None, None, None, "two", None),
                               (0, 3, "x", None, None, None, None, None), (2, 4, "x", None, None, None, None, None), (5, 5, "x", None, None, None, None, None)])
    found = repair.with_early_orders(ws.flight_history(flights, orders), flights, orders, F.lit(100)).collect()
    assert {(r.k, r.deleted, r.FLA, r.SAA) for r in found} == {(1, False, "new", "two"), (0, True, None, None)}
    assert min(r.seq for r in found) > 100


def test_corrections_are_appended_once(spark, tmp_path):
    folder, log_folder = scale_dir("sf0.001"), str(tmp_path / "log")
    first = jobs.undo_orders(spark, folder, log_folder=log_folder).collect()
    assert sorted(jobs.undo_orders(spark, folder, log_folder=log_folder).collect()) == sorted(first)
    log = SharedLog(spark, log_folder, HISTORY_SCHEMA)
    assert first and log.read(["corrections"]).count() == len(first)
