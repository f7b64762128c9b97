"""Incremental maintenance equals a rebuild, and a rerun changes nothing."""

import random
import tempfile

import pytest

from test_fold_model import frames, random_logs
from tarmac.operators.changelog import compact, latest_by_key, up_to
from tarmac.plans import maintenance
from tarmac.plans import read_side as rs
from tarmac.plans import write_side as ws
from tarmac.sources.snapshots import SnapshotStore


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_upsert_and_refresh_equal_rebuild_and_are_idempotent(spark):
    flights, orders = random_logs(random.Random(31), 60, 150, keys=6)
    f, o = frames(spark, flights, orders)
    history = ws.flight_history(f, o).cache()
    mid = sorted(r.seq for r in history.collect())[len(flights) // 2]

    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="tarmac-upsert-"))
    store.write(rs.flights_as_of(history, mid), mid)
    first = rows(maintenance.upsert_current(store, history))
    assert first == rows(rs.current_flights(history))
    assert rows(maintenance.upsert_current(store, history)) == first

    root = tempfile.mkdtemp(prefix="tarmac-refresh-")
    stores = [SnapshotStore(spark, f"{root}/{n}") for n in ("l", "s", "p")]
    cut = up_to(history, mid)
    stores[0].write(rs.latest_landings(cut), mid)
    stores[1].write(rs.latest_departures(cut), mid)
    stores[2].write(rs.turnarounds(cut), mid)
    refreshed = rows(maintenance.refresh_turnarounds(*stores, history))
    assert refreshed == rows(rs.turnarounds(history).select(*maintenance.pair_sides(
        rs.latest_landings(history), rs.latest_departures(history)).columns))
    assert rows(maintenance.refresh_turnarounds(*stores, history)) == refreshed


def test_compaction_keeps_current_flights(spark):
    flights, orders = random_logs(random.Random(32), 80, 0, keys=7)
    f, _ = frames(spark, flights, orders[:0] or [])
    compacted = compact(f, "k", "seq")
    cols = ["seq", "k", "FLA", "KKN", "KNR", "LSK", "SAA", "STT"]
    assert rows(latest_by_key(compacted, columns=cols)) == rows(latest_by_key(f, columns=cols))
    assert compacted.count() == f.select("k").distinct().count()


@pytest.mark.parametrize("writes", [1, 2, 3])
def test_a_stopped_refresh_is_completed_by_the_next(spark, monkeypatch, writes):
    flights, orders = random_logs(random.Random(33), 60, 100, keys=6)
    history = ws.flight_history(*frames(spark, flights, orders)).cache()
    mid = sorted(r.seq for r in history.collect())[len(flights) // 2]
    root = tempfile.mkdtemp(prefix="tarmac-stopped-")
    stores = [SnapshotStore(spark, f"{root}/{n}") for n in ("l", "s", "p")]
    cut = up_to(history, mid)
    for store, table in zip(stores, (rs.latest_landings(cut), rs.latest_departures(cut), rs.turnarounds(cut))):
        store.write(table, mid)

    write, done = SnapshotStore.write, []

    def stopping(self, *args):
        write(self, *args)
        done.append(1)
        if len(done) == writes:
            raise InterruptedError

    monkeypatch.setattr(SnapshotStore, "write", stopping)
    with pytest.raises(InterruptedError):
        maintenance.refresh_turnarounds(*stores, history)
    monkeypatch.setattr(SnapshotStore, "write", write)
    refreshed = maintenance.refresh_turnarounds(*stores, history)
    assert rows(refreshed) == rows(rs.turnarounds(history).select(refreshed.columns))
