"""Several jobs write to one log: reruns add nothing, half a run stays unseen, and the read side reads all of it."""

import pytest

from builders import scale_dir
from tarmac.plans import jobs, shared
from tarmac.plans import read_side as rs
from tarmac.plans.tables import open_tables
from tarmac.sources.shared_log import SharedLog


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reruns_add_nothing_and_the_read_side_agrees(spark, tmp_path, folder):
    path = scale_dir(folder)
    first = rows(jobs.shared_flight_log(spark, path, str(tmp_path / "log")))
    again = jobs.shared_flight_log(spark, path, str(tmp_path / "log"))
    assert rows(again) == first
    assert rows(rs.turnarounds(again)) == rows(jobs.turnarounds_from_raw(spark, path)) == rows(spark.table("turnarounds"))


def test_a_stopped_run_leaves_no_rows_and_is_completed_by_the_next(spark, tmp_path, monkeypatch):
    flights = open_tables(spark, scale_dir("sf0.001")).flights
    log = SharedLog(spark, str(tmp_path), shared.SHARED_SCHEMA)
    assert log.read().count() == 0
    shared.load_flights(log, flights.where("k % 2 = 0"), run="even keys")
    before = rows(log.read())

    def stopped(self):
        raise InterruptedError

    # The rows of the second run are written, but it stops before it is entered as finished.
    finished = SharedLog.finished
    monkeypatch.setattr(SharedLog, "finished", stopped)
    with pytest.raises(InterruptedError):
        shared.load_flights(log, flights.where("k % 2 = 1"), run="odd keys")
    monkeypatch.setattr(SharedLog, "finished", finished)
    assert rows(log.read()) == before

    shared.load_flights(log, flights.where("k % 2 = 1"), run="odd keys")
    assert log.read().count() == flights.select("seq").distinct().count()
    assert log.read([shared.PATCH]).count() == 0


def test_a_repeated_run_replaces_its_rows(spark, tmp_path):
    flights = open_tables(spark, scale_dir("sf0.001")).flights
    log = SharedLog(spark, str(tmp_path), shared.SHARED_SCHEMA)
    for part in ("seq % 3 = 0", "seq % 3 > 0", "seq % 3 = 1"):
        shared.load_flights(log, flights.where(part))
        assert {r.seq for r in log.read().collect()} == {r.seq for r in flights.where(part).collect()}
