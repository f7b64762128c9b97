"""Lookup requests answered as of their request time equal a brute-force
answer: the pair computed from the history before anything logged after the
request."""

import datetime as dt

import model
from builders import scale_dir
from tarmac.plans import jobs
from tarmac.plans import write_side as ws
from tarmac.plans.tables import open_tables


def micros(t):
    return None if t is None else round(t.replace(tzinfo=t.tzinfo or dt.timezone.utc).timestamp() * 1_000_000)


def test_requests_as_of_match_brute_force(spark):
    folder = scale_dir("sf0.001")
    t = open_tables(spark, folder)
    logged = [(micros(r.log_ts), r.seq) for r in t.flights.select("log_ts", "seq").collect()]
    logged += [(micros(r.log_ts), r.seq) for r in t.flight_orders.select("log_ts", "seq").collect()]
    history = [r.asDict() for r in ws.flight_history(t.flights, t.flight_orders).collect()]
    got = {r.request_id: r for r in jobs.lookup_requests_as_of(spark, folder).collect()}
    requests = t.lookup_requests.collect()
    assert set(got) == {r.request_id for r in requests}
    for req in requests:
        at = micros(req.requested_ts)
        position = min((s - 1 for ts, s in logged if ts > at), default=max(s for _, s in logged))
        answer = got[req.request_id]
        assert answer.position == position
        pairs = model.pairs([h for h in history if position is not None and h["seq"] <= position])
        want = pairs.get(req.KKN) if req.KKN is not None else None
        assert answer.found == (want is not None)
        if want is not None:
            assert answer.KNR_L == want["L"]["KNR"] and answer.KNR_S == want["S"]["KNR"]
            assert answer.STT_L == micros(want["L"]["STT"]) and answer.STT_S == micros(want["S"]["STT"])


def test_a_lagging_clock_does_not_show_the_future(spark):
    day = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    at = lambda minute: day + dt.timedelta(minutes=minute)
    # Record 3 was logged after record 2, but its clock lags by an hour.
    logged = spark.createDataFrame([(1, at(100)), (2, at(110)), (3, at(51)), (4, at(120))], "seq long, log_ts timestamp")
    requests = spark.createDataFrame([(7, at(105)), (8, at(110)), (9, at(500)), (10, at(1))], "request_id long, requested_ts timestamp")
    got = dict(tuple(r) for r in jobs.request_positions(logged, requests).collect())
    assert got == {7: 1, 8: 3, 9: 4, 10: 0}
