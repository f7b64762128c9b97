"""Sampling rounds and generated orders: determinism and rates."""

import math

from pyspark.sql import functions as F

from tarmac.plans import synthetic


def test_sample_rounds_repeat_and_rates(spark):
    candidates = spark.range(1, 5001).select(F.col("id").alias("k"))
    a = synthetic.sample_rounds(candidates, n=1000, seed=7)
    b = synthetic.sample_rounds(candidates.repartition(7), n=1000, seed=7)
    rows_a = sorted(tuple(r) for r in a.collect())
    assert rows_a == sorted(tuple(r) for r in b.collect())
    per_round = {}
    for rnd, _ in rows_a:
        per_round[rnd] = per_round.get(rnd, 0) + 1
    rounds = sorted(per_round)
    assert rounds == list(range(1, len(rounds) + 1))
    assert sum(per_round.values()) >= 1000
    assert sum(per_round[r] for r in rounds[:-1]) < 1000
    mean, sd = 0.03 * 5000, math.sqrt(5000 * 0.03 * 0.97)
    assert all(abs(c - mean) <= 4 * sd for c in per_round.values())
    assert len(set(rows_a)) == len(rows_a)


def test_no_candidates_no_rounds(spark):
    empty = spark.range(0).select(F.col("id").alias("k"))
    assert synthetic.sample_rounds(empty, n=10, seed=1).count() == 0


def test_generated_orders(spark):
    sample = synthetic.sample_rounds(spark.range(1, 20001).select(F.col("id").alias("k")), n=3000, seed=3)
    clock = F.lit("2026-03-29T00:00:00Z").cast("timestamp")
    orders = synthetic.generate_orders(sample, F.lit(10_000_000), 3, clock).collect()
    n = len(orders)
    assert n == sample.count()
    assert len({o.seq for o in orders}) == n and min(o.seq for o in orders) > 10_000_000
    assert all(o.KNR is None and o.KKN is None for o in orders)
    assert {o.LSK for o in orders} <= set("SLNKPQRT")

    def within(count, rate):
        return abs(count - rate * n) <= 4 * math.sqrt(n * rate * (1 - rate))

    for code in "SLNKPQRT":
        assert within(sum(o.LSK == code for o in orders), 1 / 8)
    for field in ["FLA", "SAA"]:
        values = [getattr(o, field) for o in orders if getattr(o, field) is not None]
        assert within(len(values), 0.10)
        assert all(2 <= len(v) <= 4 and v.isalpha() and v.islower() for v in values)
    assert within(sum(o.STT is not None for o in orders), 0.10)


def test_generated_flights(spark):
    clock = F.lit("2026-03-01T06:00:00Z").cast("timestamp")
    a = synthetic.generate_flights(spark, 2000, fleet=2, seed=5, clock=clock)
    rows = a.collect()
    assert sorted(r.KNR for r in rows) == list(range(1, 2001))
    assert all(r.k == r.KNR and not r.deleted for r in rows)
    assert {r.KKN for r in rows} == {0, 1}
    assert {r.LSK for r in rows} == {"S", "L"}
    assert all(len(r.FLA) == 3 and r.FLA.isalpha() and r.FLA.islower() for r in rows)
    b = synthetic.generate_flights(spark, 2000, fleet=2, seed=5, clock=clock).repartition(5)
    assert sorted(map(tuple, b.collect())) == sorted(map(tuple, rows))
