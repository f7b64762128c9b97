"""Wrong rows of a saved table are found; lookups read what they need of a published one."""

import random

import pytest
from pyspark.sql import functions as F

from builders import scale_dir
from tarmac.operators.verify import wrong_rows
from tarmac.plans import jobs

SCHEMA = "k long, a string, b long"


@pytest.mark.parametrize("range_rows", [1, 7, 1000])
def test_each_kind_of_damage(spark, range_rows):
    rng = random.Random(51)
    right = {k: (rng.choice([None, "x", "y"]), rng.choice([None, 1, 2])) for k in rng.sample(range(-500, 500), 200)}
    saved, want = [], {}
    for k, (a, b) in right.items():
        fault = rng.choice(["missing", "repeated", "differs", "moved", *[None] * 16])
        copies = {"missing": [], "repeated": [(k, a, b), (k, "z", b)], "differs": [(k, "changed", b)], "moved": [(k + 5000, a, b)]}
        saved += copies.get(fault, [(k, a, b)])
        if fault:
            want[k] = ("missing", []) if fault == "moved" else (fault, ["a"] if fault == "differs" else [])
        if fault == "moved":
            want[k + 5000] = ("extra", [])
    table = spark.createDataFrame([(k, *v) for k, v in right.items()], SCHEMA)
    got = wrong_rows(spark.createDataFrame(saved, SCHEMA), table, "k", range_rows).collect()
    assert {r.k: (r.issue, r.changed) for r in got} == want and len(got) == len(want)
    assert wrong_rows(table.repartition(3), table, "k", range_rows).count() == 0


def test_empty_tables(spark):
    one, none = spark.createDataFrame([(1, None, None)], SCHEMA), spark.createDataFrame([], SCHEMA)
    assert [r.issue for r in wrong_rows(none, one, "k").collect()] == ["missing"]
    assert [r.issue for r in wrong_rows(one, none, "k").collect()] == ["extra"]
    assert wrong_rows(none, none, "k").count() == 0


def test_lookups_skip_what_cannot_hold_the_aircraft(spark, tmp_path):
    folder, path = scale_dir("sf0.01"), str(tmp_path / "pairs")
    pairs = jobs.publish_turnarounds(spark, folder, path, files=8)
    known = sorted(r.KKN_L for r in pairs.collect())
    between = next(a + 1 for a, b in zip(known, known[1:]) if b > a + 1)
    for k, most in ((jobs.DEFAULT_AIRCRAFT, len(known) / 4), (known[len(known) // 2], len(known) / 4), (between, 0)):
        found = jobs.turnaround_lookup(spark, folder, k, published=path)
        assert found.collect() == pairs.where(F.col("KKN_L") == k).select("STT_L", "STT_S").collect()
        plan = found._jdf.queryExecution().executedPlan()
        assert "Exchange" not in plan.toString()
        assert plan.collectLeaves().apply(0).metrics().apply("numOutputRows").value() <= most
