"""keyed_scan equals a naive per-key loop, whole or split into pieces."""

import random

import pytest
from pyspark.sql import functions as F

from tarmac.operators import scan
from tarmac.operators.scan import keyed_scan


def naive(rows):
    """Per (k, seq): last non-null v so far, last non-null v before, max w so far."""
    by_key = {}
    for k, seq, v, w in rows:
        by_key.setdefault(k, []).append((seq, v, w))
    out = {}
    for k, items in by_key.items():
        last = top = None
        for seq, v, w in sorted(items):
            prev = last
            if v is not None:
                last = v
            if w is not None:
                top = w if top is None else max(top, w)
            out[(k, seq)] = (last, prev, top)
    return out


@pytest.mark.parametrize("split_rows", [5, 1_000_000])
def test_scan_matches_naive_loop(spark, split_rows):
    rng = random.Random(3)
    rows = []
    for seq in rng.sample(range(10_000), 600):
        k = rng.choice([0, 0, 0, 1, 2, 3, None])  # key 0 is hot
        rows.append((k, seq, rng.choice([None, None, rng.randrange(100)]), rng.choice([None, rng.randrange(1000)])))
    df = spark.createDataFrame(rows, "k long, seq long, v long, w long")
    got = keyed_scan(
        df, "k", "seq",
        inclusive={"last": F.col("v")},
        exclusive={"prev": F.col("v")},
        running_max={"top": F.col("w")},
        split_rows=split_rows,
    ).collect()
    want = naive(rows)
    assert len(got) == len(rows)
    assert {(r.k, r.seq): (r.last, r.prev, r.top) for r in got} == want


@pytest.mark.parametrize("split_rows", [5, 1_000_000])
def test_sums_and_ties_match_naive_loop(spark, split_rows):
    rng = random.Random(4)
    rows = [(rng.choice([0, 0, 0, 1, 2]), rng.randrange(40), n, rng.choice([None, rng.randrange(-50, 50)])) for n in range(500)]
    got = keyed_scan(spark.createDataFrame(rows, "k long, at long, n long, v long"), "k", "at", {}, {"prev": F.col("n")},
                     running_sum={"total": F.col("v")}, ties=["n"], split_rows=split_rows).collect()
    want, totals, before = {}, {}, {}
    for k, at, n, v in sorted(rows, key=lambda r: r[:3]):
        if v is not None:
            totals[k] = totals.get(k, 0) + v
        want[n] = (before.get(k), totals.get(k))
        before[k] = n
    assert {r.n: (r.prev, r.total) for r in got} == want


@pytest.mark.parametrize("split_rows", [40, 1_000_000])
def test_a_longer_log_gets_more_tasks_not_larger_ones(spark, monkeypatch, split_rows):
    monkeypatch.setattr(scan, "TASK_ROWS", 50, raising=False)
    log = spark.range(4000).select((F.col("id") % 400).alias("k"), F.col("id").alias("seq"))
    hot = log.where("seq < 400").select(F.lit(-1).alias("k"), "seq") if split_rows == 40 else log.limit(0)
    seen = keyed_scan(log.union(hot), "k", "seq", {}, {"before": F.col("seq")}, split_rows=split_rows)
    tasks = seen.groupBy(F.spark_partition_id()).count().collect()
    assert max(t["count"] for t in tasks) < 400
