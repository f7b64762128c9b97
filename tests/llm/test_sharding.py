"""Shards of nearly equal size, against a search over the groups themselves."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tarmac.llm import sharding
from tarmac.llm.sharding import shard_rows


def smallest_capacity(sizes, shards):
    def fits(capacity):
        used, room = 1, capacity
        for s in sizes:
            if s > room:
                used, room = used + 1, capacity
            room -= s
        return used <= shards

    return next(c for c in range(max(sizes), sum(sizes) + 1) if fits(c))


def made_rows(seed, n, copies=0):
    """Invented texts of uneven sizes, some repeated, with a large group of copies if asked for."""
    rng = random.Random(seed)
    rows = [(k, f"text {rng.randrange(n)}") for k in range(n)] + [(n + k, "copied") for k in range(copies)] + [(None, None), (None, None), (3, "text 3"), (-1, "")]
    size = lambda t: None if t is None else 9000 // (1 + hash_of(t) % 97) if t != "copied" else 50
    return [(k, t, size(t), "kept", 7) for k, t in rows]


def hash_of(text):
    return sum(ord(c) * 31 ** i for i, c in enumerate(text or ""))


@pytest.mark.parametrize("stretches, seed, n, copies", [(64, 1, 900, 0), (1 << 16, 2, 900, 0), (64, 3, 400, 5000), (32, 4, 30, 0)])
def test_largest_shard_is_as_small_as_can_be(spark, monkeypatch, stretches, seed, n, copies):
    monkeypatch.setattr(sharding, "STRETCHES", stretches)  # a low value divides stretches in many rounds
    rows = spark.createDataFrame(made_rows(seed, n, copies), "doc_id long, text string, size long, `a.b` string, slot int")
    out = shard_rows(rows, 8)
    assert out.columns == ["doc_id", "text", "size", "a.b", "shard", "slot"]
    got = out.withColumn("key", F.xxhash64("text")).collect()
    assert len(got) == rows.count()
    sizes, slots, homes, groups = defaultdict(int), defaultdict(list), defaultdict(set), defaultdict(int)
    for r in got:
        sizes[r.shard] += r.size or 0
        slots[r.shard].append(r.slot)
        homes[r.text].add(r.shard)
        groups[r.key] += r["size"] or 0
    assert set(sizes) <= set(range(8)) and all(len(h) == 1 for h in homes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # Groups above the mean of the rest stand alone; the others, in the order of their hashes, are cut as well as can be.
    left, total = 8, sum(groups.values())
    for key, size in sorted(groups.items(), key=lambda g: -g[1]):
        if size * left <= total:
            break
        del groups[key]
        left, total = left - 1, total - size
    assert max(s for k, s in sizes.items() if k >= 8 - left) == smallest_capacity([s for _, s in sorted(groups.items())], left)
    again = {(r.doc_id, r.text, r.shard, r.slot) for r in shard_rows(rows.repartition(5), 8).collect()}
    assert again == {(r.doc_id, r.text, r.shard, r.slot) for r in got}


def test_even_shards(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"), (F.col("id") % 50 + 1).alias("size"))
    sizes = [r[1] for r in shard_rows(rows).groupBy("shard").agg(F.sum("size")).collect()]
    assert len(sizes) == 16 and max(sizes) - min(sizes) <= 100


def test_few_groups_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "a", 5), (2, "a", 5), (3, "b", 0)], "doc_id long, text string, size long")
    assert {(r.text, r.slot) for r in shard_rows(rows).collect()} == {("a", 0), ("a", 1), ("b", 0)}
    assert shard_rows(rows.where("false")).count() == 0
    assert shard_rows(rows, 1).where("shard = 0").count() == 3
