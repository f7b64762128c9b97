"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tarmac.llm.saving import saved


def connected(links: DataFrame, a: str, b: str) -> DataFrame:
    """``member`` and ``root`` for every linked node but the roots; a root is the smallest node it reaches.

    Alternates two steps until nothing changes: each node hands its larger neighbours, then its smaller
    ones, to the smallest node it knows. Every step is a join and an aggregate, so links never meet in one
    place, and a node with very many links is combined before the shuffle.
    """
    x, y = F.col(a), F.col(b)
    edges = links.where(x != y).select(F.greatest(x, y).alias("member"), F.least(x, y).alias("root")).distinct()
    before = None
    while True:
        edges = saved(edges, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("member", "root").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            return edges
        before = state
        both = edges.union(edges.select("root", "member")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("low"))
        larger = both.where(F.col("other") > F.col("node")).join(lowest, "node").select(F.col("other").alias("node"), "low").distinct()
        lowest = larger.groupBy("node").agg(F.min("low").alias("root"))
        smaller = larger.join(lowest, "node").where(F.col("low") != F.col("root")).select("low", "root")
        edges = lowest.union(smaller).distinct().toDF("member", "root")
