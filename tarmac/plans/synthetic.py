"""Synthetic load: sampling live keys and generating sparse orders or flights.

All draws are hashes of ``(seed, key, round, field)``, so results repeat for a
seed under any partitioning, and adding rounds never changes earlier ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.draws import letters, pick, uniform

SAMPLE_RATE = 0.03
MAX_ROUNDS = 10_000
# Direction codes the order simulator draws from, equally likely.
ORDER_DIRECTIONS = ["S", "L", "N", "K", "P", "Q", "R", "T"]
FIELD_RATE = 0.10
# Service types and statuses of generated flights are three letters a-z;
# directions are S or L.
FLIGHT_DIRECTIONS = ["S", "L"]


def _draws(candidates: DataFrame, key: str, rounds: int, seed: int, rate: float) -> DataFrame:
    rounds_col = F.explode(F.sequence(F.lit(1), F.lit(rounds))).alias("round")
    expanded = candidates.select(key, rounds_col)
    return expanded.where(uniform(seed, key, "round") < rate).select(F.col("round").cast("int"), key)


def _cutoff(draws: DataFrame, n: int) -> Column:
    """Scalar subquery: the first round at which the running draw count reaches n."""
    per_round = draws.groupBy("round").agg(F.count(F.lit(1)).alias("__n"))
    running = per_round.withColumn("__cum", F.sum("__n").over(Window.orderBy("round")))
    return running.where(F.col("__cum") >= n).select(F.min("round")).scalar()


def sample_rounds(candidates: DataFrame, n: int = 1000, seed: int = 0, key: str = "k",
                  rate: float = SAMPLE_RATE, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Bernoulli samples of ``candidates``, round after round, until ``n`` draws.

    Every round draws each candidate independently with probability ``rate``;
    the round that reaches ``n`` is kept whole.  At most ``max_rounds`` rounds,
    and none without candidates.  The number of rounds generated starts from
    the expected count and doubles while short, so the work is about
    ``candidates x needed rounds``; the per-round counts (at most
    ``max_rounds`` rows) are the only data that meet in one task.
    """
    count = candidates.count()
    if count == 0 or n <= 0:
        return candidates.select(F.lit(0).cast("int").alias("round"), key).limit(0)
    # Expected rounds plus one; doubled while the draws fall short.  Earlier
    # rounds never change, so extending only adds rounds.
    rounds = min(max_rounds, math.ceil(n / (rate * count)) + 1)
    while True:
        draws = _draws(candidates, key, rounds, seed, rate)
        reached = draws.count() >= n
        if reached or rounds >= max_rounds:
            break
        rounds = min(max_rounds, rounds * 2)
    if not reached:
        return draws
    return draws.where(F.col("round") <= _cutoff(draws, n))


def generate_orders(sample: DataFrame, base_seq: Column, seed: int, clock: Column, key: str = "k") -> DataFrame:
    """One sparse update order per sampled ``(round, key)``.

    Positions are unique and above ``base_seq``: ``(round - 1) * span + (k - min k)``
    where ``span`` is the key range; no sort or window is needed (ANSI
    arithmetic fails loudly rather than wrapping if a key range is too wide).
    LSK is one of eight codes, equally likely; KNR and KKN stay null; FLA and
    SAA are 2-4 letters with probability 0.10; STT is the clock with
    probability 0.10.
    """
    lo = sample.select(F.min(key)).scalar()
    span = sample.select(F.max(key) - F.min(key) + F.lit(1)).scalar()
    seq = base_seq + (F.col("round") - 1).cast("long") * span + (F.col(key) - lo) + F.lit(1)

    def draw(field: str) -> Column:
        return uniform(seed, key, "round", F.lit(field))

    def sometimes(field: str, value: Column) -> Column:
        return F.when(draw(field) < FIELD_RATE, value)

    return sample.select(
        seq.alias("seq"),
        F.col(key).alias("k"),
        sometimes("FLA", letters(seed, 2, 4, key, "round", F.lit("FLA_v"))).alias("FLA"),
        F.lit(None).cast("bigint").alias("KKN"),
        F.lit(None).cast("bigint").alias("KNR"),
        pick(ORDER_DIRECTIONS, draw("LSK")).alias("LSK"),
        sometimes("SAA", letters(seed, 2, 4, key, "round", F.lit("SAA_v"))).alias("SAA"),
        sometimes("STT", clock.cast("timestamp")).alias("STT"),
    )


def generate_flights(spark: SparkSession, n: int, fleet: int, seed: int, clock: Column,
                     first_seq: int = 1) -> DataFrame:
    """A keyed flight log of ``n`` live records, flight ids 1..n, as the flight
    simulator produces: three-letter service type and status, direction S or
    L, aircraft drawn from ``fleet`` ids, gate time the clock.  Row count and
    fleet size are parameters, so it builds tables of any size in parallel.
    """
    ids = spark.range(1, n + 1).withColumnRenamed("id", "KNR")
    return ids.select(
        (F.col("KNR") + F.lit(first_seq - 1)).alias("seq"),
        F.col("KNR").alias("k"),
        F.lit(False).alias("deleted"),
        letters(seed, 3, 3, "KNR", F.lit("FLA")).alias("FLA"),
        F.floor(uniform(seed, "KNR", F.lit("KKN")) * fleet).cast("bigint").alias("KKN"),
        F.col("KNR"),
        pick(FLIGHT_DIRECTIONS, uniform(seed, "KNR", F.lit("LSK"))).alias("LSK"),
        letters(seed, 3, 3, "KNR", F.lit("SAA")).alias("SAA"),
        clock.cast("timestamp").alias("STT"),
    )
