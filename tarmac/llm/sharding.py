"""Cut a corpus into shards of nearly equal size without separating copies."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate
from math import isqrt
from typing import NamedTuple

from pyspark.sql import DataFrame, Window, functions as F

#: Stretches of the order whose sizes the driver looks at together, about.
STRETCHES = 1 << 16


class Stretch(NamedTuple):
    """Neighbouring groups in the order of their hashes."""

    shift: int  # they share the bits of the hash above this one
    low: int  # least and greatest hash
    high: int
    size: int
    rows: int

    @property
    def whole(self) -> bool:
        """A single group, which can't be cut."""
        return self.low == self.high


class Cuts(NamedTuple):
    alone: list[int]  # hashes of the groups with a shard of their own
    starts: list[int]  # least hash of every further shard but the first


def _finer(rows: DataFrame, parts: list[Stretch] | None) -> list[Stretch]:
    """The stretches inside ``parts`` (None: everything), at most ``STRETCHES`` of them or two for each part."""
    if parts is None:
        stretch = F.struct(F.lit(48).alias("shift"), F.shiftright("_key", 48).alias("top"))
    else:
        bits = max(1, (STRETCHES // len(parts)).bit_length() - 1)
        stretch = F
        for shift in {p.shift for p in parts}:
            inside = F.shiftright("_key", shift).isin([p.low >> shift for p in parts if p.shift == shift])
            below = max(0, shift - bits)
            stretch = stretch.when(inside, F.struct(F.lit(below).alias("shift"), F.shiftright("_key", below).alias("top")))
    found = rows.groupBy(stretch.alias("at")).agg(F.min("_key"), F.max("_key"), F.sum("_size"), F.count("*")).where("at is not null")
    return [Stretch(r[0].shift, *r[1:]) for r in found.collect()]


def _greedy(ends: list[int], parts: list[Stretch], capacity: int, shards: int, fluid: bool = False, start: int = 0) -> tuple[bool, list[int]]:
    """Fill shards one after another. Says whether all fit, and which stretch each cut falls into.

    ``ends[i]`` is the size of the first i stretches. ``fluid`` also cuts inside stretches of several groups.
    """
    cuts = []
    for _ in range(shards):
        if start + capacity >= ends[-1]:
            return True, cuts
        at = bisect_right(ends, start + capacity) - 1
        cuts.append(at)
        start = start + capacity if fluid and not parts[at].whole else ends[at]
    return False, cuts


def _least_capacity(ends: list[int], parts: list[Stretch], shards: int, fluid: bool) -> int:
    return bisect_left(range(ends[-1] + 1), True, lo=-(-ends[-1] // shards), key=lambda c: _greedy(ends, parts, c, shards, fluid)[0])


def _even(ends: list[int], parts: list[Stretch], capacity: int, shards: int) -> list[int]:
    """Cuts within ``capacity`` that leave each shard as near to the mean of what remains as the rest allows."""
    cuts, at = [], 0
    for left in range(shards, 1, -1):
        start, furthest = ends[at], bisect_right(ends, ends[at] + capacity) - 1
        mean = start + (ends[-1] - start) / left
        near = min(furthest, bisect_left(ends, mean))
        near -= near > at and mean - ends[near - 1] < ends[near] - mean
        at = near if _greedy(ends, parts, capacity, left - 1, start=ends[near])[0] else furthest
        cuts.append(at)
    return cuts


def plan_cuts(rows: DataFrame, shards: int) -> tuple[Cuts, int]:
    """Where to cut groups, ordered by ``_key``, so that the largest shard is as small as can be; and the number of rows.

    A binary search finds the smallest capacity for which filling shards greedily works. It runs on the sizes of
    stretches of groups. Where their inner order could still change the result they are divided further, so the
    driver never holds more than some stretches, and the capacity is that of the groups themselves.
    """
    parts = sorted(_finer(rows, None), key=lambda p: p.low)
    n = sum(p.rows for p in parts)
    while parts:
        alone, rest, left, total = [], list(parts), shards, sum(p.size for p in parts)
        # A group above the mean of what remains gets its own shard; else it would leave others short.
        for p in sorted(parts, key=lambda p: -p.size):
            if p.size * left <= total:
                break
            alone.append(p)
            left, total = left - 1, total - p.size
        unclear = [p for p in alone if not p.whole]
        if not unclear:
            own = {p.low for p in alone}
            rest = [p for p in rest if p.low not in own]
            ends = [0, *accumulate(p.size for p in rest)]
            if not rest:
                return Cuts([p.low for p in alone], []), n
            least, enough = (_least_capacity(ends, rest, left, fluid) for fluid in (True, False))
            if least == enough:
                inner = [rest[at].low if at < len(rest) else None for at in _even(ends, rest, enough, left)]
                return Cuts([p.low for p in alone], inner), n
            early, late = _greedy(ends, rest, least, left)[1], _greedy(ends, rest, enough, left, fluid=True)[1]
            late += [len(rest) - 1] * (len(early) - len(late))
            touched = {at for a, b in zip(early, late) for at in range(a, min(b, len(rest) - 1) + 1)}
            unclear = [rest[at] for at in touched if not rest[at].whole]
        gone = {p.low for p in unclear}
        parts = sorted([p for p in parts if p.low not in gone] + _finer(rows, unclear), key=lambda p: p.low)
    return Cuts([], []), 0


def shard_rows(rows: DataFrame, shards: int = 16, size_col: str = "size", group_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Deal rows to shards whose sizes are as equal as whole groups allow.

    Returns the rows with ``shard`` (from 0) and ``slot``, their place in it (from 0, without gaps); columns with
    these names are replaced. Rows that are equal in ``group_col``, null included, share a shard. Groups stand in
    the order of a hash, which mixes sources; a group larger than a shard should be has one to itself. A null size
    counts as 0, repeated rows count each, and an empty table gives an empty result. The same rows give the same
    shards however they are partitioned.

    The rows are read several times, so save them first if they are costly, and leave large columns out.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    keyed = rows.select(F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in kept)).alias("_row"), F.xxhash64(F.col(f"`{group_col}`")).alias("_key"),
                        F.coalesce(F.col(f"`{size_col}`"), F.lit(0)).cast("long").alias("_size"), F.col(f"`{id_col}`").alias("_id"))
    cuts, n = plan_cuts(keyed, shards)
    starts = [s for s in cuts.starts if s is not None]
    shard = F.lit(len(cuts.alone)) + F.size(F.filter(F.array(*map(F.lit, starts)).cast("array<bigint>"), lambda s: s <= F.col("_key")))
    for i, key in enumerate(cuts.alone):
        shard = F.when(F.col("_key") == key, i).otherwise(shard)
    # Slots: rows are numbered in parts of a shard, and parts follow one another. Both grow with the root of the shard's rows.
    parts = isqrt(n // shards) + 1
    dealt = keyed.withColumns({"_shard": shard.cast("int"), "_part": F.pmod(F.xxhash64("_id", "_key"), F.lit(parts))})
    ahead = Window.partitionBy("_s").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    first = dealt.groupBy(F.col("_shard").alias("_s"), F.col("_part").alias("_p")).count().select(
        "_s", "_p", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("_first"))
    place = F.row_number().over(Window.partitionBy("_shard", "_part").orderBy("_id", "_key")) - 1
    numbered = dealt.withColumn("_place", place).join(first, (F.col("_shard") == F.col("_s")) & (F.col("_part") == F.col("_p")))
    return numbered.select(*(F.col("_row")[c].alias(c) for c in kept), F.col("_shard").alias("shard"), (F.col("_first") + F.col("_place")).alias("slot"))
