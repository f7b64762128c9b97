"""Deterministic pseudo-random draws.

A draw is a hash of ``(seed, key, round, field)`` and so repeats under any
partitioning, task retry or executor loss, unlike ``rand()`` whose stream
depends on the partition a row lands in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def uniform(seed: int, *parts: Column | str) -> Column:
    """A double in [0, 1) determined by the seed and the given columns."""
    cols = [F.lit(int(seed))] + [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.xxhash64(*cols).bitwiseAND(F.lit(_MANTISSA)).cast("double") / float(1 << 53)


def pick(options: list[str], draw: Column) -> Column:
    """One of ``options``, equally likely for a uniform ``draw``."""
    idx = F.least(F.floor(draw * len(options)).cast("int"), F.lit(len(options) - 1)) + 1
    return F.element_at(F.array(*[F.lit(o) for o in options]), idx)


def letters(seed: int, min_len: int, max_len: int, *parts: Column | str) -> Column:
    """A string of ``min_len`` to ``max_len`` letters a-z, each length equally likely."""
    span = max_len - min_len + 1
    length = F.floor(uniform(seed, *parts, F.lit("len")) * span).cast("int") + min_len
    chars = [
        F.char(F.floor(uniform(seed, *parts, F.lit(f"c{i}")) * 26).cast("int") + 97) for i in range(max_len)
    ]
    return F.substring(F.concat(*chars), 1, length)
