"""Read views: pairing the latest record of two sides per group, and lookups.

The turnaround view pairs, per aircraft, the newest landing with the newest
departure.  Instead of two aggregates and a join, one ``groupBy`` computes both
sides at once with conditional ``max_by`` aggregates: one shuffle, computed
partially before it, so a group with a large share of the rows costs a
partial row per map task.  Keeping only groups that have both sides equals the
inner join of the two latest-value tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.time import to_epoch_micros
from tarmac.operators.changelog import newest_value
from tarmac.operators.scan import DEFAULT_SPLIT_ROWS, keyed_scan


def _side_cond(side_col: str, side: str) -> Column:
    return F.col(side_col) == F.lit(side)


def pair_latest(
    rows: DataFrame,
    by: str,
    side_col: str,
    sides: Sequence[str],
    columns: Sequence[str],
    seq: str = "seq",
    suffixes: Sequence[str] | None = None,
    epoch_columns: Sequence[str] = (),
) -> DataFrame:
    """Per group, the newest non-null value of each column on each side; groups
    having every side.

    ``rows`` holds the records that feed the view (tombstones already
    removed).  Side values match exactly.  Output: for each side, the group
    key as ``by + suffix`` followed by each column plus suffix; columns in
    ``epoch_columns`` are given as epoch microseconds.
    """
    suffixes = list(suffixes or [f"_{s}" for s in sides])
    fed = rows.where(F.col(by).isNotNull() & F.col(side_col).isin(list(sides)))
    aggs = []
    for side, suf in zip(sides, suffixes):
        cond = _side_cond(side_col, side)
        aggs.append(F.max(F.when(cond, F.col(seq))).alias(f"__has{suf}"))
        aggs.extend(newest_value(c, seq, cond).alias(c + suf) for c in columns)
    grouped = fed.groupBy(by).agg(*aggs)
    both = F.lit(True)
    for suf in suffixes:
        both = both & F.col(f"__has{suf}").isNotNull()
    out = []
    for suf in suffixes:
        out.append(F.col(by).alias(by + suf))
        for c in columns:
            v = F.col(c + suf)
            out.append((to_epoch_micros(v) if c in epoch_columns else v).alias(c + suf))
    return grouped.where(both).select(*out)


def one_sided(
    rows: DataFrame,
    by: str,
    side_col: str,
    sides: Sequence[str],
    columns: Sequence[str],
    seq: str = "seq",
) -> DataFrame:
    """Groups that have exactly one of the sides, with that side and its newest values."""
    fed = rows.where(F.col(by).isNotNull() & F.col(side_col).isin(list(sides)))
    aggs = []
    for i, side in enumerate(sides):
        cond = _side_cond(side_col, side)
        aggs.append(F.max(F.when(cond, F.col(seq))).alias(f"__has{i}"))
        aggs.extend(newest_value(c, seq, cond).alias(f"{c}__{i}") for c in columns)
    grouped = fed.groupBy(by).agg(*aggs)
    present = [F.col(f"__has{i}").isNotNull().cast("int") for i in range(len(sides))]
    count = present[0]
    for p in present[1:]:
        count = count + p
    which = None
    for i, side in enumerate(sides):
        cond = F.col(f"__has{i}").isNotNull()
        which = F.when(cond, F.lit(i)) if which is None else which.when(cond, F.lit(i))
    side_value = F.element_at(F.array(*[F.lit(s) for s in sides]), which + 1)
    picked = {
        c: F.element_at(F.array(*[F.col(f"{c}__{i}") for i in range(len(sides))]), which + 1) for c in columns
    }
    return grouped.where(count == 1).select(
        F.col(by), side_value.alias("side"), *[picked[c].alias(c) for c in columns]
    )


def pair_history(
    rows: DataFrame,
    by: str,
    side_col: str,
    sides: Sequence[str],
    columns: Sequence[str],
    seq: str = "seq",
    suffixes: Sequence[str] | None = None,
    epoch_columns: Sequence[str] = (),
    split_rows: int = DEFAULT_SPLIT_ROWS,
    fresh: str | None = None,
) -> DataFrame:
    """Replay of ``pair_latest``: after every fed row of a group that has every
    side, the pair as computed from the rows fed so far, with the fed row's
    ``seq``.  The last row per group equals the group's ``pair_latest`` row.

    A running scan per group, split for hot groups by ``keyed_scan``.  ``fresh`` names a
    boolean column that is false on rows which only stand for what came earlier: they
    count, first where positions are equal, but give no row.  Copies of a fresh row then count once.
    """
    suffixes = list(suffixes or [f"_{s}" for s in sides])
    fed = rows.where(F.col(by).isNotNull() & F.col(side_col).isin(list(sides)))
    inclusive = {}
    for side, suf in zip(sides, suffixes):
        cond = _side_cond(side_col, side)
        inclusive[f"__has{suf}"] = F.when(cond, F.col(seq))
        for c in columns:
            inclusive[f"__v{suf}_{c}"] = F.when(cond & F.col(c).isNotNull(), F.col(c))
    ties = [fresh] if fresh else []
    scanned = keyed_scan(fed.select(by, seq, side_col, *columns, *ties), by, seq, inclusive, ties=ties, split_rows=split_rows, dedupe=bool(fresh))
    if fresh:
        scanned = scanned.where(fresh)
    both = F.lit(True)
    for suf in suffixes:
        both = both & F.col(f"__has{suf}").isNotNull()
    out = [F.col(seq)]
    for suf in suffixes:
        out.append(F.col(by).alias(by + suf))
        for c in columns:
            v = F.col(f"__v{suf}_{c}")
            out.append((to_epoch_micros(v) if c in epoch_columns else v).alias(c + suf))
    return scanned.where(both).select(*out)


def lookup(table: DataFrame, column: str, value, select: Sequence[str]) -> DataFrame:
    """Point lookup: rows with ``column = value``, projected.  Zero rows when absent.

    On a saved table sorted or partitioned by ``column``, the filter reaches
    the Parquet scan and skips row groups.
    """
    return table.where(F.col(column) == F.lit(value)).select(*select)


def lookup_any(table: DataFrame, columns: Sequence[str], value, select: Sequence[str]) -> DataFrame:
    """Rows where any of ``columns`` equals ``value``."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | (F.col(c) == F.lit(value))
    return table.where(cond).select(*select)


def answer_requests(
    requests: DataFrame,
    table: DataFrame,
    request_key: str,
    table_key: str,
    select: Sequence[str],
    found: str = "found",
) -> DataFrame:
    """Answer many lookups in one job: a left join of the requests to the table.

    The table side has one row per key, so the join never multiplies rows;
    adaptive execution broadcasts it when its measured size allows, else both
    sides are shuffled and skewed request keys are split.
    """
    t = table.select(F.col(table_key).alias("__tk"), *select)
    joined = requests.join(t, requests[request_key] == t["__tk"], "left")
    return joined.withColumn(found, F.col("__tk").isNotNull()).drop("__tk")
