"""Running "last non-null value" scans over keyed logs, safe for hot keys.

Many change-log questions are prefix scans per key in log order: the state a
record meets, the previous record of a key, the newest value of a column so
far.  A plain ``Window.partitionBy(key)`` puts each key in one task, so a key
that holds a third of the log becomes a third of the job in one task.

``keyed_scan`` evaluates the same scan in two levels, the classic parallel
prefix scan:

1. Keys with more than ``split_rows`` records are found with one partial
   aggregate over the key and order columns, which also counts the log.  When there
   are none, the scan is a single shuffle and window.  Otherwise each hot key's order range is cut
   into equal-width pieces of roughly ``split_rows`` records; every other key
   stays whole.  The hot-key table has at most ``rows / split_rows`` entries,
   so adaptive execution broadcasts it once its real size is known and falls
   back to a shuffle join beyond that.
2. One shuffle on ``(key, piece)`` places each piece in one task; a window
   computes the scan inside the piece.  A task sorts its rows in memory, so a longer
   log gets more tasks, not larger ones, and only the columns of the log are
   shuffled and sorted: the values to scan are worked out behind the sort.
3. Each piece of a hot key contributes its own last non-null value (or
   maximum), a partial aggregate that shuffles one row per piece and task; a
   window over the (few) pieces of one key turns these into carries that are
   joined back and fill in whatever the piece itself had not seen yet.

The scan functions, "last non-null value", "maximum" and "sum", are associative, so
the two levels give exactly the single-window result.  Wrapping a value in a struct
keeps an explicit null as a value: ``when(mask, struct(c))`` is non-null
exactly on the rows that should count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SPLIT_ROWS = 250_000
# Rows that a task sorts, about.
TASK_ROWS = 500_000

_PIECE = "__ks_piece"


def _names(by: str | Sequence[str]) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def hot_key_pieces(df: DataFrame, by: str | Sequence[str], order: str, split_rows: int) -> DataFrame:
    """Keys with more than ``split_rows`` rows, with the origin and width of their pieces.

    Result columns: ``hot``, a struct of the key columns, ``__ks_lo`` (smallest order
    value) and ``__ks_width`` (order range per piece), and ``rows``.  At most
    ``count(df) / split_rows`` keys; one more row, with a null ``hot``, counts all others.
    """
    by = _names(by)
    width = F.expr(f"(__ks_hi - __ks_lo) div ceil(__ks_n / {int(split_rows)}) + 1").alias("__ks_width")
    return (
        df.groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("__ks_n"),
            F.min(order).alias("__ks_lo"),
            F.max(order).alias("__ks_hi"),
        )
        .groupBy(F.when(F.col("__ks_n") > split_rows, F.struct(*by, "__ks_lo", width)).alias("hot"))
        .agg(F.sum("__ks_n").alias("rows"))
    )


def _dealt(df: DataFrame, rows: int, *by: str) -> DataFrame:
    """``df`` shuffled by key into tasks of bounded size; adaptive execution picks their number while few will do."""
    tasks = -(-rows // TASK_ROWS)
    return df.repartition(tasks, *by) if tasks > df.sparkSession.sparkContext.defaultParallelism else df.repartition(*by)


def keyed_scan(
    df: DataFrame,
    by: str | Sequence[str],
    order: str,
    inclusive: dict[str, Column],
    exclusive: dict[str, Column] | None = None,
    *,
    running_max: dict[str, Column] | None = None,
    running_sum: dict[str, Column] | None = None,
    ties: Sequence[str] = (),
    split_rows: int = DEFAULT_SPLIT_ROWS,
    dedupe: bool = False,
) -> DataFrame:
    """Add running last-non-null columns per key in ``order``.

    ``inclusive[name]`` becomes the last non-null value of that expression over
    the key's rows up to and including the current one; ``exclusive[name]``
    the same over the rows strictly before it; ``running_max[name]`` the
    largest value up to and including the current row, ``running_sum[name]`` the
    sum.  ``order`` is an integer column; ``ties`` names columns that order rows
    where it is equal.  Together they must be unique within a key (after
    ``dedupe``, which drops rows repeating a key's order values, i.e. delivered
    copies; sums can't be combined with it).  Rows with a null key form their own group.
    Column names starting with ``__ks_`` are reserved for the scan.
    """
    by = _names(by)
    exclusive = exclusive or {}
    specs = (
        [("i", n, e) for n, e in inclusive.items()]
        + [("x", n, e) for n, e in exclusive.items()]
        + [("m", n, e) for n, e in (running_max or {}).items()]
        + [("s", n, e) for n, e in (running_sum or {}).items()]
    )
    if dedupe and running_sum:
        raise ValueError("running sums would count copies; remove them first")
    place = [order, *ties]

    # At most rows / split_rows entries: cached once for the test below and
    # both joins that read it.
    keys = hot_key_pieces(df, by, order, split_rows).cache()
    rows, found = keys.agg(F.coalesce(F.sum("rows"), F.lit(0)), F.count("hot")).first()
    if not found:
        keys.unpersist()
        # No key exceeds split_rows: one shuffle by key, one window.
        whole = _dealt(df, rows, *by)
        if dedupe:
            whole = whole.dropDuplicates([*by, *place])
        w = Window.partitionBy(*by).orderBy(*place)
        return whole.withColumns({n: _running(kind, e, w) for kind, n, e in specs})

    staged = (
        df.join(keys.where("hot is not null").select("hot.*"), by, "left")
        .withColumn("__ks_hot", F.col("__ks_width").isNotNull())
        .withColumn(_PIECE, F.expr(f"coalesce((`{order}` - __ks_lo) div __ks_width, 0)"))
        .drop("__ks_lo", "__ks_width")
    )
    pieces = _dealt(staged, rows, *by, _PIECE)
    if dedupe:
        pieces = pieces.dropDuplicates([*by, _PIECE, *place])

    w = Window.partitionBy(*by, _PIECE).orderBy(*place)
    within = pieces.withColumns(
        {f"__ks_w{kind}_{n}": _running(kind, e, w) for kind, n, e in specs}
    )
    # What a whole piece of a hot key contributes: its last non-null value (or
    # maximum).  An aggregate of the rows before the repartition, computed
    # partially in every map task, so only one row per piece and task is
    # shuffled; copies do not change it.
    summary = (
        staged.where("__ks_hot")
        .groupBy(*by, _PIECE)
        .agg(
            *[_total(kind, e, F.struct(*place)).alias(f"__ks_t{kind}_{n}") for kind, n, e in specs]
        )
    )
    earlier = Window.partitionBy(*by).orderBy(_PIECE).rowsBetween(Window.unboundedPreceding, -1)
    carries = summary.select(
        *by,
        _PIECE,
        *[
            _combined(kind, F.col(f"__ks_t{kind}_{n}")).over(earlier).alias(f"__ks_c{kind}_{n}")
            for kind, n, _ in specs
        ],
    )

    joined = within.join(carries, [*by, _PIECE], "left")
    out = joined.withColumns(
        {
            n: _joined(kind, F.col(f"__ks_w{kind}_{n}"), F.col(f"__ks_c{kind}_{n}"))
            for kind, n, _ in specs
        }
    )
    helper = [c for c in out.columns if c.startswith("__ks_")]
    return out.drop(*helper)


def _running(kind: str, value: Column, w) -> Column:
    """Running value of ``value``: 'i' last non-null so far, 'x' last non-null
    before the row, 'm' maximum so far, 's' sum so far."""
    frame = w.rowsBetween(Window.unboundedPreceding, -1 if kind == "x" else Window.currentRow)
    return _combined(kind, value).over(frame)


def _combined(kind: str, values: Column) -> Column:
    """Aggregate over values in order."""
    if kind in "ms":
        return F.max(values) if kind == "m" else F.sum(values)
    return F.last(values, ignorenulls=True)


def _total(kind: str, value: Column, place: Column) -> Column:
    """The same aggregate over rows in any order, each with its ``place``."""
    return _combined(kind, value) if kind in "ms" else F.max_by(value, F.when(value.isNotNull(), place))


def _joined(kind: str, within: Column, earlier: Column) -> Column:
    """A piece's own running value, with what earlier pieces bring along."""
    if kind == "s":
        return F.coalesce(within + earlier, within, earlier)
    return F.greatest(within, earlier) if kind == "m" else F.coalesce(within, earlier)
