"""Check a saved table against its rebuilt form without joining what agrees."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.compare import changed_columns

# Rows of one key range, about: what a single wrong row leads to being joined.
RANGE_ROWS = 1000


def _checksums(table: DataFrame, within: Column, name: str) -> DataFrame:
    """Per key range, the number of rows and the sum of their hashes, whatever their order."""
    row = F.xxhash64(*[F.struct(F.col(f"`{c}`"), F.col(f"`{c}`").isNull()) for c in table.columns])
    return table.groupBy(within.alias("part")).agg(F.struct(F.count(F.lit(1)), F.sum(row.cast("decimal(20,0)"))).alias(name))


def wrong_rows(saved: DataFrame, right: DataFrame, key: str, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Keys at which a saved table differs from the right one.

    ``right`` has each integer ``key`` once, and both have the same columns.  Returns the key,
    ``issue`` and ``changed``.  Issues, the first that applies: 'missing' (not saved), 'extra' (saved
    only), 'repeated' (saved more than once) and 'differs', with the columns that do in ``changed``.

    Both tables are first reduced to a checksum per range of keys.  Only ranges whose checksums
    differ are joined, so checking a sound table costs two aggregates.
    """
    extent = right.agg(F.count(F.lit(1)), F.min(key), F.max(key)).first()
    rows, low, high = extent[0], extent[1] or 0, extent[2] or 0
    width = (high - low) // (rows // range_rows + 1) + 1
    # Keys outside the right table's extent fall into the first and the last range.
    within = F.floor((F.least(F.greatest(F.col(key), F.lit(low)), F.lit(high)) - F.lit(low)) / F.lit(width))
    sums = _checksums(saved, within, "saved").join(_checksums(right, within, "right"), "part", "full_outer")
    suspect = sums.where(~F.col("saved").eqNullSafe(F.col("right"))).select("part")

    columns = [c for c in right.columns if c != key]
    values = F.struct(*[F.col(c) for c in columns])
    some = lambda table: table.withColumn("part", within).join(suspect, "part", "left_semi")
    found = some(saved).groupBy(key).agg(F.count(F.lit(1)).alias("copies"), F.first(values).alias("old"))
    joined = found.join(some(right).select(key, values.alias("new")), key, "full_outer")
    changed = changed_columns(columns, "new", "old")
    issue = (F.when(F.col("copies").isNull(), "missing").when(F.col("new").isNull(), "extra")
             .when(F.col("copies") > 1, "repeated").when(F.size(changed) > 0, "differs"))
    named = F.when(issue == "differs", changed).otherwise(F.array().cast("array<string>"))
    return joined.select(key, issue.alias("issue"), named.alias("changed")).where(F.col("issue").isNotNull())
