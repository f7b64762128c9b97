"""Mix sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Expected copies are whole numbers of 2**-30, so sums over any number of documents stay exact.
_BITS = 30
_ONE = 1 << _BITS
#: Documents of a source that share a piece of its prefix sum, roughly; pieces are summed apart and then joined.
_PIECE = 8192


def source_targets(sized: DataFrame, source_col: str, size_col: str, weights: tuple[float, ...],
                   share: float, most: float) -> DataFrame:
    """One row per source: ``source_size``, its number of rows ``n`` and its ``target`` size.

    Sources in code point order, null last, take ``weights`` in turn, repeating. They divide
    ``share`` times the total size in proportion, but no target exceeds ``most`` times its
    source's size: what lies above is divided again among the others.
    """
    sources = sized.groupBy(source_col).agg(F.sum(size_col).alias("source_size"), F.count("*").alias("n"))
    # One row per source from here on.  With sources ordered by how soon they reach their limit, each row's
    # "level" is the size per unit of weight if all sources before it are full; the first that isn't full sets it.
    rank = F.row_number().over(Window.orderBy(F.col(source_col).isNull(), F.col(source_col))) - 1
    limit = F.col("source_size") * F.lit(float(most))
    ranked = sources.withColumn("_rank", rank).withColumn(
        "_weight", F.array(*(F.lit(float(w)) for w in weights))[F.col("_rank") % len(weights)]
    ).withColumn("_full_at", limit / F.col("_weight"))
    by_limit = Window.orderBy("_full_at", "_rank")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("_weight").over(onwards)
    levels = ranked.withColumn("_level", level)
    open_level = F.min(F.when(F.col("_level") <= F.col("_full_at"), F.struct("_full_at", "_rank", "_level"))).over(everything)["_level"]
    target = F.coalesce(F.least(limit, open_level * F.col("_weight")), limit)
    return levels.select(source_col, "source_size", "n", target.alias("target"))


def mix_sources(docs: DataFrame, size_col: str, id_col: str = "doc_id", source_col: str = "source",
                weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """Say how many copies of each document a mix with weighted sources takes.

    Returns the rows of ``docs`` with ``source_size``, ``target`` (see ``source_targets``) and
    ``copies``; columns of ``docs`` with these names are replaced. Every document of a source
    expects target / source_size copies. These are summed along the source, from the smallest
    document to the largest, and one random offset per source is added: a document gets a copy
    for each whole number that the sum crosses at it. So copies differ from the expected number
    by less than one, and each source comes close to its target.

    The same rows, weights and seed give the same copies, however the rows are partitioned.
    Null sources form one source, a null size counts as 0, a source without any size is not taken,
    and repeated rows are documents of their own. An empty table gives an empty result.
    """
    source, size = F.col("_row")[source_col], F.coalesce(F.col("_row")[size_col], F.lit(0))
    kept = [c for c in docs.columns if c not in ("source_size", "target", "copies")]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("_row")).select(
        "_row", source.alias("_source"), size.cast("long").alias("_size"), F.col("_row")[id_col].alias("_id"))
    targets = source_targets(rows, "_source", "_size", weights, share, most).select(
        F.col("_source").alias("_of"), "source_size", "target",
        F.ceil(F.col("n") / _PIECE).alias("_parts"),
        F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * _ONE)).otherwise(0).cast("long").alias("_expected"))
    # A source's prefix sum runs over pieces: a band of sizes, divided by a hash where the source is large.
    pieced = rows.join(targets, F.col("_source").eqNullSafe(F.col("_of"))).withColumns({
        "_band": F.floor(F.log2(F.col("_size") + 1) * 4),
        "_part": F.pmod(F.xxhash64("_id", "_size"), F.col("_parts"))})
    piece = ["_source", "_band", "_part"]
    before = Window.partitionBy("_source").orderBy("_band", "_part").rowsBetween(Window.unboundedPreceding, -1)
    # Whole copies in earlier pieces don't matter for where the next boundary lies.
    starts = pieced.groupBy(*piece).agg(F.pmod(F.sum("_expected"), F.lit(_ONE)).alias("_sum")).select(
        F.col("_source").alias("_s"), F.col("_band").alias("_b"), F.col("_part").alias("_p"),
        F.pmod(F.coalesce(F.sum("_sum").over(before), F.lit(0)) + F.pmod(F.xxhash64("_source", F.lit(seed)), F.lit(_ONE)),
               F.lit(_ONE)).alias("_start"))
    along = Window.partitionBy(*piece).orderBy("_size", "_id").rowsBetween(Window.unboundedPreceding, 0)
    here = pieced.withColumn("_end", F.sum("_expected").over(along)).join(
        starts, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_band") == F.col("_b")) & (F.col("_part") == F.col("_p")))
    end = F.col("_end") + F.col("_start")
    copies = F.shiftright(end, _BITS) - F.shiftright(end - F.col("_expected"), _BITS)
    return here.select("_row.*", "source_size", "target", copies.alias("copies"))


def repeat_copies(mixed: DataFrame, copies_col: str = "copies") -> DataFrame:
    """Each row as often as ``copies_col`` says, without that column."""
    return mixed.withColumn(copies_col, F.explode(F.array_repeat(F.lit(0), F.col(copies_col).cast("int")))).drop(copies_col)


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
