"""Drop the lines that much of a site repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tarmac.llm.saving import saved

#: A line on more than this share of a site's pages is boilerplate.
MAX_RATIO = 0.01
#: A line on fewer pages than this is no boilerplate: such repeats happen by chance.
MIN_PAGES = 3


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def site_boilerplate(pages: DataFrame, host_col: str, text_col: str, max_ratio: float = MAX_RATIO,
                     min_pages: int = MIN_PAGES) -> DataFrame:
    """One row per site with boilerplate: ``host`` and the 64-bit hashes of its boilerplate ``lines``.

    A site has fewer than (mean lines per page) / ``max_ratio`` of them, however large it is. Pages with
    equal texts count as one: copies of a page don't make its lines boilerplate.
    """
    host = F.col(f"`{host_col}`")
    hashes = F.array_distinct(F.transform(F.filter(_lines(F.col(f"`{text_col}`")), lambda x: F.trim(x) != ""), lambda x: F.xxhash64(x)))
    texts = pages.where(F.col(f"`{text_col}`").isNotNull()).select(host.alias("host"), F.xxhash64(F.col(f"`{text_col}`")).alias("page"), hashes.alias("lines"))
    different = saved(texts.dropDuplicates(["host", "page"]), "site-pages")
    on_pages = different.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count("*").alias("n"))
    sites = different.groupBy(F.col("host").alias("site")).agg(F.count("*").alias("pages"))
    common = on_pages.join(sites, F.col("host").eqNullSafe(F.col("site")))
    return common.where((F.col("n") >= min_pages) & (F.col("n") > F.col("pages") * max_ratio)).groupBy("host").agg(F.collect_list("line").alias("lines"))


def drop_site_lines(pages: DataFrame, host_col: str = "source", text_col: str = "text",
                    max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Remove from each text the lines found on more than ``max_ratio`` of its site's pages, and on ``min_pages`` at least.

    Returns the rows of ``pages`` with the remaining text and ``n_lines_dropped`` (a column of that
    name is replaced). A page counts once per line, however often it repeats it. Lines are compared
    exactly; blank lines stay. Pages without a host form one site. A null text stays null. Pages with
    equal texts count as one, and a page that would lose every line keeps them all.
    """
    # Saved first: Spark then knows the table's size and sends it to the pages if it is small.
    common = saved(site_boilerplate(pages, host_col, text_col, max_ratio, min_pages), "site-lines")
    kept = [c for c in pages.columns if c != "n_lines_dropped"]
    rows = pages.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("_row")).withColumn("_host", F.col("_row")[host_col])
    text = F.col("_row")[text_col]
    left = F.filter(_lines(text), lambda x: ~F.array_contains(F.col("lines"), F.xxhash64(x)) | (F.trim(x) == ""))
    joined = rows.join(common, F.col("_host").eqNullSafe(F.col("host")), "left").withColumn(
        "_left", F.when(F.col("lines").isNotNull(), left)).withColumn(
        "_left", F.when(F.exists("_left", lambda x: F.trim(x) != ""), F.col("_left")))
    out = {c: F.col("_row")[c] for c in kept}
    out[text_col] = F.coalesce(F.array_join("_left", "\n"), text)
    dropped = F.coalesce(F.size(_lines(text)) - F.size("_left"), F.lit(0)).cast("long")
    return joined.select(*(x.alias(c) for c, x in out.items()),
                         F.when(F.col("_left").isNull(), F.lit(0).cast("long")).otherwise(dropped).alias("n_lines_dropped"))
