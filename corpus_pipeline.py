"""Prepare a training corpus: good documents, without site boilerplate, near-duplicates or benchmark passages, mixed by source.

Each stage is a function of (spark, documents, folder of tables) that works on whatever the stage before it kept.
Any further columns pass through unchanged, whatever their names; an empty table stays empty; repeated rows count each.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession, functions as F

from tarmac.llm.jaccard import near_duplicates
from tarmac.llm.jobs import MIN_QUALITY, benchmark_overlap, read
from tarmac.llm.mixing import mix_sources, repeat_copies, word_count
from tarmac.llm.quality import learn_quality, score_quality
from tarmac.llm.saving import concluded, saved
from tarmac.llm.sitelines import drop_site_lines


def _any_columns(stage):
    """A stage that passes all columns through. It sees those it doesn't know under names that nothing else uses."""
    known = ("doc_id", "text", "source", "n_chars")

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        names = [c if c in known else f"_column{i}" for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), folder).select(*names).toDF(*docs.columns)

    return run_stage


def _named(docs: DataFrame) -> DataFrame:
    """Saved documents with ``_row``, which names each row by its place in the files, also where ids are null or repeated.

    Rows sort by ``doc_id``, those without one last.
    """
    return docs.withColumn("_row", F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id"), F.col("_metadata.file_path").alias("file"),
                                            F.col("_metadata.row_index").alias("place")))


def _dropped(find: Callable[[], DataFrame]) -> DataFrame:
    """The ``_row`` of documents to drop, as ``find`` gives them. Saved first, so that a short list can be sent to the documents, not they to it."""
    return concluded(lambda: find().toDF("_row"), "dropped")


def _growing(rows: DataFrame) -> DataFrame:
    """``rows`` of a list that grows with the documents. It meets them in a shuffle, at any size, and is never collected to be sent to every task."""
    return rows.hint("merge")


@_any_columns
def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of poor quality, and those without text."""
    return score_quality(docs, learn_quality(docs)).where(F.col("quality") >= MIN_QUALITY)


@_any_columns
def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that much of a source repeats. A document of such lines alone stays as it is."""
    return drop_site_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


@_any_columns
def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates keep one row: that with the smallest id, if any has one."""
    named = _named(docs)
    copies = _dropped(lambda: near_duplicates(named, "_row", size=5, percent=80).where("_row != component_id").select("_row"))
    return named.join(_growing(copies), "_row", "left_anti")


@_any_columns
def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that largely repeat benchmark items."""
    named = _named(docs)
    return named.join(_dropped(lambda: benchmark_overlap(named, read(spark, folder, "benchmark"), "_row").where("contaminated").select("id")), "_row", "left_anti")


@_any_columns
def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as its source's share of the mix asks for; a row per copy."""
    # The mix sorts sizes alone; texts move once, to meet their number of copies.
    named = _named(docs)
    sizes = lambda: saved(named.select("_row", word_count(F.col("text")).alias("_words"), "source"), "sizes")
    taken = concluded(lambda: mix_sources(sizes(), "_words", "_row").where("copies > 0").select("_row", "copies"), "copies")
    return repeat_copies(named.join(_growing(taken), "_row"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_boilerplate),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; each stage's result is saved before the next starts."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
