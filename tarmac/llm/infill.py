"""Rearrange texts so that a model learns to fill in a missing middle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tarmac.llm.offsets import OffsetSet
from tarmac.llm.words import LEADING, runs

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_LETTERS = np.isin(np.arange(256), [*range(0x41, 0x5B), *range(0x61, 0x7B)])
_CUTS = StructType([StructField(c, LongType()) for c in ("n", "first", "second")])


def unit_offsets(texts: pa.Array):
    """For each text the offsets, in code points, at which it can be cut: around every run of ASCII letters and every other character."""
    for run in runs(texts, _LETTERS):
        leading, letter = LEADING[run.data], _LETTERS[run.data]
        opens = leading.copy()
        opens[1:] &= ~(letter[1:] & letter[:-1])
        opens[run.bounds[:-1][np.diff(run.bounds) > 0]] = True
        chars = np.concatenate([[0], np.cumsum(leading)])
        at = np.flatnonzero(opens)
        offsets, first = chars[at], np.searchsorted(at, run.bounds)
        for d in range(run.docs):
            start, end = chars[run.bounds[d]], chars[run.bounds[d + 1]]
            yield np.append(offsets[first[d] : first[d + 1]], end) - start


@F.arrow_udf(_CUTS)
def _cuts(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    found = np.zeros((3, len(texts)), np.int64)
    for i, (offsets, a, b) in enumerate(zip(unit_offsets(texts), one.to_pylist(), other.to_pylist())):
        edges = OffsetSet(offsets)
        a, b = sorted((a % len(edges), b % len(edges)))
        found[:, i] = len(edges) - 1, edges.select(a), edges.select(b)
    return pa.StructArray.from_arrays([pa.array(c) for c in found], _CUTS.names)


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 90,
                   suffix_first_percent: int = 20, seed: int = 1) -> DataFrame:
    """Cut each text twice at random and put its middle last.

    Cuts never fall inside a run of ASCII letters. Adds ``n`` (units between possible cuts),
    ``form``, ``prefix_chars``, ``middle_chars`` and ``output``; columns with these names are
    replaced. Forms are ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) and ``plain``,
    the text as it is, for all but ``percent`` of the texts, for empty ones and for those that
    hold a mark themselves, so that ``restore_text`` is exact. ``plain`` has no lengths.

    Draws depend on the seed and the id alone, so reruns agree and rows with the same id are cut at
    the same ranks. A null text counts as empty, a null id as an empty one; an empty table gives
    an empty result.
    """
    made = ("n", "form", "prefix_chars", "middle_chars", "output")
    kept = [c for c in docs.columns if c not in made]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = docs.select(F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in kept)).alias("_row"), text.alias("_text"),
                       *(draw(i).alias(f"_h{i}") for i in range(4)))
    marked = F.contains("_text", F.lit(PREFIX)) | F.contains("_text", F.lit(SUFFIX)) | F.contains("_text", F.lit(MIDDLE))
    form = (F.when((F.col("_text") == "") | marked | (F.col("_h2") % 100 >= percent), "plain")
            .when(F.col("_h3") % 100 < suffix_first_percent, "spm").otherwise("psm"))
    cut = rows.withColumn("_cut", _cuts("_text", "_h0", "_h1")).withColumn("_form", form)
    first, second = F.col("_cut.first").cast("int"), F.col("_cut.second").cast("int")
    prefix, suffix = F.substring("_text", F.lit(1), first), F.substring("_text", second + 1, F.length("_text"))
    middle = F.substring("_text", first + 1, second - first)
    output = (F.when(F.col("_form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .when(F.col("_form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
              .otherwise(F.col("_text")))
    moved = lambda c: F.when(F.col("_form") != "plain", c)
    return cut.select(*(F.col("_row")[c].alias(c) for c in kept), F.col("_cut.n").alias("n"), F.col("_form").alias("form"),
                      moved(F.col("_cut.first")).alias("prefix_chars"), moved(F.col("_cut.second") - F.col("_cut.first")).alias("middle_chars"),
                      output.alias("output"))


def restore_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged."""
    def parts(first: str, second: str) -> tuple[Column, Column, Column]:
        two, three = F.position(F.lit(second), output), F.position(F.lit(MIDDLE), output)
        between = lambda start, end: F.substring(output, start, end - start)
        return (between(F.lit(len(first) + 1), two), between(two + len(second), three),
                F.substring(output, three + len(MIDDLE), F.length(output)))

    prefix, suffix, middle = parts(PREFIX, SUFFIX)
    late_suffix, late_prefix, late_middle = parts(SUFFIX, PREFIX)
    return (F.when(form == "psm", F.concat(prefix, middle, suffix))
            .when(form == "spm", F.concat(late_prefix, late_middle, late_suffix)).otherwise(output))
