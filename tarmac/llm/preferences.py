"""Render pairs of a chosen and a rejected conversation for preference training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

START, END = "<|im_start|>", "<|im_end|>"
SEGMENT = "array<struct<text: string, trained: boolean>>"


def _harmless(text: Column) -> Column:
    """Markers written inside a role or text are taken apart, so that it can't pose as a turn."""
    return F.replace(text, F.lit("<|im_"), F.lit("< |im_"))


def _content(turn: Column) -> Column:
    return _harmless(F.coalesce(turn["text"], F.lit("")))


def _role(turn: Column) -> Column:
    return F.coalesce(turn["role"], F.lit("unknown"))


def _header(turn: Column) -> Column:
    """The role as written. It ends with its line, so line breaks inside it become spaces."""
    return F.translate(_harmless(_role(turn)), "\r\n", "  ")


def _segments(turns: Column, trained_role: str) -> Column:
    """A header and a body per turn; only the bodies of ``trained_role``, with their end marks, are trained."""
    one = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    return F.flatten(F.transform(turns, lambda t: F.array(
        one(F.concat(F.lit(START), _header(t), F.lit("\n")), F.lit(False)),
        one(F.concat(_content(t), F.lit(END + "\n")), _role(t) == trained_role)))).cast(SEGMENT)


def format_preferences(pairs: DataFrame, chosen_col: str = "chosen", rejected_col: str = "rejected",
                       trained_role: str = "assistant") -> DataFrame:
    """Render what both conversations share once, as the prompt, and the rest as two completions.

    Conversations are arrays of structs with ``role`` and ``text``. The prompt is their longest
    common prefix of equal turns. The two columns are replaced by ``n_prompt_turns``, ``prompt``,
    ``chosen`` and ``rejected``; other columns with these names are replaced too. A completion is an
    array of segments with ``text`` and ``trained``: joined, the texts give the completion, and loss
    is taken only where ``trained`` holds. ``usable`` says whether both completions train anything;
    it is false for equal conversations and where one side ends with the prompt.

    A null conversation counts as one without turns, a null role as ``unknown`` and a null text as empty.
    Turn markers inside roles and texts are written apart, line breaks in roles as spaces. Repeated rows
    are rendered each, and no pairs give no rows.
    """
    empty = F.array().cast("array<struct<role: string, text: string>>")
    turns = lambda c: F.coalesce(F.transform(F.col(f"`{c}`"), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))), empty)
    made = ("n_prompt_turns", "prompt", "chosen", "rejected", "usable")
    others = [c for c in pairs.columns if c not in (chosen_col, rejected_col, *made)]
    sides = pairs.select(F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in others)).alias("_row"),
                         turns(chosen_col).alias("_a"), turns(rejected_col).alias("_b"))
    # The shorter side is padded with nulls, which equal no turn.
    differs = F.array_position(F.zip_with("_a", "_b", lambda a, b: a.eqNullSafe(b)), False)
    shared = sides.withColumn("_n", F.when(differs > 0, differs - 1).otherwise(F.size("_a")).cast("int"))
    rest = lambda c: _segments(F.slice(F.col(c), F.col("_n") + 1, F.size(c)), trained_role)
    text = F.array_join(F.transform(_segments(F.slice("_a", 1, F.col("_n")), trained_role), lambda s: s["text"]), "")
    trains = lambda c: F.exists(F.col(c), lambda s: s["trained"])
    return shared.select("_row", F.col("_n").alias("n_prompt_turns"), text.alias("prompt"), rest("_a").alias("chosen"),
                         rest("_b").alias("rejected")).select(
        *(F.col("_row")[c].alias(c) for c in others), "n_prompt_turns", "prompt", "chosen", "rejected",
        (trains("chosen") & trains("rejected")).alias("usable"))
