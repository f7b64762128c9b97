"""Validation of partial-update orders by named rules.

A rule is a name and a predicate that is true when a row passes.  Rules are
plain column expressions, so validation is one ``Filter`` that Catalyst fuses
with the scan, and the rejection reason is one ``CASE`` over the same rules.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, Column]


def domain_rule(column: str, allowed: Iterable[str]) -> Column:
    """Passes when ``column`` is null or exactly one of ``allowed``.

    Matching is exact: no trimming, no case folding.  A bare ``isin`` would
    also drop nulls, which must pass.
    """
    c = F.col(column)
    return c.isNull() | c.isin(list(allowed))


def unset_rule(column: str) -> Column:
    """Passes when ``column`` is null: the order leaves an immutable field alone."""
    return F.col(column).isNull()


def all_pass(rules: Sequence[Rule]) -> Column:
    cond = F.lit(True)
    for _, passes in rules:
        cond = cond & passes
    return cond


def first_failure(rules: Sequence[Rule]) -> Column:
    """Name of the first rule the row breaks, or null when it breaks none."""
    expr = None
    for name, passes in rules:
        expr = F.when(~passes, F.lit(name)) if expr is None else expr.when(~passes, F.lit(name))
    return expr if expr is not None else F.lit(None).cast("string")


def validate(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows that pass every rule; the rest vanish."""
    return df.where(all_pass(rules))


def rejected(df: DataFrame, rules: Sequence[Rule], reason: str = "reason") -> DataFrame:
    """Rows that break a rule, with the name of the first one broken."""
    return df.withColumn(reason, first_failure(rules)).where(F.col(reason).isNotNull())
