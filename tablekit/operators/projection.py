"""Projections: keep, derive and copy columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Derivation = Column | Callable[[DataFrame], Column]


def select_columns(df: DataFrame, *names: str) -> DataFrame:
    """Only the named columns, in the order given; values and types unchanged."""
    return df.select(*[F.col(n) for n in names])


def derive_columns(df: DataFrame, derivations: Iterable[tuple[str, Derivation]]) -> DataFrame:
    """Add or replace columns in order; each expression sees the results before it.

    Replacing ``score`` and then deriving ``bonus`` from ``score`` uses the new ``score``.
    A single ``withColumns`` call would evaluate every expression against the input, so
    the steps are applied one by one and Catalyst collapses them into one projection.
    A replaced column keeps its position; a new one is appended.
    """
    for name, expr in derivations:
        column = expr(df) if callable(expr) else expr
        df = df.withColumn(name, column)
    return df


def alias_column(df: DataFrame, source: str, alias: str) -> DataFrame:
    """Every column, plus a last column ``alias`` holding a copy of ``source``."""
    return df.select("*", F.col(source).alias(alias))
