"""Sorts with NULLs last in both directions, top-k and limits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order(column: str, descending: bool) -> Column:
    c = F.col(column)
    return c.desc_nulls_last() if descending else c.asc_nulls_last()


def sort_by(
    df: DataFrame, column: str, descending: bool = False, tiebreak: Sequence[str] = ()
) -> DataFrame:
    """The whole table ordered by ``column``, NULLs last; ties in any order.

    A global sort range-partitions the rows on the sort key. A key with few distinct values
    (a score from 0 to 1000) would put each value's rows in a single task; ``tiebreak``
    columns refine the key so the range partitioner can split a frequent value across tasks.
    They only order rows whose order the caller left open.
    """
    return df.orderBy(_order(column, descending), *[F.col(t).asc_nulls_last() for t in tiebreak])


def top_k(df: DataFrame, column: str, k: int, descending: bool = True) -> DataFrame:
    """The first ``k`` rows in ``column`` order, NULLs last.

    Sort followed by limit plans as ``TakeOrderedAndProject``: each task keeps its own best
    ``k`` rows and only those are merged, so no full sort or shuffle of the table happens.
    """
    return df.orderBy(_order(column, descending)).limit(k)
