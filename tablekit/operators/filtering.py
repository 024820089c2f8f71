"""Row filters whose bounds are literals, so the Parquet scan can push them down."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def at_most(df: DataFrame, column: str, bound: float | int) -> DataFrame:
    """Rows where ``column <= bound``. NULL drops the row; NaN sorts above every number, so it
    drops the row too."""
    return df.where(F.col(column) <= F.lit(bound))


def at_least_day(df: DataFrame, column: str, day: str | dt.date) -> DataFrame:
    """Rows at or after midnight starting ``day`` (an ISO date), NULLs dropped.

    The bound is cast to the column's own type and the column is left as it is: a DATE
    column compares with a date, a zone-less timestamp with midnight in the same zone-less
    time. An uncast column keeps the filter pushable into the scan and lets partition
    pruning skip whole partitions of a table partitioned by that column.
    """
    day = day.isoformat() if isinstance(day, dt.date) else day
    dtype = df.schema[column].dataType
    bound = F.lit(dt.date.fromisoformat(day)).cast(dtype)
    return df.where(F.col(column) >= bound)
