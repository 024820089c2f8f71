"""The query clock and random draws."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def query_start_time() -> Column:
    """The instant the query started: one value, the same on every row of the result."""
    return F.current_timestamp()


def uniform_random(seed: int | None = None) -> Column:
    """An independent uniform draw from [0, 1) per row, never NULL.

    With a seed the draws repeat for the same input partitioning; without one they change
    between runs.
    """
    return F.rand(seed) if seed is not None else F.rand()


def half_hour(time: str) -> Column:
    """A number for the half hour that ``time`` lies in, rising by one from each to the next.

    It follows the written time: zone-less timestamps are not moved to the session's time zone.
    """
    day = F.datediff(F.to_date(time), F.lit("1970-01-01").cast("date")).cast("bigint")
    return day * 48 + F.hour(time) * 2 + F.floor(F.minute(time) / 30)
