"""Text built from values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_text(a: Column) -> Column:
    """The value as text; integers become plain decimal digits with a minus only if negative."""
    return a.cast("string")


def prefixed(prefix: str, a: Column) -> Column:
    """``prefix`` followed by the value as text, with no separator.

    A NULL value makes the whole label NULL, as SQL's ``||`` does; the text of the value
    is kept exactly, spaces, case and Unicode form included.
    """
    return F.concat(F.lit(prefix), to_text(a))
