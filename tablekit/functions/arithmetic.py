"""Integer and floating-point arithmetic with the semantics reports rely on.

Integer arithmetic is exact 64-bit: an overflow raises an error instead of wrapping, whatever
the session's ANSI setting, because a wrapped total silently corrupts a report. The checks
use ``try_*`` built-ins, which Catalyst compiles into the same generated code as the plain
operators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrValue = Column | int | float


def _col(value: ColumnOrValue) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def _checked(result: Column, a: Column, b: Column, what: str) -> Column:
    overflow = a.isNotNull() & b.isNotNull() & result.isNull()
    return F.when(overflow, F.raise_error(F.lit(f"integer overflow in {what}"))).otherwise(result)


def checked_multiply(a: ColumnOrValue, b: ColumnOrValue) -> Column:
    """``a * b``; NULL if either side is NULL; an error on 64-bit overflow."""
    a, b = _col(a), _col(b)
    return _checked(F.try_multiply(a, b), a, b, "multiplication")


def checked_add(a: ColumnOrValue, b: ColumnOrValue) -> Column:
    """``a + b``; NULL if either side is NULL; an error on 64-bit overflow."""
    a, b = _col(a), _col(b)
    return _checked(F.try_add(a, b), a, b, "addition")


def checked_subtract(a: ColumnOrValue, b: ColumnOrValue) -> Column:
    """``a - b``; NULL if either side is NULL; an error on 64-bit overflow."""
    a, b = _col(a), _col(b)
    return _checked(F.try_subtract(a, b), a, b, "subtraction")


def nonnegative_mod(a: ColumnOrValue, divisor: int) -> Column:
    """The remainder of ``a`` by a positive ``divisor``, always in ``[0, divisor)``.

    SQL's ``%`` keeps the sign of the dividend (``-7 % 5`` is -2); buckets need 3 here.
    """
    if divisor <= 0:
        raise ValueError(f"the divisor must be positive: {divisor}")
    return F.pmod(_col(a), F.lit(divisor))


def is_even(a: ColumnOrValue) -> Column:
    """True when ``a`` leaves remainder 0 when divided by 2; NULL for NULL."""
    return nonnegative_mod(a, 2) == 0


def absolute(a: ColumnOrValue) -> Column:
    """Absolute value; NULL stays NULL and NaN stays NaN."""
    return F.abs(_col(a))


def checked_sum(a: ColumnOrValue) -> Column:
    """Aggregate: the exact 64-bit sum of ``a``, NULL values skipped, NULL if none remain.

    ``try_sum`` is NULL on overflow in any session, and that case raises an error instead of
    returning a wrapped total.
    """
    a = _col(a)
    total = F.try_sum(a)
    overflow = total.isNull() & (F.count(a) > 0)
    return F.when(overflow, F.raise_error(F.lit("integer overflow in sum"))).otherwise(total)
