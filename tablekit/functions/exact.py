"""Exact sums and means of DOUBLE columns.

Summing doubles in whatever order the tasks finish gives a result that changes in its last
bits from run to run. Money reports want the exact sum of the stored values, rounded once.

Every finite double is exactly ``m * 2**-k`` with an integer ``|m| < 2**53``. The value is
split into that scale ``k`` and three 18-bit limbs of ``m``, all with built-in expressions.
Aggregating the limbs per ``(group, k)`` is plain 64-bit integer summation, exact and
order-free, and runs as Spark's partial plus final hash aggregation, so a hot group costs no
more than any other. What remains per group is one row per distinct scale (at most about
2,100, in practice a few dozen); :func:`exact_combine` adds those with Python integers and
rounds once. That last step sees only the tiny aggregated rows, never the input.

NaN and infinities are kept apart: any of them decides the sum as IEEE arithmetic would
(NaN wins, ``inf + -inf`` is NaN).
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

# The combine step runs in Python workers; shipping this module's code with the function
# means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LIMB_BITS = 18
_LIMB_MASK = (1 << LIMB_BITS) - 1
_MIN_NORMAL_EXPONENT = -1022


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def with_exact_terms(df: DataFrame, value: str, prefix: str = "__") -> DataFrame:
    """``df`` plus columns ``<prefix>k``, ``<prefix>l0``, ``<prefix>l1``, ``<prefix>l2`` with
    ``value == (l0 + l1*2**18 + l2*2**36) * 2**-k``.

    ``k`` is NULL for NULL, NaN and infinite values. Zero has ``k`` 0 and zero limbs. The
    limbs carry the sign of the value. Each step is its own projection, so the logarithm
    and powers are computed once per row (Catalyst does not merge projections when that
    would repeat a non-trivial expression) and the generated code stays small.
    """
    x = F.col(value)
    a, e0, e, k, m = (f"{prefix}{n}" for n in ("abs", "e0", "e", "k", "m"))
    staged = df.withColumns({a: F.when(is_finite(x), F.abs(x)), f"{prefix}neg": x < 0})
    staged = staged.withColumn(e0, F.floor(F.log2(F.col(a))).cast("int"))
    two = F.lit(2.0)
    # log2 may round across a power of two; one step either way fixes it.
    staged = staged.withColumn(
        e,
        F.greatest(
            F.when(F.col(a) < F.pow(two, F.col(e0)), F.col(e0) - 1)
            .when(F.col(a) >= F.pow(two, F.col(e0) + 1), F.col(e0) + 1)
            .otherwise(F.col(e0)),
            F.lit(_MIN_NORMAL_EXPONENT),
        ),
    )
    staged = staged.withColumn(
        k,
        F.when(F.col(a).isNull(), F.lit(None))
        .when(F.col(a) == 0, F.lit(0))
        .otherwise(F.lit(52) - F.col(e))
        .cast("int"),
    )
    half = F.floor(F.col(k) / 2).cast("int")
    # Two power-of-two steps keep every factor finite; scaling by 2**j is exact.
    staged = staged.withColumn(
        m, (F.col(a) * F.pow(two, half) * F.pow(two, F.col(k) - half)).cast("bigint")
    )
    sign = F.when(F.col(f"{prefix}neg"), F.lit(-1)).otherwise(F.lit(1)).cast("bigint")
    mcol = F.col(m)
    return staged.withColumns(
        {
            f"{prefix}l0": mcol.bitwiseAND(F.lit(_LIMB_MASK)) * sign,
            f"{prefix}l1": F.shiftright(mcol, LIMB_BITS).bitwiseAND(F.lit(_LIMB_MASK)) * sign,
            f"{prefix}l2": F.shiftright(mcol, 2 * LIMB_BITS) * sign,
        }
    ).drop(a, e0, e, m, f"{prefix}neg")


def with_order(df: DataFrame, value: str, order: str) -> DataFrame:
    """``df`` plus a BIGINT column ``order`` that sorts exactly like the DOUBLE column ``value``.

    It is the number made of the value's own bits, negative for negative values, so equal values
    have equal numbers and nothing is rounded. NULL and NaN give NULL.
    """
    terms = with_exact_terms(df, value, "__order_")
    k, low, middle, high = (F.col(f"__order_{name}") for name in ("k", "l0", "l1", "l2"))
    sign = F.signum(F.col(value)).cast("bigint")
    mantissa = low + middle * (1 << LIMB_BITS) + high * (1 << 2 * LIMB_BITS)
    finite = mantissa + sign * (1074 - k) * (1 << 52)
    infinite = F.when(F.abs(F.col(value)) == float("inf"), sign * (2047 << 52))
    return terms.withColumn(order, F.when(k.isNotNull(), finite).otherwise(infinite)).drop(
        *(f"__order_{name}" for name in ("k", "l0", "l1", "l2"))
    )


_COMBINED = StructType([StructField("total", DoubleType()), StructField("mean", DoubleType())])


def _round_ratio(numerator: int, denominator: int) -> float:
    try:
        return numerator / denominator
    except OverflowError:
        return float("inf") if (numerator < 0) == (denominator < 0) else float("-inf")


def _combine_one(parts, n: int | None) -> tuple[float | None, float | None]:
    if parts is None or len(parts) == 0:
        return (None, None)
    scale = max(int(p["k"]) for p in parts)
    total = 0
    for p in parts:
        m = int(p["l0"]) + (int(p["l1"]) << LIMB_BITS) + (int(p["l2"]) << (2 * LIMB_BITS))
        total += m << (scale - int(p["k"]))
    if scale >= 0:
        denominator = 1 << scale
    else:
        total <<= -scale
        denominator = 1
    exact_sum = _round_ratio(total, denominator)
    mean = _round_ratio(total, denominator * int(n)) if n else None
    return (exact_sum, mean)


@F.pandas_udf(_COMBINED)
def exact_combine(parts: pd.Series, n: pd.Series) -> pd.DataFrame:
    """Exact sum and mean from per-scale limb sums: ``parts`` is a list of ``(k, l0, l1, l2)``.

    ``n`` is the number of values the mean divides by. Each result is rounded once to the
    nearest double.
    """
    rows = [_combine_one(p, None if pd.isna(c) else int(c)) for p, c in zip(parts, n)]
    return pd.DataFrame(rows, columns=["total", "mean"])
