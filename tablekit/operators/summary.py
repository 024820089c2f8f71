"""Grouped summaries of one measure: row count, value count, sum, mean, minimum, maximum.

Aggregates skip NULL values; a group whose values are all NULL gets NULL statistics. NaN is a
value that sorts above every number: it is the maximum, the minimum skips it unless every
value is NaN, and it makes the sum and mean NaN. NULL keys form one group.

Integer measures use Spark's sum and average directly: 64-bit sums are exact (ANSI mode
raises on overflow), and the average divides two exactly representable numbers. DOUBLE
measures go through :mod:`tablekit.functions.exact`, which makes sum and mean the exact
values rounded once, independent of task order. That is a two-step aggregation:

1. :func:`value_partials` groups by ``keys`` and the scale of each value. It is a plain
   ``groupBy().agg()``, partial then final hash aggregation, so it also runs as the stateful
   part of a streaming query.
2. :func:`finish_value_partials` groups those few rows by ``keys`` and combines them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tablekit.functions.arithmetic import checked_sum
from tablekit.functions.exact import exact_combine, is_finite, with_exact_terms


def value_partials(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per ``keys`` and value scale: row and value counts, limb sums, min, max, and the IEEE
    sum of the non-finite values (NaN, infinities). Internal columns start with ``__``."""
    x = F.col(value)
    rows = with_exact_terms(
        df.select(*[F.col(k) for k in keys], x.alias("__v"), (x.isNotNull() & ~is_finite(x)).alias("__odd")),
        "__v",
    )
    v = F.col("__v")
    return rows.groupBy(*keys, "__k").agg(
        F.count(F.lit(1)).alias("__n_rows"),
        F.count(v).alias("__n_values"),
        checked_sum(F.col("__l0")).alias("__s0"),
        checked_sum(F.col("__l1")).alias("__s1"),
        checked_sum(F.col("__l2")).alias("__s2"),
        F.min(v).alias("__min"),
        F.max(v).alias("__max"),
        F.count(F.when(F.col("__odd"), 1)).alias("__n_odd"),
        F.sum(F.when(F.col("__odd"), v)).alias("__odd_sum"),
    )


def finish_value_partials(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys``, ``n_rows``, ``n_values``, ``sum_value``, ``mean_value``, ``min_value``,
    ``max_value`` from :func:`value_partials` rows (batch only)."""
    part = F.when(
        F.col("__k").isNotNull(),
        F.struct(
            F.col("__k").alias("k"),
            F.col("__s0").alias("l0"),
            F.col("__s1").alias("l1"),
            F.col("__s2").alias("l2"),
        ),
    )
    grouped = partials.groupBy(*keys).agg(
        F.sum("__n_rows").cast("bigint").alias("__n_rows"),
        F.sum("__n_values").cast("bigint").alias("__n_values"),
        F.min("__min").alias("__min"),
        F.max("__max").alias("__max"),
        F.sum("__n_odd").alias("__n_odd"),
        F.sum("__odd_sum").alias("__odd_sum"),
        F.collect_list(part).alias("__parts"),
    )
    combined = grouped.withColumn("__exact", exact_combine(F.col("__parts"), F.col("__n_values")))
    none = F.col("__n_values") == 0
    odd = F.col("__n_odd") > 0
    total = (
        F.when(none, F.lit(None).cast("double"))
        .when(odd, F.col("__odd_sum"))
        .otherwise(F.col("__exact.total"))
    )
    mean = (
        F.when(none, F.lit(None).cast("double"))
        .when(odd, F.col("__odd_sum") / F.col("__n_values"))
        .otherwise(F.col("__exact.mean"))
    )
    return combined.select(
        *[F.col(k) for k in keys],
        F.col("__n_rows").alias("n_rows"),
        F.col("__n_values").alias("n_values"),
        total.alias("sum_value"),
        mean.alias("mean_value"),
        F.col("__min").alias("min_value"),
        F.col("__max").alias("max_value"),
    )


def summarise_values(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``keys``, ``n_rows``, ``n_values``, ``sum_value``, ``mean_value``, ``min_value``,
    ``max_value``: one row per distinct key combination."""
    dtype = df.schema[value].dataType
    if isinstance(dtype, (DoubleType, FloatType)):
        source = df if isinstance(dtype, DoubleType) else df.withColumn(value, F.col(value).cast("double"))
        return finish_value_partials(value_partials(source, keys, value), keys)
    v = F.col(value)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(v).alias("n_values"),
        checked_sum(v).alias("sum_value"),
        F.avg(v).alias("mean_value"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
    )
