"""Values at a given rank within each group, such as quartiles, exactly and at any group size.

A group's values are never sorted in one task. Equal values are counted first. Each value then has
a 64-bit number that sorts like it, and the wanted one is found from the top bits down: count the
values of each range, find the range that holds the wanted rank, and look only there in the next
step. A step compares at most about two million ranges per group, however many values the group has.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.functions.exact import with_order
from tablekit.session import staged

#: Bits that are still open after each step.
_STEPS = (42, 21, 0)


def values_at_shares(df: DataFrame, keys: Sequence[str], value: str, shares: Mapping[str, tuple[int, int]]) -> DataFrame:
    """``keys`` and one column per share: the smallest value that so many of the group don't exceed.

    ``shares`` maps each new column to a fraction, as in ``{"median": (1, 2)}``. ``value`` is a
    DOUBLE. NULL and NaN are left out, repeats count, NULL keys form a group, and a group without
    values has no row.
    """
    rows = df.where(F.col(value).isNotNull() & ~F.isnan(value)).select(*keys, F.col(value).alias("__value"))
    counted = rows.groupBy(*keys, "__value").agg(F.count(F.lit(1)).alias("__n"))
    counted = staged(with_order(counted, "__value", "__order"), "counted-values")
    groups = [f"__group_{i}" for i in range(len(keys))]
    ranks = [
        F.struct(F.lit(name).alias("__share"), F.expr(f"(__total * {part} + {whole - 1}) div {whole}").alias("__rank"))
        for name, (part, whole) in shares.items()
    ]
    wanted = counted.groupBy(*(F.col(key).alias(group) for key, group in zip(keys, groups))).agg(F.sum("__n").alias("__total"))
    wanted = wanted.select(*groups, F.explode(F.array(*ranks)).alias("__wanted")).select(*groups, "__wanted.*")
    in_range = F.lit(True)
    for bits in _STEPS:
        same = functools.reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(g)) for k, g in zip(keys, groups)], in_range)
        digit = F.shiftright("__order", bits).alias("__digit")
        ranges = counted.join(wanted, same).groupBy(*groups, "__share", "__rank", digit)
        ranges = ranges.agg(F.sum("__n").alias("__n"), F.max("__value").alias("__value"))
        order = Window.partitionBy(*groups, "__share").orderBy("__digit")
        before = F.sum("__n").over(order) - F.col("__n")
        left = ranges.withColumn("__left", F.col("__rank") - before).where("__left between 1 and __n")
        wanted = left.select(*groups, "__share", F.col("__left").alias("__rank"), F.col("__digit").alias("__above"), "__value")
        in_range = F.shiftright("__order", bits) == F.col("__above")
        if bits:
            wanted = wanted.drop("__value")
    found = [F.max(F.when(F.col("__share") == name, F.col("__value"))).alias(name) for name in shares]
    return wanted.groupBy(*(F.col(group).alias(key) for key, group in zip(keys, groups))).agg(*found)
