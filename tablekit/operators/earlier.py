"""The last earlier row of the same key, for keys with any number of rows.

A key's rows are not brought together in one task. They are cut by half hour: most rows find their
predecessor in their own half hour, and the others take the last one of the half hours before, of
which a key has only as many as time has passed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablekit.functions import half_hour


def last_earlier(left: DataFrame, right: DataFrame, key: str, time: str, values: Sequence[str]) -> DataFrame:
    """``left`` with ``earlier``: a struct of ``time`` and ``values`` of the last row of ``right``
    with the same ``key`` and a ``time`` strictly before the left row's.

    Of several rows at that time the one with the largest ``values``, compared in order, counts;
    NULL comes first. ``earlier`` is NULL without such a row, and for a NULL key or time. Every left
    row is kept once.
    """
    rows = right.where(F.col(key).isNotNull()).select(key, time, F.struct(time, *values).alias("row"), F.lit(False).alias("asked"))
    asked = left.select(key, time, F.lit(None).cast(rows.schema["row"].dataType).alias("row"), F.lit(True).alias("asked"))
    # One row for each key and time, so rows at one time are never each other's predecessors.
    moments = rows.union(asked.distinct()).where(F.col(time).isNotNull() & F.col(key).isNotNull())
    moments = moments.groupBy(key, time).agg(F.max("row").alias("row"), F.max("asked").alias("asked"))
    moments = moments.withColumn("cell", half_hour(time))
    before = (Window.unboundedPreceding, -1)
    in_cell = Window.partitionBy(key, "cell").orderBy(time).rowsBetween(*before)
    near = moments.withColumn("near", F.last("row", ignorenulls=True).over(in_cell)).where("asked")
    cells = moments.groupBy(key, "cell").agg(F.max("row").alias("latest"))
    over_cells = Window.partitionBy(key).orderBy("cell").rowsBetween(*before)
    far = cells.select(key, "cell", F.last("latest", ignorenulls=True).over(over_cells).alias("far"))
    found = near.join(far, [key, "cell"]).select(
        F.col(key).alias("__key"), F.col(time).alias("__time"), F.coalesce("near", "far").alias("earlier")
    )
    return left.join(found, (left[key] == F.col("__key")) & (left[time] == F.col("__time")), "left").drop("__key", "__time")
