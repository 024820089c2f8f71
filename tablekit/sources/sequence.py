"""Generated sequences of ids 1 to n, built on ``spark.range``.

Spark's range starts at 0 and excludes its end; a sequence here runs from 1 to n inclusive,
with ``id`` as a 64-bit integer. The rows are generated on the executors, never on the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

# Rows generated per task when a sequence is long; keeps each task short at any length.
ROWS_PER_PARTITION = 20_000_000


def sequence(spark: SparkSession, n: int, num_partitions: int | None = None) -> DataFrame:
    """Ids 1 to n, one per row, in column ``id``. Zero gives no rows; a negative n is an error."""
    if n < 0:
        raise ValueError(f"a sequence length cannot be negative: {n}")
    if num_partitions is None:
        parallelism = spark.sparkContext.defaultParallelism
        num_partitions = max(1, min(max(parallelism, math.ceil(n / ROWS_PER_PARTITION)), max(n, 1)))
    return spark.range(1, n + 1, 1, num_partitions)


def sequence_like(df: DataFrame) -> DataFrame:
    """Ids 1 to n where n is the row count of ``df``, repeats included.

    Counting is a single aggregate that Parquet answers from footers when no filter applies;
    only the number reaches the driver.
    """
    return sequence(df.sparkSession, df.count())
