"""Sources: a long sequence spreads over more tasks; warehouse paths are built plainly."""

from __future__ import annotations

from tablekit.sources import sequence, table_path
from tablekit.sources.sequence import ROWS_PER_PARTITION


def test_long_sequences_get_more_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    assert sequence(spark, 10).rdd.getNumPartitions() == min(cores, 10)
    n = 1_000_000_000
    assert sequence(spark, n).rdd.getNumPartitions() == max(cores, -(-n // ROWS_PER_PARTITION))
    assert sequence(spark, 3, num_partitions=2).rdd.getNumPartitions() == 2


def test_table_paths():
    assert table_path("hdfs:///wh/", "users") == "hdfs:///wh/users.parquet"
    assert table_path("/data/wh", "scores") == "/data/wh/scores.parquet"
