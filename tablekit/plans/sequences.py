"""Jobs over generated sequences of ids 1 to n, where n is the fact table's row count.

The sequence is generated by ``spark.range`` on the executors, so its length costs only
parallel work, never driver memory. Derived columns use checked 64-bit arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.catalog import register_view, sql_query
from tablekit.functions import (
    absolute,
    checked_multiply,
    checked_sum,
    checked_subtract,
    is_even,
    nonnegative_mod,
    prefixed,
    query_start_time,
    to_text,
    uniform_random,
)
from tablekit.operators import derive_columns, select_columns
from tablekit.plans.facts import facts
from tablekit.sources import sequence_like

# Rows kept by the sequence preview.
PREVIEW_ROWS = 5
# Largest id in the powers report.
POWERS_UP_TO = 20
# Largest id in the scalar functions report.
SCALARS_UP_TO = 10
# Number of buckets in the bucket statistics.
BUCKETS = 5
# Name of the labelled view queried with SQL.
ITEMS_VIEW = "items_view"


# The ids 1 to n for the fact table, as SQL over a view of it.
FACTS_SEQUENCE_SQL = "SELECT row_number() OVER () AS id FROM daily_facts"


def facts_sequence(spark: SparkSession, warehouse: str) -> DataFrame:
    """Ids 1 to n, n the number of fact rows, repeats included."""
    return sequence_like(facts(spark, warehouse))


def sequence_preview(spark: SparkSession, warehouse: str) -> DataFrame:
    """At most five ids of the sequence, with no order asked for."""
    return facts_sequence(spark, warehouse).limit(PREVIEW_ROWS)


def powers(ids: DataFrame, up_to: int = POWERS_UP_TO) -> DataFrame:
    """``id``, ``squared``, ``cubed``, ``is_even`` for ids up to ``up_to``."""
    i = F.col("id")
    derived = derive_columns(
        ids.where(i <= up_to),
        [
            ("squared", checked_multiply(i, i)),
            ("cubed", checked_multiply(checked_multiply(i, i), i)),
            ("is_even", is_even(i)),
        ],
    )
    return select_columns(derived, "id", "squared", "cubed", "is_even")


POWERS_SQL = """
WITH ids AS (SELECT row_number() OVER () AS id FROM daily_facts)
SELECT id, id * id AS squared, id * id * id AS cubed, id % 2 = 0 AS is_even FROM ids WHERE id <= 20
"""


def powers_report(spark: SparkSession, warehouse: str) -> DataFrame:
    return powers(facts_sequence(spark, warehouse))


def bucket_statistics(ids: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Per ``category = id mod buckets``: count, sum, mean, min and max of ``value = 2 * id``."""
    derived = derive_columns(
        ids,
        [
            ("category", nonnegative_mod(F.col("id"), buckets).cast("bigint")),
            ("value", checked_multiply(F.col("id"), 2)),
        ],
    )
    return (
        derived.groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("count"),
            checked_sum(F.col("value")).alias("sum_value"),
            F.avg("value").alias("avg_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .orderBy("category")
    )


BUCKET_STATISTICS_SQL = """
WITH ids AS (SELECT row_number() OVER () AS id FROM daily_facts)
SELECT id % 5 AS category, count(*) AS count, sum(2 * id)::BIGINT AS sum_value, avg(2 * id) AS avg_value,
       min(2 * id) AS min_value, max(2 * id) AS max_value
FROM ids GROUP BY 1 ORDER BY 1
"""


def bucket_stats_report(spark: SparkSession, warehouse: str) -> DataFrame:
    return bucket_statistics(facts_sequence(spark, warehouse))


def labelled_items(ids: DataFrame) -> DataFrame:
    """``value = 10 * id`` and ``label = 'item_' || id`` for every id."""
    return derive_columns(
        ids,
        [("value", checked_multiply(F.col("id"), 10)), ("label", prefixed("item_", F.col("id")))],
    )


ITEMS_QUERY = f"SELECT label, value FROM {ITEMS_VIEW} WHERE value > 500 LIMIT 10"


def items_view_query(spark: SparkSession, warehouse: str) -> DataFrame:
    """Label the sequence, register it as a view, then filter and limit it in SQL."""
    register_view(labelled_items(facts_sequence(spark, warehouse)), ITEMS_VIEW)
    return sql_query(spark, ITEMS_QUERY)


def scalar_functions(ids: DataFrame, up_to: int = SCALARS_UP_TO) -> DataFrame:
    """``id``, ``id_str``, ``random_val``, ``abs_diff = |id - 50|`` for ids up to ``up_to``.

    The query-start timestamp is derived and then dropped, so column pruning removes it.
    The id bound is applied before the random draw: a filter above a non-deterministic
    projection cannot be pushed below it, and drawing for rows that are dropped is waste.
    """
    i = F.col("id")
    derived = derive_columns(
        ids.where(i <= up_to),
        [
            ("id_str", to_text(i)),
            ("timestamp", query_start_time()),
            ("random_val", uniform_random()),
            ("abs_diff", absolute(checked_subtract(i, 50))),
        ],
    )
    return select_columns(derived, "id", "id_str", "random_val", "abs_diff")


def scalar_functions_report(spark: SparkSession, warehouse: str) -> DataFrame:
    return scalar_functions(facts_sequence(spark, warehouse))
