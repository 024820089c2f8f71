"""What the columns of the warehouse tables hold and share, to look at before an analysis."""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from tablekit.operators import profile_columns
from tablekit.session import small_tasks, staged
from tablekit.sources import warehouse_table

PROFILED_TABLES = ("daily_facts", "users", "scores")


def warehouse_profile(spark: SparkSession, warehouse: str, tables: Sequence[str] = PROFILED_TABLES) -> DataFrame:
    """``table_name`` and the figures of :func:`profile_columns` for each column of ``tables``."""
    profiles = [
        profile_columns(warehouse_table(spark, warehouse, name)).select(F.lit(name).alias("table_name"), "*")
        for name in tables
    ]
    return functools.reduce(DataFrame.union, profiles)


JOINABLE_TABLES = (
    "daily_facts", "users", "scores", "customer", "supplier", "part", "orders", "lineitem", "nation", "region", "events",
)


def shared_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, other_table, other_column, distinct_values, found_values, share``.

    One row for each ordered pair of columns, of one table or two, that share a value: how many
    distinct values the first has, and how many of them the other holds too. Whole numbers are compared
    with each other by value, and text with text exactly; other columns are left out. Each value
    is reduced to the set of columns that hold it, and equal sets are counted before pairs are made.
    """
    columns, parts = [], []
    for name, df in tables.items():
        cells = []
        for field in df.schema.fields:
            if isinstance(field.dataType, (IntegerType, LongType, StringType)):
                text = isinstance(field.dataType, StringType)
                value = F.col(f"`{field.name}`").cast("string").alias("value")
                cells.append(F.struct(F.lit(len(columns)).alias("place"), F.lit(text).alias("text"), value))
                columns.append((len(columns), name, field.name))
        if cells:
            parts.append(df.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*").dropna().distinct())
    values = functools.reduce(DataFrame.union, parts).groupBy("text", "value")
    sets = values.agg(F.sort_array(F.collect_set("place")).alias("places")).groupBy("places")
    # A task holds every distinct value of the rows that it reads.
    with small_tasks(parts[0].sparkSession):
        sets = staged(sets.agg(F.count(F.lit(1)).alias("n")), "column-sets")
    pairs = sets.select(F.explode("places").alias("place"), "places", "n").select("place", F.explode("places").alias("other"), "n")
    found = pairs.groupBy("place", "other").agg(F.sum("n").alias("found_values"))
    own = found.where("place = other").select("place", F.col("found_values").alias("distinct_values"))
    # There are only as many names as columns.
    names = sets.sparkSession.createDataFrame(columns, "place int, table_name string, column_name string")
    other = names.toDF("other", "other_table", "other_column")
    return found.where("place <> other").join(own, "place").join(names, "place").join(other, "other").select(
        "table_name", "column_name", "other_table", "other_column", "distinct_values", "found_values",
        (F.col("found_values") / F.col("distinct_values")).alias("share"),
    )


def joinable_columns(spark: SparkSession, warehouse: str, tables: Sequence[str] = JOINABLE_TABLES) -> DataFrame:
    """Which columns of the warehouse can be joined, by the values they share."""
    return shared_values({name: warehouse_table(spark, warehouse, name) for name in tables})
