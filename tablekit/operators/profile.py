"""What each column of a table holds: rows, missing and distinct values, smallest and largest value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, MapType, StructType

from tablekit.session import small_tasks, staged


def _as_text(df: DataFrame, name: str) -> Column:
    column, kind = F.col(f"`{name}`"), df.schema[name].dataType
    if isinstance(kind, (DoubleType, FloatType)):
        column = column + F.lit(0.0).cast(kind)  # turns -0.0 into 0.0, which is the same value
    if isinstance(kind, (ArrayType, MapType, StructType)):
        column = F.to_json(column)
    return column.cast("string")


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name, total, missing, distinct_values, min_value, max_value``.

    The table is read once for all columns, and distinct values are counted exactly: tasks drop
    repeats before they send values on, and a frequent value costs no more than a rare one. NaN is a
    value above every number, and text is ordered by code point. The extremes are given as text that
    reads back as the same value, and are NULL if a column has none. Nested values are compared by
    their JSON text. An empty table has counts of 0.
    """
    cells = [F.struct(F.lit(i).alias("column"), _as_text(df, name).alias("value")) for i, name in enumerate(df.columns)]
    values = df.select(F.explode(F.array(*cells)).alias("cell")).groupBy("cell.column", "cell.value")
    values = values.agg(F.count(F.lit(1)).alias("n"))
    figures = []
    for i, field in enumerate(df.schema.fields):
        value = F.when(F.col("column") == i, F.col("value"))
        kind = "string" if isinstance(field.dataType, (ArrayType, MapType, StructType)) else field.dataType
        figures.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.coalesce(F.sum(F.when(F.col("column") == i, F.col("n"))), F.lit(0)).alias("total"),
                F.coalesce(F.sum(F.when((F.col("column") == i) & F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("missing"),
                F.count(value).alias("distinct_values"),
                F.min(value.cast(kind)).cast("string").alias("min_value"),
                F.max(value.cast(kind)).cast("string").alias("max_value"),
            )
        )
    rows = values.agg(F.array(*figures).alias("rows")).select(F.explode("rows").alias("row")).select("row.*")
    # A task holds every distinct value of the rows that it reads.
    with small_tasks(df.sparkSession):
        return staged(rows, "column-profile")
