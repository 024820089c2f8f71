"""Parquet and CSV datasets read under a temporary view name.

Both readers register (or replace) a session view and return the lazy ``DataFrame``. Nothing
is cached, so a view always reflects the files as they are when a query runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablekit.catalog.views import register_view


def read_parquet_as_view(spark: SparkSession, path: str, view: str) -> DataFrame:
    """Read Parquet at ``path`` and register it as temporary view ``view``."""
    df = spark.read.parquet(path)
    register_view(df, view)
    return df


def read_csv_as_view(
    spark: SparkSession,
    path: str,
    view: str,
    schema: StructType | str | None = None,
    header: bool = True,
    **options: str,
) -> DataFrame:
    """Read CSV files under ``path`` and register them as temporary view ``view``.

    Fields split on commas outside double quotes and a doubled quote inside quotes stands for
    one quote; outer spaces of unquoted values are kept, and an empty field is NULL. Each
    line is a record of its own, so files stay splittable. Without a schema, types are
    inferred from the data, which costs one extra pass over the files; give a schema on large
    inputs. Every file's first line is its header.
    """
    reader = (
        spark.read.option("header", header)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .options(**options)
    )
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    df = reader.csv(path)
    register_view(df, view)
    return df
