"""Temporary views and SQL text.

A view is a name for a lazy plan: registering it runs nothing, and SQL over it is planned
by Catalyst exactly like the equivalent DataFrame calls, so filters and projections written
in SQL still reach the scan under the view.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as session view ``name``, replacing any view of that name."""
    df.createOrReplaceTempView(name)
    return df


def sql_query(
    spark: SparkSession, text: str, args: dict[str, Any] | None = None, **frames: DataFrame
) -> DataFrame:
    """Run any Spark SQL query text and return its rows as a lazy DataFrame.

    ``args`` binds named parameters (``:name`` in the text) as literals, which keeps user
    values out of the SQL text itself. ``frames`` binds DataFrames to ``{name}``
    placeholders for this one statement, without leaving views in the session that could
    shadow catalog tables of the same name.
    """
    if args:
        return spark.sql(text, args=args, **frames)
    return spark.sql(text, **frames)
