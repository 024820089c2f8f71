"""Warehouse tables stored as ``<folder>/<name>.parquet``.

A warehouse folder holds one Parquet dataset (a file or a folder of part files) per table.
Reading through :func:`warehouse_table` keeps the read lazy, so Catalyst prunes columns and
pushes filters into the scan of whatever query is built on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablekit.session import file_system


def table_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}.parquet"


def warehouse_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """The table ``name`` of the warehouse folder, read lazily with its stored schema."""
    return spark.read.parquet(table_path(warehouse, name))


def table_names(spark: SparkSession, warehouse: str) -> list[str]:
    """The names of all tables in the warehouse folder."""
    fs, root = file_system(spark, warehouse)
    names = (status.getPath().getName() for status in fs.listStatus(root))
    return sorted(name.removesuffix(".parquet") for name in names if name.endswith(".parquet"))
