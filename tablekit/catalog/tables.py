"""Databases and saved tables in the session catalog.

Identifiers are quoted with back-ticks wherever they are spliced into SQL, so names with
dots or spaces cannot change a statement's meaning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F



def quote_identifier(name: str) -> str:
    """``a.b`` becomes ```a`.`b```; back-ticks inside a part are doubled."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create database ``name`` unless it exists. ``location`` applies only to a new one."""
    statement = f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)}"
    if location:
        statement += " LOCATION '" + location.replace("\\", "\\\\").replace("'", "\\'") + "'"
    spark.sql(statement)


def save_table(df: DataFrame, name: str, mode: str = "errorifexists", fmt: str = "parquet") -> DataFrame:
    """Save ``df`` as catalog table ``name`` (``db.table`` or bare) and return a read of it.

    An existing table is an error unless the caller names a mode: ``overwrite`` replaces an
    older copy, the usual way a nightly load refreshes its target.
    """
    df.write.mode(mode).format(fmt).saveAsTable(name)
    return df.sparkSession.table(name)


def save_partitioned_table(
    df: DataFrame, name: str, partition_by: str, mode: str = "errorifexists", fmt: str = "parquet"
) -> DataFrame:
    """Save ``df`` as a catalog table with one partition per value of ``partition_by``.

    As with :func:`save_table`, an existing table is replaced only with ``mode="overwrite"``.

    Rows are rebalanced on the partition column before the write: with adaptive execution
    on, Spark splits values that hold too many rows and merges small ones, so each partition
    folder gets a few well-sized files instead of one file per task, and a hot value is spread
    over several tasks instead of landing on one. NULL values go to Spark's default
    partition. A filter on the column then reads only the folders that can match.
    """
    balanced = df.hint("rebalance", partition_by)
    balanced.write.mode(mode).format(fmt).partitionBy(partition_by).saveAsTable(name)
    # A partitioned table lists its partition column last; read it back in the input's order.
    return df.sparkSession.table(name).select(*df.columns)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table by bare or database-qualified name."""
    return spark.table(name)


def create_table_as_select(spark: SparkSession, name: str, query: str, fmt: str = "parquet") -> DataFrame:
    """Create table ``name`` from SQL ``query`` in one statement, then read it back.

    ``CREATE TABLE ... AS SELECT`` fails when the table already exists; it never replaces it.
    """
    spark.sql(f"CREATE TABLE {quote_identifier(name)} USING {fmt} AS {query}")
    return spark.table(name)


def list_databases(spark: SparkSession) -> DataFrame:
    """The catalog's namespaces, one row each, in column ``namespace``."""
    return spark.sql("SHOW DATABASES").select(F.col("namespace"))


def list_tables(spark: SparkSession, database: str, names: Sequence[str] | None = None) -> DataFrame:
    """The tables of ``database``: ``namespace``, ``tableName``, ``isTemporary``.

    ``names`` limits the listing to those table names (``SHOW TABLES ... LIKE 'a|b'``).
    ``SHOW TABLES`` also lists the session's temporary views; they belong to no database,
    so they are left out.
    """
    statement = f"SHOW TABLES IN {quote_identifier(database)}"
    if names:
        statement += " LIKE '" + "|".join(n.replace("'", "") for n in names) + "'"
    shown = spark.sql(statement)
    return shown.where(~F.col("isTemporary")).select("namespace", "tableName", "isTemporary")
