"""Jobs that write tables to new folders on cluster storage and read them back.

Each run writes to a fresh folder under the shared root (:mod:`tablekit.session`), so a job
never replaces earlier output; the result is the folder read back, which proves the files
hold the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablekit.plans.facts import code_report, facts
from tablekit.plans.scores import users
from tablekit.session import new_folder
from tablekit.sinks import collect_to_client, read_csv_exact, write_csv, write_parquet


def export_parquet(df: DataFrame, folder: str, mode: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet into ``folder`` and return the folder read back."""
    write_parquet(df, folder, mode)
    return df.sparkSession.read.parquet(folder)


def export_csv(df: DataFrame, folder: str, mode: str | None = None) -> DataFrame:
    """Write ``df`` as CSV with headers into ``folder`` and read it back with ``df``'s schema."""
    write_csv(df, folder, mode)
    return read_csv_exact(df.sparkSession, folder, df.schema)


def facts_to_parquet(spark: SparkSession, warehouse: str) -> DataFrame:
    return export_parquet(facts(spark, warehouse), new_folder(spark, "facts-parquet"))


def facts_to_csv(spark: SparkSession, warehouse: str) -> DataFrame:
    return export_csv(facts(spark, warehouse), new_folder(spark, "facts-csv"))


def code_report_to_csv(spark: SparkSession, warehouse: str) -> DataFrame:
    """The per-code report written as CSV and read back with the report's schema."""
    return export_csv(code_report(facts(spark, warehouse)), new_folder(spark, "code-report-csv"))


def users_through_client(spark: SparkSession, warehouse: str) -> DataFrame:
    """Fetch every user row to the client and return a table built from the fetched rows."""
    _, fetched = collect_to_client(users(spark, warehouse))
    return fetched
