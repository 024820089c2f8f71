"""Sinks: Parquet and CSV folders on cluster storage, and fetching a result to the client."""

from tablekit.sinks.client import collect_to_client
from tablekit.sinks.files import read_csv_exact, write_csv, write_parquet, write_parquet_partitioned

__all__ = ["collect_to_client", "read_csv_exact", "write_csv", "write_parquet", "write_parquet_partitioned"]
