"""Sources: generated sequences, warehouse tables, Parquet and CSV files."""

from tablekit.sources.files import read_csv_as_view, read_parquet_as_view
from tablekit.sources.sequence import sequence, sequence_like
from tablekit.sources.warehouse import table_names, table_path, warehouse_table

__all__ = [
    "read_csv_as_view",
    "read_parquet_as_view",
    "sequence",
    "sequence_like",
    "table_names",
    "table_path",
    "warehouse_table",
]
