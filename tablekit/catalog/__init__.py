"""Catalog work: databases, saved tables, temporary views and SQL text."""

from tablekit.catalog.tables import (
    create_table_as_select,
    ensure_database,
    list_databases,
    list_tables,
    read_table,
    save_partitioned_table,
    save_table,
)
from tablekit.catalog.views import register_view, sql_query

__all__ = [
    "create_table_as_select",
    "ensure_database",
    "list_databases",
    "list_tables",
    "read_table",
    "register_view",
    "save_partitioned_table",
    "save_table",
    "sql_query",
]
