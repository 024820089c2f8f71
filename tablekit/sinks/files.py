"""Parquet and CSV writers.

Both write a folder of part files, one per task, so writing scales with the cluster. A folder
that already exists is an error unless the caller names a mode (``overwrite``, ``append``
or ``ignore``); nothing is replaced by accident.

CSV is written so that reading it back with the table's schema gives every value again:

- quotes are escaped by doubling them, as RFC 4180 does, so text holding ``\\"`` survives;
- outer spaces are kept (Spark's writer trims them by default);
- NULL is an unquoted empty field and the empty string is ``""``, and the reader maps only
  the unquoted empty field to NULL (:data:`NULL_MARK`);
- timestamps keep microseconds (the default pattern keeps milliseconds);
- text with line breaks is quoted, so the reader parses records across lines
  (``multiLine``). Every part file is then read by one task, so a file gets no more than
  :data:`ROWS_PER_FILE` rows, however many a task writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Stands in for an unquoted empty field while reading, so that only that field becomes NULL.
# A text value equal to this mark would also read as NULL.
NULL_MARK = "\u0000<null>\u0000"

# At a few hundred bytes a row, files of some tens of megabytes.
ROWS_PER_FILE = 100_000

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}


def write_parquet(df: DataFrame, path: str, mode: str | None = None) -> None:
    """Write ``df`` as Parquet into folder ``path``; an existing folder is an error without a mode."""
    df.write.mode(mode or "errorifexists").parquet(path)


def write_parquet_partitioned(df: DataFrame, path: str, column: str, mode: str | None = None) -> None:
    """Write ``df`` as Parquet into ``path`` with one sub-folder per value of ``column``."""
    df.write.mode(mode or "errorifexists").partitionBy(column).parquet(path)


def write_csv(df: DataFrame, path: str, mode: str | None = None) -> None:
    """Write ``df`` as CSV with a header line in each part file; see the module notes."""
    df.write.mode(mode or "errorifexists").options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv_exact(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a folder written by :func:`write_csv` back with its schema."""
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("nullValue", NULL_MARK)
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )
