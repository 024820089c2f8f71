"""Keep appending the facts dated on or after a cutoff to a Parquet folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablekit.operators import at_least_day
from tablekit.plans.facts import REPORT_CUTOFF
from tablekit.session import new_folder
from tablekit.sources import table_path
from tablekit.streaming.common import StreamSource, read_parquet_stream, read_sink, run, start, table_stream_source


def stream_extract_since(
    spark: SparkSession,
    source: StreamSource,
    output: str,
    checkpoint: str,
    cutoff: str = REPORT_CUTOFF,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append every arriving row dated on or after ``cutoff`` to Parquet folder ``output``.

    There is no watermark: a row loaded weeks after its date is kept like any other. The
    file sink records each committed batch in ``output``'s metadata log, and the checkpoint
    records the files already read, so a restart neither loses nor repeats a row. Returns
    the committed contents of ``output``.
    """
    rows = at_least_day(read_parquet_stream(spark, source, max_files_per_trigger), "date", cutoff)
    writer = rows.writeStream.format("parquet").outputMode("append")
    run(start(writer, checkpoint, available_now, output), available_now)
    return read_sink(spark, output, rows.schema)


def streaming_daily_extract(spark: SparkSession, warehouse: str) -> DataFrame:
    """Stream ``daily_facts`` into a new folder, keeping rows dated from 2024-01-01."""
    root = new_folder(spark, "stream-extract")
    source = table_stream_source(spark, table_path(warehouse, "daily_facts"))
    return stream_extract_since(spark, source, f"{root}/output", f"{root}/checkpoint")
