"""Validate and load CSV export files as they land in a folder.

A streaming query watches the landing folder and hands over the names of new files. Each
micro-batch reads its files as the batch ingest does, and writes their records and rejects to a
folder of its own. A batch that is repeated after a failure is recognised by its number, so every
file is loaded once. The file source remembers the names it has read, so a file landing again under
the same name is not loaded twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablekit.plans.csv_ingest import (
    REJECTED_COLUMNS,
    VALID_COLUMNS,
    ingest_export_lines,
    loaded_records,
    parse_export_lines,
    quarantined_lines,
)
from tablekit.session import finished_runs, new_run
from tablekit.sources.lines import literal_path, read_export_lines
from tablekit.streaming.common import run, start

# How long the source remembers a file name it has loaded.
REMEMBER_FILES_FOR = "36500d"
#: Files in one micro-batch; the driver gets their names.
BATCH_FILES = 10_000


def start_export_ingest(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int = BATCH_FILES,
) -> StreamingQuery:
    """Start the ingest of ``landing`` into ``output`` and return the running query."""
    names = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("maxFileAge", REMEMBER_FILES_FOR)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(landing)
        .select("path")
    )

    def load(batch: DataFrame, batch_id: int) -> None:
        name = f"batch={batch_id}"
        # Spark lists files twice that land together with one that has brackets in its name.
        files = sorted({literal_path(row["path"]) for row in batch.collect()})
        if files and name not in finished_runs(spark, output):
            ingest_export_lines(read_export_lines(spark, files), new_run(output, name))

    return start(names.writeStream.foreachBatch(load), checkpoint, available_now)


def streamed_exports(spark: SparkSession, output: str) -> tuple[DataFrame, DataFrame]:
    """The valid records and the quarantine that the ingest has loaded into ``output`` so far."""
    batches = list(finished_runs(spark, output).values())
    if not batches:
        nothing = parse_export_lines(spark.createDataFrame([], "file_name string, line_no bigint, line string"))
        return nothing.select(*VALID_COLUMNS), nothing.select(*REJECTED_COLUMNS)
    return loaded_records(spark, *batches), quarantined_lines(spark, *batches)


def stream_export_ingest(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int = BATCH_FILES,
) -> tuple[DataFrame, DataFrame]:
    """Load all files that have landed; return the valid records and the quarantine so far."""
    run(start_export_ingest(spark, landing, output, checkpoint, max_files_per_trigger=max_files_per_trigger))
    return streamed_exports(spark, output)
