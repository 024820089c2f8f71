"""Shared pieces of the streaming jobs: sources over warehouse tables and triggers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tablekit.session import file_system


@dataclass(frozen=True)
class StreamSource:
    """A folder watched for new files, optionally limited to file names matching ``glob``.

    Without a ``schema`` the stream takes the schema of the files present when it starts,
    so a folder that starts empty needs one.
    """

    folder: str
    glob: str | None = None
    schema: StructType | None = None


#: Bytes of files in one micro-batch, so that a long history is read in steps that can resume.
BATCH_BYTES = 64 << 30


def table_stream_source(spark: SparkSession, path: str) -> StreamSource:
    """Watch a Parquet dataset: its folder, or, for a single file, its parent folder limited
    to that file name."""
    fs, hadoop_path = file_system(spark, path)
    if fs.getFileStatus(hadoop_path).isDirectory():
        return StreamSource(path)
    parent, _, name = path.rstrip("/").rpartition("/")
    return StreamSource(parent or "/", name)


def read_parquet_stream(
    spark: SparkSession, source: StreamSource, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The files of ``source`` as a stream of rows, in file order, with their stored schema."""
    batch = spark.read
    # By default a file much older than the newest one is skipped, as after a copy that keeps times.
    stream = spark.readStream.option("maxFileAge", "36500d")
    if source.glob:
        batch = batch.option("pathGlobFilter", source.glob)
        stream = stream.option("pathGlobFilter", source.glob)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        stream = stream.option("maxBytesPerTrigger", BATCH_BYTES)
    schema = source.schema or batch.parquet(source.folder).schema
    return stream.schema(schema).parquet(source.folder)


def start(writer: DataStreamWriter, checkpoint: str, available_now: bool = True, path: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path) if path else writer.start()


def run(query: StreamingQuery, available_now: bool = True, timeout_seconds: float | None = None) -> StreamingQuery:
    """Wait for an ``availableNow`` query to catch up and stop; raise its error if it failed."""
    if available_now:
        query.awaitTermination(timeout_seconds) if timeout_seconds else query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query


def read_sink(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The committed contents of a file sink, or no rows if no batch has committed yet."""
    fs, hadoop_path = file_system(spark, path)
    if not fs.exists(hadoop_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
