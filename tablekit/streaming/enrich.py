"""Attach the user's name to each score event as events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablekit.operators import left_join
from tablekit.session import new_folder
from tablekit.sources import table_path, warehouse_table
from tablekit.streaming.common import StreamSource, read_parquet_stream, read_sink, run, start, table_stream_source


def stream_scores_with_names(
    spark: SparkSession,
    scores_source: StreamSource,
    users: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append each arriving score row with ``name`` from ``users`` to Parquet ``output``.

    A stream-static left join: every score row is kept, with a NULL name when its user id
    is NULL or unknown. Spark plans the join per micro-batch from the users table's checked
    size, broadcasting it when it is small and sort-merging otherwise.
    """
    events = read_parquet_stream(spark, scores_source, max_files_per_trigger)
    named = left_join(
        events.select("user_id", "score", "scored_at"), users.select("id", "name"), "user_id", "id"
    )
    writer = named.writeStream.format("parquet").outputMode("append")
    run(start(writer, checkpoint, available_now, output), available_now)
    return read_sink(spark, output, named.schema)


def streaming_scores_enrich(spark: SparkSession, warehouse: str) -> DataFrame:
    root = new_folder(spark, "stream-enrich")
    source = table_stream_source(spark, table_path(warehouse, "scores"))
    users = warehouse_table(spark, warehouse, "users")
    return stream_scores_with_names(spark, source, users, f"{root}/output", f"{root}/checkpoint")
