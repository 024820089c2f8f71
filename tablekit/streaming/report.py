"""Keep the per-code (or per-date) report since a cutoff up to date while fact rows arrive.

The stateful part is :func:`tablekit.operators.value_partials`: per key and value scale,
counts and exact limb sums, kept in the state store across micro-batches with no time
window, because late rows count however late they are. After each batch the complete state
is finished into the report and published as a new folder ``epoch=<batch>/run=<token>``;
readers take the highest epoch. A batch replayed after a restart publishes the same report
again under a new token, and nothing is overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators import at_least_day, finish_value_partials, value_partials
from tablekit.plans.facts import REPORT_CUTOFF
from tablekit.session import finished_runs, new_folder, new_run
from tablekit.sources import table_path
from tablekit.streaming.common import StreamSource, read_parquet_stream, run, start, table_stream_source


def _finish(partials: DataFrame, key: str) -> DataFrame:
    summary = finish_value_partials(partials, [key])
    return summary.select(key, F.col("n_rows").alias("total"), F.col("mean_value").alias("moyenne"))


def latest_report(spark: SparkSession, reports: str) -> DataFrame:
    """The most recently published report under folder ``reports``.

    Only folder names are listed to find the newest committed version, and only that
    version is read. A run that publishes reads its own last version without listing.
    """
    versions = {int(name.removeprefix("epoch=")): path for name, path in finished_runs(spark, reports).items()}
    if not versions:
        raise FileNotFoundError(f"no report has been published under {reports}")
    return spark.read.parquet(versions[max(versions)])


def stream_report(
    spark: SparkSession,
    source: StreamSource,
    reports: str,
    checkpoint: str,
    key: str = "colonne1",
    cutoff: str = REPORT_CUTOFF,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the streaming report per ``key`` over ``source``; return the latest published report.

    ``key, total, moyenne``: rows dated from ``cutoff`` on, counted per key with the exact
    mean of ``colonne2``.
    """
    rows = at_least_day(read_parquet_stream(spark, source, max_files_per_trigger), "date", cutoff)
    partials = value_partials(rows.select(key, "colonne2"), [key], "colonne2")
    published: list[str] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        folder = new_run(reports, f"epoch={batch_id}")
        # The state table is small (keys x value scales). Partitioning it by key over the
        # cluster's cores lets the finishing aggregation reuse that partitioning instead of
        # shuffling again into spark.sql.shuffle.partitions pieces.
        by_key = batch.repartition(spark.sparkContext.defaultParallelism, key)
        _finish(by_key, key).write.mode("errorifexists").parquet(folder)
        published.append(folder)

    writer = partials.writeStream.outputMode("complete").foreachBatch(publish)
    run(start(writer, checkpoint, available_now), available_now)
    if available_now and published:
        # This run published the newest report itself; no listing is needed.
        return spark.read.parquet(published[-1])
    return latest_report(spark, reports)


def stream_code_report(spark: SparkSession, source: StreamSource, reports: str, checkpoint: str, **options) -> DataFrame:
    """The per-code report as a stream: ``colonne1, total, moyenne``, largest total first."""
    report = stream_report(spark, source, reports, checkpoint, key="colonne1", **options)
    return report.orderBy(F.col("total").desc())


def stream_date_report(spark: SparkSession, source: StreamSource, reports: str, checkpoint: str, **options) -> DataFrame:
    """The per-date report as a stream: ``date, total, moyenne``, in date order."""
    return stream_report(spark, source, reports, checkpoint, key="date", **options).orderBy("date")


def streaming_code_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Stream ``daily_facts`` through the per-code report from 2024-01-01."""
    root = new_folder(spark, "stream-report")
    source = table_stream_source(spark, table_path(warehouse, "daily_facts"))
    return stream_code_report(spark, source, f"{root}/reports", f"{root}/checkpoint")


def streaming_date_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Stream ``daily_facts`` through the per-date report from 2024-01-01."""
    root = new_folder(spark, "stream-date-report")
    source = table_stream_source(spark, table_path(warehouse, "daily_facts"))
    return stream_date_report(spark, source, f"{root}/reports", f"{root}/checkpoint")
