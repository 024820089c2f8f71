"""Keep each user's sessions up to date while events arrive.

A session is a run of a user's events with at most :data:`GAP_MINUTES` between neighbours. Events
of one half hour always belong together, so the stream keeps only the first and last moment and the
number of events of each user's half hours. A late event changes its own half hour, however late it
is, and that may lengthen a session or join two. After each batch the half hours are put together
into sessions and published as a new version, as :mod:`tablekit.streaming.report` does.

What is kept and published grows with the half hours in which users are active, not with their
events. With very many users, start batches hours apart rather than seconds, and let Spark keep
state outside memory (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablekit.functions import half_hour
from tablekit.session import new_folder, new_run
from tablekit.sources import table_path
from tablekit.streaming.common import StreamSource, read_parquet_stream, run, start, table_stream_source
from tablekit.streaming.report import latest_report

#: The longest pause within a session. Half hours work as units only from 30 on.
GAP_MINUTES = 30


def active_half_hours(events: DataFrame) -> DataFrame:
    """``user_id, cell, first, last, n`` per user and half hour; works on streams too.

    Events without a user or a time are left out.
    """
    timed = events.where("user_id is not null and ts is not null").select("user_id", "ts", half_hour("ts").alias("cell"))
    return timed.groupBy("user_id", "cell").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("n")
    )


def sessions_of(half_hours: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """``user_id, session_start, session_end, n_events`` from :func:`active_half_hours`.

    A user has only as many half hours as time has passed, so one with very many events is no
    larger here than others.
    """
    if gap_minutes < 30:
        raise ValueError("a session's pause can't be shorter than half an hour")
    in_order = Window.partitionBy("user_id").orderBy("cell")
    pause = F.col("first") - F.lag("last").over(in_order)
    starts = F.when(pause <= F.expr(f"INTERVAL '{gap_minutes}' MINUTE"), 0).otherwise(1)
    numbered = half_hours.withColumn("starts", starts).withColumn("session", F.sum("starts").over(in_order))
    return numbered.groupBy("user_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("n_events")
    ).drop("session")


def start_user_sessions(
    spark: SparkSession,
    source: StreamSource,
    published: str,
    checkpoint: str,
    gap_minutes: int = GAP_MINUTES,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start publishing the sessions of the events in ``source``; return the running query.

    :func:`tablekit.streaming.latest_report` reads the newest version in ``published``.
    """
    events = read_parquet_stream(spark, source, max_files_per_trigger)

    def publish(half_hours: DataFrame, batch_id: int) -> None:
        sessions_of(half_hours, gap_minutes).write.parquet(new_run(published, f"epoch={batch_id}"))

    writer = active_half_hours(events).writeStream.outputMode("complete").foreachBatch(publish)
    return start(writer, checkpoint, available_now)


def streaming_user_sessions(spark: SparkSession, warehouse: str) -> DataFrame:
    """The sessions of all users, once every event has arrived."""
    root = new_folder(spark, "stream-sessions")
    source = table_stream_source(spark, table_path(warehouse, "events"))
    run(start_user_sessions(spark, source, f"{root}/sessions", f"{root}/checkpoint"))
    return latest_report(spark, f"{root}/sessions")


USER_SESSIONS_SQL = """
WITH timed AS (
    SELECT user_id, ts, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS pause
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, sum(CASE WHEN pause <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
        OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS session
    FROM timed
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_events
FROM numbered GROUP BY user_id, session
"""
