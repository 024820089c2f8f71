"""Reports over the event table ``events``: ``event_id``, ``ts``, ``user_id``, ``event_type``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablekit.operators import last_earlier
from tablekit.sources import warehouse_table


def before_errors(events: DataFrame) -> DataFrame:
    """Each ``error`` event with what its user did directly before: ``previous_event_id``,
    ``previous_type`` and ``previous_ts``, NULL if there is nothing.

    Of several events at the same moment the one with the largest id counts.
    """
    rows = events.select("event_id", "user_id", "ts", "event_type")
    errors = rows.where("event_type = 'error'").select("event_id", "user_id", "ts")
    found = last_earlier(errors, rows, "user_id", "ts", ["event_id", "event_type"])
    return found.selectExpr(
        "event_id", "user_id", "ts",
        "earlier.event_id AS previous_event_id", "earlier.event_type AS previous_type", "earlier.ts AS previous_ts",
    )


BEFORE_ERRORS_SQL = """
WITH errors AS (SELECT row_number() OVER () AS n, event_id, user_id, ts FROM events WHERE event_type = 'error'),
ranked AS (
    SELECT n, p.event_id, p.event_type, p.ts, row_number() OVER (
        PARTITION BY n ORDER BY p.ts DESC, p.event_id DESC, p.event_type DESC NULLS LAST) AS place
    FROM errors e JOIN events p ON p.user_id = e.user_id AND p.ts < e.ts
)
SELECT e.event_id, e.user_id, e.ts, r.event_id, r.event_type, r.ts
FROM errors e LEFT JOIN ranked r ON r.n = e.n AND r.place = 1
"""


def events_before_errors(spark: SparkSession, warehouse: str) -> DataFrame:
    """What each user did directly before every error."""
    return before_errors(warehouse_table(spark, warehouse, "events"))
