"""Structured Streaming versions of the batch jobs.

Every query keeps its progress in a checkpoint folder, so stopping and restarting it with
the same folders resumes where it stopped: file sinks commit each micro-batch exactly once,
and published reports are versioned by batch. ``availableNow`` triggers process everything
that has arrived and stop, which is how a scheduled job catches up; a ``processingTime``
trigger keeps the query running instead.
"""

from tablekit.streaming.csv_ingest import start_export_ingest, stream_export_ingest
from tablekit.streaming.enrich import stream_scores_with_names
from tablekit.streaming.extract import stream_extract_since
from tablekit.streaming.report import latest_report, stream_code_report, stream_date_report, stream_report
from tablekit.streaming.sessions import start_user_sessions

__all__ = [
    "latest_report",
    "start_export_ingest",
    "start_user_sessions",
    "stream_code_report",
    "stream_date_report",
    "stream_export_ingest",
    "stream_extract_since",
    "stream_report",
    "stream_scores_with_names",
]
