"""Streaming jobs: final contents equal the batch result, across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from tablekit.plans.facts import code_report, extract_since
from tablekit.streaming import (
    latest_report,
    start_user_sessions,
    stream_code_report,
    stream_export_ingest,
    stream_extract_since,
    stream_scores_with_names,
)
from tablekit.streaming.common import StreamSource
from tablekit.streaming.csv_ingest import start_export_ingest, streamed_exports
from tablekit.streaming.sessions import active_half_hours, sessions_of
from tests.conftest import assert_same_multiset


def split_table(source: str, folder: str, parts: int) -> list[str]:
    """Cut a Parquet table into ``parts`` files in row order, as successive arrivals."""
    table = pq.read_table(source)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def arrive(paths, landing, upto):
    os.makedirs(landing, exist_ok=True)
    for p in paths[:upto]:
        target = os.path.join(landing, os.path.basename(p))
        if not os.path.exists(target):
            shutil.copy(p, target)


def test_extract_survives_a_restart(spark, sf01, scratch):
    parts = split_table(f"{sf01}/daily_facts.parquet", scratch, 4)
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    arrive(parts, landing, 2)
    stream_extract_since(spark, StreamSource(landing), out, ck, max_files_per_trigger=1)
    arrive(parts, landing, 4)
    final = stream_extract_since(spark, StreamSource(landing), out, ck, max_files_per_trigger=1)
    expected = extract_since(spark.read.parquet(f"{sf01}/daily_facts.parquet"))
    assert_same_multiset(final.collect(), expected.collect())


def test_report_survives_a_restart(spark, odd, scratch):
    parts = split_table(f"{odd}/daily_facts.parquet", scratch, 3)
    landing, reports, ck = f"{scratch}/landing", f"{scratch}/reports", f"{scratch}/ck"
    arrive(parts, landing, 1)
    partial = stream_code_report(spark, StreamSource(landing), reports, ck)
    assert partial.count() > 0
    arrive(parts, landing, 3)
    final = stream_code_report(spark, StreamSource(landing), reports, ck, max_files_per_trigger=1)
    expected = code_report(spark.read.parquet(f"{odd}/daily_facts.parquet"))
    assert_same_multiset(final.collect(), expected.collect())


def test_enrich_keeps_every_score_row(spark, odd, scratch):
    parts = split_table(f"{odd}/scores.parquet", scratch, 3)
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    users = spark.read.parquet(f"{odd}/users.parquet")
    arrive(parts, landing, 2)
    stream_scores_with_names(spark, StreamSource(landing), users, out, ck)
    arrive(parts, landing, 3)
    final = stream_scores_with_names(spark, StreamSource(landing), users, out, ck)
    scores = spark.read.parquet(f"{odd}/scores.parquet")
    expected = scores.join(users, scores.user_id == users.id, "left").select("user_id", "score", "scored_at", "name")
    assert_same_multiset(final.collect(), expected.collect())


def test_extract_from_a_folder_that_starts_empty(spark, sf001, scratch):
    facts_table = spark.read.parquet(f"{sf001}/daily_facts.parquet")
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    os.makedirs(landing)
    source = StreamSource(landing, schema=facts_table.schema)
    assert stream_extract_since(spark, source, out, ck).count() == 0
    shutil.copy(f"{sf001}/daily_facts.parquet", f"{landing}/daily_facts.parquet")
    final = stream_extract_since(spark, source, out, ck)
    assert_same_multiset(final.collect(), extract_since(facts_table).collect())


def test_a_repeated_batch_of_exports_is_loaded_once(spark, scratch):
    landing, output = f"{scratch}/landing", f"{scratch}/output"
    os.makedirs(landing)
    for name in ("a.csv", "b[1].csv"):
        with open(f"{landing}/{name}", "w", encoding="utf-8") as out:
            out.write("date,colonne1,colonne2,colonne3\n2024-01-01,R1,1,made up\n2024-01-01,R1,oops,\n")
    stream_export_ingest(spark, landing, output, f"{scratch}/first")
    # A new checkpoint gives the same batch again, as after a failure before its commit.
    valid, quarantine = stream_export_ingest(spark, landing, output, f"{scratch}/second")
    assert sorted(r.file_name for r in valid.collect()) == ["a.csv", "b[1].csv"]
    assert {(r.line_no, r.line, r.reason) for r in quarantine.collect()} == {(3, "2024-01-01,R1,oops,", "bad_number")}


def test_a_continuous_ingest_returns_its_query(spark, scratch):
    landing, output = f"{scratch}/landing", f"{scratch}/output"
    os.makedirs(landing)
    query = start_export_ingest(spark, landing, output, f"{scratch}/checkpoint", available_now=False)
    try:
        assert query.isActive
        with open(f"{landing}/a.csv", "w", encoding="utf-8") as out:
            out.write("date,colonne1,colonne2,colonne3\n2024-01-01,R1,1,made up\n")
        query.processAllAvailable()
        assert streamed_exports(spark, output)[0].count() == 1
    finally:
        query.stop()


def test_late_events_join_sessions_across_a_restart(spark, scratch):
    landing, out, checkpoint = f"{scratch}/landing", f"{scratch}/sessions", f"{scratch}/checkpoint"
    schema = "user_id long, ts timestamp_ntz"
    at = lambda *minutes: [(1, dt.datetime(2024, 1, 1, 23) + dt.timedelta(minutes=m)) for m in minutes]

    def arrived(*rows):
        spark.createDataFrame(list(rows), schema).coalesce(1).write.mode("append").parquet(landing)
        source = StreamSource(landing)
        start_user_sessions(spark, source, out, checkpoint, max_files_per_trigger=1).awaitTermination()
        table = latest_report(spark, out).orderBy("user_id", "session_start").collect()
        return [(r.user_id, r.session_start.minute, r.session_end.minute, r.n_events) for r in table]

    assert arrived(*at(0, 59, 89), (None, dt.datetime(2024, 1, 1)), (2, None)) == [(1, 0, 0, 1), (1, 59, 29, 2)]
    # The event in between arrives last: it is 30 minutes from one session and 29 from the other.
    assert arrived(*at(30, 30), (3, dt.datetime(2024, 1, 1))) == [(1, 0, 29, 5), (3, 0, 0, 1)]


def test_sessions_do_not_depend_on_arrival(spark, odd, scratch):
    events = spark.read.parquet(f"{odd}/events.parquet")
    whole = sessions_of(active_half_hours(events)).collect()
    landing = f"{scratch}/landing"
    events.orderBy("value").repartition(3).write.parquet(landing)
    source = StreamSource(landing)
    start_user_sessions(spark, source, f"{scratch}/out", f"{scratch}/checkpoint", max_files_per_trigger=1).awaitTermination()
    assert_same_multiset(latest_report(spark, f"{scratch}/out").collect(), whole)
    assert sum(r.n_events for r in whole) == events.where("user_id is not null and ts is not null").count()
