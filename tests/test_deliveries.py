"""Late files in streams, SQL given as plain text, normalised codes, and writers that keep order."""

from __future__ import annotations

import datetime as dt
import os
import time

from tablekit.plans import facts, scores, views
from tablekit.sinks import write_parquet
from tablekit.streaming.common import StreamSource, read_parquet_stream, start


def test_a_file_with_an_old_time_is_not_skipped(spark, tmp_path):
    landing, out, progress = (str(tmp_path / name) for name in ("in", "out", "progress"))
    for part in range(2):
        spark.range(part * 10, part * 10 + 10).coalesce(1).write.mode("append").parquet(landing)
        if part:  # the newer file looks ten days older than the first
            newest = max((f.path for f in os.scandir(landing) if f.name.startswith("part")), key=os.path.getmtime)
            os.utime(newest, (time.time() - 864000,) * 2)
        stream = read_parquet_stream(spark, StreamSource(landing))
        start(stream.writeStream.format("parquet"), progress, path=out).awaitTermination()
    assert spark.read.parquet(out).count() == 20


def test_any_sql_text_runs_unchanged(spark, sf001):
    pattern = "SELECT count(*) AS n FROM daily_facts WHERE colonne1 RLIKE '^R[0-9]{5}$'"
    assert views.any_sql_over_warehouse(spark, sf001, pattern).first().n > 0
    joined = "SELECT count(*) AS n FROM users JOIN scores ON id = user_id"
    assert views.any_sql_over_warehouse(spark, sf001, joined).first().n > 0
    assert not [t for t in spark.catalog.listTables() if t.isTemporary and t.name == "users"]


def test_sql_finds_every_table_of_the_folder(spark, odd):
    found = views.any_sql_over_warehouse(spark, odd, "SELECT count(*) AS n FROM documents JOIN `labels` USING (doc_id)")
    assert found.first().n > 0
    nested = "WITH late AS (SELECT * FROM Events WHERE event_type = 'error') SELECT count(*) AS n FROM late"
    assert views.any_sql_over_warehouse(spark, odd, nested).first().n > 0


def test_control_characters_are_part_of_a_code(spark, tmp_path):
    rows = [(dt.date(2024, 5, 1), code, 1.0) for code in ("r1", "\x1fr1", "\u2003R1\x85", "\u00dfx", "SSX")]
    spark.createDataFrame(rows, "date date, colonne1 string, colonne2 double").write.parquet(str(tmp_path / "daily_facts.parquet"))
    found = {r.colonne1: r.total for r in facts.normalised_code_report(spark, str(tmp_path)).collect()}
    assert found == {"r1": 2, "\x1fr1": 1, "ssx": 2}


def test_spellings_of_a_code_count_as_one(spark, tmp_path, sf001):
    day = dt.date(2024, 5, 1)
    rows = [(day, code, 1.0) for code in ("R1", " r1", "e\u0301", "\u00c9 ", "", "  ", None)]
    spark.createDataFrame(rows, "date date, colonne1 string, colonne2 double").write.parquet(str(tmp_path / "daily_facts.parquet"))
    found = {r.colonne1: r.total for r in facts.normalised_code_report(spark, str(tmp_path)).collect()}
    assert found == {"r1": 2, "\u00e9": 2, "": 2, None: 1}
    as_stored = facts.code_report_since_cutoff(spark, sf001).groupBy().sum("total").first()[0]
    assert facts.normalised_code_report(spark, sf001).groupBy().sum("total").first()[0] == as_stored


def test_a_sorted_table_is_written_in_order(spark, sf001, tmp_path):
    ordered = scores.users_by_creation(spark, sf001)
    write_parquet(ordered, str(tmp_path / "users"))
    parts = sorted(f.path for f in os.scandir(tmp_path / "users") if f.name.startswith("part"))
    written = [r.id for part in parts for r in spark.read.parquet(part).collect()]
    assert written == [r.id for r in ordered.collect()]
