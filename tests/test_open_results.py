"""Jobs whose rows are partly open (random draws, limits, ties) checked by their laws."""

from __future__ import annotations

import datetime as dt
import math

import pyarrow.parquet as pq
import pytest

from tablekit.plans import facts, scores, sequences, views
from tablekit.sources import sequence


@pytest.fixture(scope="module")
def sf(sf01):
    return sf01


def _rows(path, table, columns=None):
    return pq.read_table(f"{path}/{table}.parquet", columns=columns).to_pylist()


def test_random_draws_are_uniform(spark, sf):
    rows = facts.random_draw_per_fact(spark, sf).collect()
    n = len(rows)
    assert n == len(_rows(sf, "daily_facts", ["row_id"]))
    r = [x.r for x in rows]
    assert all(0 <= v < 1 for v in r)
    assert abs(sum(r) / n - 0.5) <= 4 / math.sqrt(12 * n)
    assert abs(sum(v < 0.5 for v in r) / n - 0.5) <= 2 / math.sqrt(n)


def test_scalar_report_per_fact(spark, sf):
    rows = facts.facts_scalar_report(spark, sf).collect()
    source = {(r["row_id"], r["colonne2"]) for r in _rows(sf, "daily_facts", ["row_id", "colonne2"])}
    assert len(rows) == len(_rows(sf, "daily_facts", ["row_id"]))
    by_id = dict(source)
    for row in rows:
        assert row.id_str == str(row.row_id) and 0 <= row.random_val < 1
        x = by_id[row.row_id]
        if x is None:
            assert row.abs_diff is None
        elif math.isnan(x):
            assert math.isnan(row.abs_diff)
        else:
            assert row.abs_diff == abs(x - 50)


def test_sample_keeps_about_one_percent(spark, sf):
    n = len(_rows(sf, "daily_facts", ["row_id"]))
    kept = facts.sample_facts(spark, sf).collect()
    p = facts.SAMPLE_FRACTION
    assert abs(len(kept) - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1
    full = {tuple(r.values()) for r in _rows(sf, "daily_facts")}
    assert all(tuple(r) in full for r in kept)


def test_stamped_scores_share_one_instant(spark, sf):
    before = dt.datetime.now()
    rows = scores.stamped_scores(spark, sf).collect()
    after = dt.datetime.now()
    stamps = {r.stamped for r in rows}
    assert len(stamps) == 1 and None not in stamps
    (stamp,) = stamps
    assert before - dt.timedelta(seconds=1) <= stamp <= after + dt.timedelta(seconds=1)


def test_leaderboard_holds_the_largest_scores(spark, sf):
    rows = scores.leaderboard(spark, sf).collect()
    values = [r["score"] for r in _rows(sf, "scores", ["score"])]
    best = sorted((v for v in values if v is not None), reverse=True)[:100]
    best += [None] * (min(100, len(values)) - len(best))
    got = [r.score for r in rows]
    assert got == best


def test_sorts_are_ordered_with_nulls_last(spark, sf):
    users = [r.created_at for r in scores.users_by_creation(spark, sf).collect()]
    known = [u for u in users if u is not None]
    assert known == sorted(known) and users[len(known):] == [None] * (len(users) - len(known))
    score_rows = [r.score for r in scores.scores_by_value(spark, sf).collect()]
    known = [s for s in score_rows if s is not None]
    assert known == sorted(known, reverse=True) and all(s is None for s in score_rows[len(known):])


def test_limits_keep_unchanged_rows(spark, sf):
    all_scores = {tuple(r.values()) for r in _rows(sf, "scores")}
    preview = scores.preview_scores(spark, sf).collect()
    assert len(preview) == 5 and all(tuple(r) in all_scores for r in preview)
    n = len(_rows(sf, "daily_facts", ["row_id"]))
    ids = [r.id for r in sequences.sequence_preview(spark, sf).collect()]
    assert len(ids) == min(5, n) == len(set(ids)) and all(1 <= i <= n for i in ids)
    large = views.large_amounts_over_view(spark, sf).collect()
    qualifying = {(r["row_id"], r["colonne2"]) for r in _rows(sf, "daily_facts", ["row_id", "colonne2"])
                  if r["colonne2"] is not None and (math.isnan(r["colonne2"]) or r["colonne2"] > 100)}
    assert len(large) == min(10, len(qualifying))
    assert all((r.row_id, r.colonne2) in qualifying or math.isnan(r.colonne2) for r in large)


def test_sequence_as_long_as_the_facts(spark, sf):
    n = len(_rows(sf, "daily_facts", ["row_id"]))
    ids = sequences.facts_sequence(spark, sf)
    agg = ids.groupBy().agg({"id": "sum", "*": "count"}).first()
    assert agg["count(1)"] == n and agg["sum(id)"] == n * (n + 1) // 2


def test_powers_and_buckets_follow_the_example_tour(spark, sf):
    rows = sequences.powers_report(spark, sf).collect()
    assert [r.id for r in rows] == list(range(1, 21))
    assert sum(r.squared for r in rows) == 2870 and sum(r.cubed for r in rows) == 44100
    assert sum(r.is_even for r in rows) == 10
    buckets = sequences.bucket_statistics(sequence(spark, 1000)).collect()
    assert [tuple(b) for b in buckets] == [
        (0, 200, 201000, 1005.0, 10, 2000),
        (1, 200, 199400, 997.0, 2, 1992),
        (2, 200, 199800, 999.0, 4, 1994),
        (3, 200, 200200, 1001.0, 6, 1996),
        (4, 200, 200600, 1003.0, 8, 1998),
    ]
    n = len(_rows(sf, "daily_facts", ["row_id"]))
    report = sequences.bucket_stats_report(spark, sf).collect()
    assert sum(b["count"] for b in report) == n and sum(b.sum_value for b in report) == n * (n + 1)


def test_labelled_view_query(spark, sf):
    rows = sequences.items_view_query(spark, sf).collect()
    assert len(rows) == 10 == len({r.label for r in rows})
    assert all(r.value > 500 and r.value == 10 * int(r.label.removeprefix("item_")) for r in rows)


def test_scalar_functions_on_the_first_ten_ids(spark, sf):
    rows = sequences.scalar_functions_report(spark, sf).collect()
    assert [r.id for r in rows] == list(range(1, 11))
    assert [r.abs_diff for r in rows] == list(range(49, 39, -1))
    assert all(r.id_str == str(r.id) and 0 <= r.random_val < 1 for r in rows)


def test_greeting_is_one_row(spark, sf):
    assert [tuple(r) for r in views.greeting(spark, sf).collect()] == [("Hello from Spark!",)]


def test_bucket_order_puts_null_last(spark, odd):
    cats = [r.category for r in scores.score_bucket_stats(spark, odd).collect()]
    assert cats == sorted(c for c in cats if c is not None) + [None] * cats.count(None)


def test_ordered_reports_keep_their_order(spark, sf):
    from tests.conftest import assert_same_sequence, duck

    assert_same_sequence(facts.late_arrivals_per_date(spark, sf).collect(), duck(facts.LATE_ARRIVALS_SQL, sf))
    assert_same_sequence(scores.top_users_by_total_score(spark, sf).collect(), duck(scores.TOP_USERS_SQL, sf))
    assert_same_sequence(facts.date_report_since_cutoff(spark, sf).collect(), duck(facts.DATE_REPORT_SQL, sf))
    totals = [r.total for r in facts.code_report_since_cutoff(spark, sf).collect()]
    assert totals == sorted(totals, reverse=True)


def test_qualified_preview_rows_come_from_the_table(spark, sf):
    from tablekit.plans import warehouse_catalog

    rows = warehouse_catalog.preview_qualified_facts(spark, sf).collect()
    table = {tuple(r.values()) for r in _rows(sf, "daily_facts")}
    assert len(rows) == 10 and all(tuple(r) in table for r in rows)
    assert list(rows[0].asDict()) == ["row_id", "date", "colonne1", "colonne2", "colonne3", "loaded_at"]


def test_generated_users_join_generated_scores(spark):
    from pyspark.sql import functions as F

    from tablekit.functions import checked_multiply, prefixed

    users = sequence(spark, 10).select("id", prefixed("user_", F.col("id")).alias("name"), F.lit(None).cast("timestamp_ntz").alias("created_at"))
    score_rows = sequence(spark, 15).select(
        F.col("id").alias("user_id"), checked_multiply(F.col("id"), 10).alias("score"), F.lit(None).cast("timestamp_ntz").alias("scored_at")
    )
    rows = scores.users_with_score_events(users, score_rows).select("id", "name", "score").collect()
    assert len(rows) == 10 and all(r.score is not None for r in rows)
    assert sum(r.score for r in rows) == 550 and {r.name for r in rows} == {f"user_{i}" for i in range(1, 11)}


def test_labelled_items_over_a_hundred_ids(spark):
    from tablekit.catalog import register_view, sql_query

    register_view(sequences.labelled_items(sequence(spark, 100)), "items_100")
    rows = sql_query(spark, "SELECT label, value FROM items_100 WHERE value > 500 LIMIT 10").collect()
    assert len(rows) == 10
    assert all(51 <= int(r.label.removeprefix("item_")) <= 100 and r.value == 10 * int(r.label[5:]) for r in rows)
