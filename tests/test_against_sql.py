"""Every job whose rows SQL can state returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import pytest

from tablekit.plans import events, exports, facts, orders, scores, sequences, views, warehouse_catalog
from tablekit.streaming import enrich, extract, report, sessions
from tests.conftest import assert_same_multiset, duck

CASES = [
    (facts.summarise_codes, facts.CODE_SUMMARY_SQL),
    (facts.count_facts_per_date, facts.COUNT_PER_DATE_SQL),
    (facts.minimum_amount_per_date, facts.MINIMUM_PER_DATE_SQL),
    (facts.date_report_since_cutoff, facts.DATE_REPORT_SQL),
    (facts.code_report_since_cutoff, facts.CODE_REPORT_SQL),
    (facts.daily_extract, facts.EXTRACT_SINCE_SQL),
    (facts.small_amounts, facts.SMALL_AMOUNTS_SQL),
    (facts.comment_code_date, facts.COMMENT_CODE_DATE_SQL),
    (facts.amount_magnitudes, facts.AMOUNT_MAGNITUDE_SQL),
    (facts.row_id_text, facts.ROW_ID_TEXT_SQL),
    (scores.total_score_per_user, scores.TOTAL_PER_USER_SQL),
    (scores.mean_score_per_user, scores.MEAN_PER_USER_SQL),
    (scores.max_score_per_user, scores.MAX_PER_USER_SQL),
    (scores.score_bucket_stats, scores.BUCKET_STATS_SQL),
    (scores.summarise_users, scores.USER_SUMMARY_SQL),
    (scores.double_scores_with_bonus, scores.DOUBLED_WITH_BONUS_SQL),
    (scores.users_with_user_id, scores.USER_ID_ALIAS_SQL),
    (scores.recent_scores, scores.RECENT_SCORES_SQL),
    (scores.user_id_parity, scores.USER_PARITY_SQL),
    (scores.attach_score_events, scores.USERS_WITH_SCORE_EVENTS_SQL),
    (scores.attach_scores, scores.USERS_WITH_SCORES_SQL),
    (scores.users_by_creation, scores.USERS_BY_CREATION_SQL),
    (scores.scores_by_value, scores.SCORES_BY_VALUE_SQL),
    (scores.squared_and_scaled_scores, scores.SQUARED_SCALED_SQL),
    (scores.score_distance, scores.DISTANCE_SQL),
    (scores.score_distance_bucket, scores.DISTANCE_BUCKET_SQL),
    (scores.user_labels, scores.USER_LABELS_SQL),
    (views.score_counts_over_view, views.SCORE_COUNTS_SQL),
    (views.replaced_scores_view, views.HIGH_SCORES_SQL),
    (views.greeting, views.GREETING_SQL),
    (views.facts_from_parquet_view, facts.ALL_FACTS_SQL),
    (exports.facts_to_parquet, facts.ALL_FACTS_SQL),
    (exports.facts_to_csv, facts.ALL_FACTS_SQL),
    (exports.users_through_client, scores.ALL_USERS_SQL),
    (exports.code_report_to_csv, facts.CODE_REPORT_SQL),
    (warehouse_catalog.users_by_qualified_and_bare_name, scores.ALL_USERS_SQL),
    (warehouse_catalog.partitioned_facts, facts.ALL_FACTS_SQL),
    (facts.amount_outliers, facts.OUTLIERS_SQL),
    (facts.codes_monthly_change, facts.MONTHLY_CHANGE_SQL),
    (scores.user_cohort_activity, scores.COHORT_ACTIVITY_SQL),
    (scores.user_score_history, scores.SCORE_HISTORY_SQL),
    (orders.revenue_with_subtotals, orders.REVENUE_LEVELS_SQL),
    (events.events_before_errors, events.BEFORE_ERRORS_SQL),
    (orders.parts_bought_together, orders.PARTS_TOGETHER_SQL),
    (facts.latest_deliveries, facts.LATEST_DELIVERIES_SQL),
    (extract.streaming_daily_extract, facts.EXTRACT_SINCE_SQL),
    (report.streaming_code_report, facts.CODE_REPORT_SQL),
    (report.streaming_date_report, facts.DATE_REPORT_SQL),
    (enrich.streaming_scores_enrich, scores.SCORES_WITH_NAMES_SQL),
    (sessions.streaming_user_sessions, sessions.USER_SESSIONS_SQL),
    (facts.late_arrivals_per_date, facts.LATE_ARRIVALS_SQL),
    (scores.top_users_by_total_score, scores.TOP_USERS_SQL),
    (views.any_sql_over_warehouse, views.CODES_BY_ROWS_SQL),
    (sequences.facts_sequence, sequences.FACTS_SEQUENCE_SQL),
    (sequences.powers_report, sequences.POWERS_SQL),
    (sequences.bucket_stats_report, sequences.BUCKET_STATISTICS_SQL),
    (warehouse_catalog.tables_of_listing_database, warehouse_catalog.SAVED_TABLES_SQL),
]


def _ids():
    return [job.__name__ for job, _ in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=_ids())
def test_matches_sql(spark, sf01, job, sql):
    actual = job(spark, sf01)
    expected = duck(sql, sf01)
    assert_same_multiset(actual.collect(), expected)


@pytest.mark.parametrize("job,sql", CASES, ids=_ids())
def test_matches_sql_on_odd_tables(spark, odd, job, sql):
    actual = job(spark, odd)
    assert_same_multiset(actual.collect(), duck(sql, odd))
