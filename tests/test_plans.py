"""Physical plans: pruning and pushdown reach the scan, and no row-at-a-time Python runs."""

from __future__ import annotations

from tablekit.plans import facts, scores
from tests.conftest import plan_text


def test_flagship_reads_three_columns_with_the_date_bound_pushed(spark, sf001):
    plan = plan_text(facts.code_report_since_cutoff(spark, sf001))
    assert "ReadSchema: struct<date:date,colonne1:string,colonne2:double>" in plan
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2024-01-01)]" in plan
    assert "BatchEvalPython" not in plan


def test_projections_prune_columns(spark, sf001):
    plan = plan_text(facts.amount_magnitudes(spark, sf001))
    assert "ReadSchema: struct<row_id:bigint,colonne2:double>" in plan
    assert "WholeStageCodegen" in plan or "ColumnarToRow" in plan


def test_top_scores_do_not_sort_the_table(spark, sf001):
    plan = plan_text(scores.leaderboard(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_user_summary_aggregates_before_joining(spark, sf001):
    plan = plan_text(scores.summarise_users(spark, sf001))
    first_join = min(plan.find("Join"), plan.find("BroadcastHashJoin") if "BroadcastHashJoin" in plan else len(plan))
    assert "HashAggregate" in plan and plan.find("HashAggregate") > first_join


def test_left_join_with_a_hot_right_key_splits_into_inner_and_anti(spark, sf001):
    plan = plan_text(scores.attach_score_events(spark, sf001))
    assert "Union" in plan and "LeftAnti" in plan and "Inner" in plan
    assert "LeftOuter" not in plan


def test_split_left_join_shuffles_the_left_side_once(spark, sf001):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    previous = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        plan = plan_text(scores.attach_score_events(spark, sf001))
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    assert "ReusedExchange" in plan


def test_score_sort_refines_its_range_partitioning(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(scores.scores_by_value(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "rangepartitioning(score" in plan and "scored_at" in plan.split("rangepartitioning(score", 1)[1][:200]


def test_partitioned_save_writes_few_files_per_date(spark, sf001):
    import os

    from tablekit.plans import warehouse_catalog

    table = warehouse_catalog.partitioned_facts(spark, sf001)
    folders = {}
    for path in table.inputFiles():
        folder = os.path.dirname(path)
        folders[folder] = folders.get(folder, 0) + 1
    n_dates = table.select("date").distinct().count()
    assert len(folders) == n_dates
    assert max(folders.values()) <= 2
