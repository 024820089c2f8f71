"""Catalog jobs: databases, saved tables, CTAS and partition pruning."""

from __future__ import annotations

import pytest

from tablekit.catalog import create_table_as_select, list_tables
from tablekit.plans import warehouse_catalog as wc
from tablekit.plans.facts import extract_since
from tests.conftest import assert_same_multiset, plan_text


def test_databases_include_default_and_the_warehouse(spark, sf001):
    first = {r.namespace for r in wc.databases_after_saving_facts(spark, sf001).collect()}
    second = {r.namespace for r in wc.databases_after_saving_facts(spark, sf001).collect()}
    assert {"default", "warehouse_db"} <= first and first == second


def test_tables_of_the_database_exclude_temporary_views(spark, sf001):
    spark.range(1).createOrReplaceTempView("some_temp_view")
    rows = wc.tables_of_listing_database(spark, sf001).collect()
    again = wc.tables_of_listing_database(spark, sf001).collect()
    assert sorted((r.namespace, r.tableName, r.isTemporary) for r in rows) == [
        ("listing_db", "daily_facts", False),
        ("listing_db", "scores", False),
        ("listing_db", "users", False),
    ]
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))


def test_create_table_as_select_refuses_an_existing_table(spark, sf001):
    counts = wc.create_daily_counts(spark, sf001)
    with pytest.raises(Exception, match="(?i)already exists"):
        wc.create_daily_counts(spark, sf001)
    assert counts.groupBy().sum("total").first()[0] == spark.read.parquet(f"{sf001}/daily_facts.parquet").count()
    with pytest.raises(Exception, match="(?i)already exists"):
        create_table_as_select(spark, "warehouse_db.daily_counts", "SELECT 1 AS total")
    assert "daily_counts" in {r.tableName for r in list_tables(spark, "warehouse_db").collect()}
    spark.sql("DROP TABLE warehouse_db.daily_counts")


def test_bare_and_qualified_names_read_the_same_rows(spark, sf001):
    rows = wc.users_by_qualified_and_bare_name(spark, sf001).collect()
    assert_same_multiset(rows, spark.read.parquet(f"{sf001}/users.parquet").collect())
    assert spark.catalog.currentDatabase() == "default"


def test_date_filter_reads_only_matching_partitions(spark, sf001):
    table = wc.partitioned_facts(spark, sf001)
    assert table.columns == spark.read.parquet(f"{sf001}/daily_facts.parquet").columns
    since = wc.partitioned_facts_since(spark)
    plan = plan_text(since)
    assert "PartitionFilters" in plan and "2024-01-01" in plan
    expected = extract_since(spark.read.parquet(f"{sf001}/daily_facts.parquet"))
    assert_same_multiset(since.select(*expected.columns).collect(), expected.collect())
    partitions = {r.partition for r in spark.sql("SHOW PARTITIONS warehouse_db.daily_facts_by_date").collect()}
    assert "date=__HIVE_DEFAULT_PARTITION__" in partitions
