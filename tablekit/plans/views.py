"""Jobs that register tables as temporary views and query them with SQL."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.catalog import register_view, sql_query
from tablekit.plans.facts import facts
from tablekit.plans.scores import scores
from tablekit.sources import read_parquet_as_view, table_names, table_path, warehouse_table

FACTS_VIEW = "facts_view"
SCORES_VIEW = "scores_view"
# Lowest score kept by the second registration of the scores view.
HIGH_SCORE = 500


def facts_from_parquet_view(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read ``daily_facts`` under view ``facts_view`` and return ``SELECT * FROM facts_view``."""
    read_parquet_as_view(spark, table_path(warehouse, "daily_facts"), FACTS_VIEW)
    return sql_query(spark, f"SELECT * FROM {FACTS_VIEW}")


LARGE_AMOUNTS_QUERY = f"SELECT row_id, colonne2 FROM {FACTS_VIEW} WHERE colonne2 > 100 LIMIT 10"


def large_amounts_over_view(spark: SparkSession, warehouse: str) -> DataFrame:
    """Ten ``(row_id, colonne2)`` rows with ``colonne2 > 100`` from view ``facts_view``."""
    register_view(facts(spark, warehouse), FACTS_VIEW)
    return sql_query(spark, LARGE_AMOUNTS_QUERY)


SCORE_COUNTS_QUERY = f"SELECT score, count(*) AS total FROM {SCORES_VIEW} GROUP BY score"
SCORE_COUNTS_SQL = "SELECT score, count(*) AS total FROM scores GROUP BY score"


def score_counts_over_view(spark: SparkSession, warehouse: str) -> DataFrame:
    """Score events per score value, counted by SQL over view ``scores_view``."""
    register_view(scores(spark, warehouse), SCORES_VIEW)
    return sql_query(spark, SCORE_COUNTS_QUERY)


HIGH_SCORES_SQL = "SELECT * FROM scores WHERE score >= 500"


def replaced_scores_view(spark: SparkSession, warehouse: str) -> DataFrame:
    """Register ``scores`` as ``scores_view``, replace it with the scores of at least 500,
    and return ``SELECT * FROM scores_view``: only the second registration is visible."""
    all_scores = scores(spark, warehouse)
    register_view(all_scores, SCORES_VIEW)
    register_view(all_scores.where(F.col("score") >= HIGH_SCORE), SCORES_VIEW)
    return sql_query(spark, f"SELECT * FROM {SCORES_VIEW}")


GREETING_QUERY = f"SELECT DISTINCT 'Hello from Spark!' AS message FROM {FACTS_VIEW}"
GREETING_SQL = "SELECT DISTINCT 'Hello from Spark!' AS message FROM daily_facts"


def greeting(spark: SparkSession, warehouse: str) -> DataFrame:
    """The connection smoke test: one row, ``message = 'Hello from Spark!'``, computed by SQL
    over every row of ``daily_facts``.

    ``DISTINCT`` returns the greeting once however many rows there are; the scan reads no
    column, only row counts, and partial aggregation leaves one row per task.
    """
    register_view(facts(spark, warehouse), FACTS_VIEW)
    return sql_query(spark, GREETING_QUERY)


CODES_BY_ROWS_SQL = """
SELECT colonne1, count(*) AS n_rows, count(DISTINCT date) AS n_dates
FROM daily_facts GROUP BY colonne1 ORDER BY n_rows DESC, colonne1
"""


def any_sql_over_warehouse(spark: SparkSession, warehouse: str, text: str = CODES_BY_ROWS_SQL) -> DataFrame:
    """Run any SQL ``text``, unchanged, with every table of the warehouse folder under its plain name.

    The tables that the text names are temporary views for the time of the call. A view of the same
    name that the session already has is left alone and used instead.
    """
    taken = {table.name.lower() for table in spark.catalog.listTables() if table.isTemporary}
    words = set(re.findall(r"\w+", text.lower()))
    own = []
    try:
        for name in table_names(spark, warehouse):
            if name.lower() not in taken and words.issuperset(re.findall(r"\w+", name.lower())):
                warehouse_table(spark, warehouse, name).createTempView(f"`{name}`")
                own.append(name)
        return spark.sql(text)
    finally:
        for name in own:
            spark.catalog.dropTempView(name)
