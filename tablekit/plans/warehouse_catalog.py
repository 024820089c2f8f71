"""Jobs that save warehouse tables in the session catalog and query them by name.

The tables go to database ``warehouse_db``. It is created if absent; with Spark's in-memory
catalog, which forgets its tables when the application ends while their folders stay, a new
database gets a folder of its own under the shared root so that no later application finds
an earlier one's files in the way. With a persistent metastore the database's own location
is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablekit.catalog import (
    create_table_as_select,
    ensure_database,
    list_databases,
    list_tables,
    read_table,
    register_view,
    save_partitioned_table,
    save_table,
    sql_query,
)
from tablekit.operators import at_least_day
from tablekit.plans.facts import REPORT_CUTOFF, facts
from tablekit.plans.scores import scores, users
from tablekit.session import application_folder

DATABASE = "warehouse_db"
# The warehouse copies are refreshed on every run: an older copy of a table is replaced.
REFRESH = "overwrite"


def warehouse_database(spark: SparkSession, name: str = DATABASE) -> str:
    """Make sure database ``name`` exists and return its name."""
    location = None
    if spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "in-memory":
        location = f"{application_folder(spark, 'catalog')}/{name}.db"
    ensure_database(spark, name, location)
    return name


def databases_after_saving_facts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Save ``daily_facts`` as ``warehouse_db.daily_facts`` (replacing it), then list the
    catalog's databases."""
    db = warehouse_database(spark)
    save_table(facts(spark, warehouse), f"{db}.daily_facts", mode=REFRESH)
    return list_databases(spark)


SAVED_TABLES_SQL = """
SELECT 'listing_db' AS namespace, name AS tableName, false AS isTemporary
FROM (VALUES ('daily_facts'), ('users'), ('scores')) saved(name)
"""


LISTING_DATABASE = "listing_db"


def tables_of_listing_database(spark: SparkSession, warehouse: str) -> DataFrame:
    """Save ``daily_facts``, ``users`` and ``scores`` in a database of their own, and list it.

    The listing has every table of the database, also one that someone else put there.
    """
    warehouse_database(spark, LISTING_DATABASE)
    for name, table in (("daily_facts", facts), ("users", users), ("scores", scores)):
        save_table(table(spark, warehouse), f"{LISTING_DATABASE}.{name}", mode=REFRESH)
    return list_tables(spark, LISTING_DATABASE).where("not isTemporary")


DAILY_COUNTS_QUERY = "SELECT date, count(*) AS total FROM {source} GROUP BY date"


def create_daily_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """``CREATE TABLE listing_db.daily_counts AS SELECT date, count(*) ...``, read back.

    The statement fails if the table exists, and the existing table stays as it is.
    """
    db = warehouse_database(spark)
    register_view(facts(spark, warehouse), "daily_facts_source")
    return create_table_as_select(spark, f"{db}.daily_counts", DAILY_COUNTS_QUERY.format(source="daily_facts_source"))


def users_by_qualified_and_bare_name(spark: SparkSession, warehouse: str) -> DataFrame:
    """Save ``users`` as ``listing_db.users``; read it as ``warehouse_db.users`` and as
    ``users`` with ``warehouse_db`` current; return the rows, having checked both reads
    name the same table."""
    db = warehouse_database(spark)
    save_table(users(spark, warehouse), f"{db}.users", mode=REFRESH)
    qualified = read_table(spark, f"{db}.users")
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(db)
    try:
        bare = read_table(spark, "users")
        named = spark.catalog.getTable("users")
    finally:
        spark.catalog.setCurrentDatabase(previous)
    if named != spark.catalog.getTable(f"{db}.users"):
        raise RuntimeError("bare and qualified names resolved to different tables")
    return bare


def partitioned_facts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Save ``daily_facts`` as ``warehouse_db.daily_facts_by_date``, one partition per date."""
    db = warehouse_database(spark)
    return save_partitioned_table(facts(spark, warehouse), f"{db}.daily_facts_by_date", "date", mode=REFRESH)


def partitioned_facts_since(spark: SparkSession, cutoff: str = REPORT_CUTOFF) -> DataFrame:
    """Rows of the date-partitioned table from ``cutoff`` on; only those partitions are read."""
    return at_least_day(read_table(spark, f"{DATABASE}.daily_facts_by_date"), "date", cutoff)


PREVIEW_QUERY = f"SELECT * FROM {DATABASE}.daily_facts LIMIT 10"


def preview_qualified_facts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Ten rows of ``warehouse_db.daily_facts`` by SQL, all columns, saving the table first."""
    db = warehouse_database(spark)
    save_table(facts(spark, warehouse), f"{db}.daily_facts", mode=REFRESH)
    return sql_query(spark, PREVIEW_QUERY)
