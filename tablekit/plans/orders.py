"""Reports over orders and their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators import items_bought_together
from tablekit.sources import warehouse_table

PARTS_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT l_orderkey AS o, l_partkey AS p FROM lineitem WHERE l_partkey IS NOT NULL),
counts AS (SELECT p, count(*) AS n FROM held GROUP BY p),
pairs AS (
    SELECT a.p AS part_a, b.p AS part_b, count(*) AS orders_together
    FROM held a JOIN held b ON a.o = b.o AND a.p < b.p GROUP BY ALL HAVING count(*) >= 2
)
SELECT part_a, part_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       orders_together::DOUBLE * (SELECT count(DISTINCT o) FROM held) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN counts a ON a.p = part_a JOIN counts b ON b.p = part_b
"""


def parts_bought_together(spark: SparkSession, warehouse: str) -> DataFrame:
    """Pairs of parts that at least two orders contain, and how much more often than by chance."""
    pairs = items_bought_together(warehouse_table(spark, warehouse, "lineitem"), "l_orderkey", "l_partkey")
    return pairs.toDF("part_a", "part_b", "orders_together", "orders_a", "orders_b", "lift")


REVENUE_LEVELS_SQL = """
WITH lines AS (
    SELECT r_name AS region, n_name AS nation, year(o_orderdate) AS year, l_orderkey, o_custkey,
           l_extendedprice * (1 - l_discount) AS revenue
    FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey LEFT JOIN customer ON o_custkey = c_custkey
    LEFT JOIN nation ON c_nationkey = n_nationkey LEFT JOIN region ON n_regionkey = r_regionkey
)
SELECT CASE grouping(region, nation, year) WHEN 0 THEN 'year' WHEN 1 THEN 'nation' WHEN 3 THEN 'region' ELSE 'total' END,
       region, nation, year, count(DISTINCT l_orderkey), count(DISTINCT o_custkey), sum(revenue)
FROM lines GROUP BY ROLLUP (region, nation, year)
"""


def revenue_with_subtotals(spark: SparkSession, warehouse: str) -> DataFrame:
    """``level, region, nation, year, orders, customers, revenue`` with subtotals and a grand total.

    ``level`` says by what a row is grouped: ``year`` (region, nation and year), ``nation``,
    ``region`` or ``total``. A line whose order, customer, nation or region is unknown counts under
    NULL. A customer or order counts once in each row, so the counts of years don't add up.
    """
    lineitem, orders, customer, nation, region = (
        warehouse_table(spark, warehouse, name) for name in ("lineitem", "orders", "customer", "nation", "region")
    )
    places = customer.join(nation, F.col("c_nationkey") == F.col("n_nationkey"), "left").join(
        region, F.col("n_regionkey") == F.col("r_regionkey"), "left"
    )
    lines = lineitem.join(orders, F.col("l_orderkey") == F.col("o_orderkey"), "left").join(
        places, F.col("o_custkey") == F.col("c_custkey"), "left"
    )
    # One row per order first: its lines share everything but the revenue.
    keys = [F.col("r_name").alias("region"), F.col("n_name").alias("nation"), F.year("o_orderdate").alias("year")]
    revenue = F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("revenue")
    per_order = lines.groupBy(*keys, "l_orderkey", "o_custkey").agg(revenue)
    level = F.when(F.grouping_id() == 0, "year").when(F.grouping_id() == 1, "nation").when(F.grouping_id() == 3, "region")
    return per_order.rollup("region", "nation", "year").agg(
        level.otherwise("total").alias("level"),
        F.count("l_orderkey").alias("orders"),
        F.count_distinct("o_custkey").alias("customers"),
        F.sum("revenue").alias("revenue"),
    ).select("level", "region", "nation", "year", "orders", "customers", "revenue")
