"""Pairs of items that occur together in several baskets.

An item in fewer baskets than asked for can't be part of such a pair, so it is left out before any
pair is built. Small baskets then give all their pairs. A basket may also hold a large share of all
items, and its pairs would be more than the rest of the work. Of large baskets, only the items that
several of them share give pairs; other pairs are only counted there if a small basket has them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.session import small_tasks, staged

#: Items from which a basket is large.
LARGE = 1000


def _pairs(items: DataFrame) -> DataFrame:
    """``item_a, item_b, n``: the baskets that have both items, the smaller one first."""
    other = items.select("basket", F.col("item").alias("item_b"))
    both = items.withColumnRenamed("item", "item_a").join(other, "basket").where("item_a < item_b")
    return both.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("n"))


def items_bought_together(df: DataFrame, basket: str, item: str, least: int = 2, large: int = LARGE) -> DataFrame:
    """``item_a, item_b, together, baskets_a, baskets_b, lift`` for pairs in ``least`` (two or more) baskets.

    A basket has an item or not, however often a row says so. ``lift`` compares ``together`` with
    what chance gives if items fell into baskets independently; it is above 1 for pairs that go
    together. Rows without an item or a basket are left out. ``large`` does not change the result.
    """
    if least < 2:
        raise ValueError("pairs that occur once are not looked for")
    # A task makes several pairs of each row that it reads.
    with small_tasks(df.sparkSession):
        return staged(_bought_together(df, basket, item, least, large), "items-together")


def _bought_together(df: DataFrame, basket: str, item: str, least: int, large: int) -> DataFrame:
    held = df.select(F.col(basket).alias("basket"), F.col(item).alias("item")).dropna().distinct()
    held = staged(held, "basket-items")
    baskets = held.select("basket").distinct().count()
    counts = staged(held.groupBy("item").agg(F.count(F.lit(1)).alias("baskets")).where(F.col("baskets") >= least), "item-baskets")
    kept = held.join(counts.select("item"), "item")
    sizes = kept.groupBy("basket").agg(F.count(F.lit(1)).alias("items"))
    many = staged(sizes.where(F.col("items") > large).select("basket"), "large-baskets")
    big = kept.join(many, "basket")
    pairs = _pairs(kept.join(many, "basket", "left_anti"))
    if not many.isEmpty():
        big = staged(big, "large-basket-items")
        shared = big.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).select("item")
        seen = staged(pairs, "small-basket-pairs")
        ends = big.select("basket", F.col("item").alias("item_a")), big.select("basket", F.col("item").alias("item_b"))
        also = seen.select("item_a", "item_b").join(ends[0], "item_a").join(ends[1], ["basket", "item_b"])
        also = also.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("n"))
        only = _pairs(big.join(shared, "item")).join(seen, ["item_a", "item_b"], "left_anti")
        pairs = seen.unionByName(also).groupBy("item_a", "item_b").agg(F.sum("n").alias("n")).unionByName(only)
    named = pairs.where(F.col("n") >= least)
    for end in ("a", "b"):
        named = named.join(counts.select(F.col("item").alias(f"item_{end}"), F.col("baskets").alias(f"baskets_{end}")), f"item_{end}")
    chance = F.col("baskets_a").cast("double") * F.col("baskets_b")
    lift = F.col("n").cast("double") * baskets / chance
    return named.select("item_a", "item_b", F.col("n").alias("together"), "baskets_a", "baskets_b", lift.alias("lift"))
