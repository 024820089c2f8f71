"""Settling claims one by one, each with the earliest offer that is left.

Taken in order, the claims of a key use up its offers in order. So it is enough to know how many
claims went unsettled before a claim: that many places behind the claim's own place stands its
offer. Both follow from counts, and neither claims nor offers of a key have to meet in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablekit.session import small_tasks, staged


def settle_in_order(
    rows: DataFrame, keys: Sequence[str], day: str, number: str, claims: str, block_bits: int = 20
) -> DataFrame:
    """Each claim of ``rows`` with the offer that settles it: ``keys``, ``claim`` and ``offer``.

    ``rows`` has one row per integer ``number``, and the boolean ``claims`` tells claims from offers.
    Claims are settled in order of ``day``, then ``number``. Each takes the first offer, in the same
    order, that has equal ``keys`` (NULL equals NULL), is not later than the claim's day and is not
    taken yet. ``claim`` and ``offer`` are structs of ``day`` and ``number``; ``offer`` is NULL for a
    claim that stays open. Rows without a day are left out.

    A key's rows are counted per day and block of ``2 ** block_bits`` numbers, so a task ranks no more
    rows than a block has. Only these counts are brought together by key.
    """
    cell = [*keys, day, "__block"]
    dealt = rows.where(F.col(day).isNotNull()).select(*keys, day, number, claims)
    dealt = dealt.withColumn("__block", F.shiftright(F.col(number).cast("long"), block_bits))

    counts = dealt.groupBy(cell).agg(F.count_if(F.col(claims)).alias("claimed"), F.count_if(~F.col(claims)).alias("offered"))
    by_key = Window.partitionBy(*keys)
    before = by_key.orderBy(day, "__block").rowsBetween(Window.unboundedPreceding, -1)
    by_day = by_key.orderBy(day).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counts = (
        counts.withColumn("claims_of_key", F.sum("claimed").over(by_key))
        .withColumn("claims_before", F.coalesce(F.sum("claimed").over(before), F.lit(0)))
        .withColumn("offers_before", F.coalesce(F.sum("offered").over(before), F.lit(0)))
        .withColumn("offers_so_far", F.sum("offered").over(by_day))
        .withColumn("short", F.col("claims_before") + F.col("claimed") - F.col("offers_so_far"))
        .withColumn("open_before", F.greatest(F.lit(0), F.max("short").over(before)))
        .where("claims_of_key > 0")  # offers that nobody claims need not be ranked
    )
    cells = counts.select(
        *(F.col(c).alias(f"__{n}") for n, c in enumerate(cell)), "claims_before", "offers_before", "offers_so_far", "open_before"
    )
    same_cell = [F.col(c).eqNullSafe(F.col(f"__{n}")) for n, c in enumerate(cell)]
    known = dealt.join(cells, same_cell)

    rank = F.row_number().over(Window.partitionBy(*cell, claims).orderBy(number))
    known = known.withColumn("__rank", rank)
    place = F.col("claims_before") + F.col("__rank")
    wanted = place - F.col("open_before")
    # An open claim gets a place of its own, where no offer stands.
    slot = F.when(~F.col(claims), F.col("offers_before") + F.col("__rank")).when(wanted <= F.col("offers_so_far"), wanted).otherwise(-place)
    row = F.struct(day, number)
    pairs = known.withColumn("__slot", slot).groupBy(*keys, "__slot").agg(
        F.max(F.when(F.col(claims), row)).alias("claim"), F.max(F.when(~F.col(claims), row)).alias("offer")
    )
    # A task sorts and groups the rows that it reads several times over.
    with small_tasks(rows.sparkSession):
        return staged(pairs.where(F.col("claim").isNotNull()).drop("__slot"), "settled-claims")
