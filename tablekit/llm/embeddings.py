"""Near-duplicate embeddings: sign hashing in several tables, exact cosines, components.

The signs of a vector's products with random hyperplanes agree for most planes when two vectors
point almost the same way. Vectors with equal signs in some table are compared exactly. Equal
vectors are merged into one before hashing, and a bucket of any size is cut into blocks that are
compared two by two, so no task holds more than two blocks and no list of pairs is written.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.common import connected_components, staged
from tablekit.sources import warehouse_table


def hashing_plan(vectors: int, threshold: float, bucket: int = 200, missed: float = 0.01) -> tuple[int, int]:
    """Sign bits per table and the number of tables.

    The bits keep buckets near ``bucket`` vectors; the tables bring the chance that a pair right
    at the threshold is missed in all of them below ``missed``.
    """
    bits = max(3, math.ceil(math.log2(max(vectors, 1) / bucket))) if vectors > bucket else 3
    together = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(missed) / math.log(1 - together))


def signatures(vectors: np.ndarray, bits: int, tables: int, seed: int) -> np.ndarray:
    """One integer of sign bits per vector and table."""
    planes = np.random.default_rng(seed).normal(size=(vectors.shape[1], tables * bits))
    signs = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return signs @ (1 << np.arange(bits, dtype=np.int64))


def linked_in_block(vectors: np.ndarray, signs: np.ndarray, table: int, sides: np.ndarray | None, threshold: float):
    """Index pairs with a cosine of at least ``threshold`` that no earlier table brings together.

    ``sides`` tells the two blocks apart, of which only pairs across count; None is one block.
    """
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    firsts, seconds = [], []
    for start in range(0, len(unit), 500):
        near = unit[start : start + 500] @ unit.T >= threshold
        first, second = np.nonzero(near)
        first += start
        keep = first < second
        if sides is not None:
            keep &= sides[first] != sides[second]
        first, second = first[keep], second[keep]
        new = ~(signs[first, :table] == signs[second, :table]).any(axis=1)
        firsts.append(first[new])
        seconds.append(second[new])
    return np.concatenate(firsts), np.concatenate(seconds)


def local_roots(size: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The smallest index that each index reaches through the given pairs."""
    root = np.arange(size)
    while len(first):
        before = root.copy()
        np.minimum.at(root, first, before[second])
        np.minimum.at(root, second, root[first])
        root = root[root]
        if (root == before).all():
            break
    return root


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.95, block: int = 2000, seed: int = 11
) -> DataFrame:
    """Links and components of the rows of ``vectors`` (``vec_id, embedding``) by cosine.

    Returns ``vec_id, n_links, component_id, kept``: the number of other vectors found with a
    cosine of at least ``threshold``, the smallest id reachable through links, and whether that
    is the row's own. Vectors that are NULL, zero, or hold NULL or non-finite parts link with
    nothing. Vectors of different lengths are never compared.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    usable = rows.where(f"embedding is not null and {finite} and exists(embedding, x -> x <> 0)")
    known = usable.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    known = staged(known, "distinct-vectors")
    bits, tables = hashing_plan(known.count(), threshold)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_length: dict[int, list[int]] = {}
            lists = batch.column("embedding")
            for at, length in enumerate(lists.value_lengths().to_pylist()):
                by_length.setdefault(length, []).append(at)
            for length, places in by_length.items():
                own = batch.take(pa.array(places))
                values = own.column("embedding").flatten().to_numpy().reshape(-1, length)
                signs = signatures(values, bits, tables, seed)
                for table in range(tables):
                    yield pa.RecordBatch.from_pydict(
                        {
                            "table": pa.array(np.full(len(places), table, np.int32)),
                            "length": pa.array(np.full(len(places), length, np.int32)),
                            "bucket": pa.array(signs[:, table]),
                            "id": own.column("id"),
                            "copies": own.column("copies"),
                            "embedding": own.column("embedding"),
                        }
                    )

    key = ["table", "length", "bucket"]
    schema = "table int, length int, bucket long, id long, copies long, embedding array<double>"
    dealt = known.mapInArrow(deal, schema)
    # Buckets over one block are cut by a hash of the id, and each block meets each other one.
    sizes = dealt.drop("embedding").groupBy(*key).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    cut = dealt.join(sizes.where("blocks > 1"), key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    cut = cut.withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    meetings = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    meetings = meetings.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        values = np.stack(group["embedding"].to_numpy())
        table, ids, copies = int(group["table"].iloc[0]), group["id"].to_numpy(), group["copies"].to_numpy()
        sides = None if group["low"].iloc[0] == group["high"].iloc[0] else group["own"].to_numpy()
        signs = signatures(values, bits, tables, seed)
        first, second = linked_in_block(values, signs, table, sides, threshold)
        links = np.bincount(first, copies[second], len(ids)) + np.bincount(second, copies[first], len(ids))
        root = local_roots(len(ids), first, second)
        found = links > 0
        return pd.DataFrame({"id": ids[found], "root": ids[root[found]], "links": links[found].astype(np.int64)})

    found = meetings.groupBy(*key, "low", "high").applyInPandas(compare, "id long, root long, links long")
    found = staged(found, "vector-links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("id").alias("src"), F.col("root").alias("dst")))
    classes = known.join(counts, "id", "left").join(components, "id", "left")
    classes = classes.select(
        "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
    usable_rows = usable.join(classes, "embedding").select("vec_id", "n_links", "component_id")
    alone = rows.join(usable_rows.select("vec_id"), "vec_id", "left_anti").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return usable_rows.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_embeddings(spark: SparkSession, warehouse: str) -> DataFrame:
    """Near duplicates among all embeddings at a cosine of 0.95."""
    return near_duplicate_vectors(warehouse_table(spark, warehouse, "embeddings"))
