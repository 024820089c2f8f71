"""Helpers that the corpus operators share: Arrow tasks, staged tables, components."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablekit.session import staged


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file; ``folder`` defaults to the variable TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of vocabulary files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def arrow_schema(df: DataFrame, schema: str | StructType) -> pa.Schema:
    """The Arrow schema of a Spark schema, also one given as text."""
    from pyspark.sql.pandas.types import to_arrow_type

    fields = df.sparkSession.createDataFrame([], schema).schema.fields
    return pa.schema([(field.name, to_arrow_type(field.dataType)) for field in fields])


def map_batches(
    df: DataFrame, schema: str, work: Callable[[dict[str, list]], dict[str, list]], rows: int = 2000
) -> DataFrame:
    """Apply ``work`` to at most ``rows`` rows at a time, as lists by column name.

    Batches are cut so that the Python copies of long texts stay small beside the batch.
    """
    arrow = arrow_schema(df, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                yield pa.RecordBatch.from_pydict(work(batch.slice(start, rows).to_pydict()), schema=arrow)

    return df.mapInArrow(run, schema)


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """The smallest id that each id of ``edges`` (src, dst) reaches, as ``(id, component_id)``.

    Alternating large-star and small-star rounds replace each link by links to the smallest
    neighbour until nothing changes; the number of links never grows, and the number of rounds
    grows with the logarithm of the longest chain. Each round is written to the shared folder.
    """
    links = edges.where("src <> dst").select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    )
    links = staged(links.distinct(), "component-links")
    before = None
    for _ in range(max_rounds):
        # Large star: every larger neighbour of a node links to the node's smallest neighbour.
        both = links.union(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("least"))
        larger = links.select(F.col("src").alias("other"), F.col("dst").alias("src"))
        large = larger.join(least, "src").select(F.col("other").alias("src"), F.col("least").alias("dst"))
        # Small star: a node and its smaller neighbours link to the smallest of them.
        large = staged(large.distinct(), "component-links")
        down = large.groupBy("src").agg(F.min("dst").alias("least"))
        small = large.join(down, "src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
        small = small.where("src <> dst").union(down).distinct()
        links = staged(small, "component-links")
        after = links.agg(
            F.count("*"), F.sum(F.col("dst").cast("decimal(38,0)")), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))
        ).first()
        if after == before:
            return links.groupBy(F.col("src").alias("id")).agg(F.min("dst").alias("component_id"))
        before = after
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
