"""A training corpus from raw documents: filter, remove duplicates and leaks, pack.

Each stage takes what the one before it kept, as ``(spark, docs, warehouse)``, and returns a
DataFrame that :func:`run` writes and reads again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm import byte_passages, decontamination, jaccard, packing, toxicity
from tablekit.llm.common import staged, tokenizer_file
from tablekit.sources import warehouse_table

#: The column with each row's own number; ids may be missing, or repeated by a second delivery.
ROW = "__corpus_row__"
#: Where the id stays while a row's number takes its place.
GIVEN = "__corpus_id__"
#: Bytes from which a benchmark item in a document is a leak; ordinary text holds shorter ones by chance.
LEAK = 16


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row that rises with the id, rows without an id last.

    The numbers hold once the result is stored, as after each stage.
    """
    order = [F.asc_nulls_last("doc_id"), F.asc(ROW)]
    rows = docs.withColumn(ROW, F.monotonically_increasing_id())
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(ROW, F.monotonically_increasing_id())


def by_row(docs: DataFrame) -> DataFrame:
    """The texts of ``docs`` with the row's number as their id."""
    return docs.select(F.col(ROW).alias("doc_id"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, warehouse: str) -> DataFrame:
    """Number the documents and keep those that score under one half; the labelled ones teach the model."""
    model = toxicity.fit_toxicity(docs, warehouse_table(spark, warehouse, "labels"))
    return toxicity.keep_clean(numbered(docs), model)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, warehouse: str) -> DataFrame:
    """Keep the first row of each group of documents with similar five-word shingles."""
    groups = jaccard.similar_documents(by_row(docs), width=5, percent=80)
    later = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(ROW))
    return docs.join(later, ROW, "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, warehouse: str) -> DataFrame:
    """Cut passages of 50 bytes or more that an earlier document has; drop texts with nothing left."""
    rows = docs.withColumnRenamed("doc_id", GIVEN).withColumnRenamed(ROW, "doc_id")
    cut = byte_passages.without_repeats(rows).withColumnRenamed("doc_id", ROW).withColumnRenamed(GIVEN, "doc_id")
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def drop_leaked(spark: SparkSession, docs: DataFrame, warehouse: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark of :data:`LEAK` bytes or more."""
    found = decontamination.find_benchmark_passages(by_row(docs), warehouse_table(spark, warehouse, "benchmark"), LEAK)
    leaked = found.select(F.col("doc_id").alias(ROW)).distinct()
    return docs.join(leaked, ROW, "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, warehouse: str) -> DataFrame:
    """Place the documents in sequences of 1,024 tokens, and keep the token ids to train on."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"), keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", drop_repeated_passages),
    ("benchmark passages", drop_leaked),
    ("packing", pack),
]


def run(spark: SparkSession, warehouse: str) -> DataFrame:
    """Apply all stages to the documents of a warehouse folder."""
    docs = warehouse_table(spark, warehouse, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, warehouse), name.replace(" ", "-"))
    return docs
