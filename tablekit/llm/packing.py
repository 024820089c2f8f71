"""Best-fit packing of documents into training sequences of a fixed number of tokens.

Best-fit decreasing puts each piece, longest first, into the fullest sequence that still has
room. Which sequence that is depends only on the lengths, so the plan is made from a histogram
with one count per length: sequences with the same room left are handled together, and a
segment tree over the remaining capacities finds the tightest one. The plan has a bounded size
whatever the number of documents. Spark then deals the pieces of each length to the places of
the plan in order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm.common import staged, tokenizer_file
from tablekit.llm.encoding import text_encoder
from tablekit.sources import warehouse_table

#: The id that ends each document.
SEPARATOR = 2


class RoomTree:
    """A segment tree over the remaining capacities 0 to n that says which have open sequences."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.filled = [False] * (2 * self.size)

    def mark(self, room: int, filled: bool) -> None:
        at = room + self.size
        self.filled[at] = filled
        while at > 1:
            at //= 2
            self.filled[at] = self.filled[2 * at] or self.filled[2 * at + 1]

    def tightest(self, least: int) -> int | None:
        """The smallest marked capacity of at least ``least``."""
        at = least + self.size
        if self.filled[at]:
            return least
        while at > 1:
            if at % 2 == 0 and self.filled[at + 1]:
                at += 1
                while at < self.size:
                    at = 2 * at if self.filled[2 * at] else 2 * at + 1
                return at - self.size
            at //= 2
        return None


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, by best-fit decreasing.

    Each place is ``(length, first_rank, pieces, first_sequence, per_sequence, offset)``: the
    pieces of that length ranked from ``first_rank`` fill consecutive sequences,
    ``per_sequence`` in each, from ``offset`` on.
    """
    places, tree, sequences = [], RoomTree(capacity), 0
    open_runs: dict[int, list[tuple[int, int]]] = {}  # room left: runs (first sequence, how many)

    def give_back(room: int, first: int, many: int) -> None:
        if room and many:
            open_runs.setdefault(room, []).append((first, many))
            tree.mark(room, True)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, per = capacity, capacity // length
                first, many = sequences, -(-left // per)
                sequences += many
            else:
                first, many = open_runs[room].pop()
                tree.mark(room, bool(open_runs[room]))
                per = room // length
            full = min(many, left // per)
            if full:
                places.append((length, rank, full * per, first, per, capacity - room))
                give_back(room - per * length, first, full)
                rank, left = rank + full * per, left - full * per
            if full < many and left:  # fewer than fill one sequence
                places.append((length, rank, left, first + full, per, capacity - room))
                give_back(room - left * length, first + full, 1)
                full, left = full + 1, 0
            give_back(room, first + full, many - full)
    return places


def token_pieces(docs: DataFrame, rank_file: str, capacity: int, keep_ids: bool = False) -> DataFrame:
    """Each document's ids, ended by the separator and cut into pieces of ``capacity`` tokens.

    Only longer documents are cut; the first piece takes the remainder. ``task`` and ``rank``
    number the pieces of each length within a task.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task long, rank long"
    arrow = pa.schema(
        [("doc_id", pa.int64()), ("piece", pa.int32())]
        + [(name, pa.int64()) for name in ("start", "length", "ids_crc32", "task", "rank")]
        + ([("ids", pa.binary())] if keep_ids else [])
    )
    end = SEPARATOR.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = text_encoder(rank_file), TaskContext.get().partitionId(), {}
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part, out = batch.slice(at, 1000), []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids = memoryview(encoder.pack(text or "") + end)
                    total = len(ids) // 4
                    start, stop, piece = 0, (total - 1) % capacity + 1, 0
                    while start < total:
                        own = ids[4 * start : 4 * stop]
                        length = stop - start
                        rank = seen.get(length, 0)
                        seen[length] = rank + 1
                        row = (doc_id, piece, start, length, zlib.crc32(own), task, rank)
                        out.append(row + (bytes(own),) if keep_ids else row)
                        start, stop, piece = stop, stop + capacity, piece + 1
                columns = zip(*out)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return docs.select("doc_id", "text").mapInArrow(run, schema + ", ids binary" * keep_ids)


def pack_documents(docs: DataFrame, rank_file: str, capacity: int = 1024, keep_ids: bool = False) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens, as few as best fit finds.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``
    and, if ``keep_ids``, the packed 32-bit ``ids``. A sequence is its pieces by offset, without
    gaps. A NULL or empty text is the separator alone. Repeated rows are packed repeatedly, and
    an empty table gives no rows.
    """
    pieces = staged(token_pieces(docs, rank_file, capacity, keep_ids), "token-pieces")
    per_task = pieces.groupBy("task", "length").agg(F.count("*").alias("pieces"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = pieces.sparkSession.createDataFrame(
        best_fit_plan(counts, capacity),
        "length long, first_rank long, placed long, first_sequence long, per_sequence long, base long",
    )
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = per_task.select(
        "task", "length", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("ranked_before")
    )
    ranked = pieces.join(first, ["task", "length"]).withColumn("rank", F.col("rank") + F.col("ranked_before"))
    # The plan's size is bounded by the capacity, not by the data.
    placed = ranked.join(F.broadcast(plan), "length").where(
        "rank >= first_rank and rank < first_rank + placed"
    )
    slot = F.col("rank") - F.col("first_rank")
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("first_sequence") + F.floor(slot / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("base") + (slot % F.col("per_sequence")) * F.col("length")).alias("offset"),
        *(["ids"] if keep_ids else []),
    )


def packed_documents(spark: SparkSession, warehouse: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    docs = warehouse_table(spark, warehouse, "documents")
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
