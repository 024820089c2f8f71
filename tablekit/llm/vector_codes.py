"""Short codes for vectors: each part of a vector is stored as the number of its nearest codebook entry.

All arithmetic is on integers, so codes do not depend on the machine or on how rows are dealt out.
Parts and entries are padded with zeros to a power of two and go through a Walsh-Hadamard transform,
which multiplies every squared distance by that length. Its coefficients, ordered by their number of
sign changes, tend to carry most of a distance in the first few. Distances are added up coefficient
by coefficient, and an entry is given up as soon as its sum is beyond the distance to a good entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.common import arrow_schema, staged
from tablekit.sources import warehouse_table

#: Steps between two whole numbers; a component x is stored as floor(SCALE * x).
SCALE = 1024
#: Components from here on are left out, as their squared distances could pass 64 bits.
LARGEST = 65_536
#: Coefficients compared with every entry before entries are given up.
FIRST = 4
#: Parts looked at in one go.
_ROWS = 4096


def walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    """The transform of each row, whose length is a power of two, ordered by sign changes."""
    width = rows.shape[1]
    transformed, order = _butterflies(rows), _butterflies(np.eye(width, dtype=np.int64))
    return transformed[:, np.argsort((order[:, 1:] != order[:, :-1]).sum(1))]


def _butterflies(rows: np.ndarray) -> np.ndarray:
    step = 1
    while step < rows.shape[1]:
        pairs = rows.reshape(len(rows), -1, 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(rows), -1)
        step *= 2
    return rows


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each transformed part the nearest transformed entry, and their squared distance.

    Of equally near entries the first counts. The distance is that before the transform.
    """
    width = parts.shape[1]
    sums = np.zeros((len(parts), len(entries)), np.int64)
    for at in range(min(FIRST, width)):
        sums += (parts[:, at, None] - entries[None, :, at]) ** 2
    limit = ((parts - entries[sums.argmin(1)]) ** 2).sum(1)
    row, entry = np.nonzero(sums <= limit[:, None])
    sums = sums[row, entry]
    for at in range(FIRST, width):
        sums += (parts[row, at] - entries[entry, at]) ** 2
        left = sums <= limit[row]
        row, entry, sums = row[left], entry[left], sums[left]
    # At least one entry is left for every part, and they are in order.
    first = np.searchsorted(row, np.arange(len(parts)))
    least = np.minimum.reduceat(sums, first)
    best = np.nonzero(sums == least[row])[0]
    best = best[np.searchsorted(row[best], np.arange(len(parts)))]
    return entry[best], least // width


@dataclass
class Codebooks:
    """Entries as whole numbers by part, entry and position, with zeros after each part's ``width``."""

    entries: np.ndarray
    length: int
    width: int

    @property
    def digest(self) -> str:
        """A checksum of all entries."""
        values = self.entries[:, :, : self.width].ravel().tolist()
        return hashlib.sha256(",".join(map(str, values)).encode()).hexdigest()

    def cut(self, vectors: pa.ListArray) -> np.ndarray:
        """Vectors as whole numbers by part, vector and position, padded like the entries."""
        parts, _, padded = self.entries.shape
        values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), self.length)
        whole = np.zeros((len(vectors), parts * self.width), np.int64)
        whole[:, : self.length] = np.floor(values * SCALE)
        out = np.zeros((parts, len(vectors), padded), np.int64)
        out[:, :, : self.width] = whole.reshape(len(vectors), parts, self.width).transpose(1, 0, 2)
        return out

    def assign(self, cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of every part, and the squared distance, both by part and vector."""
        codes, distances = np.zeros(cut.shape[:2], np.int64), np.zeros(cut.shape[:2], np.int64)
        for part, (rows, entries) in enumerate(zip(cut, self.entries)):
            known = walsh_hadamard(entries)
            for start in range(0, len(rows), _ROWS):
                own = slice(start, start + _ROWS)
                codes[part, own], distances[part, own] = nearest_entries(walsh_hadamard(rows[own]), known)
        return codes, distances


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """The rows whose ``embedding`` has components, all of them finite and under :data:`LARGEST`."""
    return vectors.where(f"size(embedding) > 0 and forall(embedding, x -> x is not null and abs(x) < {LARGEST})")


def fit_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> Codebooks | None:
    """Learn one codebook for each of ``parts`` equal pieces of ``embedding`` from all rows.

    The first entries are the vectors with the smallest ``vec_id``. Each round assigns all vectors
    to their nearest entries and moves each entry to the mean of its vectors, rounded down; entries
    without vectors stay. Unusable vectors, and those of another length than the first one, are left
    out; without any other there is no codebook. The driver gets sums by entry, not vectors.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries, so that a number fits two hexadecimal digits")
    usable = usable_vectors(vectors)
    # Rows with equal ids are taken in the order of their vectors.
    first = usable.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(entries).toArrow()
    if not first.num_rows:
        return None
    start = first.column("embedding").combine_chunks()
    length = len(start[0])
    start = start.filter(pc.equal(pc.list_value_length(start), length))
    width = -(-length // parts)
    books = Codebooks(np.zeros((parts, len(start), 1 << (width - 1).bit_length()), np.int64), length, width)
    books.entries = books.cut(start)
    rows = usable.where(F.size("embedding") == length).select("embedding")
    for _ in range(rounds):
        books = _moved(rows, books)
    return books


def _moved(rows: DataFrame, books: Codebooks) -> Codebooks:
    parts, entries, padded = books.entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, padded + 1), np.int64)
        for batch in batches:
            cut = books.cut(batch.column("embedding"))
            codes, _ = books.assign(cut)
            for part in range(parts):
                np.add.at(total[part, :, :padded], codes[part], cut[part])
                total[part, :, padded] += np.bincount(codes[part], minlength=entries)
        yield pa.RecordBatch.from_pydict({"sums": pa.array([total.tobytes()], pa.binary())})

    sums = rows.mapInArrow(add_up, "sums binary").rdd.map(lambda row: np.frombuffer(bytes(row["sums"]), np.int64))
    total = sums.treeReduce(np.add).reshape(parts, entries, padded + 1)
    counts = total[:, :, padded:]
    means = total[:, :, :padded] // np.maximum(counts, 1)
    return Codebooks(np.where(counts > 0, means, books.entries), books.length, books.width)


def encode_vectors(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """``vectors`` with ``code`` and ``error`` in place of ``embedding``.

    The code has two hexadecimal digits for each part, and the error is the squared distance between
    the vector and its entries. Rows that :func:`fit_codebooks` leaves out are left out here too.
    Repeated rows are repeated, and columns of these names are replaced.
    """
    others = vectors.drop("embedding", "code", "error")
    rows = usable_vectors(vectors).where(F.size("embedding") == books.length).select(*others.columns, "embedding")
    schema = others.withColumns({"code": F.lit(""), "error": F.lit(0).cast("long")}).schema
    arrow = arrow_schema(vectors, schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes, distances = books.assign(books.cut(batch.column("embedding")))
                texts = [bytes(own).hex() for own in codes.T.astype(np.uint8)]
                columns = [*batch.columns[:-1], pa.array(texts), pa.array(distances.sum(0))]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return rows.mapInArrow(encode, schema)


def embedding_codes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Codes of all embeddings, with the error of each and that of all with the same label."""
    vectors = warehouse_table(spark, warehouse, "embeddings").select("vec_id", "label", "embedding")
    books = fit_codebooks(vectors)
    if books is None:
        return spark.createDataFrame(
            [], "vec_id long, code string, error long, label_error long, codebooks_sha256 string"
        )
    coded = staged(encode_vectors(vectors, books), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest).alias("codebooks_sha256")
    )
