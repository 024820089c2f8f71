"""Finding passages that documents share, without sending every position over the network.

Texts are packed into chunks of some megabytes. Every window of symbols (bytes or words) is
given an anchor, a place inside it that depends on nothing but the window's own content. Equal
windows therefore have equal anchors, and neighbouring windows mostly share one, so there are far
fewer anchors than windows. Two exchanges follow:

1. Each chunk sends the distinct names of its anchors, dealt out by name. The answer is one bit
   per name: whether another chunk has it too.
2. Only windows with a shared anchor are sent on and compared exactly; the answer says which of
   them also start in a document with a smaller id.

A chunk sends each name or window once, however many of its documents hold it, so a passage that
a third of all documents share reaches a task as one entry per chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablekit.llm.common import arrow_schema, staged

#: Bytes of text in a chunk; a longer document is a chunk of its own.
CHUNK = 1 << 20
#: Bytes of text for each of the parts that anchors are dealt into.
PART = 8 << 20
#: Low bits of a packed minimum that hold the position.
PLACE = np.uint64((1 << 34) - 1)
_MULTIPLIER = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)


class Rolling:
    """Hashes of any stretch of a sequence from running sums of a polynomial modulo 2^64."""

    _up = _down = np.ones(1, np.uint64)

    def __init__(self, values: np.ndarray):
        size = len(values) + 1
        if len(Rolling._up) < size:
            ones = np.full(size + size // 4, _MULTIPLIER, np.uint64)
            ones[0] = 1
            Rolling._up = np.multiply.accumulate(ones)
            ones[1:] = pow(_MULTIPLIER, -1, 1 << 64)
            Rolling._down = np.multiply.accumulate(ones)
        self.sums = np.zeros(size, np.uint64)
        np.cumsum(values * Rolling._up[: size - 1], out=self.sums[1:])

    def every(self, length: int) -> np.ndarray:
        """Hashes of all stretches of ``length``, by start."""
        found = self.sums[length:] - self.sums[:-length]
        return mix(found * Rolling._down[: len(found)])

    def at(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix((self.sums[starts + lengths] - self.sums[starts]) * Rolling._down[starts])


@dataclass
class Chunk:
    """Some documents: their ids in rising order, their texts end to end, and other columns."""

    ids: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    rest: bytes

    @classmethod
    def read(cls, row: dict) -> Chunk:
        data = pa.decompress(row["text"], row["size"], codec="zstd", asbytes=True) if row["size"] else b""
        ids, ends = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["ends"], np.int64)
        return cls(ids, ends, np.frombuffer(data, np.uint8), row["rest"])

    def others(self) -> pa.RecordBatch:
        """The documents' columns besides id and text, in the order of the ids."""
        return pa.ipc.open_stream(self.rest).read_next_batch()


CHUNKS = "chunk long, size long, ids binary, ends binary, text binary, rest binary"


def chunked(docs: DataFrame, carry: bool = False) -> DataFrame:
    """Pack ``docs`` (``doc_id, text``) into chunks, stored compressed in the shared folder.

    With ``carry``, the other columns travel along, so that no join is needed to return them.
    """

    def packed(number: int, parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts).sort_by("doc_id").combine_chunks()
        texts = [text or b"" for text in rows.column("text").cast(pa.binary()).to_pylist()]
        data, rest = b"".join(texts), b""
        if carry:
            sink = pa.BufferOutputStream()
            others = rows.drop_columns(["doc_id", "text"])
            with pa.ipc.new_stream(sink, others.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_batch(others.to_batches()[0] if others.num_columns else pa.RecordBatch.from_pydict({}))
            rest = sink.getvalue().to_pybytes()
        return pa.RecordBatch.from_pydict(
            {
                "chunk": pa.array([number]),
                "size": pa.array([len(data)]),
                "ids": pa.array([rows.column("doc_id").to_numpy().astype(np.int64).tobytes()], pa.binary()),
                "ends": pa.array([np.cumsum([len(text) for text in texts], dtype=np.int64).tobytes()], pa.binary()),
                "text": pa.array([pa.compress(data, codec="zstd", asbytes=True) if data else b""], pa.binary()),
                "rest": pa.array([rest], pa.binary()),
            }
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, size, rows = TaskContext.get().partitionId() << 32, [], 0, 0
        for batch in batches:
            begin = 0
            for at, length in enumerate(pc.binary_length(batch.column("text")).fill_null(0).to_pylist()):
                if rows and (size + length > CHUNK or rows >= 50_000):
                    yield packed(number, [*parts, batch.slice(begin, at - begin)])
                    number, parts, size, rows, begin = number + 1, [], 0, 0, at
                size += length
                rows += 1
            parts.append(batch.slice(begin))
        if rows:
            yield packed(number, parts)

    known = docs.where("doc_id is not null")
    return staged((known if carry else known.select("doc_id", "text")).mapInArrow(run, CHUNKS), "text-chunks")


@dataclass
class Anchored:
    """The windows of a chunk in runs that share an anchor.

    ``starts`` and ``counts`` give each run's windows, ``names`` its anchor's name and ``owners``
    the place of its document in the chunk.
    """

    starts: np.ndarray
    counts: np.ndarray
    names: np.ndarray
    owners: np.ndarray


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def anchor_windows(
    marks: np.ndarray, rolling: Rolling, ends: np.ndarray, window: int, first: int, last: int, named: int
) -> Anchored:
    """Give each window the place with its smallest mark, from ``first`` to ``last`` inside it.

    Marks and the ``named`` symbols from such a place on must lie within the window. Ties go to
    the leftmost place.
    """
    count = len(rolling.sums) - window
    none = np.zeros(0, np.int64)
    if count <= 0:
        return Anchored(none, none, np.zeros(0, np.uint64), none)
    packed = (marks & ~PLACE) | np.arange(len(marks), dtype=np.uint64)
    places = (_least(packed[first:], last - first + 1)[:count] & PLACE).astype(np.int64)
    lengths = np.diff(ends, prepend=0)
    inside = np.zeros(len(rolling.sums) + 1, np.int32)
    begins, stops = ends - lengths, np.maximum(ends - window + 1, ends - lengths)
    np.add.at(inside, begins, 1)
    np.subtract.at(inside, stops, 1)
    inside = np.cumsum(inside)[:count] > 0
    change = np.flatnonzero((places[1:] != places[:-1]) | (inside[1:] != inside[:-1])) + 1
    starts = np.concatenate([[0], change])
    counts = np.diff(starts, append=count)
    starts, counts = starts[inside[starts]], counts[inside[starts]]
    return Anchored(starts, counts, rolling.at(places[starts], named), np.searchsorted(ends, starts, side="right"))


def by_part(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts by part, and where each part ends in it."""
    # Keys are often the smallest of some hashes, so they are mixed to spread evenly.
    part = ((mix(keys) >> np.uint64(40)) * np.uint64(parts)) >> np.uint64(24)
    return np.argsort(part, kind="stable"), np.cumsum(np.bincount(part.astype(np.int64), minlength=parts))


def answers_in_order(keys: np.ndarray, parts: int, answers: list[dict] | None, kind: type) -> np.ndarray:
    """The answers to ``keys``, which went out by part, in the order of ``keys``."""
    order, ends = by_part(keys, parts)
    out = np.zeros(len(keys), kind)
    for answer in answers or []:
        part = answer["part"]
        places = order[ends[part - 1] if part else 0 : ends[part]]
        out[places] = np.frombuffer(answer["answer"], kind)
    return out


def parcels(
    chunk: int, keys: np.ndarray, columns: dict[str, np.ndarray], parts: int
) -> Iterator[pa.RecordBatch]:
    """One row for each part that gets entries from a chunk, with the packed ``columns``."""
    order, ends = by_part(keys, parts)
    filled = np.flatnonzero(np.diff(ends, prepend=0))
    if len(filled):
        slices = [order[ends[p - 1] if p else 0 : ends[p]] for p in filled]
        out = {"chunk": pa.array([chunk] * len(filled)), "part": pa.array(filled.astype(np.int32))}
        for name, values in columns.items():
            out[name] = pa.array([values[s].tobytes() for s in slices], pa.binary())
        yield pa.RecordBatch.from_pydict(out)


def part_count(chunks: DataFrame) -> int:
    return max(8, -(-(chunks.agg(F.sum("size")).first()[0] or 0) // PART))


def each_row(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows one by one, so that only one chunk is unpacked at a time."""
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.slice(at, 1).to_pylist()[0]


def names_elsewhere(chunks: DataFrame, names_of: Callable[[Chunk], np.ndarray], parts: int) -> DataFrame:
    """The first exchange: which of each chunk's distinct names another chunk has too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in each_row(batches):
            names = names_of(Chunk.read(row))
            yield from parcels(row["chunk"], names, {"names": names}, parts)

    sent = chunks.mapInArrow(run, "chunk long, part int, names binary")
    return staged(exchange(sent, ["names"], also_elsewhere), "shared-names")


def exchange(sent: DataFrame, columns: list[str], reply: Callable[..., np.ndarray]) -> DataFrame:
    """Bring each part's entries together, and return every chunk's answers.

    ``sent`` has ``chunk, part`` and packed ``columns``. ``reply`` gets the entries of a part as a
    list of each column's values by chunk, and gives one answer per entry.
    """

    def run(table: pa.Table) -> pa.Table:
        values = [[value.as_buffer() for value in table.column(c)] for c in columns]
        answers = reply(*values)
        return pa.table(
            {"chunk": table.column("chunk"), "part": table.column("part"), "answer": pa.array(answers, pa.binary())}
        )

    replied = sent.groupBy("part").applyInArrow(run, "chunk long, part int, answer binary")
    return replied.groupBy("chunk").agg(F.collect_list(F.struct("part", "answer")).alias("answers"))


def also_elsewhere(names: list[pa.Buffer]) -> list[bytes]:
    """For each name, whether it was sent more than once; a chunk sends a name only once."""
    every = np.concatenate([np.frombuffer(b, np.uint64) for b in names])
    order = np.argsort(every)
    same = every[order[1:]] == every[order[:-1]]
    shared = np.zeros(len(every), np.bool_)
    shared[order[1:][same]] = True
    shared[order[:-1][same]] = True
    return [part.tobytes() for part in np.split(shared, np.cumsum([b.size // 8 for b in names])[:-1])]


def shared_runs(runs: Anchored, answers: list[dict] | None, parts: int) -> Anchored:
    """The runs whose anchor's name another document has, in this chunk or elsewhere."""
    names, first, group = np.unique(runs.names, return_index=True, return_inverse=True)
    shared = answers_in_order(names, parts, answers, np.bool_)
    shared[group[runs.owners != runs.owners[first][group]]] = True
    keep = shared[group]
    return Anchored(runs.starts[keep], runs.counts[keep], runs.names[keep], runs.owners[keep])


def find_repeats(
    docs: DataFrame,
    anchors: Callable[[Chunk], Anchored],
    entries: Callable[[Chunk, Anchored], tuple[np.ndarray, list[list[bytes] | np.ndarray]]],
    columns: list[str],
    reply: Callable[..., list[bytes]],
    finish: Callable[[Chunk, Anchored, Callable[[np.ndarray, type], np.ndarray]], dict[str, list]],
    schema: str | StructType,
    carry: bool = False,
) -> DataFrame:
    """Run both exchanges over ``docs``; see the module's description.

    ``anchors`` names the anchors of a chunk. ``entries`` lists what to compare for the shared
    ones: the keys that deal entries out, and for each column the values by entry. ``reply``
    answers the entries of a part. ``finish`` turns a chunk, its shared runs and the answers into
    rows of ``schema``; ``carry`` gives it the documents' other columns.
    """
    chunks = chunked(docs, carry)
    parts = part_count(chunks)
    sending = "chunk long, part int, " + ", ".join(f"{c} binary" for c in columns)

    elsewhere = names_elsewhere(chunks, lambda chunk: np.unique(anchors(chunk).names), parts)

    def send_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in each_row(batches):
            chunk = Chunk.read(row)
            keys, values = entries(chunk, shared_runs(anchors(chunk), row["answers"], parts))
            yield from parcels(row["chunk"], keys, dict(zip(columns, values)), parts)

    known = chunks.join(elsewhere, "chunk", "left")
    compared = exchange(known.mapInArrow(send_entries, sending), columns, reply)

    arrow = arrow_schema(docs, schema)

    def compared_answers(answers: list[dict] | None, keys: np.ndarray, kind: type) -> np.ndarray:
        return answers_in_order(keys, parts, answers, kind)

    def conclude(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in each_row(batches):
            chunk = Chunk.read(row)
            runs = shared_runs(anchors(chunk), row["answers"], parts)
            rows = finish(chunk, runs, partial(compared_answers, row["compared"]))
            yield pa.RecordBatch.from_pydict(rows, schema=arrow)

    return known.join(compared.withColumnRenamed("answers", "compared"), "chunk", "left").mapInArrow(conclude, schema)


def covered(starts: np.ndarray, window: int, size: int) -> np.ndarray:
    """Which of ``size`` symbols lie in a window that begins at one of ``starts``."""
    steps = np.zeros(size + 1, np.int32)
    steps[starts] += 1  # starts are distinct
    np.subtract.at(steps, starts + window, 1)
    return np.cumsum(steps[:-1]) > 0
