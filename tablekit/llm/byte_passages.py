"""Removing byte passages that an earlier document has, with suffix arrays.

Only text around anchors that documents share can repeat, so only that text is sorted. Each task
gets the pieces of text that belong to some anchors and builds an enhanced suffix array of them:
the suffixes in order, and the length of the prefix that neighbours share. A scan with a stack
closes the intervals of the common-prefix tree. An interval whose occurrences follow different
bytes is a maximal repeat, with all its occurrences; those outside its smallest document are
removed. Passages longer than a piece continue in the next one, and the stretches join.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.passages import Anchored, Chunk, Rolling, anchor_windows, covered, find_repeats, mix
from tablekit.sources import warehouse_table

#: Bytes in a window, and in the name of an anchor.
WINDOW, NAMED = 50, 20
#: A piece has the windows that share one anchor, at most one for each place of the anchor.
PIECE = 2 * WINDOW - NAMED
#: Suffixes that are sorted at once.
SORTED = 300_000
#: Stands for the symbol before a repeat whose occurrences follow different ones.
ANY_LEFT = 256
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _rolling(chunk: Chunk) -> Rolling:
    return Rolling(_BYTE_VALUES[chunk.data])


def _anchors(chunk: Chunk) -> Anchored:
    rolling = _rolling(chunk)
    marks = rolling.every(NAMED) if len(chunk.data) >= NAMED else np.zeros(0, np.uint64)
    return anchor_windows(marks, rolling, chunk.ends, WINDOW, 0, WINDOW - NAMED, NAMED)


def _distinct(chunk: Chunk, runs: Anchored) -> tuple[np.ndarray, np.ndarray]:
    """The first run with each text, which is in the smallest document, and each run's one."""
    _, first, group = np.unique(
        _rolling(chunk).at(runs.starts, runs.counts + WINDOW - 1), return_index=True, return_inverse=True
    )
    return np.unique(first), first[group]


def _entries(chunk: Chunk, runs: Anchored) -> tuple[np.ndarray, list[np.ndarray]]:
    own, _ = _distinct(chunk, runs)
    lengths = runs.counts[own] + WINDOW - 1
    text = np.concatenate([chunk.data, np.zeros(PIECE, np.uint8)])
    pieces = np.lib.stride_tricks.sliding_window_view(text, PIECE)[runs.starts[own]]
    pieces[np.arange(PIECE) >= lengths[:, None]] = 0
    names = runs.names[own]
    return names, [names, chunk.ids[runs.owners[own]], runs.counts[own].astype(np.uint8), pieces]


def repeat_groups(prefixes: np.ndarray, lefts: np.ndarray, least: int) -> np.ndarray:
    """The maximal repeats in a suffix array, as rows ``(length, begin, end)`` of ranks.

    ``prefixes`` has the length of the prefix that each suffix shares with the one ranked before it,
    and ``lefts`` the symbol before each suffix, or ``ANY_LEFT`` where nothing is known of it. A
    group holds all suffixes that begin with one repeat of at least ``least`` symbols. Repeats that
    the same symbol always precedes are left out, since a longer one contains them.
    """
    prefixes = np.append(prefixes, 0)
    deep = prefixes >= least
    # Where nothing is shared, the scan only has to close the intervals before.
    visited = np.flatnonzero(deep[1:] | deep[:-1]) + 1
    depths = np.where(deep, prefixes, 0)[visited]
    found: list[tuple[int, int, int]] = []
    open_intervals: list[tuple[int, int, int]] = []  # length, first rank, symbol before all suffixes
    for rank, depth, left in zip(visited.tolist(), depths.tolist(), lefts[visited - 1].tolist()):
        begin = rank - 1
        while open_intervals and open_intervals[-1][0] >= depth:
            length, begin, before = open_intervals.pop()
            if before != left:
                left = ANY_LEFT
            if length > depth and left == ANY_LEFT:
                found.append((length, begin, rank))
        if depth:
            open_intervals.append((depth, begin, left))
    return np.array(found, np.int64).reshape(-1, 3)


def earlier_windows(pieces: np.ndarray, counts: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For each piece, one bit per window that a piece of a smaller document has too.

    ``counts`` has the windows of each piece; the bytes behind the last one are zero.
    """
    piece = np.repeat(np.arange(len(pieces)), counts)
    offset = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    padded = np.zeros((len(pieces), 2 * PIECE), np.uint8)
    padded[:, :PIECE] = pieces
    text = padded.ravel()
    suffixes = np.lib.stride_tricks.sliding_window_view(text, PIECE)[piece * 2 * PIECE + offset]
    sizes = counts[piece] + WINDOW - 1 - offset
    # Of suffixes that differ only in zeros at their end, the shorter one comes first.
    order = np.lexsort([sizes, *suffixes.view(">u8").astype(np.uint64).T[::-1]])
    suffixes, sizes, piece, offset = suffixes[order], sizes[order], piece[order], offset[order]
    differ = suffixes[1:] != suffixes[:-1]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), PIECE)
    prefixes = np.append(0, np.minimum(shared, np.minimum(sizes[1:], sizes[:-1])))
    lefts = np.where(offset > 0, text[piece * 2 * PIECE + offset - 1].astype(np.int64), ANY_LEFT)

    earlier = np.zeros(len(pieces), np.uint64)
    length, begin, end = repeat_groups(prefixes, lefts, WINDOW).T
    if len(length):
        members = end - begin
        starts = np.cumsum(members) - members
        rank = np.arange(members.sum()) + np.repeat(begin - starts, members)
        owner = owners[piece[rank]]
        later = owner > np.repeat(np.minimum.reduceat(owner, starts), members)
        windows = (np.uint64(2) << (np.repeat(length, members)[later] - WINDOW).astype(np.uint64)) - np.uint64(1)
        np.bitwise_or.at(earlier, piece[rank[later]], windows << offset[rank[later]].astype(np.uint64))
    return earlier


def _reply(names: list[pa.Buffer], owners: list[pa.Buffer], counts: list[pa.Buffer], pieces: list[pa.Buffer]) -> list[bytes]:
    """For each piece, one bit per window that a smaller document has too."""
    name = np.concatenate([np.frombuffer(b, np.uint64) for b in names])
    owner = np.concatenate([np.frombuffer(b, np.int64) for b in owners])
    count = np.concatenate([np.frombuffer(b, np.uint8) for b in counts]).astype(np.int64)
    piece = np.concatenate([np.frombuffer(b, np.uint8) for b in pieces]).reshape(-1, PIECE)
    earlier = np.zeros(len(name), np.uint64)
    # Equal pieces are merged first; the smallest document stands for them.
    longs = piece.view(np.uint64)
    whole = name.copy()
    for k in range(longs.shape[1]):
        whole = mix(whole + longs[:, k])
    order = np.lexsort((owner, whole, name))
    new = np.concatenate([[True], (whole[order[1:]] != whole[order[:-1]]) | (name[order[1:]] != name[order[:-1]])])
    heads = order[new]
    first = np.empty(len(name), np.int64)
    first[order] = np.repeat(heads, np.diff(np.flatnonzero(new), append=len(order)))
    # Pieces of different text can share windows only if they have the same anchor.
    edge = np.flatnonzero(np.concatenate([[True], name[heads[1:]] != name[heads[:-1]]]))
    sizes = np.diff(edge, append=len(heads))
    heads = heads[np.repeat(sizes > 1, sizes)]
    if len(heads):
        same = np.flatnonzero(np.concatenate([[True], name[heads[1:]] != name[heads[:-1]]]))
        load = np.concatenate([[0], np.cumsum(count[heads])])[same] // SORTED
        cuts = same[np.flatnonzero(np.concatenate([[True], load[1:] != load[:-1]]))]
        for own in np.split(heads, cuts[1:]):
            earlier[own] = earlier_windows(piece[own], count[own], owner[own])
    every = (np.uint64(1) << count.astype(np.uint64)) - np.uint64(1)
    earlier = np.where(owner > owner[first], every, earlier[first])
    return [part.tobytes() for part in np.split(earlier, np.cumsum([b.size // 8 for b in names])[:-1])]


def _gone(chunk: Chunk, runs: Anchored, answers: Callable) -> np.ndarray:
    """Which bytes of the chunk are in a window that a smaller document has too."""
    own, first = _distinct(chunk, runs)
    earlier = np.zeros(len(first), np.uint64)
    earlier[own] = answers(runs.names[own], np.uint64)
    later = chunk.ids[runs.owners] > chunk.ids[runs.owners[first]]
    earlier = np.where(later, np.uint64(2**63 - 1), earlier[first])
    marked = np.flatnonzero(earlier)
    counts = runs.counts[marked]
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    removed = (np.repeat(earlier[marked], counts) >> offset.astype(np.uint64)) & np.uint64(1) == 1
    return covered((np.repeat(runs.starts[marked], counts) + offset)[removed], WINDOW, len(chunk.data))


def _spans(chunk: Chunk, runs: Anchored, answers: Callable) -> dict[str, list]:
    gone = _gone(chunk, runs, answers)
    out: dict[str, list] = {"doc_id": chunk.ids.tolist(), "n_bytes": [], "spans": [], "kept": []}
    begin = 0
    for end in chunk.ends.tolist():
        own_gone = gone[begin:end]
        steps = np.diff(own_gone.astype(np.int8), prepend=0, append=0)
        spans = zip(np.flatnonzero(steps == 1).tolist(), np.flatnonzero(steps == -1).tolist())
        out["n_bytes"].append(end - begin)
        out["spans"].append([{"start": a, "end": b} for a, b in spans])
        out["kept"].append(chunk.data[begin:end][~own_gone].tobytes())
        begin = end
    return out


def _documents(chunk: Chunk, runs: Anchored, answers: Callable) -> dict[str, list]:
    gone = _gone(chunk, runs, answers)
    texts, keep, begin = [], [], 0
    for end in chunk.ends.tolist():
        own_gone = gone[begin:end]
        text = chunk.data[begin:end][~own_gone].tobytes().decode("utf-8", "ignore")
        texts.append(text)
        keep.append(not own_gone.any() or bool(text.strip()))
        begin = end
    others = chunk.others()
    columns = {"doc_id": pa.array(chunk.ids), "text": pa.array(texts, pa.string())}
    columns |= {name: others.column(name) for name in others.schema.names}
    return {name: values.filter(pa.array(keep, pa.bool_())) for name, values in columns.items()}


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Remove the bytes of 50-byte passages that also begin in a document with a smaller id.

    ``docs`` has ``doc_id, text``, taken as UTF-8. Returns ``doc_id, n_bytes, spans, kept``: the
    text's length, the removed stretches, and the bytes that remain, which may cut a character.
    All passages are judged on the texts as they come in. A NULL text is empty; rows without an
    id are left out; rows with one id do not remove each other's bytes.
    """
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    columns = ["names", "owners", "counts", "pieces"]
    return find_repeats(docs, _anchors, _entries, columns, _reply, _spans, schema)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with the passages cut that :func:`remove_repeated_bytes` finds, all columns kept.

    What is left of a character that was cut in two goes as well. Documents of which nothing but
    white space is left are dropped. A NULL text becomes an empty one. Rows without an id have no
    place in the order, so they are returned as they are.
    """
    columns = ["names", "owners", "counts", "pieces"]
    cut = find_repeats(docs, _anchors, _entries, columns, _reply, _documents, docs.schema, carry=True)
    return cut.union(docs.where("doc_id is null"))


def documents_without_repeated_bytes(spark: SparkSession, warehouse: str) -> DataFrame:
    """All documents without the byte passages of earlier ones, with a digest of what is kept."""
    kept = remove_repeated_bytes(warehouse_table(spark, warehouse, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda sum, s: sum + s["end"] - s["start"])
    return kept.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
