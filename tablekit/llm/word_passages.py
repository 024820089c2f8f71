"""Removing word passages that an earlier document has, found by recompression.

Recompression shortens a text in rounds: runs of one symbol get a name, then neighbouring pairs
do, where a bit of each symbol's own name says whether it opens or closes a pair. Names are
hashes of what they stand for, so they agree in all documents without any exchange, and equal
passages are parsed alike but for a few symbols at their ends. The high-level symbols that begin
inside a window are its anchors: shared ones reveal repeated passages, whose windows are then
compared.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.passages import Anchored, Chunk, Rolling, anchor_windows, covered, find_repeats, mix
from tablekit.sources import warehouse_table

#: Words in a window.
WINDOW = 13
#: Where in a window an anchor may lie: the four words before it and five from it on decide
#: which symbol begins there, so all of them must be in the window.
FIRST, LAST, NAMED = 4, 8, 5
#: Bytes from which a word gets a hash of its own. Running sums give very long words of a regular
#: build the same hash.
LONG = 64
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_SPACE = np.zeros(256, np.bool_)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def words(chunk: Chunk, values: np.ndarray = BYTE_VALUES) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of the chunk, and where its documents end, counted in words."""
    size = len(chunk.data)
    text = np.zeros(size + 2, np.bool_)
    text[1:-1] = ~_SPACE[chunk.data]
    cut = np.zeros(size + 1, np.bool_)
    cut[chunk.ends] = True
    begins = np.flatnonzero(text[1:] & (~text[:-1] | cut))
    stops = np.flatnonzero(text[:-1] & (~text[1:] | cut))
    hashes = Rolling(values[chunk.data]).at(begins, stops - begins)
    for at in np.flatnonzero(stops - begins > LONG).tolist():
        word = values[chunk.data[begins[at] : stops[at]]].tobytes()
        hashes[at] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return hashes, np.searchsorted(begins, chunk.ends)


def recompress(names: np.ndarray) -> np.ndarray:
    """The name of the high-level symbol that begins at each word, and the largest value elsewhere.

    Runs of one word get a name first. Then two rounds name pairs of neighbours; a run never joins
    a pair, since its far end may lie outside any window.
    """
    out = np.full(len(names), np.uint64(2**64 - 1))
    if not len(names):
        return out
    at = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
    run = np.diff(at, append=len(names)) > 1
    names = np.where(run, mix(names[at] + np.uint64(1)), names[at])
    for number in range(2):
        opens = (names >> np.uint64(20 + number)) & np.uint64(1) == 1
        pair = np.flatnonzero(opens[:-1] & ~opens[1:] & ~run[:-1] & ~run[1:])
        names = names.copy()
        names[pair] = mix(names[pair] * np.uint64(3) + names[pair + 1])
        keep = np.ones(len(names), np.bool_)
        keep[pair + 1] = False
        at, names, run = at[keep], names[keep], run[keep]
    out[at] = names
    return out


def _anchors(chunk: Chunk) -> Anchored:
    hashes, ends = words(chunk)
    return anchor_windows(recompress(hashes), Rolling(hashes), ends, WINDOW, FIRST, LAST, NAMED)


def _windows(chunk: Chunk, runs: Anchored) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The starts and hashes of all windows of ``runs``, their documents, and one entry per hash.

    An entry is the place of the hash's first window, which is in the document with the smallest id.
    """
    starts = np.repeat(runs.starts - np.cumsum(runs.counts) + runs.counts, runs.counts) + np.arange(runs.counts.sum())
    hashes = Rolling(words(chunk)[0]).at(starts, WINDOW)
    _, first, group = np.unique(hashes, return_index=True, return_inverse=True)
    return starts, hashes, chunk.ids[np.repeat(runs.owners, runs.counts)], first[group]


def _entries(chunk: Chunk, runs: Anchored) -> tuple[np.ndarray, list[np.ndarray]]:
    _, hashes, owners, first = _windows(chunk, runs)
    own = np.unique(first)
    return hashes[own], [hashes[own], owners[own]]


def _reply(hashes: list[pa.Buffer], owners: list[pa.Buffer]) -> list[bytes]:
    """For each window, whether an entry with a smaller document id has the same hash."""
    every = np.concatenate([np.frombuffer(b, np.uint64) for b in hashes])
    ids = np.concatenate([np.frombuffer(b, np.int64) for b in owners])
    order = np.argsort(every)
    heads = np.flatnonzero(np.concatenate([[True], every[order[1:]] != every[order[:-1]]]))
    least = np.minimum.reduceat(ids[order], heads)
    earlier = np.zeros(len(every), np.bool_)
    earlier[order] = np.repeat(least, np.diff(heads, append=len(every))) < ids[order]
    return [part.tobytes() for part in np.split(earlier, np.cumsum([b.size // 8 for b in hashes])[:-1])]


def _finish(chunk: Chunk, runs: Anchored, answers) -> dict[str, list]:
    starts, hashes, owners, first = _windows(chunk, runs)
    own = np.unique(first)
    earlier = np.zeros(len(starts), np.bool_)
    earlier[own] = answers(hashes[own], np.bool_)
    removed = earlier[first] | (owners > owners[first])
    ends = words(chunk)[1]
    gone = covered(starts[removed], WINDOW, int(ends[-1]) if len(ends) else 0)
    out: dict[str, list] = {"doc_id": chunk.ids.tolist(), "n_words": [], "n_removed": [], "kept": []}
    begin = at = 0
    for stop, end in zip(ends.tolist(), chunk.ends.tolist()):
        text = chunk.data[begin:end].tobytes().split()
        own_gone = gone[at:stop]
        out["n_words"].append(len(text))
        out["n_removed"].append(int(own_gone.sum()))
        out["kept"].append(b" ".join(compress(text, (~own_gone).tolist()) if own_gone.any() else text).decode())
        begin, at = end, stop
    return out


def remove_repeated_words(docs: DataFrame) -> DataFrame:
    """Remove the words of 13-word passages that also begin in a document with a smaller id.

    ``docs`` has ``doc_id, text``; words are separated by ASCII white space and kept as they are.
    Returns ``doc_id, n_words, n_removed, kept``, where ``kept`` is the remaining words joined by
    single spaces. All passages are judged on the texts as they come in. A NULL text has no words;
    rows without an id are left out; rows with one id do not remove each other's words.
    """
    schema = "doc_id long, n_words long, n_removed long, kept string"
    return find_repeats(docs, _anchors, _entries, ["hashes", "owners"], _reply, _finish, schema)


def documents_without_repeated_words(spark: SparkSession, warehouse: str) -> DataFrame:
    """All documents without the word passages of earlier ones, with a digest of what is kept."""
    kept = remove_repeated_words(warehouse_table(spark, warehouse, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
