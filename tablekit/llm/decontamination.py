"""Finding benchmark passages in documents, even slightly edited ones.

By the q-gram lemma, a stretch of text within k edits of an item of length m shares at least
m - q + 1 - k * q of its q-grams with it, and they lie near one diagonal, since each edit moves
the text by at most one place. So shared q-grams are counted in overlapping bands of diagonals;
bands that reach the bound are kept, and only those are aligned, within the band.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.common import arrow_schema
from tablekit.sources import warehouse_table

Q = 8
#: Edits allowed in a hundred bytes of an item.
EDITS = 8
#: Least width of a band of diagonals. Bands are at least as wide as the item's edit budget, so two
#: neighbouring ones hold any alignment within it.
BAND = 32
#: Bytes of benchmark text that are searched for in one pass over the documents.
BLOCK = 4 << 20
_SPACES = bytes(32 if 9 <= b <= 13 else b for b in range(256))


def folded(text: bytes) -> bytes:
    """UTF-8 ``text`` without letter case, in any script, and with one kind of white space.

    Upper case comes first, since some letters share theirs. Each character is folded on its own,
    though not always to as many bytes.
    """
    if text.isascii():
        return text.lower().translate(_SPACES)
    whole = text.decode("utf-8", "surrogateescape").upper().casefold()
    return whole.encode("utf-8", "surrogateescape").translate(_SPACES)


def original_places(text: bytes, places: np.ndarray) -> np.ndarray:
    """Where ``places`` of the folded text are in ``text``; inside a character, where that begins."""
    if text.isascii():
        return places
    characters = [c.encode("utf-8", "surrogateescape") for c in text.decode("utf-8", "surrogateescape")]
    widths = {c: len(folded(c)) for c in set(characters)}
    after = np.cumsum([0] + [widths[c] for c in characters])
    before = np.cumsum([0] + [len(c) for c in characters])
    return before[np.searchsorted(after, places, side="right") - 1]


def edit_budget(length: int) -> int:
    """Edits allowed for an item: a share of its length, for which the lemma always excludes text."""
    return length * EDITS // 100 if length >= 2 * Q else 0


def edit_distance(item: bytes, text: bytes, budget: int, band: int = BAND, missing: int = 0) -> tuple[int, int] | None:
    """The fewest edits that turn ``item`` into some stretch of ``text``, and where that ends.

    Only alignments that start in the first ``2 * (band + budget)`` places are looked at, and
    stay within as many diagonals. The first of these places may be ``missing``, when they lie before
    the text. None if the budget does not suffice.
    """
    found = text.find(item)
    if found >= 0:
        return 0, missing + found + len(item)
    if not budget:
        return None
    width = 2 * band + 2 * budget + 1
    data = np.full(len(item) + width, 256, np.int32)
    own = np.frombuffer(text[: len(data) - missing], np.uint8)
    data[missing : missing + len(own)] = own
    # cost[j] is the fewest edits for the items' first i bytes against text that ends at i + j.
    steps = np.arange(width)
    cost = np.zeros(width, np.int32)
    for i, byte in enumerate(item):
        change = cost + (data[i : i + width] != byte)
        skip = np.append(cost[1:], budget + 1) + 1
        best = np.minimum(change, skip)
        cost = np.minimum.accumulate(best - steps) + steps
        if cost.min() > budget:
            return None
    at = int(cost.argmin())
    return int(cost[at]), min(len(item) + at, missing + len(text))


def occurrences(
    item: bytes, text: np.ndarray, begin: int, start: int, stop: int, budget: int, band: int
) -> Iterator[tuple[int, int, int]]:
    """All stretches between ``start`` and ``stop`` that are within ``budget`` edits of ``item``:
    start, end and edits. Those that overlap count once. The text begins at ``begin``."""
    stretches = [(start, stop)]
    while stretches:
        low, high = stretches.pop()
        missing = max(begin - low, 0)
        if high - low - missing < len(item) - budget:
            continue
        match = edit_distance(item, text[low + missing : high].tobytes(), budget, band, missing)
        if match:
            edits, end = match
            first, last = max(low + end - len(item), low, begin), low + end
            yield first, last, edits
            stretches += [(low, first), (last, high)]


def apart(found: list[tuple[int, int, int]], budget: int) -> list[tuple[int, int, int]]:
    """Occurrences of one item without those that overlap a closer match by more than ``budget``."""
    taken: list[tuple[int, int, int]] = []
    for first, last, edits in sorted(set(found), key=lambda o: (o[2], o[0])):
        at = bisect.bisect(taken, (first, last, edits))
        free = at == 0 or taken[at - 1][1] - first <= budget
        if free and (at == len(taken) or last - taken[at][0] <= budget):
            taken.insert(at, (first, last, edits))
    return taken


class ItemIndex:
    """The q-grams of some benchmark items, with a small table that rules most of a text out."""

    def __init__(self, items: list[tuple[int, str]]):
        known = [(i, folded((text or "").encode()).strip()) for i, text in items]
        self.items = [(i, text) for i, text in known if len(text) >= Q]
        #: Items without a q-gram.
        self.tiny = [(i, text) for i, text in known if 0 < len(text) < Q]
        self.lengths = np.array([len(text) for _, text in self.items], np.int64)
        self.budgets = np.array([edit_budget(len(text)) for _, text in self.items], np.int64)
        self.bands = np.maximum(self.budgets, BAND)
        self.needed = self.lengths - Q + 1 - Q * self.budgets
        grams = [self.grams(np.frombuffer(text, np.uint8)) for _, text in self.items]
        every = np.concatenate([np.zeros(0, np.uint64), *grams])
        item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(g)) for g in grams)])
        order = np.argsort(every, kind="stable")
        self.keys, self.first, self.count = np.unique(every[order], return_index=True, return_counts=True)
        self.item, self.place = item[order], place[order]
        self.seen = np.zeros(1 << 20, np.bool_)
        self.seen[self.slot(self.keys)] = True

    @staticmethod
    def grams(data: np.ndarray) -> np.ndarray:
        """Each eight neighbouring bytes as one integer."""
        if len(data) < Q:
            return np.zeros(0, np.uint64)
        return np.ndarray(len(data) - Q + 1, "<u8", np.ascontiguousarray(data).data, strides=(1,))

    @staticmethod
    def slot(grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)

    def search(self, text: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """Occurrences in folded texts laid end to end: text number, item, start, end, edits."""
        found, data = self.search_grams(text, ends), text.tobytes() if self.tiny else b""
        for item_id, wanted in self.tiny:
            at = data.find(wanted)
            while at >= 0:
                number = int(np.searchsorted(ends, at, side="right"))
                begin, last = int(ends[number - 1]) if number else 0, at + len(wanted)
                whole = last <= ends[number]
                if whole:
                    found.append((number, item_id, at - begin, last - begin, 0))
                at = data.find(wanted, last if whole else at + 1)
        return found

    def search_grams(self, text: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """:meth:`search` for the items that have q-grams."""
        grams = self.grams(text)
        hits = np.flatnonzero(self.seen[self.slot(grams)])
        if not len(hits) or not len(self.keys):
            return []
        # A region that reaches an item's bound has a stretch of this many places with this many hits.
        dense = int(min(self.needed / ((self.lengths + self.budgets) / 64 + 2)))
        near = np.bincount(hits >> 6, minlength=(len(text) >> 6) + 2)
        if dense > 1:
            good = near >= dense
            reach = int(self.lengths.max() * 1.1) // 64 + 2
            steps = np.cumsum(np.concatenate([[0], good]))
            low, high = np.maximum((hits >> 6) - reach, 0), np.minimum((hits >> 6) + reach + 1, len(near))
            hits = hits[steps[high] > steps[low]]
        key = np.searchsorted(self.keys, grams[hits])
        real = self.keys[np.minimum(key, len(self.keys) - 1)] == grams[hits]
        hits, key = hits[real], key[real]
        owner = np.searchsorted(ends, hits, side="right")
        counts = self.count[key]
        at = np.repeat(self.first[key] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        item = self.item[at]
        # Diagonals are counted from the longest item's length, so they are never negative.
        shift = int(self.lengths.max())
        band = (np.repeat(hits, counts) - self.place[at] + shift) // self.bands[item]
        bands = (int(len(text)) + shift) // BAND + 2
        place, found = np.unique((np.repeat(owner, counts) * len(self.items) + item) * bands + band, return_counts=True)
        both = found.copy()
        both[:-1] += np.where(place[1:] == place[:-1] + 1, found[1:], 0)
        enough = both >= self.needed[place // bands % len(self.items)]
        seen: dict[int, list[tuple[int, int, int]]] = {}
        for code in place[enough].tolist():
            owner_item, band_number = divmod(code, bands)
            number, which = divmod(owner_item, len(self.items))
            wanted, budget, width = self.items[which][1], int(self.budgets[which]), int(self.bands[which])
            start = band_number * width - shift - budget
            stop = min(int(ends[number]), start + len(wanted) + 2 * width + 2 * budget)
            begin = int(ends[number - 1]) if number else 0
            seen.setdefault(owner_item, []).extend(occurrences(wanted, text, begin, start, stop, budget, width))
        out = []
        for owner_item, found in seen.items():
            number, which = divmod(owner_item, len(self.items))
            begin = int(ends[number - 1]) if number else 0
            for first, last, edits in apart(found, int(self.budgets[which])):
                out.append((number, self.items[which][0], first - begin, last - begin, edits))
        return out


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, shortest: int = 1) -> DataFrame:
    """Where documents hold items of ``benchmark`` (``item_id, text``), edited by up to 8 percent.

    Returns ``doc_id, item_id, start, end, edits``, one row per occurrence, with places in bytes of
    the text; the start is exact for unedited passages. Occurrences of one item that overlap count
    once. Letter case, in any script, and the kind of white space do not matter, and edits are counted
    in bytes without them. Items under 16 bytes are found only unedited, and those under ``shortest``
    bytes are not looked for. NULL and empty texts hold nothing, repeated rows are searched
    repeatedly, and an empty table on either side gives no rows. The benchmark is searched for in
    blocks of a bounded size, each against all documents.
    """
    benchmark = benchmark.where(F.octet_length("text") >= shortest)
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK) or 1
    schema = "doc_id long, item_id long, start long, end long, edits int"
    arrow, found = arrow_schema(docs, schema), None
    for block in range(blocks):
        own = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        index = ItemIndex([(r["item_id"], r["text"]) for r in own.select("item_id", "text").collect()])

        def run(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, 300):
                    part = batch.slice(at, 300)
                    texts = part.column("text").cast(pa.binary()).to_pylist()
                    plain = [folded(text or b"") for text in texts]
                    ends = np.cumsum([len(text) for text in plain])
                    rows = index.search(np.frombuffer(b"".join(plain), np.uint8), ends)
                    if rows:
                        ids, places = part.column("doc_id").to_pylist(), {}
                        for number, _, start, end, _ in rows:
                            places.setdefault(number, []).extend((start, end))
                        for number, own in places.items():
                            places[number] = iter(original_places(texts[number], np.array(own)).tolist())
                        found_rows = [
                            (ids[number], item_id, next(places[number]), next(places[number]), edits)
                            for number, item_id, _, _, edits in rows
                        ]
                        columns = list(zip(*found_rows))
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

        part = docs.select("doc_id", "text").mapInArrow(run, schema)
        found = part if found is None else found.union(part)
    return found


def benchmark_passages_in_documents(spark: SparkSession, warehouse: str) -> DataFrame:
    """All occurrences of benchmark items in the documents."""
    docs = warehouse_table(spark, warehouse, "documents")
    return find_benchmark_passages(docs, warehouse_table(spark, warehouse, "benchmark"))
