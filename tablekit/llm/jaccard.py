"""Documents linked by the Jaccard similarity of their word shingles, with a grouped prefix join.

All shingles have one global order, in which frequent ones come last. Two sets as similar as the
threshold must share a shingle among the first few of each, so only documents that share such a
prefix shingle are compared. Documents with equal sets are one group from the start: a group
enters the join once, however many copies it has, and is expanded at the end.

Comparing all pairs of a large family of near copies is not needed to know that they belong
together. Each group is first compared with a few hubs per prefix shingle; then only pairs that are
still in different components are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm.common import arrow_schema, connected_components, staged
from tablekit.llm.passages import (
    Chunk, Rolling, answers_in_order, chunked, each_row, mix, names_elsewhere, parcels, part_count,
)
from tablekit.llm.word_passages import BYTE_VALUES, words
from tablekit.sources import warehouse_table

_FOLDED = BYTE_VALUES.copy()
_FOLDED[65:91] = BYTE_VALUES[97:123]  # A to Z count as a to z
#: Groups of each prefix shingle that all others with it are compared with at first.
HUBS = 12
#: The first search for frequent shingles looks this many times as far as the prefix.
LOOK_AHEAD = 3


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    new = np.ones(len(values), np.bool_)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def shingle_sets(chunk: Chunk, width: int) -> list[np.ndarray]:
    """Each document's distinct shingles as sorted hashes; a shorter text is one shingle."""
    hashes, ends = words(chunk, _FOLDED)
    rolling, out, begin = Rolling(hashes), [], 0
    every = rolling.every(width) if len(hashes) >= width else np.zeros(0, np.uint64)
    for end in ends.tolist():
        if end - begin >= width:
            out.append(_distinct(every[begin : end - width + 1]))
        elif end > begin:
            out.append(rolling.at(np.array([begin]), end - begin) + np.uint64(end - begin))
        else:
            out.append(np.zeros(0, np.uint64))
        begin = end
    return out


def prefix_size(size: int, percent: int) -> int:
    """How many first shingles of a set must include one of any set as similar as ``percent``."""
    return size - -(-size * percent // 100) + 1 if size else 0


def _is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``values`` are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), np.bool_)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _looked_at(shingles: np.ndarray, percent: int, known: np.ndarray | None) -> np.ndarray:
    """The part of a set in which frequent shingles are searched for.

    At first that is its front. Once some are ``known``, only a set whose front has too few others to
    fill the prefix needs a further look, and that takes in all the rest.
    """
    prefix = prefix_size(len(shingles), percent)
    front = shingles[: prefix * LOOK_AHEAD]
    if known is None:
        return front
    others = len(front) - int(_is_in(front, known).sum())
    return shingles[len(front) :] if others < prefix else shingles[:0]


def _found_often(chunks: DataFrame, width: int, percent: int, parts: int, least: int, known: np.ndarray | None) -> np.ndarray:
    """The shingles that at least ``least`` documents have in the part looked at, sorted."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in each_row(batches):
            heads = [_looked_at(s, percent, known) for s in shingle_sets(Chunk.read(row), width)]
            names, counts = np.unique(np.concatenate(heads), return_counts=True)
            yield from parcels(row["chunk"], names, {"names": names, "counts": counts.astype(np.int32)}, parts)

    def total(table: pa.Table) -> pa.Table:
        names = np.concatenate([np.frombuffer(v.as_buffer(), np.uint64) for v in table.column("names")])
        counts = np.concatenate([np.frombuffer(v.as_buffer(), np.int32) for v in table.column("counts")])
        order = np.argsort(names)
        heads = np.flatnonzero(np.concatenate([[True], names[order[1:]] != names[order[:-1]]]))
        often = np.add.reduceat(counts[order].astype(np.int64), heads) >= least
        return pa.table({"names": pa.array([names[order[heads[often]]].tobytes()], pa.binary())})

    sent = chunks.mapInArrow(send, "chunk long, part int, names binary, counts binary")
    found = sent.groupBy("part").applyInArrow(total, "names binary").collect()
    return np.sort(np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(bytes(r["names"]), np.uint64) for r in found)]))


def frequent_shingles(chunks: DataFrame, width: int, percent: int, parts: int) -> np.ndarray:
    """The shingles that would be in so many prefixes that they should come last.

    They are in at least 1 of 20,000 documents (and 8), so their number has a bound that does not
    grow with the data. A second search covers documents that mostly consist of common passages.
    """
    documents = chunks.agg(F.sum(F.length("ids") / 8)).first()[0] or 0
    least = max(8, int(documents) // 20_000)
    first = _found_often(chunks, width, percent, parts, least, None)
    if not len(first):
        return first
    return np.union1d(first, _found_often(chunks, width, percent, parts, least, first))


def prefixes(sets: list[np.ndarray], frequent: np.ndarray, percent: int) -> list[np.ndarray]:
    """The first shingles of each set in the global order: by hash, with ``frequent`` ones last."""
    every = np.concatenate(sets)
    last = _is_in(every, frequent)
    out = []
    for own, late in zip(sets, np.split(last, np.cumsum([len(s) for s in sets])[:-1])):
        out.append(np.concatenate([own[~late], own[late]])[: prefix_size(len(own), percent)])
    return out


def _sketch(shingles: np.ndarray) -> bytes:
    """How many shingles fall in each of 256 classes; counts over the type's range stay at its top."""
    counts = np.bincount((shingles & np.uint64(255)).astype(np.int64), minlength=256)
    return np.minimum(counts, 65535).astype(np.uint16).tobytes()


def _common_at_most(a: np.ndarray, b: np.ndarray) -> int:
    """No two sets with these sketches have more in common."""
    least = np.minimum(a, b)
    return 1 << 62 if (least == 65535).any() else int(least.sum())


def _common(a: np.ndarray, b: np.ndarray) -> int:
    return len(np.intersect1d(a, b, assume_unique=True))


def _compared(pairs: DataFrame, values: DataFrame, kind: type, common: Callable, percent: int) -> DataFrame:
    """The ``pairs`` (src, dst) that may be as similar as ``percent``, by ``common`` of their values.

    ``values`` has ``id, n, value``.
    """
    first = values.select(F.col("id").alias("src"), F.col("n").alias("src_n"), F.col("value").alias("one"))
    second = values.select(F.col("id").alias("dst"), F.col("n").alias("dst_n"), F.col("value").alias("other"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.add(batch.column("src_n").to_numpy(), batch.column("dst_n").to_numpy())
            keep = []
            for size, one, other in zip(sizes.tolist(), batch.column("one"), batch.column("other")):
                both = common(np.frombuffer(one.as_buffer(), kind), np.frombuffer(other.as_buffer(), kind))
                keep.append(100 * both >= percent * (size - both))
            yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))

    joined = pairs.join(first, "src").join(second, "dst").select("src", "dst", "src_n", "dst_n", "one", "other")
    return joined.mapInArrow(compare, "src long, dst long")


def verified(pairs: DataFrame, groups: DataFrame, chunks: DataFrame, width: int, percent: int) -> DataFrame:
    """The ``pairs`` (src, dst) of ``groups`` that are as similar as ``percent``.

    Sketches rule most pairs out. Only the texts of the rest are looked up, and their sets compared.
    """
    likely = _compared(pairs, groups.withColumnRenamed("sketch", "value"), np.uint16, _common_at_most, percent)
    likely = staged(likely, "likely-pairs")
    ids = likely.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    wanted = groups.select("id", "chunk").join(ids, "id").groupBy("chunk").agg(F.collect_list("id").alias("wanted"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in each_row(batches):
            chunk, left = Chunk.read(row), set(row["wanted"])
            found = {}
            for doc_id, shingles in zip(chunk.ids.tolist(), shingle_sets(chunk, width)):
                if doc_id in left:
                    found.setdefault(doc_id, shingles)
            values = pa.array([v.tobytes() for v in found.values()], pa.binary())
            sizes = pa.array([len(v) for v in found.values()], pa.int64())
            yield pa.RecordBatch.from_pydict({"id": pa.array(list(found), pa.int64()), "n": sizes, "value": values})

    sets = staged(chunks.join(wanted, "chunk").mapInArrow(look_up, "id long, n long, value binary"), "wanted-sets")
    return staged(_compared(likely, sets, np.uint64, _common, percent), "links")


def similar_documents(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """Components of ``docs`` (``doc_id, text``) under a Jaccard similarity of ``percent`` or more.

    Words are separated by ASCII white space, with A to Z in lower case, and a shingle is ``width``
    words. Returns ``doc_id, n_shingles, component_id``: the size of the document's set, and the
    smallest id it reaches through links. Texts without words, and NULL, link with nothing. Rows
    without an id are left out.
    """
    chunks = chunked(docs)
    parts = part_count(chunks)
    frequent = frequent_shingles(chunks, width, percent, parts)

    def heads(chunk: Chunk) -> np.ndarray:
        return _distinct(np.concatenate(prefixes(shingle_sets(chunk, width), frequent, percent)))

    schema = "doc_id long, n_shingles long, digest long, prefix array<long>, before array<int>, chunk long, sketch binary"
    arrow = arrow_schema(docs, schema)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in each_row(batches):
            chunk = Chunk.read(row)
            sets = shingle_sets(chunk, width)
            digests = [int(mix(s * np.uint64(5) + np.uint64(len(s))).sum(dtype=np.uint64).view(np.int64)) for s in sets]
            first = dict(zip(reversed(digests), reversed(range(len(sets)))))
            own = [p if first[d] == i else p[:0] for i, (p, d) in enumerate(zip(prefixes(sets, frequent, percent), digests))]
            every = np.concatenate(own)
            names, group, counts = np.unique(every, return_inverse=True, return_counts=True)
            shared = answers_in_order(names, parts, row["answers"], np.bool_) | (counts > 1)
            kept = np.split(shared[group], np.cumsum([len(p) for p in own])[:-1])
            found = [p[k].view(np.int64) for p, k in zip(own, kept)]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": chunk.ids,
                    "n_shingles": [len(s) for s in sets],
                    "digest": digests,
                    "prefix": found,
                    "before": [np.flatnonzero(k).astype(np.int32) for k in kept],
                    "chunk": [row["chunk"]] * len(sets),
                    "sketch": [_sketch(s) if len(p) else None for s, p in zip(sets, found)],
                },
                schema=arrow,
            )

    elsewhere = names_elsewhere(chunks, heads, parts)
    described = staged(chunks.join(elsewhere, "chunk", "left").mapInArrow(describe, schema), "shingle-sets")

    # One row per group of equal sets, named by the smallest document that holds its prefix.
    members = described.select("doc_id", "n_shingles", "digest").where("n_shingles > 0")
    held = described.where("sketch is not null").withColumnRenamed("n_shingles", "n")
    first = held.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    groups = held.join(first, ["digest", "doc_id"]).dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "id")
    groups = staged(groups, "document-groups")
    entries = groups.select("id", "n", F.explode(F.arrays_zip("prefix", "before")).alias("at"))
    # If two sets have this shingle as their first common one, no more than ``reach`` are common.
    entries = entries.select("id", "n", F.col("at.prefix").alias("token"), (F.col("n") - F.col("at.before")).alias("reach"))
    # Sets with few shingles of their own are the middle of their family, and link most of it.
    central = Window.partitionBy("token").orderBy(F.desc(F.col("reach") / F.col("n")), F.xxhash64("id"), "id")
    hubs = entries.withColumn("place", F.row_number().over(central)).where(F.col("place") <= HUBS)
    hubs = hubs.select("token", F.col("id").alias("other"), F.col("n").alias("m"), F.col("reach").alias("other_reach"))
    near = f"{100 + percent} * least(reach, other_reach) >= {percent} * (n + m)"

    def ordered(pairs: DataFrame) -> DataFrame:
        pairs = pairs.where("id <> other").where(near)
        return pairs.select(F.greatest("id", "other").alias("src"), F.least("id", "other").alias("dst")).distinct()

    tried = staged(ordered(entries.join(hubs, "token")), "hub-pairs")
    links = verified(tried, groups, chunks, width, percent)
    component = connected_components(links)

    # What is left: pairs with a common prefix shingle whose groups are still apart.
    placed = entries.join(component, "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    apart = placed.groupBy("token").agg(F.min("component_id").alias("a"), F.max("component_id").alias("b"), F.count("*").alias("c"))
    open_entries = placed.join(apart.where(f"a < b and c > {HUBS}").select("token"), "token", "left_semi")
    # The larger set of a pair names the sizes that its reach allows; few smaller ones are in reach at all.
    band = "cast(floor(ln({}) / ln(1.03)) as int)"
    low, high = f"ceil({percent} * n / 100)", f"least(n, floor({100 + percent} * reach / {percent}) - n)"
    larger = open_entries.where(f"{high} >= {low}").withColumn(
        "band", F.explode(F.expr(f"sequence({band.format(low)}, {band.format(high)})"))
    )
    smaller = open_entries.where(f"{100 + percent} * reach >= {2 * percent} * n").select(
        "token", F.expr(band.format("n")).alias("band"), F.col("id").alias("other"), F.col("n").alias("m"),
        F.col("reach").alias("other_reach"), F.col("component_id").alias("place"),
    )
    rest = ordered(larger.join(smaller, ["token", "band"]).where("component_id <> place and m <= n"))
    rest = rest.join(tried, ["src", "dst"], "left_anti")
    links = links.union(verified(staged(rest, "other-pairs"), groups, chunks, width, percent))

    named = groups.join(connected_components(links), "id", "left")
    named = named.select("digest", F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("group_component"))
    whole = members.join(named, ["digest", "n_shingles"], "left")
    # A group's name need not be the smallest id of its component's members.
    whole = whole.withColumn(
        "key", F.when(F.col("group_component").isNotNull(), F.struct(F.lit(1).alias("kind"), F.col("group_component").alias("at")))
        .otherwise(F.struct(F.lit(0).alias("kind"), F.col("digest").alias("at")))
    )
    smallest = whole.groupBy("key").agg(F.min("doc_id").alias("component_id"))
    linked = whole.join(smallest, "key").select("doc_id", "n_shingles", "component_id")
    return linked.union(described.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def near_duplicate_documents(spark: SparkSession, warehouse: str) -> DataFrame:
    """Near-duplicate components of all documents: four-word shingles, similarity 0.85."""
    return similar_documents(warehouse_table(spark, warehouse, "documents"))
