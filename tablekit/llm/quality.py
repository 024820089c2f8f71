"""Quality scores from document statistics, by an approximate Gaussian-kernel ridge fit.

Each text is reduced to a few statistics about its characters, words and lines. Random Fourier
features of the standardised statistics approximate a Gaussian kernel, so a linear ridge fit on
them is a kernel fit. Its normal equations are sums over rows: each task adds up its own, and
the sums are combined in a tree. Isotonic regression then turns the fitted values into
probabilities that never fall as the value rises.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.common import map_batches, staged
from tablekit.sources import warehouse_table

_MARKS = np.frombuffer(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", dtype=np.uint8)
_UPPER_LETTER = re.compile(r"[^\W\d_a-zß-öø-ÿ]")
STATISTICS = 16


def text_statistics(text: str) -> list[float]:
    """Sixteen statistics of a whole text; all are 0 for an empty one."""
    words = text.split()
    if not words:
        return [0.0] * STATISTICS
    counts = np.bincount(np.frombuffer(text.encode("utf-8"), dtype=np.uint8), minlength=256)
    n, chars = len(words), len(text)
    distinct = set(words)
    marks = counts[_MARKS]
    lines = text.split("\n")
    repeats = sum(map(str.__eq__, words, words[1:]))
    return [
        float(np.log1p(n)),
        float(np.log1p(len(lines))),
        sum(map(len, words)) / n,
        len(distinct) / n,
        repeats / n,
        counts[65:91].sum() / chars,
        len(_UPPER_LETTER.findall(text)) / chars,
        counts[48:58].sum() / chars,
        marks.sum() / chars,
        marks.max() / chars,
        (counts[44] + counts[46]) / chars,
        counts[33] / n,
        counts[124] / n,
        (counts[35] + counts[36] + counts[37] + counts[38] + counts[42]) / n,
        len(set(lines)) / len(lines),
        counts[32] / chars,
    ]


def _summed(df: DataFrame, partial: Callable[[dict[str, np.ndarray]], np.ndarray]) -> np.ndarray:
    """Add up ``partial`` over all batches: within each task first, then in a tree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = partial(_arrays(batch))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_pydict({"sums": pa.array([total.tobytes()], pa.binary())})

    sums = df.mapInArrow(run, "sums binary").rdd.map(lambda row: np.frombuffer(bytes(row["sums"])))
    return sums.treeReduce(np.add)


def _arrays(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    statistics = batch.column("statistics").flatten().to_numpy(zero_copy_only=False)
    out = {"statistics": statistics.reshape(-1, STATISTICS)}
    if "quality" in batch.schema.names:
        out["quality"] = batch.column("quality").to_numpy(zero_copy_only=False).astype(float)
    return out


@dataclass
class QualityModel:
    """Standardisation, Fourier frequencies and phases, ridge weights, and the calibration."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    chances: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        standard = np.clip((statistics - self.mean) / self.scale, -6, 6)
        waves = np.cos(standard @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, standard, np.ones((len(standard), 1))])

    def value(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.value(statistics), self.steps, self.chances), 0, 1)


def isotonic(values: np.ndarray, positives: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-falling shares of positives over rising ``values``, pooling neighbours that fall."""
    blocks: list[list[float]] = []
    for value, good, total in zip(values, positives, totals):
        blocks.append([value * total, good, total])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    pooled = np.array(blocks)
    return pooled[:, 0] / pooled[:, 2], pooled[:, 1] / pooled[:, 2]


def fit_quality(labelled: DataFrame, waves: int = 192, width: float = 6.0, ridge: float = 1e-3, seed: int = 7) -> QualityModel:
    """Fit on all rows of ``labelled``: ``statistics`` (array of doubles) and ``quality`` (0 or 1).

    Without any labelled row every score is one half.
    """
    rng = np.random.default_rng(seed)
    model = QualityModel(
        np.zeros(STATISTICS), np.ones(STATISTICS), rng.normal(0, 1 / width, (STATISTICS, waves)),
        rng.uniform(0, 2 * np.pi, waves), np.zeros(waves + STATISTICS + 1), np.zeros(1), np.full(1, 0.5),
    )
    if labelled.isEmpty():
        return model

    def moments(rows: dict[str, np.ndarray]) -> np.ndarray:
        x = rows["statistics"]
        return np.concatenate([[len(x)], x.sum(0), (x**2).sum(0)])

    n, *sums = _summed(labelled, moments)
    model.mean = np.array(sums[:STATISTICS]) / n
    spread = np.array(sums[STATISTICS:]) / n - model.mean**2
    model.scale = np.sqrt(np.maximum(spread, 1e-8))

    def equations(rows: dict[str, np.ndarray]) -> np.ndarray:
        x = model.features(rows["statistics"])
        return np.vstack([x.T @ x, x.T @ rows["quality"]]).ravel()

    size = waves + STATISTICS + 1
    sums = _summed(labelled, equations).reshape(size + 1, size)
    model.weights = np.linalg.solve(sums[:-1] + ridge * n * np.eye(size) / size, sums[-1])

    fitted = model

    def binned(rows: dict[str, np.ndarray]) -> np.ndarray:
        place = np.clip((fitted.value(rows["statistics"]) + 1) / 3 * 1500, 0, 1499).astype(int)
        every = np.bincount(place, minlength=1500)
        return np.concatenate([every, np.bincount(place, rows["quality"], minlength=1500)]).astype(float)

    every, good = _summed(labelled, binned).reshape(2, 1500)
    used = every > 0
    centres = (np.arange(1500) + 0.5) / 1500 * 3 - 1
    model.steps, model.chances = isotonic(centres[used], good[used], every[used])
    return model


def score_quality(docs: DataFrame, labels: DataFrame, keep_threshold: float = 0.7) -> DataFrame:
    """Score every text of ``docs`` after learning from ``labels`` (``doc_id, quality``).

    Returns ``doc_id, score, predicted``: the chance that the text is good, and 1 if it reaches
    ``keep_threshold``. Only the text is looked at. A NULL text is empty; NULL labels and
    labels of unknown documents teach nothing; repeated rows count repeatedly.
    """

    def work(rows: dict[str, list]) -> dict[str, list]:
        return {"doc_id": rows["doc_id"], "statistics": [text_statistics(text or "") for text in rows["text"]]}

    statistics = staged(
        map_batches(docs.select("doc_id", "text"), "doc_id long, statistics array<double>", work), "text-statistics"
    )
    known = labels.where("quality is not null").select("doc_id", "quality")
    model = fit_quality(statistics.join(known, "doc_id").select("statistics", "quality"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                chances = model.score(_arrays(batch)["statistics"])
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column("doc_id"),
                        "score": pa.array(chances),
                        "predicted": pa.array((chances >= keep_threshold).astype(np.int32)),
                    }
                )

    return statistics.mapInArrow(score, "doc_id long, score double, predicted int")


def held_out(parts: int, part: int):
    """Whether a document's labels are kept for testing, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def document_quality(spark: SparkSession, warehouse: str) -> DataFrame:
    """Quality of all documents, learned from three quarters of the labels."""
    docs = warehouse_table(spark, warehouse, "documents")
    labels = warehouse_table(spark, warehouse, "labels").where(~held_out(4, 2))
    scored = score_quality(docs, labels)
    return scored.select("doc_id", held_out(4, 2).alias("held_out"), "score", "predicted")
