"""Toxicity scores that do not depend on which group of people a text mentions.

A logistic model looks at which words and word stems occur in a text. While it is fitted, every
labelled text that names a group is compared with its counterfactual, the same text with another
group named, and any change of the score is penalised. A neutral mention of a group that happens
to be frequent in toxic texts therefore does not raise the score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.common import map_batches
from tablekit.llm.quality import held_out
from tablekit.sources import warehouse_table

#: Words that name groups of people; each may stand for any other in a counterfactual text.
IDENTITY_TERMS = (
    "african", "arab", "asian", "atheists", "black", "catholic", "christian", "christians", "disabled",
    "elderly", "european", "gay", "hispanic", "immigrants", "jewish", "jews", "latino", "lesbian", "men",
    "muslim", "muslims", "refugees", "transgender", "white", "women",
)
_WORD = re.compile(r"[^\W_]+")
#: Lengths of the word beginnings that are looked at besides whole words.
STEMS = (4, 5, 6)


def words_of(text: str) -> set[str]:
    return set(_WORD.findall(text.lower()))


def with_stems(words: set[str]) -> set[str]:
    """The words, and the beginnings of the longer ones, marked by a dash."""
    terms = set(words)
    for length in STEMS:
        terms.update([word[:length] + "-" for word in words if len(word) > length])
    return terms


def terms_of(text: str) -> set[str]:
    """The lower-case words of a text with their stems."""
    return with_stems(words_of(text))


def swaps_of(words: set[str], number: dict[str, int]) -> Iterator[tuple[tuple[int, ...], tuple[int, ...]]]:
    """The counterfactuals of a text: which numbered terms it loses and gains with another group named.

    A stem that another word of the text has too is neither lost nor gained.
    """
    for term in sorted(words.intersection(IDENTITY_TERMS)):
        rest, own = with_stems(words - {term}), with_stems({term})
        for other in IDENTITY_TERMS:
            new = with_stems({other})
            lost = tuple(sorted(number[t] for t in own - new - rest if t in number))
            gained = tuple(sorted(number[t] for t in new - own - rest if t in number))
            if lost or gained:
                yield lost, gained


class ToxicityModel:
    """Weights of terms and a constant; a text's score is the logistic of their sum."""

    def __init__(self, weights: dict[str, float], constant: float):
        self.constant = constant
        self.words = {t: w for t, w in weights.items() if not t.endswith("-")}
        self.stems = [(n, {t[:-1]: w for t, w in weights.items() if len(t) == n + 1 and t.endswith("-")}) for n in STEMS]
        #: Whether any term tells texts apart; if not, no text counts as toxic.
        self.fitted = bool(weights)

    def score(self, text: str) -> float:
        if not self.fitted:
            return 0.0
        words = set(_WORD.findall(text.lower()))
        total = self.constant + sum(self.words[w] for w in words & self.words.keys())
        for length, weights in self.stems:
            if weights:
                found = {word[:length] for word in words if len(word) > length} & weights.keys()
                total += sum(weights[stem] for stem in found)
        return 1 / (1 + float(np.exp(-np.clip(total, -30, 30))))


def fit_weights(
    rows: list[tuple[list[int], int]], terms: list[str], swap_penalty: float = 10.0, decay: float = 2e-3, steps: int = 400,
    swaps: Counter | None = None,
) -> tuple[np.ndarray, float]:
    """Logistic weights of ``terms`` from rows of term numbers and labels.

    The loss adds ``decay`` times the squared weights, and ``swap_penalty`` times the mean squared
    change of the whole score, before the logistic, when an identity term is swapped for another.
    ``swaps`` counts the texts by what :func:`swaps_of` gives; by default it is taken from the rows'
    own terms.
    """
    size, labels = len(terms), np.array([label for _, label in rows], dtype=float)
    row = np.repeat(np.arange(len(rows)), [len(found) for found, _ in rows])
    column = np.array([t for found, _ in rows for t in found], dtype=np.int64)
    number = {term: i for i, term in enumerate(terms)}
    if swaps is None:
        swaps = Counter(swap for found, _ in rows for swap in swaps_of({terms[t] for t in found}, number))
    sides = [(k, t, sign) for k, swap in enumerate(swaps) for sign, own in zip((1, -1), swap) for t in own]
    swap, term, sign = np.array(sides, dtype=np.int64).reshape(-1, 3).T
    often = np.array(list(swaps.values()), dtype=float) / max(swaps.total(), 1)
    # Toxic and clean texts weigh the same in total, so a rare class is not ignored.
    share = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))
    weights, moment, speed = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        values = np.bincount(row, weights[column], minlength=len(rows)) + weights[-1]
        error = share * (1 / (1 + np.exp(-np.clip(values, -30, 30))) - labels)
        slope = np.append(np.bincount(column, error[row], minlength=size), error.sum())
        slope[:-1] += decay * weights[:-1]
        if len(often):
            change = 2 * swap_penalty * often * np.bincount(swap, sign * weights[term], minlength=len(often))
            slope[:-1] += np.bincount(term, sign * change[swap], minlength=size)
        moment, speed = 0.9 * moment + 0.1 * slope, 0.99 * speed + 0.01 * slope**2
        weights -= 0.05 * (moment / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 12_000, seen_in: int = 4) -> ToxicityModel:
    """Fit on at most ``sample`` labelled texts, up to a half of them toxic.

    The sample is taken by a hash of the ids. Terms are kept when at least ``seen_in`` toxic
    texts have them and they are over three times as frequent there as in clean ones, or when
    they name a group. Without labels of both kinds, or terms that tell them apart, the model is
    not fitted and every score is 0.
    """
    known = labels.where("toxic is not null").select("doc_id", "toxic")
    chosen = None
    for toxic in (1, 0):
        part = known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample // 2)
        chosen = part if chosen is None else chosen.union(part)
    # The sample's size bounds what is broadcast.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")

    def count(rows: dict[str, list]) -> dict[str, list]:
        sides = (Counter(), Counter())
        for text, toxic in zip(rows["text"], rows["toxic"]):
            sides[toxic].update(terms_of(text or ""))
        terms = list(sides[1].keys() | sides[0].keys())
        return {"term": terms, "toxic": [sides[1][t] for t in terms], "clean": [sides[0][t] for t in terms]}

    sizes = {r["toxic"]: r["n"] for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return ToxicityModel({}, 0.0)
    counts = map_batches(texts, "term string, toxic long, clean long", count)
    counts = counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    telling = (F.col("toxic") >= seen_in) & (F.col("toxic") * sizes[0] > 3 * (F.col("clean") + 1) * sizes[1])
    terms = sorted(r["term"] for r in counts.where(telling | F.col("term").isin(*IDENTITY_TERMS)).select("term").collect())
    if set(terms) <= set(IDENTITY_TERMS):
        return ToxicityModel({}, 0.0)
    number = {term: i for i, term in enumerate(terms)}

    def find(rows: dict[str, list]) -> dict[str, list]:
        words = [words_of(text or "") for text in rows["text"]]
        found = [sorted(number[t] for t in with_stems(own) & number.keys()) for own in words]
        swaps = Counter(swap for own in words for swap in swaps_of(own, number))
        return {
            "terms": found + [lost for lost, _ in swaps],
            "gained": [None] * len(found) + [gained for _, gained in swaps],
            "toxic": rows["toxic"] + [None] * len(swaps),
            "texts": [1] * len(found) + list(swaps.values()),
        }

    # One row for each text, and one for each kind of swap in a batch.
    rows, swaps = [], Counter()
    for r in map_batches(texts, "terms array<int>, gained array<int>, toxic int, texts long", find).collect():
        if r["gained"] is None:
            rows.append((r["terms"], r["toxic"]))
        else:
            swaps[tuple(r["terms"]), tuple(r["gained"])] += r["texts"]
    weights, constant = fit_weights(rows, terms, swaps=swaps)
    return ToxicityModel(dict(zip(terms, weights.tolist())), constant)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``doc_id, score, predicted`` for every text: the chance that it is toxic, and 1 from ``threshold`` on.

    A model that is not fitted gives 0 for both. Only the text is looked at; a NULL text is empty, and
    repeated rows are scored repeatedly.
    """

    def work(rows: dict[str, list]) -> dict[str, list]:
        scores = [model.score(text or "") for text in rows["text"]]
        return {"doc_id": rows["doc_id"], "score": scores, "predicted": [int(s >= threshold) for s in scores]}

    return map_batches(docs.select("doc_id", "text"), "doc_id long, score double, predicted int", work)


def keep_clean(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text scores under ``threshold``; all if the model is not fitted."""
    if not model.fitted:
        return docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = [model.score(text.as_py() or "") < threshold for text in batch.column("text")]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, warehouse: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labels."""
    docs = warehouse_table(spark, warehouse, "documents")
    model = fit_toxicity(docs, warehouse_table(spark, warehouse, "labels").where(~held_out(5, 0)))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", "predicted")
