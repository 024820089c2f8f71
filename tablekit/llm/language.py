"""The language of texts, by how a text ranks its letter sequences.

Every language uses some sequences of one to three letters far more often than others. The most
frequent ones of a language, in order, are its profile. A text's own order is compared with each
profile: the distance adds up how many places each sequence is out of place, and sequences that a
profile lacks count as if they came after its end. The closest profile names the language.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm.common import map_batches
from tablekit.llm.quality import held_out
from tablekit.sources import warehouse_table

#: Sequences in a profile.
PROFILE = 400
UNKNOWN = "und"
#: A code point has at most 21 bits, so three of them fit in one integer.
_BITS = 21
_SPACE = ord(" ")
#: Characters looked at in one go; longer texts are counted piece by piece.
_PIECE = 1 << 20


@functools.cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _codes(text: str) -> np.ndarray:
    """The lower-case letters of a text as code points, with one space around and between words."""
    folded = unicodedata.normalize("NFC", f" {text.lower()} ")
    codes = np.frombuffer(folded.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    codes = np.where(_letters()[codes], codes, _SPACE)
    return codes[(codes != _SPACE) | (np.roll(codes, 1) != _SPACE) | (np.arange(len(codes)) == 0)]


def _sequences(text: str) -> Iterator[np.ndarray]:
    """The sequences of one to three characters of each piece; a space may only begin or end one."""
    end = 0
    while end < len(text):
        start, end = end, min(end + _PIECE, len(text))
        while end < len(text) and unicodedata.category(text[end])[0] in "LM":  # not inside a word
            end += 1
        codes = _codes(text[start:end])
        if len(codes) > 2:
            letter = codes != _SPACE
            two = (codes[:-1] << _BITS) | codes[1:]
            three = (two[:-1] << _BITS) | codes[2:]
            yield np.concatenate([codes[letter], two, three[letter[1:-1]]])


def count_sequences(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct letter sequences of a whole text and how often each occurs; none without letters."""
    keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for found in _sequences(text):
        own, often = np.unique(found, return_counts=True)
        if len(keys):
            own, place = np.unique(np.concatenate([keys, own]), return_inverse=True)
            often = np.bincount(place, np.concatenate([counts, often])).astype(np.int64)
        keys, counts = own, often
    return keys, counts


def ranked(keys: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent keys, most frequent first; ties by key."""
    return keys[np.lexsort((keys, -counts))[:size]]


@dataclass
class LanguageProfiles:
    """The ranked letter sequences of each language, looked up by sequence."""

    languages: list[str]
    keys: np.ndarray
    places: np.ndarray
    size: int

    @classmethod
    def of(cls, ranks: dict[str, list[int]], size: int) -> LanguageProfiles:
        """From each language's sequences in order."""
        languages = sorted(ranks)
        keys = np.unique(np.array([key for own in ranks.values() for key in own], np.int64))
        places = np.full((len(languages), len(keys)), size, np.int64)
        for row, language in enumerate(languages):
            places[row, np.searchsorted(keys, ranks[language])] = np.arange(len(ranks[language]))
        return cls(languages, keys, places, size)

    def distances(self, text: str) -> np.ndarray | None:
        """How far each language's order is from the text's, from 0 to 1; None without letters."""
        own = ranked(*count_sequences(text), self.size)
        if not len(own) or not self.languages:
            return None
        at = np.minimum(np.searchsorted(self.keys, own), len(self.keys) - 1)
        places = np.where(self.keys[at] == own, self.places[:, at], self.size)
        return np.abs(places - np.arange(len(own))).sum(1) / (self.size * len(own))

    def predict(self, text: str) -> tuple[str, float]:
        """The closest language (the first by name if several are), and one minus its distance."""
        distances = self.distances(text)
        if distances is None:
            return UNKNOWN, 0.0
        best = int(np.argmin(distances))
        return self.languages[best], float(1 - distances[best])


def fit_languages(docs: DataFrame, size: int = PROFILE) -> LanguageProfiles:
    """The profiles of all languages named in ``docs`` (``text, lang``), from all their texts.

    Rows without a language or text teach nothing. The driver gets ``size`` sequences of each
    language, however large the corpus is.
    """

    def count(rows: dict[str, list]) -> dict[str, list]:
        texts: dict[str, list[str]] = {}
        for text, lang in zip(rows["text"], rows["lang"]):
            texts.setdefault(lang, []).append(text)
        out: dict[str, list] = {"lang": [], "key": [], "n": []}
        for lang, own in texts.items():
            keys, counts = count_sequences("\n".join(own))
            out["lang"] += [lang] * len(keys)
            out["key"] += keys.tolist()
            out["n"] += counts.tolist()
        return out

    known = docs.where("lang is not null and text is not null").select("text", "lang")
    counts = map_batches(known, "lang string, key long, n long", count).groupBy("lang", "key").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "key")
    top = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size)
    ranks: dict[str, list[int]] = {}
    for row in sorted(top.select("lang", "place", "key").collect()):
        ranks.setdefault(row["lang"], []).append(row["key"])
    return LanguageProfiles.of(ranks, size)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """``doc_id, lang_pred, score`` for every whole text of ``docs``.

    The score is 1 for a text that orders its sequences just as the profile does, and near 0 for one
    that shares none. Texts that are NULL or have no letter are ``und`` with a score of 0, and so
    are all texts if no language was learned. Repeated rows are repeated.
    """

    def work(rows: dict[str, list]) -> dict[str, list]:
        found = [profiles.predict(text or "") for text in rows["text"]]
        return {"doc_id": rows["doc_id"], "lang_pred": [lang for lang, _ in found], "score": [score for _, score in found]}

    return map_batches(docs.select("doc_id", "text"), "doc_id long, lang_pred string, score double", work)


def document_languages(spark: SparkSession, warehouse: str) -> DataFrame:
    """The language of all documents, learned from three quarters of them."""
    docs = warehouse_table(spark, warehouse, "documents")
    profiles = fit_languages(docs.where(~held_out(4, 2)))
    found = identify_languages(docs, profiles)
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")
