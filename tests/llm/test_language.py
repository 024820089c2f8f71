"""Languages of texts: held-out accuracy, and counts of letter sequences against plain Python."""

from __future__ import annotations

from collections import Counter

import numpy as np

from tablekit.llm import language


def plain_counts(text: str) -> Counter:
    """Sequences of one to three letters, with a space at the ends of words."""
    spaced = " " + " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split()) + " "
    found = Counter(c for c in spaced if c != " ")
    found.update(spaced[i : i + 2] for i in range(len(spaced) - 1))
    found.update(spaced[i : i + 3] for i in range(len(spaced) - 2) if spaced[i + 1] != " ")
    return found


def test_sequences_are_counted_whole(monkeypatch):
    monkeypatch.setattr(language, "_PIECE", 10)  # a short piece stands for a very long text
    for text in ("Ab, ab!  c3d", "É" * 40, "one two, three four; five six. seven", "漢字かな交じり文 and more"):
        keys, counts = language.count_sequences(text)
        found = {}
        for key, n in zip(keys.tolist(), counts.tolist()):
            codes = []
            while key:
                codes.append(key & 0x1FFFFF)
                key >>= 21
            found["".join(chr(c) for c in reversed(codes))] = n
        assert found == plain_counts(text)


def test_languages_of_unseen_texts(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    lang = {r.doc_id: r.lang for r in docs.collect()}
    rows = [r for r in language.document_languages(spark, sf01).collect()]
    unseen = [r for r in rows if r.held_out]
    assert len(rows) == len(lang) and len(unseen) > 100
    assert np.mean([r.lang_pred == lang[r.doc_id] for r in unseen]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_have_a_defined_language(spark):
    teach = spark.createDataFrame(
        [("the cat and the dog", "en", 1), ("der Hund und die Katze", "de", 2), (None, "fr", 3), ("unnamed", None, 4)],
        "text string, lang string, score int",
    )
    profiles = language.fit_languages(teach)
    assert profiles.languages == ["de", "en"]
    rows = [(1, None), (2, ""), (3, "12 !? \n"), (4, "the dog"), (4, "the dog"), (5, "und der " * 300_000), (None, "die")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = sorted((r.doc_id or 0, r.lang_pred) for r in language.identify_languages(docs, profiles).collect())
    assert found == [(0, "de"), (1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en"), (5, "de")]
    unlearned = language.fit_languages(teach.where("false"))
    assert {(r.lang_pred, r.score) for r in language.identify_languages(docs, unlearned).collect()} == {("und", 0.0)}
    assert language.identify_languages(docs.where("false"), profiles).count() == 0
