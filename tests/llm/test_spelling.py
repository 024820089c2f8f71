"""Spelling variants against a plain comparison of all words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tablekit.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(words: list[str]) -> set[tuple]:
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 2 * counts[word]:
            form[word] = best
    rows = set()
    for word in counts:
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, counts[word], len(near[word]), counts.get(form.get(word))))
    return rows


def test_variants_match_a_plain_comparison(spark):
    rng = random.Random(8)
    stems = ["".join(rng.choice("abé") for _ in range(rng.randint(4, 9))) for _ in range(60)] + ["aaaaa", "aaaaaa", "aaaaaaa"]
    words = []
    for stem in stems:
        words += [stem] * rng.choice([3, 6, 12, 24, 48])
        for _ in range(3):
            at = rng.randrange(len(stem))
            words += [rng.choice([stem[:at] + stem[at + 1 :], stem[:at] + "ÿ" + stem[at:], stem[:at] + "b" + stem[at + 1 :]])] * 3
    words += ["x" * 50_000] * 9 + ["x" * 50_001] * 3
    df = spark.createDataFrame([(w,) for w in words] + [(None,)], "word string")
    found = {tuple(r) for r in spelling.spelling_variants(df).collect()}
    assert found == plain_variants(words)
    assert any(r[1] and r[1] != r[2] for r in found)
    assert spelling.spelling_variants(df.where("false")).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(df, times=1)


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "Étude ÉTUDE naïve3x, don't"), (2, None), (3, ""), (None, "ok ×")], "doc_id long, text string")
    found = [tuple(r) for r in spelling.words_in(docs).collect()]
    assert found == [(1, "Étude"), (1, "Étude"), (1, "naïve"), (1, "x"), (1, "don"), (1, "t"), (None, "ok"), (None, "×")]
