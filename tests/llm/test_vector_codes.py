"""Vector codes against a plain search over all entries."""

from __future__ import annotations

import numpy as np
import pytest

from tablekit.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, code string, label int"


def plain_codes(rows: dict[int, list[float]], parts: int, entries: int, rounds: int) -> dict[int, tuple[str, int]]:
    ids = sorted(rows)
    whole = np.floor(np.array([rows[i] for i in ids], np.float32).astype(float) * 1024).astype(int)
    codes, errors = [""] * len(ids), np.zeros(len(ids), int)
    for part in np.split(whole, parts, axis=1):
        book = part[:entries].copy()
        for turn in range(rounds + 1):
            distances = ((part[:, None] - book[None]) ** 2).sum(2)
            nearest = distances.argmin(1)
            if turn < rounds:
                for k in set(nearest):
                    book[k] = part[nearest == k].sum(0) // (nearest == k).sum()
        codes = [code + f"{k:02x}" for code, k in zip(codes, nearest)]
        errors += distances.min(1)
    return {i: (code, int(error)) for i, code, error in zip(ids, codes, errors)}


@pytest.mark.parametrize("width", [1, 3, 8])
def test_codes_match_a_plain_search(spark, width):
    rng = np.random.default_rng(width)
    rows = {i: rng.normal(size=4 * width).round(1).tolist() for i in range(300)}
    rows |= {i: rows[i - 200] for i in range(300, 360)}
    odd = [None, [], [None] * 4 * width, [float("nan")] * 4 * width, [float("inf")] * 4 * width, [1e30] * 4 * width, [0.5] * 7]
    table = [(i, own, "own", i % 3) for i, own in rows.items()] + [(1000 + i, own, None, None) for i, own in enumerate(odd)]
    df = spark.createDataFrame(table, SCHEMA).repartition(5)
    books = vector_codes.fit_codebooks(df, entries=20, rounds=3)
    coded = vector_codes.encode_vectors(df, books)
    assert coded.columns == ["vec_id", "label", "code", "error"]
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == plain_codes(rows, 4, 20, 3)


def test_the_transform_keeps_distances_and_orders_by_sign_changes():
    rng = np.random.default_rng(3)
    rows = rng.integers(-50, 50, (9, 16))
    changed = vector_codes.walsh_hadamard(rows)
    for a in range(9):
        assert ((changed[a] - changed) ** 2).sum(1).tolist() == (16 * ((rows[a] - rows) ** 2).sum(1)).tolist()
    waves = vector_codes.walsh_hadamard(np.eye(16, dtype=int)).T
    assert [(w[1:] != w[:-1]).sum() for w in waves] == list(range(16))


def test_no_vectors_have_no_codebook(spark, tmp_path):
    nothing = spark.createDataFrame([(1, None, "x", 2)], SCHEMA)
    assert vector_codes.fit_codebooks(nothing) is None
    nothing.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert vector_codes.embedding_codes(spark, str(tmp_path)).count() == 0


def test_errors_add_up_by_label(spark, sf001):
    rows = vector_codes.embedding_codes(spark, sf001).collect()
    labels = {r.vec_id: r.label for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()}
    total: dict = {}
    for r in rows:
        total[labels[r.vec_id]] = total.get(labels[r.vec_id], 0) + r.error
    assert len(rows) == len(labels) and all(r.label_error == total[labels[r.vec_id]] for r in rows)
