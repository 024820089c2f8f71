"""Sums and means of doubles are the exact values rounded once, whatever the task order."""

from __future__ import annotations

import math
import random
from fractions import Fraction

from tablekit.operators import summarise_values
from tablekit.plans.facts import code_summary


def _expected(values):
    kept = [v for v in values if v is not None]
    if not kept:
        return None, None, None, None
    if any(math.isnan(v) for v in kept):
        total = float("nan")
    elif any(math.isinf(v) for v in kept):
        total = sum(kept)
    else:
        total = None
    if total is None:
        exact = sum(Fraction(v) for v in kept)
        return float(exact), float(exact / len(kept)), min(kept), max(kept)
    numbers = [v for v in kept if not math.isnan(v)]
    low = min(numbers) if numbers else float("nan")
    high = float("nan") if any(math.isnan(v) for v in kept) else max(kept)
    return total, total / len(kept), low, high


def _same(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


def test_exact_sum_and_mean_of_awkward_doubles(spark):
    rng = random.Random(7)
    pool = [0.1, 0.2, 0.3, 212.49, -5.5, 1e9 + 0.01, 1e-310, 5e-324, 2.0**52, 2.0**-1022, -0.0, 0.0, 1e300, -1e300]
    rows = []
    for i in range(4000):
        rows.append((i % 5, rng.choice(pool) * rng.random() if i % 11 else rng.choice(pool)))
    # Groups with NULL only, NaN, infinities of both signs, and one value.
    rows += [(10, None), (10, None), (11, float("nan")), (11, 3.0), (12, float("inf")), (12, 1.0),
             (13, float("inf")), (13, float("-inf")), (14, 42.0), (15, float("nan"))]
    df = spark.createDataFrame(rows, "k int, x double")
    got = {r["k"]: r for r in summarise_values(df, ["k"], "x").collect()}
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    for k, values in groups.items():
        total, mean, low, high = _expected(values)
        r = got[k]
        assert r["n_rows"] == len(values)
        assert _same(r["sum_value"], total), (k, r["sum_value"], total)
        assert _same(r["mean_value"], mean), (k, r["mean_value"], mean)
        assert _same(r["min_value"], low), (k, r["min_value"], low)
        assert _same(r["max_value"], high), (k, r["max_value"], high)


def test_code_summary_sums_are_exact_on_the_fact_table(spark, odd):
    import pyarrow.parquet as pq

    table = pq.read_table(f"{odd}/daily_facts.parquet", columns=["colonne1", "colonne2"]).to_pylist()
    groups = {}
    for row in table:
        groups.setdefault(row["colonne1"], []).append(row["colonne2"])
    got = {r["colonne1"]: r for r in code_summary(spark.read.parquet(f"{odd}/daily_facts.parquet")).collect()}
    assert set(got) == set(groups)
    for code, values in groups.items():
        total, mean, low, high = _expected(values)
        r = got[code]
        assert r["n_rows"] == len(values)
        assert _same(r["sum_colonne2"], total) and _same(r["mean_colonne2"], mean)
        assert _same(r["min_colonne2"], low) and _same(r["max_colonne2"], high)
    assert sum(r["n_rows"] for r in got.values()) == len(table)
