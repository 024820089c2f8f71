"""Checked arithmetic and remainders agree with Python integers; overflow raises."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tablekit.functions import checked_add, checked_multiply, checked_subtract, nonnegative_mod

LOW, HIGH = -(2**63), 2**63 - 1


def _fits(v: int) -> bool:
    return LOW <= v <= HIGH


def test_results_match_python_where_they_fit(spark):
    rng = random.Random(11)
    edges = [0, 1, -1, 2, -2, 7, -7, 3037000499, -3037000499, 2**31, HIGH, LOW, HIGH // 2, LOW // 2]
    pairs = [(rng.choice(edges), rng.choice(edges)) for _ in range(300)]
    pairs += [(rng.randint(-(10**9), 10**9), rng.randint(-(10**9), 10**9)) for _ in range(700)]
    pairs += [(None, 5), (5, None)]
    ops = {
        "add": (checked_add, lambda a, b: a + b),
        "sub": (checked_subtract, lambda a, b: a - b),
        "mul": (checked_multiply, lambda a, b: a * b),
    }
    for name, (spark_op, py_op) in ops.items():
        fitting = [(a, b) for a, b in pairs if a is None or b is None or _fits(py_op(a, b))]
        df = spark.createDataFrame(fitting, "a bigint, b bigint")
        got = [(r.a, r.b, r.c) for r in df.select("a", "b", spark_op(F.col("a"), F.col("b")).alias("c")).collect()]
        for a, b, c in got:
            assert c == (None if a is None or b is None else py_op(a, b)), (name, a, b, c)
        overflowing = [(a, b) for a, b in pairs if a is not None and b is not None and not _fits(py_op(a, b))]
        if overflowing:
            bad = spark.createDataFrame(overflowing[:1], "a bigint, b bigint")
            with pytest.raises(Exception, match="overflow"):
                bad.select(spark_op(F.col("a"), F.col("b"))).collect()


def test_remainders_are_python_modulo(spark):
    rng = random.Random(5)
    values = [rng.randint(-(10**12), 10**12) for _ in range(500)] + [LOW, HIGH, 0, None]
    df = spark.createDataFrame([(v,) for v in values], "a bigint")
    for divisor in (2, 5, 7, 1000):
        got = [(r.a, r.m) for r in df.select("a", nonnegative_mod(F.col("a"), divisor).alias("m")).collect()]
        assert all(m == (None if a is None else a % divisor) for a, m in got)
    with pytest.raises(ValueError):
        nonnegative_mod(F.col("a"), 0)
