"""Operators that cut large groups give the same rows as plain Python, whatever the group sizes."""

from __future__ import annotations

import datetime as dt
import importlib
import math
import os
import random
import unicodedata
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from tablekit.operators import items_bought_together, last_earlier, profile_columns, settle_in_order, values_at_shares
from tablekit.plans.facts import refund_comment_words, refunds_matched_to_payments
from tablekit.plans.profile import JOINABLE_TABLES, joinable_columns, shared_values, warehouse_profile
from tablekit.session import SMALL_TASKS, small_tasks, staged
from tests.conftest import assert_same_multiset


def test_values_at_shares_of_any_doubles(spark):
    rng = random.Random(4)
    special = [0.0, -0.0, 5e-324, -5e-324, 1.7976931348623157e308, -1.7976931348623157e308, math.inf, -math.inf, 1.0, 1.0 + 2**-52]
    rows = [(None, 3.5), ("none", None), ("none", math.nan)]
    for group in ("a", "b", "hot", None):
        for _ in range(2000 if group == "hot" else rng.randint(1, 60)):
            rows.append((group, rng.choice([rng.choice(special), rng.gauss(0, 1) * 10 ** rng.randint(-30, 30), round(rng.random(), 1)])))
    shares = {"low": (1, 4), "middle": (1, 2), "top": (1, 1)}
    groups: dict = {}
    for group, value in rows:
        if value is not None and not math.isnan(value):
            groups.setdefault(group, []).append(value)
    expected = set()
    for group, values in groups.items():
        values.sort()
        expected.add((group, *(values[math.ceil(len(values) * part / whole) - 1] for part, whole in shares.values())))
    df = spark.createDataFrame(rows, "code string, amount double")
    assert {tuple(r) for r in values_at_shares(df, ["code"], "amount", shares).collect()} == expected
    assert values_at_shares(df.where("false"), ["code"], "amount", shares).count() == 0


def test_last_earlier_row_of_a_busy_key(spark):
    rng = random.Random(6)
    start = dt.datetime(2024, 3, 30, 22)
    events = [(rng.choice([1, 1, 1, 2, None]), start + dt.timedelta(minutes=rng.randint(0, 900) // 7 * 7), n, rng.choice(["x", "y", None])) for n in range(400)]
    events += [(1, None, 1000, "x"), events[0], events[0]]
    df = spark.createDataFrame(events, "user long, at timestamp_ntz, id long, kind string")
    asked = [(user, at) for user, at, n, _ in events if n % 3 == 0] + [(3, start), (1, start - dt.timedelta(days=9))]
    left = spark.createDataFrame(asked, "user long, at timestamp_ntz")
    expected = []
    for user, at in asked:
        before = [(t, n, k) for u, t, n, k in events if None not in (user, at, t) and u == user and t < at]
        expected.append((user, at, *max(before, key=lambda r: (r[0], r[1], r[2] or ""), default=(None, None, None))))
    found = last_earlier(left, df, "user", "at", ["id", "kind"]).selectExpr("user", "at", "earlier.at", "earlier.id", "earlier.kind")
    assert_same_multiset(found.collect(), expected)


@pytest.mark.parametrize("large", [1, 4, 1000])
def test_pairs_do_not_depend_on_what_counts_as_large(spark, large):
    rng = random.Random(7)
    baskets = {b: rng.sample(range(25), rng.randint(1, 6)) for b in range(60)} | {100: list(range(25)), 101: list(range(5, 40)), 102: [90, 91]}
    rows = [(b, i) for b, items in baskets.items() for i in items] * 2 + [(1, None), (None, 5), (None, 6)]
    counts = Counter(i for items in baskets.values() for i in items)
    together = Counter(pair for items in baskets.values() for pair in combinations(sorted(items), 2))
    expected = [
        (a, b, n, counts[a], counts[b], n * len(baskets) / (counts[a] * counts[b])) for (a, b), n in together.items() if n >= 2
    ]
    df = spark.createDataFrame(rows, "basket long, item long")
    assert_same_multiset(items_bought_together(df, "basket", "item", large=large).collect(), expected)
    assert items_bought_together(df.where("false"), "basket", "item").count() == 0


def test_profile_of_odd_columns(spark):
    rows = [("b", math.nan, None), ("B", -0.0, None), ("", 0.0, None), ("\U0001f600", 1e300, None), ("\uffee", None, None), ("b", 1.5, None)]
    profile = profile_columns(spark.createDataFrame(rows, "`a.b` string, x double, nothing date"))
    found = {r.column_name: tuple(r)[1:] for r in profile.collect()}
    assert found["a.b"] == (6, 0, 5, "", "\U0001f600")
    assert found["x"][:3] == (6, 1, 4) and float(found["x"][3]) == 0 and found["x"][4] == "NaN"
    assert found["nothing"] == (6, 6, 0, None, None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_of_the_warehouse(spark, root, folder):
    found = {(r.table_name, r.column_name): r for r in warehouse_profile(spark, os.path.join(root, folder)).collect()}
    assert len(found) == 12
    for (table, column), row in found.items():
        values = pq.read_table(os.path.join(root, folder, f"{table}.parquet"), columns=[column])[column].to_pylist()
        present = ["nan" if v != v else v for v in values if v is not None]
        assert (row.total, row.missing, row.distinct_values) == (len(values), len(values) - len(present), len(set(present)))
        ordered = [v for v in present if v != "nan"]
        read = {int: int, float: float, str: str, dt.date: dt.date.fromisoformat, dt.datetime: dt.datetime.fromisoformat}[type(ordered[0])]
        assert read(row.min_value) == min(ordered)
        assert row.max_value == "NaN" if "nan" in present else read(row.max_value) == max(ordered)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_words_of_comments(spark, root, folder):
    records = {r["row_id"]: r for r in pq.read_table(os.path.join(root, folder, "daily_facts.parquet")).to_pylist()}
    counts, refunds = Counter(), Counter()
    for r in records.values():
        if r["colonne2"] is not None and r["colonne2"] == r["colonne2"]:
            text = unicodedata.normalize("NFC", unicodedata.normalize("NFD", r["colonne3"] or "").casefold())
            words = set("".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in text).split(" ")) - {""}
            counts.update(words)
            refunds.update(words if r["colonne2"] < 0 else ())
    expected = [(word, n, refunds[word], refunds[word] / n) for word, n in counts.items()]
    assert_same_multiset(refund_comment_words(spark, os.path.join(root, folder)).collect(), expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_columns_that_share_values(spark, root, folder):
    held = {}
    for table in JOINABLE_TABLES:
        data = pq.read_table(os.path.join(root, folder, f"{table}.parquet"))
        for field in data.schema:
            if str(field.type) in ("int32", "int64", "string", "large_string"):
                held[table, field.name] = set(data[field.name].to_pylist()) - {None}
    expected = [
        (*a, *b, len(held[a]), len(held[a] & held[b]), len(held[a] & held[b]) / len(held[a]))
        for a in held for b in held if a != b and held[a] & held[b]
    ]
    assert_same_multiset(joinable_columns(spark, os.path.join(root, folder)).collect(), expected)


def settled_one_by_one(rows):
    """Each claim with its offer, by trying all offers; rows are (key, day, number, claims)."""
    offers: dict = {}
    for key, day, number, claims in sorted(rows, key=lambda r: r[1:3]):
        if not claims:
            offers.setdefault(key, []).append((day, number))
    found = []
    for key, day, number, claims in sorted(rows, key=lambda r: r[1:3]):
        if claims:
            left = offers.get(key, [])
            found.append((key, day, number, *(left.pop(0) if left and left[0][0] <= day else (None, None))))
    return found


@pytest.mark.parametrize("block_bits", [0, 3, 20])
def test_claims_are_settled_whatever_the_blocks(spark, block_bits):
    rng = random.Random(11)
    start, numbers = dt.date(2024, 2, 27), rng.sample(range(-300, 2000), 900)
    rows = [(rng.choice(["a", "a", "a", "b", "", None]), start + dt.timedelta(days=rng.randint(0, 12)), n, rng.random() < 0.5) for n in numbers]
    rows += [("late offer", start, 5000, True), ("late offer", start + dt.timedelta(days=1), 5001, False)]
    df = spark.createDataFrame([*rows, ("a", None, 9000, True)], "code string, day date, id long, claims boolean")
    found = settle_in_order(df, ["code"], "day", "id", "claims", block_bits)
    flat = found.selectExpr("code", "claim.day", "claim.id", "offer.day", "offer.id")
    assert_same_multiset(flat.collect(), settled_one_by_one(rows))
    assert settle_in_order(df.where("false"), ["code"], "day", "id", "claims").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refunds_take_the_earliest_payment_left(spark, root, folder):
    records = {r["row_id"]: r for r in pq.read_table(os.path.join(root, folder, "daily_facts.parquet")).to_pylist()}
    rows = [
        ((r["colonne1"], abs(r["colonne2"])), r["date"], r["row_id"], r["colonne2"] < 0)
        for r in records.values() if r["date"] and r["colonne2"] and r["colonne2"] == r["colonne2"]
    ]
    expected = [(n, offer, key[0], -key[1], day, offer_day) for key, day, n, offer_day, offer in settled_one_by_one(rows)]
    found = refunds_matched_to_payments(spark, os.path.join(root, folder)).collect()
    assert_same_multiset(found, expected)
    assert any(r.payment_id for r in found)


def task_settings(spark):
    return {key: spark.conf.get(key) for key in SMALL_TASKS}


HEAVY = {
    "tablekit.operators.pairs": lambda df: items_bought_together(df, "code", "id"),
    "tablekit.operators.settlement": lambda df: settle_in_order(df, ["code"], "day", "id", "claims"),
    "tablekit.operators.profile": profile_columns,
    "tablekit.plans.profile": lambda df: shared_values({"table": df}),
}


@pytest.mark.parametrize("module", HEAVY)
def test_heavy_steps_run_in_small_tasks(spark, monkeypatch, module):
    before, seen = task_settings(spark), []
    monkeypatch.setattr(importlib.import_module(module), "staged", lambda *a: seen.append(task_settings(spark)) or staged(*a))
    rows = [(n, n % 2, dt.date(2024, 1, 1), n > 2) for n in range(5)]
    HEAVY[module](spark.createDataFrame(rows, "id bigint, code bigint, day date, claims boolean"))
    assert seen and all(int(found[key]) <= most for found in seen for key, most in SMALL_TASKS.items())
    assert task_settings(spark) == before


def test_settings_for_smaller_tasks_are_kept(spark):
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    try:
        for given, inside in (("1m", "1m"), ("2gb", str(SMALL_TASKS[key])), ("4096", "4096")):
            spark.conf.set(key, given)
            with pytest.raises(ZeroDivisionError), small_tasks(spark):
                assert spark.conf.get(key) == inside
                raise ZeroDivisionError
            assert spark.conf.get(key) == given
    finally:
        spark.conf.set(key, before)
