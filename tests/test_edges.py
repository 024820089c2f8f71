"""One test per semantic choice the operators pin down."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tablekit.catalog import register_view, sql_query
from tablekit.functions import checked_multiply, is_even, nonnegative_mod, prefixed
from tablekit.operators import at_least_day, at_most, derive_columns, left_join, sort_by, summarise_values
from tablekit.plans.exports import export_csv
from tablekit.plans.sequences import powers
from tablekit.sources import sequence
from tablekit.session import new_folder
from tablekit.sinks.files import ROWS_PER_FILE


def test_sequence_runs_from_one_to_n(spark):
    assert sequence(spark, 0).count() == 0
    assert [r.id for r in sequence(spark, 1).collect()] == [1]
    assert sorted(r.id for r in sequence(spark, 15).collect()) == list(range(1, 16))
    with pytest.raises(ValueError):
        sequence(spark, -1)


def test_integer_overflow_is_an_error(spark):
    df = spark.createDataFrame([(1291,), (2097152,)], "id bigint")
    cube = checked_multiply(checked_multiply(F.col("id"), F.col("id")), F.col("id"))
    assert df.where("id = 1291").select(cube.alias("c")).first().c == 2151685171
    with pytest.raises(Exception, match="overflow"):
        df.where("id = 2097152").select(cube.alias("c")).collect()


def test_powers_ignore_ids_that_are_not_asked_for(spark):
    ids = spark.createDataFrame([(2,), (2097152,), (None,)], "id bigint")
    assert [tuple(r) for r in powers(ids).collect()] == [(2, 4, 8, True)]


def test_remainder_is_never_negative(spark):
    df = spark.createDataFrame([(-7,), (0,), (7,), (None,), (-1,)], "a bigint")
    got = [r.m for r in df.select(nonnegative_mod(F.col("a"), 5).alias("m")).collect()]
    assert got == [3, 0, 2, None, 4]
    parity = [r.e for r in df.select(is_even(F.col("a")).alias("e")).collect()]
    assert parity == [False, True, False, None, False]


def test_null_part_makes_the_label_null(spark):
    df = spark.createDataFrame([(1, "ann"), (-2, None), (3, "")], "id bigint, name string")
    got = df.select(prefixed("item_", F.col("id")).alias("l"), prefixed("name:", F.col("name")).alias("t")).collect()
    assert [(r.l, r.t) for r in got] == [("item_1", "name:ann"), ("item_-2", None), ("item_3", "name:")]


def test_aggregates_skip_nulls_and_null_keys_group(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("b", None), (None, 4)], "k string, v bigint")
    got = {r.k: (r.n_rows, r.sum_value) for r in summarise_values(df, ["k"], "v").collect()}
    assert got == {"a": (2, 1), "b": (1, None), None: (1, 4)}


def test_nan_sorts_above_numbers(spark):
    df = spark.createDataFrame([(1, float("nan")), (2, 5.0), (3, None), (4, 25.0)], "id int, x double")
    assert [r.id for r in at_most(df, "x", 20).collect()] == [2]
    got = summarise_values(df, [], "x").first()
    assert got.min_value == 5.0 and str(got.max_value) == "nan" and str(got.sum_value) == "nan"


def test_day_bound_is_inclusive_midnight_in_the_column_type(spark):
    rows = [(dt.datetime(2023, 12, 31, 23, 59, 59, 999999),), (dt.datetime(2024, 1, 1),), (None,)]
    ts = spark.createDataFrame(rows, "t timestamp_ntz")
    assert at_least_day(ts, "t", "2024-01-01").collect()[0].t == dt.datetime(2024, 1, 1)
    assert at_least_day(ts, "t", "2024-01-01").count() == 1
    dates = spark.createDataFrame([(dt.date(2023, 12, 31),), (dt.date(2024, 1, 1),), (None,)], "d date")
    assert [r.d for r in at_least_day(dates, "d", "2024-01-01").collect()] == [dt.date(2024, 1, 1)]


def test_nulls_sort_last_both_ways(spark):
    df = spark.createDataFrame([(2,), (None,), (1,)], "v int")
    assert [r.v for r in sort_by(df, "v").collect()] == [1, 2, None]
    assert [r.v for r in sort_by(df, "v", descending=True).collect()] == [2, 1, None]


def test_limit_bounds(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "v int")
    assert df.limit(0).count() == 0 and df.limit(10).count() == 3


def test_left_join_keeps_left_key_and_suffixes_clashes(spark):
    left = spark.createDataFrame([(1, "l1"), (2, "l2"), (None, "l3")], "id int, v string")
    right = spark.createDataFrame([(1, "r1"), (1, "r2"), (None, "r3")], "user_id int, v string")
    for split in (False, True):
        out = left_join(left, right, "id", "user_id", split_unmatched=split)
        assert out.columns == ["id", "v_x", "v_y"]
        rows = sorted((r.id or 0, r.v_x, r.v_y or "") for r in out.collect())
        assert rows == [(0, "l3", ""), (1, "l1", "r1"), (1, "l1", "r2"), (2, "l2", "")]


def test_csv_round_trip_keeps_every_value(spark):
    # Made-up text values chosen to stress quoting, spaces and line breaks.
    rows = [
        ("a,b", dt.datetime(2024, 1, 1, 1, 2, 3, 456789), 1.5),
        ('say "hi"', None, float("nan")),
        ("two\nlines\r", dt.datetime(2024, 2, 29), -0.0),
        ("  padded  ", None, 1e300),
        ("", None, None),
        (None, None, 2.0),
        ("é vs é", None, 0.1),
    ]
    df = spark.createDataFrame(rows, "t string, ts timestamp_ntz, x double")
    folder = new_folder(spark, "edge-csv")
    back = sorted(export_csv(df, folder).collect(), key=repr)
    assert [tuple(map(repr, r)) for r in back] == [tuple(map(repr, r)) for r in sorted(df.collect(), key=repr)]
    with pytest.raises(Exception):
        export_csv(df, folder)
    assert any(name.endswith(".csv") for name in os.listdir(folder.removeprefix("file:")))


def test_csv_files_hold_no_more_rows_than_one_task_should_read(spark):
    folder = new_folder(spark, "many-rows-csv")
    back = export_csv(spark.range(0, 2 * ROWS_PER_FILE + 1, 1, 1), folder)
    assert sum(name.endswith(".csv") for name in os.listdir(folder.removeprefix("file:"))) == 3
    assert back.distinct().count() == 2 * ROWS_PER_FILE + 1


def test_second_registration_wins(spark):
    name = "v_" + uuid.uuid4().hex[:8]
    register_view(spark.createDataFrame([(1,)], "a int"), name)
    register_view(spark.createDataFrame([(2,)], "a int"), name)
    assert [r.a for r in sql_query(spark, f"SELECT a FROM {name}").collect()] == [2]


def test_derivations_see_earlier_results(spark):
    df = spark.createDataFrame([(1,)], "a bigint")
    out = derive_columns(df, [("a", F.col("a") * 2), ("b", F.col("a") * 10)]).first()
    assert (out.a, out.b) == (2, 20)


def test_saving_over_an_existing_table_needs_a_mode(spark):
    from tablekit.catalog import ensure_database, save_table

    name = "edge_db.t_" + uuid.uuid4().hex[:8]
    ensure_database(spark, "edge_db", new_folder(spark, "edge-db"))
    save_table(spark.range(3), name)
    with pytest.raises(Exception, match="(?i)already exists"):
        save_table(spark.range(5), name)
    assert save_table(spark.range(5), name, mode="overwrite").count() == 5


def test_sql_literals_bind_as_parameters(spark):
    text = "Hello from Spark!"
    rows = sql_query(spark, "SELECT :m AS message", args={"m": text}).collect()
    assert [tuple(r) for r in rows] == [(text,)]
    bound = sql_query(spark, "SELECT count(*) AS n FROM {t} WHERE id >= :low", args={"low": 2}, t=spark.range(5))
    assert bound.first().n == 3


def test_integer_sums_raise_on_overflow_in_any_session(spark):
    from tablekit.functions import checked_sum

    big = 2**62
    df = spark.createDataFrame([("a", big), ("a", big), ("b", 1), ("b", None), ("c", None)], "k string, v bigint")
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            ok = df.where("k <> 'a'").groupBy("k").agg(checked_sum(F.col("v")).alias("s"))
            assert {r.k: r.s for r in ok.collect()} == {"b": 1, "c": None}
            with pytest.raises(Exception, match="overflow"):
                df.groupBy("k").agg(checked_sum(F.col("v")).alias("s")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_export_modes(spark):
    from tablekit.plans.exports import export_parquet

    df = spark.range(4)
    folder = new_folder(spark, "edge-modes")
    assert export_parquet(df, folder).count() == 4
    with pytest.raises(Exception, match="(?i)already exists"):
        export_parquet(df, folder)
    assert export_parquet(df, folder, mode="append").count() == 8
    assert export_parquet(df, folder, mode="overwrite").count() == 4
