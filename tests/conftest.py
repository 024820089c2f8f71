"""Shared fixtures: one local Spark session, the test tables, and DuckDB for expected rows."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def root() -> str:
    return data_root()


@pytest.fixture(scope="session")
def sf001(root) -> str:
    return os.path.join(root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(root) -> str:
    return os.path.join(root, "sf0.01")


@pytest.fixture(scope="session")
def odd(root) -> str:
    path = os.path.join(root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("tablekit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(sql: str, folder: str) -> list[tuple]:
    """Run ``sql`` in DuckDB over views named after the tables of ``folder``."""
    con = duckdb.connect()
    for file in os.listdir(folder):
        name, _, kind = file.partition(".")
        if kind == "parquet":
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, file)}')")
    return con.execute(sql).fetchall()


def _plain(value):
    if type(value).__name__ == "Decimal":
        return int(value) if value == value.to_integral_value() else float(value)
    return value


def _sort_key(row: tuple) -> tuple:
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, "nan") if math.isnan(v) else (1, f"{v:.6g}"))
        else:
            key.append((2, repr(v)))
    return tuple(key)


def _same_value(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def norm_rows(rows) -> list[tuple]:
    return [tuple(_plain(v) for v in tuple(r)) for r in rows]


def _first_difference(actual: list[tuple], expected: list[tuple]) -> str | None:
    if len(actual) != len(expected):
        return f"{len(actual)} rows, expected {len(expected)}"
    for i, (a, e) in enumerate(zip(actual, expected)):
        if len(a) != len(e) or not all(_same_value(x, y) for x, y in zip(a, e)):
            return f"row {i}: {a!r} != {e!r}"
    return None


def assert_same_multiset(actual, expected) -> None:
    a = sorted(norm_rows(actual), key=_sort_key)
    e = sorted(norm_rows(expected), key=_sort_key)
    difference = _first_difference(a, e)
    assert difference is None, difference


def assert_same_sequence(actual, expected) -> None:
    difference = _first_difference(norm_rows(actual), norm_rows(expected))
    assert difference is None, difference


def plan_text(df) -> str:
    """The formatted physical plan, as ``DataFrame.explain`` prints it."""
    import contextlib
    import io

    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()
