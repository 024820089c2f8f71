"""CSV export files: Spark's parse and validation against a plain-Python reading of the rules."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re
import tempfile

import pyarrow.parquet as pq
import pytest
from tablekit.session import new_folder
from tablekit.sources import read_csv_as_view
from tests.conftest import assert_same_multiset


def write_files(folder: str, table: str) -> dict[str, list[tuple[int, str]]]:
    """Write each file of ``csv_lines`` into a new local folder, lines joined by line feeds."""
    files: dict[str, list[tuple[int, str]]] = {}
    for row in pq.read_table(table).to_pylist():
        files.setdefault(row["file_name"], []).append((row["line_no"], row["line"]))
    os.makedirs(folder)
    for name, lines in files.items():
        lines.sort()
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
            out.write("\n".join(text for _, text in lines))
    return files


def split_fields(text: str) -> list[str] | None:
    """Split on commas outside quotes; quotes removed, doubled quotes undone; None if unclosed."""
    fields, current, quoted, i = [], [], False, 0
    while i < len(text):
        c = text[i]
        if quoted:
            if c == '"':
                if i + 1 < len(text) and text[i + 1] == '"':
                    current.append('"')
                    i += 2
                    continue
                quoted = False
            else:
                current.append(c)
        elif c == ",":
            fields.append("".join(current))
            current = []
        elif c == '"':
            quoted = True
        else:
            current.append(c)
        i += 1
    if quoted:
        return None
    fields.append("".join(current))
    return fields


def real_date(text: str) -> dt.date | None:
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def expected_outcome(files):
    valid, rejected = [], []
    for name, lines in files.items():
        for line_no, line in lines:
            text = line.removeprefix("\ufeff").removesuffix("\r")
            if line_no == 1 or text == "":
                continue
            fields = split_fields(text)
            if fields is None or len(fields) != 4:
                rejected.append((name, line_no, line, "field_count"))
                continue
            day, code, number, comment = fields
            if day != "" and real_date(day) is None:
                rejected.append((name, line_no, line, "bad_date"))
                continue
            trimmed = number.strip(" ")
            if number != "" and not re.fullmatch(r"-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)", trimmed):
                rejected.append((name, line_no, line, "bad_number"))
                continue
            valid.append((
                name, line_no, real_date(day) if day else None, code or None,
                float(trimmed) if number != "" else None, comment or None,
            ))
    return valid, rejected


@pytest.fixture(params=["sf0.01", "odd"])
def exports(request, root, spark):
    table = os.path.join(root, request.param, "csv_lines.parquet")
    if not os.path.exists(table):
        pytest.skip(f"no csv_lines in {request.param}")
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "landing")
    return folder, write_files(folder, table)


def test_csv_view_reads_every_record_as_text(spark, exports):
    folder, files = exports
    expected = []
    for lines in files.values():
        for line_no, line in lines:
            text = line.removeprefix("\ufeff").removesuffix("\r")
            if line_no == 1 or text == "":
                continue
            fields = next(csv.reader(io.StringIO(text)))
            fields = (fields + [""] * 4)[:4]
            expected.append(tuple(f if f != "" else None for f in fields))
    df = read_csv_as_view(spark, folder, "exports_view_test")
    assert df.columns == ["date", "colonne1", "colonne2", "colonne3"]
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string"] * 4
    assert_same_multiset(spark.table("exports_view_test").collect(), expected)


def test_csv_view_with_a_given_schema_reads_without_inference(spark, exports):
    folder, files = exports
    schema = "date string, colonne1 string, colonne2 string, colonne3 string"
    df = read_csv_as_view(spark, folder, "exports_view_schema", schema=schema)
    inferred = read_csv_as_view(spark, folder, "exports_view_inferred")
    assert df.schema == inferred.schema
    assert_same_multiset(df.collect(), inferred.collect())
