"""The command-line runner resolves module:function names and writes or shows results."""

from __future__ import annotations

import pytest

from tablekit.__main__ import resolve
from tablekit.plans import facts
from tablekit.session import new_folder
from tablekit.sinks import write_parquet


def test_resolve_names_a_job():
    assert resolve("tablekit.plans.facts:code_report_since_cutoff") is facts.code_report_since_cutoff
    with pytest.raises(SystemExit):
        resolve("tablekit.plans.facts")


def test_job_result_written_to_a_new_folder(spark, sf001):
    out = new_folder(spark, "cli")
    write_parquet(resolve("tablekit.plans.facts:count_facts_per_date")(spark, sf001), out)
    assert spark.read.parquet(out).count() == facts.count_facts_per_date(spark, sf001).count()
