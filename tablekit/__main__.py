"""Run one job on a warehouse folder from the command line.

    spark-submit --py-files tablekit.zip tablekit/__main__.py \\
        tablekit.plans.facts:code_report_since_cutoff hdfs:///warehouse --output hdfs:///out/report

    python -m tablekit tablekit.plans.scores:leaderboard /data/warehouse --show 20

A job is any function of ``(spark, warehouse)`` that returns a DataFrame, named as
``module:function``. Its result is written as Parquet to ``--output`` (a folder that must
not exist yet), or its first rows are printed with ``--show``.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from tablekit.sinks import write_parquet


def resolve(target: str):
    module_name, _, function_name = target.partition(":")
    if not function_name:
        raise SystemExit(f"name the job as module:function, got {target!r}")
    return getattr(importlib.import_module(module_name), function_name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tablekit", description="Run a tablekit job.")
    parser.add_argument("job", help="module:function taking (spark, warehouse)")
    parser.add_argument("warehouse", help="folder holding <table>.parquet datasets")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--ui", action="store_true", help="serve Spark's web UI while the job runs")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"tablekit {args.job}")
    if not args.ui:
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    result = resolve(args.job)(spark, args.warehouse)
    if args.output:
        write_parquet(result, args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
