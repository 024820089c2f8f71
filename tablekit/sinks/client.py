"""Fetching a result to the client.

Fetching moves every row into the driver process, so it is the last step of a job and the
result must fit in driver memory; Spark refuses results above ``spark.driver.maxResultSize``.
Rows travel as Arrow batches, which keeps types exact: zone-less timestamps stay zone-less
with microseconds, and NULL stays distinct from the empty string.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame


def fetch_arrow(df: DataFrame) -> pa.Table:
    """Run ``df`` on the cluster and return all of its rows as an Arrow table."""
    return df.toArrow()


def collect_to_client(df: DataFrame) -> tuple[pa.Table, DataFrame]:
    """Fetch ``df`` to the client; return the fetched table and a DataFrame built from it.

    The DataFrame is a local relation over the fetched rows, with ``df``'s schema; no
    further work runs on the cluster's copy.
    """
    table = fetch_arrow(df)
    return table, df.sparkSession.createDataFrame(table, schema=df.schema)
