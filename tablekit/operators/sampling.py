"""Random row sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame


def bernoulli_sample(df: DataFrame, fraction: float, seed: int | None = None) -> DataFrame:
    """Keep each row, every repeated copy on its own, with probability ``fraction``.

    Spark's sampler draws per row inside each task, so sampling needs no shuffle and no
    count of the input.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must be within [0, 1]: {fraction}")
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
