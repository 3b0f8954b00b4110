"""Random sampling with a minimum size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame


def sampling_rate(rows: int, fraction: float, minimum: int) -> float:
    """Rate at which a sample of ``rows`` holds about ``fraction`` of them, and
    at least ``minimum``: the larger of ``fraction`` and a rate six standard
    deviations above ``minimum / rows``, so a short sample is practically impossible."""
    if rows <= minimum:
        return 1.0
    return min(1.0, max(fraction, (minimum + 6.0 * math.sqrt(minimum)) / rows))


def sample_at_least(df: DataFrame, rows: int, fraction: float, minimum: int, seed: int) -> DataFrame:
    """Uniform Bernoulli sample of ``df``, which has ``rows`` rows, at ``sampling_rate``.

    Sampling is per partition, in one pass and without a shuffle."""
    rate = sampling_rate(rows, fraction, minimum)
    return df if rate == 1.0 else df.sample(withReplacement=False, fraction=rate, seed=seed)
