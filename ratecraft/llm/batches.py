"""How much text a Python worker gets at once."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession, most: int = 4 << 20) -> Iterator[None]:
    """Jobs run inside send rows to Python workers in batches of about ``most`` bytes.

    Batches are held by the executor and by the worker, once for every running
    task, so tables of whole texts need less memory.  The session's own limit
    returns afterwards."""
    before = spark.conf.get(_LIMIT)
    spark.conf.set(_LIMIT, most)
    try:
        yield
    finally:
        spark.conf.set(_LIMIT, before)
