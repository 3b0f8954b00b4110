"""Keys that tie a document's measures back to its row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Java regular expression of a word: anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def text_key(text: str = "text") -> Column:
    """A 64-bit key of a row's text.

    Together with the row's id it tells apart rows that share an id; rows
    equal in both are copies and get the same results."""
    return F.xxhash64(F.col(text))


def join_back(rows: DataFrame, found: DataFrame, keys: list[str]) -> DataFrame:
    """Left join by ``keys``, NULL matching NULL; the keys of ``found`` are dropped.

    ``found`` has at most one row per key and only columns that ``rows`` lacks."""
    right = found.withColumnsRenamed({k: f"__found_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"__found_{k}")) for k in keys]
    return rows.join(right, same, "left").drop(*(f"__found_{k}" for k in keys))
