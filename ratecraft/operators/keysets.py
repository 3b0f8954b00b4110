"""Restricting a table to a set of keys found by a cheaper pass.

Reports that only concern repeated or shared keys first find those keys from
the key column alone (a pruned scan and a small shuffle), then keep the
table's rows for those keys with a semi-join.  The key set is stored in the
shared scratch folder, so it is computed once and Spark plans the join by its
real size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.workspace import stored


def rows_with_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in ``keys`` (NULL matches NULL)."""
    k = keys.select(F.col(key).alias("__key"))
    return df.join(k, df[key].eqNullSafe(k["__key"]), "left_semi")


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys on two or more rows of ``df`` (non-NULL), stored."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    return stored(counts.where(F.col("__n") >= 2).select(key), "repeated-keys")


def shared_keys(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Keys present in both tables (NULL counts as a key), stored."""
    ka = a.select(key).distinct()
    kb = b.select(F.col(key).alias("__b")).distinct()
    return stored(ka.join(kb, ka[key].eqNullSafe(kb["__b"]), "left_semi"), "shared-keys")
