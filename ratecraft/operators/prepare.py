"""Stacking, keying and backing up loan tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.loans import ACTUALS_COLUMNS, INPUT_SNAPSHOT_COLUMNS


class SchemaMismatch(ValueError):
    """Two tables do not line up column by column."""


def schema_comparison(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compare two tables by position: names, SQL type names and agreement.

    One row per position up to the larger column count; a side without a
    column there has NULL name and type and counts as a mismatch.  Only the
    two schemas are read, so this costs no scan."""
    lf, rf = left.schema.fields, right.schema.fields
    rows = []
    for i in range(max(len(lf), len(rf))):
        ln, lt = (lf[i].name, lf[i].dataType.simpleString()) if i < len(lf) else (None, None)
        rn, rt = (rf[i].name, rf[i].dataType.simpleString()) if i < len(rf) else (None, None)
        both = ln is not None and rn is not None
        rows.append((i + 1, ln, lt, rn, rt, both and ln == rn, both and lt == rt))
    schema = T.StructType([
        T.StructField("position", T.IntegerType()),
        T.StructField("left_name", T.StringType()),
        T.StructField("left_type", T.StringType()),
        T.StructField("right_name", T.StringType()),
        T.StructField("right_type", T.StringType()),
        T.StructField("same_name", T.BooleanType()),
        T.StructField("same_type", T.BooleanType()),
    ])
    return left.sparkSession.createDataFrame(rows, schema)


def check_union_compatible(left: DataFrame, right: DataFrame) -> None:
    """Raise ``SchemaMismatch`` unless both tables have the same column count
    and the same type at every position (names may differ)."""
    lf, rf = left.schema.fields, right.schema.fields
    if len(lf) != len(rf):
        raise SchemaMismatch(f"column count differs: {len(lf)} vs {len(rf)}")
    for i, (a, b) in enumerate(zip(lf, rf), start=1):
        if a.dataType != b.dataType:
            raise SchemaMismatch(
                f"type differs at position {i} ({a.name} vs {b.name}): "
                f"{a.dataType.simpleString()} vs {b.dataType.simpleString()}")


def union_by_position(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Stack tables by column position, keeping duplicates (UNION ALL).

    The result takes the first table's names and types.  Spark would silently
    widen mismatched types (string with int gives string), so the types are
    checked first and a mismatch fails instead of converting values.  The union
    is a narrow operation: no shuffle."""
    out = first
    for other in others:
        check_union_compatible(first, other)
        out = out.union(other)
    return out


def surrogate_key(df: DataFrame, key: str = "member_id") -> DataFrame:
    """Overwrite ``key`` with a fresh random version-4 uuid per row.

    Uses the built-in ``uuid()`` expression (no Python), in place, keeping the
    column order.  Keys differ on every run and depend on partitioning; use
    ``hashed_key`` when they must be reproducible."""
    return df.withColumn(key, F.expr("uuid()"))


def hashed_key(df: DataFrame, source: str = "id", key: str = "member_id") -> DataFrame:
    """Set ``key`` to the hex MD5 digest of the trimmed text of ``source``.

    Reproducible across reruns and partitionings: equal ids give equal keys."""
    trimmed = F.regexp_replace(F.col(source).cast("string"), r"^\s+|\s+$", "")
    return df.withColumn(key, F.md5(trimmed))


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep ``columns`` in the given order (pruned at the Parquet scan)."""
    return df.select(*columns)


def input_snapshot_rows(df: DataFrame) -> DataFrame:
    """The key and the six raw model inputs, values unchanged."""
    return select_columns(df, INPUT_SNAPSHOT_COLUMNS)


def actuals_rows(df: DataFrame) -> DataFrame:
    """The key and the true interest rate, values unchanged."""
    return select_columns(df, ACTUALS_COLUMNS)
