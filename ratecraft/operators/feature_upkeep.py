"""Keep a stored feature table current from the rows a day adds and withdraws.

The table is a log of row versions, partitioned by date: a date's partition holds
only the feature rows that its difference touched, each with its new counts and the
number of loan rows behind it.  The newest version of a row counts, and a row with
no loan rows left is gone.  Applying a date again replaces its partition by the
same versions, as they are built from earlier dates alone.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.loans import FEATURE_COLUMNS, FEATURE_KEY, INDICATORS
from ratecraft.operators.features import feature_table
from ratecraft.sinks.tables import ensure_table, write_dated_snapshot
from ratecraft.workspace import stored

_COUNTS = ("loan_rows", *INDICATORS)


def _with_key(rows: DataFrame) -> DataFrame:
    """What identifies a feature row becomes one value, ``key``.

    It matches with its NULLs, so rows grouped by it are joined without being dealt out again."""
    return rows.withColumn("key", F.struct(*FEATURE_KEY)).drop(*FEATURE_KEY)


def _newest(versions: DataFrame) -> DataFrame:
    return _with_key(versions).groupBy("key").agg(F.max_by(F.struct(*_COUNTS, "changed_on"), "run_date").alias("newest")).select("key", "newest.*")


def difference(added: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """Per feature row (``key``) whose counts change, by how much: added loan rows count up, removed ones down."""
    sides = [feature_table(loans, assume_unique=True).withColumns({"loan_rows": F.lit(1), "sign": F.lit(sign)})
             for loans, sign in ((added, 1), (removed, -1)) if loans is not None]
    if not sides:
        raise ValueError("a difference needs added or removed rows")
    changes = _with_key(reduce(DataFrame.unionByName, sides)).groupBy("key").agg(*(F.sum(F.col(c) * F.col("sign")).alias(c) for c in _COUNTS))
    return changes.where(" OR ".join(f"{c} <> 0" for c in _COUNTS))


def apply_difference(spark: SparkSession, table: str, run_date: dt.date, added: DataFrame | None = None, removed: DataFrame | None = None) -> None:
    """Bring the stored table to ``run_date``, given the loan rows that came and went since the date before.

    Only the feature rows that the difference touches are written.  Dates are
    applied in order, and the last one may be applied again.  Taking away a loan row
    that was never there fails and changes nothing."""
    changes = difference(added, removed)
    versions = T.StructType([*changes.schema["key"].dataType.fields, *changes.schema.fields[1:], T.StructField("changed_on", T.DateType())])
    ensure_table(spark, table, T.StructType([*versions.fields, T.StructField("run_date", T.DateType())]), partition_by=("run_date",))
    old = _newest(spark.table(table).where(F.col("run_date") < F.lit(run_date)))
    old = old.withColumnsRenamed({c: f"old_{c}" for c in old.columns})

    both = changes.join(old, F.col("key") == F.col("old_key"), "left")
    counts = {c: F.coalesce(F.col(f"old_{c}"), F.lit(0)) + F.col(c) for c in _COUNTS}
    left = counts["loan_rows"]
    counts["loan_rows"] = F.when(left >= 0, left).otherwise(F.raise_error(F.lit("a removed loan row was never in the table")))
    same_counts = (F.col("old_loan_rows") > 0) & F.expr(" AND ".join(f"{c} = 0" for c in INDICATORS))
    changed_on = F.when(same_counts, F.col("old_changed_on")).otherwise(F.lit(run_date))
    updated = both.select("key.*", *(count.alias(c) for c, count in counts.items()), changed_on.alias("changed_on"))
    write_dated_snapshot(stored(updated, "feature-versions"), table, run_date)


def current_features(spark: SparkSession, table: str) -> DataFrame:
    """The feature table as of the last date, and when each row was added or its counts last changed (``changed_on``)."""
    return _newest(spark.table(table)).where("loan_rows > 0").select("key.*", *_COUNTS, "changed_on").select(*FEATURE_COLUMNS, "changed_on")
