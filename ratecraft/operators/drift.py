"""Exact comparison of distributions, without sorting any column in one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.workspace import stored

#: Counts as whole decimals, so that the product of two of them is exact.
COUNT = "decimal(18,0)"


def running_totals(rows: DataFrame, group: str, order: str, counts: Sequence[str]) -> DataFrame:
    """Add ``<count>_so_far`` for each of ``counts``: its sum over the rows of ``group`` up to and including ``order``.

    ``group`` and ``order`` are not NULL and together distinct.  The rows are dealt
    by ranges of both, so a large group is spread over many tasks; each range adds
    up its own rows and starts from what the ranges before it hold."""
    ranged = stored(rows.repartitionByRange(group, order).withColumn("__range", F.spark_partition_id()), "ranges")
    before = Window.partitionBy(group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    # One row a range and group; stored, so that Spark sees how small the table is.
    sums = ranged.groupBy(group, "__range").agg(*(F.sum(c).alias(c) for c in counts))
    carried = stored(sums.select(group, "__range", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"__{c}") for c in counts)), "carried")
    inside = Window.partitionBy(group, "__range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return ranged.join(carried, [group, "__range"]).select(
        *rows.columns, *((F.sum(c).over(inside) + F.col(f"__{c}")).alias(f"{c}_so_far") for c in counts))


def _values(df: DataFrame, columns: Sequence[str], before: bool) -> DataFrame:
    """One row per value of each column, with a count for the side it comes from."""
    pairs = F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns))
    return df.select(F.inline(pairs)).where("value IS NOT NULL AND NOT isnan(value)").select(
        "feature", "value", F.lit(int(before)).alias("before"), F.lit(int(not before)).alias("after"))


def distribution_distance(before: DataFrame, after: DataFrame, columns: Sequence[str], chance: float = 0.01) -> DataFrame:
    """Per column, the greatest difference between the shares of rows at or below any value (Kolmogorov-Smirnov).

    ``rows_before`` and ``rows_after`` count the values compared, as doubles; NULL
    and NaN are left out.  ``at_value`` is the least value where the difference is
    greatest.  ``drifted`` tells whether rows drawn from one distribution would differ
    so much with a probability below ``chance``; columns with few distinct
    values are flagged later than that.  A column without values on one side has no distance."""
    counted = _values(before, columns, True).unionByName(_values(after, columns, False)).groupBy("feature", "value").agg(
        F.sum("before").alias("before"), F.sum("after").alias("after"))
    reached = running_totals(counted, "feature", "value", ("before", "after"))
    totals = stored(reached, "reached")
    sizes = totals.groupBy("feature").agg(F.max("before_so_far").alias("rows_before"), F.max("after_so_far").alias("rows_after"))

    def share(part: str, other: str) -> Column:
        return F.col(f"{part}_so_far").cast(COUNT) * F.col(f"rows_{other}").cast(COUNT)

    # Both shares over the common denominator rows_before * rows_after.
    gap = F.abs(share("before", "after") - share("after", "before"))
    widest = totals.join(F.broadcast(sizes), "feature").groupBy("feature", "rows_before", "rows_after").agg(
        F.min(F.struct((-gap).alias("gap"), "value")).alias("widest"))
    names = before.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    both = (F.col("rows_before") > 0) & (F.col("rows_after") > 0)
    rows = F.col("rows_before").cast("double"), F.col("rows_after").cast("double")
    limit = F.sqrt(F.lit(-math.log(chance / 2) / 2) * (rows[0] + rows[1]) / (rows[0] * rows[1]))
    found = names.join(widest, "feature", "left").select(
        "feature", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows_before", "rows_after")),
        F.when(both, -F.col("widest.gap").cast("double") / (rows[0] * rows[1])).alias("distance"),
        F.when(both, F.col("widest.value")).alias("at_value"), F.when(both, limit).alias("limit"))
    return found.select("feature", "rows_before", "rows_after", "distance", "at_value", (F.col("distance") > F.col("limit")).alias("drifted"))
