"""How far predictions can be trusted: a monotone correction of the model, and ranges of stated coverage."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.shipping import ship_package
from ratecraft.workspace import stored

#: Errors are first counted in this many bins per percentage point.
BINS = 64


def rated_pairs(predictions: DataFrame, actuals: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Pairs of a prediction and an actual rate of the same key: ``by``, both values as numbers, and
    ``pairs``, how many are equal.

    Each side is reduced to its distinct values per key before they meet, so a key
    that repeats on both sides costs no product of rows.  NULL and NaN make no pair."""
    usable = F.col("pred_int_rate").isNotNull() & ~F.isnan("pred_int_rate")
    asked = predictions.where(usable).groupBy("uuid", *by, "pred_int_rate").agg(F.count(F.lit(1)).alias("asked"))
    known = actuals.where("int_rate IS NOT NULL").groupBy("member_id", "int_rate").agg(F.count(F.lit(1)).alias("known"))
    return asked.join(known, F.col("uuid") == F.col("member_id")).select(
        *by, "pred_int_rate", F.col("int_rate").cast("double").alias("int_rate"), (F.col("asked") * F.col("known")).alias("pairs"))


# ------------------------------------------------------------ monotone correction

def pool(weights: np.ndarray, means: np.ndarray) -> tuple[list[int], list[float], list[float]]:
    """Merge neighbours until the means no longer fall: where each block starts, its weight and its mean."""
    starts: list[int] = []
    sizes: list[float] = []
    values: list[float] = []
    for start, (size, value) in enumerate(zip(weights.tolist(), means.tolist())):
        while values and values[-1] > value:
            start, before = starts.pop(), sizes.pop()
            value = (before * values.pop() + size * value) / (before + size)
            size += before
        starts.append(start)
        sizes.append(size)
        values.append(value)
    return starts, sizes, values


def _pool_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = pd.concat([pd.DataFrame({"x": [], "weight": [], "mean": []}), *batches]).sort_values("x", ignore_index=True)
    if rows.empty:
        return
    starts, sizes, values = pool(rows["weight"].to_numpy(), rows["mean"].to_numpy())
    block = np.repeat(np.arange(len(starts)), np.diff([*starts, len(rows)]))
    yield pd.DataFrame({"x": rows["x"], "part": rows["x"].iloc[0], "block": rows["x"].to_numpy()[starts][block],
                        "weight": np.array(sizes)[block], "mean": np.array(values)[block]})


def _pool_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("block", ignore_index=True)
    starts, _, values = pool(rows["weight"].to_numpy(), rows["mean"].to_numpy())
    return pd.DataFrame({"block": rows["block"], "fitted": np.repeat(values, np.diff([*starts, len(rows)]))})


def never_falling(points: DataFrame, x: str, weight: str, mean: str, output: str, ranges: int | None = None) -> DataFrame:
    """Add ``output``: the function of ``x`` that never falls and has the least weighted squared distance to ``mean``.

    ``x`` is distinct and not NULL.  The points are split into ranges of ``x`` and
    each range is solved by itself.  A block that is above all of the earlier
    ranges and below all of the later ones is final.  Only the others, near the
    borders of ranges, are merged further, one group between final blocks at a time."""
    ship_package()
    plain = points.select(F.col(x).cast("double").alias("x"), F.col(weight).cast("double").alias("weight"), F.col(mean).alias("mean"))
    split = plain.repartitionByRange(ranges, "x") if ranges else plain.repartitionByRange("x")
    solved = stored(split.mapInPandas(_pool_range, "x double, part double, block double, weight double, mean double"), "solved-ranges")
    blocks = solved.where("x = block").drop("x")

    # One row a range from here on, so the windows are small.
    before, after = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1), Window.orderBy("part").rowsBetween(1, Window.unboundedFollowing)
    limits = blocks.groupBy("part").agg(F.min("mean").alias("low"), F.max("mean").alias("high")).select(
        "part", F.coalesce(F.max("high").over(before), F.lit(float("-inf"))).alias("floor"),
        F.coalesce(F.min("low").over(after), F.lit(float("inf"))).alias("ceiling"))
    placed = blocks.join(limits, "part").withColumn("final", F.col("mean").between(F.col("floor"), F.col("ceiling")))
    cuts = placed.groupBy("part").agg(F.max("final").alias("cut")).select(
        "part", "cut", F.coalesce(F.count_if("cut").over(before), F.lit(0)).alias("cuts"))
    above = F.col("cut") & (F.col("mean") > F.col("ceiling"))
    open_blocks = placed.where("NOT final").join(cuts, "part").select((F.col("cuts") + above.cast("int")).alias("run"), "block", "weight", "mean")
    merged = open_blocks.groupBy("run").applyInPandas(_pool_blocks, "block double, fitted double")
    fitted = placed.where("final").select("block", F.col("mean").alias("fitted")).unionByName(merged)
    values = solved.select("x", "block").join(fitted, "block").select(F.col("x").alias("__x"), F.col("fitted").alias(output))
    return points.join(values, F.col(x).cast("double") == F.col("__x")).drop("__x")


def calibration(predictions: DataFrame, actuals: DataFrame) -> DataFrame:
    """One row per prediction seen: its pairs with an actual rate, their mean rate, and the corrected rate.

    The correction removes the model's systematic error but keeps its order: a
    higher prediction never gets a lower rate."""
    pairs = F.sum("pairs")
    seen = rated_pairs(predictions, actuals).groupBy("pred_int_rate").agg(
        pairs.alias("pairs"), (F.sum(F.col("int_rate") * F.col("pairs")) / pairs).alias("actual_rate"))
    return never_falling(stored(seen, "rates-seen"), "pred_int_rate", "pairs", "actual_rate", "calibrated_rate")


def correct(scored: DataFrame, correction: DataFrame) -> DataFrame:
    """Add ``calibrated_rate`` to later predictions, from a stored ``calibration``.

    A prediction gets the value of the nearest one seen at or below it, and one
    below all of them the lowest.  NULL and NaN get NULL, and so does everything
    if the correction has no rows."""
    steps = correction.groupBy("calibrated_rate").agg(F.min("pred_int_rate").cast("double").alias("since"))
    ends = steps.agg(F.min("since"), F.max("since")).first()
    until = F.lead("since").over(Window.orderBy("since"))
    whole = F.sequence(F.floor("since"), F.floor(F.coalesce("until", "since")))
    cells = steps.withColumn("until", until).select("calibrated_rate", "since", "until", F.explode(whole).alias("cell"))
    rate = F.col("pred_int_rate").cast("double")
    inside = F.when(rate.isNotNull() & ~F.isnan(rate), F.greatest(F.least(rate, F.lit(ends[1]).cast("double")), F.lit(ends[0]).cast("double")))
    rows = scored.withColumn("__rate", inside)
    fits = (F.floor("__rate") == F.col("cell")) & (F.col("__rate") >= F.col("since")) & (F.col("until").isNull() | (F.col("__rate") < F.col("until")))
    return rows.join(cells, fits, "left").select(*scored.columns, "calibrated_rate")


# ------------------------------------------------------------ ranges

def _half(key: str) -> Column:
    """Whether a key belongs to the first of two halves, by its digest."""
    return F.coalesce(F.substring(F.md5(F.col(key)), 1, 1) < "8", F.lit(False))


def error_margins(errors: DataFrame, by: list[str], percent: int) -> DataFrame:
    """Per group, the least error that covers ``percent`` of its pairs and one more: the exact rank, NULL if there are too few.

    ``errors`` holds ``by``, ``error`` and ``pairs``.  Bins are ranked first and
    then the errors within the bin that holds the rank, so no group is sorted whole."""
    counted = stored(errors.groupBy(*by, "error").agg(F.sum("pairs").alias("pairs")), "errors")
    cell = F.floor(F.col("error") * BINS)
    ahead = Window.partitionBy(*by).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    bins = counted.groupBy(*by, cell.alias("cell")).agg(F.sum("pairs").alias("pairs")).select(
        *by, "cell", "pairs", F.coalesce(F.sum("pairs").over(ahead), F.lit(0)).alias("below"), F.sum("pairs").over(Window.partitionBy(*by)).alias("n"))
    ranked = bins.withColumn("rank", F.expr(f"({percent} * (n + 1) + 99) div 100"))
    hit = stored(ranked.where("below < rank AND rank <= below + pairs").select(*(F.col(c).alias(f"__{c}") for c in (*by, "cell")), "below", "rank"), "bins")
    inside = counted.withColumn("cell", cell)
    near = inside.join(hit, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in (*by, "cell")])
    reached = F.col("below") + F.sum("pairs").over(Window.partitionBy(*by).orderBy("error"))
    return near.withColumn("reached", reached).where("reached >= rank").groupBy(*by).agg(F.min("error").alias("margin"))


def prediction_ranges(scored: DataFrame, actuals: DataFrame, group: str = "cc_rating", percent: int = 90) -> DataFrame:
    """Add ``lower_rate`` and ``upper_rate``: the range that holds the actual rate in ``percent`` of cases.

    Keys fall into two halves by their digest.  A prediction is judged by the errors
    of the other half's pairs of the same ``group`` (NULL is a group), so a loan's own
    rate never affects its range.  With too few pairs the range is NULL."""
    halved = scored.withColumn("__first", _half("uuid"))
    error = F.abs(F.col("int_rate") - F.col("pred_int_rate").cast("double"))
    errors = rated_pairs(halved, actuals, ("__first", group)).select((~F.col("__first")).alias("judged"), group, error.alias("error"), "pairs")
    # Two rows a group; stored, so that Spark sees how small the table is.
    margins = stored(error_margins(errors, ["judged", group], percent), "margins").withColumnRenamed(group, "__group")
    rate = F.col("pred_int_rate").cast("double")
    return halved.join(margins, (F.col("__first") == F.col("judged")) & F.col(group).eqNullSafe(F.col("__group")), "left").select(
        *scored.columns, (rate - F.col("margin")).alias("lower_rate"), (rate + F.col("margin")).alias("upper_rate"))
