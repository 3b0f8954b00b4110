"""Data-quality and model-error measures.

Every measure is a single global or grouped aggregate, planned as a partial
aggregate on each executor followed by one small final merge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.numeric import safe_numeric
from ratecraft.functions.text import is_missing
from ratecraft.loans import NUMERIC

MISSING_RATE_COLUMNS = ("term", "sub_grade", "home_ownership", "purpose")


def missing_rate(c: str, blank_column: str | None = None) -> Column:
    """Share of rows where ``c`` is NULL or ``blank_column`` (``c`` by default)
    is blank; NULL over no rows.  An average of 0/1, so empty input gives NULL
    rather than a division error."""
    return F.avg(F.when(is_missing(c, blank_column), 1.0).otherwise(0.0))


def missing_rate_columns(blank_rule: str = "own") -> list[Column]:
    """The four missing rates.  ``blank_rule='term'`` keeps the established
    summary rule that judges blankness on ``term`` for all four columns;
    ``'own'`` judges each column on itself."""
    if blank_rule not in ("own", "term"):
        raise ValueError("blank_rule is 'own' or 'term'")
    return [missing_rate(c, "term" if blank_rule == "term" else None).alias(f"{c}_missing_rate")
            for c in MISSING_RATE_COLUMNS]


def missing_rates(df: DataFrame, blank_rule: str = "own") -> DataFrame:
    """One row with ``term``, ``sub_grade``, ``home_ownership`` and ``purpose``
    missing rates."""
    return df.agg(*missing_rate_columns(blank_rule))


def exact_mean(c: Column) -> Column:
    """Mean of decimal(38,9) values rounded once, half away from zero, to nine
    decimals; NULL when no value is present.  The decimal sum is exact, and
    dividing it by the count as decimal(20,0) makes Spark round the quotient
    straight to nine places (``avg`` would round at 13 places first)."""
    n = F.count(c)
    return F.when(n > 0, F.sum(c) / n.cast("decimal(20,0)")).cast(NUMERIC)


def mean_columns() -> list[Column]:
    return [exact_mean(safe_numeric("annual_inc")).alias("annual_inc_average"),
            exact_mean(safe_numeric("loan_amnt")).alias("loan_amnt_average")]


def column_means(df: DataFrame) -> DataFrame:
    """Mean annual income and loan amount over the numeric texts only."""
    return df.agg(*mean_columns())


def data_summary(df: DataFrame, run_date: dt.date | str) -> DataFrame:
    """One dated data-quality row: four missing rates (established rule) and two means."""
    rates = missing_rate_columns("term")
    means = mean_columns()
    return df.agg(
        F.lit(run_date).cast("date").alias("RUNNING_DATE"),
        rates[0], means[0], means[1], rates[1], rates[2], rates[3],
    )


def summary_by(df: DataFrame, key: str) -> DataFrame:
    """Per value of ``key`` (as stored, NULL its own group): rows, term missing
    rate and the two means."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        missing_rate("term").alias("term_missing_rate"),
        *mean_columns(),
    )


def prediction_actual_pairs(predictions: DataFrame, actuals: DataFrame) -> DataFrame:
    """Inner equi-join of predictions (``uuid``) to actuals (``member_id``).

    Repeated keys on either side fan out, NULL keys never match.  Both sides
    grow with the data, so no broadcast is forced: adaptive execution picks the
    strategy from runtime sizes and splits skewed partitions."""
    p = predictions.select("uuid", "pred_int_rate")
    a = actuals.select("member_id", "int_rate")
    return p.join(a, p["uuid"] == a["member_id"], "inner").select("uuid", "pred_int_rate", "int_rate")


def _key_stats(df: DataFrame, key: str, value: str, prefix: str, by=()) -> DataFrame:
    v = F.col(value).cast("double")
    return (df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("__k"), *by)
            .agg(F.count(v).alias(f"{prefix}_n"), F.avg(v).alias(f"{prefix}_mean"),
                 F.var_pop(v).alias(f"{prefix}_var")))


def pair_error_sums(predictions: DataFrame, actuals: DataFrame, by=()) -> DataFrame:
    """Per key (and ``by`` columns of the actual rows): the number of pairs
    with both values present and their sum of squared errors, without
    building the pairs.

    Each side is reduced to count, mean and variance per key, so a key
    repeated on both sides costs one row per side instead of the product of
    its counts.  The pairs' mean squared error is the squared difference of the
    two means plus both variances, which keeps its digits for large values."""
    p = _key_stats(predictions, "uuid", "pred_int_rate", "p")
    a = _key_stats(actuals, "member_id", "int_rate", "a", by)
    j = p.join(a, "__k")
    pn, an = F.col("p_n"), F.col("a_n")
    mean_error = F.pow(F.col("a_mean") - F.col("p_mean"), 2) + F.col("a_var") + F.col("p_var")
    sse = F.when(pn * an > 0, pn * an * mean_error).otherwise(F.lit(0.0))
    return j.select("__k", *by, (pn * an).alias("pairs"), sse.alias("sse"))


def mse_without_pairs(predictions: DataFrame, actuals: DataFrame, by=()) -> DataFrame:
    """Pair count and MSE (NULL with no pair) overall or per ``by`` columns."""
    sums = pair_error_sums(predictions, actuals, by)
    grouped = sums.groupBy(*by) if by else sums.groupBy()
    return grouped.agg(F.sum("pairs").alias("pairs"), F.sum("sse").alias("sse")).select(
        *by, F.coalesce(F.col("pairs"), F.lit(0)).cast("bigint").alias("pairs"),
        F.when(F.col("pairs") > 0, F.col("sse") / F.col("pairs")).alias("mse"))


def squared_error() -> Column:
    return F.pow(F.col("int_rate").cast("double") - F.col("pred_int_rate").cast("double"), 2)


def mse(pairs: DataFrame) -> Column:
    """Mean of (int_rate - pred_int_rate)^2 in doubles; NULL errors skipped."""
    return F.avg(squared_error())


def model_mse(predictions: DataFrame, actuals: DataFrame, run_date: dt.date | str,
              predict_table: str, actual_table: str, indicator: str = "MSE") -> DataFrame:
    """One dated performance-log row, tagged with the two tables read.

    VALUE is the mean squared error over all pairs of a prediction
    (``uuid``) and an actual rate (``member_id``) sharing a key, NULLs
    skipped and repeated keys weighted once per pair; computed from per-key
    sums (``pair_error_sums``) so repeated keys never multiply rows."""
    m = mse_without_pairs(predictions, actuals)
    return m.select(
        F.lit(run_date).cast("date").alias("RUNNING_DATE"),
        F.lit(predict_table).alias("PREDICT"),
        F.lit(actual_table).alias("ACTURAL"),
        F.lit(indicator).alias("INDICATER"),
        F.col("mse").alias("VALUE"),
    )


def error_by(predictions: DataFrame, actuals: DataFrame, column: str) -> DataFrame:
    """Pair count and MSE per value of the actual rows' ``column`` (NULL its
    own group), for every value that has at least one matching key."""
    return mse_without_pairs(predictions, actuals, by=(column,))


def prediction_histogram(predictions: DataFrame, width: float = 0.5) -> DataFrame:
    """Count predictions per bin ``[k*width, (k+1)*width)``."""
    start = F.floor(F.col("pred_int_rate").cast("double") / width) * F.lit(width)
    return (predictions.groupBy(start.cast("double").alias("bin_start"))
            .agg(F.count(F.lit(1)).alias("predictions")))


def feature_missing_rates(features: DataFrame, columns) -> DataFrame:
    """One row per feature: row count and share of NULL values.  One pass: a
    single aggregate, then the one-row result is unpivoted."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.avg(F.when(F.col(c).isNull(), 1.0).otherwise(0.0)).alias(c) for c in columns]
    wide = features.agg(*aggs)
    stacked = wide.unpivot("__rows", list(columns), "feature", "null_rate")
    return stacked.select("feature", F.col("__rows").alias("rows"), "null_rate")


def quantile_rows(values: DataFrame, column: str, quantiles, out_name: str,
                  accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``column`` (rank error about 1/accuracy), one
    row per requested quantile.  Uses Spark's mergeable quantile sketch, so
    each executor summarises its part and only sketches are merged."""
    qs = [float(q) for q in quantiles]
    approx = values.agg(F.percentile_approx(F.col(column).cast("double"), qs, accuracy).alias("__q"))
    return (approx.select(F.posexplode(F.array(*[F.lit(q) for q in qs])).alias("__i", "quantile"), "__q")
            .select("quantile", F.col("__q")[F.col("__i")].alias(out_name)))


def rate_profile(loans: DataFrame, key: str) -> DataFrame:
    """Per value of ``key`` (NULL its own group): rows, rows with a rate, and
    the exact mean (nine decimals), min and max of ``int_rate``."""
    rate = F.col("int_rate")
    return loans.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(rate).alias("rated"),
        exact_mean(rate).alias("mean_rate"),
        F.min(rate).alias("min_rate"),
        F.max(rate).alias("max_rate"),
    )


def rates_per_key(actuals: DataFrame, by=()) -> DataFrame:
    """Per ``member_id`` (and ``by`` columns): the number of rates, their mean and variance."""
    v = F.col("int_rate").cast("double")
    return actuals.groupBy("member_id", *by).agg(
        F.count(v).alias("rates"), F.avg(v).alias("mean_rate"), F.var_pop(v).alias("rate_variance"))


def summed_error(prediction: str) -> Column:
    """Sum of squared errors of a prediction against all rates of its key, from ``rates_per_key``."""
    return F.col("rates") * (F.pow(F.col("mean_rate") - F.col(prediction).cast("double"), 2) + F.col("rate_variance"))


def feature_importance(scored: DataFrame, actuals: DataFrame, features) -> DataFrame:
    """One row per feature: the error with it and without it.

    ``scored`` comes from ``score_without_each``.  Errors are means over the pairs
    of a prediction and an actual rate that share a key; ``changed`` counts the
    pairs whose prediction depends on the feature.  The pairs are never built:
    each scored row meets the rates of its key as one row of sums."""
    rates = rates_per_key(actuals).where("rates > 0")
    joined = scored.select("uuid", "pred_int_rate", "pred_without").join(rates, F.col("uuid") == F.col("member_id"))
    each = joined.select("pred_int_rate", "rates", "mean_rate", "rate_variance", F.posexplode("pred_without").alias("at", "without"))
    both = each.where("pred_int_rate IS NOT NULL AND without IS NOT NULL")
    sums = both.groupBy("at").agg(
        F.sum("rates").alias("pairs"), F.sum(summed_error("pred_int_rate")).alias("sse"), F.sum(summed_error("without")).alias("sse_without"),
        F.sum(F.when(F.col("pred_int_rate") != F.col("without"), F.col("rates")).otherwise(0)).alias("changed"))
    names = scored.sparkSession.createDataFrame(list(enumerate(features)), "at int, feature string")
    return names.join(sums, "at", "left").select(
        "feature", F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"), (F.col("sse") / F.col("pairs")).alias("mse"),
        (F.col("sse_without") / F.col("pairs")).alias("mse_without"), F.coalesce("changed", F.lit(0)).cast("bigint").alias("changed"))


def compare_errors(scored: DataFrame, actuals: DataFrame, column: str) -> DataFrame:
    """Per value of the actual rows' ``column`` (NULL its own group): pairs, and the
    mean squared errors of ``pred_int_rate`` and ``new_pred`` over the same pairs."""
    scored = scored.select("uuid", "pred_int_rate", "new_pred")
    return compare_summed_errors(rates_per_key(actuals, (column,)).join(scored, F.col("uuid") == F.col("member_id"), "left"), column)


def compare_summed_errors(rated: DataFrame, column: str) -> DataFrame:
    """``compare_errors`` of predictions that stand beside their key's ``rates_per_key`` already."""
    both = F.col("pred_int_rate").isNotNull() & F.col("new_pred").isNotNull()
    sums = rated.groupBy(column).agg(
        F.coalesce(F.sum(F.when(both, F.col("rates"))), F.lit(0)).cast("bigint").alias("pairs"),
        F.sum(F.when(both, summed_error("pred_int_rate"))).alias("stored_sse"), F.sum(F.when(both, summed_error("new_pred"))).alias("new_sse"))
    has_pairs = F.col("pairs") > 0
    return sums.select(column, "pairs", F.when(has_pairs, F.col("stored_sse") / F.col("pairs")).alias("stored_mse"),
                       F.when(has_pairs, F.col("new_sse") / F.col("pairs")).alias("new_mse"))
