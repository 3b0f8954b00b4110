"""Model features derived from the loan table.

The feature table has one row per distinct (key, five numeric features)
group.  The eleven home and purpose columns count the group's rows with each
category, so two identical loan rows collapse into one feature row with counts
of 2.  The grouping is a hash aggregate with a map-side partial step, so a hot
key is pre-aggregated on every executor before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.numeric import credit_rating, debt_income_ratio, safe_numeric, term_months
from ratecraft.loans import FEATURE_COLUMNS, HOME_CODES, NUMERIC_FEATURES, PURPOSE_CODES


def category_match(c: Column, value: str, mode: str = "exact") -> Column:
    """Case-sensitive category test: equality, or a SQL LIKE pattern
    (``%`` any run, ``_`` one character) when ``mode='like'``."""
    if mode == "exact":
        return c == F.lit(value)
    if mode == "like":
        return c.like(value)
    raise ValueError(f"unknown match mode {mode!r}")


def indicator_counts(
    df: DataFrame,
    key: str,
    column: str,
    codes: Mapping[str, str],
    mode: str = "exact",
) -> DataFrame:
    """Per distinct ``key``, count rows whose ``column`` matches each code.

    NULL and unlisted values count 0; counts exceed 1 where rows repeat."""
    aggs = [F.count_if(F.coalesce(category_match(F.col(column), v, mode), F.lit(False))).alias(name)
            for name, v in codes.items()]
    return df.groupBy(key).agg(*aggs)


def home_indicators(df: DataFrame, key: str = "member_id", mode: str = "exact") -> DataFrame:
    """Counts of MORTGAGE, RENT and OWN rows per key."""
    return indicator_counts(df, key, "home_ownership", HOME_CODES, mode)


def purpose_indicators(df: DataFrame, key: str = "member_id", mode: str = "exact",
                       codes: Mapping[str, str] | None = None) -> DataFrame:
    """Counts of the eight purpose codes per key.  With ``mode='like'`` pass
    patterns such as ``%debt%`` in ``codes`` so long-form purposes count too."""
    return indicator_counts(df, key, "purpose", codes or PURPOSE_CODES, mode)


def derive_numeric_features(df: DataFrame, safe_ratio: bool = False) -> DataFrame:
    """Per loan row: ``uuid`` and the five numeric features, plus the raw
    ``home_ownership`` and ``purpose`` needed for the indicators.

    The texts are parsed in a step of their own: the ratio uses each number
    several times, and would parse its text again each time."""
    parsed = df.select(
        F.col("member_id").alias("uuid"),
        safe_numeric("loan_amnt").alias("loan_amnt"),
        term_months("term").alias("term"),
        safe_numeric("annual_inc").alias("annual_inc"),
        credit_rating("sub_grade").alias("cc_rating"),
        "home_ownership",
        "purpose",
    )
    ratio = debt_income_ratio("loan_amnt", "term", "annual_inc", safe=safe_ratio)
    return parsed.select("uuid", "loan_amnt", "term", "annual_inc", ratio.alias("debt_inc_ratio"), "cc_rating", "home_ownership", "purpose")


def _indicator_flags(mode: str) -> list[tuple[str, Column]]:
    flags = [(n, F.coalesce(category_match(F.col("home_ownership"), v, mode), F.lit(False)))
             for n, v in HOME_CODES.items()]
    flags += [(n, F.coalesce(category_match(F.col("purpose"), v, mode), F.lit(False)))
              for n, v in PURPOSE_CODES.items()]
    return flags


def feature_table(df: DataFrame, assume_unique: bool = False, safe_ratio: bool = False,
                  mode: str = "exact") -> DataFrame:
    """The 17-column feature table: ``uuid``, five numeric features, eleven counts.

    Default: rows are grouped by ``uuid`` and the five numeric features (NULL
    matches NULL) and each indicator counts the group's matching rows.  With
    ``assume_unique=True`` there is no grouping and no shuffle: one row per
    input row with 0/1 indicators.  The target ``int_rate`` is never read."""
    base = derive_numeric_features(df, safe_ratio=safe_ratio)
    flags = _indicator_flags(mode)
    if assume_unique:
        return base.select(
            "uuid", *NUMERIC_FEATURES,
            *[f.cast("bigint").alias(n) for n, f in flags],
        )
    keys = ["uuid", *NUMERIC_FEATURES]
    return (base.groupBy(*keys)
            .agg(*[F.count_if(f).alias(n) for n, f in flags])
            .select(*FEATURE_COLUMNS))
