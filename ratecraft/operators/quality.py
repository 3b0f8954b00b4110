"""Table-level quality checks: profiles, duplicates, overlaps and drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.functions.text import normalize_title
from ratecraft.operators.keysets import repeated_keys, rows_with_keys, shared_keys


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, rows, NULLs, blanks and distinct non-NULL values.

    The table is unpivoted to (column, value) pairs and reduced in two hash
    aggregates, so the distinct counts of all columns come from one scan and
    each executor removes its local duplicates before the shuffle.  Non-text
    columns are compared by their canonical text (decimals have fixed scale,
    so equal values give equal text) and are never blank."""
    cols = df.columns
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    pairs = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                 F.col(f"`{c}`").cast("string").alias("value"),
                 F.lit(c in text_cols).alias("is_text"))
        for i, c in enumerate(cols)
    ])).alias("p")
    long = df.select(pairs).select("p.*")
    per_value = (long.groupBy("position", "column_name", "value")
                 .agg(F.count(F.lit(1)).alias("n"), F.first("is_text").alias("is_text")))
    blank = F.col("is_text") & F.col("value").rlike(r"^\s*$")
    found = (per_value.groupBy("position")
             .agg(F.sum("n").alias("rows"),
                 F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
                 F.sum(F.when(blank, F.col("n")).otherwise(0)).alias("blanks"),
                 F.count("value").alias("distinct_values")))
    # An empty table has no pairs; its columns still get a row of zeros.
    names = df.sparkSession.createDataFrame(list(enumerate(cols, 1)), "position int, column_name string")
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows", "nulls", "blanks", "distinct_values")]
    return names.join(found, "position", "left").select("column_name", "position", *counts)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows removed (NULL equals NULL, text compared exactly)."""
    return df.dropDuplicates()


def _row_counts(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


def _side_counts(left: DataFrame, right: DataFrame, left_name: str, right_name: str) -> DataFrame:
    """Per distinct full row: how often it occurs on each side.

    The two sides are tagged and stacked, then reduced in one grouped
    aggregate (NULL equals NULL in grouping), which replaces a join on every
    column: one shuffle, and identical rows are combined on each executor
    before it."""
    cols = left.columns
    tagged = (left.select(*[F.col(f"`{c}`") for c in cols], F.lit(1).alias("__l"), F.lit(0).alias("__r"))
              .union(right.toDF(*cols).select(*[F.col(f"`{c}`") for c in cols],
                                              F.lit(0).alias("__l"), F.lit(1).alias("__r"))))
    return tagged.groupBy(*cols).agg(F.sum("__l").alias(left_name), F.sum("__r").alias(right_name))


def source_overlap(a: DataFrame, b: DataFrame, key: str = "member_id") -> DataFrame:
    """Distinct full rows present in both tables, with their count in each.

    Equal rows share their key, so only keys present in both tables are
    looked at: those keys are found from the key column first, and only
    their rows are grouped on every column."""
    shared = shared_keys(a, b, key)
    a = rows_with_keys(a, shared, key)
    b = rows_with_keys(b.toDF(*a.columns), shared, key)
    counts = _side_counts(a, b, "rows_a", "rows_b")
    return (counts.where((F.col("rows_a") > 0) & (F.col("rows_b") > 0))
            .select(key, F.col("rows_a").cast("bigint"), F.col("rows_b").cast("bigint")))


def duplicate_keys(df: DataFrame, key: str = "member_id") -> DataFrame:
    """Keys on two or more rows, with their row count and distinct full rows.

    Repeated keys are found from the key column alone; only their rows are
    then grouped on every column and per key.  Every aggregate pre-aggregates
    per executor, so a hot key does not overload one task."""
    repeated = repeated_keys(df, key)
    per_row = _row_counts(rows_with_keys(df, repeated, key), "__n")
    return (per_row.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("rows") >= 2))


def snapshot_diff(before: DataFrame, after: DataFrame, key: str = "member_id") -> DataFrame:
    """Keys added, removed or changed between two snapshots (bags of rows per key).

    Per distinct full row, its count on each side (``_side_counts``); a key is
    changed when any of its rows has different counts.  Two aggregates, both
    pre-aggregated on each executor."""
    counts = _side_counts(before.where(F.col(key).isNotNull()),
                          after.where(F.col(key).isNotNull()), "nb", "na")
    per_key = (counts.groupBy(key)
               .agg(F.sum("nb").alias("rows_before"), F.sum("na").alias("rows_after"),
                    F.max(F.when(F.col("nb") != F.col("na"), 1).otherwise(0)).alias("diff")))
    status = (F.when(F.col("rows_before") == 0, "added")
              .when(F.col("rows_after") == 0, "removed")
              .when(F.col("diff") == 1, "changed"))
    return (per_key.select(key, status.alias("status"),
                           F.col("rows_before").cast("bigint"), F.col("rows_after").cast("bigint"))
            .where(F.col("status").isNotNull()))


def top_titles(df: DataFrame, column: str = "emp_title", k: int = 20) -> DataFrame:
    """The ``k`` most frequent normalised titles (NFC, case-folded, spacing
    collapsed), ties broken by title in code-point order.

    Raw titles are counted first, so Python normalises each distinct one once.
    The top-k is Spark's take-ordered operator, which keeps only k rows per
    partition."""
    from ratecraft.shipping import ship_package
    ship_package()
    norm = normalize_title(F.col(column)).alias("title")
    raw = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    counts = (raw.select(norm, "n").where(F.col("title").isNotNull())
              .groupBy("title").agg(F.sum("n").alias("rows")))
    top = counts.orderBy(F.col("rows").desc(), F.col("title").asc()).limit(k)
    # Ranking the k kept rows needs one partition; k is small and fixed.
    w = Window.orderBy(F.col("rows").desc(), F.col("title").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "title", "rows")


def statistic_drift(before: DataFrame, after: DataFrame, statistics: Sequence[str]) -> DataFrame:
    """Compare two one-row summaries statistic by statistic (values as doubles)."""
    def long(df: DataFrame, name: str) -> DataFrame:
        one = df.select(*[F.col(s).cast("double").alias(s) for s in statistics])
        return one.unpivot([], list(statistics), "statistic", name)
    b = long(before, "before")
    a = long(after, "after")
    return (b.join(a, "statistic", "full_outer")
            .select("statistic", "before", "after", (F.col("after") - F.col("before")).alias("change")))


def population_stability(base: DataFrame, current: DataFrame, columns: Sequence[str],
                         bins: int = 10, epsilon: float = 1e-4) -> DataFrame:
    """Population stability index per column between a baseline and a current table.

    Bin edges are the baseline's approximate deciles (one sketch pass for all
    columns); both tables are then bucketed and counted in one grouped
    aggregate each.  PSI = sum over bins of (c - b) * ln(c / b) with shares
    floored at ``epsilon``; NULLs form their own bin."""
    qs = [i / bins for i in range(1, bins)]
    edges_row = base.agg(*[F.percentile_approx(F.col(c).cast("double"), qs, 10_000).alias(c)
                           for c in columns])

    def bucketed(df: DataFrame, side: str) -> DataFrame:
        stacked = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in columns
        ])).alias("s")).select("s.*")
        edges = edges_row.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.col(c).alias("edges")) for c in columns
        ])).alias("e")).select("e.*")
        b = F.when(F.col("v").isNull(), F.lit(-1)).otherwise(
            F.size(F.filter(F.col("edges"), lambda e: e <= F.col("v"))))
        counted = (stacked.join(F.broadcast(edges), "feature")
                   .groupBy("feature", b.alias("bin")).agg(F.count(F.lit(1)).alias(side)))
        return counted

    bb = bucketed(base, "n_base")
    cc = bucketed(current, "n_current")
    j = bb.join(cc, ["feature", "bin"], "full_outer").na.fill(0, ["n_base", "n_current"])
    w = Window.partitionBy("feature")
    pb = F.greatest(F.col("n_base") / F.sum("n_base").over(w), F.lit(epsilon))
    pc = F.greatest(F.col("n_current") / F.sum("n_current").over(w), F.lit(epsilon))
    term = (pc - pb) * F.log(pc / pb)
    return (j.select("feature", "bin", term.alias("t"))
            .groupBy("feature").agg(F.count(F.lit(1)).alias("bins"), F.sum("t").alias("psi")))
