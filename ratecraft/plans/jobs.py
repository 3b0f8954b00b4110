"""Runnable jobs over a folder of loan tables.

Every job takes ``(spark, folder)`` where ``folder`` holds the Parquet tables
``loans_a``, ``loans_b``, ``model_nodes`` and ``score_requests``, runs over
the whole tables and returns a DataFrame.  Jobs that write keep their tables
in a fresh namespace under the session's shared scratch folder
(``spark.checkpoint.dir``), so runs never collide.  Run dates are fixed
arguments, never the clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.functions.numeric import credit_rating, debt_income_ratio, safe_numeric, term_months
from ratecraft.loans import FEATURE_KEY, FEATURES, INDICATORS, INPUT_SNAPSHOT_COLUMNS, SUMMARY_LOG_COLUMNS
from ratecraft.operators import monitoring as mon
from ratecraft.operators import quality
from ratecraft.operators.drift import distribution_distance
from ratecraft.operators.feature_upkeep import apply_difference, current_features
from ratecraft.operators.features import feature_table, home_indicators, purpose_indicators
from ratecraft.operators.prepare import (
    actuals_rows,
    input_snapshot_rows,
    schema_comparison,
    surrogate_key,
    union_by_position,
)
from ratecraft.operators.requests import (
    daily_predictions,
    first_copies,
    late_report,
    ratio_skew,
    request_features_json,
    score_requests,
    validation_report,
)
from ratecraft.operators.scoring import leaf_contributions, load_tree_ensemble, score
from ratecraft.plans.erasure import erase_borrowers
from ratecraft.plans.pipelines import LoanTables, daily_performance, daily_scoring, foundation
from ratecraft.sinks.files import read_csv_text, write_csv
from ratecraft.sinks.tables import (
    append_table,
    ensure_table,
    overwrite_table,
    read_dated_snapshot,
    recreate_table,
    write_dated_snapshot,
    write_if_empty,
)
from ratecraft.sources.requests import json_records
from ratecraft.sources.tables import read_table
from ratecraft.workspace import run_database, scratch_path, stored

RUN_DATE = dt.date(2024, 1, 1)
NEXT_DATE = dt.date(2024, 1, 2)
LAST_DATE = dt.date(2024, 1, 3)


# --------------------------------------------------------------------- inputs

def loans_a(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "loans_a")


def loans_b(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "loans_b")


def loan_foundation(spark: SparkSession, folder: str) -> DataFrame:
    """The foundation: every row of loans_a, then of loans_b, by position."""
    return union_by_position(loans_a(spark, folder), loans_b(spark, folder))


def model(spark: SparkSession, folder: str):
    return load_tree_ensemble(read_table(spark, folder, "model_nodes"))


def requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "score_requests")


# ------------------------------------------------------------ column measures

def safe_numeric_job(spark: SparkSession, folder: str) -> DataFrame:
    """Loan amount and income parsed leniently; junk becomes NULL."""
    df = loan_foundation(spark, folder)
    return df.select("member_id", safe_numeric("loan_amnt").alias("loan_amnt"),
                     safe_numeric("annual_inc").alias("annual_inc"))


def term_months_job(spark: SparkSession, folder: str) -> DataFrame:
    """Term in months from the first two characters of the term text."""
    return loan_foundation(spark, folder).select("member_id", term_months("term").alias("term"))


def _ratio(spark: SparkSession, folder: str, safe: bool) -> DataFrame:
    df = loan_foundation(spark, folder)
    ratio = debt_income_ratio(safe_numeric("loan_amnt"), term_months("term"),
                              safe_numeric("annual_inc"), safe=safe)
    return df.select("member_id", ratio.alias("debt_inc_ratio"))


def debt_income_ratio_job(spark: SparkSession, folder: str) -> DataFrame:
    """Debt-to-income ratio with nine-digit steps; a zero term fails the job."""
    return _ratio(spark, folder, safe=False)


def debt_income_ratio_safe_job(spark: SparkSession, folder: str) -> DataFrame:
    """Debt-to-income ratio; a zero divisor gives NULL instead of failing."""
    return _ratio(spark, folder, safe=True)


def credit_rating_job(spark: SparkSession, folder: str) -> DataFrame:
    """Credit rating from the sub-grade."""
    return loan_foundation(spark, folder).select("member_id", credit_rating("sub_grade").alias("cc_rating"))


def home_indicators_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, rows with home ownership exactly MORTGAGE, RENT or OWN."""
    return home_indicators(loan_foundation(spark, folder))


def purpose_indicators_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, rows with each of the eight short purpose codes exactly."""
    return purpose_indicators(loan_foundation(spark, folder))


# Purpose patterns for the long-form variant, in indicator order.
PURPOSE_PATTERNS = {
    "purpose_debt": "%debt%",
    "purpose_cc": "%credit%",
    "purpose_home": "%home%",
    "purpose_purchase": "%purchase%",
    "purpose_biz": "%business%",
    "purpose_car": "%car%",
    "purpose_vacation": "%vacation%",
    "purpose_moving": "%moving%",
}


def purpose_indicators_pattern_job(spark: SparkSession, folder: str) -> DataFrame:
    """Purpose indicators by LIKE patterns, so long-form purposes count too."""
    return purpose_indicators(loan_foundation(spark, folder), mode="like", codes=PURPOSE_PATTERNS)


# ------------------------------------------------------------------- features

def feature_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 17-column feature table over the foundation (identical keyed rows collapse)."""
    return feature_table(loan_foundation(spark, folder))


def feature_table_unique_job(spark: SparkSession, folder: str) -> DataFrame:
    """Features row by row with 0/1 indicators (no grouping, no shuffle)."""
    return feature_table(loan_foundation(spark, folder), assume_unique=True)


def collapsed_duplicate_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows where repeated loan rows were collapsed (a count of 2 or more)."""
    ft = feature_table(loan_foundation(spark, folder))
    cond = None
    for c in INDICATORS:
        e = F.col(c) >= 2
        cond = e if cond is None else cond | e
    return ft.where(cond)


def feature_table_upkeep_job(spark: SparkSession, folder: str) -> DataFrame:
    """A stored feature table kept current while loans_a arrives, then loans_b, and loans_a is withdrawn again."""
    table = f"{run_database(spark, 'feature_upkeep')}.features"
    apply_difference(spark, table, RUN_DATE, added=loans_a(spark, folder))
    apply_difference(spark, table, NEXT_DATE, added=loans_b(spark, folder))
    apply_difference(spark, table, LAST_DATE, removed=loans_a(spark, folder))
    return current_features(spark, table)


def feature_missing_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Share of NULL values per model feature over the feature table."""
    return mon.feature_missing_rates(feature_table(loan_foundation(spark, folder)), FEATURES)


def feature_drift_psi_job(spark: SparkSession, folder: str) -> DataFrame:
    """Population stability index per numeric feature between the feature
    table of loans_a (an earlier date) and that of the foundation (later)."""
    base = stored(feature_table(loans_a(spark, folder)), "base-features")
    current = stored(feature_table(loan_foundation(spark, folder)), "current-features")
    return quality.population_stability(base, current, FEATURES)


def feature_drift_distance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distance per feature between the feature table of loans_a (an
    earlier date) and that of the foundation (later), and whether it is drift."""
    return distribution_distance(feature_table(loans_a(spark, folder)), feature_table(loan_foundation(spark, folder)), FEATURES)


# ------------------------------------------------------------- union & tables

def union_all_job(spark: SparkSession, folder: str) -> DataFrame:
    """Positional UNION ALL of loans_a and loans_b; differing types fail."""
    return loan_foundation(spark, folder)


def union_schema_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Position-by-position name and type comparison of loans_a and loans_b."""
    return schema_comparison(loans_a(spark, folder), loans_b(spark, folder))


def build_loan_foundation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the stored foundation table with the union of both sources."""
    tables = LoanTables(run_database(spark, "foundation"))
    return foundation([loans_a(spark, folder), loans_b(spark, folder)], tables)


def cross_project_union_job(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the destination if present, then recreate it from the union."""
    db = run_database(spark, "cross_union")
    target = f"{db}.loan_union"
    # An older destination with another layout is removed, not merged.
    spark.sql(f"CREATE TABLE {target} (x int) USING parquet")
    recreate_table(loan_foundation(spark, folder), target)
    return spark.table(target)


def union_into_empty_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the union into a destination that must be absent or empty."""
    db = run_database(spark, "union_empty")
    target = f"{db}.loan_union"
    write_if_empty(loan_foundation(spark, folder), target)
    return spark.table(target)


def table_overwrite_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replace a table holding loans_a with the foundation query, which reads
    the target itself; the old rows survive a failed query."""
    db = run_database(spark, "overwrite")
    target = f"{db}.loans"
    overwrite_table(loans_a(spark, folder), target)
    query = union_by_position(spark.table(target), loans_b(spark, folder))
    overwrite_table(query, target)
    return spark.table(target)


def table_append_job(spark: SparkSession, folder: str) -> DataFrame:
    """Append loans_a, then loans_b, to an absent table."""
    db = run_database(spark, "append")
    target = f"{db}.loans"
    append_table(loans_a(spark, folder), target)
    append_table(loans_b(spark, folder), target)
    return spark.table(target)


def ensure_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ensure an empty typed loan table, load loans_a into it, ensure again
    (a no-op) and read it back."""
    from ratecraft.loans import loan_schema
    db = run_database(spark, "ensure")
    target = f"{db}.loans"
    ensure_table(spark, target, loan_schema())
    append_table(loans_a(spark, folder), target)
    ensure_table(spark, target, loan_schema())
    return spark.table(target)


def table_export_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export loans_b as CSV (replacing an older export) and read it back as text."""
    path = scratch_path(spark, "export_loans_b")
    df = loans_b(spark, folder)
    write_csv(df.limit(0), path)  # an older export to replace
    write_csv(df, path)
    return read_csv_text(spark, path, columns=df.columns)


def csv_roundtrip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the foundation as a CSV folder with Spark's default trimming and read it back as text."""
    path = scratch_path(spark, "roundtrip")
    df = loan_foundation(spark, folder)
    write_csv(df, path, trim=True)
    return read_csv_text(spark, path, columns=df.columns)


def dated_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write loans_a for 2024-01-01, loans_b then loans_a for 2024-01-02 and an
    empty input for 2024-01-03; return the snapshot table."""
    db = run_database(spark, "snapshots")
    target = f"{db}.input_snapshot"
    a = input_snapshot_rows(loans_a(spark, folder))
    b = input_snapshot_rows(loans_b(spark, folder))
    write_dated_snapshot(a, target, "2024-01-01")
    write_dated_snapshot(b, target, "2024-01-02")
    write_dated_snapshot(a, target, "2024-01-02")
    write_dated_snapshot(a.limit(0), target, "2024-01-03")
    return spark.table(target).select("run_date", *INPUT_SNAPSHOT_COLUMNS)


def input_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the key and six raw inputs under the run date and read them back."""
    target = f"{run_database(spark, 'inputs')}.input_snapshot"
    write_dated_snapshot(input_snapshot_rows(loan_foundation(spark, folder)), target, RUN_DATE)
    return read_dated_snapshot(spark, target, RUN_DATE)


def actuals_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store each foundation row's key and rate under the run date and read them back."""
    target = f"{run_database(spark, 'actuals')}.actuals_snapshot"
    write_dated_snapshot(actuals_rows(loan_foundation(spark, folder)), target, RUN_DATE)
    return read_dated_snapshot(spark, target, RUN_DATE)


def surrogate_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every foundation row with a fresh random uuid as member_id."""
    return surrogate_key(loan_foundation(spark, folder))


# -------------------------------------------------------------- data quality

def missing_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Missing rates by the established rule (blankness judged on term)."""
    return mon.missing_rates(input_snapshot_rows(loan_foundation(spark, folder)), blank_rule="term")


def missing_rates_own_column_job(spark: SparkSession, folder: str) -> DataFrame:
    """Missing rates, each column judged on itself."""
    return mon.missing_rates(input_snapshot_rows(loan_foundation(spark, folder)), blank_rule="own")


def column_means_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean income and loan amount over the numeric texts."""
    return mon.column_means(input_snapshot_rows(loan_foundation(spark, folder)))


def data_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Append the dated summary row of the input snapshot to the summary log
    and return that row."""
    tables = LoanTables(run_database(spark, "summary"))
    snap = input_snapshot_rows(loan_foundation(spark, folder))
    row = mon.data_summary(snap, RUN_DATE)
    logged = spark.createDataFrame(row.collect(), row.schema)  # one aggregate row
    append_table(logged, tables.summary_log)
    return logged


def summary_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot and summarise the inputs for 2024-01-01 with loans_a only and
    for 2024-01-02 with both sources; return the summary log, one row per run."""
    tables = LoanTables(run_database(spark, "summary_history"))
    for day, loans in ((RUN_DATE, loans_a(spark, folder)), (NEXT_DATE, loan_foundation(spark, folder))):
        write_dated_snapshot(input_snapshot_rows(loans), tables.input_snapshot, day)
        snap = read_dated_snapshot(spark, tables.input_snapshot, day)
        append_table(mon.data_summary(snap, day), tables.summary_log)
    return spark.table(tables.summary_log)


def summary_by_state_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, term missing rate and means per borrower state."""
    return mon.summary_by(loan_foundation(spark, folder), "addr_state")


def summary_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of loans_a (earlier date) against the foundation (later date)."""
    before = mon.data_summary(input_snapshot_rows(loans_a(spark, folder)), RUN_DATE)
    after = mon.data_summary(input_snapshot_rows(loan_foundation(spark, folder)), NEXT_DATE)
    return quality.statistic_drift(before, after, SUMMARY_LOG_COLUMNS[1:])


def column_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs, blanks and distinct values of every foundation column."""
    return quality.column_profile(loan_foundation(spark, folder))


def foundation_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """The foundation with exact repeated rows removed."""
    return quality.distinct_rows(loan_foundation(spark, folder))


def duplicate_key_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Member keys on more than one foundation row."""
    return quality.duplicate_keys(loan_foundation(spark, folder))


def source_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    """Full rows present in both loans_a and loans_b."""
    return quality.source_overlap(loans_a(spark, folder), loans_b(spark, folder))


def input_snapshot_diff_job(spark: SparkSession, folder: str) -> DataFrame:
    """Keys added, removed or changed from loans_a's snapshot to the foundation's."""
    before = input_snapshot_rows(loans_a(spark, folder))
    after = input_snapshot_rows(loan_foundation(spark, folder))
    return quality.snapshot_diff(before, after)


def emp_title_top_k_job(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent normalised employment titles."""
    return quality.top_titles(loan_foundation(spark, folder), "emp_title", 20)


def distinct_members_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct member keys (about 1% relative error)."""
    return loan_foundation(spark, folder).agg(
        F.approx_count_distinct("member_id", 0.01).cast("double").alias("distinct_members"))


INCOME_QUANTILES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def income_quantiles_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of annual income."""
    values = loan_foundation(spark, folder).select(safe_numeric("annual_inc").cast("double").alias("v"))
    return mon.quantile_rows(values, "v", INCOME_QUANTILES, "annual_inc")


# ------------------------------------------------------------------- scoring

def batch_score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Feature table plus the tree model's predicted rate."""
    return score(feature_table(loan_foundation(spark, folder)), model(spark, folder))


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    preds = batch_score_job(spark, folder)
    return mon.prediction_actual_pairs(preds, actuals_rows(loan_foundation(spark, folder)))


def prediction_actual_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each prediction paired with every actual rate sharing its key."""
    return _pairs(spark, folder)


def model_mse_job(spark: SparkSession, folder: str) -> DataFrame:
    """Append the dated MSE row to the performance log and return it."""
    tables = LoanTables(run_database(spark, "mse"))
    preds = batch_score_job(spark, folder)
    acts = actuals_rows(loan_foundation(spark, folder))
    row = mon.model_mse(preds, acts, RUN_DATE, "batch_score", "loan_foundation")
    logged = spark.createDataFrame(row.collect(), row.schema)  # one aggregate row
    append_table(logged, tables.performance_log)
    return logged


def error_by_sub_grade_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pair count and MSE per raw sub-grade of the actual row."""
    preds = batch_score_job(spark, folder)
    acts = loan_foundation(spark, folder).select("member_id", "int_rate", "sub_grade")
    return mon.error_by(preds, acts, "sub_grade")


def error_by_state_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pair count and MSE per borrower state of the actual row, to see where
    the model misprices geographically."""
    preds = batch_score_job(spark, folder)
    acts = loan_foundation(spark, folder).select("member_id", "int_rate", "addr_state")
    return mon.error_by(preds, acts, "addr_state")


def rate_by_sub_grade_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, rated rows and the mean, min and max actual rate per raw
    sub-grade, to watch the target against the credit grade the model uses."""
    return mon.rate_profile(loan_foundation(spark, folder), "sub_grade")


def prediction_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions counted in half-point bins."""
    return mon.prediction_histogram(batch_score_job(spark, folder))


RESIDUAL_QUANTILES = (0.5, 0.9, 0.99)


def residual_quantiles_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of the absolute prediction error."""
    pairs = _pairs(spark, folder)
    err = F.abs(F.col("int_rate").cast("double") - F.col("pred_int_rate").cast("double"))
    values = pairs.select(err.alias("e")).where(F.col("e").isNotNull())
    return mon.quantile_rows(values, "e", RESIDUAL_QUANTILES, "abs_error")


def mse_sample_estimate_job(spark: SparkSession, folder: str) -> DataFrame:
    """MSE estimated from a uniform random sample of about 10% of the pairs
    (at least 10,000)."""
    from ratecraft.operators.sampling import sample_at_least
    preds = stored(batch_score_job(spark, folder).select("uuid", "pred_int_rate"), "predictions")
    acts = actuals_rows(loan_foundation(spark, folder))
    # Per-key counts give the number of pairs, so only the sample of them is kept.
    n = mon.mse_without_pairs(preds, acts).first().pairs
    pairs = mon.prediction_actual_pairs(preds.where("pred_int_rate IS NOT NULL"), acts.where("int_rate IS NOT NULL"))
    sample = sample_at_least(pairs, n, fraction=0.1, minimum=10_000, seed=20240101)
    return sample.agg(F.count(F.lit(1)).alias("sampled_pairs"), mon.mse(sample).alias("mse"))


def tree_leaf_contributions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Leaf reached and its value per feature row and tree."""
    return leaf_contributions(feature_table(loan_foundation(spark, folder)), model(spark, folder))


def batch_vs_request_agreement_job(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows whose batch prediction differs from scoring the same row as a JSON request."""
    m = model(spark, folder)
    scored = score(feature_table(loan_foundation(spark, folder)), m)
    as_json = request_features_json(scored.withColumnRenamed("pred_int_rate", "batch_pred"))
    keys = [F.col(k).alias("key_" + k) for k in FEATURE_KEY]
    parsed = json_records(as_json.select(*keys, "batch_pred", "body"), body="body",
                          keep=(*["key_" + k for k in FEATURE_KEY], "batch_pred"))
    rescored = score(parsed, m, output="request_pred")
    request_pred = F.when(F.col("error").isNull(), F.col("request_pred"))
    out = rescored.select(*[F.col("key_" + k).alias(k) for k in FEATURE_KEY], "batch_pred",
                          request_pred.alias("request_pred"))
    return out.where(~F.col("batch_pred").eqNullSafe(F.col("request_pred")))


def daily_scoring_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots, summary, features and predictions for one run date."""
    tables = LoanTables(run_database(spark, "scoring"))
    loans = foundation([loans_a(spark, folder), loans_b(spark, folder)], tables)
    return daily_scoring(spark, loans, model(spark, folder), tables, RUN_DATE,
                         export_path=scratch_path(spark, "features_csv"))


def daily_performance_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring then monitoring for one run date; returns the performance-log row."""
    tables = LoanTables(run_database(spark, "performance"))
    loans = foundation([loans_a(spark, folder), loans_b(spark, folder)], tables)
    daily_scoring(spark, loans, model(spark, folder), tables, RUN_DATE)
    return daily_performance(spark, loans, tables, RUN_DATE)


def _two_runs(spark: SparkSession, folder: str, tables: LoanTables) -> None:
    """Score and monitor 2024-01-01 on loans_a, then 2024-01-02 on both sources."""
    m = model(spark, folder)
    day1 = foundation([loans_a(spark, folder)], tables)
    daily_scoring(spark, day1, m, tables, RUN_DATE)
    daily_performance(spark, day1, tables, RUN_DATE)
    day2 = foundation([loans_a(spark, folder), loans_b(spark, folder)], tables)
    daily_scoring(spark, day2, m, tables, NEXT_DATE)
    daily_performance(spark, day2, tables, NEXT_DATE)


def mse_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """The performance log after two daily runs."""
    tables = LoanTables(run_database(spark, "history"))
    _two_runs(spark, folder, tables)
    return spark.table(tables.performance_log).select("RUNNING_DATE", "VALUE")


def erase_borrowers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Erase the borrowers that both sources hold from all that two daily runs have stored."""
    tables = LoanTables(run_database(spark, "erasure"))
    _two_runs(spark, folder, tables)
    both = loans_a(spark, folder).select("member_id").join(loans_b(spark, folder).select("member_id"), "member_id", "left_semi")
    return erase_borrowers(spark, tables, both)


def feature_csv_handoff_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export the feature table as one CSV file and read it back:
    the key as text, the numeric features as doubles, the indicators inferred."""
    from ratecraft.sources.csv import read_csv_inferred
    path = scratch_path(spark, "features_csv")
    ft = feature_table(loan_foundation(spark, folder))
    write_csv(ft, path, single_file=True)
    known = {"uuid": "string"} | {c: "double" for c in FEATURES if c not in INDICATORS}
    return read_csv_inferred(spark, path, known=known)


# ------------------------------------------------------------------ requests

def json_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """Request bodies as typed feature rows with an error flag."""
    return json_records(requests(spark, folder))


def request_score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction or error for every logged request."""
    return score_requests(requests(spark, folder), model(spark, folder))


def request_validation_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Request rows and distinct ids per client and outcome."""
    from ratecraft.sources.requests import request_errors
    return validation_report(request_errors(requests(spark, folder)))


def late_request_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Late arrivals (an hour or more) per client and send day."""
    return late_report(requests(spark, folder))


def request_prediction_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily prediction mean, min and max per client over valid requests."""
    first = first_copies(requests(spark, folder))
    scored = score_requests(first, model(spark, folder),
                            keep=("request_id", "client_id", "sent_at"))
    return daily_predictions(scored)


def request_feature_skew_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per client, requests whose debt-to-income ratio differs from the feature table's formula."""
    return ratio_skew(requests(spark, folder))
