"""Jobs over the stored tree model: inspection and retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.loans import FEATURE_KEY, FEATURES
from ratecraft.operators.attribution import explain
from ratecraft.operators.calibration import calibration, prediction_ranges
from ratecraft.operators.features import feature_table
from ratecraft.operators.model_tools import score_unseen, split_counts, train_tree_ensemble, train_with_unseen, validate_trees
from ratecraft.operators.monitoring import compare_summed_errors, feature_importance, rates_per_key
from ratecraft.operators.prepare import actuals_rows
from ratecraft.operators.scoring import score, score_without_each
from ratecraft.plans.jobs import loan_foundation, model
from ratecraft.sinks.tables import overwrite_table
from ratecraft.sources.tables import read_table
from ratecraft.workspace import run_database, stored


def model_tree_validation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Size, depth, reachability and well-formedness of every stored tree."""
    return validate_trees(read_table(spark, folder, "model_nodes"))


def model_split_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """How often the stored model splits on each feature, and in how many trees."""
    return split_counts(read_table(spark, folder, "model_nodes"))


def rated_features(ft: DataFrame, loans: DataFrame, by=()) -> DataFrame:
    """``rates_per_key`` of the foundation rows (per ``by`` columns) beside each feature row of the key.

    A key's rates are summed up before they meet its feature rows, so the pairs are never
    built.  The features come as 32-bit floats, as scoring compares them.  Rows without
    a key stay, without features."""
    inputs = ft.select("uuid", *[F.col(f).cast("double").cast("float").alias(f) for f in FEATURES])
    return rates_per_key(loans, by).join(inputs, F.col("uuid") == F.col("member_id"), "left").drop("member_id")


# What training reads from ``rated_features``.
RATED = {"label": "mean_rate", "weight": "rates"}


def train_rate_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """A freshly trained tree ensemble in node-table form."""
    loans = loan_foundation(spark, folder)
    return train_tree_ensemble(stored(rated_features(feature_table(loans), loans).where("uuid IS NOT NULL"), "labelled-rows"), **RATED)


def feature_importance_job(spark: SparkSession, folder: str) -> DataFrame:
    """The stored model's error with and without each input."""
    loans, trees = loan_foundation(spark, folder), model(spark, folder)
    return feature_importance(score_without_each(feature_table(loans), trees), actuals_rows(loans), trees.features)


def feature_attribution_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every prediction split among its features, so a quoted rate can be explained to the borrower."""
    trees = model(spark, folder)
    return explain(feature_table(loan_foundation(spark, folder)), trees).select(
        *FEATURE_KEY, "pred_int_rate", "base_rate", *(f"{f}_share" for f in trees.features))


def calibrated_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The model's systematic error corrected: store, per prediction seen, the rate to quote instead."""
    loans, target = loan_foundation(spark, folder), f"{run_database(spark, 'calibration')}.rate_correction"
    overwrite_table(calibration(score(feature_table(loans), model(spark, folder)), actuals_rows(loans)), target)
    return spark.table(target)


def prediction_intervals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each prediction with the range that holds the actual rate nine times in ten, judged on other loans."""
    loans = loan_foundation(spark, folder)
    scored = stored(score(feature_table(loans), model(spark, folder)).select(*FEATURE_KEY, "pred_int_rate"), "predictions")
    return prediction_ranges(scored, actuals_rows(loans))


def model_comparison_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per sub-grade, the stored model's error beside a new one's on loans it hasn't seen.

    A new model trained on all labelled pairs is stored as a node table, ready
    to replace the old one, which stays as it is."""
    loans = loan_foundation(spark, folder)
    rated = stored(rated_features(feature_table(loans), loans, ("sub_grade",)), "rated-features")
    new, unseen = train_with_unseen(rated.where("uuid IS NOT NULL"), **RATED)
    overwrite_table(new, f"{run_database(spark, 'new_model')}.model_nodes")
    kept = ["sub_grade", "rates", "mean_rate", "rate_variance"]
    scored = score_unseen(rated.where("uuid IS NOT NULL"), {"pred_int_rate": model(spark, folder)}, unseen, kept)
    # Rows without a key have no pairs, but their sub-grades are listed.
    return compare_summed_errors(scored.unionByName(rated.where("uuid IS NULL").select(*kept), allowMissingColumns=True), "sub_grade")
