"""Scoring logged requests and reporting on request traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.functions.numeric import debt_income_ratio
from ratecraft.functions.time import utc_date
from ratecraft.loans import FEATURES
from ratecraft.operators.scoring import TreeEnsemble, score
from ratecraft.sources.requests import json_records
from ratecraft.workspace import stored

REQUEST_SCORE_COLUMNS = ("request_id", "client_id", "received_at", "pred_int_rate",
                         "prediction_text", "error")


def score_requests(requests: DataFrame, model: TreeEnsemble, body: str = "body",
                   keep: tuple[str, ...] = ("request_id", "client_id", "received_at")) -> DataFrame:
    """One output row per request row: ``keep`` columns, the prediction and
    its text, or an error and no prediction.  A bad request never fails the job."""
    parsed = json_records(requests, body=body, keep=keep)
    scored = score(parsed, model, text_output="prediction_text")
    valid = F.col("error").isNull()
    return scored.select(
        *keep,
        F.when(valid, F.col("pred_int_rate")).alias("pred_int_rate"),
        F.when(valid, F.col("prediction_text")).alias("prediction_text"),
        "error",
    )


def first_copies(requests: DataFrame, id_col: str = "request_id",
                 order_col: str = "received_at") -> DataFrame:
    """Keep one row per request id: the copy with the earliest ``order_col``.

    The earliest time per id comes from a hash aggregate over two narrow columns;
    only rows that have it are then reduced to one, so resends drop out before
    whole rows, bodies included, are grouped."""
    earliest = requests.groupBy(id_col).agg(F.min(order_col).alias("__at")).withColumnRenamed(id_col, "__id")
    first = requests.join(earliest, requests[id_col].eqNullSafe(earliest["__id"]) & requests[order_col].eqNullSafe(earliest["__at"]),
                          "left_semi")
    return first.dropDuplicates([id_col])


def validation_report(scored: DataFrame) -> DataFrame:
    """Rows and distinct request ids per client and outcome (``ok`` or the error)."""
    status = F.coalesce(F.col("error"), F.lit("ok"))
    return (scored.groupBy("client_id", status.alias("status"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("request_id").alias("requests")))


def delay_seconds(sent: str = "sent_at", received: str = "received_at"):
    """Arrival delay in seconds (microsecond precision) as a double."""
    return (F.unix_micros(F.col(received)) - F.unix_micros(F.col(sent))) / F.lit(1_000_000.0)


def late_report(requests: DataFrame, late_seconds: float = 3600.0) -> DataFrame:
    """Per client and UTC send day: distinct requests, those whose first copy
    arrived ``late_seconds`` or more after sending, and the worst delay."""
    first = first_copies(requests.select("request_id", "client_id", "sent_at", "received_at"))
    d = delay_seconds()
    return (first.groupBy("client_id", utc_date("sent_at").alias("sent_date"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(d >= late_seconds).alias("late"),
                 F.max(d).alias("max_delay_seconds")))


def daily_predictions(scored_first: DataFrame) -> DataFrame:
    """Per client and UTC send day: valid requests and the mean, min and max
    prediction.  ``scored_first`` holds one scored row per request id with
    ``client_id`` and ``sent_at``."""
    valid = scored_first.where(F.col("error").isNull())
    return (valid.groupBy("client_id", utc_date("sent_at").alias("sent_date"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.avg(F.col("pred_int_rate").cast("double")).alias("mean_pred"),
                 F.min("pred_int_rate").alias("min_pred"),
                 F.max("pred_int_rate").alias("max_pred")))


def ratio_skew(requests: DataFrame) -> DataFrame:
    """Per client: valid requests, those whose debt-to-income ratio can be derived
    from the request's own amounts, and those that state another ratio.

    Callers compute the ratio themselves, so a rounding slip on their side feeds
    the model values it was not trained on.  Each request id counts once, by its
    first copy.  Numbers are compared as exact decimals; a missing one, a zero
    divisor or an amount of 10^20 or more leaves the request unchecked."""
    exact = "decimal(38,18)"  # both sides: Spark drops digits to compare decimals of different scales
    parsed = json_records(first_copies(requests), keep=("client_id",), number=exact)
    expected = debt_income_ratio("loan_amnt", "term", "annual_inc", safe=True).try_cast(exact)
    valid = parsed.where(F.col("error").isNull()).select("client_id", expected.alias("expected"), F.col("debt_inc_ratio").alias("stated"))
    return valid.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("expected").isNotNull() & F.col("stated").isNotNull()).alias("checked"),
        F.count_if(F.col("expected") != F.col("stated")).alias("differing"))


def beside_known_rates(requests: DataFrame, model: TreeEnsemble, rates: DataFrame) -> DataFrame:
    """Each valid request's prediction beside the mean rate of like loans known when it was sent.

    ``rates`` holds ``loans`` and their ``actual_rate`` per ``drop_date``, ``term`` and
    ``cc_rating``.  Loans are like a request if they agree in the last two; NULL agrees
    with nothing.  Of these, only the latest drop before the UTC day of ``sent_at``
    counts, so a later drop never changes an earlier request's row.  Each request id
    counts once, by its first copy.

    A drop's rates hold until the next one with like loans, so every request meets
    one row of ``rates`` at most.  Predictions are stored before they meet the rates:
    Spark would otherwise plan the join from all checks of the request bodies, which
    takes gigabytes on the driver."""
    later = F.lead("drop_date").over(Window.partitionBy("term", "cc_rating").orderBy("drop_date"))
    # One row per date and kind of loan; stored, so that Spark sees how small it is.
    periods = stored(rates.withColumn("next_drop", later), "known-rates").withColumnsRenamed({"term": "like_term", "cc_rating": "like_rating"})
    valid = json_records(first_copies(requests), keep=("request_id", "sent_at")).where("error IS NULL")
    day = utc_date("sent_at")
    known = ((F.col("term") == F.col("like_term")) & (F.col("cc_rating") == F.col("like_rating")) & (F.col("drop_date") < day)
             & (F.col("next_drop").isNull() | (F.col("next_drop") >= day)))
    scored = stored(score(valid, model).select("request_id", "sent_at", "term", "cc_rating", "pred_int_rate"), "scored-requests")
    return scored.join(periods, known, "left").select(
        "request_id", "sent_at", "pred_int_rate", "drop_date", F.coalesce("loans", F.lit(0)).alias("loans"), "actual_rate")


def request_features_json(features: DataFrame) -> DataFrame:
    """Build a JSON request body from feature columns (NULL as ``null``)."""
    body = F.to_json(F.struct(*[F.col(f).cast("double").alias(f) for f in FEATURES]),
                     {"ignoreNullFields": "false"})
    return features.select("*", body.alias("body"))
