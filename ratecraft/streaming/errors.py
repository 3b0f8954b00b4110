"""The model's error on live predictions, as their actual rates become known."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.functions.time import utc_date
from ratecraft.operators.monitoring import squared_error
from ratecraft.streaming.requests import run_stream

PREDICTION_SCHEMA = T.StructType([
    T.StructField("uuid", T.StringType()), T.StructField("pred_int_rate", T.FloatType()), T.StructField("predicted_at", T.TimestampType())])
RATE_SCHEMA = T.StructType([
    T.StructField("member_id", T.StringType()), T.StructField("int_rate", T.DecimalType(38, 9)), T.StructField("known_at", T.TimestampType())])
ERROR_SCHEMA = T.StructType([
    T.StructField("predicted_on", T.DateType()), T.StructField("predictions", T.LongType()),
    T.StructField("pairs", T.LongType()), T.StructField("mse", T.DoubleType())])


def live_error(predictions: DataFrame, rates: DataFrame, wait: str = "168 hours", late: str = "1 day") -> DataFrame:
    """Per UTC date of prediction: predictions, their pairs with a known rate, and the pairs' mean squared error.

    Both tables are streams with the schemas above.  A prediction pairs with
    every rate of its key that becomes known within ``wait`` after it; a pair
    with a NULL value doesn't count.  Rows may come up to ``late`` out of order.

    The join keeps a prediction until no further rate can reach it, and a date's
    row comes once that holds for all its predictions: after both streams have
    moved ``wait`` and ``late`` past the date's end.  A quiet stream moves on
    with a row that has a time, a key that no loan has (not NULL, as such rows
    never reach the join) and no value; it counts on its own date."""
    asked = predictions.select("uuid", "pred_int_rate", "predicted_at").withWatermark("predicted_at", late)
    known = rates.select("member_id", "int_rate", "known_at").withWatermark("known_at", late)
    in_time = F.expr(f"uuid = member_id AND known_at >= predicted_at AND known_at <= predicted_at + INTERVAL {wait}")
    pairs = asked.join(known, in_time).select("predicted_at", F.lit(0).alias("asked"), squared_error().alias("error"))
    # Predictions are counted by themselves, as each may have several rates or none.
    single = asked.select("predicted_at", F.lit(1).alias("asked"), F.lit(None).cast("double").alias("error"))
    days = single.unionByName(pairs).groupBy(F.window("predicted_at", "1 day").alias("day"))
    return days.agg(F.sum("asked").alias("predictions"), F.count("error").alias("pairs"), F.avg("error").alias("mse")).select(
        utc_date("day.start").alias("predicted_on"), "predictions", "pairs", "mse")


def stream_live_error(predictions: DataFrame, rates: DataFrame, output: str, checkpoint: str, wait: str = "168 hours",
                      late: str = "1 day", available_now: bool = True):
    """Append each date's row of ``live_error`` to a Parquet performance log.

    The checkpoint holds waiting predictions, rates and sums, and the log knows
    the batches it has taken, so a restart neither loses nor repeats a pair."""
    writer = (live_error(predictions, rates, wait, late).writeStream.format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint))
    return run_stream(writer, available_now)


def read_live_error(spark: SparkSession, output: str) -> DataFrame:
    """The dates logged so far."""
    return spark.read.schema(ERROR_SCHEMA).parquet(output)
