"""Streaming versions of request scoring and request traffic reports.

All jobs read a folder (or file) of request records with a fixed schema as a
file stream and keep their progress in a checkpoint folder, so a restarted
job resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.functions.time import utc_date
from ratecraft.operators.requests import first_copies, score_requests
from ratecraft.operators.scoring import TreeEnsemble
from ratecraft.workspace import path_exists

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])


def request_stream(spark: SparkSession, source: str, schema: T.StructType = REQUEST_SCHEMA,
                   files_per_batch: int | None = None, name_pattern: str | None = None) -> DataFrame:
    """Parquet files in the folder ``source`` as a stream, oldest
    files first; ``name_pattern`` keeps only matching file names."""
    r = spark.readStream.schema(schema)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    if name_pattern:
        r = r.option("pathGlobFilter", name_pattern)
    return r.parquet(source)


def run_stream(writer, available_now: bool):
    """Start a streaming query; with ``available_now``, wait until it has taken all input that is there."""
    q = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q


def stream_score(stream: DataFrame, model: TreeEnsemble, output: str, checkpoint: str,
                 available_now: bool = True):
    """Score every request as it arrives and append it to a Parquet table.

    Stateless: the file sink's commit log and the checkpoint together make
    each row land exactly once across restarts; a bad request gets an error
    value and never stops the stream."""
    scored = score_requests(stream, model)
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint))
    return run_stream(writer, available_now)


def stream_dedup_score(stream: DataFrame, model: TreeEnsemble, output: str, checkpoint: str,
                       horizon_days: int = 3, available_now: bool = True):
    """Score each request id once, from its earliest-received copy.

    Per micro-batch: copies are reduced to the earliest per id (a pre-reducing
    aggregate), ids already in the output are removed with an anti-join, and
    the rest is appended, partitioned by received date.  The output table is
    the de-duplication state; the anti-join reads only the partitions within
    ``horizon_days`` of the batch, so state lookups stay bounded while a
    resend up to that long after the first copy is still caught.  Replaying a
    batch after a crash finds its rows already written and adds nothing."""
    spark = stream.sparkSession

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        first = first_copies(batch.select("request_id", "client_id", "received_at", "body"))
        scored = score_requests(first, model).withColumn("received_date", utc_date("received_at"))
        scored = scored.persist()
        try:
            lo = scored.agg(F.min("received_date")).first()[0]
            if lo is None:
                return
            fresh = scored
            if path_exists(spark, output):
                seen = (spark.read.schema(scored.schema).parquet(output)
                        .where(F.col("received_date") >= F.date_sub(F.lit(lo), horizon_days))
                        .select("request_id"))
                fresh = scored.join(seen, "request_id", "left_anti")
            fresh.write.mode("append").partitionBy("received_date").parquet(output)
        finally:
            scored.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return run_stream(writer, available_now)


def read_dedup_output(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).drop("received_date")


def stream_volume_windows(stream: DataFrame, output: str, checkpoint: str,
                          late_after: str = "24 hours", window: str = "1 hour",
                          available_now: bool = True):
    """Hourly request counts per client by send time, each request id once.

    A request counts at its ``sent_at`` when a copy arrives less than
    ``late_after`` after sending; later copies are ignored.  The watermark on
    ``sent_at`` (``late_after``) bounds both the de-duplication state and the
    window state: a window closes ``late_after`` after its end.  Counts are
    emitted in update mode and appended with their batch id; the latest row
    per (client, window) is the current count (``read_volume_windows``)."""
    on_time = stream.where(F.col("received_at") < F.col("sent_at") + F.expr(f"INTERVAL {late_after}"))
    counted = (on_time.withWatermark("sent_at", late_after)
               .dropDuplicatesWithinWatermark(["request_id"])
               .groupBy("client_id", F.window("sent_at", window).alias("w"))
               .agg(F.count(F.lit(1)).alias("requests")))

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        (batch.select("client_id", F.col("w.start").alias("window_start"), "requests",
                      F.lit(epoch_id).cast("bigint").alias("batch_id"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(output))

    writer = (counted.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    return run_stream(writer, available_now)


def read_volume_windows(spark: SparkSession, output: str) -> DataFrame:
    """Current count per (client, window): the row of the latest batch."""
    rows = spark.read.parquet(output)
    latest = (rows.groupBy("client_id", "window_start")
              .agg(F.max_by("requests", "batch_id").alias("requests")))
    return latest.select("client_id", "window_start", F.col("requests").cast("bigint"))
