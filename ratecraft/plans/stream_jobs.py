"""Streaming jobs over the logged request table, run to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratecraft.plans.jobs import model
from ratecraft.streaming.alarms import read_shift_alarms, stream_shift_alarms
from ratecraft.streaming.requests import (
    read_dedup_output,
    read_volume_windows,
    request_stream,
    stream_dedup_score,
    stream_score,
    stream_volume_windows,
)
from ratecraft.workspace import scratch_path


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    # As a pattern, the path names a single file as well as a folder of files.
    return request_stream(spark, f"{folder.rstrip('/')}/score_requests.parque[t]")


def stream_score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score the request log as a stream into a Parquet table and read it back."""
    out, ckpt = scratch_path(spark, "scored_requests"), scratch_path(spark, "scored_requests_ckpt")
    stream_score(_requests(spark, folder), model(spark, folder), out, ckpt)
    return spark.read.parquet(out)


def stream_request_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score the request stream once per request id and read the output back."""
    out, ckpt = scratch_path(spark, "dedup_requests"), scratch_path(spark, "dedup_requests_ckpt")
    stream_dedup_score(_requests(spark, folder), model(spark, folder), out, ckpt)
    return read_dedup_output(spark, out)


def request_volume_windows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly per-client request counts by send time from the request stream."""
    out, ckpt = scratch_path(spark, "volume_windows"), scratch_path(spark, "volume_windows_ckpt")
    stream_volume_windows(_requests(spark, folder), out, ckpt)
    return read_volume_windows(spark, out)


def request_shift_alarm_job(spark: SparkSession, folder: str) -> DataFrame:
    """Alarms for clients whose live predictions drifted from their usual level."""
    out = scratch_path(spark, "shift_alarms")
    stream_shift_alarms(_requests(spark, folder), model(spark, folder), out, scratch_path(spark, "shift_alarms_ckpt"))
    return read_shift_alarms(spark, out)
