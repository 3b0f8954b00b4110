"""Alarms for clients whose predictions leave their usual level."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators.requests import first_copies, score_requests
from ratecraft.operators.scoring import TreeEnsemble
from ratecraft.shipping import ship_package
from ratecraft.streaming.requests import run_stream
from ratecraft.workspace import path_exists

#: A steady client's spread counts as at least this many percentage points.
LEAST_SPREAD = 0.1

# An alarm has a direction; a row without one holds what is known of the client.
LOG_SCHEMA = ("client_id string, request_id string, received_at timestamp, direction string, baseline_rate double, "
              "baseline array<double>, up double, down double, batch_id long")
# Python workers get times as microseconds, which no time zone can shift.
WATCH_SCHEMA = ("client_id string, request_id string, received_at long, direction string, baseline_rate double, "
                "baseline array<double>, up double, down double")
SEEN_SCHEMA = "request_id string, received_at timestamp, batch_id long"


@dataclass
class Watch:
    """What is known of one client: the predictions of its baseline and, once that is full, two sums.

    Each later prediction adds its distance from the baseline's mean, in standard
    deviations less ``slack``, to the sum of its side; a sum never falls below 0."""

    size: int
    slack: float
    limit: float
    baseline: list[float] = field(default_factory=list)
    up: float = 0.0
    down: float = 0.0
    mean: float = 0.0
    spread: float = 0.0

    def __post_init__(self) -> None:
        self._settle()

    def _settle(self) -> None:
        if len(self.baseline) >= self.size:
            self.mean, self.spread = float(np.mean(self.baseline)), max(float(np.std(self.baseline)), LEAST_SPREAD)

    def add(self, rate: float) -> tuple[str, float] | None:
        """Take the next prediction; an alarm's direction and baseline mean, or None.  An alarm starts the client afresh."""
        if len(self.baseline) < self.size:
            self.baseline.append(rate)
            self._settle()
            return None
        self.up = max(0.0, self.up + (rate - self.mean) / self.spread - self.slack)
        self.down = max(0.0, self.down + (self.mean - rate) / self.spread - self.slack)
        if max(self.up, self.down) <= self.limit:
            return None
        alarm = ("up" if self.up > self.limit else "down", self.mean)
        self.baseline, self.up, self.down = [], 0.0, 0.0
        return alarm


def _watch_clients(size: int, slack: float, limit: float):
    """A task's clients one after another, each in order of time; only the current one is held."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client, watch, fresh = None, None, True

        def state() -> tuple:
            return client, None, None, None, None, list(watch.baseline), watch.up, watch.down

        for rows in batches:
            out = []
            for row in rows.itertuples(index=False):
                if fresh or row.client_id != client:
                    if not fresh:
                        out.append(state())
                    known = [] if row.baseline is None else list(row.baseline)
                    client, fresh = row.client_id, False
                    watch = Watch(size, slack, limit, known, row.up if known else 0.0, row.down if known else 0.0)
                alarm = watch.add(float(row.pred_int_rate))
                if alarm:
                    out.append((client, row.request_id, row.received_at, *alarm, None, None, None))
            yield _log_rows(out)
        if not fresh:
            yield _log_rows([state()])
    return run


def _log_rows(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["client_id", "request_id", "received_at", "direction", "baseline_rate", "baseline", "up", "down"])
    return frame.astype({"received_at": "Int64", "baseline_rate": "float64", "up": "float64", "down": "float64"})


def _earlier(spark: SparkSession, path: str, schema: str, batch: int) -> DataFrame:
    """Rows that batches before this one have stored."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).where(F.col("batch_id") < batch)


def _replace(df: DataFrame, path: str, batch: int) -> None:
    """Store a batch's rows; a batch that runs again replaces what it wrote before."""
    (df.withColumn("batch_id", F.lit(batch).cast("long")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def stream_shift_alarms(requests: DataFrame, model: TreeEnsemble, output: str, checkpoint: str, baseline: int = 100, slack: float = 0.5,
                        limit: float = 5.0, horizon: str = "3 days", available_now: bool = True):
    """Raise an alarm when a client's predictions drift from their usual level, long before actual rates can show it.

    ``requests`` is a stream of logged requests in order of arrival.  A client's
    first ``baseline`` valid requests give its mean and spread; then an alarm comes
    when a sum of distances (see ``Watch``) exceeds ``limit``, and the client starts
    afresh.  Each request id counts once, by its earliest copy; a resend is known
    for ``horizon`` after the first copy.

    A batch stores its alarms and its clients' new states in one write under its
    number and reads only those of earlier batches.  So a batch that is repeated
    after a crash gives the same alarms once.  A client's requests depend on each
    other in order, so they pass through one task, which holds one client's state."""
    spark = requests.sparkSession
    ship_package()
    log, seen = f"{output}/log", f"{output}/seen"

    def write_batch(batch: DataFrame, number: int) -> None:
        first = first_copies(batch.select("request_id", "client_id", "received_at", "body")).persist()
        try:
            start = first.agg(F.min("received_at")).first()[0]
            if start is None:
                return
            known = _earlier(spark, seen, SEEN_SCHEMA, number).where(F.col("received_at") >= F.lit(start) - F.expr(f"INTERVAL {horizon}"))
            new = first.join(known.select("request_id"), "request_id", "left_anti")
            scored = score_requests(new, model).where("error IS NULL AND pred_int_rate IS NOT NULL").select(
                "client_id", "request_id", F.unix_micros("received_at").alias("received_at"), "pred_int_rate")
            states = _earlier(spark, log, LOG_SCHEMA, number).where("direction IS NULL").groupBy("client_id").agg(
                F.max_by(F.struct("baseline", "up", "down"), "batch_id").alias("state")).select("client_id", "state.*")
            ordered = scored.join(states, "client_id", "left").repartition("client_id").sortWithinPartitions("client_id", "received_at", "request_id")
            watched = ordered.mapInPandas(_watch_clients(baseline, slack, limit), WATCH_SCHEMA)
            _replace(new.select("request_id", "received_at"), seen, number)
            _replace(watched.withColumn("received_at", F.timestamp_micros("received_at")), log, number)
        finally:
            first.unpersist()

    writer = requests.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return run_stream(writer, available_now)


def read_shift_alarms(spark: SparkSession, output: str) -> DataFrame:
    """The alarms raised so far."""
    return _earlier(spark, f"{output}/log", LOG_SCHEMA, 1 << 62).where("direction IS NOT NULL").select(
        "client_id", "request_id", "received_at", "direction", "baseline_rate")
