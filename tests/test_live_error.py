"""The live error log over several batches with a restart, against a plain count of pairs."""

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal

from ratecraft.streaming.errors import PREDICTION_SCHEMA, RATE_SCHEMA, read_live_error, stream_live_error
from ratecraft.streaming.requests import request_stream

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def hour(h: float) -> dt.datetime:
    return START + dt.timedelta(hours=h)


def made_streams():
    """Predictions over five days and rates up to 60 hours later, with repeated, missing and unknown keys."""
    rng = random.Random(9)
    asked = [(f"k{rng.randrange(60)}", rng.choice([None, 10.5, 12.25]), hour(rng.uniform(0, 120))) for _ in range(90)]
    known = [(f"k{rng.randrange(70)}", rng.choice([None, Decimal(11), Decimal("12.5")]), hour(rng.uniform(0, 180))) for _ in range(150)]
    asked += [(None, 11.0, hour(5)), ("edge", 10.0, hour(24))]
    known += [(None, Decimal(9), hour(6)), ("edge", Decimal(11), hour(72)), ("edge", Decimal(20), hour(72.01)), ("edge", Decimal(20), hour(23.9))]
    return sorted(asked, key=lambda r: r[2]), sorted(known, key=lambda r: r[2])


def plain_log(asked, known, wait: float) -> list[tuple]:
    counts, errors = defaultdict(int), defaultdict(list)
    for key, predicted, at in asked:
        counts[at.date()] += 1
        for other, rate, since in known:
            if key is not None and key == other and at <= since <= at + dt.timedelta(hours=wait) and None not in (predicted, rate):
                errors[at.date()].append((float(rate) - predicted) ** 2)
    return [(day, n, len(errors[day]), round(sum(errors[day]) / len(errors[day]), 9) if errors[day] else None) for day, n in sorted(counts.items())]


def test_log_of_a_restarted_stream(spark, tmp_dir):
    asked, known = made_streams()
    folders = [os.path.join(tmp_dir, n) for n in ("asked", "known")]
    output, progress = os.path.join(tmp_dir, "log"), os.path.join(tmp_dir, "progress")

    def release(until: float, since: float) -> None:
        for folder, rows, schema in zip(folders, (asked, known), (PREDICTION_SCHEMA, RATE_SCHEMA)):
            part = [r for r in rows if hour(since) <= r[2] < hour(until)]
            spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(folder)

    def run() -> list[tuple]:
        streams = [request_stream(spark, f, s) for f, s in zip(folders, (PREDICTION_SCHEMA, RATE_SCHEMA))]
        stream_live_error(*streams, output, progress, wait="48 hours", late="6 hours")
        return sorted((r.predicted_on, r.predictions, r.pairs, r.mse and round(r.mse, 9)) for r in read_live_error(spark, output).collect())

    wanted = plain_log(asked, known, 48)
    release(100, 0)
    first = run()
    assert first == wanted[:len(first)] and 0 < len(first) < len(wanted)  # later dates wait for their rates
    release(200, 100)
    run()
    asked.append(("-", None, hour(400)))
    known.append(("-", None, hour(400)))
    release(500, 200)
    assert run() == wanted
    assert run() == wanted
