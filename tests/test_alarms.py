"""Shift alarms over several batches, with resends, a restart and a repeated batch, against a plain pass."""

import datetime as dt
import json
import os
import random
from collections import defaultdict
from statistics import fmean, pstdev

from edge import stand_in_model

from ratecraft.loans import FEATURES
from ratecraft.operators.requests import score_requests
from ratecraft.operators.scoring import load_tree_ensemble
from ratecraft.streaming.alarms import read_shift_alarms, stream_shift_alarms
from ratecraft.streaming.requests import REQUEST_SCHEMA, request_stream
from test_streaming import drop_last_commit

START = dt.datetime(2024, 1, 1)


def made_requests() -> list[tuple]:
    """Made-up traffic: client a shifts twice, b stays as it is, c never fills its baseline; some bodies are bad."""
    rng = random.Random(4)
    rows = []
    for i in range(240):
        client = rng.choice("aaab" if i > 9 else "abc")
        shifted = client == "a" and (60 < i < 110 or i > 170)
        body = dict.fromkeys(FEATURES, None) | {"cc_rating": rng.choice([300, 300, 600] if shifted else [600, 600, 600, 300]), "term": 36}
        at = START + dt.timedelta(minutes=i // 2)  # ties in time
        rows.append((f"r{i:03}", client, at, at, json.dumps(body) if i % 17 else "{}"))
        if i % 7 == 0:
            rows.append((*rows[-1][:3], at + dt.timedelta(minutes=20), rows[-1][4]))
    return sorted(rows, key=lambda r: r[3])


def plain_alarms(scored, size: int) -> list[tuple]:
    taken, history, sums, alarms = set(), defaultdict(list), defaultdict(lambda: [0.0, 0.0]), []
    for at, request, client, rate in sorted(scored):
        if request in taken:
            continue
        taken.add(request)
        if len(history[client]) < size:
            history[client].append(rate)
            continue
        mean, spread = fmean(history[client]), max(pstdev(history[client]), 0.1)
        up, down = sums[client]
        up, down = max(0.0, up + (rate - mean) / spread - 0.5), max(0.0, down + (mean - rate) / spread - 0.5)
        sums[client] = [up, down]
        if max(up, down) > 5:
            alarms.append((request, client, at, "up" if up > 5 else "down", round(mean, 9)))
            del history[client], sums[client]
    return sorted(alarms)


def test_alarms_of_a_restarted_stream(spark, tmp_dir):
    rows, model = made_requests(), load_tree_ensemble(stand_in_model(spark))
    scored = score_requests(spark.createDataFrame(rows, REQUEST_SCHEMA), model).where("error IS NULL").collect()
    wanted = plain_alarms([(r.received_at, r.request_id, r.client_id, r.pred_int_rate) for r in scored], size=20)
    source, output, progress = (os.path.join(tmp_dir, n) for n in ("requests", "alarms", "progress"))

    def run() -> list[tuple]:
        stream_shift_alarms(request_stream(spark, source), model, output, progress, baseline=20)
        return sorted((r.request_id, r.client_id, r.received_at, r.direction, round(r.baseline_rate, 9)) for r in read_shift_alarms(spark, output).collect())

    for start in range(0, len(rows), 70):
        spark.createDataFrame(rows[start:start + 70], REQUEST_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        got = run()
    assert got == wanted and {a[3] for a in wanted} == {"up", "down"}
    drop_last_commit(progress)
    assert run() == wanted
