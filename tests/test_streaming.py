import datetime as dt
import json
import os

from edge import stand_in_model
from pyspark.sql import functions as F

from ratecraft.loans import FEATURES
from ratecraft.operators.requests import first_copies, score_requests
from ratecraft.operators.scoring import load_tree_ensemble
from ratecraft.streaming.requests import (
    REQUEST_SCHEMA,
    read_dedup_output,
    read_volume_windows,
    request_stream,
    stream_dedup_score,
    stream_score,
    stream_volume_windows,
)

T0 = dt.datetime(2024, 1, 1)


def requests_rows():
    """Made-up request log in arrival order: repeats, a resend two days later,
    a very late arrival and a broken body."""
    ok = json.dumps(dict.fromkeys(FEATURES, 1))
    rows = []
    for i in range(30):
        sent = T0 + dt.timedelta(minutes=17 * i)
        rows.append((f"r{i}", f"c{i % 3}", sent, sent + dt.timedelta(seconds=1), ok))
    rows.append(("r3", "c0", rows[3][2], rows[3][3], ok))                          # exact repeat
    rows.append(("r4", "c1", rows[4][2], rows[4][3] + dt.timedelta(days=2), ok))  # resend
    rows.append(("late", "c2", T0, T0 + dt.timedelta(hours=30), ok))               # very late
    rows.append(("bad", "c0", T0, T0 + dt.timedelta(seconds=2), "{broken"))
    return rows


def write_parts(spark, rows, folder, parts):
    size = -(-len(rows) // parts)
    for p in range(parts):
        chunk = rows[p * size:(p + 1) * size]
        spark.createDataFrame(chunk, REQUEST_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"part={p:03d}"))


def batch_files(spark, folder):
    return spark.read.schema(REQUEST_SCHEMA).parquet(*[os.path.join(folder, d) for d in sorted(os.listdir(folder))])


def staged(spark, tmp_dir, rows, parts):
    src = os.path.join(tmp_dir, "src")
    os.makedirs(src)
    write_parts(spark, rows, os.path.join(tmp_dir, "stage"), parts)
    return src, sorted(os.listdir(os.path.join(tmp_dir, "stage")))


def release(tmp_dir, names):
    for n in names:
        os.rename(os.path.join(tmp_dir, "stage", n), os.path.join(tmp_dir, "src", n))


def stream_of(spark, src):
    return request_stream(spark, src + "/*", files_per_batch=1)


def key(r):
    return tuple("" if v is None else str(v) for v in r)


def test_stream_score_survives_restart(spark, tmp_dir):
    model = load_tree_ensemble(stand_in_model(spark))
    rows = requests_rows()
    src, names = staged(spark, tmp_dir, rows, 4)
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    release(tmp_dir, names[:2])
    stream_score(stream_of(spark, src), model, out, ckpt)          # stops after the first files
    release(tmp_dir, names[2:])
    stream_score(stream_of(spark, src), model, out, ckpt)          # resumes from the checkpoint
    got = sorted(key(r) for r in spark.read.parquet(out).collect())
    want = sorted(key(r) for r in score_requests(spark.createDataFrame(rows, REQUEST_SCHEMA), model).collect())
    assert got == want


def test_stream_dedup_emits_each_id_once(spark, tmp_dir):
    model = load_tree_ensemble(stand_in_model(spark))
    rows = requests_rows()
    src, names = staged(spark, tmp_dir, rows, 5)
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    release(tmp_dir, names[:3])
    stream_dedup_score(stream_of(spark, src), model, out, ckpt)
    release(tmp_dir, names[3:])
    stream_dedup_score(stream_of(spark, src), model, out, ckpt)
    got = sorted(key(r) for r in read_dedup_output(spark, out).collect())
    firsts = first_copies(spark.createDataFrame(rows, REQUEST_SCHEMA))
    want = sorted(key(r) for r in score_requests(firsts, model).collect())
    assert got == want and len(got) == len({r[0] for r in rows})


def test_volume_windows(spark, tmp_dir):
    rows = requests_rows()
    src, names = staged(spark, tmp_dir, rows, 3)
    release(tmp_dir, names)
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    stream_volume_windows(stream_of(spark, src), out, ckpt)
    got = sorted((r.client_id, r.window_start, r.requests) for r in read_volume_windows(spark, out).collect())
    df = first_copies(spark.createDataFrame(rows, REQUEST_SCHEMA))
    want = (df.where(F.col("received_at") < F.col("sent_at") + F.expr("INTERVAL 24 HOURS"))
            .groupBy("client_id", F.date_trunc("hour", "sent_at").alias("w")).count().collect())
    assert got == sorted((r.client_id, r.w, r["count"]) for r in want)


def drop_last_commit(ckpt):
    """Make the stream replay its last batch, as after a crash between the
    output write and the commit."""
    commits = os.path.join(ckpt, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_replayed_batches_add_nothing(spark, tmp_dir):
    model = load_tree_ensemble(stand_in_model(spark))
    rows = requests_rows()
    src, names = staged(spark, tmp_dir, rows, 3)
    release(tmp_dir, names)
    df = spark.createDataFrame(rows, REQUEST_SCHEMA)
    out1, ck1 = os.path.join(tmp_dir, "o1"), os.path.join(tmp_dir, "c1")
    stream_score(stream_of(spark, src), model, out1, ck1)
    drop_last_commit(ck1)
    stream_score(stream_of(spark, src), model, out1, ck1)
    assert spark.read.parquet(out1).count() == len(rows)
    out2, ck2 = os.path.join(tmp_dir, "o2"), os.path.join(tmp_dir, "c2")
    stream_dedup_score(stream_of(spark, src), model, out2, ck2)
    drop_last_commit(ck2)
    stream_dedup_score(stream_of(spark, src), model, out2, ck2)
    assert read_dedup_output(spark, out2).count() == first_copies(df).count()


def test_window_state_stays_bounded(spark, tmp_dir):
    ok = json.dumps(dict.fromkeys(FEATURES, 1))
    # Made-up traffic: two clients, one request an hour for five days, one day per file.
    days = []
    for d in range(5):
        rows = []
        for h in range(24):
            for c in ("a", "b"):
                sent = T0 + dt.timedelta(days=d, hours=h, minutes=5)
                rows.append((f"{c}{d}-{h}", c, sent, sent + dt.timedelta(seconds=1), ok))
        days.append(rows)
    src = os.path.join(tmp_dir, "src")
    for d, rows in enumerate(days):
        spark.createDataFrame(rows, REQUEST_SCHEMA).coalesce(1).write.parquet(os.path.join(src, f"day={d}"))
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    q = stream_volume_windows(request_stream(spark, src + "/*", files_per_batch=1), out, ckpt)
    windows = read_volume_windows(spark, out).collect()
    assert len(windows) == 5 * 24 * 2 and all(r.requests == 1 for r in windows)
    held = sum(op["numRowsTotal"] for op in q.lastProgress["stateOperators"])
    assert held < 0.5 * 5 * 24 * 2 * 2  # windows and ids older than the watermark were dropped
