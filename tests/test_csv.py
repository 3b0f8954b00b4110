import csv
import io
import os

import pytest
from pyspark.sql import types as T
from ratecraft.sources.csv import infer_types, read_csv_text

HEADER = "id,name,rate"


def write(root, rel, text):
    p = os.path.join(root, rel)
    os.makedirs(os.path.dirname(p), exist_ok=True)
    with open(p, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


@pytest.fixture()
def landing(tmp_dir):
    # A small made-up landing folder with the usual dirt.
    write(tmp_dir, "in/dt=1/a.csv", f'{HEADER}\n1, Ann ,1.5\n2,"Lee, ""Jr""", 2\n3,"two\nlines",3')
    write(tmp_dir, "in/dt=1/sub/b.csv", f"{HEADER}\n4,Bo,4\n4,Bo,4")
    write(tmp_dir, "in/dt=1/a.csv.bak", f"{HEADER}\n9,X,9")
    write(tmp_dir, "in/dt=1/notes.txt", "not data")
    write(tmp_dir, "in/dt=1/_SUCCESS", "")
    write(tmp_dir, "in/dt=2/c.csv", f"{HEADER}\n5,Cy,13.5%\n6,Di,6,extra")
    write(tmp_dir, "in/dt=3/empty.csv", "")
    return tmp_dir


def brute_force(root, folder):
    """Every record of every *.csv under folder, parsed with Python's csv module."""
    out = []
    for base, _, files in os.walk(os.path.join(root, folder)):
        for f in files:
            rel = os.path.relpath(os.path.join(base, f), root)
            if not f.endswith(".csv") or any(p.startswith(("_", ".")) for p in rel.split(os.sep)):
                continue
            rows = list(csv.reader(io.StringIO(open(os.path.join(base, f), newline="").read())))
            out += [tuple(v if v != "" else None for v in r) for r in rows[1:]]
    return sorted(out, key=str)


def test_folder_scan_matches_python_csv(spark, landing):
    rows = read_csv_text(spark, os.path.join(landing, "in/dt=1"), recursive=True).collect()
    assert sorted((tuple(r) for r in rows), key=str) == brute_force(landing, "in/dt=1")
    assert ("1", " Ann ", "1.5") in [tuple(r) for r in rows]  # untrimmed


def test_inferred_types(spark, tmp_dir):
    write(tmp_dir, "x/a.csv", "i,d,s,e,big\n 1 ,1.5,a,,1\n-2,1e3,3,,99999999999999999999")
    got = {r.column_name: r.inferred_type for r in infer_types(read_csv_text(spark, os.path.join(tmp_dir, "x"))).collect()}
    assert got == {"i": "bigint", "d": "double", "s": "string", "e": "string", "big": "double"}


def test_stream_ingest_sets_bad_records_aside(spark, landing, tmp_dir):
    from ratecraft.loans import RAW_COLUMNS
    from ratecraft.streaming.landing import landing_stream, read_batches, stream_ingest

    # Made-up loan records: one good, one with a percent rate, one short record.
    header = ",".join(RAW_COLUMNS)

    def line(i, rate):
        vals = dict.fromkeys(RAW_COLUMNS, "")
        vals.update(id=str(i), int_rate=rate, term=" 36 months")
        return ",".join(vals[c] for c in RAW_COLUMNS)
    write(tmp_dir, "land/dt=1/a.csv", "\n".join([header, line(1, " 6.5"), line(2, "13.56%")]))
    write(tmp_dir, "land/dt=2/sub/b.csv", "\n".join([header, "3,,1000"]))
    write(tmp_dir, "land/dt=2/b.csv.bak", "\n".join([header, line(9, "1")]))
    loans, bad, ckpt = (os.path.join(tmp_dir, n) for n in ("loans", "bad", "ckpt"))
    stream_ingest(landing_stream(spark, os.path.join(tmp_dir, "land"), files_per_batch=1), loans, bad, ckpt)
    good = read_batches(spark, loans).collect()
    assert [(str(r.int_rate), r.term) for r in good] == [("6.500000000", "36 months")]
    rejected = sorted((r.path.split("land/")[1], r.reason, r.record.split(",")[0]) for r in read_batches(spark, bad).collect())
    assert rejected == [("dt=1/a.csv", "int_rate", "2"), ("dt=2/sub/b.csv", "field_count", "3")]
