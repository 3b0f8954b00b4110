"""Ordinary request bodies are read in one go, others value by value, with the same result."""

import json

from ratecraft.loans import FEATURES
from ratecraft.sources import requests


def test_ordinary_and_other_bodies_read_alike(spark):
    # Made-up bodies: the features alone, with a null, in other notations, and beside an extra key.
    values = {f: i + 0.5 for i, f in enumerate(FEATURES)}
    bodies = {"ordinary": values, "null": values | {"term": None}, "large": values | {"loan_amnt": 1e30}, "extra": values | {"note": "x"}}
    df = spark.createDataFrame([(name, json.dumps(body)) for name, body in bodies.items()], "request_id string, body string")
    plain = {r.request_id: r["__plain"] for r in requests._parse(df, "body", FEATURES, ("request_id",)).collect()}
    assert plain == {"ordinary": True, "null": True, "large": True, "extra": False}
    for row in requests.json_records(df, keep=("request_id",)).collect():
        assert row.error is None and {f: row[f] for f in FEATURES} == {f: bodies[row.request_id][f] for f in FEATURES}
