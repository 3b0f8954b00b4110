"""Requests that state another debt-to-income ratio than their amounts give."""

import datetime as dt
import json

from ratecraft.loans import FEATURES
from ratecraft.operators.requests import ratio_skew

NOON = dt.datetime(2024, 1, 1, 12)


def body(**values):
    """A request made up for the test: 17500 over 60 months on 20000 a year is 0.17."""
    return json.dumps(dict.fromkeys(FEATURES, 0) | {"loan_amnt": 17500, "term": 60, "annual_inc": 20000} | values)


def test_differing_ratios_per_client(spark):
    rows = [
        ("equal", "a", NOON, body(debt_inc_ratio=0.17)),
        ("equal_longer", "a", NOON, body(debt_inc_ratio=0.17).replace("0.17", "0.1700")),
        ("rounded_up", "a", NOON, body(debt_inc_ratio=0.18)),
        ("rounded_up", "a", NOON, body(debt_inc_ratio=0.18)),
        ("unrounded", "a", NOON, body(debt_inc_ratio=0.1700000000001)),
        ("no_term", "a", NOON, body(debt_inc_ratio=0.17, term=0)),
        ("no_income", "a", NOON, body(debt_inc_ratio=0.17, annual_inc=None)),
        ("no_ratio", "a", NOON, body(debt_inc_ratio=None)),
        ("text_ratio", "a", NOON, body(debt_inc_ratio="0.17")),
        ("mended", "b", NOON, body(debt_inc_ratio=0.5)),
        ("mended", "b", NOON + dt.timedelta(hours=1), body(debt_inc_ratio=0.17)),
        ("cut", "c", NOON, body()[:-3]),
    ]
    requests = spark.createDataFrame(rows, "request_id string, client_id string, received_at timestamp, body string")
    assert {tuple(r) for r in ratio_skew(requests).collect()} == {("a", 7, 4, 2), ("b", 1, 1, 1)}
    assert ratio_skew(requests.limit(0)).count() == 0
