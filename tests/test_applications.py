"""Merging landing drops and running the daily flow over them.  All records are made up for the test."""

import csv
import datetime as dt
import json
import os

import pytest
from pyspark.sql import Row

from ratecraft.loans import FEATURES, MODEL_NODE_SCHEMA, RAW_COLUMNS
from ratecraft.operators.requests import beside_known_rates
from ratecraft.operators.scoring import load_tree_ensemble
from ratecraft.plans.applications import merge_drops, rates_by_drop
from ratecraft.streaming.requests import REQUEST_SCHEMA
from ratecraft.workspace import run_database

USUAL = {"loan_amnt": "1000", "term": " 36 months", "annual_inc": "50000", "sub_grade": "B2", "home_ownership": "RENT", "purpose": "car"}


def write_drop(root, path, records):
    target = os.path.join(root, path)
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with open(target, "w", encoding="utf-8", newline="") as fh:
        fh.write("\n")  # an empty first line holds no header
        out = csv.writer(fh, lineterminator="\n\n")
        out.writerow(RAW_COLUMNS)
        out.writerows([r.get(c) for c in RAW_COLUMNS] if isinstance(r, dict) else r for r in records)


@pytest.fixture()
def drops(tmp_dir):
    write_drop(tmp_dir, "in/dt=2024-01-01/a.csv", [
        USUAL | {"id": "1", "int_rate": " 10"}, USUAL | {"id": "2", "int_rate": "12", "desc": "two\nlines"}])
    write_drop(tmp_dir, "in/dt=2024-01-02/a.csv", [
        USUAL | {"id": " 1 ", "int_rate": "11", "title": "first"}, USUAL | {"id": "1", "int_rate": "11.5", "title": " last "},
        USUAL | {"id": "1", "int_rate": "13%"}, USUAL | {"id": " ", "int_rate": "9"}, ["3", "short"]])
    return tmp_dir


def test_merge_keeps_newest_record_and_first_key(spark, drops):
    db = run_database(spark, "merge_test")

    def merge(day):
        rows = merge_drops(spark, drops, f"in/dt={day}", f"{db}.loans", f"{db}.bad").collect()
        return {r.id: r for r in rows}

    later = merge("2024-01-02")
    assert set(later) == {"1"} and later["1"].title == "last" and str(later["1"].int_rate) == "11.500000000"
    both = merge("2024-01-01")  # an older drop that arrives late
    assert set(both) == {"1", "2"} and both["2"].desc == "two\nlines" and both["1"].member_id != both["2"].member_id
    assert both["1"] == Row(**later["1"].asDict() | {"first_drop": dt.date(2024, 1, 1)})
    assert merge("2024-01-02") == both
    assert sorted(r.reason for r in spark.table(f"{db}.bad").collect()) == ["field_count", "id", "int_rate"]


def test_requests_beside_rates_known_before(spark, drops):
    write_drop(drops, "in/dt=2024-01-04/a.csv", [USUAL | {"id": "7", "int_rate": "20"}, USUAL | {"id": "8", "int_rate": "", "sub_grade": "A1"}])
    rates = rates_by_drop(spark, drops, "in")
    # 2024-01-01: 10 and 12; 2024-01-02: the newest good record of id 1.  " 36 months" is trimmed, so the term is 36.
    assert sorted(map(tuple, rates.collect())) == [(dt.date(2024, 1, 1), 36.0, 620.0, 2, 11.0), (dt.date(2024, 1, 2), 36.0, 620.0, 1, 11.5),
                                                   (dt.date(2024, 1, 4), 36.0, 620.0, 1, 20.0)]

    def request(name, day, **features):
        at = dt.datetime(2024, 1, day, 23, 59)
        return name, "c", at, at, json.dumps(dict.fromkeys(FEATURES) | {"term": 36, "cc_rating": 620} | features)

    rows = [request("first", 1), request("second", 2), request("third", 3), request("fourth", 4), request("fifth", 5),
            request("other", 5, cc_rating=710), request("unknown", 5, term=None), request("bad", 5, term="x")]
    rows.append((*rows[2][:3], dt.datetime(2024, 1, 9), rows[2][4]))  # a resend
    leaf = load_tree_ensemble(spark.createDataFrame([(0, 0, None, None, None, None, None, 9.5)], MODEL_NODE_SCHEMA))
    got = beside_known_rates(spark.createDataFrame(rows, REQUEST_SCHEMA), leaf, rates).collect()
    assert len(got) == 7 and {r.pred_int_rate for r in got} == {10.0}
    assert {r.request_id: (r.drop_date and r.drop_date.day, r.loans, r.actual_rate) for r in got} == {
        "first": (None, 0, None), "second": (1, 2, 11.0), "third": (2, 1, 11.5), "fourth": (2, 1, 11.5), "fifth": (4, 1, 20.0),
        "other": (None, 0, None), "unknown": (None, 0, None)}
