"""Predictions beside known rates, from requests and rates made up for the test."""

import datetime as dt
import json

from edge import stand_in_model

from ratecraft.loans import FEATURES
from ratecraft.operators.requests import beside_known_rates
from ratecraft.operators.scoring import load_tree_ensemble


def test_join_is_planned_without_the_checks_of_bodies(spark):
    body = json.dumps(dict.fromkeys(FEATURES) | {"term": 36, "cc_rating": 440})
    sent = dt.datetime(2024, 1, 5, 12)
    requests = spark.createDataFrame([("r1", sent, sent, body), ("r2", sent, sent, "no request")], "request_id string, sent_at timestamp, received_at timestamp, body string")
    days = [dt.date(2024, 1, day) for day in (1, 3, 7)]
    rates = spark.createDataFrame([(day, 36.0, 440.0, 2, float(day.day)) for day in days], "drop_date date, term double, cc_rating double, loans long, actual_rate double")
    got = beside_known_rates(requests, load_tree_ensemble(stand_in_model(spark)), rates)
    assert "variant" not in got._jdf.queryExecution().optimizedPlan().toString().lower()
    assert [(r.request_id, r.drop_date, r.loans, r.actual_rate) for r in got.collect()] == [("r1", days[1], 2, 3.0)]
