"""Approximate and sampled reports stay within their stated error of exact values."""

import pytest
from oracle import duckdb_rows

from ratecraft.plans import jobs
from ratecraft.plans.sql import reference_sql


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def rank_ok(values, q, v, tol=0.01):
    n = len(values)
    at_most = sum(1 for x in values if x <= v)
    below = sum(1 for x in values if x < v)
    return at_most >= (q - tol) * n and below <= (q + tol) * n


def test_distinct_members_within_five_percent(spark, folder):
    _, rows = duckdb_rows("SELECT count(DISTINCT member_id) FROM (SELECT member_id FROM loans_a "
                          "UNION ALL SELECT member_id FROM loans_b)", folder)
    exact = rows[0][0]
    est = jobs.distinct_members_approx_job(spark, folder).first().distinct_members
    assert abs(est - exact) <= 0.05 * exact


def pair_errors(folder):
    _, rows = duckdb_rows(reference_sql()["prediction_actual_join"], folder)
    return [abs(float(r[2]) - float(r[1])) for r in rows if r[1] is not None and r[2] is not None]
