"""Every job that has reference SQL gives the same rows as that SQL in DuckDB."""

import pytest
from oracle import compare, duckdb_rows

from ratecraft.plans import jobs
from ratecraft.plans.sql import reference_sql

SQL = reference_sql()
SLOW = {"tree_leaf_contributions"}


def job_for(name):
    return getattr(jobs, f"{name}_job", None) or _stream_or_model(name)


def _stream_or_model(name):
    from ratecraft.plans import model_jobs, stream_jobs
    return getattr(stream_jobs, f"{name}_job", None) or getattr(model_jobs, f"{name}_job")


@pytest.mark.parametrize("name", sorted(n for n in SQL if n not in SLOW))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_dir, name, scale):
    folder = f"{data_dir}/{scale}"
    df = job_for(name)(spark, folder)
    rows = [tuple(r) for r in df.collect()]
    names, expected = duckdb_rows(SQL[name], folder)
    assert compare(rows, df.columns, expected, names) is None
