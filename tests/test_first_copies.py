"""The first copy of each request, from requests made up for the test."""

from ratecraft.operators.requests import first_copies


def test_earliest_copy_of_each_request_is_kept(spark, tmp_dir):
    rows = [("r1", 3, "late"), ("r1", 1, "first"), ("r1", 1, "first"), ("r2", 2, "only"), (None, 5, "nameless")]
    spark.createDataFrame(rows, "request_id string, received_at int, body string").write.parquet(f"{tmp_dir}/requests")
    first = first_copies(spark.read.parquet(f"{tmp_dir}/requests"))
    assert {tuple(r) for r in first.collect()} == {("r1", 1, "first"), ("r2", 2, "only"), (None, 5, "nameless")}
