"""Reports on a few rows made up for the tests, with answers worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ratecraft.functions.numeric import debt_income_ratio, safe_numeric
from ratecraft.loans import loan_schema
from ratecraft.operators import monitoring as mon
from ratecraft.operators import quality
from ratecraft.operators.requests import daily_predictions, first_copies, validation_report
from ratecraft.operators.sampling import sample_at_least, sampling_rate
from ratecraft.sinks.tables import overwrite_table
from ratecraft.workspace import run_database


def loans(spark, *rows):
    """Loan rows with the given columns; all others are NULL."""
    names = loan_schema().fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], loan_schema())


def test_validation_report(spark):
    rows = [("r1", "app", None), ("r1", "app", None), ("r2", "app", None), ("r3", "app", "not_object"), ("r4", None, "missing_key")]
    report = validation_report(spark.createDataFrame(rows, "request_id string, client_id string, error string"))
    assert {tuple(r) for r in report.collect()} == {("app", "ok", 3, 2), ("app", "not_object", 1, 1), (None, "missing_key", 1, 1)}


def test_daily_predictions_use_first_copies(spark):
    day = dt.datetime(2024, 1, 5, 23, 59)
    late = day + dt.timedelta(hours=3)
    rows = [("r1", "app", day, late, 30.0, None), ("r1", "app", day, day, 10.0, None), ("r2", "app", day, day, 13.0, None),
            ("r3", "app", day, day, None, "not_object"), ("r4", "app", late, late, 7.5, None), ("r5", "web", day, None, 8.0, None)]
    scored = spark.createDataFrame(rows, "request_id string, client_id string, sent_at timestamp, received_at timestamp, pred_int_rate float, error string")
    got = {tuple(r) for r in daily_predictions(first_copies(scored)).collect()}
    assert got == {("app", dt.date(2024, 1, 5), 2, 11.5, 10.0, 13.0), ("app", dt.date(2024, 1, 6), 1, 7.5, 7.5, 7.5),
                   ("web", dt.date(2024, 1, 5), 1, 8.0, 8.0, 8.0)}


def test_summary_by_state(spark):
    df = loans(spark, {"addr_state": "CA", "term": " ", "annual_inc": "100", "loan_amnt": "10"}, {"addr_state": "CA", "term": "36 months", "annual_inc": "n/a"},
               {"addr_state": "CA", "term": None, "annual_inc": "101"}, {"addr_state": None, "term": "x"})
    got = {r.addr_state: tuple(r)[1:] for r in mon.summary_by(df, "addr_state").collect()}
    assert got["CA"] == (3, pytest.approx(2 / 3), Decimal("100.5"), Decimal(10)) and got[None] == (1, 0.0, None, None)


def test_summary_drift(spark):
    before = spark.createDataFrame([(1.0, None)], "a double, b double")
    after = spark.createDataFrame([(0.25, 4.0)], "a double, b double")
    assert {tuple(r) for r in quality.statistic_drift(before, after, ["a", "b"]).collect()} == {("a", 1.0, 0.25, -0.75), ("b", None, 4.0, None)}


def test_rate_by_sub_grade(spark):
    df = loans(spark, {"sub_grade": "A1", "int_rate": Decimal("5")}, {"sub_grade": "A1", "int_rate": Decimal("6.5")}, {"sub_grade": "A1"}, {"sub_grade": "a1"})
    got = {r.sub_grade: tuple(r)[1:] for r in mon.rate_profile(df, "sub_grade").collect()}
    assert got == {"A1": (3, 2, Decimal("5.75"), Decimal("5"), Decimal("6.5")), "a1": (1, 0, None, None, None)}


def test_feature_missing_rates(spark):
    df = spark.createDataFrame([(1.0, None), (None, None), (2.0, 3.0), (2.0, None)], "x double, y double")
    assert {tuple(r) for r in mon.feature_missing_rates(df, ["x", "y"]).collect()} == {("x", 4, 0.25), ("y", 4, 0.75)}


def test_ratio_of_very_large_amounts(spark):
    rows = [("2000000000000", 12, "1000000000000"), ("5000", 60, "2000000000000"), ("1e20", 12, "5"), ("100", 12, "1e25")]
    df = spark.createDataFrame(rows, "loan string, term int, income string")
    for safe in (False, True):
        ratio = debt_income_ratio(safe_numeric("loan"), F.col("term"), safe_numeric("income"), safe=safe)
        assert [r[0] for r in df.select(ratio).collect()] == [Decimal(2), Decimal(0), None, None]


def test_sample_size(spark):
    assert sampling_rate(5_000, 0.1, 10_000) == 1.0 and sampling_rate(10**7, 0.1, 10_000) == 0.1
    for seed in range(4):
        assert 10_000 <= sample_at_least(spark.range(100_000), 100_000, 0.1, 10_000, seed).count() < 11_500


def test_mse_keeps_its_digits(spark):
    preds = spark.createDataFrame([("k", 1e9), ("k", 1e9 + 1)], "uuid string, pred_int_rate double")
    actuals = spark.createDataFrame([("k", 1e9 + 0.5), ("k", 1e9 + 0.5)], "member_id string, int_rate double")
    assert mon.mse_without_pairs(preds, actuals).first().mse == 0.25


def test_profile_of_an_empty_table(spark):
    rows = quality.column_profile(loans(spark)).collect()
    assert len(rows) == 34 and all(tuple(r)[2:] == (0, 0, 0, 0) for r in rows)


def test_old_rows_survive_a_failed_swap(spark, monkeypatch):
    from ratecraft.sinks import tables
    name = f"{run_database(spark, 'swap')}.t"
    overwrite_table(spark.range(3), name)
    rename = tables._rename

    def failing(session, old, new):
        if new == name and "__staging_" in old:
            raise RuntimeError("no rename")
        rename(session, old, new)

    monkeypatch.setattr(tables, "_rename", failing)
    with pytest.raises(RuntimeError, match="no rename"):
        overwrite_table(spark.range(9), name)
    assert spark.table(name).count() == 3
    monkeypatch.undo()
    overwrite_table(spark.range(9), name)
    assert spark.table(name).count() == 9


def test_streams_read_one_file_and_many(spark, data_dir, tmp_path):
    from ratecraft.plans import stream_jobs
    source = spark.read.parquet(f"{data_dir}/sf0.001/score_requests.parquet")
    source.repartition(3).write.parquet(str(tmp_path / "score_requests.parquet"))
    spark.read.parquet(f"{data_dir}/sf0.001/model_nodes.parquet").write.parquet(str(tmp_path / "model_nodes.parquet"))
    for job in (stream_jobs.stream_score_job, stream_jobs.stream_request_dedup_job, stream_jobs.request_volume_windows_job):
        one, many = (sorted(map(repr, job(spark, folder).collect())) for folder in (f"{data_dir}/sf0.001", str(tmp_path)))
        assert one and one == many
