import re
from decimal import Decimal

import pytest
from edge import EDGE_ROWS, EXPECTED, edge_loans
from pyspark.sql import functions as F

from ratecraft.functions import credit_rating, debt_income_ratio, safe_numeric, term_months
from ratecraft.loans import FEATURE_COLUMNS, INDICATORS
from ratecraft.operators import monitoring as mon
from ratecraft.operators.features import feature_table, purpose_indicators


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_safe_numeric_accepts_only_plain_numbers(spark):
    got = one_col(spark, [" 5000", "9325.0", "1e3", "-2.5", ".5", "5.", "1,200", "n/a", "", "NaN",
                          "13.5%", None, "\t7\t", "1.0000000005"], safe_numeric)
    assert got == [Decimal("5000"), Decimal("9325"), Decimal("1000"), Decimal("-2.5"), Decimal("0.5"),
                   Decimal("5"), None, None, None, None, None, None, Decimal("7"), Decimal("1.000000001")]


def test_term_reads_first_two_characters(spark):
    got = one_col(spark, ["36 months", "60 months", " 36 months", "\t36 months", "  ", "", None, "6"],
                  term_months)
    assert got == [Decimal(36), Decimal(60), Decimal(3), Decimal(3), None, None, None, Decimal(6)]


def test_credit_rating_edges(spark):
    got = one_col(spark, ["A5", "A1", "F2", "G5", "b3", "B", "", None, "C ", "Cx"], credit_rating)
    assert got == [Decimal(750), Decimal(710), Decimal(220), Decimal(100), Decimal(100), None,
                   Decimal(100), Decimal(100), None, None]


def ratio_rows(spark, rows, safe):
    df = spark.createDataFrame(rows, "l string, t string, i string")
    expr = debt_income_ratio(safe_numeric("l"), term_months("t"), safe_numeric("i"), safe=safe)
    return [r[0] for r in df.select(expr).collect()]


def test_ratio_keeps_nine_digit_steps(spark):
    # Plain decimal division would round 17500 / 5 / 20000.001 up to 0.18.
    got = ratio_rows(spark, [("17500", "60 months", "20000"), ("3600", "36 months", "0"),
                             ("8400", "36 months", "4000")], safe=False)
    assert got == [Decimal("0.17"), Decimal("1200000.00"), Decimal("0.70")]


def test_ratio_zero_term_fails_unless_safe(spark):
    rows = [("1000", "00 months", "5000"), ("1000", "36 months", "-0.001"), ("1000", "36 months", "5000")]
    with pytest.raises(Exception, match="division by zero"):
        ratio_rows(spark, rows, safe=False)
    assert ratio_rows(spark, rows, safe=True) == [None, None, Decimal("0.07")]


def test_feature_table_edge_rows(spark):
    rows = feature_table(edge_loans(spark)).collect()
    assert len(rows) == 7
    assert [f for f in rows[0].asDict()] == list(FEATURE_COLUMNS)
    for r in rows:
        term, ratio, rating, flags, _ = EXPECTED[r["uuid"]]
        assert r["term"] == term and r["debt_inc_ratio"] == ratio and r["cc_rating"] == rating
        assert {c: r[c] for c in INDICATORS if r[c]} == flags


def test_unique_variant_keeps_rows(spark):
    rows = feature_table(edge_loans(spark), assume_unique=True).collect()
    assert len(rows) == len(EDGE_ROWS)
    assert max(max(r[c] for c in INDICATORS) for r in rows) == 1


def test_purpose_patterns(spark):
    df = spark.createDataFrame([("k", "debt_consolidation"), ("k", "credit_card"), ("k", "DEBT")],
                               "member_id string, purpose string")
    exact = purpose_indicators(df).first()
    assert exact["purpose_debt"] == 0 and exact["purpose_cc"] == 0
    codes = {"purpose_debt": "%debt%", "purpose_cc": "%credit%", "purpose_car": "%car%"}
    like = purpose_indicators(df, mode="like", codes=codes).first()
    assert (like["purpose_debt"], like["purpose_cc"], like["purpose_car"]) == (1, 1, 1)


def test_summary_rules(spark):
    loans = edge_loans(spark)
    ref = mon.missing_rates(loans, "term").first()
    own = mon.missing_rates(loans, "own").first()
    assert (ref.term_missing_rate, ref.sub_grade_missing_rate, ref.home_ownership_missing_rate,
            ref.purpose_missing_rate) == (0.25, 0.25, 0.25, 0.25)
    assert (own.term_missing_rate, own.sub_grade_missing_rate, own.home_ownership_missing_rate,
            own.purpose_missing_rate) == (0.25, 0.125, 0.25, 0.125)
    means = mon.column_means(loans).first()
    assert means.annual_inc_average == Decimal("19785.714285714")
    assert means.loan_amnt_average == Decimal("9128.571428571")


def test_summary_of_empty_input(spark):
    empty = edge_loans(spark).limit(0)
    row = mon.data_summary(empty, "2024-01-01").first()
    assert str(row.RUNNING_DATE) == "2024-01-01"
    assert all(row[c] is None for c in row.asDict() if c != "RUNNING_DATE")


def test_each_text_is_parsed_once(spark):
    plan = feature_table(edge_loans(spark))._jdf.queryExecution().optimizedPlan().toString()
    for column in ("loan_amnt", "annual_inc", "term"):
        assert len(re.findall(rf"RLIKE\((?:substring\()?{column}#|{column}#\d+[^,]{{0,12}} RLIKE", plan)) == 1, plan
