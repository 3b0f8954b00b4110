"""Properties: exact ratio arithmetic, union sizes and partition independence."""

from fractions import Fraction

from edge import edge_loans
from hypothesis import given, settings
from hypothesis import strategies as st

from ratecraft.functions import debt_income_ratio
from ratecraft.operators.features import feature_table
from ratecraft.operators.prepare import union_by_position


def round_half_away(q: Fraction, places: int) -> Fraction:
    scale = 10 ** places
    n = abs(q) * scale
    r = (n.numerator * 2 + n.denominator) // (2 * n.denominator)
    return Fraction(r if q >= 0 else -r, scale)


def exact_ratio(loan: Fraction, term: Fraction, income: Fraction) -> Fraction:
    years = round_half_away(term / 12, 9)
    per_year = round_half_away(loan / years, 9)
    q = round_half_away(per_year / (income + Fraction(1, 1000)), 9)
    return round_half_away(q, 2)


amounts = st.integers(min_value=0, max_value=4_000_000).map(lambda c: Fraction(c, 100))
terms = st.sampled_from([Fraction(t) for t in (3, 6, 12, 36, 60, 84)])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(amounts, terms, amounts), min_size=1, max_size=40))
def test_ratio_equals_exact_fractions(spark, rows):
    df = spark.createDataFrame([(str(float(l)), str(int(t)), str(float(i))) for l, t, i in rows],
                               "l string, t string, i string")
    expr = debt_income_ratio(df["l"].cast("decimal(38,9)"), df["t"].cast("decimal(38,9)"),
                             df["i"].cast("decimal(38,9)"))
    got = [r[0] for r in df.select(expr).collect()]
    want = [exact_ratio(Fraction(str(float(l))), t, Fraction(str(float(i)))) for l, t, i in rows]
    assert [Fraction(g) for g in got] == want


def test_union_count_is_sum(spark):
    a = edge_loans(spark)
    assert union_by_position(a, a, a).count() == 3 * a.count()


def test_features_do_not_depend_on_partitioning(spark):
    loans = edge_loans(spark)
    one = sorted(tuple(r) for r in feature_table(loans.coalesce(1)).collect())
    many = sorted(tuple(r) for r in feature_table(loans.repartition(13)).collect())
    assert one == many


def test_request_days_are_utc_days(spark):
    import datetime as dt

    from ratecraft.operators.requests import late_report
    # Made-up requests sent just before and after midnight UTC.
    rows = [("a", "c", dt.datetime(2024, 1, 1, 23, 30), dt.datetime(2024, 1, 2, 1, 0)),
            ("b", "c", dt.datetime(2024, 1, 2, 0, 30), dt.datetime(2024, 1, 2, 0, 31))]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        df = spark.createDataFrame(rows, "request_id string, client_id string, sent_at timestamp, received_at timestamp")
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = sorted((str(r.sent_date), r.requests, r.late) for r in late_report(df).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [("2024-01-01", 1, 1), ("2024-01-02", 1, 0)]


number_texts = st.one_of(
    st.from_regex(r"\A[ \t]{0,2}[+-]?[0-9]{1,8}(\.[0-9]{0,12})?([eE][+-]?[0-9]{1,2})?[ \t]{0,2}\Z"),
    st.from_regex(r"\A[+-]?\.[0-9]{1,10}\Z"),
    st.text(alphabet="0123456789.,+-eE %nNa/ \t", max_size=8),
)


@settings(max_examples=30, deadline=None)
@given(st.lists(number_texts, min_size=1, max_size=30))
def test_safe_numeric_against_python(spark, texts):
    import re
    from decimal import ROUND_HALF_UP, Context, Decimal, InvalidOperation

    from ratecraft.functions import safe_numeric

    pattern = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")

    def expected(t):
        s = t.strip(" \t\n\r\f\v")
        if not pattern.match(s):
            return None
        try:
            v = Decimal(s).quantize(Decimal("0.000000001"), ROUND_HALF_UP, Context(prec=200))  # the default holds 28 digits
        except InvalidOperation:
            return None
        return v if abs(v) < Decimal(10) ** 29 else None

    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r[0] for r in df.select(safe_numeric("x")).collect()]
    assert got == [expected(t) for t in texts]
