"""Small hand-built loan rows with known answers, and a three-tree stand-in model."""

from decimal import Decimal

from ratecraft.loans import LOAN_COLUMNS, MODEL_NODE_SCHEMA, loan_schema

# Loan rows made up for the tests, each pinning one rule: e1 an ordinary loan (3000 a year
# on 12500 is 0.24), e2 a ratio just below a rounding tie, e3 an untrimmed term, e4 no income,
# e5 missing values, e6 a blank term, e7 a ratio on a threshold in a repeated row.
# (member_id, loan_amnt, term, annual_inc, sub_grade, home_ownership, purpose, int_rate)
EDGE_ROWS = [
    ("e1", "9000", "36 months", "12500", "E3", "RENT", "other", "18"),
    ("e2", "17500", "60 months", "20000", "A1", "MORTGAGE", "car", "9.75"),
    ("e3", "12000", " 36 months", "48000", "G5", "OWN", "debt_consolidation", "20"),
    ("e4", "3600", "36 months", "0", "B", "rent", "moving", "17"),
    ("e5", "n/a", None, "50000", None, None, None, None),
    ("e6", "5000", "  ", "", "C3", "", "vacation", "10.25"),
    ("e7", "8400", "36 months", "4000", "D4", "RENT", "car", "18.25"),
    ("e7", "8400", "36 months", "4000", "D4", "RENT", "car", "18.25"),
]

# uuid -> (term, debt_inc_ratio, cc_rating, non-zero indicators, prediction)
EXPECTED = {
    "e1": (Decimal("36"), Decimal("0.24"), Decimal("330"), {"home_rent": 1}, 17.0),
    "e2": (Decimal("60"), Decimal("0.17"), Decimal("710"), {"home_mortgage": 1, "purpose_car": 1}, 9.75),
    "e3": (Decimal("3"), Decimal("1.00"), Decimal("100"), {"home_own": 1}, 18.0),
    "e4": (Decimal("36"), Decimal("1200000.00"), None, {"purpose_moving": 1}, 18.0),
    "e5": (None, None, Decimal("100"), {}, 16.25),
    "e6": (None, None, Decimal("530"), {"purpose_vacation": 1}, 9.75),
    "e7": (Decimal("36"), Decimal("0.70"), Decimal("440"), {"home_rent": 2, "purpose_car": 2}, 18.75),
}

# A stand-in ensemble: base 0.5 plus one leaf per tree; leaves are multiples of 0.25.
STAND_IN_NODES = [
    (0, 0, "cc_rating", 500.0, 1, 2, 1, None),
    (0, 1, None, None, None, None, None, 16.0),
    (0, 2, "term", 48.0, 3, 4, 4, None),
    (0, 3, None, None, None, None, None, 7.0),
    (0, 4, None, None, None, None, None, 9.5),
    (1, 0, "debt_inc_ratio", 0.7, 1, 2, 1, None),
    (1, 1, None, None, None, None, None, -0.25),
    (1, 2, None, None, None, None, None, 1.5),
    (2, 0, "home_rent", 0.5, 1, 2, 1, None),
    (2, 1, None, None, None, None, None, 0.0),
    (2, 2, None, None, None, None, None, 0.75),
]


def edge_loans(spark):
    """The edge rows as a full-width loan table (other columns NULL)."""
    rows = []
    for m, amt, term, inc, sg, home, purpose, rate in EDGE_ROWS:
        values = dict.fromkeys(LOAN_COLUMNS)
        values.update(member_id=m, loan_amnt=amt, term=term, annual_inc=inc, sub_grade=sg,
                      home_ownership=home, purpose=purpose,
                      int_rate=None if rate is None else Decimal(rate))
        rows.append(tuple(values[c] for c in LOAN_COLUMNS))
    return spark.createDataFrame(rows, loan_schema())


def stand_in_model(spark):
    return spark.createDataFrame(STAND_IN_NODES, MODEL_NODE_SCHEMA)
