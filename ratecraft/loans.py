"""Loan presets: column layouts, category codes and model feature order.

The operators take column names as arguments; these constants are the loan
settings they are normally called with.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The loan table's columns in stored order (the first 34 of the full loan
# layout).  Loads and unions are positional, so the order matters.
LOAN_COLUMNS: tuple[str, ...] = (
    "member_id", "loan_amnt", "funded_amnt", "funded_amnt_inv", "term", "int_rate",
    "installment", "grade", "sub_grade", "emp_title", "emp_length", "home_ownership",
    "annual_inc", "verification_status", "issue_d", "loan_status", "pymnt_plan", "url",
    "desc", "purpose", "title", "zip_code", "addr_state", "dti", "delinq_2yrs",
    "earliest_cr_line", "inq_last_6mths", "mths_since_last_delinq",
    "mths_since_last_record", "open_acc", "pub_rec", "revol_bal", "revol_util",
    "total_acc",
)

RATE_TYPE = T.DecimalType(38, 9)
NUMERIC = "decimal(38,9)"

# Raw landing files carry an application id in front of the loan columns.
RAW_COLUMNS: tuple[str, ...] = ("id",) + LOAN_COLUMNS


def loan_schema() -> T.StructType:
    """Typed loan table: all text except the target ``int_rate``."""
    return T.StructType([
        T.StructField(c, RATE_TYPE if c == "int_rate" else T.StringType(), True)
        for c in LOAN_COLUMNS
    ])


def raw_text_schema() -> T.StructType:
    """Raw landing record: ``id`` then the loan columns, every one text."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])


def raw_typed_schema() -> T.StructType:
    """Declared typed landing table: ``id`` bigint, loan columns as in ``loan_schema``."""
    return T.StructType([T.StructField("id", T.LongType(), True)] + list(loan_schema().fields))


# Columns backed up by the daily input snapshot, in stored order.
INPUT_SNAPSHOT_COLUMNS: tuple[str, ...] = (
    "member_id", "term", "annual_inc", "loan_amnt", "sub_grade", "home_ownership", "purpose",
)
ACTUALS_COLUMNS: tuple[str, ...] = ("member_id", "int_rate")

# Indicator column -> category value it counts (home_ownership).
HOME_CODES: dict[str, str] = {
    "home_mortgage": "MORTGAGE",
    "home_rent": "RENT",
    "home_own": "OWN",
}
# Indicator column -> category value it counts (purpose).
PURPOSE_CODES: dict[str, str] = {
    "purpose_debt": "debt",
    "purpose_cc": "credit",
    "purpose_home": "home",
    "purpose_purchase": "purchase",
    "purpose_biz": "business",
    "purpose_car": "car",
    "purpose_vacation": "vacation",
    "purpose_moving": "moving",
}

# Base credit rating per sub-grade letter; ten times the sub-grade digit is added.
GRADE_BASE: dict[str, int] = {"A": 700, "B": 600, "C": 500, "D": 400, "E": 300, "F": 200}
# Rating for any sub-grade whose first letter is not in GRADE_BASE.
DEFAULT_RATING = 100

# The five numeric features that, with the key, identify a feature row.
NUMERIC_FEATURES: tuple[str, ...] = ("loan_amnt", "term", "annual_inc", "debt_inc_ratio", "cc_rating")
INDICATORS: tuple[str, ...] = tuple(HOME_CODES) + tuple(PURPOSE_CODES)
# Model input order.
FEATURES: tuple[str, ...] = NUMERIC_FEATURES + INDICATORS
FEATURE_KEY: tuple[str, ...] = ("uuid",) + NUMERIC_FEATURES
FEATURE_COLUMNS: tuple[str, ...] = ("uuid",) + FEATURES

# Tree-ensemble node table layout.
MODEL_NODE_SCHEMA = T.StructType([
    T.StructField("tree_id", T.IntegerType(), True),
    T.StructField("node_id", T.IntegerType(), True),
    T.StructField("feature", T.StringType(), True),
    T.StructField("threshold", T.FloatType(), True),
    T.StructField("yes_id", T.IntegerType(), True),
    T.StructField("no_id", T.IntegerType(), True),
    T.StructField("missing_id", T.IntegerType(), True),
    T.StructField("leaf", T.FloatType(), True),
])
BASE_SCORE = 0.5

# Log column spellings kept from the established performance-log layout.
PERFORMANCE_LOG_COLUMNS: tuple[str, ...] = ("RUNNING_DATE", "PREDICT", "ACTURAL", "INDICATER", "VALUE")
SUMMARY_LOG_COLUMNS: tuple[str, ...] = (
    "RUNNING_DATE", "term_missing_rate", "annual_inc_average", "loan_amnt_average",
    "sub_grade_missing_rate", "home_ownership_missing_rate", "purpose_missing_rate",
)
