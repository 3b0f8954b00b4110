"""Column -> Column expressions.  All are built from Spark SQL built-ins, so they
stay inside whole-stage code generation."""

from ratecraft.functions.numeric import (
    credit_rating,
    debt_income_ratio,
    safe_numeric,
    strip_space,
    term_months,
)
from ratecraft.functions.time import utc_date

__all__ = [
    "credit_rating", "debt_income_ratio", "safe_numeric", "strip_space", "term_months",
     "utc_date",
]
