"""Lenient number parsing and the derived loan measures.

Amounts arrive as text.  ``safe_numeric`` accepts only plain numeric literals
(after removing surrounding white space) and rounds them half away from zero to
nine decimals; anything else becomes NULL instead of failing the query.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratecraft.loans import DEFAULT_RATING, GRADE_BASE, NUMERIC

# Optional sign, digits with an optional decimal point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_SPACED_NUMBER = r"^\s*" + NUMBER_PATTERN[1:-1] + r"\s*$"
# Integer literal (used for 64-bit inference).
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# Intermediate type of the ratio: nine decimals, room for values below 10^20.
# Spark rounds the quotient of two such decimals straight to nine places.
_STEP = "decimal(29,9)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks).

    ``trim`` only removes spaces, so a regular expression is used instead."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def safe_numeric(c: Column | str, dtype: str = NUMERIC) -> Column:
    """Parse text as a number, NULL when it is not a plain numeric literal.

    ``' 5000'`` gives 5000, ``'9325.0'`` 9325, ``'1e3'`` 1000; ``''``, ``'n/a'``,
    ``'1,200'``, ``'NaN'`` and ``'13.5%'`` give NULL.  The cast skips the white
    space itself and rounds half away from zero to the scale of ``dtype``."""
    text = _col(c)
    return F.when(text.rlike(_SPACED_NUMBER), text.try_cast(dtype))


def term_months(term: Column | str) -> Column:
    """Loan term in months: the first two characters of the term text as a number.

    The text is not trimmed first, so ``' 36 months'`` gives 3."""
    return safe_numeric(F.substring(_col(term), 1, 2))


def _divide(num: Column, den: Column, safe: bool, what: str) -> Column:
    if safe:
        return F.when(den != 0, num / den)
    # Raise explicitly so the failure does not depend on the session's ANSI mode.
    return F.when(den == 0, F.raise_error(F.lit(f"division by zero in {what}"))).otherwise(num / den)


def debt_income_ratio(
    loan_amnt: Column | str,
    term: Column | str,
    annual_inc: Column | str,
    safe: bool = False,
) -> Column:
    """Yearly principal over income, rounded to two decimals.

    Inputs are numbers (use ``safe_numeric`` / ``term_months`` on text).  Each
    step is rounded half away from zero to nine decimals::

        years = term / 12;  per_year = loan / years;  q = per_year / (income + 0.001)

    and the result is ``round(q, 2)`` as decimal(38,9).  Plain decimal division
    in Spark keeps only six decimals, which moves exact ties (17500 over 60
    months on 20000 gives 0.17, not 0.18), hence the explicit casts.

    With ``safe=False`` a zero divisor (term 0, or income -0.001) fails the
    query; with ``safe=True`` it gives NULL.  Zero income is not an error.  An
    amount or step of 10^20 or more is out of range and gives NULL."""
    loan = _col(loan_amnt).try_cast(_STEP)
    months = _col(term).try_cast(_STEP)
    income = _col(annual_inc).try_cast(_STEP)
    years = (months / F.lit(12).cast(_STEP)).cast(_STEP)
    per_year = _divide(loan, years, safe, "debt_income_ratio (term)").try_cast(_STEP)
    denom = (income + F.lit("0.001").cast(_STEP)).try_cast(_STEP)
    q = _divide(per_year, denom, safe, "debt_income_ratio (income)").try_cast(NUMERIC)
    return F.round(q, 2).cast(NUMERIC)


def credit_rating(sub_grade: Column | str) -> Column:
    """Numeric credit rating from a sub-grade such as ``A5``.

    A first letter in ``GRADE_BASE`` (upper case only) gives its base plus ten
    times the second character read as a digit, NULL when that character is
    missing or not a digit.  Anything else (G, lower case, empty, NULL) gives
    ``DEFAULT_RATING``."""
    sg = _col(sub_grade)
    letter = F.substring(sg, 1, 1)
    digit = F.substring(sg, 2, 1)
    digit_value = F.when(digit.rlike("^[0-9]$"), digit.cast("int"))
    base = None
    for grade, value in GRADE_BASE.items():
        base = (F.when(letter == grade, F.lit(value)) if base is None
                else base.when(letter == grade, F.lit(value)))
    rated = F.when(letter.isin(*GRADE_BASE), base + F.lit(10) * digit_value)
    return rated.otherwise(F.lit(DEFAULT_RATING)).cast(NUMERIC)
