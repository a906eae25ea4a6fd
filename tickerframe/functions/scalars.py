"""Scalar column expressions for numbers and dates."""

import datetime
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept "1d", "0x1p3", "2020-1" or a time of day, so strings are validated before casting.
DECIMAL_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"

# Relative tolerance within which two scores are considered equal.
TIE_TOLERANCE = 1e-9


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal with optional sign, exponent and surrounding spaces; return null if invalid."""
    return F.when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_date(text: Column, date_format: str | None = None) -> Column:
    """Parse a date using the Spark pattern ``date_format`` (yyyy-MM-dd by default); return null if invalid."""
    if date_format:
        return F.try_to_date(text, date_format)
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def year_month(date: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return F.date_format(date, "yyyy-MM")


def years_before(date: datetime.date, years: int) -> Column:
    """Subtract ``years`` years from ``date``; 29 February falls back to the 28th in non-leap years."""
    return F.add_months(F.lit(date), -12 * years)


def ties_with(score: Column, best_score: Column) -> Column:
    """Check whether ``score`` equals ``best_score``, allowing for floating-point error from summation order."""
    return (score == best_score) | (
        F.abs(score - best_score) < TIE_TOLERANCE * F.abs(best_score)
    )
