"""Expressions for inferring the format of date strings from a list of candidates."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerframe.errors import InputError
from tickerframe.functions.scalars import parse_date

# Spark date patterns commonly used in price files, in tie-breaking order.
COMMON_DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyyMMdd",
    "yyyy/MM/dd",
    "MM/dd/yyyy",
    "dd/MM/yyyy",
    "dd-MMM-yyyy",
)

# Strict regex for each pattern token. Spark's parser ignores case and accepts signs and year 0.
_TOKEN_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "MMMM": "[A-Z][a-z]+",
    "MMM": "[A-Z][a-z]{2}",
    "MM": r"\d\d",
    "dd": r"\d\d",
    "M": r"[1-9]\d?",
    "d": r"[1-9]\d?",
}


def parse_date_strict(text: Column, date_format: str) -> Column:
    """Parse a date that matches ``date_format`` exactly, including padding and case; otherwise return null."""
    if date_format == COMMON_DATE_FORMATS[0]:
        return parse_date(text)
    return F.when(
        text.rlike(_format_to_regex(date_format)), parse_date(text, date_format)
    )


def count_format_matches(date_strings: Column, candidates: Sequence[str]) -> Column:
    """Return an array with the number of ``date_strings`` elements that each candidate format parses."""

    def count_matches(date_format: str) -> Column:
        return F.array_size(
            F.filter(
                date_strings,
                lambda text: parse_date_strict(text, date_format).isNotNull(),
            )
        ).cast("bigint")

    return F.array(*map(count_matches, candidates))


def leading_formats(match_counts: Column, candidates: Sequence[str]) -> Column:
    """Return the candidates tied for the most matches, in their original order, or an empty array if none match."""
    return F.filter(
        F.lit(list(candidates)),
        lambda _, index: match_counts[index] == F.nullifzero(F.array_max(match_counts)),
    )


def parse_date_by_format(
    text: Column, date_format: Column, candidates: Sequence[str]
) -> Column:
    """Apply :func:`parse_date_strict` with the candidate format named by the ``date_format`` column."""
    return F.coalesce(
        *[
            F.when(date_format == candidate, parse_date_strict(text, candidate))
            for candidate in candidates
        ]
    )


def _format_to_regex(date_format: str) -> str:
    tokens = [match[0] for match in re.finditer(r"([A-Za-z])\1*|.", date_format)]
    if unknown := [
        token for token in tokens if token.isalpha() and token not in _TOKEN_PATTERNS
    ]:
        raise InputError(
            f"The date format {date_format!r} has the field {unknown[0]}; known are {', '.join(_TOKEN_PATTERNS)}"
        )
    return rf"\A{''.join(_TOKEN_PATTERNS.get(token) or re.escape(token) for token in tokens)}\z"
