"""Expressions that cast and clean raw strings without raising on malformed values.

They are returned as SQL strings, so that DataFrames and catalog views share one definition.
"""

import re
from collections.abc import Mapping, Sequence

from deedflow.schemas import CODE_DOMAINS

_UNSIGNED_INTEGER_PATTERN = r"^[0-9]{1,18}\z"
_DECIMAL_PATTERN = r"^[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]++)?)?"
_ISO_DATE_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}" + rf"([ T]{_TIME_PATTERN})?\z"
)

# Regex for each date format token. Each match has the same length as its token.
_DATE_PART_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MMM": "[A-Za-z]{3}",
    "MM": "[0-9]{2}",
    "dd": "[0-9]{2}",
}
_DATE_SEPARATORS = " ,-./"
_MONTHS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)


def whole_number(column: str) -> str:
    """Parse a decimal string as an integer, rounding half away from zero; null if invalid.

    Nearly all prices are plain digits and skip the expensive decimal parser. The rest are
    range-checked as doubles first, because that parser would try to expand extreme exponents.
    """
    trimmed = f"trim({column})"
    magnitude = f"abs(try_cast({trimmed} AS DOUBLE))"
    return f"""CASE
        WHEN {column} RLIKE r'{_UNSIGNED_INTEGER_PATTERN}' THEN try_cast({column} AS BIGINT)
        WHEN {trimmed} NOT RLIKE r'{_DECIMAL_PATTERN}' THEN NULL
        WHEN {magnitude} < 0.1 THEN 0
        WHEN {magnitude} < 1e39 THEN try_cast({trimmed} AS DECIMAL(38, 0))
    END"""


def iso_date(column: str) -> str:
    """Parse a yyyy-MM-dd date with an optional time of day; null if either is invalid.

    A bare cast would also accept `2025` and `2025-01-31 approx`.
    """
    trimmed = f"trim({column})"
    return f"CASE WHEN {trimmed} RLIKE r'{_ISO_DATE_PATTERN}' THEN try_cast(substr({trimmed}, 1, 10) AS DATE) END"


def parse_date_sql(column: str, date_format: str) -> str:
    """Parse a date like `iso_date`, using a format of `dd`, `MM` or `MMM`, `yyyy` and separators.

    Avoids Spark's datetime parser, which raises on input that only the legacy parser accepts.
    """
    tokens = re.findall("|".join([*_DATE_PART_PATTERNS, "."]), date_format, re.DOTALL)
    parts = sorted(token for token in tokens if token not in _DATE_SEPARATORS)
    if parts not in (["MM", "dd", "yyyy"], ["MMM", "dd", "yyyy"]):
        raise ValueError(
            f"{date_format!r} is not made of dd, MM or MMM, yyyy and separators"
        )
    trimmed = f"trim({column})"
    month, day, year = (
        f"substr({trimmed}, {date_format.index(p) + 1}, {len(p)})" for p in parts
    )
    if "MMM" in parts:
        month = f"string(array_position(array{_MONTHS}, upper({month})))"
    pattern = "".join(
        _DATE_PART_PATTERNS.get(token, re.escape(token)) for token in tokens
    )
    date_expr = f"try_cast(concat_ws('-', {year}, {month}, {day}) AS DATE)"
    return rf"CASE WHEN {trimmed} RLIKE r'^{pattern}([ T]{_TIME_PATTERN})?\z' THEN {date_expr} END"


def date_in_formats(column: str, formats: Sequence[str]) -> str:
    """Parse a date with `iso_date`, falling back to each of `formats` in order."""
    fallbacks = [parse_date_sql(column, date_format) for date_format in formats]
    return f"coalesce({', '.join([iso_date(column), *fallbacks])})"


def upper_trim(column: str) -> str:
    """Trim spaces and uppercase. A value of only spaces becomes an empty string."""
    return f"upper(trim({column}))"


def blank_to_null(column: str) -> str:
    """Trim spaces and convert empty strings to null."""
    return f"nullif(trim({column}), '')"


def label(column: str, labels: Mapping[str, str]) -> str:
    """Map a cleaned code to its display label, or 'Unknown' for null and unmapped codes."""
    cases = " ".join(f"WHEN '{code}' THEN '{text}'" for code, text in labels.items())
    return f"CASE {column} {cases} ELSE 'Unknown' END"


def outside_domain(column: str) -> str:
    """Check whether a code is outside its column's accepted values; null for a null code."""
    return f"{column} NOT IN ({', '.join(map(repr, CODE_DOMAINS[column]))})"
