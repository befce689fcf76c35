"""Validation and parsing for the feed's strict CSV dialect: one 16-field record per line."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    concat,
    from_csv,
    lit,
    regexp_count,
    regexp_replace,
    when,
)

from deedflow.schemas import SALE_FIELDS

# Field values treated as null, whether quoted or not.
NULL_TOKENS = ("", "NULL")

# Spark's defaults use backslash as the escape character and drop a NUL after an escaped quote.
_CSV_QUOTE_OPTIONS = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}

# Atomic groups keep matching linear-time and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?>"[^"]*"(?:"[^"]*")*+|[^",]*)'
_GENERAL_RECORD_PATTERN = (
    rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(SALE_FIELDS) - 1}}}"
)
# Fast path: nearly all lines quote every field and have no embedded quotes.
_QUOTED_RECORD_PATTERN = ",".join('"[^"]*"' for _ in SALE_FIELDS)
_RECORD_PATTERN = rf"^(?:{_QUOTED_RECORD_PATTERN}|{_GENERAL_RECORD_PATTERN})\z"
# A line split on LF may still have a trailing CR.
_PARTIAL_RECORD_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"


def is_well_formed(line: Column) -> Column:
    """Check that a line has exactly 16 fields, each either quoted or free of quotes and commas.

    Spark's FAILFAST mode is not sufficient: it skips empty lines, repairs stray quotes, and
    stops validating the field count once columns are pruned.
    """
    return line.rlike(_RECORD_PATTERN)


def is_well_formed_multiline(
    line: Column, starts_quoted: Column, ends_quoted: Column
) -> Column:
    """Return an aggregate expression that validates a record with line breaks in quoted fields.

    Each line is validated separately after balancing its quotes, which avoids collecting the lines.
    """
    prefix, suffix = (
        when(quoted, '"').otherwise("") for quoted in (starts_quoted, ends_quoted)
    )
    balanced_line = concat(prefix, line, suffix)
    delimiter_count = regexp_count(
        regexp_replace(balanced_line, '"[^"]*"', ""), lit(",")
    )
    return (
        bool_and(balanced_line.rlike(_PARTIAL_RECORD_PATTERN))
        & bool_or(~ends_quoted)
        & (F.sum(delimiter_count) == len(SALE_FIELDS) - 1)
    )


def split_record(line: Column) -> Column:
    """Parse a well-formed line into a struct of unquoted string fields."""
    # Prepend an empty field so that the parser does not treat a leading U+FEFF as a BOM.
    schema = ", ".join(f"{name} STRING" for name in ("_empty", *SALE_FIELDS))
    return from_csv(concat(lit(","), line), schema, _CSV_QUOTE_OPTIONS)


def null_if_token(field: Column) -> Column:
    """Convert `NULL_TOKENS` to null. The CSV reader's `nullValue` option accepts only one value."""
    return when(~field.isin(*NULL_TOKENS), field)
