"""Fallback parsing for sale dates that the default cleaning cannot parse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lit, struct

from deedflow.functions.cleaning import parse_date_sql, iso_date
from deedflow.schemas import SALE_ID, SOURCE_FILE

# Non-ISO date formats found in the feed, most likely first.
FURTHER_FORMATS = ("dd/MM/yyyy", "MM/dd/yyyy", "dd-MMM-yyyy")


def FALLBACK_DATE_FORMATS(
    raw: DataFrame, formats: Sequence[str] = FURTHER_FORMATS
) -> DataFrame:
    """Return one row per sale whose date fails cleaning, parsed with the first matching format.

    The date and format are null if no format matches. `ambiguous` flags strings that parse to
    different dates in different formats, for review before these formats are passed to `clean`.
    """
    parse_attempts = [
        struct(expr(parse_date_sql("date_text", fmt)), lit(fmt)) for fmt in formats
    ]
    candidates = array(*parse_attempts).cast("ARRAY<STRUCT<day: DATE, format: STRING>>")
    return (
        raw.withColumnRenamed("date_of_transfer", "date_text")
        .filter(f"date_text IS NOT NULL AND {iso_date('date_text')} IS NULL")
        .withColumn(
            "fits", F.filter(candidates, lambda candidate: candidate.day.isNotNull())
        )
        .selectExpr(
            SALE_ID,
            SOURCE_FILE,
            "date_text",
            "get(fits, 0).day AS date_of_transfer",
            "get(fits, 0).format AS date_format",
            "size(array_distinct(fits.day)) > 1 AS ambiguous",
        )
    )
