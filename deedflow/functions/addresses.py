"""Address normalization and surrogate keys."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    md5,
    regexp_replace,
    translate,
    upper,
)

from deedflow.schemas import ADDRESS_COLUMNS

# Separator and null placeholder for surrogate keys. Changing either invalidates stored keys.
KEY_SEPARATOR = "-"
KEY_NULL = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*columns: str) -> Column:
    """Return the hex MD5 of the concatenated columns. Values with the separator can collide."""
    parts = [coalesce(col(name).cast("string"), lit(KEY_NULL)) for name in columns]
    return md5(concat_ws(KEY_SEPARATOR, *parts))


def property_key() -> Column:
    """Return the surrogate key of a cleaned address."""
    return surrogate_key(*ADDRESS_COLUMNS)


def has_postcode() -> Column:
    """Check that the cleaned postcode is neither null nor empty."""
    return col("postcode").isNotNull() & (col("postcode") != "")


def identifies_property() -> Column:
    """Check that a cleaned address has a postcode and PAON; `PLOT 1` alone is ambiguous."""
    return has_postcode() & col("paon").isNotNull()


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters only, so that the string length is preserved."""
    return translate(text, ascii_lowercase, ascii_uppercase)


def fold(text: Column | str) -> Column:
    """Keep only ASCII letters, digits and hyphens, then uppercase. Null becomes an empty string."""
    return coalesce(upper(regexp_replace(text, "[^A-Za-z0-9-]+", "")), lit(""))
