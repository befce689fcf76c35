"""The five star schema models, each derived from its upstream model.

raw --clean--> staging --enrich--> transactions --> dim_property, dim_date, fact
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    inline,
    least,
    sequence,
    struct,
)

from deedflow.functions.addresses import property_key, surrogate_key
from deedflow.functions.cleaning import (
    blank_to_null,
    date_in_formats,
    iso_date,
    label,
    upper_trim,
    whole_number,
)
from deedflow.functions.dates import calendar_attributes
from deedflow.schemas import (
    ADDRESS_COLUMNS,
    CODE_DOMAINS,
    DIM_PROPERTY_SCHEMA,
    FACT_SCHEMA,
    PROPERTY_AGES,
    PROPERTY_TYPES,
    SALE_ID,
    TENURES,
)

STAGING = "stg_price_paid"
TRANSACTIONS = "int_property_transactions"
DIM_PROPERTY = "dim_property"
DIM_DATE = "dim_date"
FACT = "fact_property_transactions"

# Cap the date dimension so one mistyped year cannot extend it by centuries.
MAX_CALENDAR_DAYS = 20_000

_PLACE_COLUMNS = ("street", "locality", "town_city", "district", "county")
PROPERTY_ATTRIBUTES = (*_PLACE_COLUMNS, "property_type", "old_new", "duration")

CLEANING_RULES = {
    "price": whole_number,
    "date_of_transfer": iso_date,
    **dict.fromkeys(("postcode", *CODE_DOMAINS), upper_trim),
    **dict.fromkeys(("paon", "saon", *_PLACE_COLUMNS), blank_to_null),
}

# Derived columns that enrichment inserts after each cleaned source column.
_DERIVED_COLUMNS_BY_SOURCE = {
    "date_of_transfer": (
        "year(date_of_transfer) AS transaction_year",
        "month(date_of_transfer) AS transaction_month",
        "trunc(date_of_transfer, 'month') AS transaction_month_start",
    ),
    "property_type": (
        f"{label('property_type', PROPERTY_TYPES)} AS property_type_description",
    ),
    "old_new": (f"{label('old_new', PROPERTY_AGES)} AS property_age_category",),
    "duration": (f"{label('duration', TENURES)} AS tenure_description",),
}


def cleaned_columns(columns: list[str], date_formats: Sequence[str] = ()) -> list[str]:
    """Return select expressions that clean `columns`, passing through those without a rule."""
    rules = CLEANING_RULES | {
        "date_of_transfer": partial(date_in_formats, formats=date_formats)
    }
    return [
        f"{rules[name](name)} AS {name}" if name in rules else name for name in columns
    ]


def enriched_columns(columns: list[str]) -> list[str]:
    """Return select expressions that add date parts and labels to cleaned `columns`."""
    return [
        expr
        for name in columns
        for expr in (name, *_DERIVED_COLUMNS_BY_SOURCE.get(name, ()))
    ]


def clean(raw_df: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Cast and normalise raw rows. Unparseable prices and dates become null; no row is dropped.

    Dates are parsed as yyyy-MM-dd or any additional `date_formats`, such as `dd/MM/yyyy`.
    """
    return raw_df.selectExpr(*cleaned_columns(raw_df.columns, date_formats))


def enrich(staging_df: DataFrame) -> DataFrame:
    """Add the year and month of each sale, and readable labels for its codes."""
    return staging_df.selectExpr(*enriched_columns(staging_df.columns))


def with_property_key(raw_df: DataFrame) -> DataFrame:
    """Add a `property_key` computed from the cleaned address, leaving raw columns unchanged."""
    address_exprs = {
        f"_clean_{name}": F.expr(CLEANING_RULES[name](name)) for name in ADDRESS_COLUMNS
    }
    key = surrogate_key(*address_exprs).alias("property_key")
    return raw_df.withColumns(address_exprs).select(*raw_df.columns, key)


def valid_sales(raw_df: DataFrame, as_of: date) -> DataFrame:
    """Return enriched sales for market analysis: positive price, dated on or before `as_of`."""
    parsed_columns = ("price", "date_of_transfer")
    other_columns = [name for name in raw_df.columns if name not in parsed_columns]
    # The generator blocks predicate pushdown, so each value is parsed once instead of twice.
    staging_df = clean(raw_df).select(
        *other_columns, inline(array(struct(*parsed_columns)))
    )
    return enrich(
        staging_df.filter((col("price") > 0) & (col("date_of_transfer") <= as_of))
    )


def aggregate_properties(staging_df: DataFrame) -> DataFrame:
    """Return the rows of `build_property_dimension` with a `row_count` of sales per address."""
    latest_sale = F.max(
        struct("date_of_transfer", SALE_ID, *PROPERTY_ATTRIBUTES)
    ).alias("latest")
    addresses_df = staging_df.groupBy(*ADDRESS_COLUMNS).agg(
        latest_sale, count("*").alias("row_count")
    )
    attributes = [f"latest.{name}" for name in PROPERTY_ATTRIBUTES]
    return (
        enrich(addresses_df.select(*ADDRESS_COLUMNS, *attributes, "row_count"))
        .withColumn("property_key", property_key())
        .select(*DIM_PROPERTY_SCHEMA.names, "row_count")
    )


def build_property_dimension(staging_df: DataFrame) -> DataFrame:
    """Build one row per address (null-safe), with its key and the attributes of its latest sale."""
    return aggregate_properties(staging_df).drop("row_count")


def get_date_bounds(staging_df: DataFrame) -> DataFrame:
    """Return a single row with the `min_date` and `max_date` of all sales."""
    return staging_df.agg(
        F.min("date_of_transfer").alias("min_date"),
        F.max("date_of_transfer").alias("max_date"),
    )


def build_date_dimension(
    staging_df: DataFrame, max_days: int = MAX_CALENDAR_DAYS
) -> DataFrame:
    """Build one row per day from the first sale to the last, capped at `max_days` rows."""
    end_date = least("max_date", date_add("min_date", max_days - 1))
    date_day = explode(sequence("min_date", end_date)).alias("date_day")
    return (
        get_date_bounds(staging_df)
        .select(date_day)
        .withColumns(calendar_attributes("date_day"))
    )


def sale_facts(transactions_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Build one fact row per enriched transaction, including any `extra_columns`.

    The property key is derived from the address, so the facts need no join to the dimension and
    are built without a shuffle.
    """
    return transactions_df.withColumn("property_key", property_key()).select(
        *FACT_SCHEMA.names, *extra_columns
    )


def build_star_models(
    raw_df: DataFrame, date_formats: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Build all five models, keyed by name, without materialising them."""
    staging_df = clean(raw_df, date_formats)
    transactions_df = enrich(staging_df)
    # Many sales share a date, so deduplicate first to parse each date string only once.
    dates_df = clean(raw_df.select("date_of_transfer").distinct(), date_formats)
    return {
        STAGING: staging_df,
        TRANSACTIONS: transactions_df,
        DIM_PROPERTY: build_property_dimension(staging_df),
        DIM_DATE: build_date_dimension(dates_df),
        FACT: sale_facts(transactions_df),
    }
