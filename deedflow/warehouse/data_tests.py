"""Data quality tests for the star schema."""

from datetime import date

from pyspark.sql import DataFrame

from deedflow.functions.addresses import property_key
from deedflow.operators.checks import (
    AcceptedValues,
    Check,
    CheckReport,
    Models,
    NotFuture,
    NotNull,
    Positive,
    Relationship,
    Unique,
    run_checks,
)
from deedflow.schemas import CODE_DOMAINS, SALE_ID
from deedflow.warehouse.models import (
    DIM_DATE,
    DIM_PROPERTY,
    FACT,
    STAGING,
    TRANSACTIONS,
    build_star_models,
)


def get_data_tests(as_of: date) -> list[Check]:
    """Return the 29 data tests. Sales after `as_of` are treated as future-dated."""
    required_columns = (SALE_ID, "price", "date_of_transfer")
    date_part_columns = (
        "transaction_year",
        "transaction_month",
        "transaction_month_start",
    )
    return [
        *[NotNull(STAGING, name) for name in required_columns],
        Unique(STAGING, SALE_ID),
        *[AcceptedValues(STAGING, name, codes) for name, codes in CODE_DOMAINS.items()],
        *[
            NotNull(TRANSACTIONS, name)
            for name in (*required_columns, *date_part_columns)
        ],
        Unique(TRANSACTIONS, SALE_ID),
        Positive(TRANSACTIONS, "price"),
        NotFuture(TRANSACTIONS, "date_of_transfer", as_of),
        NotNull(DIM_PROPERTY, "property_key"),
        Unique(DIM_PROPERTY, "property_key"),
        NotNull(DIM_DATE, "date_day"),
        Unique(DIM_DATE, "date_day"),
        *[NotNull(FACT, name) for name in (*required_columns, "property_key")],
        Unique(FACT, SALE_ID),
        Relationship(FACT, "property_key", DIM_PROPERTY, "property_key"),
        Relationship(FACT, "date_of_transfer", DIM_DATE, "date_day"),
    ]


def build_test_models(raw_df: DataFrame) -> Models:
    """Build unmaterialised models. Those at sale grain use one DataFrame so they share a scan."""
    star_models = build_star_models(raw_df)
    sales_df = star_models[TRANSACTIONS].withColumn("property_key", property_key())
    return star_models | dict.fromkeys((STAGING, TRANSACTIONS, FACT), sales_df)


def run_data_tests(models: Models, as_of: date) -> CheckReport:
    """Run all data tests. The report's `passed` is true only if every test passed."""
    return run_checks(models, get_data_tests(as_of))
