"""Coverage, collision and attribute reports for the property dimension. Inputs are cleaned rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from deedflow.functions.addresses import property_key
from deedflow.operators.joins import lookup, salted_lookup
from deedflow.schemas import ADDRESS_COLUMNS
from deedflow.warehouse.models import PROPERTY_ATTRIBUTES

_TRACKED_ATTRIBUTES = (
    "property_type",
    "duration",
    "street",
    "town_city",
    "district",
    "county",
)


def unmatched_rows(staging: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return the staging rows whose address has no null-safe match in the dimension."""
    return salted_lookup(
        staging, dimension.select(*ADDRESS_COLUMNS), ADDRESS_COLUMNS, "left_anti"
    )


def unmatched_profile(staging: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return one summary row counting unmatched rows and their nulls in each address column."""
    dim_addresses = dimension.select(*ADDRESS_COLUMNS, lit(True).alias("known"))
    is_unmatched = col("known").isNull()
    metric_names = ("null_postcodes", "null_paon", "null_saon")
    return salted_lookup(staging, dim_addresses, ADDRESS_COLUMNS).agg(
        count("*").alias("total_rows"),
        count_if(is_unmatched).alias("unmatched_rows"),
        *[
            count_if(is_unmatched & col(address_col).isNull()).alias(name)
            for address_col, name in zip(ADDRESS_COLUMNS, metric_names)
        ],
    )


def top_unmatched(staging: DataFrame, dimension: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` unmatched addresses by transaction count."""
    address_counts = staging.groupBy(*ADDRESS_COLUMNS).agg(
        count("*").alias("transaction_count")
    )
    return (
        lookup(
            address_counts,
            dimension.select(*ADDRESS_COLUMNS),
            ADDRESS_COLUMNS,
            "left_anti",
        )
        .orderBy(desc("transaction_count"), *map(asc_nulls_last, ADDRESS_COLUMNS))
        .limit(top_n)
    )


def key_collisions(staging: DataFrame) -> DataFrame:
    """Return addresses with colliding surrogate keys, which cause fact rows to fan out in joins."""
    # Window partitions stay small: a key's addresses are the few ways to split one string at hyphens.
    key_window = Window.partitionBy("property_key")
    return (
        staging.groupBy(*ADDRESS_COLUMNS)
        .agg(count("*").alias("address_rows"))
        .withColumn("property_key", property_key())
        .select(
            "property_key",
            *ADDRESS_COLUMNS,
            count("*").over(key_window).alias("address_count"),
            "address_rows",
            F.sum("address_rows").over(key_window).alias("key_rows"),
        )
        .filter("address_count > 1")
    )


def attribute_conflicts(staging: DataFrame) -> DataFrame:
    """Return attributes that conflict across an address's sales, with the modal value's row count.

    Most addresses have only one combination of attributes and are filtered out before the unpivot.
    """
    attribute_counts = staging.groupBy(*ADDRESS_COLUMNS, *PROPERTY_ATTRIBUTES).count()
    conflicting_addresses = (
        attribute_counts.groupBy(*ADDRESS_COLUMNS)
        .agg(F.sum("count").alias("row_count"), count("*").alias("descriptions"))
        .filter("descriptions > 1")
    )
    group_cols = [*ADDRESS_COLUMNS, "row_count"]
    return (
        lookup(attribute_counts, conflicting_addresses, ADDRESS_COLUMNS, "inner")
        .unpivot(
            [*group_cols, "count"], list(PROPERTY_ATTRIBUTES), "column_name", "value"
        )
        .groupBy(*group_cols, "column_name", "value")
        .agg(F.sum("count").alias("value_rows"))
        .groupBy(*group_cols, "column_name")
        .agg(
            count("*").alias("distinct_values"),
            F.max("value_rows").alias("majority_rows"),
        )
        .filter("distinct_values > 1")
        .select(
            *ADDRESS_COLUMNS,
            "column_name",
            "distinct_values",
            "row_count",
            "majority_rows",
        )
    )


def property_history(staging: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one version per run of sale dates with unchanged attributes.

    Rows are first aggregated per address and day, so the number of dates bounds each window.
    """
    address_window = Window.partitionBy(*ADDRESS_COLUMNS).orderBy("valid_from")
    return (
        staging.filter(col("date_of_transfer").isNotNull())
        .groupBy(*ADDRESS_COLUMNS, col("date_of_transfer").alias("valid_from"))
        .agg(F.max(struct(*_TRACKED_ATTRIBUTES)).alias("state"))
        .withColumn("state_before", lag("state").over(address_window))
        .filter("NOT state <=> state_before")
        .select(
            *ADDRESS_COLUMNS,
            row_number().over(address_window).alias("version_no"),
            "valid_from",
            lead("valid_from").over(address_window).alias("valid_to"),
            "state.*",
        )
    )
