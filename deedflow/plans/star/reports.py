"""Reporting queries that join the fact table to its dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, min_by, struct

from deedflow.functions.dates import calendar_attributes
from deedflow.operators.checks import Models
from deedflow.operators.joins import salted_lookup
from deedflow.schemas import ADDRESS_COLUMNS
from deedflow.warehouse.models import DIM_DATE, DIM_PROPERTY, FACT


def join_facts_to_dimensions(star_models: Models, *attributes: str) -> DataFrame:
    """Return one row per fact, with its calendar attributes and the given property attributes.

    Addresses can share a property key, so the dimension is deduplicated to the first address per
    key to avoid join fan-out. The date dimension has a capped range, so attributes for later dates
    are derived from the date itself.
    """
    first_property = min_by(struct(*attributes), struct(*ADDRESS_COLUMNS)).alias(
        "first"
    )
    properties = star_models[DIM_PROPERTY].groupBy("property_key").agg(first_property)
    # The date dimension is capped in size, so it is safe to broadcast.
    dates = broadcast(
        star_models[DIM_DATE].withColumnRenamed("date_day", "date_of_transfer")
    )
    date_parts = calendar_attributes("date_of_transfer")
    date_columns = {
        name: coalesce(name, fallback) for name, fallback in date_parts.items()
    }
    facts = (
        star_models[FACT]
        .join(dates, "date_of_transfer", "left")
        .withColumns(date_columns)
    )
    return salted_lookup(
        facts, properties.select("property_key", "first.*"), ["property_key"]
    )


def aggregate_quarterly_sales(star_models: Models) -> DataFrame:
    """Return the sale count and total value by quarter, county and property type."""
    attributes = ("county", "property_type_description")
    return (
        join_facts_to_dimensions(star_models, *attributes)
        .groupBy("year", "quarter", *attributes)
        .agg(count("*").alias("sale_count"), F.sum("price").alias("total_value"))
    )
