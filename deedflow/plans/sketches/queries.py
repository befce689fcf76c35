"""Approximate queries over the raw table in a data directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deedflow.operators.bloom import FILTER_SCHEMA
from deedflow.plans import AS_OF
from deedflow.plans.sketches import estimates
from deedflow.plans.workspace import empty_table, read_sales, table_of
from deedflow.sources.inputs import read_input
from deedflow.warehouse.models import clean


def approx_price_quantiles(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate each district's price percentiles, per year and across all years."""
    return estimates.estimate_price_percentiles(
        read_sales(spark, data_dir, as_of), percentiles
    )


def approx_distinct_properties(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Write sketches of properties sold per district and year, then estimate distinct counts."""
    sketches = table_of(
        estimates.build_property_sketches(read_sales(spark, data_dir, as_of))
    )
    return estimates.estimate_distinct_properties(sketches.read())


def approx_frequent_addresses(
    spark: SparkSession, data_dir: str, one_in: int = 2000
) -> DataFrame:
    """Find placeholder addresses that are frequent enough to cause join skew."""
    staging = clean(read_input(spark, data_dir, "price_paid_raw"))
    return estimates.find_frequent_addresses(staging, one_in)


def approx_id_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of the raw ids and probe it with the ids from the change files."""
    id_filter = empty_table(spark, FILTER_SCHEMA)
    estimates.write_id_bloom_filter(
        read_input(spark, data_dir, "price_paid_raw"), id_filter
    )
    return estimates.probe_id_bloom_filter(
        read_input(spark, data_dir, "monthly_changes"), id_filter
    )
