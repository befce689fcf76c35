"""Market reports for a data directory. Sale dates after `as_of` are treated as entry errors."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deedflow.plans import AS_OF
from deedflow.plans.market import comparisons, indexes, prices, publication
from deedflow.plans.workspace import read_sales
from deedflow.sources.inputs import read_input
from deedflow.warehouse.models import clean, build_date_dimension


def monthly_price_stats(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return sales volume, value and price statistics by month, county and property type."""
    return prices.compute_monthly_stats(read_sales(spark, data_dir, as_of))


def geography_rollup(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return market statistics at town, district, county and national level."""
    return prices.roll_up_by_geography(read_sales(spark, data_dir, as_of))


def district_price_growth(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Rank districts within each year by median price growth."""
    return prices.compute_district_growth(read_sales(spark, data_dir, as_of))


def new_build_premium(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the price premium of new builds over comparable established homes."""
    return prices.compute_new_build_premium(read_sales(spark, data_dir, as_of))


def daily_sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily time series of all recorded sales, including days with no sales."""
    staging = clean(read_input(spark, data_dir, "price_paid_raw"))
    return prices.build_daily_series(staging, build_date_dimension(staging))


def top_sales_per_town(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, top: int = 10
) -> DataFrame:
    """Return the highest-priced sales in each town."""
    return comparisons.get_top_sales_by_price(read_sales(spark, data_dir, as_of), top)


def price_rank_in_town(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the percentile rank of each sale's price within its town."""
    return comparisons.compute_price_percentile_ranks(
        read_sales(spark, data_dir, as_of)
    )


def price_outliers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return sales priced so far from their peer median that the price may be off by a digit."""
    return comparisons.find_price_outliers(read_sales(spark, data_dir, as_of))


def comparable_sales(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare each sale with similar sales from the preceding 365 days."""
    return comparisons.compute_comparable_stats(read_sales(spark, data_dir, as_of))


def indexed_property_values(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, year: int = 2025
) -> DataFrame:
    """Estimate each property's value in `year`."""
    return comparisons.compute_indexed_values(read_sales(spark, data_dir, as_of), year)


def repeat_sale_pairs(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return pairs of consecutive sales of the same property."""
    return indexes.build_repeat_sale_pairs(read_sales(spark, data_dir, as_of))


def repeat_sales_index(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return a quarterly price index based on properties sold more than once."""
    return indexes.compute_repeat_sales_index(repeat_sale_pairs(spark, data_dir, as_of))


def mix_adjusted_index(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return a monthly price index that controls for location and property type."""
    return indexes.compute_mix_adjusted_index(read_sales(spark, data_dir, as_of))


def registration_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's distribution of months from sale to publication in a change file."""
    return publication.compute_lag_distribution(
        read_input(spark, data_dir, "monthly_changes")
    )


def late_sales_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate final sale counts for recent months, including late-arriving sales."""
    return publication.nowcast_sales(read_input(spark, data_dir, "monthly_changes"))
