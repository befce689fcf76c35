"""House price indexes that control for changes in the mix of homes sold."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, exp, lag, log, struct, trunc

from deedflow.functions.addresses import has_postcode, identifies_property
from deedflow.functions.dates import month_index, month_start
from deedflow.operators.period_effects import estimate_period_effects
from deedflow.schemas import ADDRESS_COLUMNS, HOME_TYPES


def build_repeat_sale_pairs(sales: DataFrame) -> DataFrame:
    """Pair consecutive sales of each property, with the holding period and price ratio.

    Only the highest price per property and day is kept, so the date range bounds the size of each
    window partition.
    """
    property_window = Window.partitionBy(*ADDRESS_COLUMNS).orderBy("sold_on")
    return (
        sales.filter(identifies_property())
        .groupBy(*ADDRESS_COLUMNS, col("date_of_transfer").alias("sold_on"))
        .agg(F.max("price").alias("sold_price"))
        .select(
            *ADDRESS_COLUMNS,
            lag("sold_on").over(property_window).alias("bought_on"),
            lag("sold_price").over(property_window).alias("bought_price"),
            "sold_on",
            "sold_price",
        )
        .filter("bought_on IS NOT NULL")
        .selectExpr(
            "*",
            "datediff(sold_on, bought_on) AS days_held",
            "double(sold_price) / double(bought_price) AS price_ratio",
        )
    )


def compute_repeat_sales_index(pairs: DataFrame) -> DataFrame:
    """Compute the quarterly Bailey, Muth and Nourse (1963) index (first quarter = 100).

    Each pair's log price change is modelled as the difference between two quarter effects. Pairs
    with the same purchase and sale quarters are aggregated into one cell, observed in both quarters.
    """
    quarter_pairs = (
        pairs.groupBy(
            month_index(trunc("bought_on", "quarter")).alias("bought"),
            month_index(trunc("sold_on", "quarter")).alias("sold"),
        )
        .agg(count("*").alias("count"), F.sum(log("price_ratio")).alias("gain"))
        .filter("bought != sold")
    )
    cells = quarter_pairs.selectExpr(
        "array((bought AS period, count, 0D AS total), (sold AS period, count, gain AS total))"
        " AS periods"
    )
    return estimate_period_effects(cells).select(
        *_index_columns("quarter_start", "pair_ends")
    )


def compute_mix_adjusted_index(sales: DataFrame) -> DataFrame:
    """Compute a monthly index (first month = 100), controlling for postcode and property type."""
    cell_cols = ["postcode", "property_type"]
    standard_homes = sales.filter(
        (col("ppd_category_type") == "A")
        & has_postcode()
        & col("property_type").isin(*HOME_TYPES)
    )
    cells = (
        standard_homes.groupBy(
            *cell_cols, month_index("date_of_transfer").alias("period")
        )
        .agg(count("*").alias("count"), F.sum(log("price")).alias("total"))
        .groupBy(*cell_cols)
        .agg(collect_list(struct("period", "count", "total")).alias("periods"))
    )
    return estimate_period_effects(cells).select(
        *_index_columns("month_start", "sale_count")
    )


def _index_columns(period_alias: str, count_alias: str) -> list[Column]:
    return [
        month_start("period").alias(period_alias),
        col("observations").alias(count_alias),
        (100 * exp("effect")).alias("price_index"),
    ]
