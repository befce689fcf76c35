"""Compare individual sales and properties to their market. `sales` is the output of `valid_sales`.

Market statistics are aggregated first and then joined back. This avoids a self-join on sales and
spreads skewed towns across many tasks.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    lit,
    row_number,
    struct,
    try_divide,
    unix_date,
    when,
)

from deedflow.functions.addresses import identifies_property
from deedflow.operators.joins import lookup, salted_lookup
from deedflow.operators.medians import exact_medians
from deedflow.operators.sequences import magnitude_block, with_running_totals
from deedflow.schemas import ADDRESS_COLUMNS, PROPERTY_TYPES, SALE_ID
from deedflow.sources.scratch import store


def get_top_sales_by_price(sales: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` highest-priced sales per town, breaking ties by most recent date."""
    rank_window = Window.partitionBy("town_city").orderBy(
        desc("price"),
        desc("date_of_transfer"),
        *map(asc_nulls_last, (SALE_ID, *ADDRESS_COLUMNS)),
    )
    # Spark pushes the row_number limit down to each task before the shuffle.
    return (
        sales.filter(col("town_city").isNotNull())
        .withColumn("sale_position", row_number().over(rank_window))
        .filter(col("sale_position") <= top_n)
        .select(
            "town_city",
            "sale_position",
            SALE_ID,
            "price",
            "date_of_transfer",
            *ADDRESS_COLUMNS,
        )
    )


def compute_price_percentile_ranks(sales: DataFrame) -> DataFrame:
    """Compute the share of town sales at or below each sale's price, overall and in its year."""
    town_sales = sales.filter(col("town_city").isNotNull())
    group_cols = ["town_city", "transaction_year"]
    histogram = store(town_sales.groupBy(*group_cols, "price").count())
    shares = _with_cumulative_share(
        _with_cumulative_share(histogram, group_cols, "year_share"),
        ["town_city"],
        "town_share",
    )
    return salted_lookup(town_sales, shares, [*group_cols, "price"]).select(
        SALE_ID, "town_city", "date_of_transfer", "price", "town_share", "year_share"
    )


def find_price_outliers(
    sales: DataFrame, factor: float = 5, min_peers: int = 5
) -> DataFrame:
    """Find sales over `factor` times above or below their district, type and year median price."""
    peer_cols = ["district", "property_type", "transaction_year"]
    medians = exact_medians(sales, peer_cols, "price").filter(col("count") >= min_peers)
    price = col("price").cast("double")
    median = col("median")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        salted_lookup(sales, medians, peer_cols, "inner")
        .select(
            SALE_ID,
            "district",
            "property_type",
            "date_of_transfer",
            "price",
            col("count").alias("peer_count"),
            median.alias("peer_median"),
            direction.alias("direction"),
        )
        .filter("direction IS NOT NULL")
    )


def compute_comparable_stats(sales: DataFrame, lookback_days: int = 365) -> DataFrame:
    """Compute the count and mean price for each sale's town and type over prior `lookback_days`."""
    market_cols = ["town_city", "property_type"]
    eligible_sales = sales.dropna(subset=market_cols).filter(
        col("property_type").isin(*PROPERTY_TYPES)
    )
    date_window = Window.partitionBy(*market_cols).orderBy(
        unix_date("date_of_transfer")
    )

    def cumulative_sum(measure: str, days_ago: int) -> Column:
        frame = date_window.rangeBetween(Window.unboundedPreceding, -days_ago)
        return coalesce(F.sum(measure).over(frame), lit(0))

    def trailing_sum(measure: str) -> Column:
        # Subtract cumulative sums, because Spark recomputes a sliding frame for every row.
        return cumulative_sum(measure, 1) - cumulative_sum(measure, lookback_days + 1)

    # Split prices into high and low digits: full sums could overflow, and doubles lose small prices.
    base = lit(Decimal(10**19))
    low = col("price") % base
    price_parts = {"low": low, "high": (col("price") - low) / base}
    part_sums = [
        F.sum(part.cast("decimal(28,0)")).alias(name)
        for name, part in price_parts.items()
    ]
    trailing_value = trailing_sum("high").cast("double") * base + trailing_sum(
        "low"
    ).cast("double")
    daily_stats = (
        eligible_sales.groupBy(*market_cols, "date_of_transfer")
        .agg(count("*").alias("sales"), *part_sums)
        .select(
            *market_cols,
            "date_of_transfer",
            trailing_sum("sales").alias("comparable_count"),
            try_divide(trailing_value, trailing_sum("sales")).alias("comparable_mean"),
        )
    )
    sale_prices = eligible_sales.select(
        SALE_ID, *market_cols, "date_of_transfer", "price"
    )
    return salted_lookup(
        sale_prices, daily_stats, [*market_cols, "date_of_transfer"]
    ).withColumn("price_ratio", col("price").cast("double") / col("comparable_mean"))


def compute_indexed_values(sales: DataFrame, year: int) -> DataFrame:
    """Estimate each property's value in `year` by indexing its last price to the district median."""
    medians = exact_medians(
        sales.filter(col("district").isNotNull()),
        ["district", "transaction_year"],
        "price",
    )
    target_median = when(col("transaction_year") == year, col("median"))
    medians = medians.withColumn(
        "target", F.max(target_median).over(Window.partitionBy("district"))
    )

    sort_key = struct(
        (-unix_date("date_of_transfer")).alias("age"),
        (-col("price")).alias("cheapness"),
        col("district").isNull().alias("unplaced"),
        "district",
    )
    latest_sales = (
        sales.filter(identifies_property() & (col("transaction_year") <= year))
        .groupBy(*ADDRESS_COLUMNS)
        .agg(F.min(sort_key).alias("sale"))
        .selectExpr(
            *ADDRESS_COLUMNS,
            "sale.district",
            "date_from_unix_date(-sale.age) AS last_sold_on",
            "-sale.cheapness AS last_price",
        )
    )
    sales_with_year = latest_sales.withColumn(
        "transaction_year", F.year("last_sold_on")
    )
    return lookup(
        sales_with_year, medians, ["district", "transaction_year"]
    ).selectExpr(
        *latest_sales.columns, "double(last_price) * target / median AS estimated_value"
    )


def _with_cumulative_share(
    histogram: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add the cumulative share of `count` at or below each row's price within its group."""
    ranked = with_running_totals(
        histogram,
        group_cols,
        "price",
        magnitude_block("price"),
        {output_col: col("count")},
    )
    return ranked.withColumn(
        output_col, col(output_col) / col(f"{output_col}_total")
    ).drop(f"{output_col}_total")
