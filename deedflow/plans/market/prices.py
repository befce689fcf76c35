"""Price statistics by period and geography. `sales` is the output of `valid_sales`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, posexplode, when

from deedflow.operators.joins import lookup
from deedflow.operators.medians import exact_medians, histogram_medians
from deedflow.operators.sequences import magnitude_block, with_running_totals
from deedflow.schemas import ADDRESS_COLUMNS, HOME_TYPES, MONEY_TYPE
from deedflow.sources.scratch import store

_GEO_COLUMNS = ("county", "district", "town_city")
_GEO_LEVELS = ("all", "county", "district", "town")


def compute_monthly_stats(sales: DataFrame) -> DataFrame:
    """Compute volume, value, price statistics and sales mix by month, county and property type."""
    group_cols = ["transaction_month_start", "county", "property_type_description"]
    price = col("price")
    histogram = sales.groupBy(*group_cols, "price").agg(
        count("*").alias("count"),
        count_if(col("old_new") == "Y").alias("new"),
        count_if(col("duration") == "L").alias("leased"),
    )
    aggregations = {
        "total_value": (F.sum, price * col("count")),
        "min_price": (F.min, price),
        "max_price": (F.max, price),
        "new_builds": (F.sum, col("new")),
        "leaseholds": (F.sum, col("leased")),
    }
    return histogram_medians(histogram, group_cols, "price", aggregations).selectExpr(
        *group_cols,
        "count AS sale_count",
        "total_value",
        "double(total_value) / count AS mean_price",
        "median AS median_price",
        "min_price",
        "max_price",
        "new_builds / count AS new_build_share",
        "leaseholds / count AS leasehold_share",
    )


def roll_up_by_geography(sales: DataFrame) -> DataFrame:
    """Compute volume, value, distinct properties and median price at each geography level.

    Prices and addresses are pre-aggregated by town before being exploded to the district, county
    and national levels.
    """
    group_cols = ["geo_level", *_GEO_COLUMNS]
    histogram = (
        _explode_geo_levels(sales.groupBy(*_GEO_COLUMNS, "price").count())
        .groupBy(*group_cols, "price")
        .agg(F.sum("count").alias("count"))
    )
    aggregations = {"total_value": (F.sum, col("price") * col("count"))}
    summaries = histogram_medians(histogram, group_cols, "price", aggregations)
    return lookup(summaries, _count_distinct_properties(sales), group_cols).selectExpr(
        *group_cols,
        "count AS sale_count",
        "total_value",
        "property_count",
        "median AS median_price",
    )


def compute_district_growth(sales: DataFrame) -> DataFrame:
    """Compute each district's yearly median price, year-over-year growth and growth rank."""
    medians = exact_medians(
        sales.filter(col("district").isNotNull()),
        ["district", "transaction_year"],
        "price",
    )
    prior_year_window = (
        Window.partitionBy("district").orderBy("transaction_year").rangeBetween(-1, -1)
    )
    yearly_stats = store(
        medians.select(
            "district",
            "transaction_year",
            col("count").alias("sale_count"),
            col("median").alias("median_price"),
            (col("median") / F.max("median").over(prior_year_window)).alias(
                "growth_factor"
            ),
        )
    )
    has_growth = col("growth_factor").isNotNull()
    ranked = with_running_totals(
        yearly_stats,
        ["transaction_year"],
        "growth_factor",
        coalesce(magnitude_block("growth_factor", width=0.001), lit(-1)),
        {"no_faster": has_growth.cast("int")},
    )
    rank = when(has_growth, col("no_faster_total") - col("no_faster") + 1)
    return ranked.select(*yearly_stats.columns, rank.cast("int").alias("growth_rank"))


def compute_new_build_premium(sales: DataFrame) -> DataFrame:
    """Compute the ratio of new-build to established median prices by district, year and type."""
    group_cols = ["district", "transaction_year", "property_type"]
    homes = sales.filter(
        (col("ppd_category_type") == "A")
        & col("district").isNotNull()
        & col("property_type").isin(*HOME_TYPES)
        & col("old_new").isin("Y", "N")
    )
    measures = [
        F.max(when(col("old_new") == code, col(measure))).alias(f"{prefix}_{measure}")
        for measure in ("count", "median")
        for code, prefix in (("Y", "new"), ("N", "established"))
    ]
    return (
        exact_medians(homes, [*group_cols, "old_new"], "price")
        .groupBy(*group_cols)
        .agg(*measures)
        .withColumn("premium_factor", col("new_median") / col("established_median"))
        .filter("premium_factor IS NOT NULL")
    )


def build_daily_series(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute sale count and value per calendar day, with trailing and year-to-date counts."""
    daily_totals = facts.groupBy(col("date_of_transfer").alias("date_day")).agg(
        count("*").alias("sale_count"), F.sum("price").alias("total_value")
    )
    # These windows stay small because the date dimension has a capped row count.
    trailing_window = Window.orderBy("date_day").rowsBetween(-27, Window.currentRow)
    ytd_window = Window.partitionBy("year").orderBy("date_day")
    return (
        calendar.join(daily_totals, "date_day", "left")
        .fillna({"sale_count": 0})
        .select(
            "date_day",
            "week",
            "day_name",
            "sale_count",
            coalesce("total_value", lit(0).cast(MONEY_TYPE)).alias("total_value"),
            F.sum("sale_count").over(trailing_window).alias("trailing_28_count"),
            F.sum("sale_count").over(ytd_window).alias("year_to_date_count"),
        )
    )


def _count_distinct_properties(sales: DataFrame) -> DataFrame:
    """Count distinct addresses at each geography level.

    Every step partially aggregates before its shuffle, so a placeholder address that appears under
    many place names is never concentrated in one task.
    """
    return (
        _explode_geo_levels(sales.select(*_GEO_COLUMNS, *ADDRESS_COLUMNS).distinct())
        .distinct()
        .groupBy("geo_level", *_GEO_COLUMNS)
        .agg(count("*").alias("property_count"))
    )


def _explode_geo_levels(df: DataFrame) -> DataFrame:
    """Explode each row by `geo_level` and `depth`, nulling geography columns below that level."""
    depth = col("depth")
    level = posexplode(lit(list(_GEO_LEVELS)))
    masked_cols = {
        name: when(depth > index, col(name)) for index, name in enumerate(_GEO_COLUMNS)
    }
    return df.select("*", level.alias("depth", "geo_level")).withColumns(masked_cols)
