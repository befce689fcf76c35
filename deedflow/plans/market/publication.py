"""Publication lag statistics and nowcasts of late-arriving sales."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    product,
    sequence,
    when,
)

from deedflow.functions.dates import month_index, month_start
from deedflow.operators.merge import ADD
from deedflow.schemas import LOADED_AT
from deedflow.warehouse.models import clean


def compute_lag_distribution(changes: DataFrame) -> DataFrame:
    """Count additions by county and publication lag in months, with their cumulative share."""
    county_window = Window.partitionBy("county")
    running_total = F.sum("additions").over(county_window.orderBy("lag_months"))
    return (
        _additions_with_lag(changes)
        .groupBy("county", "lag_months")
        .agg(count("*").alias("additions"))
        .withColumn(
            "cumulative_share", running_total / F.sum("additions").over(county_window)
        )
    )


def nowcast_sales(changes: DataFrame) -> DataFrame:
    """Estimate the final sale count for each month fully covered by the change files.

    Uses the chain-ladder method from claims reserving: age-to-age development factors are estimated
    from older months, then each month's count is multiplied by the factors for its remaining ages.
    After the first aggregation, every DataFrame has at most one row per pair of months.
    """
    load_month = month_index(col(LOADED_AT).cast("date"))
    load_month_range = changes.agg(array(F.min(load_month), F.max(load_month))).scalar()
    triangle = (
        _additions_with_lag(changes)
        .groupBy(month_index("date_of_transfer").alias("month"), "lag_months")
        .count()
        .withColumn("span", load_month_range)
        .filter("month >= span[0]")
        .withColumn("age_months", expr("span[1] - month"))
    )
    age = col("age")

    def count_reported(max_lag: Column) -> Column:
        """Count sales published within `max_lag` months, for months older than `age`."""
        is_included = (col("age_months") > age) & (col("lag_months") <= max_lag)
        return F.sum(when(is_included, col("count")))

    development_factors = (
        triangle.withColumn("age", explode(sequence(lit(0), "age_months")))
        .groupBy("age")
        .agg(
            coalesce(count_reported(age + 1) / count_reported(age), lit(1.0)).alias(
                "factor"
            )
        )
        .select(
            age.alias("age_months"),
            product("factor").over(Window.orderBy(desc("age"))).alias("growth_to_come"),
        )
    )
    monthly_counts = triangle.groupBy("month", "age_months").agg(
        F.sum("count").alias("reported_sales")
    )
    return monthly_counts.join(development_factors, "age_months").select(
        month_start("month").alias("month_start"),
        "age_months",
        "reported_sales",
        (col("reported_sales") * col("growth_to_come")).alias("expected_sales"),
    )


def _additions_with_lag(changes: DataFrame) -> DataFrame:
    load_date = col(LOADED_AT).cast("date")
    return (
        clean(changes.filter(col("record_status") == ADD))
        .filter(col("date_of_transfer") <= load_date)
        .withColumn(
            "lag_months", month_index(load_date) - month_index("date_of_transfer")
        )
    )
