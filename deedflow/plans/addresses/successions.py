"""Detect superseded postcodes and districts from repeat sales.

A recoded postcode splits one home into two properties, and a merger breaks a district's price
series. Values and homes are compared ignoring case, spaces and punctuation. A change is classified
as a succession if several homes support it, few show the reverse change, and the old value is
mostly unused afterwards. One home is enough if both values were used on multiple dates and the new
one first appears after the old one's last use. Other changes are indistinguishable from typos.

All inputs are cleaned rows.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    floor,
    lag,
    struct,
)

from deedflow.functions.addresses import fold
from deedflow.functions.dates import month_index
from deedflow.operators.joins import lookup
from deedflow.sources.scratch import store

MIN_HOMES = 3
# Minimum ratio of homes with the old-to-new change to homes with the reverse change.
MIN_LEAD = 4


def find_postcode_changes(staging: DataFrame, as_of: date) -> DataFrame:
    """Find postcode changes for homes identified by number, street and town."""
    return _find_attribute_changes(
        staging, ["paon", "street", "town_city"], "postcode", as_of
    )


def find_district_changes(staging: DataFrame, as_of: date) -> DataFrame:
    """Find district changes for homes identified by address."""
    return _find_attribute_changes(staging, ["postcode", "paon"], "district", as_of)


def _find_attribute_changes(
    staging: DataFrame, building_cols: Sequence[str], attribute: str, as_of: date
) -> DataFrame:
    """Return one row per (old, new) pair in sales up to `as_of`, using the most frequent spellings.

    `homes` counts homes with the change, first observed on `first_seen_on`, and `homes_back` counts
    the reverse. `later_share` is the change's share of resales that made it or kept the old value,
    from its mean month onwards. `is_succession` flags changes that meet the succession criteria.
    """
    sales = staging.filter(col("date_of_transfer") <= as_of).select(
        *[fold(name).alias(name) for name in (*building_cols, "saon")],
        fold(attribute).alias("new"),
        col(attribute).alias("spelling"),
        col("date_of_transfer").alias("day"),
    )
    sales = sales.filter(
        " AND ".join(f"{name} != ''" for name in (*building_cols, "new"))
    )

    # Keep only the maximum value per home and day, which bounds the size of each window partition.
    resales = store(
        sales.groupBy(struct(*building_cols, "saon").alias("home"), "day")
        .agg(F.max("new").alias("new"))
        .withColumn("old", lag("new").over(Window.partitionBy("home").orderBy("day")))
        .filter("old IS NOT NULL")
        .withColumn("month", month_index("day"))
    )
    changes = store(
        resales.filter("old != new")
        .groupBy("old", "new")
        .agg(
            count_distinct("home").alias("homes"),
            F.min("day").alias("first_seen_on"),
            floor(avg("month")).alias("mean_month"),
        )
    )

    outcomes = changes.selectExpr(
        "old", "new AS to", "mean_month", "explode(array(old, new)) AS new"
    )
    monthly_counts = resales.groupBy("old", "new", "month").count()
    shares = (
        lookup(outcomes, monthly_counts, ["old", "new"])
        .filter("month >= mean_month")
        .groupBy("old", "to")
        .agg(expr("sum(if(new = to, count, 0)) / sum(count)"))
    )
    change_stats = lookup(
        changes, shares.toDF("old", "new", "later_share"), ["old", "new"]
    )
    reverse_changes = changes.selectExpr(
        "new AS old", "old AS new", "homes AS homes_back"
    )
    change_stats = lookup(change_stats, reverse_changes, ["old", "new"]).fillna(
        {"homes_back": 0}
    )

    value_usage = store(_summarize_value_usage(sales))
    for side in ("old", "new"):
        change_stats = lookup(
            change_stats, value_usage.toDF(side, f"{side}_use"), [side]
        )
    has_enough_support = (
        f"homes >= greatest({MIN_HOMES}, {MIN_LEAD} * homes_back) AND later_share > 0.5"
    )
    is_clean_cutover = """
        old_use.first < old_use.last AND old_use.last < new_use.first
        AND new_use.first < new_use.last
    """
    return change_stats.selectExpr(
        f"old_use.spelling AS old_{attribute}",
        f"new_use.spelling AS new_{attribute}",
        "homes",
        "homes_back",
        "first_seen_on",
        "later_share",
        f"({has_enough_support}) OR ({is_clean_cutover}) AS is_succession",
    )


def _summarize_value_usage(sales: DataFrame) -> DataFrame:
    """Return a struct per value of its most frequent `spelling` and `first` and `last` sale dates."""
    spellings = sales.groupBy("new", "spelling").agg(
        count("*").alias("sales"),
        F.min("day").alias("first"),
        F.max("day").alias("last"),
    )
    most_frequent = F.min(struct(-col("sales"), "spelling"))["spelling"].alias(
        "spelling"
    )
    date_bounds = [F.min("first").alias("first"), F.max("last").alias("last")]
    return spellings.groupBy("new").agg(struct(most_frequent, *date_bounds))
