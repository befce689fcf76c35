"""Exact medians for arbitrarily large groups.

Spark's `median` holds all distinct values of a group in one task's memory. This module instead
counts values in narrow bins, uses the cumulative counts to locate the bins containing the median,
and sorts only the distinct values in those bins.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from deedflow.operators.joins import lookup
from deedflow.operators.sequences import magnitude_block

AggregateSpec = tuple[Callable[[Column], Column], Column]


def exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the `count` and `median` of non-null values per group, omitting all-null groups."""
    values_df = df.select(*group_cols, col(value_col).cast("double")).filter(
        col(value_col).isNotNull()
    )
    return histogram_medians(
        values_df.groupBy(*group_cols, value_col).count(), group_cols, value_col
    )


def histogram_medians(
    histogram_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    aggregates: Mapping[str, AggregateSpec] | None = None,
) -> DataFrame:
    """Compute `exact_medians` from a histogram with one `count` row per group and value.

    `aggregates` maps extra output columns to a function (sum, min or max) and its input expression.
    """
    aggregates = {"_size": (F.sum, col("count")), **(aggregates or {})}
    binned_df = histogram_df.withColumn("_band", magnitude_block(value_col))

    group_window = Window.partitionBy(*group_cols)
    cumulative_bin_size = F.sum("_band_size").over(group_window.orderBy("_band"))
    median_bins_df = (
        binned_df.groupBy(*group_cols, "_band")
        .agg(
            F.sum("count").alias("_band_size"),
            *[
                agg_func(expr).alias(name)
                for name, (agg_func, expr) in aggregates.items()
            ],
        )
        .withColumns(
            {
                "_below": cumulative_bin_size - col("_band_size"),
                **{
                    name: agg_func(col(name)).over(group_window)
                    for name, (agg_func, _) in aggregates.items()
                },
            }
        )
        .filter(_contains_median_rank("_band_size"))
    )

    cumulative_count = F.sum("count").over(
        Window.partitionBy(*group_cols, "_band").orderBy(value_col)
    )
    values_df = binned_df.select(*group_cols, "_band", value_col, "count")
    return (
        lookup(values_df, median_bins_df, [*group_cols, "_band"], "inner")
        .withColumn("_below", col("_below") + cumulative_count - col("count"))
        .filter(_contains_median_rank("count"))
        .groupBy(*group_cols, *aggregates)
        .agg(avg(col(value_col).cast("double")).alias("median"))
        .withColumnRenamed("_size", "count")
    )


def _contains_median_rank(count_col: str) -> Column:
    """Test whether the `count_col` ranks after `_below` include a median rank of `_size` values."""
    return F.expr(f"2 * _below <= _size AND _size <= 2 * (_below + `{count_col}`)")
