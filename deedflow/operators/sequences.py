"""Running totals and lag values over ordered groups that are too large for one task.

A window function processes a whole group in one task. Here each group is split into blocks of
consecutive rows: one window runs within each block, and a second, over one summary row per block,
propagates totals and last rows across block boundaries. The block id can be any expression that
is non-decreasing in the group's sort order. Group columns must not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    lag,
    lit,
    log1p,
    max_by,
    signum,
    spark_partition_id,
    struct,
)

from deedflow.sources.scratch import store


def id_block(df: DataFrame, id_col: str) -> Column:
    """Return a block id expression for groups ordered by a unique integer.

    Creates a few equal-sized blocks per shuffle partition. Boundaries are quantiles of the ids, so
    gaps in the ids do not matter. Each row's block is found by binary search.
    """
    depth = (
        4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ).bit_length()
    probabilities = ", ".join(f"{i / 2**depth}D" for i in range(1, 2**depth))
    (boundaries,) = df.selectExpr(
        f"percentile_approx({id_col}, array({probabilities}))"
    ).first()
    if not boundaries:
        return lit(0)
    boundary = (
        f"array({', '.join(map(str, boundaries))})[below + shiftleft(1, bit) - 1]"
    )
    search_step = f"(below, bit) -> below + shiftleft(int({id_col} > {boundary}), bit)"
    return expr(f"aggregate(sequence({depth - 1}, 0), 0, {search_step})")


def magnitude_block(value_col: str, width: float = 0.03) -> Column:
    """Return a log-scale block id for groups ordered by a number of any sign or magnitude."""
    value = col(value_col).cast("double")
    return floor(signum(value) * log1p(F.abs(value)) / width)


def with_range_blocks(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Assign roughly equal-sized blocks for any sort order, at the cost of a shuffle and a write.

    Range boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    return store(
        df.repartitionByRange(*order_cols).withColumn(output_col, spark_partition_id())
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    block_id: Column,
    weights: Mapping[str, Column],
) -> DataFrame:
    """Add a running total of each weight within each group, ordered by `order_col`.

    A weight named `n` adds the column `n`, its cumulative sum including the current row and its
    ties, and the column `n_total`, its sum over the whole group.
    """
    blocked_df = df.withColumn("_block", block_id)
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        blocked_df.groupBy(*group_cols, "_block")
        .agg(*[F.sum(weight).alias(name) for name, weight in weights.items()])
        .select(
            *group_cols,
            "_block",
            *[
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in weights
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in weights
            ],
        )
    )
    block_window = Window.partitionBy(*group_cols, "_block").orderBy(order_col)
    running_totals = {
        name: F.sum(weight).over(block_window) + coalesce(f"_before_{name}", lit(0))
        for name, weight in weights.items()
    }
    return (
        blocked_df.join(offsets, [*group_cols, "_block"], "left")
        .withColumns(running_totals)
        .drop("_block", *[f"_before_{name}" for name in weights])
    )


def with_previous(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    block_id: Column,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add a `previous` struct with the preceding row's `value_cols`; null for a group's first row."""
    blocked_df = df.withColumn("_block", block_id)
    value_struct = struct(*value_cols)
    previous_block_values = (
        blocked_df.groupBy(*group_cols, "_block")
        .agg(max_by(value_struct, struct(*order_cols)).alias("_last"))
        .withColumn(
            "_carried",
            lag("_last").over(Window.partitionBy(*group_cols).orderBy("_block")),
        )
        .filter(col("_carried").isNotNull())
        .drop("_last")
    )
    block_window = Window.partitionBy(*group_cols, "_block").orderBy(*order_cols)
    return (
        blocked_df.join(previous_block_values, [*group_cols, "_block"], "left")
        .withColumn(
            "previous", coalesce(lag(value_struct).over(block_window), "_carried")
        )
        .drop("_block", "_carried")
    )
