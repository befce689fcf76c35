"""Hierarchical shrinkage of small groups' means towards the means of coarser groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from deedflow.operators.joins import salted_lookup
from deedflow.sources.scratch import store


class HierarchicalMeans:
    """Means of the value columns at several grouping levels, ordered from coarse to fine.

    Each level maps a tuple of key columns to a prior weight: the pseudo-count of rows given to the
    previous level's estimate. Rows with a null key are excluded from that level.
    Fitting takes one pass of partial aggregation, whose result is materialized.
    """

    def __init__(
        self,
        rows: DataFrame,
        value_cols: Sequence[str],
        levels: Mapping[tuple[str, ...], float],
    ):
        self._values = list(value_cols)
        self._levels = dict(levels)
        keys = dict.fromkeys(key for level in levels for key in level)
        sums = [F.sum(name).alias(f"_sum_{name}") for name in value_cols]
        self._totals = store(rows.groupBy(*keys).agg(count("*").alias("_rows"), *sums))

    def refine(self, rows: DataFrame) -> DataFrame:
        """Update the prior estimates in the value columns towards each level's group means."""
        measures = ["_rows", *[f"_sum_{name}" for name in self._values]]
        refined_df = rows
        for keys, prior_weight in self._levels.items():
            non_null_totals = self._totals.dropna(subset=list(keys))
            group_totals = non_null_totals.groupBy(*keys).agg(
                *[F.sum(name).alias(name) for name in measures]
            )
            means = {name: _shrunken_mean(name, prior_weight) for name in self._values}
            joined_df = salted_lookup(refined_df, group_totals, keys, keys_like=rows)
            refined_df = joined_df.withColumns(means).drop(*measures)
        return refined_df


def _shrunken_mean(value_col: str, prior_weight: float) -> Column:
    total, row_count = (
        coalesce(column, lit(0)) for column in (f"_sum_{value_col}", "_rows")
    )
    return (total + prior_weight * col(value_col)) / (row_count + prior_weight)
