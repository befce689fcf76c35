"""Least-squares fit of the two-way fixed effects model `value = cell effect + period effect`.

Cell effects are eliminated on the executors, leaving one equation per period, which each task
accumulates in a small matrix. Only that matrix is collected and solved. Its size depends on the
number of periods rather than the row count, so the fit scales to any number of cells.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.sources.inputs import create_control_table


def estimate_period_effects(cells: DataFrame) -> DataFrame:
    """Return each `period`, its `observations` count and its `effect` (0 for the earliest period).

    Each input row is a cell. Its `periods` array has one struct per period in which the cell was
    observed: an integer `period`, the `count` of observations and the `total` of their values.
    The effect is null for periods not connected to the earliest through a chain of shared cells.
    """

    def compute_partial_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = batch["periods"].flatten()
            cell_idx = np.repeat(
                np.arange(len(batch)), batch["periods"].value_lengths().to_numpy()
            )
            period, count, total = (
                entries.field(name).to_numpy() for name in ("period", "count", "total")
            )
            periods, period_idx = np.unique(period, return_inverse=True)
            cell_size = np.bincount(cell_idx, count)[cell_idx]
            demeaned_totals = (
                total - count * np.bincount(cell_idx, total)[cell_idx] / cell_size
            )
            scaled_counts = np.zeros((len(batch), len(periods)))
            scaled_counts[cell_idx, period_idx] = count / np.sqrt(cell_size)
            adjacency = scaled_counts.T @ scaled_counts
            row_idx, col_idx = np.nonzero(np.triu(adjacency))
            on_diagonal = row_idx == col_idx
            yield pa.record_batch(
                {
                    "first": periods[row_idx],
                    "second": periods[col_idx],
                    "link": adjacency[row_idx, col_idx],
                    "observations": np.bincount(period_idx, count)[row_idx]
                    * on_diagonal,
                    "surplus": np.bincount(period_idx, demeaned_totals)[row_idx]
                    * on_diagonal,
                }
            )

    schema = "first INT, second INT, link DOUBLE, observations DOUBLE, surplus DOUBLE"
    terms = (
        cells.select("periods")
        .mapInArrow(compute_partial_terms, schema)
        .groupBy("first", "second")
        .agg(*[F.sum(name).alias(name) for name in ("link", "observations", "surplus")])
        .toArrow()
    )
    return create_control_table(
        cells.sparkSession,
        _solve_normal_equations(terms) if len(terms) else [],
        "period INT, observations BIGINT, effect DOUBLE",
    )


def _solve_normal_equations(terms: pa.Table) -> list[tuple[int, int, float | None]]:
    """Solve the normal equations, whose matrix is the Laplacian of the weighted period graph."""
    periods, row_idx = np.unique(terms["first"].to_numpy(), return_inverse=True)
    col_idx = np.searchsorted(periods, terms["second"].to_numpy())
    adjacency = np.zeros((len(periods), len(periods)))
    adjacency[row_idx, col_idx] = adjacency[col_idx, row_idx] = terms["link"].to_numpy()
    np.fill_diagonal(adjacency, 0)
    observations = np.bincount(row_idx, terms["observations"].to_numpy())
    demeaned_totals = np.bincount(row_idx, terms["surplus"].to_numpy())

    connected = frontier = np.arange(len(periods)) == 0
    while frontier.any():
        frontier = adjacency[frontier].any(axis=0) & ~connected
        connected = connected | frontier
    free_idx = np.flatnonzero(connected)[1:]

    laplacian = np.diag(adjacency.sum(axis=1)) - adjacency
    effects = np.zeros(len(periods))
    effects[free_idx] = np.linalg.solve(
        laplacian[np.ix_(free_idx, free_idx)], demeaned_totals[free_idx]
    )
    return [
        (int(period), int(count), float(effect) if is_connected else None)
        for period, count, effect, is_connected in zip(
            periods, observations, effects, connected
        )
    ]
