"""Brute-force reference implementations of the library's algorithms."""

from collections import Counter
from collections.abc import Hashable, Iterable, Sequence

import numpy as np


def connected_components(nodes: Iterable, edges: Sequence[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            substitution_cost = prev_costs[j] + (source_char != target_char)
            costs.append(min(substitution_cost, prev_costs[j + 1] + 1, costs[-1] + 1))
    return costs[-1]


def fit_period_effects(
    observations: Sequence[tuple[Hashable, Hashable, float]],
) -> list[tuple]:
    """Regress on cell and period dummies and return (period, count, effect) for each period."""
    counts = Counter(period for _, period, _ in observations)
    periods = sorted(counts)
    period_by_cell = {cell: period for cell, period, _ in observations}
    design_matrix = [
        [period == other for other in periods[1:]]
        + [cell == other for other in period_by_cell]
        for cell, period, _ in observations
    ]
    coefs = np.linalg.lstsq(
        np.array(design_matrix, float), [value for *_, value in observations]
    )[0]
    roots = connected_components(
        periods, [(period, period_by_cell[cell]) for cell, period, _ in observations]
    )
    return [
        (period, counts[period], float(effect) if roots[period] == periods[0] else None)
        for period, effect in zip(periods, [0, *coefs])
    ]
