"""Brute-force reference implementations of the distributed operators."""

from collections.abc import Hashable, Iterable, Sequence
from functools import cache

import numpy as np


def groups(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components of an undirected graph."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def within_one_edit(left: str, right: str) -> bool:
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    return left[1:] == right[1:] or left[1:] == right or left == right[1:]


def ridge_effects(
    levels: Sequence[tuple], targets: Sequence[float], penalty: float
) -> dict:
    """Return the ridge coefficient of each (factor index, level), using a dense design matrix."""
    columns = sorted({pair for row in levels for pair in enumerate(row)})
    design = np.array(
        [[row[n] == level for n, level in columns] for row in levels], float
    )
    regularized_gram = design.T @ design + penalty * np.eye(len(columns))
    centered_targets = np.array(targets) - np.mean(targets)
    return dict(
        zip(columns, np.linalg.solve(regularized_gram, design.T @ centered_targets))
    )


def least_cost_of_periods(
    days: Sequence[list[float]], penalty: float, min_days: int
) -> float:
    """Return the minimum penalized segmentation cost by recursively trying every change point."""

    @cache
    def min_cost_from(start: int) -> float:
        if start == len(days):
            return 0.0
        ends = range(start + min_days, len(days) + 1)
        segments = ((np.concatenate(days[start:end]), end) for end in ends)
        costs = (
            values.var() * len(values) + penalty + min_cost_from(end)
            for values, end in segments
        )
        return min(costs, default=np.inf)

    return min_cost_from(0)
