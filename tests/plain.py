"""Brute-force reference implementations of the library's logic in pure Python."""

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable

from tests.building import Tier


def group_by_key(pairs: Iterable[tuple[Hashable, object]]) -> dict[Hashable, list]:
    """Group (key, value) pairs into a list of values per key."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def quantile(values: Iterable[float | None], fraction: float) -> float | None:
    """Return the ceil(fraction * n)-th smallest of the n non-null values, sorting NaN last."""
    sorted_values = sorted(
        (x for x in values if x is not None), key=lambda x: (math.isnan(x), x)
    )
    return (
        sorted_values[math.ceil(fraction * len(sorted_values)) - 1]
        if sorted_values
        else None
    )


def price_at(tiers: list[Tier], quantity: int) -> float:
    """Return the price of the highest applicable tier (the last on ties), or -1.0 if none applies."""
    filled_tiers = [
        (min_quantity or 0, price or 0.0)
        for min_quantity, price in (tier or (0, 0.0) for tier in tiers)
    ]
    applicable_tiers = sorted(
        (tier for tier in filled_tiers if tier[0] <= quantity), key=lambda tier: tier[0]
    )
    return applicable_tiers[-1][1] if applicable_tiers else -1.0


def effective_tiers(tiers: list[Tier]) -> list[Tier]:
    """Return the last tier for each positive quantity, if its price is positive and finite."""
    price_by_quantity = dict(tier for tier in tiers if tier and (tier[0] or 0) > 0)
    return sorted(
        tier for tier in price_by_quantity.items() if 0 < (tier[1] or 0) < math.inf
    )


def final_bounds(values: list[float]) -> tuple[float, float]:
    """Return the default outlier bounds for a group of finite values."""
    if len(values) == 1:
        return -math.inf, math.inf
    median = quantile(values, 0.5)
    iqr = quantile(values, 0.75) - quantile(values, 0.25)
    return min(median - 5 * iqr, 0.1 * median), max(median + 5 * iqr, 10 * median)


def compute_trimmed_stats(values: list[float]) -> tuple:
    """Trim outliers iteratively and return (input count, retained count, passes, min, median, max)."""
    remaining, n_passes = values, 0
    while True:
        lower, upper = final_bounds(remaining)
        inliers = [value for value in remaining if lower <= value <= upper]
        if len(inliers) == len(remaining):
            return (
                len(values),
                len(remaining),
                n_passes,
                min(remaining),
                quantile(remaining, 0.5),
                max(remaining),
            )
        remaining, n_passes = inliers, n_passes + 1


def shortest_path_lengths(
    edges: Iterable[tuple], source: Hashable
) -> dict[Hashable, int]:
    """Return the minimum hop count from ``source`` to each reachable node in an undirected graph."""
    adjacency = group_by_key(pair for a, b in edges for pair in ((a, b), (b, a)))
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in adjacency.get(node, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances
