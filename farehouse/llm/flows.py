"""Source mixture allocation: compute per-source targets and fill them with a min-cost flow.

Operates on totals per source and per membership pattern, never on individual documents.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
SourcePattern = tuple[Source, ...]

# Number of increments in the per-word cost during each pass over a pattern.
COST_STEPS = 8


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_repeats: int,
) -> dict[Source, Fraction]:
    """Split ``total`` by weight, capping each source at ``max_repeats`` times its size and redistributing the excess."""
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    words_left = Fraction(total)
    weight_left = sum(positive_weights.values())
    # Process sources in the order they reach their caps, so a single pass is enough.
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        targets[source] = min(
            words_left * positive_weights[source] / weight_left,
            Fraction(max_repeats * sizes[source]),
        )
        words_left -= targets[source]
        weight_left -= positive_weights[source]
    return targets


def min_cost_max_flow(
    sizes: Mapping[SourcePattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[Source, Counter[SourcePattern]]:
    """Compute how many words each source takes from each pattern, as a min-cost max-flow.

    A pattern can supply its words up to ``max_repeats`` times to any of its sources, and the per-word cost
    increases with the pattern's usage. Only these supply edges have a cost, so the successive shortest path
    algorithm reduces to enabling them in cost order and augmenting along any path until none remains.
    """
    flow: dict[Source, Counter[SourcePattern]] = {
        source: Counter() for source in quotas
    }
    demand, supplied = dict(quotas), Counter()
    active_patterns = list(sizes)
    for step in range(1, max_repeats * COST_STEPS + 1):
        capacities = {
            pattern: sizes[pattern] * step // COST_STEPS for pattern in active_patterns
        }
        for pattern, capacity in capacities.items():
            while supplied[pattern] < capacity and (
                amount := _augment(flow, demand, pattern, capacity - supplied[pattern])
            ):
                supplied[pattern] += amount
        # A pattern with no augmenting path to an unfilled quota now will never have one.
        active_patterns = [
            pattern
            for pattern, capacity in capacities.items()
            if supplied[pattern] == capacity
        ]
    return flow


def _augment(
    flow: dict[Source, Counter[SourcePattern]],
    demand: dict[Source, int],
    start: SourcePattern,
    amount: int,
) -> int:
    """Push up to ``amount`` words to an unfilled quota, rerouting other patterns' flow, and return the amount pushed."""
    # A path lists the edges whose flow increases (+1) or decreases (-1).
    queue = deque((source, [(source, start, 1)]) for source in start)
    visited = set(start)
    while queue:
        source, path = queue.popleft()
        if demand[source]:
            amount = min(
                amount,
                demand[source],
                *(flow[target][pattern] for target, pattern, sign in path if sign < 0),
            )
            for target, pattern, sign in path:
                flow[target][pattern] += sign * amount
            demand[source] -= amount
            return amount
        for pattern in +flow[source]:
            unvisited = [other for other in pattern if other not in visited]
            visited.update(unvisited)
            queue.extend(
                (other, [*path, (source, pattern, -1), (other, pattern, 1)])
                for other in unvisited
            )
    return 0
