"""Shortest paths in a layered lattice with integer costs, using the auction algorithm (Bertsekas, 1991).

Each node has a price that never exceeds the cost of an outgoing arc plus the price at that arc's head. The algorithm
maintains a single path from the source. If the price of its last node can be raised, it is raised and the path
contracts; otherwise the path extends along the best arc. Once the path reaches the target, the source's price is the
minimum cost, and the shortest paths are exactly those whose arcs are all *tight*, meaning that the arc's cost equals
the price difference between its endpoints.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

#: Price increases contract the path back toward its source, which takes quadratic time. Long lattices are therefore
#: solved backward in segments of this many layers, using each segment's converged prices as the next one's end prices.
_SEGMENT_LAYERS = 8


class Arc(NamedTuple):
    """A directed edge from a state to the state ``head`` in the next layer."""

    head: int
    cost: int
    label: str = ""


#: The outgoing arcs of each state in one layer, in tie-breaking order. All layers have the same states.
Step = Sequence[Sequence[Arc]]
Prices = list[list[float]]


def run_auction(steps: Sequence[Step], target: int) -> Prices:
    """Return converged prices by layer and state. First-layer prices are the minimum costs to reach ``target``."""
    states = range(len(steps[0]))
    prices = [[]] * len(steps) + [
        [0 if state == target else math.inf for state in states]
    ]
    for end in range(len(steps), 0, -_SEGMENT_LAYERS):
        start = max(end - _SEGMENT_LAYERS, 0)
        prices[start:end] = [
            [min(prices[end])] * len(states) for _ in range(start, end)
        ]
        for source in states:
            _run_bidding(steps, prices, start, source, end)
    return prices


def trace(steps: Sequence[Step], prices: Prices, source: int) -> list[int]:
    """Return the arc indices of the first path of tight arcs from ``source`` to the target, in tie-breaking order."""
    arc_indices = []
    states = [source]
    dead_ends = set()
    while (layer := len(arc_indices)) < len(steps):
        for arc_index, arc in enumerate(steps[layer][states[-1]]):
            is_tight = (
                prices[layer][states[-1]] == arc.cost + prices[layer + 1][arc.head]
            )
            if is_tight and (layer + 1, arc.head) not in dead_ends:
                arc_indices.append(arc_index)
                states.append(arc.head)
                break
        else:
            dead_ends.add((layer, states.pop()))
            arc_indices.pop()
    return arc_indices


def find_shortest_path(steps: Sequence[Step], source: int, target: int) -> list[Arc]:
    """Return the shortest path from ``source`` to ``target``, breaking ties by arc order. A path must exist."""
    path, state = [], source
    for step, arc_index in zip(
        steps, trace(steps, run_auction(steps, target), source), strict=True
    ):
        path.append(step[state][arc_index])
        state = path[-1].head
    return path


def condense_steps(steps: Sequence[Step]) -> Step:
    """Collapse several steps into one whose arcs have the costs and order of the ``find_shortest_path`` results."""
    paths_by_source = [[] for _ in steps[0]]
    for target in range(len(paths_by_source)):
        prices = run_auction(steps, target)
        for source, cost in enumerate(prices[0]):
            if cost < math.inf:
                paths_by_source[source].append(
                    (trace(steps, prices, source), Arc(target, cost))
                )
    return [[arc for _, arc in sorted(paths)] for paths in paths_by_source]


def _run_bidding(
    steps: Sequence[Step], prices: Prices, start: int, source: int, end: int
) -> None:
    """Extend and contract a path from ``source`` until it reaches layer ``end`` or that layer proves unreachable."""
    path = [source]
    while (layer := start + len(path) - 1) < end and prices[start][source] < math.inf:
        next_prices = prices[layer + 1]
        bids = [
            (cost + next_prices[head], head) for head, cost, _ in steps[layer][path[-1]]
        ]
        best_price, head = min(bids, default=(math.inf, None))
        if prices[layer][path[-1]] == best_price:
            path.append(head)
        else:
            prices[layer][path[-1]] = best_price
            if layer > start:
                path.pop()
