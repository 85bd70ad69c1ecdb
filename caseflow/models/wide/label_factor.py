"""Sparse, rank-revealing LDL^T factorisation of the labels' Gram matrix, with a shift subtracted from its diagonal.

Labels that never co-occur, such as a whole one-hot block, are eliminated together via their Schur complement. This
eliminates nested attributes from finest to coarsest, with no fill-in. A label that is the sum of finer ones ends up
with a zero pivot, or a negative one under a shift, so the pivots give the nullity (Haynsworth, 1968). Labels that
can't be eliminated cheaply are grouped into connected components, called *cores*.
"""

from dataclasses import dataclass

import numpy as np

from caseflow.models.wide.cores import (
    SchurCoreSolver,
    DenseCoreSolver,
    IterativeCoreSolver,
    safe_reciprocals,
)
from caseflow.models.wide.entries import CooMatrix
from caseflow.models.wide.label_graph import Budget, LabelGraph

# Maximum number of neighbour pairs linked by one elimination block, and maximum total entries across all dense cores.
_BLOCK_PAIRS, _DENSE_ENTRIES = 2**21, 2**24
# Eliminating a label of at most this degree adds no more links than it removes.
_LOW_DEGREE_THRESHOLD = 3
# A bipartite core is solved directly unless the shift reduces a pivot below this fraction of its sum of squares.
_MIN_PIVOT = 1e-6


@dataclass(frozen=True)
class _EliminationBlock:
    """Labels eliminated together. ``multipliers`` has one row per label and one column per neighbour."""

    labels: np.ndarray
    inverse_pivots: np.ndarray
    neighbours: np.ndarray
    multipliers: CooMatrix


class LabelFactor:
    """Factorisation of the labels selected by ``keep``. Vectors have one entry per label; unselected ones count as 0.

    Attributes:
        is_direct: Whether every core uses a direct solver instead of conjugate gradients.
    """

    def __init__(
        self, graph: LabelGraph, keep: np.ndarray, shift: float, budget: Budget
    ) -> None:
        self._null_pivots, self.is_direct = 0, True
        self._size = len(keep)
        self._keep = keep
        self._budget = budget
        self._graph = graph
        self._blocks: list[_EliminationBlock] = []
        self._cores: list[
            tuple[
                np.ndarray,
                CooMatrix,
                DenseCoreSolver | SchurCoreSolver | IterativeCoreSolver,
            ]
        ] = []
        rounding_error = 16 * np.finfo(float).eps * graph.diagonal[keep].sum()
        self._negligible = (
            min(rounding_error, 1e-6 * shift) if shift else rounding_error
        )

        links = graph.links[keep[graph.links.rows] & keep[graph.links.columns]]
        pivots = graph.diagonal - shift
        remaining = keep.copy()
        max_links = 2 * len(links) + budget.spare_links
        tiebreakers = np.random.default_rng(0).random(self._size)
        while True:
            degrees = np.bincount(
                np.append(links.rows, links.columns), minlength=self._size
            )
            is_cheap = degrees <= (
                budget.pivot_links if len(links) <= max_links else _LOW_DEGREE_THRESHOLD
            )
            # Without a shift, a zero pivot implies that its links are zero too. With one it doesn't, so defer the pivot.
            is_stable = (
                (np.abs(pivots) > self._negligible) | (degrees == 0) | (shift == 0)
            )
            selected = _select_independent_set(
                remaining & is_cheap & is_stable & (graph.remote_weights == 0),
                links,
                degrees + tiebreakers,
            )
            selected &= np.cumsum(selected * degrees**2) <= _BLOCK_PAIRS
            if not selected.any():
                break
            links, pivots = self._take_out(selected, links, pivots)
            remaining &= ~selected
        self._solve_cores(graph, remaining, links, pivots)

    @property
    def nullity(self) -> int:
        """The number of eigenvalues of the selected labels' Gram matrix that are at most the shift."""
        return self._null_pivots + sum(solver.nullity for _, _, solver in self._cores)

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve the system for each column of ``rhs``, using a generalised inverse if it is singular."""
        vectors = rhs * self._keep[:, None]
        for block in self._blocks:
            if len(block.neighbours):
                forward_update = block.multipliers.transposed.times(
                    vectors[block.labels], len(block.neighbours)
                )
                vectors[block.neighbours] -= forward_update
        for labels, _, solver in self._cores:
            vectors[labels] = solver.solve(vectors[labels])
        for block in reversed(self._blocks):
            backward_update = block.multipliers.times(
                vectors[block.neighbours], len(block.labels)
            )
            vectors[block.labels] = (
                vectors[block.labels] * block.inverse_pivots[:, None] - backward_update
            )
        return vectors

    def inverse_diagonal(self, exact: bool = True) -> np.ndarray:
        """Compute the diagonal of the inverse by selected inversion (Takahashi, Fagan and Chen, 1973).

        This needs only the entries of the inverse within the factor's sparsity pattern. If ``exact`` is false and the
        factorisation isn't direct, return a lower bound that needs no solves.
        """
        diagonal = np.zeros(self._size)
        off_diagonal = CooMatrix(*np.zeros((2, 0), int), np.zeros(0))
        for labels, links, solver in self._cores:
            local_indices = np.arange(len(labels))
            core_inverse = solver.inverse_at(
                np.append(local_indices, links.rows),
                np.append(local_indices, links.columns),
                exact,
            )
            diagonal[labels] = core_inverse[: len(local_indices)]
            off_diagonal += CooMatrix(
                labels[links.rows],
                labels[links.columns],
                core_inverse[len(local_indices) :],
            )
        for block in reversed(self._blocks):
            multipliers = block.multipliers
            neighbours = block.neighbours[block.multipliers.columns]
            first, second = multipliers.pairs()
            pair_inverse = diagonal[neighbours[first]]
            is_distinct = first != second
            pair_inverse[is_distinct] = self._look_up(
                off_diagonal,
                neighbours[first[is_distinct]],
                neighbours[second[is_distinct]],
            )
            link_inverse = -np.bincount(
                first, pair_inverse * multipliers.values[second], len(multipliers)
            )
            correction = np.bincount(
                multipliers.rows, multipliers.values * link_inverse, len(block.labels)
            )
            diagonal[block.labels] = block.inverse_pivots - correction
            off_diagonal += CooMatrix(
                block.labels[multipliers.rows], neighbours, link_inverse
            )
        return diagonal

    def unlinked_inverse(self) -> np.ndarray:
        """Return the reciprocal sums of squares for a large independent set of the selected labels, and 0 elsewhere."""
        graph, keep = self._graph, self._keep
        if graph.crossing:
            independent = keep & ~np.isin(np.arange(self._size), graph.crossing.centres)
        else:
            degrees = np.bincount(
                np.append(graph.links.rows, graph.links.columns), minlength=self._size
            )
            independent = _select_independent_set(
                keep & (graph.remote_weights == 0), graph.links, degrees
            )
        return safe_reciprocals(graph.diagonal * independent, 0.0)

    def _look_up(
        self, entries: CooMatrix, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        def to_symmetric_keys(i: np.ndarray, j: np.ndarray) -> np.ndarray:
            return np.minimum(i, j) * self._size + np.maximum(i, j)

        keys = to_symmetric_keys(entries.rows, entries.columns)
        order = np.argsort(keys)
        return entries.values[
            order[np.searchsorted(keys[order], to_symmetric_keys(rows, columns))]
        ]

    def _take_out(
        self, selected: np.ndarray, links: CooMatrix, pivots: np.ndarray
    ) -> tuple[CooMatrix, np.ndarray]:
        """Eliminate the selected labels as one block, and return the links and pivots of the Schur complement."""
        incident = (
            links[selected[links.rows]] + links[selected[links.columns]].transposed
        )
        incident = incident[np.argsort(incident.rows, kind="stable")]
        labels = np.flatnonzero(selected)
        inverse_pivots = safe_reciprocals(pivots[labels], self._negligible)
        rows = np.searchsorted(labels, incident.rows)
        multipliers = incident.values * inverse_pivots[rows]
        neighbours, columns = np.unique(incident.columns, return_inverse=True)
        self._blocks.append(
            _EliminationBlock(
                labels,
                inverse_pivots,
                neighbours,
                CooMatrix(rows, columns, multipliers),
            )
        )
        self._null_pivots += int(np.count_nonzero(pivots[labels] <= self._negligible))

        first, second = incident.pairs()
        fill_in = CooMatrix(
            incident.columns[first],
            incident.columns[second],
            -multipliers[first] * incident.values[second],
        )
        schur_links = (
            links[~selected[links.rows] & ~selected[links.columns]]
            + fill_in[fill_in.rows < fill_in.columns]
        )
        return schur_links.summed(self._size), pivots - np.bincount(
            incident.columns, multipliers * incident.values, self._size
        )

    def _solve_cores(
        self,
        graph: LabelGraph,
        remaining: np.ndarray,
        links: CooMatrix,
        pivots: np.ndarray,
    ) -> None:
        """Build a dense solver for each small component of the remaining graph, and one shared solver for the others."""
        components = _connected_components(links, self._size)
        sizes = np.bincount(components[remaining], minlength=self._size)
        sizes[components[graph.remote_weights > 0]] = 0
        sizes[sizes > self._budget.dense_core] = 0
        is_dense = (sizes > 0) & (np.cumsum(sizes**2) <= _DENSE_ENTRIES)
        core_ids = np.where(is_dense[components], components, -1)
        local_indices = np.zeros(self._size, int)
        members = np.flatnonzero(remaining)
        members = members[np.argsort(core_ids[members], kind="stable")]
        links = links[np.argsort(core_ids[links.rows])]
        unique_ids, starts = np.unique(core_ids[members], return_index=True)
        link_bounds = np.searchsorted(
            core_ids[links.rows], [unique_ids, unique_ids + 1]
        ).T
        for core_id, labels, bounds in zip(
            unique_ids, np.split(members, starts[1:]), link_bounds, strict=False
        ):
            local_indices[labels] = np.arange(len(labels))
            core_links = links[slice(*bounds)].renumbered(local_indices)
            sums_of_squares = graph.diagonal[labels]
            if (
                core_id < 0
                and graph.crossing
                and (np.abs(pivots[labels]) > _MIN_PIVOT * sums_of_squares).all()
            ):
                crossing = graph.crossing.among(remaining, self._budget.crossing_links)
                solver = SchurCoreSolver(
                    crossing, labels, pivots[labels], sums_of_squares
                )
            elif core_id < 0:
                solver, self.is_direct = (
                    _build_iterative_solver(
                        graph,
                        labels,
                        core_links + core_links.transposed,
                        pivots[labels],
                    ),
                    False,
                )
            else:
                matrix = np.diag(pivots[labels])
                matrix[core_links.rows, core_links.columns] = matrix[
                    core_links.columns, core_links.rows
                ] = core_links.values
                solver = DenseCoreSolver(matrix, graph.diagonal[labels])
            self._cores.append((labels, core_links, solver))


def _select_independent_set(
    candidates: np.ndarray, links: CooMatrix, costs: np.ndarray
) -> np.ndarray:
    """Return a mask of the candidates that cost less than all of their neighbouring candidates."""
    conflicts = links[candidates[links.rows] & candidates[links.columns]]
    selected = candidates.copy()
    selected[
        np.where(
            costs[conflicts.rows] > costs[conflicts.columns],
            conflicts.rows,
            conflicts.columns,
        )
    ] = False
    return selected


def _connected_components(links: CooMatrix, size: int) -> np.ndarray:
    """Return, for each label, the smallest label index in its connected component."""
    roots = np.arange(size)
    while (roots[links.rows] != roots[links.columns]).any():
        endpoint_roots = roots[links.rows], roots[links.columns]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _build_iterative_solver(
    graph: LabelGraph, labels: np.ndarray, links: CooMatrix, pivots: np.ndarray
) -> IterativeCoreSolver:
    def matvec(vectors: np.ndarray) -> np.ndarray:
        product = pivots[:, None] * vectors + links.times(vectors, len(labels))
        if graph.remote_weights[labels].any():
            padded = np.zeros((len(graph.diagonal), vectors.shape[1]), order="F")
            padded[labels] = vectors
            product += graph.multiply_remote(padded)[labels]
        return product

    upper_bound = (
        np.abs(pivots)
        + np.bincount(links.rows, np.abs(links.values), len(labels))
        + graph.remote_weights[labels]
    )
    return IterativeCoreSolver(matvec, graph.diagonal[labels], upper_bound)
