"""Solvers for cores: groups of labels that are too densely connected for sparse elimination.

Core matrices are symmetric, but may be singular or indefinite. ``nullity`` counts the non-positive eigenvalues, and
solves ignore the null space.
"""

import numpy as np

from caseflow.models.wide.conjugate_gradients import (
    NonPositiveCurvatureError,
    LinearOperator,
    conjugate_gradients,
)
from caseflow.models.wide.crossing import BipartiteLinks
from caseflow.models.wide.entries import split_into_blocks, unit_vectors

_SOLVER_TOLERANCE = 1e-13
# Curvature thresholds, relative to the labels' sums of squares. A direction gets a rank-one update below the first,
# and is treated as having zero curvature below the second.
_FLAT, _ZERO = 1e-7, 1e-10


def safe_reciprocals(values: np.ndarray, tolerance: float) -> np.ndarray:
    """Return the reciprocal of each value, or 0 for values within ``tolerance`` of zero."""
    return np.divide(
        1, values, out=np.zeros(len(values)), where=np.abs(values) > tolerance
    )


class DenseCoreSolver:
    """Inverts a small matrix by eigendecomposition, after scaling it by the labels' ``sums_of_squares``."""

    def __init__(self, matrix: np.ndarray, sums_of_squares: np.ndarray) -> None:
        scale = sums_of_squares**-0.5
        eigenvalues, eigenvectors = np.linalg.eigh(matrix * np.outer(scale, scale))
        tolerance = 64 * np.finfo(float).eps * len(eigenvalues)
        eigenvectors = eigenvectors * scale[:, None]
        self.nullity = int(np.count_nonzero(eigenvalues <= tolerance))
        self._inverse = (
            eigenvectors * safe_reciprocals(eigenvalues, tolerance) @ eigenvectors.T
        )

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve the system for each column of ``rhs``."""
        return self._inverse @ rhs

    def inverse_at(
        self, rows: np.ndarray, columns: np.ndarray, exact: bool
    ) -> np.ndarray:
        """Return the requested entries of the inverse, which are always exact."""
        return self._inverse[rows, columns]


class SchurCoreSolver:
    """Solves for a subset of the labels in a bipartite graph by eliminating its leaves, giving a dense Schur complement.

    Args:
        crossing: The links between leaves and centres.
        labels: The indices of the labels to solve for.
        pivots: Their diagonal entries, which must be non-zero.
        sums_of_squares: Their sums of squares.
    """

    def __init__(
        self,
        crossing: BipartiteLinks,
        labels: np.ndarray,
        pivots: np.ndarray,
        sums_of_squares: np.ndarray,
    ) -> None:
        self._crossing, self._labels = crossing, labels
        is_centre = np.isin(labels, crossing.centres)
        self._weights = np.zeros(len(crossing.degrees))
        self._weights[labels[~is_centre]] = 1 / pivots[~is_centre]
        centre_ix = np.ix_(*[np.searchsorted(crossing.centres, labels[is_centre])] * 2)
        complement = (
            np.diag(pivots[is_centre])
            + (crossing.between - crossing.weighted_products(self._weights))[centre_ix]
        )
        solver = DenseCoreSolver(complement, sums_of_squares[is_centre])
        self._inverse = np.zeros(crossing.between.shape)
        self._inverse[centre_ix] = solver.solve(np.eye(len(complement)))
        self.nullity = solver.nullity + int(np.count_nonzero(self._weights < 0))

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve the system for each column of ``rhs``."""
        crossing = self._crossing
        weights = self._weights[:, None]
        vectors = np.zeros((len(weights), rhs.shape[1]))
        vectors[self._labels] = rhs
        centre_solution = self._inverse @ (
            vectors[crossing.centres] - crossing.to_centres(weights * vectors)
        )
        vectors -= crossing.to_leaves(centre_solution)
        vectors *= weights
        vectors[crossing.centres] = centre_solution
        return vectors[self._labels]

    def inverse_at(
        self, rows: np.ndarray, columns: np.ndarray, exact: bool
    ) -> np.ndarray:
        """Return exact diagonal entries of the inverse. No others are needed, since no links are collected."""
        diagonal = self._weights + self._weights**2 * self._crossing.quadratic_forms(
            self._inverse
        )
        diagonal[self._crossing.centres] = np.diag(self._inverse)
        return diagonal[self._labels[rows]]


class IterativeCoreSolver:
    """A large matrix A, known by its products and solved by conjugate gradients.

    Those solve for a random vector only if the matrix is positive definite. Otherwise they run into a direction that
    is flat or falling, which is then *lifted*: K = A + UUᵀ gains a column of U. Once K is definite, A has as many
    eigenvalues that aren't positive as I - UᵀK⁻¹U, and Woodbury's identity gives its inverse.

    Args:
        multiply: Multiplies by A.
        sizes: The labels' sums of squares, which precondition it.
        ceiling: The diagonal of a diagonal matrix that is nowhere smaller than A.
    """

    def __init__(
        self,
        matvec: LinearOperator,
        sums_of_squares: np.ndarray,
        upper_bound: np.ndarray,
    ) -> None:
        self._multiply = matvec
        self._sizes = sums_of_squares[:, None]
        self._lifts = np.zeros((len(sums_of_squares), 0))
        self._ceiling, self._nullity = upper_bound, None

    @property
    def nullity(self) -> int:
        """The number of non-positive eigenvalues."""
        self._settle()
        return self._nullity

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve for each column of ``rhs``. Using an orthonormal basis preserves exact linear dependencies among them."""
        basis, r_factor = np.linalg.qr(rhs)
        for block in split_into_blocks(np.arange(basis.shape[1]), len(basis)):
            basis[:, block] = (
                self._find_lifts if self._nullity is None else self._solve_lifted
            )(basis[:, block])
        self._settle()
        return basis @ r_factor + self._directions * self._weights @ (
            self._directions.T @ rhs
        )

    def inverse_at(
        self, rows: np.ndarray, columns: np.ndarray, exact: bool
    ) -> np.ndarray:
        """Return the requested entries of the inverse, at the cost of one solve per column.

        If ``exact`` is false, skip those solves and return entries of a lower bound in the positive semidefinite order.
        """
        self._settle()
        if not exact:
            correction = (
                self._directions[rows] * self._directions[columns]
            ) @ self._weights
            return correction + (rows == columns) / self._ceiling[rows]
        entries = np.zeros(len(rows))
        size = len(self._sizes)
        for block in split_into_blocks(np.arange(size), size):
            in_block = (columns >= block[0]) & (columns <= block[-1])
            entries[in_block] = self.solve(unit_vectors(size, block))[
                rows[in_block], columns[in_block] - block[0]
            ]
        return entries

    def _settle(self) -> None:
        if self._nullity is None:
            self._find_lifts(np.zeros((len(self._sizes), 0)))

    def _find_lifts(self, rhs: np.ndarray) -> np.ndarray:
        """Add rank-one updates until K is positive definite, and solve K for ``rhs`` using the same matvecs."""
        rng = np.random.default_rng(0)
        norms = np.sqrt(self._sizes)
        while True:
            try:
                solutions = self._solve_lifted(
                    np.hstack([rhs, self._lifts, rng.normal(0, norms)]), _FLAT
                )
                break
            except NonPositiveCurvatureError as error:
                update = self._sizes[:, 0] * error.direction
                self._lifts = np.column_stack(
                    [self._lifts, update / np.sqrt(update @ error.direction)]
                )
        rhs_solution, update_solution = np.hsplit(solutions[:, :-1], [rhs.shape[1]])
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.eye(update_solution.shape[1]) - self._lifts.T @ update_solution
        )
        self._nullity = int(np.count_nonzero(eigenvalues <= _ZERO))
        self._directions, self._weights = (
            update_solution @ eigenvectors,
            safe_reciprocals(eigenvalues, _ZERO),
        )
        self._ceiling = (
            self._ceiling
            + self._sizes[:, 0]
            * np.linalg.svdvals(self._lifts / norms).max(initial=0) ** 2
        )
        return rhs_solution

    def _solve_lifted(self, rhs: np.ndarray, min_curvature: float = 0.0) -> np.ndarray:
        def matvec(vectors: np.ndarray) -> np.ndarray:
            return self._multiply(vectors) + self._lifts @ (self._lifts.T @ vectors)

        return conjugate_gradients(
            matvec,
            rhs,
            lambda vectors: vectors / self._sizes,
            _SOLVER_TOLERANCE,
            min_curvature,
        )[0]
