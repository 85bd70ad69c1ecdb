"""Compute the extreme singular values of a wide design from matrix-vector products with X^T X and its inverse.

Lanczos iteration converges quickly to the largest eigenvalue, so the smallest is computed from the largest eigenvalue
of the inverse. Thick restarts (Wu and Simon, 2000) limit the basis to a few dozen vectors.
"""

import math
from collections.abc import Sequence

import numpy as np

from caseflow.models.passes import SolverError
from caseflow.models.wide.conjugate_gradients import LinearOperator
from caseflow.models.wide.design import BorderedFactor
from caseflow.models.wide.least_squares import compute_covariance

_MOST_VECTORS = 32
_KEPT_VECTORS = 8
_MAX_PRODUCTS = 10_000
# Convergence threshold for the relative residual. It bounds the eigenvalue error, which is usually close to its square.
_TOLERANCE = 1e-7


def condition_number(factor: BorderedFactor, columns: Sequence[int]) -> float:
    """Return the ratio of the columns' largest to smallest singular value, or infinity if they are linearly dependent."""
    inverse = compute_covariance(factor, columns)
    if inverse is None:
        return math.inf
    operators = factor.gram_of(columns), inverse.solve
    return math.sqrt(
        math.prod(largest_eigenvalue(matvec, len(columns)) for matvec in operators)
    )


def largest_eigenvalue(matvec: LinearOperator, size: int) -> float:
    """Return the largest eigenvalue of a positive semi-definite matrix, using only matrix-vector products."""
    basis = products = np.empty((0, size))
    direction = np.random.default_rng(0).normal(size=size)
    for _ in range(_MAX_PRODUCTS):
        direction -= basis @ direction @ basis
        direction /= np.linalg.norm(direction)
        basis = np.vstack([basis, direction])
        products = np.vstack([products, matvec(direction[:, None]).T])
        eigenvalues, eigenvectors = np.linalg.eigh(basis @ products.T)
        direction = eigenvectors[:, -1] @ products
        direction -= basis @ direction @ basis
        if np.linalg.norm(direction) <= _TOLERANCE * eigenvalues[-1]:
            return eigenvalues[-1]
        if len(basis) == _MOST_VECTORS:
            top_eigenvectors = eigenvectors[:, -_KEPT_VECTORS:].T
            basis = top_eigenvectors @ basis
            products = top_eigenvectors @ products
    raise SolverError(
        f"the largest eigenvalue hasn't settled after {_MAX_PRODUCTS} products"
    )
