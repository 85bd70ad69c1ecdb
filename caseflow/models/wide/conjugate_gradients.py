"""Preconditioned conjugate gradients (Hestenes and Stiefel, 1952), for a matrix known only by its products."""

from collections.abc import Callable

import numpy as np

from caseflow.models.passes import SolverError

# Multiplies a symmetric matrix by the columns of an array. Each call may require a full pass over the data.
LinearOperator = Callable[[np.ndarray], np.ndarray]

_MAX_MATVECS = 100_000


class NonPositiveCurvatureError(SolverError):
    """Raised when the curvature of the matrix along ``direction`` is negative or too close to zero."""

    def __init__(self, direction: np.ndarray) -> None:
        super().__init__("conjugate gradients met a direction without curvature")
        self.direction = direction


def conjugate_gradients(
    matvec: LinearOperator,
    rhs: np.ndarray,
    preconditioner: LinearOperator,
    tolerance: float,
    min_curvature: float = 0.0,
) -> tuple[np.ndarray, int]:
    """Solve for each column of ``rhs``, returning the solution and the number of matvecs, which all columns share.

    A column has converged once its relative residual, in the preconditioned norm, is at most ``tolerance``. The solve
    fails if a search direction has at most ``min_curvature`` times the curvature implied by the preconditioner.
    """
    solution = np.zeros(rhs.shape, order="F")
    residual = np.array(rhs, float, order="F")
    direction = preconditioner(residual)
    residual_sq = direction_sq = np.einsum("ij,ij->j", residual, direction)
    threshold = tolerance**2 * residual_sq
    active = np.arange(rhs.shape[1])
    for n_matvecs in range(_MAX_MATVECS):
        if not (unconverged := residual_sq > threshold[active]).all():
            active = active[unconverged]
            residual_sq = residual_sq[unconverged]
            direction_sq = direction_sq[unconverged]
            residual = residual[:, unconverged]
            direction = direction[:, unconverged]
        if not len(active):
            return solution, n_matvecs
        product = matvec(direction)
        curvature = np.einsum("ij,ij->j", direction, product)
        if (curvature <= min_curvature * direction_sq).any():
            raise NonPositiveCurvatureError(
                direction[:, np.argmin(curvature / direction_sq)]
            )
        solution[:, active] += direction * (residual_sq / curvature)
        residual -= product * (residual_sq / curvature)
        preconditioned = preconditioner(residual)
        beta = np.einsum("ij,ij->j", residual, preconditioned) / residual_sq
        residual_sq = residual_sq * beta
        direction = preconditioned + direction * beta
        direction_sq = residual_sq + direction_sq * beta**2
    raise SolverError(
        f"conjugate gradients haven't converged after {_MAX_MATVECS} products"
    )
