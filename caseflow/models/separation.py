"""Detect complete or quasi-complete separation of two classes by linear programming (Konis, 2007).

Negate the rows of one class. By Stiemke's lemma, either some direction has a non-negative dot product with every row,
and so separates the classes, or the rows sum to zero under positive weights. The latter is a linear programme: express
the negated row mean as a non-negative combination of rows. It has one column per row, but the simplex method only needs
the violating rows, whose dot product with its current direction is negative. Each pass therefore fetches the rows with
the largest violations (column generation), until the programme is solved or no violations remain.

Only a row's direction matters, so all rows are normalized to unit length and outliers carry no extra weight.
"""

from dataclasses import dataclass, replace

import numpy as np

from caseflow.models.passes import Solver, SolverError
from caseflow.models.summary import MatrixSummary
from caseflow.models.triangles import normalize_columns

# Maximum number of rows fetched per pass for one separation test.
MAX_FETCHED_ROWS = 1024

# Smaller cosines between a row and a direction are treated as rounding error.
_VIOLATION_TOLERANCE = 1e-11
# Bin width (in powers of two) and bin count of the magnitude histogram, which covers the full range of doubles.
_BIN_DIGITS, _BINS = 4, 540
_MAX_PASSES, _MAX_PIVOTS = 1000, 100_000


@dataclass(frozen=True)
class _RowsTrial:
    """Base trial over a group's rows: ``columns`` of a dense block, shifted by ``origins`` and scaled by ``units``."""

    columns: list[int]
    target: int
    group: int
    origins: np.ndarray
    units: np.ndarray | float = 1.0

    def directions(self, block: np.ndarray) -> np.ndarray:
        """Return the rows normalized to unit length, negated where the target is 0."""
        scaled = (block[:, self.columns] - self.origins) / self.units
        return normalize_columns(scaled.T).T * (2 * block[:, [self.target]] - 1)


class _MagnitudeHistogramTrial(_RowsTrial):
    def measure(self, block: np.ndarray) -> np.ndarray:
        """Count each column's non-zero values by magnitude."""
        values = block[:, self.columns] - self.origins
        bins = (
            np.frexp(values)[1] // _BIN_DIGITS
            + _BINS // 2
            + _BINS * np.arange(len(self.columns))
        )
        return np.bincount(
            bins[values != 0], minlength=_BINS * len(self.columns)
        ).astype(float)


class _RowSumTrial(_RowsTrial):
    def measure(self, block: np.ndarray) -> np.ndarray:
        """Sum the signed, normalized rows."""
        return self.directions(block).sum(axis=0)


@dataclass(frozen=True)
class ViolatingRowsTrial(_RowsTrial):
    """A non-additive trial that selects the distinct rows with the largest violations for a unit ``direction``."""

    direction: np.ndarray | None = None

    def measure(self, block: np.ndarray) -> np.ndarray:
        """Return the top violating rows of a dense block."""
        return self.worst(self.directions(block))

    def worst(self, rows: np.ndarray) -> np.ndarray:
        """Return the top distinct violating rows among candidates that are already signed and normalized."""
        rows = rows[rows @ self.direction < -_VIOLATION_TOLERANCE]
        rows = rows[
            np.unique(
                rows @ np.random.default_rng(0).random(rows.shape[1]), return_index=True
            )[1]
        ]
        return rows[np.argsort(rows @ self.direction)[:MAX_FETCHED_ROWS]]


def check_class_overlap(
    summary: MatrixSummary, columns: list[int], target: int, group: int = 0
) -> Solver[bool]:
    """Return whether no direction separates the binary ``target``. ``columns`` must have full rank, intercept first."""
    # Because the intercept is included, the other columns can be shifted to remove large offsets.
    origins = np.append(0, np.clip(0, summary.low, summary.high)[columns[1:]])
    (counts,) = yield [_MagnitudeHistogramTrial(columns, target, group, origins)]
    cumulative_counts = counts.reshape(len(columns), _BINS).cumsum(axis=1)
    median_bins = (
        np.argmax(2 * cumulative_counts >= cumulative_counts[:, -1:], axis=1)
        - _BINS // 2
    )
    scales = np.ldexp(1.0, (median_bins * _BIN_DIGITS).clip(-1000, 1000))
    (row_sum,) = yield [_RowSumTrial(columns, target, group, origins, scales)]

    simplex = _PhaseOneSimplex(-row_sum / summary.n_rows)
    violation_trial = ViolatingRowsTrial(columns, target, group, origins, scales)
    for _ in range(_MAX_PASSES):
        if simplex.direction is None:
            return True
        (violating_rows,) = yield [
            replace(violation_trial, direction=simplex.direction)
        ]
        if not len(violating_rows):
            return False
        simplex.add(violating_rows)
    raise SolverError(f"no verdict on separation after {_MAX_PASSES} passes")


class _PhaseOneSimplex:
    """Phase one of the simplex method, for expressing ``rhs`` as a non-negative combination of rows.

    The initial basis has one artificial column per coordinate. While any remains, ``direction`` is the dual solution,
    which none of the rows added so far violates. Once none remains, the problem is feasible and ``direction`` is None.
    """

    def __init__(self, rhs: np.ndarray) -> None:
        self._goal = rhs
        self._rows = np.zeros((0, len(rhs)))
        self._basis = np.diag(np.where(rhs < 0, -1.0, 1.0))
        self._members = np.arange(-len(rhs), 0)
        self.direction = self._dual()

    def add(self, rows: np.ndarray) -> None:
        """Add candidate rows and pivot until no violations remain."""
        self._rows, is_degenerate = np.vstack([self._rows, rows]), False
        for _ in range(_MAX_PIVOTS):
            if (
                self.direction is None
                or (reduced_costs := self._rows @ self.direction).min()
                >= -_VIOLATION_TOLERANCE / 2
            ):
                return
            # After a degenerate pivot, use Bland's rule (take the first eligible candidate) to prevent cycling.
            entering = (
                np.argmax(reduced_costs < -_VIOLATION_TOLERANCE / 2)
                if is_degenerate
                else np.argmin(reduced_costs)
            )
            basic_values, pivot_column = np.linalg.solve(
                self._basis, np.column_stack([self._goal, self._rows[entering]])
            ).T
            leaving_candidates = np.flatnonzero(
                pivot_column > _VIOLATION_TOLERANCE * pivot_column.max()
            )
            ratios = (
                basic_values[leaving_candidates].clip(min=0)
                / pivot_column[leaving_candidates]
            )
            leaving = min(
                leaving_candidates[ratios <= ratios.min()],
                key=self._members.__getitem__,
            )
            self._basis[:, leaving], self._members[leaving] = (
                self._rows[entering],
                entering,
            )
            self.direction, is_degenerate = (
                self._dual(),
                ratios.min() <= np.finfo(float).eps,
            )
        raise SolverError(
            f"the test for separation hasn't ended after {_MAX_PIVOTS} pivots"
        )

    def _dual(self) -> np.ndarray | None:
        is_artificial = self._members < 0
        if not is_artificial.any():
            return None
        direction = np.linalg.solve(self._basis.T, -1.0 * is_artificial)
        return direction / np.linalg.norm(direction)
