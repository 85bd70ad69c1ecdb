"""Unpenalised logistic regression by Newton's method, with detection of class separation.

Each step is one Spark pass that aggregates the log-likelihood, gradient and information matrix. These are computed in
a basis that is re-orthonormalised under the current row weights after every step, so outliers and zero-weight rows
cause no loss of precision. Separation is never inferred from hitting a limit. The classes are separated if a direction
is found that decreases no row's margin, and they overlap if the ascent converges to a maximum with enough curvature.
As soon as convergence slows, which happens with both separation and outliers, a linear programme runs in the same
passes to decide between the two.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode, row_number

from caseflow.features.matrix import FeatureMatrix, iter_dense_blocks
from caseflow.models.fits import LOGIT, Covariance, Fit, has_full_rank
from caseflow.models.passes import Solver, SolverError, race_solvers
from caseflow.models.separation import (
    MAX_FETCHED_ROWS,
    ViolatingRowsTrial,
    check_class_overlap,
)
from caseflow.models.summary import MatrixSummary, split_batches_by_group
from caseflow.models.triangles import column_norms, invert_triangular

_CONVERGENCE_TOLERANCE = 1e-9
_ROUNDING_TOLERANCE = 4 * np.finfo(float).eps

# Backtracking line search: a step is capped at this multiple of the estimate's norm, then halved until it achieves
# this fraction of the gain predicted by its slope (Armijo's rule).
_MAX_STEP_SIZE = 8
_SUFFICIENT_GAIN = 0.4

# Check for separation after this many steps, after this many consecutive steps that differ by less than this
# fraction, or at a maximum with less curvature than this.
_SEPARATION_CHECK_STEPS = 12
_CREEPING_STEPS, _ALIKE = 2, 0.15
_FLAT_CURVATURE_TOLERANCE = 1e-8

# Once a finite estimate is known to exist, a slowly converging ascent also tries these multiples of its step.
_STEP_MULTIPLIERS = tuple(2.0**power for power in range(1, 11))

# Safety limit, far above the number of passes needed to cross the whole range of doubles.
_MAX_PASSES = 5000


def likelihood_terms(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's log-likelihood, with its first and negated second derivative with respect to the margin."""
    log_p_correct = -np.logaddexp(0, -margins)
    log_p_incorrect = -np.logaddexp(0, margins)
    return (
        log_p_correct,
        np.exp(log_p_incorrect),
        np.exp(log_p_correct + log_p_incorrect),
    )


@dataclass(frozen=True)
class TrialPoint:
    """A point at which to evaluate the log-likelihood and its derivatives.

    Attributes:
        columns: The indices of the design columns in a dense block.
        target: The index of the target column in that block.
        point: The coefficients.
        basis: Its columns are the directions along which the gradient and information matrix are computed.
        escapes: Its columns are candidate separating directions, each scaled to change the margins by unit norm.
        group: The ID of the group whose rows are evaluated.
    """

    columns: list[int]
    target: int
    point: np.ndarray
    basis: np.ndarray
    escapes: np.ndarray
    group: int

    def measure(self, block: np.ndarray) -> np.ndarray:
        """Return partial sums over a block of rows, as one flat array.

        It holds the log-likelihood and gradient, each with a rounding error bound, then the information matrix, the
        number of rows violating each candidate separating direction, and the slope along the last direction.
        """
        signed_rows = block[:, self.columns] * (2 * block[:, [self.target]] - 1)
        abs_rows = np.abs(signed_rows)
        projected = signed_rows @ self.basis
        log_likelihoods, slopes, curvatures = likelihood_terms(signed_rows @ self.point)
        margin_bounds = abs_rows @ np.abs(self.point)
        change_bounds = abs_rows @ np.abs(self.escapes)
        gradient_error = slopes @ abs_rows @ np.abs(self.basis) + (
            curvatures * margin_bounds
        ) @ np.abs(projected)
        tolerance = np.maximum(
            16 * _ROUNDING_TOLERANCE * change_bounds,
            _CONVERGENCE_TOLERANCE * np.minimum(change_bounds, 1),
        )
        weighted = projected * np.sqrt(curvatures)[:, None]
        value_and_error = [log_likelihoods.sum(), slopes @ margin_bounds]
        margin_changes = signed_rows @ self.escapes
        separation_stats = [
            *np.sum(margin_changes < -tolerance, axis=0),
            np.sum(slopes @ margin_changes[:, -1:]),
        ]
        return np.concatenate(
            [
                value_and_error,
                slopes @ projected,
                gradient_error,
                (weighted.T @ weighted).ravel(),
                separation_stats,
            ]
        )


# Returns each trial's ``measure``, aggregated over all rows.
TrialEvaluator = Callable[[Sequence[TrialPoint]], list[np.ndarray]]


def measure_on_spark(
    matrix: FeatureMatrix,
    targets: Sequence[str],
    trials: Sequence[TrialPoint],
    group: str | None = None,
) -> list[np.ndarray]:
    """Evaluate the trials in one pass, each on the rows with its ID in the ``group`` column, or on all if ungrouped."""
    rows = matrix.rows.select(
        (col(group) if group else lit(0)).alias("group"),
        *matrix.numeric_columns(targets),
    )
    results = {}
    for fetches_rows, collect_fn in ((False, _add_up), (True, _fetch_violating_rows)):
        trials_by_id = {
            trial_id: trial
            for trial_id, trial in enumerate(trials)
            if isinstance(trial, ViolatingRowsTrial) == fetches_rows
        }
        if trials_by_id:
            group_ids = {trial.group for trial in trials_by_id.values()}
            results |= collect_fn(
                rows.filter(col("group").isin(group_ids)),
                trials_by_id,
                len(matrix.names),
            )
    return [results[trial_id] for trial_id in range(len(trials))]


def _evaluate_trials(
    batches: Iterator[pa.RecordBatch], trials: dict[int, TrialPoint], width: int
) -> Iterator[tuple[int, np.ndarray]]:
    trial_ids_by_group = defaultdict(list)
    for trial_id, trial in trials.items():
        trial_ids_by_group[trial.group].append(trial_id)
    for group_id, group_batch in split_batches_by_group(batches):
        for block in iter_dense_blocks(group_batch, width):
            yield from (
                (trial_id, trials[trial_id].measure(block))
                for trial_id in trial_ids_by_group[group_id]
            )


def _add_up(
    rows: DataFrame, trials: dict[int, TrialPoint], width: int
) -> dict[int, np.ndarray]:
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for trial_id, sums in _evaluate_trials(batches, trials, width):
            totals[trial_id] += sums
        for trial_id, total in totals.items():
            yield pa.record_batch({"trial": [trial_id], "sums": [total]})

    totals_table = (
        rows.mapInArrow(aggregate_partition, "trial bigint, sums array<double>")
        .select("trial", posexplode("sums").alias("place", "total"))
        .groupBy("trial", "place")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by([("trial", "ascending"), ("place", "ascending")])
    )
    sums = np.split(
        totals_table["total"].to_numpy(),
        np.flatnonzero(np.diff(totals_table["trial"].to_numpy())) + 1,
    )
    return dict(zip(trials, sums, strict=True))


def _fetch_violating_rows(
    rows: DataFrame, trials: dict[int, ViolatingRowsTrial], width: int
) -> dict[int, np.ndarray]:
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worst_by_trial = {}
        for trial_id, violations in _evaluate_trials(batches, trials, width):
            if len(violations):
                worst_by_trial[trial_id] = trials[trial_id].worst(
                    np.vstack([violations, *worst_by_trial.get(trial_id, ())])
                )
        for trial_id, violations in worst_by_trial.items():
            margin_changes = violations @ trials[trial_id].direction
            yield pa.record_batch(
                {
                    "trial": [trial_id] * len(violations),
                    "gain": margin_changes,
                    "row": list(violations),
                }
            )

    worst_rows = (
        rows.mapInArrow(scan_partition, "trial bigint, gain double, row array<double>")
        .distinct()
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("trial").orderBy("gain", "row")),
        )
        .filter(col("place") <= MAX_FETCHED_ROWS)
        .collect()
    )
    violations_by_trial = defaultdict(list)
    for trial_id, _, row, _ in worst_rows:
        violations_by_trial[trial_id].append(row)
    return {trial_id: np.array(violations_by_trial[trial_id]) for trial_id in trials}


def find_separating_indicators(summary: MatrixSummary, target: int) -> np.ndarray:
    """Return a mask of the 0/1 columns whose ones all have the same outcome.

    A model that includes such a column has no finite estimate.
    """
    n_positives = np.rint(summary.products_with(target))
    return (summary.n_nonzero == summary.n_ones) & (
        (n_positives == 0) | (n_positives == summary.n_ones)
    )


def maximum_likelihood_solver(
    summary: MatrixSummary,
    columns: list[int],
    target: int,
    initial_fit: Fit,
    group: int,
) -> Solver[Fit]:
    """Fit the summary's 0/1 column ``target`` on ``columns``: the intercept, then the features of ``initial_fit``.

    If ``initial_fit`` holds logistic estimates, they are tried first as a warm start.
    """
    fit = Fit.unsolved(LOGIT, initial_fit.features, summary.n_rows)
    r_factor = summary.triangle([*columns, target])
    design = r_factor[:-1, :-1]
    intercept_col = r_factor[:-1, 0]
    outcome = r_factor[:-1, -1]
    if not 0 < summary.n_ones[target] < summary.n_rows or not has_full_rank(design):
        return fit

    # All rows have equal weight in the intercept-only fit, so the first step can be computed from the summary.
    base_rate = summary.n_ones[target] / summary.n_rows
    basis = invert_triangular(design)
    start = np.zeros(len(columns))
    null_log_likelihood = summary.n_rows * (
        base_rate * math.log(base_rate) + (1 - base_rate) * math.log1p(-base_rate)
    )
    start[0], target_std = math.log(base_rate / (1 - base_rate)), math.sqrt(
        base_rate * (1 - base_rate)
    )
    initial_trial = TrialPoint(
        columns, target, start, basis / target_std, escapes=np.zeros(0), group=group
    )
    ascent = _Ascent(
        design,
        initial_trial,
        null_log_likelihood,
        (outcome - base_rate * intercept_col) / target_std,
    )
    if initial_fit.model == LOGIT and initial_fit.converged and initial_fit.features:
        ascent.aim_at(initial_fit.coefficients)

    for _ in range(_SEPARATION_CHECK_STEPS):
        yield from ascent.advance()
        if (
            ascent.separated
            or ascent.converged
            or ascent.alike_steps >= _CREEPING_STEPS
        ):
            break
    if not (
        yield from race_solvers(
            _check_overlap_by_ascent(ascent),
            check_class_overlap(summary, columns, target, group),
        )
    ):
        return fit
    ascent.is_bounded = True
    while not ascent.converged:
        yield from ascent.advance()
    r_squared = 1 - ascent.value / null_log_likelihood
    return Fit(
        LOGIT,
        fit.features,
        fit.n_rows,
        ascent.at.point,
        ascent.covariance,
        ascent.value,
        r_squared,
    )


def _check_overlap_by_ascent(ascent: "_Ascent") -> Solver[bool]:
    """Return whether the classes overlap. A flat maximum is inconclusive, so in that case the solver idles forever."""
    while not (ascent.separated or ascent.converged):
        yield from ascent.advance()
    while not (ascent.separated or ascent.is_curved):
        yield []
    return not ascent.separated


class _Ascent:
    """Newton's method, starting from a point with known value and gradient whose basis whitens the information matrix."""

    def __init__(
        self,
        design: np.ndarray,
        initial_trial: TrialPoint,
        value: float,
        gradient: np.ndarray,
    ) -> None:
        self._design, self._passes = design, 0
        self.at, self.value = initial_trial, value
        self.separated = self.converged = self.is_resolved = self.is_bounded = False
        self.alike_steps = 0
        self._step = np.zeros(len(design))
        self._is_blind = np.zeros(len(design), bool)
        self._plan(gradient)

    @property
    def is_curved(self) -> bool:
        """Whether every coefficient is determined by rows with non-negligible weight."""
        return (
            not self._is_blind.any()
            and np.abs(self._design @ self.at.basis).max()
            < _FLAT_CURVATURE_TOLERANCE**-0.5
        )

    @property
    def covariance(self) -> Covariance:
        """The inverse information matrix; NaN for coefficients determined only by zero-weight rows."""
        basis = np.where(self._is_blind[:, None], np.nan, self.at.basis)
        with np.errstate(over="ignore", invalid="ignore"):
            return Covariance.of(basis @ basis.T)

    def aim_at(self, point: np.ndarray) -> None:
        """Try this point next, instead of the Newton step."""
        self._step, self._gain_due = point - self.at.point, 0.0

    def advance(self) -> Solver[None]:
        """Take the planned step with a backtracking line search, then plan the next one."""
        n_terms = len(self._design)
        while True:
            self._passes += 1
            if self._passes > _MAX_PASSES:
                raise SolverError(
                    f"no verdict on a logistic fit after {_MAX_PASSES} passes"
                )
            trial, sums = yield from self._try_step()
            (
                (value, value_error),
                gradient,
                gradient_error,
                information,
                separation_stats,
            ) = np.split(sums, np.cumsum([2, n_terms, n_terms, n_terms**2]))
            self.separated = not separation_stats[:-1].all()
            if (
                self.separated
                or value
                >= self.value
                + self._gain_due
                - _CONVERGENCE_TOLERANCE * abs(value)
                - _ROUNDING_TOLERANCE * value_error
            ):
                break
            self._step, self._gain_due, self._stretches = (
                self._step / 2,
                self._gain_due / 2,
                [],
            )

        whitening = self._whiten(information.reshape(n_terms, n_terms))
        self.at, self.value = replace(trial, basis=trial.basis @ whitening), value
        gradient = gradient @ whitening
        gradient_error = _ROUNDING_TOLERANCE * gradient_error @ np.abs(whitening)
        relative_step = self._plan(
            np.where(np.abs(gradient) > gradient_error, gradient, 0.0)
        )
        self.converged = (
            self.is_resolved
            and max(relative_step, math.sqrt(self.promise) / self._root_of_rows)
            <= _CONVERGENCE_TOLERANCE
        )

    def _try_step(self) -> Solver[tuple[TrialPoint, np.ndarray]]:
        """Evaluate the planned step, or its longest extrapolation along which the log-likelihood still increases."""
        next_point = self.at.point + self._step
        directions = self._escapes()
        points = [
            next_point,
            *(
                next_point + (multiplier - 1) * self._drift
                for multiplier in self._stretches
                if self.is_bounded
            ),
        ]
        trials = [replace(self.at, point=point, escapes=directions) for point in points]
        (best_trial, best_sums), *extrapolations = zip(
            trials, (yield trials), strict=True
        )
        for trial, sums in extrapolations:
            if sums[-1] > 0 and sums[0] > best_sums[0] - _CONVERGENCE_TOLERANCE * abs(
                best_sums[0]
            ):
                best_trial, best_sums = trial, sums
        return best_trial, best_sums

    @property
    def _root_of_rows(self) -> float:
        return abs(self._design[0, 0])

    def _length(self, coefficients: np.ndarray) -> float:
        """Return the Euclidean norm of the margins that these coefficients produce over all rows."""
        return math.hypot(*self._design @ coefficients)

    def _plan(self, gradient: np.ndarray) -> float:
        """Plan the Newton step and return its uncapped norm relative to the estimate's."""
        gradient_norm = math.hypot(*gradient)
        direction = self.at.basis @ (gradient / (gradient_norm or 1))
        relative_norm = self._length(direction) / max(
            self._length(self.at.point), self._root_of_rows
        )
        step_size = min(gradient_norm, _MAX_STEP_SIZE / (relative_norm or 1))
        is_similar = self._length(
            direction * step_size - self._step
        ) < _ALIKE * self._length(self._step)
        self.promise, self.alike_steps = gradient_norm * gradient_norm, (
            self.alike_steps + 1 if is_similar else 0
        )
        self._step, self._gain_due = (
            direction * step_size,
            _SUFFICIENT_GAIN * gradient_norm * step_size,
        )
        full_step_multipliers = [
            gradient_norm / step_size / divisor
            for divisor in (16, 4, 2, 1)
            if divisor * step_size < gradient_norm
        ]
        self._stretches = full_step_multipliers or (
            _STEP_MULTIPLIERS if is_similar else []
        )
        return relative_norm * gradient_norm

    @property
    def _drift(self) -> np.ndarray:
        """The planned step, with zeros for the coefficients that have nearly converged."""
        scaled_step = np.abs(self._step) / column_norms(self.at.basis.T)
        return np.where(scaled_step >= 1e-3 * scaled_step.max(), self._step, 0.0)

    def _escapes(self) -> np.ndarray:
        directions = [
            vector / self._length(vector)
            for vector in (self.at.point, self._step, self._drift)
            if vector.any()
        ]
        return np.reshape(directions, (-1, len(self._design))).T

    def _whiten(self, information: np.ndarray) -> np.ndarray:
        """Return the triangular change of basis that whitens the information matrix, to the precision of this pass."""
        self._is_blind = np.diag(information) < np.finfo(float).tiny ** 0.5
        norms = np.sqrt(np.where(self._is_blind, 1.0, np.diag(information)))
        normalized = information / np.outer(norms, norms)
        np.fill_diagonal(normalized, 1 + 16 * _ROUNDING_TOLERANCE * len(norms))
        cholesky_factor = np.linalg.cholesky(normalized, upper=True)
        self.is_resolved = min(np.diag(cholesky_factor).min(), norms.min()) > 1e-2
        return invert_triangular(cholesky_factor) / norms[:, None]
