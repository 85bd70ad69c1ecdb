"""Unpenalised logistic regression on a wide design, by Newton's method with conjugate gradients.

A pass multiplies one vector by the rows and by their transpose. It costs the non-zero cells and returns one number per
column. The design's factor preconditions these passes. It is made anew under the rows' weights when a step takes
many of them, and once at the end for the standard errors.

An estimate exists if the ascent ends with a step that hardly moves any row's margin. That leaves every row a positive
weight under which the rows sum to zero, which by Stiemke's lemma rules out separation. None exists if a step harms no
row, or if the rows that still have weight no longer determine all coefficients.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa

from caseflow.models.fits import LOGIT, Fit
from caseflow.models.logistic import likelihood_terms
from caseflow.models.passes import SolverError
from caseflow.models.wide.conjugate_gradients import conjugate_gradients
from caseflow.models.wide.design import BorderedFactor, WideSummary
from caseflow.models.wide.entries import CooMatrix, unit_vectors
from caseflow.models.wide.least_squares import SparseCovariance, compute_covariance
from caseflow.operators.sums import add_up
from caseflow.runtime import materialize

_ROUNDING_TOLERANCE = 4 * np.finfo(float).eps
# Stop once a step is within _PRECISION standard errors; the remaining error is smaller by a factor of _INNER_TOLERANCE.
_PRECISION, _INNER_TOLERANCE = 1e-6, 1e-3
_SUFFICIENT_GAIN = 1e-4
# A coefficient has converged if it changes by less than _SETTLED times the largest change. A margin decrease is ignored
# if it is less than _HARMLESS times the step's absolute contribution to that row.
_SETTLED, _HARMLESS = 1e-4, 1e-6
_MATVEC_THRESHOLD = 8
_MAX_STEPS = 1000


@dataclass(frozen=True)
class _LikelihoodEvaluation:
    """The log-likelihood, rounding error estimate and gradient at a point, with row counts for the preceding step."""

    value: float
    blur: float
    n_moved: float
    n_harmed: float
    gradient: np.ndarray


@dataclass(frozen=True)
class _DowndatedCovariance:
    """A covariance conditioned on ``term``, where ``shared`` is that term's column of the original covariance."""

    covariance: SparseCovariance
    term: int
    shared: np.ndarray

    def given(self, vectors: np.ndarray) -> np.ndarray:
        """Return the other terms' values, conditional on ``term`` being 0."""
        return np.delete(vectors - self.shared * (vectors[self.term] / self.shared[self.term]), self.term, axis=0)

    def solve(self, vectors: np.ndarray) -> np.ndarray:
        """Multiply the conditional covariance of the other terms by ``vectors``."""
        return self.given(self.covariance.solve(np.insert(vectors, self.term, 0, axis=0)))


class _Likelihood:
    """Distributed likelihood computations on selected ``columns`` of a summary. Vectors have one entry per column."""

    def __init__(self, summary: WideSummary, columns: list[int], target: int) -> None:
        self._summary, self._columns, self._target, self._width = summary, columns, target, len(summary.low)
        self._reach = np.maximum(-summary.low, summary.high)[columns]

    def measure(self, point: np.ndarray, step: np.ndarray) -> _LikelihoodEvaluation:
        """Compute the log-likelihood and gradient, and count rows whose margin the step changes a lot or decreases."""
        scaled_step, n_columns = np.abs(step) * self._reach, self._width
        active_step = np.where(scaled_step >= _SETTLED * scaled_step.max(), step, 0.0)
        vectors = np.column_stack([unit_vectors(n_columns, [self._target]), self._spread(step, point, active_step)])

        def accumulate_sums(batch: pa.RecordBatch, acc: np.ndarray) -> None:
            entries = CooMatrix.of_batch(batch)
            outcomes, *linear_predictors = entries.times(vectors, batch.num_rows).T
            signs, (margin_scale, step_scale) = 2 * outcomes - 1, abs(entries).times(np.abs(vectors[:, 2:]), batch.num_rows).T
            deltas, margins, active_deltas = signs * linear_predictors
            log_likelihoods, slopes, curvatures = likelihood_terms(margins)
            counts = np.count_nonzero(np.abs(deltas) > 1 / 2), np.count_nonzero(active_deltas < -_HARMLESS * step_scale)
            acc[:4] += log_likelihoods.sum(), curvatures @ (_ROUNDING_TOLERANCE * margin_scale) ** 2, *counts
            acc[4:] += entries.transposed.times((signs * slopes)[:, None], n_columns)[:, 0]

        sums = add_up(self._summary.rows, accumulate_sums, 4 + n_columns)
        return _LikelihoodEvaluation(*sums[:4], sums[4:][self._columns])

    def information_times(self, point: np.ndarray, vector: np.ndarray) -> np.ndarray:
        """Multiply the Fisher information matrix at ``point`` by ``vector``."""
        vectors, n_columns = self._spread(point, vector), self._width

        def accumulate_product(batch: pa.RecordBatch, acc: np.ndarray) -> None:
            entries = CooMatrix.of_batch(batch)
            margins, deltas = entries.times(vectors, batch.num_rows).T
            acc += entries.transposed.times((likelihood_terms(margins)[2] * deltas)[:, None], n_columns)

        return add_up(self._summary.rows, accumulate_product, n_columns, 1)[self._columns]

    def inverse_information(self, point: np.ndarray) -> SparseCovariance | None:
        """Factorise the weighted design at ``point`` and return the inverse Fisher information, or None if singular."""
        vectors, rows_df, factor = self._spread(point), self._summary.rows, self._summary.factor

        def apply_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                entries = CooMatrix.of_batch(batch)
                weights = np.sqrt(likelihood_terms(entries.times(vectors, batch.num_rows)[:, 0])[2])
                offsets = np.searchsorted(entries.rows, np.arange(batch.num_rows + 1)).astype(np.int32)
                values = pa.ListArray.from_arrays(offsets, entries.values * weights[entries.rows])
                yield pa.record_batch({"indices": batch["indices"], "values": values})

        weighted_df = materialize(rows_df.mapInArrow(apply_weights, "indices array<int>, values array<double>"))
        return compute_covariance(BorderedFactor.of_rows(weighted_df, factor.is_label, factor.budget), self._columns)

    def _spread(self, *vectors: np.ndarray) -> np.ndarray:
        padded = np.zeros((self._width, len(vectors)), order="F")
        padded[self._columns] = np.column_stack(vectors)
        return padded


def approximate_refit(fit: Fit, features: tuple[str, ...]) -> Fit:
    """Build a warm start for new features. If exactly one was removed, downdate the estimates and covariance."""
    warm_start, removed = Fit.unsolved(LOGIT, features, fit.n_rows), set(fit.features).difference(features)
    if fit.converged and len(removed) == 1 and features == tuple(name for name in fit.features if name not in removed):
        term = fit.features.index(*removed) + 1
        downdated = _DowndatedCovariance(fit.covariance, term, fit.covariance.solve(unit_vectors(len(fit.coefficients), [term])))
        return replace(warm_start, coefficients=downdated.given(fit.coefficients[:, None])[:, 0], covariance=downdated)
    estimates = dict(zip(fit.features, fit.coefficients[1:], strict=True))
    return replace(warm_start, coefficients=np.array([fit.coefficients[0], *(estimates.get(name, 0.0) for name in features)]))


def fit_maximum_likelihood(summary: WideSummary, columns: list[int], target: int, warm_start: Fit) -> Fit:
    """Fit the summary's binary ``target`` column on ``columns``: the intercept, then the features of ``warm_start``.

    If ``warm_start`` holds logistic estimates that beat the intercept-only model, they are the starting point. Its
    covariance, if present, is then used as the preconditioner.
    """
    unsolved, base_rate = Fit.unsolved(LOGIT, warm_start.features, summary.n_rows), summary.n_ones[target] / (summary.n_rows or 1)
    if not 0 < base_rate < 1 or not (inverse := compute_covariance(summary.factor, columns)):
        return unsolved
    likelihood, point = _Likelihood(summary, columns, target), np.zeros(len(columns))
    null_loglik = summary.n_rows * (base_rate * math.log(base_rate) + (1 - base_rate) * math.log1p(-base_rate))
    if warm_start.converged and (current := likelihood.measure(warm_start.coefficients, point)).value > null_loglik:
        point, inverse = warm_start.coefficients, warm_start.covariance if isinstance(warm_start.covariance, _DowndatedCovariance) else inverse
    else:
        point[0] = math.log(base_rate / (1 - base_rate))
        current = likelihood.measure(point, 0 * point)

    for _ in range(_MAX_STEPS):
        multiply = partial(likelihood.information_times, point)
        steps, n_matvecs = conjugate_gradients(multiply, current.gradient[:, None], inverse.solve, _INNER_TOLERANCE)
        step, squared_decrement = steps[:, 0], current.gradient @ steps[:, 0]
        min_loglik = current.value - 1e-9 * abs(current.value) - math.sqrt(current.blur * summary.n_rows)
        while (trial := likelihood.measure(point + step, step)).value < min_loglik + _SUFFICIENT_GAIN * current.gradient @ step:
            step = step / 2
        point, current = point + step, trial
        if current.n_moved and not current.n_harmed:
            return unsolved
        has_converged = not current.n_moved and squared_decrement <= _PRECISION**2 + current.blur
        if (has_converged or n_matvecs > _MATVEC_THRESHOLD) and not (inverse := likelihood.inverse_information(point)):
            return unsolved
        if has_converged:
            return Fit(LOGIT, warm_start.features, summary.n_rows, point, inverse, current.value, 1 - current.value / null_loglik)
    raise SolverError(f"no verdict on a logistic fit after {_MAX_STEPS} steps")
