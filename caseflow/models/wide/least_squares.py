"""Least squares on a wide design, with an implicit covariance matrix that supports products and downdates."""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

import numpy as np

from caseflow.models.distributions import p_values
from caseflow.models.fits import (
    EXACT_FIT_TOLERANCE,
    OLS,
    SINGULARITY_TOLERANCE,
    Fit,
    find_least_significant,
    with_goodness_of_fit,
)
from caseflow.models.triangles import invert_triangular, singular_values_exceed
from caseflow.models.wide.cores import safe_reciprocals
from caseflow.models.wide.crossing import VECTORS_PER_PASS
from caseflow.models.wide.design import BorderedFactor, ReducedDesign, WideSummary
from caseflow.models.wide.entries import split_into_blocks, unit_vectors
from caseflow.models.wide.shortlists import RefitState, TermSubset

# Conjugate gradients leave a larger numerical error than a direct factorisation.
_ITERATIVE_TOLERANCE_FACTOR = 1000

# The number of terms dropped before the labels are refactorised, and the number of least significant terms whose
# covariance columns are fetched per batch. Iterative factors are so expensive that they are reused for as many
# downdates as fit in _DOWNDATE_CELLS matrix entries.
_DOWNDATES = 256
_SHORTLIST = 32
_DOWNDATE_CELLS = 2**24

# Maximum number of labels moved into the low-rank part of a covariance so that the remaining labels share no edges.
_LINKING_LABELS = 512


@dataclass(frozen=True)
class SparseCovariance:
    """The covariance ``noise * inv(X^T X)``, where the inverse is the label block's plus ``directions @ directions.T``.

    ``exact_below`` is the residual sum of squares at or below which a fit is treated as exact.
    """

    reduction: ReducedDesign
    directions: np.ndarray
    noise: float = 1.0
    exact_below: float = 0.0

    @classmethod
    def of(cls, reduction: ReducedDesign, column_norms: np.ndarray) -> Self | None:
        """Build the covariance for columns with the given norms, or return None if they are numerically dependent."""
        tolerance = SINGULARITY_TOLERANCE * _tolerance_factor(reduction)
        if reduction.factor.nullity or not singular_values_exceed(
            _scale_border_residual(reduction, column_norms), tolerance
        ):
            return None
        return cls(reduction, reduction.basis @ invert_triangular(reduction.triangle))

    @cached_property
    def inverse_diagonal(self) -> np.ndarray:
        """The diagonal of the inverse. Labels that need conjugate gradients take a solve each."""
        return self.reduction.label_diagonal() + np.sum(self.directions**2, axis=1)

    @property
    def diagonal(self) -> np.ndarray:
        """The variances of all terms."""
        return self.noise * self.inverse_diagonal

    def variances(self, terms: Sequence[int]) -> np.ndarray:
        """Return the variances of the given terms. Only label terms require a solve."""
        terms = np.asarray(terms)
        return self.noise * (
            self.reduction.label_diagonal_at(terms)
            + np.sum(self.directions[terms] ** 2, axis=1)
        )

    def solve(self, vectors: np.ndarray) -> np.ndarray:
        """Multiply the inverse Gram matrix by ``vectors``."""
        return self.reduction.solve_labels(vectors) + self.directions @ (
            self.directions.T @ vectors
        )

    def split(self) -> tuple[np.ndarray, np.ndarray] | None:
        """Decompose the inverse into a diagonal plus low-rank G G^T; None if two large attributes share edges."""
        reduction = self.reduction
        n_terms = len(self.directions)
        diagonal = np.zeros(n_terms)
        diagonal[reduction.is_label] = reduction.factor.unlinked_inverse()[
            reduction.numbers
        ]
        coupled_labels = np.flatnonzero(reduction.is_label & (diagonal == 0))
        if len(coupled_labels) > _LINKING_LABELS:
            return None
        low_rank = np.empty((n_terms, len(coupled_labels) + self.directions.shape[1]))
        label_part, low_rank[:, len(coupled_labels) :] = (
            low_rank[:, : len(coupled_labels)],
            self.directions,
        )
        for block in split_into_blocks(
            np.arange(len(coupled_labels)), n_terms, VECTORS_PER_PASS
        ):
            label_part[:, block] = reduction.solve_labels(
                unit_vectors(n_terms, coupled_labels[block])
            )
        scales = np.diag(label_part[coupled_labels]) ** -0.5
        eigenvalues, eigenvectors = np.linalg.eigh(
            label_part[coupled_labels] * np.outer(scales, scales)
        )
        whitening = (
            scales[:, None]
            * eigenvectors
            * np.sqrt(safe_reciprocals(eigenvalues.clip(min=0), 0.0))
        )
        for block in split_into_blocks(np.arange(n_terms), len(coupled_labels)):
            label_part[block] = label_part[block] @ whitening
        return diagonal, low_rank


def compute_covariance(
    factor: BorderedFactor, columns: Sequence[int]
) -> SparseCovariance | None:
    """Return the inverse of X^T X for the given columns, or None if it is singular."""
    return SparseCovariance.of(factor.reduce(columns), factor.lengths[columns])


def least_squares(
    summary: WideSummary, features: Mapping[str, int], target: int
) -> Fit:
    """Regress the summary's ``target`` column on an intercept and the named feature columns.

    By the Frisch-Waugh-Lovell theorem, the border coefficients come from the border's residuals after projecting out
    the labels. The label coefficients follow by back-substitution.
    """
    columns = [0, *features.values(), target]
    factor = summary.factor
    reduction = factor.reduce(columns)
    column_norms = factor.lengths[columns]
    design = _scale_border_residual(reduction, column_norms)[:, :-1]
    outcome = reduction.triangle[:, -1]
    covariance = SparseCovariance.of(reduction.without_last(), column_norms[:-1])
    if covariance is None:
        u, sigma, _ = np.linalg.svd(design)
        residual = np.linalg.norm(
            outcome
            @ u[
                :,
                np.count_nonzero(
                    sigma > SINGULARITY_TOLERANCE * _tolerance_factor(reduction)
                ) :,
            ]
        )
        scale = column_norms[-1]
    else:
        coefficients = covariance.directions @ outcome[:-1] - reduction.basis[:-1, -1]
        residual = abs(outcome[-1])
        scale = np.abs(coefficients) @ column_norms[:-1]
    exact_fit_threshold = (
        EXACT_FIT_TOLERANCE * _tolerance_factor(reduction) * scale
    ) ** 2
    rss = residual**2 if residual**2 > exact_fit_threshold else 0.0
    tss = (
        factor.reduce([0, target]).triangle[-1, -1] ** 2
        if summary.low[target] < summary.high[target]
        else 0.0
    )
    fit = with_goodness_of_fit(
        Fit.unsolved(OLS, tuple(features), summary.n_rows), rss, tss
    )
    if covariance is None:
        return fit
    mse = rss / fit.degrees if fit.degrees > 0 else math.nan
    return replace(
        fit,
        coefficients=coefficients,
        covariance=replace(covariance, noise=mse, exact_below=exact_fit_threshold),
    )


def iter_least_significant(fit: Fit) -> Iterator[tuple[str, float]]:
    """Yield features and their p-values in backward elimination order. May stop before all features are dropped."""
    rss = fit.covariance.noise * fit.degrees
    decomposition = fit.covariance.split() if rss > fit.covariance.exact_below else None
    if decomposition is None:
        yield from _downdate_all(fit)
        return
    state = RefitState(rss, fit.degrees, fit.features.__getitem__)
    terms = TermSubset(
        np.arange(len(fit.features)),
        *(values[1:] for values in (fit.coefficients, *decomposition))
    )
    for index, t_stat in state.drop(terms):
        yield fit.features[index], p_values(np.array([t_stat]), state.degrees).item()


def _downdate_all(fit: Fit) -> Iterator[tuple[str, float]]:
    """Eliminate features by rank-one downdates of all estimates and variances, using one column of the inverse each."""
    covariance = fit.covariance
    n_terms = len(fit.coefficients)
    estimates = fit.coefficients.copy()
    variances = covariance.inverse_diagonal.copy()
    rss = covariance.noise * fit.degrees if fit.degrees > 0 else 0.0
    is_active = np.arange(n_terms) > 0
    max_downdates = (
        _DOWNDATES
        if covariance.reduction.factor.is_direct
        else max(_DOWNDATE_CELLS // n_terms, _DOWNDATES)
    )
    downdates = np.empty((min(max_downdates, n_terms - 1), n_terms))
    column_cache = {}
    for n_dropped in range(len(downdates)):
        dof, active = fit.degrees + n_dropped, np.flatnonzero(is_active)
        mse = rss / dof if dof > 0 and rss > covariance.exact_below else math.nan
        t_stats = estimates[active] / np.sqrt(
            mse * np.where(variances[active] > 0, variances[active], np.nan)
        )
        position = find_least_significant(
            t_stats, lambda i, active=active: fit.features[active[i] - 1]
        )
        term = active[position]
        yield fit.features[term - 1], p_values(t_stats[[position]], dof).item()

        if term not in column_cache:
            shortlist = np.append(
                term, active[np.argsort(np.abs(t_stats))[:_SHORTLIST]]
            )
            column_cache = dict(
                zip(
                    shortlist,
                    covariance.solve(unit_vectors(n_terms, shortlist)).T.copy(),
                    strict=True,
                )
            )
        cov_column = (
            column_cache[term] - downdates[:n_dropped, term] @ downdates[:n_dropped]
        )
        downdates[n_dropped], is_active[term] = (
            cov_column / math.sqrt(cov_column[term]),
            False,
        )
        rss += estimates[term] ** 2 / cov_column[term]
        estimates -= cov_column * (estimates[term] / cov_column[term])
        variances -= downdates[n_dropped] ** 2


def _tolerance_factor(reduction: ReducedDesign) -> float:
    return 1 if reduction.factor.is_direct else _ITERATIVE_TOLERANCE_FACTOR


def _scale_border_residual(
    reduction: ReducedDesign, column_norms: np.ndarray
) -> np.ndarray:
    """Scale the border residual by the original column norms, which determine whether it is only rounding error."""
    column_norms = column_norms[~reduction.is_label]
    return reduction.triangle / np.where(column_norms > 0, column_norms, 1)
