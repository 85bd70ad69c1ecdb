"""Fitted regressions with their inference statistics, and least-squares fitting from a matrix summary."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from caseflow.models.distributions import critical_value, p_values
from caseflow.models.summary import MatrixSummary
from caseflow.models.triangles import (
    column_norms,
    invert_triangular,
    singular_values_exceed,
    normalize_columns,
)
from caseflow.runtime import local_table

INTERCEPT = "const"
OLS = "ols"
LOGIT = "logit"
CONFIDENCE = 0.95

COEFFICIENT_SCHEMA = (
    "term string, model string, n_cases bigint, coefficient double, std_error double, "
    "statistic double, p_value double, ci_low double, ci_high double"
)

# Relative tolerances below which a difference is treated as rounding error.
TIE_TOLERANCE = 1e-9
SINGULARITY_TOLERANCE = 1e-11
EXACT_FIT_TOLERANCE = 1e-13

_DOWNDATE_BATCH_SIZE = 128


@dataclass(frozen=True)
class Covariance:
    """A covariance matrix stored as ``scale * (base - pulls.T @ pulls)``, restricted to the ``kept`` terms.

    Dropping a term only appends a rank-one downdate to ``pulls``. Downdates are applied to ``base`` in batches,
    with one matrix product per batch.
    """

    base: np.ndarray
    kept: np.ndarray
    pulls: np.ndarray
    diagonal: np.ndarray
    scale: float = 1.0

    @classmethod
    def of(cls, matrix: np.ndarray) -> Self:
        return cls(
            matrix, np.arange(len(matrix)), np.empty((0, len(matrix))), np.diag(matrix)
        )

    def row(self, term: int) -> np.ndarray:
        """Return the covariances of one term with all terms."""
        base_index = self.kept[term]
        return (
            self.scale
            * (self.base[base_index] - self.pulls[:, base_index] @ self.pulls)[
                self.kept
            ]
        )

    def given(self, term: int, inflation: float) -> Self:
        """Return the covariance of the other terms conditional on ``term``, multiplied by ``inflation``."""
        cov_row = self.row(term)
        downdate = np.zeros(len(self.base))
        downdate[self.kept] = (
            cov_row / math.sqrt(self.scale * cov_row[term])
            if cov_row[term] > 0
            else np.nan
        )
        kept = np.delete(self.kept, term)
        downdates = np.vstack([self.pulls, downdate])
        scale = self.scale * inflation
        if len(downdates) == _DOWNDATE_BATCH_SIZE:
            return self.of(
                scale
                * (
                    self.base[np.ix_(kept, kept)]
                    - downdates[:, kept].T @ downdates[:, kept]
                )
            )
        diagonal = (
            inflation * np.delete(self.diagonal, term) - scale * downdate[kept] ** 2
        )
        return type(self)(self.base, kept, downdates, diagonal, scale)


@dataclass(frozen=True)
class Fit:
    """A fitted regression on an intercept and a set of features. Undefined values are NaN.

    Attributes:
        model: ``ols`` or ``logit``.
        features: The names of the terms after the intercept.
        n_rows: The number of rows fitted.
        coefficients: One per term, starting with the intercept.
        covariance: The covariance of the coefficients. A wide fit has a ``SparseCovariance`` and does not
            support ``without``.
        log_likelihood: The maximised log-likelihood, assuming normal errors for least squares.
        r_squared: Ordinary R-squared for least squares, McFadden's pseudo R-squared for a logistic fit.
    """

    model: str
    features: tuple[str, ...]
    n_rows: int
    coefficients: np.ndarray
    covariance: Covariance
    log_likelihood: float = math.nan
    r_squared: float = math.nan

    @classmethod
    def unsolved(cls, model: str, features: Sequence[str], n_rows: int) -> Self:
        """Return an all-NaN fit, used when no unique finite estimate exists."""
        n_terms = len(features) + 1
        nan_covariance = Covariance.of(np.broadcast_to(np.nan, (n_terms, n_terms)))
        return cls(
            model, tuple(features), n_rows, np.full(n_terms, np.nan), nan_covariance
        )

    @property
    def converged(self) -> bool:
        """Whether a unique finite estimate was found."""
        return bool(np.isfinite(self.coefficients).all())

    @property
    def degrees(self) -> float:
        """The degrees of freedom of the test statistics; infinite for a logistic fit, which uses z-tests."""
        return self.n_rows - len(self.coefficients) if self.model == OLS else math.inf

    @property
    def aic(self) -> float:
        """Akaike's information criterion, counting the intercept as a term."""
        return 2 * len(self.coefficients) - 2 * self.log_likelihood

    @property
    def std_errors(self) -> np.ndarray:
        """The classical standard error of each term."""
        return np.sqrt(self.covariance.diagonal.clip(min=0))

    @property
    def statistics(self) -> np.ndarray:
        """The t or z statistic of each term: its coefficient divided by its standard error."""
        return self.coefficients / np.where(
            self.std_errors > 0, self.std_errors, np.nan
        )

    def weakest(self) -> tuple[str, float]:
        """Return the least significant feature and its p-value. NaN is least significant; ties are broken by name."""
        index = find_least_significant(self.statistics[1:], self.features.__getitem__)
        return (
            self.features[index],
            p_values(self.statistics[[index + 1]], self.degrees).item(),
        )

    def without(self, feature: str) -> Self:
        """Derive the refit without a feature by conditioning the estimates on its coefficient being 0.

        This is exact for least squares and approximate for a logistic fit. Goodness-of-fit metrics are left undefined.
        """
        index = self.features.index(feature) + 1
        cov_row = self.covariance.row(index)
        inflation = 1.0
        if self.model == OLS and self.degrees > 0:
            inflation = (self.degrees + self.statistics[index] ** 2) / (
                self.degrees + 1
            )
        sensitivity = cov_row / (
            cov_row[index] if 0 < cov_row[index] < math.inf else np.nan
        )
        coefficients = np.delete(
            self.coefficients - sensitivity * self.coefficients[index], index
        )
        covariance = self.covariance.given(index, inflation)
        features = self.features[: index - 1] + self.features[index:]
        return type(self)(self.model, features, self.n_rows, coefficients, covariance)

    def coefficient_rows(self) -> list[tuple]:
        """Return one row per term, matching ``COEFFICIENT_SCHEMA``."""
        margins = critical_value(1 - CONFIDENCE, self.degrees) * self.std_errors
        term_p_values = p_values(self.statistics, self.degrees)
        ci_bounds = [self.coefficients - margins, self.coefficients + margins]
        term_stats = np.column_stack(
            [
                self.coefficients,
                self.std_errors,
                self.statistics,
                term_p_values,
                *ci_bounds,
            ]
        )
        return [
            (term, self.model, self.n_rows, *map(defined, row))
            for term, row in zip((INTERCEPT, *self.features), term_stats, strict=True)
        ]

    def measures(self) -> tuple:
        """Return the log-likelihood, AIC, R-squared, and the least significant feature with its p-value."""
        term, p_value = self.weakest() if self.features else (None, math.nan)
        least_significant = (None, None) if math.isnan(p_value) else (term, p_value)
        return (
            *map(defined, (self.log_likelihood, self.aic, self.r_squared)),
            *least_significant,
        )


def find_least_significant(
    statistics: np.ndarray, get_name: Callable[[int], str]
) -> int:
    """Return the index of the smallest absolute statistic. NaN counts as smallest; ties are broken by name."""
    magnitudes = np.where(np.isnan(statistics), -1.0, np.abs(statistics))
    return min(
        np.flatnonzero(magnitudes <= magnitudes.min() + TIE_TOLERANCE), key=get_name
    )


def with_goodness_of_fit(fit: Fit, rss: float, tss: float) -> Fit:
    """Add the log-likelihood and R-squared to a least-squares fit, given its residual and total sums of squares."""
    if rss > 0:
        fit = replace(
            fit,
            log_likelihood=-fit.n_rows
            / 2
            * (math.log(2 * math.pi * rss / fit.n_rows) + 1),
        )
    return replace(fit, r_squared=1 - rss / tss) if tss > 0 else fit


def defined(number: float) -> float | None:
    """Return the number as a float, or None (null in a DataFrame) if it is NaN or infinite."""
    return float(number) if math.isfinite(number) else None


def build_coefficient_table(spark: SparkSession, fits: Mapping[str, Fit]) -> DataFrame:
    """Build a DataFrame of the coefficients of several fits, each identified by its ``label``."""
    rows = [
        (label, *row) for label, fit in fits.items() for row in fit.coefficient_rows()
    ]
    return local_table(spark, rows, f"label string, {COEFFICIENT_SCHEMA}")


def has_full_rank(r_factor: np.ndarray) -> bool:
    """Return whether the columns are numerically linearly independent, regardless of their scale."""
    return singular_values_exceed(normalize_columns(r_factor), SINGULARITY_TOLERANCE)


def fit_least_squares(
    summary: MatrixSummary, features: Mapping[str, int], target: int
) -> Fit:
    """Regress the summary's column ``target`` on an intercept and the named columns, without scanning the data."""
    r_factor = summary.triangle([0, *features.values(), target])
    design = r_factor[:-1, :-1]
    outcome = r_factor[:, -1]
    fit = Fit.unsolved(OLS, tuple(features), summary.n_rows)

    inverse = invert_triangular(design) if has_full_rank(design) else None
    if inverse is None:
        scaled_design = normalize_columns(r_factor[:, :-1])
        weights = np.linalg.lstsq(scaled_design, outcome, rcond=SINGULARITY_TOLERANCE)[
            0
        ]
        residual_norm = np.linalg.norm(outcome - scaled_design @ weights)
    else:
        weights = inverse @ outcome[:-1] * column_norms(design)
        residual_norm = abs(outcome[-1])
    rss = (
        residual_norm**2
        if residual_norm > EXACT_FIT_TOLERANCE * np.abs(weights).sum()
        else 0.0
    )
    target_varies = summary.low[target] < summary.high[target]
    fit = with_goodness_of_fit(
        fit, rss, np.sum(outcome[1:] ** 2) if target_varies else 0.0
    )
    if inverse is None:
        return fit

    residual_variance = rss / fit.degrees if fit.degrees > 0 else math.nan
    return replace(
        fit,
        coefficients=inverse @ outcome[:-1],
        covariance=Covariance.of(inverse @ inverse.T * residual_variance),
    )
