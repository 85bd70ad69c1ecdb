"""Multicollinearity diagnostics computed from the design matrix summary alone, for any number of features.

Pruning checks only pairwise correlation and exact linear dependence. A feature that is well explained by a
combination of many others passes both checks, but its standard error is so inflated that it is eliminated
regardless of its effect.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from caseflow.features.matrix import FeatureMatrix
from caseflow.models.fits import defined, has_full_rank
from caseflow.models.summary import MatrixSummary
from caseflow.models.triangles import column_norms, invert_triangular
from caseflow.models.wide import spectrum
from caseflow.models.wide.design import WideSummary
from caseflow.models.wide.least_squares import compute_covariance
from caseflow.runtime import local_table


def condition_number(
    matrix: FeatureMatrix, summary: MatrixSummary | WideSummary, features: Sequence[str]
) -> float:
    """Return the ratio of the largest to the smallest singular value of the intercept and unscaled ``features``."""
    columns = _columns(matrix, features)
    if isinstance(summary, WideSummary):
        return spectrum.condition_number(summary.factor, columns)
    return np.linalg.cond(summary.triangle(columns))


def compute_vif(
    matrix: FeatureMatrix, summary: MatrixSummary | WideSummary, features: Sequence[str]
) -> DataFrame:
    """Compute the variance inflation factor (VIF) of each ``feature``.

    ``r_squared`` is from regressing the feature on the others. ``inflation`` is 1 / (1 - R^2), the variance of its
    coefficient relative to that with uncorrelated features. The diagonal of a single inverse replaces the individual
    regressions. Both columns are null in every row if the features are linearly dependent.
    """
    vif_func = (
        _compute_wide_vif if isinstance(summary, WideSummary) else _compute_dense_vif
    )
    vifs = np.maximum(vif_func(summary, _columns(matrix, features))[1:], 1)
    rows = [
        (name, defined(1 - 1 / vif), defined(vif))
        for name, vif in zip(features, vifs, strict=True)
    ]
    report = local_table(
        matrix.rows.sparkSession,
        rows,
        "feature string, r_squared double, inflation double",
    )
    return matrix.named(report, "feature")


def _columns(matrix: FeatureMatrix, features: Sequence[str]) -> list[int]:
    index_by_name = {name: index for index, name in enumerate(matrix.names, start=1)}
    return [0, *(index_by_name[name] for name in features)]


def _compute_dense_vif(summary: MatrixSummary, columns: list[int]) -> np.ndarray:
    r_factor = summary.triangle(columns)
    if not has_full_rank(r_factor):
        return np.full(len(columns), np.nan)
    return (
        column_norms(invert_triangular(r_factor).T) * column_norms(r_factor[1:])
    ) ** 2


def _compute_wide_vif(summary: WideSummary, columns: list[int]) -> np.ndarray:
    """Compute VIFs from a wide summary.

    Label columns are centred using their exact sums. That would lose precision for the border (non-label) columns,
    so those are centred using their triangular factor.
    """
    factor = summary.factor
    covariance = compute_covariance(summary.factor, columns)
    if covariance is None:
        return np.full(len(columns), np.nan)
    sum_squares = factor.lengths**2 - factor.products_with(0) ** 2 / summary.n_rows
    border_columns = [index for index in columns if not factor.is_label[index]]
    sum_squares[border_columns] = (
        column_norms(factor.reduce(border_columns).triangle[1:]) ** 2
    )
    return covariance.inverse_diagonal * sum_squares[columns]
