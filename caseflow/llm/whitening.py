"""Whiten embeddings using shifted CholeskyQR (Fukaya, Kannan, Nakatsukasa, Yamamoto and Yanagisawa, 2020).

Forming a covariance matrix squares the condition number, losing the low-variance directions that whitening amplifies
most. Instead, each pass solves the centred rows against the triangular factors found so far and aggregates their Gram
matrix. Its shifted Cholesky factor is the next factor, and cuts the condition number by about five orders of
magnitude. Once the rows are orthonormal, the product of the factors is the R of their QR factorisation, and its SVD
gives the principal components.

Rows are never shuffled. Tasks only emit matrices of size width x width.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    count,
    forall,
    greatest,
    lit,
    size,
    when,
)

from caseflow.functions.columns import column
from caseflow.operators.sums import add_up

_MACHINE_EPSILON = np.finfo(float).eps
#: Singular values below this threshold, relative to the magnitude of the data, are treated as rounding error.
_ZERO_TOLERANCE = 1e-13
#: Twice the number of passes needed to bring a singular value from ``_ZERO_TOLERANCE`` to 1.
_MAX_PASSES = 10


@dataclass(frozen=True)
class WhiteningModel:
    """Principal components in descending order of variance. Zero-variance directions are omitted.

    Attributes:
        n_rows: The number of vectors, used as the divisor for all variances.
        mean: The mean vector.
        components: One unit vector per row, signed so that its largest-magnitude entry is positive.
        variances: The variance along each component.
        total_variance: The variance summed over all components, including any dropped by ``strongest``.
        passes: The number of Gram matrix passes used to fit the model.
    """

    n_rows: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float = 0.0
    passes: int = 0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def strongest(self, k: int) -> Self:
        """Return a model with at most the top ``k`` components."""
        return replace(
            self, components=self.components[:k], variances=self.variances[:k]
        )

    def apply(self, vector: Column) -> Column:
        """Project a vector onto the components, scaled to unit variance; null if it fails ``is_finite_vector``."""

        def whiten(vectors: pa.Array) -> pa.Array:
            whitened = self._whiten(vectors)
            offsets = np.arange(len(vectors) + 1, dtype=np.int32) * whitened.shape[1]
            return pa.ListArray.from_arrays(
                offsets, whitened.ravel(), mask=vectors.is_null()
            )

        return arrow_udf(whiten, "array<double>")(
            when(is_finite_vector(vector), vector.cast("array<double>"))
        )

    def identity_error(self, df: DataFrame, vector_col: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened vectors' covariance and the identity matrix."""

        def accumulate_moments(batch: pa.RecordBatch, moments: np.ndarray) -> None:
            rows = np.column_stack(
                [np.ones(batch.num_rows), self._whiten(batch["vector"])]
            )
            moments += rows.T @ rows

        n_components = len(self.components)
        moments = add_up(
            _select_finite_vectors(df, vector_col),
            accumulate_moments,
            n_components + 1,
            n_components + 1,
        )
        moments /= max(moments[0, 0], 1)
        covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
        return float(np.abs(covariance - np.eye(n_components)).max(initial=0.0))

    def _whiten(self, vectors: pa.Array) -> np.ndarray:
        return (
            (_to_fixed_width_matrix(vectors, len(self.mean)) - self.mean)
            @ self.components.T
            / np.sqrt(self.variances)
        )


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is non-null and contains only finite numbers. The result is never null."""
    is_finite = forall(vector.cast("array<double>"), lambda x: F.abs(x) < math.inf)
    return coalesce(is_finite, lit(False))


def fit_whitening(df: DataFrame, vector_col: str = "embedding") -> WhiteningModel:
    """Fit a whitening model to a vector column. ``df`` is scanned about five times, so it should be materialized.

    Other columns are ignored. Vectors that are null or contain a null, NaN or infinite entry are skipped. Duplicates
    all count. Shorter vectors are zero-padded to the longest. Tied variances get an arbitrary orthonormal basis. Empty
    input, a single row or all-identical rows give a model with no components.
    """
    vectors = _select_finite_vectors(df, vector_col)
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    n_rows, width, scale = (
        vectors.agg(count("*"), F.max(size("vector")), F.max(max_abs)).fillna(0).first()
    )
    if not scale:
        return WhiteningModel(
            n_rows, np.zeros(width), np.zeros((0, width)), np.zeros(0)
        )

    def accumulate_sum(batch: pa.RecordBatch, total: np.ndarray) -> None:
        total += _to_fixed_width_matrix(batch["vector"], width).sum(axis=0)

    mean = add_up(vectors, accumulate_sum, width) / n_rows
    norm_bound = scale * math.sqrt(n_rows * width)
    r_factor, n_passes = _compute_r_factor(vectors, n_rows, mean, norm_bound)
    _, singular_values, components = np.linalg.svd(r_factor)
    components *= np.sign(
        np.take_along_axis(
            components, np.abs(components).argmax(axis=1, keepdims=True), axis=1
        )
    )
    variances = (
        singular_values[singular_values > _ZERO_TOLERANCE] * norm_bound
    ) ** 2 / n_rows
    return WhiteningModel(
        n_rows,
        mean,
        components[: len(variances)],
        variances,
        float(variances.sum()),
        n_passes,
    )


def solve_triangle(rows: np.ndarray, triangle: np.ndarray) -> np.ndarray:
    """Solve ``X @ triangle = rows`` for X by block substitution, where ``triangle`` is upper triangular."""
    if len(triangle) == 1:
        return rows / triangle[0, 0]
    half = len(triangle) // 2
    solution = np.empty(rows.shape, order="F")
    solution[:, :half] = solve_triangle(rows[:, :half], triangle[:half, :half])
    residual = rows[:, half:] - (triangle[:half, half:].T @ solution[:, :half].T).T
    solution[:, half:] = solve_triangle(residual, triangle[half:, half:])
    return solution


def _compute_r_factor(
    vectors: DataFrame, n_rows: int, mean: np.ndarray, norm_bound: float
) -> tuple[np.ndarray, int]:
    """Return the R factor of the centred rows divided by ``norm_bound``, and the number of passes used."""
    width, factors = len(mean), []
    r_factor = identity = np.eye(width)
    while len(factors) < _MAX_PASSES:
        gram = _compute_gram_matrix(vectors, mean, norm_bound, factors)
        eigvals, eigvecs = np.linalg.eigh(gram)
        unconverged = np.abs(eigvals - 1) > 1 / 2
        # The shift exceeds the rounding error of the sums, so Cholesky succeeds even on a singular Gram matrix.
        shift = (
            11
            * _MACHINE_EPSILON
            * (math.sqrt(n_rows) + width)
            * (np.trace(gram) or _MACHINE_EPSILON)
            * unconverged.any()
        )
        residual = (
            np.sqrt(np.abs(eigvals[unconverged, None]) + shift)
            * eigvecs.T[unconverged]
            @ r_factor
        )
        factors.append(np.linalg.cholesky(gram + shift * identity, upper=True))
        r_factor = factors[-1] @ r_factor
        if np.linalg.norm(residual) < _ZERO_TOLERANCE:
            return r_factor, len(factors)
    raise ArithmeticError(f"the vectors aren't orthonormal after {_MAX_PASSES} passes")


def _compute_gram_matrix(
    vectors: DataFrame,
    mean: np.ndarray,
    norm_bound: float,
    factors: Sequence[np.ndarray],
) -> np.ndarray:
    def accumulate_gram(batch: pa.RecordBatch, gram: np.ndarray) -> None:
        rows = reduce(
            solve_triangle,
            factors,
            (_to_fixed_width_matrix(batch["vector"], len(mean)) - mean) / norm_bound,
        )
        gram += rows.T @ rows

    return add_up(vectors, accumulate_gram, len(mean), len(mean))


def _select_finite_vectors(df: DataFrame, vector_col: str) -> DataFrame:
    return df.filter(is_finite_vector(column(vector_col))).select(
        column(vector_col).cast("array<double>").alias("vector")
    )


def _to_fixed_width_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Zero-pad or truncate lists to ``width`` columns. Truncated entries have no weight in any component."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    rows = np.zeros((len(vectors), lengths.max(initial=width)), order="F")
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return rows[:, :width]
