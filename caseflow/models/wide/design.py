"""Summary of a wide, sparse design matrix, at a per-row cost that scales with its non-zeros instead of its width.

Nearly all columns of such a matrix are *labels*: indicators and small counts. Their cross products are integers, which
Spark sums exactly. The few remaining columns, such as amounts and targets, form the *border* and would lose precision
that way. A second pass therefore computes their residuals against the labels, row by row, and reduces that narrow
matrix by QR. Any column subset can then be used without rereading the rows, and no width-by-width matrix is ever held.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    inline,
    lit,
    rint,
    zip_with,
)

from caseflow.features.matrix import FeatureMatrix, entry, with_sparse_entries
from caseflow.functions.columns import column
from caseflow.models.summary import summarize
from caseflow.models.triangles import compute_r_factor
from caseflow.models.wide.conjugate_gradients import LinearOperator
from caseflow.models.wide.crossing import BipartiteLinks
from caseflow.models.wide.entries import CooMatrix, split_into_blocks, unit_vectors
from caseflow.models.wide.label_factor import LabelFactor
from caseflow.models.wide.label_graph import (
    DEFAULT_BUDGET,
    Budget,
    LabelGraph,
    find_labels,
)
from caseflow.models.wide.vectors import (
    to_list_array,
    to_matrix,
    fits_in_task_memory,
    build_vector_table,
)
from caseflow.operators.skew import lookup_join
from caseflow.runtime import materialize

# Up to this many features, a single dense QR pass is faster. Both methods give the same results.
DENSE_WIDTH = 256

# A label column must be integer-valued, with at most this mean square.
_MAX_LABEL_MEAN_SQUARE = 16


@dataclass(frozen=True)
class ReducedDesign:
    """A subset of design columns with the labels partialled out. Vectors have one entry per selected column.

    Attributes:
        is_label: Mask of the selected columns that are labels.
        numbers: The indices of those labels in ``factor``.
        n_labels: The number of labels in the full design.
        factor: The factorisation of the selected labels.
        basis: For each border column, the weights that give its residual against the labels.
        triangle: The R factor of those residuals.
    """

    is_label: np.ndarray
    numbers: np.ndarray
    n_labels: int
    factor: LabelFactor
    basis: np.ndarray
    triangle: np.ndarray

    def without_last(self) -> Self:
        """Drop the last column, which must be a border column."""
        truncated = self.basis[:-1, :-1], self.triangle[:-1, :-1]
        return type(self)(
            self.is_label[:-1], self.numbers, self.n_labels, self.factor, *truncated
        )

    def solve_labels(self, vectors: np.ndarray) -> np.ndarray:
        """Multiply by the inverse of the labels' Gram matrix, zero-padded for the border columns."""
        rhs = np.zeros((self.n_labels, vectors.shape[1]))
        solution = np.zeros(vectors.shape)
        rhs[self.numbers] = vectors[self.is_label]
        if rhs.any():
            solution[self.is_label] = self.factor.solve(rhs)[self.numbers]
        return solution

    def label_diagonal(self, exact: bool = True) -> np.ndarray:
        """Return the diagonal of the zero-padded inverse, or a lower bound as in ``LabelFactor.inverse_diagonal``."""
        diagonal = np.zeros(len(self.is_label))
        diagonal[self.is_label] = self.factor.inverse_diagonal(exact)[self.numbers]
        return diagonal

    def label_diagonal_at(self, places: np.ndarray) -> np.ndarray:
        """Return the exact entries of ``label_diagonal`` at the given indices, at the cost of one solve each."""
        size, chunks = len(self.is_label), [np.zeros(0)]
        for block in split_into_blocks(places, self.n_labels):
            chunks.append(
                self.solve_labels(unit_vectors(size, block))[
                    block, np.arange(len(block))
                ]
            )
        return np.concatenate(chunks)


@dataclass(frozen=True)
class BorderedFactor:
    """Factorisation of label columns F and border columns B as ``B = F @ explained`` plus a residual orthogonal to F.

    Attributes:
        is_label: Mask of the columns that are labels.
        graph: The labels' Gram matrix, ``F.T @ F``.
        coupling: The cross products ``F.T @ B``.
        whole: The factorisation of all labels.
        explained: The coefficients from regressing each border column on the labels.
        rest: The R factor of the residual.
        budget: The driver memory limits for later factorisations.
    """

    is_label: np.ndarray
    graph: LabelGraph
    coupling: np.ndarray
    whole: LabelFactor
    explained: np.ndarray
    rest: np.ndarray
    budget: Budget

    @classmethod
    def of_rows(cls, rows: DataFrame, is_candidate: np.ndarray, budget: Budget) -> Self:
        """Factorise materialised sparse rows. Only the columns marked in ``is_candidate`` can become labels."""
        is_label, graph, coupling = find_labels(rows, is_candidate, budget)
        full_factor = LabelFactor(graph, np.ones(len(coupling), bool), 0.0, budget)
        coefficients = full_factor.solve(coupling)
        residual_factor = _compute_residual_r_factor(
            rows, is_label, coefficients, graph.crossing
        )
        return cls(
            is_label,
            graph,
            coupling,
            full_factor,
            coefficients,
            residual_factor,
            budget,
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        """The Euclidean norm of each column."""
        border_squares = np.sum(self.rest**2, axis=0) + np.sum(
            self.explained * self.coupling, axis=0
        )
        return np.sqrt(
            self._interleaved(self.graph.diagonal, border_squares).clip(min=0)
        )

    def products_with(self, index: int) -> np.ndarray:
        """Return the dot product of each column with the column at ``index``, which must be a border column."""
        border_index = np.count_nonzero(~self.is_label[:index])
        coupling = self.coupling[:, border_index]
        return self._interleaved(
            coupling, self.rest[:, border_index] @ self.rest + coupling @ self.explained
        )

    def gram_times(self, columns: Sequence[int], vectors: np.ndarray) -> np.ndarray:
        """Multiply the Gram matrix of the given columns by ``vectors``."""
        padded = np.zeros((len(self.is_label), vectors.shape[1]))
        padded[columns] = vectors
        labels = padded[self.is_label]
        border = padded[~self.is_label]
        padded[self.is_label] = self.graph.times(labels) + self.coupling @ border
        padded[~self.is_label] = (
            self.coupling.T @ (labels + self.explained @ border)
            + self.rest.T @ self.rest @ border
        )
        return padded[columns]

    def gram_of(self, columns: Sequence[int]) -> LinearOperator:
        """Return ``gram_times`` as a reusable operator. Links that fit the budget are collected once, not per product."""
        is_selected = np.zeros(len(self.is_label), bool)
        is_selected[columns] = True
        graph = self.graph.among(is_selected[self.is_label], self.budget)
        return partial(replace(self, graph=graph).gram_times, columns)

    def reduce(self, columns: Sequence[int], shift: float = 0.0) -> ReducedDesign:
        """Partial the labels out of the given columns, after subtracting ``shift`` from the labels' sums of squares."""
        columns = np.asarray(columns, int)
        n_labels = len(self.coupling)
        is_label = self.is_label[columns]
        indices = self._interleaved(*map(np.arange, self.coupling.shape))[columns]
        labels = indices[is_label]
        border = indices[~is_label]
        label_mask = np.zeros(n_labels, bool)
        label_mask[labels] = True
        factor = self.whole
        coefficients = self.explained[:, border]
        residual_factor = self.rest[:, border]
        if shift or not label_mask.all():
            factor = LabelFactor(self.graph, label_mask, shift, self.budget)
            full_coefficients = coefficients
            coefficients = factor.solve(self.coupling[:, border])
            residual_factor = np.vstack(
                [
                    residual_factor,
                    self._triangle_of_labels(full_coefficients - coefficients),
                ]
            )
        return ReducedDesign(
            is_label,
            labels,
            n_labels,
            factor,
            _basis(is_label, coefficients[labels]),
            compute_r_factor(residual_factor),
        )

    def _triangle_of_labels(self, weights: np.ndarray) -> np.ndarray:
        """Return a factor of ``F @ weights``. Cross products use only an orthonormal basis, to avoid losing precision."""
        norms = np.sqrt(self.graph.diagonal)[:, None]
        basis, r_factor = np.linalg.qr(weights * norms)
        basis /= np.where(norms > 0, norms, np.inf)
        eigenvalues, eigenvectors = np.linalg.eigh(self.graph.inner_products(basis))
        return np.sqrt(eigenvalues.clip(min=0))[:, None] * eigenvectors.T @ r_factor

    def _interleaved(
        self, label_values: np.ndarray, border_values: np.ndarray
    ) -> np.ndarray:
        merged = np.empty(len(self.is_label), border_values.dtype)
        merged[self.is_label], merged[~self.is_label] = label_values, border_values
        return merged


@dataclass(frozen=True)
class WideSummary:
    """Summary of the matrix ``[1, features..., targets...]``. Each array has one entry per column.

    Attributes:
        rows: The matrix itself, materialised in sparse form.
        n_rows: The row count.
        factor: The factorisation of the matrix.
        low: The minimum values.
        high: The maximum values.
        n_nonzero: The counts of non-zero values.
        n_ones: The counts of values equal to 1.
    """

    rows: DataFrame
    n_rows: int
    factor: BorderedFactor
    low: np.ndarray
    high: np.ndarray
    n_nonzero: np.ndarray
    n_ones: np.ndarray

    def is_binary(self, index: int) -> bool:
        """Return whether a column contains only 0 and 1."""
        return bool(self.n_nonzero[index] == self.n_ones[index])

    def products_with(self, target: int) -> np.ndarray:
        """Return the dot product of each column with a target column."""
        return self.factor.products_with(target)


def is_wide(matrix: FeatureMatrix) -> bool:
    """Return whether the matrix is sparse and wide enough for ``summarize_wide`` to be faster than dense QR."""
    return matrix.is_sparse and len(matrix.names) > DENSE_WIDTH


def summarize_wide(
    matrix: FeatureMatrix, targets: Sequence[str] = (), budget: Budget = DEFAULT_BUDGET
) -> WideSummary:
    """Summarise a sparse matrix with non-null targets. This takes three passes, or more if attributes are crossed."""
    width = 1 + len(matrix.names) + len(targets)
    entries = concat(
        array(entry(lit(0), lit(1))),
        zip_with("indices", "values", lambda index, value: entry(index + 1, value)),
        *(
            array(entry(lit(index), column(name)))
            for index, name in enumerate(targets, width - len(targets))
        ),
    )
    rows = materialize(
        with_sparse_entries(matrix.rows, entries).select("indices", "values")
    )
    n_nonzero, n_ones, n_non_integer, sums_of_squares, minima, maxima = (
        _profile_columns(rows, width)
    )
    n_rows = int(n_nonzero[0])
    is_candidate = (n_non_integer == 0) & (
        sums_of_squares <= _MAX_LABEL_MEAN_SQUARE * n_rows
    )
    is_candidate[0] = is_candidate[1 + len(matrix.names) :] = False
    has_zero = n_nonzero < n_rows
    minima = np.where(has_zero, np.minimum(minima, 0), minima)
    maxima = np.where(has_zero, np.maximum(maxima, 0), maxima)
    factor = BorderedFactor.of_rows(rows, is_candidate, budget)
    return WideSummary(
        rows, n_rows, factor, minima, maxima, n_nonzero.astype(int), n_ones.astype(int)
    )


def _profile_columns(rows: DataFrame, width: int) -> np.ndarray:
    """Aggregate each column's non-zero values: count, count of ones, count of non-integers, sum of squares, min, max."""
    value = col("values")
    counts = count("*"), count_if(value == 1), count_if(value != rint(value))
    entries_df = rows.select(inline(arrays_zip("indices", "values")))
    stats_table = (
        entries_df.groupBy("indices")
        .agg(*counts, F.sum(value * value), F.min(value), F.max(value))
        .toArrow()
    )
    indices, *stats = (values.to_numpy() for values in stats_table.columns)
    profile = np.zeros((len(stats), width))
    profile[:, indices] = stats
    return profile


def _basis(is_label: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    basis = np.empty((len(is_label), coefficients.shape[1]), order="F")
    basis[is_label], basis[~is_label] = -coefficients, np.eye(coefficients.shape[1])
    return basis


def _compute_residual_r_factor(
    rows: DataFrame,
    is_label: np.ndarray,
    coefficients: np.ndarray,
    crossing: BipartiteLinks | None,
) -> np.ndarray:
    """Compute the R factor of the border residuals by reducing each batch to its own R factor and merging those."""
    basis, width, non_leaf_columns = (
        _basis(is_label, coefficients),
        coefficients.shape[1],
        None,
    )
    if crossing and not fits_in_task_memory(basis):
        leaves = np.delete(np.flatnonzero(is_label), crossing.centres)
        non_leaf_columns = np.delete(np.arange(len(basis)), leaves)
        rows, basis = (
            _with_leaf_weights(rows, is_label, leaves, basis),
            basis[non_leaf_columns],
        )

    def compute_residuals(batch: pa.RecordBatch) -> np.ndarray:
        entries = CooMatrix.of_batch(batch)
        if non_leaf_columns is None:
            return entries.times(basis, batch.num_rows)
        is_leaf = entries.columns == batch["leaf"].to_numpy()[entries.rows]
        leaf_entries = entries[is_leaf]
        other_entries = entries[~is_leaf]
        residuals = replace(
            other_entries,
            columns=np.searchsorted(non_leaf_columns, other_entries.columns),
        ).times(basis, batch.num_rows)
        return residuals + replace(leaf_entries, columns=leaf_entries.rows).times(
            to_matrix(batch["vector"], width), batch.num_rows
        )

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"values": to_list_array(compute_r_factor(compute_residuals(batch)))}
            )

    # Materialise first: summarising the R factors in the same stage would need a second Python worker per task.
    r_factors_df = materialize(rows.mapInArrow(reduce_batches, "values array<double>"))
    return summarize(
        FeatureMatrix(r_factors_df, tuple(map(str, range(width))))
    ).triangle(range(1, 1 + width))


def _with_leaf_weights(
    rows: DataFrame, is_label: np.ndarray, leaves: np.ndarray, basis: np.ndarray
) -> DataFrame:
    """Add each row's single ``leaf`` and join that leaf's weights as ``vector``. Rows without a leaf get zeros."""
    first_leaf = int(leaves[0])
    last_leaf = int(leaves[-1])
    border = np.flatnonzero(~is_label).tolist()
    leaf_indices = F.filter(
        "indices",
        lambda index: index.between(first_leaf, last_leaf) & ~index.isin(border),
    )
    keyed_df = rows.withColumn("leaf", coalesce(get(leaf_indices, 0), lit(len(basis))))
    weights_df = materialize(
        build_vector_table(rows.sparkSession, np.pad(basis, [(0, 1), (0, 0)]), "leaf")
    )
    return lookup_join(keyed_df, weights_df, ["leaf"])
