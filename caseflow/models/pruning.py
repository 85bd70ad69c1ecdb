"""Feature pruning: drop features that are highly correlated with, or linearly dependent on, others."""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame

from caseflow.features.matrix import FeatureMatrix
from caseflow.models.correlation import correlation_array
from caseflow.models.summary import MatrixSummary, summarize
from caseflow.models.triangles import (
    invert_triangular,
    singular_values_exceed,
    compute_r_factor,
)
from caseflow.models.wide.design import summarize_wide
from caseflow.models.wide.rank import RankTest, find_dependent_columns
from caseflow.runtime import local_table

CORRELATION_CUTOFF = 0.4
RANK_TOLERANCE = 0.1

CORRELATED = "correlated"
DEPENDENT = "dependent"

# Pairs whose r is this close to +1 are not flagged as correlated; the rank test handles them.
_PERFECT_CORRELATION_TOLERANCE = 1e-9

# Indicators can correlate at exactly the cutoff, where the result must not depend on summation order.
_ROUNDING_TOLERANCE = 1e-13

Correlations = TypeVar("Correlations", np.ndarray, Column)


@dataclass(frozen=True)
class PrunedTable:
    """The result of pruning a table's columns.

    Attributes:
        table: The remaining columns, values unchanged.
        report: One row per candidate ``feature`` with its pruning outcome.
        rank: The rank of the remaining features, if a rank test ran.
    """

    table: DataFrame
    report: DataFrame
    rank: int | None = None


@dataclass(frozen=True)
class RankReduction:
    """The result of ``reduce_to_full_rank``: per-column masks and the rank of the remaining columns."""

    redundant: np.ndarray
    examined: np.ndarray
    rank: int

    @property
    def dropped(self) -> np.ndarray:
        """Mask of the redundant columns that were examined before the reduction stopped."""
        return self.redundant & self.examined


def exceeds_correlation_cutoff(r: Correlations, cutoff: float) -> Correlations:
    """Flag correlations whose magnitude reaches the cutoff, excluding undefined values and +1."""
    threshold = cutoff - _ROUNDING_TOLERANCE
    return ((r >= threshold) | (r <= -threshold)) & (
        r < 1 - _PERFECT_CORRELATION_TOLERANCE
    )


def find_correlated_predecessors(
    names: Sequence[str], r: np.ndarray, cutoff: float
) -> dict[str, list[str]]:
    """Map each feature to a sorted list of the highly correlated features that precede it by name.

    A feature with any such predecessor is dropped, even if that predecessor is too: of a ~ b ~ c, only a is kept.
    """
    return {
        name: sorted(
            names[other]
            for other in np.flatnonzero(is_correlated)
            if names[other] < name
        )
        for name, is_correlated in zip(
            names, exceeds_correlation_cutoff(r, cutoff), strict=True
        )
    }


def singular_values(factor: np.ndarray) -> np.ndarray:
    """Return the singular values in descending order, zero-padded to one per column."""
    values = np.linalg.svdvals(factor)
    return np.pad(values, (0, factor.shape[1] - len(values)))


def reduce_to_full_rank(
    factor: np.ndarray, tolerance: float, protected: int = 0
) -> RankReduction:
    """Drop redundant columns from last to first until the remaining columns have full rank.

    Rank is the number of singular values above the absolute ``tolerance``. A column is redundant if removing it
    preserves the rank of the original matrix; this is not re-evaluated as columns are dropped. The first
    ``protected`` columns count towards the rank but are never dropped.
    """
    width = factor.shape[1]
    if _has_full_rank(factor, tolerance):
        return RankReduction(np.zeros(width, bool), np.zeros(width, bool), width)
    # By Haynsworth's inertia formula, removing column j preserves the rank if and only if entry (j, j) of the inverse of
    # XᵀX - tolerance² is negative. Compute it from the R factor of XᵀX + tolerance², which is never singular.
    inverse = tolerance * invert_triangular(
        compute_r_factor(np.vstack([factor, tolerance * np.eye(width)]))
    )
    inner_matrix = np.eye(width) - (2 + _ROUNDING_TOLERANCE) * (inverse.T @ inverse)
    redundant = (
        np.einsum("ij,ji->i", inverse, np.linalg.solve(inner_matrix, inverse.T)) < 0
    )

    def get_remaining_columns(stop: int) -> np.ndarray:
        return factor[:, ~redundant | (np.arange(width) < stop)]

    # Dropping more columns preserves full rank, so the stopping point can be found by binary search.
    stops = [index for index in reversed(range(protected, width)) if redundant[index]]
    stop_index = bisect_left(
        stops,
        True,
        key=lambda stop: _has_full_rank(get_remaining_columns(stop), tolerance),
    )
    if stop_index < len(stops):
        return RankReduction(
            redundant, np.arange(width) >= stops[stop_index], width - stop_index - 1
        )
    return RankReduction(
        redundant,
        np.arange(width) >= protected,
        int((singular_values(get_remaining_columns(protected)) > tolerance).sum()),
    )


def prune_design(
    names: Sequence[str], summary: MatrixSummary, cutoff: float, tolerance: float
) -> dict[str, str]:
    """Return the features to drop from a regression with an intercept, each mapped to its reason."""
    r = summary.correlations(range(1, len(names) + 1))
    pruned = {
        name: CORRELATED
        for name, predecessors in find_correlated_predecessors(names, r, cutoff).items()
        if predecessors
    }
    remaining = {
        index: name for index, name in enumerate(names, start=1) if name not in pruned
    }
    reduction = reduce_to_full_rank(
        summary.factor[:, [0, *remaining]], tolerance, protected=1
    )
    return pruned | {
        name: DEPENDENT
        for name, is_dropped in zip(
            remaining.values(), reduction.dropped[1:], strict=True
        )
        if is_dropped
    }


def compute_spectrum(
    df: DataFrame, names: Sequence[str], tolerance: float = RANK_TOLERANCE
) -> DataFrame:
    """Return the singular values and rank of the raw columns (nulls as 0), reporting values within tolerance as 0."""
    values = singular_values(_raw_factor(df, names))
    rank = int((values > tolerance).sum())
    rows = [
        (position, value if position <= rank else 0.0, rank)
        for position, value in enumerate(values, start=1)
    ]
    return local_table(
        df.sparkSession, rows, "position int, singular_value double, matrix_rank int"
    )


def remove_correlated(
    df: DataFrame, names: Sequence[str], cutoff: float = CORRELATION_CUTOFF
) -> PrunedTable:
    """Drop the later column by name from each highly correlated pair, using pairwise-complete rows."""
    predecessors_by_name = find_correlated_predecessors(
        names, correlation_array(df, names), cutoff
    )
    report = local_table(
        df.sparkSession,
        [
            (
                name,
                bool(predecessors),
                len(predecessors),
                min(predecessors, default=None),
            )
            for name, predecessors in predecessors_by_name.items()
        ],
        "feature string, dropped boolean, n_clashes int, cause string",
    )
    return PrunedTable(
        df.drop(*(name for name in names if predecessors_by_name[name])), report
    )


def remove_dependent(
    df: DataFrame, names: Sequence[str], tolerance: float = RANK_TOLERANCE
) -> PrunedTable:
    """Drop linearly dependent columns by applying ``reduce_to_full_rank`` to the raw values (nulls as 0)."""
    reduction = reduce_to_full_rank(_raw_factor(df, names), tolerance)
    report = local_table(
        df.sparkSession,
        zip(
            names,
            reduction.redundant,
            reduction.examined,
            reduction.dropped,
            strict=True,
        ),
        "feature string, redundant boolean, examined boolean, dropped boolean",
    )
    dropped_names = (
        name
        for name, is_dropped in zip(names, reduction.dropped, strict=True)
        if is_dropped
    )
    return PrunedTable(df.drop(*dropped_names), report, reduction.rank)


def sparse_rank(
    matrix: FeatureMatrix, widths: Sequence[int], tolerance: float = RANK_TOLERANCE
) -> list[int]:
    """Return the rank of the first n features for each n in ``widths``, for a sparse matrix of any width."""
    factor = summarize_wide(matrix).factor
    return [RankTest(factor, range(1, 1 + width), tolerance).rank for width in widths]


def remove_dependent_features(
    matrix: FeatureMatrix, tolerance: float = RANK_TOLERANCE
) -> tuple[FeatureMatrix, int]:
    """Prune a sparse matrix of any width as ``remove_dependent`` would, and return it with its remaining rank."""
    dropped_indices, rank = find_dependent_columns(
        summarize_wide(matrix).factor, range(1, 1 + len(matrix.names)), tolerance
    )
    dropped_names = {matrix.names[index] for index in dropped_indices}
    return (
        matrix.restrict([name for name in matrix.names if name not in dropped_names]),
        rank,
    )


def decorrelate(
    df: DataFrame,
    names: Sequence[str],
    cutoff: float = CORRELATION_CUTOFF,
    tolerance: float = RANK_TOLERANCE,
) -> PrunedTable:
    """Drop correlated columns, then linearly dependent ones. The report numbers the ``kept`` columns from 1."""
    uncorrelated_df = remove_correlated(df, names, cutoff).table
    candidates = [name for name in names if name in uncorrelated_df.columns]
    independent = remove_dependent(uncorrelated_df, candidates, tolerance)
    retained_names = [name for name in candidates if name in independent.table.columns]

    def build_report_row(name: str) -> tuple[str, str, int | None]:
        if name in retained_names:
            return name, "kept", retained_names.index(name) + 1
        return name, DEPENDENT if name in candidates else CORRELATED, None

    report = local_table(
        df.sparkSession,
        map(build_report_row, names),
        "feature string, outcome string, position int",
    )
    return PrunedTable(independent.table, report, independent.rank)


def _has_full_rank(factor: np.ndarray, tolerance: float) -> bool:
    return len(factor) >= factor.shape[1] and singular_values_exceed(
        compute_r_factor(factor), tolerance
    )


def _raw_factor(df: DataFrame, names: Sequence[str]) -> np.ndarray:
    return summarize(FeatureMatrix.from_columns(df, names)).factor[:, 1:]
