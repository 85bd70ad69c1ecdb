"""Tests that the sparse factorization matches dense ranks, dropped columns and inverses with every label solver."""

import numpy as np
import pandas as pd
import pytest

from caseflow.models.pruning import reduce_to_full_rank
from caseflow.models.triangles import compute_r_factor
from caseflow.models.wide.conjugate_gradients import (
    NonPositiveCurvatureError,
    conjugate_gradients,
)
from caseflow.models.wide.design import BorderedFactor
from caseflow.models.wide.entries import CooMatrix
from caseflow.models.wide.label_factor import LabelFactor
from caseflow.models.wide.label_graph import Budget, LabelGraph
from caseflow.models.wide.least_squares import compute_covariance
from caseflow.models.wide.rank import RankTest, find_dependent_columns
from tests import brute_force

BUDGETS = {
    "eliminated": Budget(),
    "dense cores": Budget(pivot_links=2),
    "conjugate gradients": Budget(pivot_links=2, dense_core=0),
}
parametrize_budgets = pytest.mark.parametrize("budget", BUDGETS.values(), ids=BUDGETS)


def make_random_design(seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a random design matrix and a boolean mask of its label columns.

    The matrix has an intercept plus a random subset of nested and crossed one-hot labels, a count,
    and amounts that are collinear with each other or with a label.
    """
    rng = np.random.default_rng(seed)
    n_rows = rng.integers(8, 120)
    nested = rng.integers(14, size=n_rows)
    crossed = rng.integers(6, size=n_rows)
    labels = np.column_stack(
        [
            np.eye(14)[nested],
            np.eye(5)[nested // 3],
            np.eye(6)[crossed],
            rng.poisson(0.3, n_rows),
        ]
    )
    amount_a, amount_b = rng.integers(10**7, size=(2, n_rows))
    amounts = np.column_stack(
        [amount_a, amount_b, amount_a + amount_b, 1e6 * (nested % 2), 1e-3 * crossed**2]
    )
    selected = rng.permutation(31)[: rng.integers(12, 32)]
    return np.column_stack(
        [np.ones(n_rows), np.hstack([labels, amounts])[:, selected]]
    ), np.append(False, selected < 26)


def build_factor(
    design: np.ndarray, is_label: np.ndarray, budget: Budget
) -> BorderedFactor:
    labels = design[:, is_label]
    border = design[:, ~is_label]
    gram = labels.T @ labels
    rows, columns = np.nonzero(np.triu(gram, 1))
    graph = LabelGraph(
        np.diag(gram),
        CooMatrix(rows, columns, gram[rows, columns]),
        np.zeros(len(gram)),
    )
    label_factor = LabelFactor(graph, np.ones(len(gram), bool), 0.0, budget)
    coefficients = label_factor.solve(labels.T @ border)
    residual_factor = compute_r_factor(border - labels @ coefficients)
    return BorderedFactor(
        is_label,
        graph,
        labels.T @ border,
        label_factor,
        coefficients,
        residual_factor,
        budget,
    )


@parametrize_budgets
def test_rank_matches_svd_rank(budget):
    for seed in range(60):
        design, is_label = make_random_design(seed)
        factor = build_factor(design, is_label, budget)
        for columns in (
            range(design.shape[1]),
            np.flatnonzero(is_label),
            range(1, design.shape[1], 2),
            [],
        ):
            singular_values = np.linalg.svdvals(design[:, columns])
            for tolerance in (0.1, 0.73, 2.1):
                assert RankTest(factor, columns, tolerance).rank == np.count_nonzero(
                    singular_values > tolerance
                )


@parametrize_budgets
def test_dropped_columns_match_dense_pruning(budget):
    for seed in range(60):
        design, is_label = make_random_design(seed)
        protected = seed % 2
        tolerance = (0.1, 0.1, 0.45)[seed % 3]
        factor = build_factor(design, is_label, budget)
        dropped, rank = find_dependent_columns(
            factor, range(len(is_label)), tolerance, protected
        )
        expected = reduce_to_full_rank(compute_r_factor(design), tolerance, protected)
        assert (dropped[::-1], rank) == (
            np.flatnonzero(expected.dropped).tolist(),
            expected.rank,
        )
        if seed % 6 == 0:
            assert dropped == [
                name
                for name, flags in brute_force.trace_rank_pruning(
                    pd.DataFrame(design)
                ).items()
                if flags[2]
            ]


@parametrize_budgets
def test_covariance_matches_dense_inverse_when_columns_are_full_rank(budget):
    for seed in range(60):
        design, is_label = make_random_design(seed)
        factor = build_factor(design, is_label, budget)
        all_columns = list(range(len(is_label)))
        scale = np.abs(design).max(axis=0).clip(min=1e-9)
        assert bool(compute_covariance(factor, all_columns)) == (
            np.linalg.matrix_rank(design / scale) == len(all_columns)
        )
        independent_cols = []
        for index in all_columns:
            independent_cols += [index] * int(
                np.linalg.matrix_rank((design / scale)[:, [*independent_cols, index]])
                > len(independent_cols)
            )
        pseudoinverse = np.linalg.pinv((design / scale)[:, independent_cols])
        expected = pseudoinverse @ pseudoinverse.T
        actual = compute_covariance(factor, independent_cols)
        col_scales = scale[independent_cols]
        np.testing.assert_allclose(
            actual.diagonal * col_scales**2, np.diag(expected), rtol=1e-7
        )
        np.testing.assert_allclose(
            actual.variances([0, 2]), actual.diagonal[[0, 2]], rtol=1e-7
        )
        np.testing.assert_allclose(
            actual.solve(np.diag(col_scales)) * col_scales[:, None],
            expected,
            atol=1e-7 * expected.max(),
        )


def test_conjugate_gradients_batches_matrix_products_and_detects_non_positive_curvature():
    matrix = np.diag([1.0, 1, 2, 2, 5])
    rhs = np.column_stack([np.arange(1.0, 6), np.zeros(5), np.eye(5)[0]])
    solution, n_products = conjugate_gradients(matrix.dot, rhs, np.copy, 1e-12)
    assert n_products == 3 and np.allclose(matrix @ solution, rhs)
    with pytest.raises(NonPositiveCurvatureError) as exc_info:
        conjugate_gradients((matrix - 1.5 * np.eye(5)).dot, rhs[:, :1], np.copy, 1e-12)
    assert (
        exc_info.value.direction @ (matrix - 1.5 * np.eye(5)) @ exc_info.value.direction
        <= 0
    )
