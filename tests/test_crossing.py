"""Tests for the direct solve of a high-cardinality attribute crossed with low-cardinality ones, with links kept in a table."""

from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from caseflow.models.pruning import reduce_to_full_rank
from caseflow.models.regression import prepare_regressions
from caseflow.models.triangles import compute_r_factor
from caseflow.models.wide import label_graph
from caseflow.models.wide.design import summarize_wide
from caseflow.models.wide.label_graph import Budget
from caseflow.models.wide.rank import RankTest, find_dependent_columns
from tests import brute_force
from tests.test_wide_models import make_categorical_matrix, make_sparse_matrix


def one_hot_encode(**labels: np.ndarray) -> pd.DataFrame:
    return pd.concat(
        (
            pd.get_dummies(values, name, dtype=float).iloc[:, :-1]
            for name, values in labels.items()
        ),
        axis=1,
    )


def test_crossed_attribute_is_fitted_without_iterating_over_rows(spark, monkeypatch):
    monkeypatch.setattr(
        label_graph, "add_up", Mock(side_effect=AssertionError("a pass over the rows"))
    )
    rng = np.random.default_rng(0)
    features = one_hot_encode(
        **{
            name: rng.integers(size, size=4000)
            for name, size in zip("abc", (9, 300, 40), strict=True)
        }
    )
    target = features.iloc[:, ::7].sum(axis=1) + rng.normal(size=4000)
    zero_link_budget = Budget(
        hubs=0, links_per_label=0, spare_links=0, dense_core=64, crossing_links=0
    )
    regression = prepare_regressions(
        make_sparse_matrix(spark, features, y=target), ["y"], zero_link_budget
    )["y"]
    fit = regression.ols(regression.names)
    expected = brute_force.ols(features, target)
    np.testing.assert_allclose(fit.coefficients, expected.terms.coefficient, rtol=1e-7)
    np.testing.assert_allclose(fit.std_errors, expected.terms.std_error, rtol=1e-8)


def test_crossed_design_ranks_and_dropped_columns_match_dense_reference(spark):
    fine, other = np.random.default_rng(1).integers([[200], [6]], size=(2, 700))
    features = one_hot_encode(
        coarse=fine // 40, fine=fine, middle=fine // 10, other=other
    ).assign(amount=1e6 * (fine % 2))
    factor = summarize_wide(
        make_sparse_matrix(spark, features), budget=Budget(spare_links=0)
    ).factor
    design = np.column_stack([np.ones(700), features])
    assert factor.graph.crossing and not len(factor.graph.links)
    for columns in (
        range(design.shape[1]),
        range(1, 4),
        range(20, 90),
        range(1, design.shape[1], 2),
    ):
        singular_values = np.linalg.svdvals(design[:, columns])
        for tolerance in (0.1, 0.73, 2.1):
            assert RankTest(factor, columns, tolerance).rank == np.count_nonzero(
                singular_values > tolerance
            )
    dropped, rank = find_dependent_columns(
        factor, range(design.shape[1]), 0.1, protected=1
    )
    expected = reduce_to_full_rank(compute_r_factor(design), 0.1, protected=1)
    assert (dropped[::-1], rank) == (
        np.flatnonzero(expected.dropped).tolist(),
        expected.rank,
    )
    vector = np.arange(design.shape[1])[:, None] + 1.0
    assert factor.gram_times(list(range(len(vector))), vector) == pytest.approx(
        design.T @ (design @ vector)
    )


def test_low_cardinality_attributes_do_not_widen_task_weights(spark):
    matrix = make_categorical_matrix(
        spark, 150_000, [5000, 60], ["id % 5000", "(id div 5000 + id % 5000) % 60"]
    )
    factor = summarize_wide(matrix).factor
    assert factor.explained.shape == (5060, 1)
    assert [
        RankTest(factor, range(1, 1 + width), 0.1).rank for width in (5000, 5060)
    ] == [5000, 5059]
