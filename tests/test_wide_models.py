"""Tests that wide design matrices produce the same results as dense NumPy reference implementations."""

import tracemalloc
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from caseflow.features.encoding import DesignMatrix
from caseflow.features.matrix import FeatureMatrix
from caseflow.models.collinearity import condition_number, compute_vif
from caseflow.models.elimination import run_backward_elimination
from caseflow.models.group_effects import estimate_group_effects
from caseflow.models.pruning import remove_dependent_features
from caseflow.models.regression import Regression, WideRegression, prepare_regressions
from caseflow.models.sparse_correlation import correlated_pairs
from caseflow.models.summary import summarize
from caseflow.models.wide import design, logistic
from caseflow.models.wide.design import summarize_wide
from caseflow.models.wide.label_graph import Budget
from caseflow.models.wide.rank import RankTest
from caseflow.models.wide.spectrum import largest_eigenvalue
from caseflow.queries import analyses
from caseflow.runtime import local_table, materialize
from tests import brute_force
from tests.support import assert_rows_equal, to_sorted_tuples


def make_sparse_matrix(spark, features: pd.DataFrame, **extra_columns) -> FeatureMatrix:
    sparse_rows = [
        (np.flatnonzero(row), row[row != 0]) for row in features.to_numpy(float)
    ]
    schema = ", ".join(
        [
            "indices array<int>, values array<double>",
            *(f"{name} double" for name in extra_columns),
        ]
    )
    df = local_table(
        spark,
        [
            (*row, *extras)
            for row, *extras in zip(sparse_rows, *extra_columns.values(), strict=True)
        ],
        schema,
    )
    return FeatureMatrix(materialize(df.repartition(3)), tuple(features))


def make_collinear_features(n_rows: int, n_labels: int) -> pd.DataFrame:
    """Build sparse indicators and numeric columns in the millions, both including linearly dependent columns."""
    rng = np.random.default_rng(0)
    indicators = pd.get_dummies(
        rng.integers(n_labels, size=n_rows), prefix="code", dtype=float
    )
    first, second, third, side = *rng.integers(10**7, size=(3, n_rows)), rng.integers(
        3, size=n_rows
    )
    indicators = indicators.assign(
        twin=indicators.iloc[:, 5],
        pair=indicators.iloc[:, 6:8].sum(axis=1),
        left=side == 0,
        right=side == 1,
    )
    amounts = {
        "first": first,
        "second": second,
        "shifted": third + 1e9,
        "third": third,
        "opposite": -first,
    }
    return indicators.assign(**amounts, flat=0.7, tiny=1e-7 * side).astype(float)


def test_correlated_pairs_match_numpy_with_6k_features(spark):
    features = make_collinear_features(7000, 25_000)
    names = list(features)
    values = features.to_numpy()
    centred = values - values.mean(axis=0)
    normalized = centred / np.where(
        np.ptp(values, axis=0) > 0, np.linalg.norm(centred, axis=0), np.inf
    )
    corr = normalized.T @ normalized
    pairs = np.argwhere((np.abs(corr) >= 0.4) & (corr < 1 - 1e-9))
    expected = [
        (names[i], names[j], corr[i, j]) for i, j in pairs if names[i] < names[j]
    ]
    assert len(names) > 6000 and {("left", "right"), ("first", "opposite")} < {
        pair[:2] for pair in expected
    }
    assert_rows_equal(
        correlated_pairs(DesignMatrix.of(make_sparse_matrix(spark, features))), expected
    )


def test_sparse_summary_matches_dense_precision(spark):
    features = make_collinear_features(900, 330)
    target = (
        3 * features.iloc[:, :20].sum(axis=1)
        + features["first"] / 1e6
        + np.random.default_rng(1).normal(size=900)
    )
    matrix = make_sparse_matrix(spark, features, y=target)
    sparse = summarize_wide(matrix, ["y"])
    dense = summarize(matrix, ["y"])
    for name in ("n_rows", "low", "high", "n_nonzero", "n_ones"):
        np.testing.assert_array_equal(getattr(sparse, name), getattr(dense, name))
    singular_values = np.linalg.svdvals(dense.triangle(range(len(dense.low))))
    for tolerance in (
        1e-3,
        0.1,
        0.95,
        1.9,
        30,
        *singular_values[:8] * (1 - 1e-9),
        *singular_values[:8] * (1 + 1e-9),
    ):
        assert RankTest(
            sparse.factor, range(len(singular_values)), tolerance
        ).rank == np.count_nonzero(singular_values > tolerance)

    result = run_backward_elimination(prepare_regressions(matrix, ["y"])["y"])
    dense_regression = Regression(matrix.names, dense, len(matrix.names) + 1)
    assert (
        result.pruned == run_backward_elimination(dense_regression).pruned
        and "dependent" in result.pruned.values()
    )
    remaining = [name for name in matrix.names if name not in result.pruned]
    for step, candidate in enumerate(result.candidates):
        if step % 40 == 39 or not candidate.dropped:
            fit = brute_force.ols(features[remaining], target)
            assert (candidate.term, candidate.p_value) == pytest.approx(
                (fit.weakest(), fit.p_value(fit.weakest()))
            )
        remaining.remove(candidate.term)


def make_crossed_features(n_rows: int, n_labels: int) -> pd.DataFrame:
    rng = np.random.default_rng(2)
    dummies = (
        pd.get_dummies(rng.integers(n_labels, size=n_rows), prefix, dtype=float).iloc[
            :, :-1
        ]
        for prefix in "ab"
    )
    return pd.concat(dummies, axis=1).assign(amount=1e6 * rng.normal(size=n_rows) + 1e8)


def make_categorical_matrix(
    spark,
    n_rows: int,
    cardinalities: list[int],
    label_exprs: list[str],
    target_expr: str = "0D",
) -> FeatureMatrix:
    """One-hot encode categorical columns defined as SQL over ``id``; ``target_expr`` can reference them as l0, l1, etc."""
    label_columns = (f"int({expr}) AS l{i}" for i, expr in enumerate(label_exprs))
    labels_df = spark.range(n_rows, numPartitions=4).selectExpr("id", *label_columns)
    indices = ", ".join(
        f"l{i} + {sum(cardinalities[:i])}" for i in range(len(cardinalities))
    )
    encoded_df = labels_df.selectExpr(
        f"array({indices}) AS indices",
        f"array_repeat(1D, {len(cardinalities)}) AS values",
        f"{target_expr} AS y",
    )
    return FeatureMatrix(
        materialize(encoded_df),
        tuple(f"x{index:06d}" for index in range(sum(cardinalities))),
    )


@pytest.fixture
def little_memory():
    """Fail the test if peak memory traced by tracemalloc reaches 300 MB."""
    tracemalloc.start()
    yield
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 300e6


def test_ols_on_crossed_labels_matches_reference_with_zero_driver_budget(spark):
    features = make_crossed_features(4000, 140)
    target = (
        features.iloc[:, :200:7].sum(axis=1)
        + features.amount / 1e6
        + np.random.default_rng(3).normal(size=4000)
    )
    zero_budget = Budget(hubs=0, links_per_label=0, spare_links=0, dense_core=0)
    regression = prepare_regressions(
        make_sparse_matrix(spark, features, y=target), ["y"], zero_budget
    )["y"]
    fit = regression.ols(regression.names)
    expected = brute_force.ols(features, target)
    assert len(regression.summary.factor.graph.links) == 0
    np.testing.assert_allclose(fit.coefficients, expected.terms.coefficient, rtol=1e-7)
    np.testing.assert_allclose(fit.std_errors, expected.terms.std_error, rtol=1e-8)
    assert (fit.r_squared, fit.log_likelihood) == pytest.approx(
        (expected.r_squared, expected.log_likelihood)
    )


def test_ols_scales_to_two_crossed_columns_of_50k_labels(spark, little_memory):
    label_exprs = ["id % 50000", "pmod(xxhash64(id), 50000)"]
    matrix = make_categorical_matrix(
        spark, 900_000, [50_000] * 2, label_exprs, "3D + l0 % 7 - l1 % 5"
    )
    regression = prepare_regressions(
        matrix.restrict(matrix.names[1:50_000] + matrix.names[50_001:]), ["y"]
    )["y"]
    # Each reference label has so few rows that the remaining indicators are nearly collinear with the intercept.
    assert RankTest(regression.summary.factor, range(99_999), 0.1).rank == 99_997
    fit = regression.ols(regression.names)
    effects = np.arange(1, 50_000) % 7, -(np.arange(1, 50_000) % 5)
    np.testing.assert_allclose(
        fit.coefficients, np.concatenate([[3], *effects]), atol=1e-6
    )


def test_removes_nested_labels_with_100k_features(spark, little_memory):
    label_exprs = ["id % 75000", "id % 75000 div 3", "id % 75000 div 75"]
    matrix = make_categorical_matrix(
        spark, 150_000, [75_000, 25_000, 1000], label_exprs
    )
    independent, rank = remove_dependent_features(matrix)
    assert independent.names == matrix.names[:75_000] and rank == 75_000


def test_elimination_downdates_match_refits_with_6k_labels(spark, little_memory):
    label_exprs = ["id % 6001", "pmod(xxhash64(id), 12)"]
    target_expr = "if(l0 < 50, 4, 0) + l1 / 4 + pmod(xxhash64(id, 1), 1000) / 300"
    matrix = make_categorical_matrix(
        spark, 40_000, [6001, 12], label_exprs, target_expr
    )
    regression = prepare_regressions(
        matrix.restrict(matrix.names[:6000] + matrix.names[6001:-1]), ["y"]
    )["y"]
    result = run_backward_elimination(regression)
    assert (
        set(matrix.names[:50]) < set(result.fit.features)
        and len(result.candidates) > 5000
    )
    remaining = dict.fromkeys(
        name for name in regression.names if name not in result.pruned
    )
    for step, candidate in enumerate(result.candidates):
        if step % 500 == 250 or not candidate.dropped:
            assert (candidate.term, candidate.p_value) == pytest.approx(
                regression.ols(list(remaining)).weakest()
            )
        del remaining[candidate.term]


def test_wide_logit_matches_reference_newton_solver(spark, monkeypatch):
    aggregation_spy = Mock(wraps=logistic.add_up)
    monkeypatch.setattr(logistic, "add_up", aggregation_spy)
    features = make_crossed_features(9000, 135)
    signal = features.iloc[:, ::9].sum(axis=1) + (features.amount - 1e8) / 2e6
    target = (signal + np.random.default_rng(4).logistic(size=9000) > 0) * 1.0
    regression = prepare_regressions(
        make_sparse_matrix(spark, features, y=target), ["y"]
    )["y"]
    fit = regression.auto(regression.names)
    expected = brute_force.logit(features, target)
    assert isinstance(regression, WideRegression) and fit.model == "logit"
    np.testing.assert_allclose(fit.coefficients, expected.terms.coefficient, rtol=1e-6)
    np.testing.assert_allclose(fit.std_errors, expected.terms.std_error, rtol=1e-7)
    assert fit.log_likelihood == pytest.approx(expected.log_likelihood)
    assert (
        max(np.prod(call.args[2:]) for call in aggregation_spy.call_args_list)
        < len(regression.names) + 10
    )

    aggregation_spy.reset_mock()
    remaining = [name for name in fit.features if name != fit.weakest()[0]]
    refit = regression.auto(remaining)
    expected = brute_force.logit(features[remaining], target)
    np.testing.assert_allclose(
        refit.coefficients, expected.terms.coefficient, rtol=1e-6
    )
    np.testing.assert_allclose(refit.std_errors, expected.terms.std_error, rtol=1e-7)
    assert aggregation_spy.call_count <= 5


@pytest.mark.parametrize(
    "values", [[3.0], [0.0, 0.0], [2.0] * 50, np.linspace(1, 2, 3000)], ids=len
)
def test_computes_largest_eigenvalue_from_matrix_vector_products(values):
    actual = largest_eigenvalue(
        lambda vectors: np.array(values)[:, None] * vectors, len(values)
    )
    assert actual == pytest.approx(max(values), rel=1e-9)


def test_collinearity_diagnostics_match_dense_design_matrix(spark):
    features = make_crossed_features(1500, 20)
    features["blend"] = (
        features.iloc[:, :9].sum(axis=1)
        + np.random.default_rng(6).normal(size=1500) / 20
    )
    matrix = make_sparse_matrix(spark, features.assign(twin=features.a_3))
    names = list(features)
    expected_vif = np.diag(np.linalg.inv(features.corr()))
    zero_budget = Budget(hubs=0, links_per_label=0, spare_links=0, dense_core=0)
    for summary in (summarize(matrix), summarize_wide(matrix)):
        assert condition_number(matrix, summary, names) == pytest.approx(
            np.linalg.cond(features.assign(ones=1.0))
        )
        assert_rows_equal(
            compute_vif(matrix, summary, names),
            list(zip(names, 1 - 1 / expected_vif, expected_vif)),
        )
        assert_rows_equal(
            compute_vif(matrix, summary, ["a_3", "twin"]),
            [("a_3", None, None), ("twin", None, None)],
        )
        assert compute_vif(matrix, summary, []).isEmpty()
        assert condition_number(matrix, summary, []) == pytest.approx(1)
    vector = np.arange(len(names))[:, None] + 1.0
    factor = summarize_wide(matrix, budget=zero_budget).factor
    product = factor.gram_times(list(range(1, len(names) + 1)), vector)
    np.testing.assert_allclose(product, features.T @ (features @ vector), rtol=1e-9)


def test_collinearity_diagnostics_scale_to_50k_features(spark, little_memory):
    matrix = make_categorical_matrix(spark, 200_000, [50_000], ["id % 50000"])
    summary = summarize_wide(matrix)
    names = matrix.names[:-1]
    # With equal label counts, the extreme eigenvalues come from the 2x2 Gram matrix of the intercept and the normalized indicator sum.
    min_eigenvalue, max_eigenvalue = np.linalg.eigvalsh(
        [[200_000, 4 * 49_999**0.5], [4 * 49_999**0.5, 4]]
    )
    assert condition_number(matrix, summary, names) == pytest.approx(
        (max_eigenvalue / min_eigenvalue) ** 0.5, rel=1e-5
    )
    vif_range = (
        compute_vif(matrix, summary, names)
        .selectExpr("min(inflation)", "max(inflation)")
        .first()
    )
    assert tuple(vif_range) == pytest.approx((2 - 2 / 50_000,) * 2)


@pytest.mark.parametrize(
    "query",
    [analyses.wide_model_summary, analyses.design_collinearity],
    ids=lambda q: q.__name__,
)
def test_wide_analysis_diagnostics_match_dense_path(spark, odd_dir, monkeypatch, query):
    monkeypatch.setattr(design, "DENSE_WIDTH", 10**6)
    expected = to_sorted_tuples(query(spark, odd_dir))
    monkeypatch.setattr(design, "DENSE_WIDTH", 0)
    assert expected and None not in expected[0]
    assert_rows_equal(query(spark, odd_dir), expected)


def test_separation_by_reference_label_prevents_wide_logit_convergence(spark):
    labels = np.arange(3000) % 300
    features = pd.get_dummies(labels, "code", dtype=float).iloc[:, :-1]
    target = (np.arange(3000) < 1200) | (labels == 299)
    regression = prepare_regressions(
        make_sparse_matrix(spark, features, y=target * 1.0), ["y"]
    )["y"]
    assert (
        regression.may_be_logistic(regression.names)
        and regression.reason(regression.names) == "no_convergence"
    )


def test_binary_target_switches_to_logit_after_separating_labels_are_eliminated(spark):
    rng = np.random.default_rng(5)
    labels = np.where(np.arange(1500) < 270, np.arange(1500), 999)
    features = (
        pd.get_dummies(labels, "code", dtype=float)
        .iloc[:, :-1]
        .assign(x=rng.uniform(-1, 1, 1500))
    )
    matrix = make_sparse_matrix(
        spark, features, y=(features.x + rng.logistic(size=1500) > 0) * 1.0
    )
    actual = run_backward_elimination(prepare_regressions(matrix, ["y"])["y"])
    expected = run_backward_elimination(
        prepare_regressions(
            FeatureMatrix.from_columns(matrix.to_columns(), matrix.names, ["y"]), ["y"]
        )["y"]
    )
    assert [(c.model, c.term) for c in actual.candidates] == [
        (c.model, c.term) for c in expected.candidates
    ]
    assert actual.fit.model == "logit" and actual.fit.coefficients == pytest.approx(
        expected.fit.coefficients
    )


def test_group_effects_are_null_when_undefined(spark):
    groups = [1.0, 1, 1, 2, 2, 2]
    target = [1.0, 2, 6, 3, 5, 4]

    def estimate_effects(x, group_ids=groups):
        return estimate_group_effects(
            make_sparse_matrix(spark, pd.DataFrame({"x": x}), y=target, team=group_ids),
            "y",
            "team",
        )

    assert_rows_equal(
        estimate_effects([0.1] * 3 + [0.7] * 3),
        [(1.0, 3, 3.0, None, None, None), (2.0, 3, 4.0, None, None, None)],
    )
    assert_rows_equal(
        estimate_effects([1, 2, 6, 1, 3, 2]),
        [(1.0, 3, 3.0, -1.0, 0.0, None), (2.0, 3, 4.0, 1.0, 0.0, None)],
    )
    assert_rows_equal(
        estimate_effects([0, 1, 0, 1, 0, 3], [None] * 6),
        [(None, 6, 3.5, 0.0, 0.0, None)],
    )
