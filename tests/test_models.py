"""Tests for correlation, feature pruning and regression on synthetic data with known results."""

import math
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caseflow.features.encoding import AttributeEncoding, DesignMatrix, Encoding
from caseflow.features.matrix import FeatureMatrix
from caseflow.models import grouped, logistic
from caseflow.models.correlation import correlation_array
from caseflow.models.diagnostics import omnibus_statistic
from caseflow.models.distributions import critical_value, f_tail, two_sided_tail
from caseflow.models.elimination import run_backward_elimination
from caseflow.models.grouped import eliminate_per_group
from caseflow.models.passes import run_solver
from caseflow.models.pruning import (
    decorrelate,
    prune_design,
    remove_dependent,
    reduce_to_full_rank,
)
from caseflow.models.regression import Regression, prepare_regressions
from caseflow.models.scoring import ScoringModel, evaluate_scores
from caseflow.models.screening import screen_features
from caseflow.models.separation import check_class_overlap
from caseflow.models.summary import MatrixSummary, summarize
from caseflow.runtime import local_table
from tests import brute_force
from tests.support import assert_rows_equal, setting, to_sorted_tuples

A = np.array([1.0, 1, -1, -1])
C = np.array([1.0, -1, 1, -1])
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def make_regression(target, passes=None, **features):
    """Build an in-memory regression. If given, ``passes`` records the trials evaluated in each data pass."""
    block = np.column_stack([np.ones(len(target)), *features.values(), target]).astype(
        float
    )

    def evaluate_trials(trials):
        if passes is not None:
            passes.append(trials)
        return [trial.measure(block) for trial in trials]

    return Regression(
        list(features),
        MatrixSummary.of_block(block),
        len(features) + 1,
        evaluate_trials,
    )


@deterministic_settings
@given(
    st.floats(-9, 9), st.sampled_from([1, 2, 5, 30, 2_000, 999_999, 10**6, math.inf])
)
def test_t_tails_match_numerical_integration(statistic, dof):
    assert two_sided_tail(statistic, dof) == pytest.approx(
        brute_force.t_two_sided_p_value(statistic, dof), rel=1e-7
    )


def test_distributions_match_published_tables():
    assert [critical_value(0.05, n) for n in (1, 10, math.inf)] == pytest.approx(
        [12.706205, 2.228139, 1.959964]
    )
    points = [
        (3.708265, 3, 10),
        (7.814728 / 3, 3, math.inf),
        (9.487729 / 4, 4, math.inf),
    ]
    assert [f_tail(*point) for point in points] == pytest.approx([0.05] * 3)


@pytest.mark.parametrize("numerator", [1, 2, 7, 40])
def test_f_tail_converges_smoothly_for_large_degrees_of_freedom(numerator):
    tails = [f_tail(1.5, numerator, dof) for dof in (999_999, 10**6, 10**13, math.inf)]
    assert tails[0] == pytest.approx(tails[1], rel=1e-8) and tails[2] == pytest.approx(
        tails[3], rel=1e-9
    )
    assert f_tail(1.5, numerator, 9) + f_tail(1 / 1.5, 9, numerator) == pytest.approx(
        1, rel=1e-11
    )


def test_omnibus_statistic_matches_published_example():
    assert omnibus_statistic(62, 1.0236, 4.5774) == pytest.approx(14.75, abs=0.01)
    assert omnibus_statistic(10**12, 1e-5, 3) == pytest.approx(100 / 6, rel=1e-4)


def test_ols_matches_hand_computed_values():
    fit = make_regression([2, 4, 5, 4, 5], x=[1, 2, 3, 4, 5]).auto(["x"])
    assert (fit.model, *fit.coefficients, fit.r_squared) == pytest.approx(
        ("ols", 2.2, 0.6, 0.6)
    )
    assert (fit.std_errors[1], fit.weakest()[1]) == pytest.approx(
        (0.282843, 0.124027), abs=1e-6
    )


def test_logit_coefficient_of_binary_feature_equals_log_odds_ratio():
    fit = make_regression(
        [1] * 2 + [0] * 8 + [1] * 8 + [0] * 2, x=[0] * 10 + [1] * 10
    ).auto(["x"])
    assert (fit.model, *fit.coefficients) == pytest.approx(
        ("logit", -math.log(4), math.log(16))
    )
    assert (fit.std_errors[1], fit.weakest()[1]) == pytest.approx(
        (1.118034, 0.013143), abs=1e-6
    )


@pytest.mark.parametrize(
    ("x", "target"),
    [
        ([1, 2, 3, 4, 5, 6], [0, 0, 0, 1, 1, 1]),
        ([1, 2, 3, 3, 5, 6], [0, 0, 0, 1, 1, 1]),
        ([0, 0, 0, 0, 0, 1], [0, 1, 0, 1, 0, 1]),
        ([1, 2, 3, 4, 5, 6], [0, 0, 0, 0, 0, 0]),
        ([7, 7, 7, 7, 7, 7], [0, 1, 0, 1, 0, 1]),
    ],
)
def test_falls_back_to_ols_without_unique_finite_logit_estimate(x, target):
    regression = make_regression(target, x=x)
    assert (regression.auto(["x"]).model, regression.reason(["x"])) == (
        "ols",
        "no_convergence",
    )
    assert regression.logit(["x"]).coefficient_rows()[1][3:] == (None,) * 6


@deterministic_settings
@given(
    st.lists(st.tuples(st.integers(-6, 6), st.booleans()), min_size=2, max_size=12),
    st.sampled_from([1e-7, 1, 1e7]),
)
def test_univariate_logit_converges_iff_classes_overlap(rows, scale):
    negatives, positives = (
        [x for x, label in rows if label == class_label]
        for class_label in (False, True)
    )
    overlap = (
        bool(negatives and positives)
        and min(positives) < max(negatives)
        and min(negatives) < max(positives)
    )
    x, target = np.array(rows, dtype=float).T
    assert make_regression(target, x=x * scale).logit(["x"]).converged == overlap


def test_logit_converges_with_minimal_overlap_but_not_with_singleton_category():
    x = np.arange(20_000)
    target = (x >= 10_000) ^ np.isin(x, [9_999, 10_000])
    assert make_regression(target, x=x).logit(["x"]).converged
    assert (
        not make_regression(x % 3 == 0, x=x, rare=x == 5).logit(["x", "rare"]).converged
    )


@pytest.mark.parametrize("n_ordinary", [1_000, 30_000, 300_000])
def test_strong_predictor_of_rare_outcome_is_not_reported_as_separation(n_ordinary):
    target = [1] * 100 + [0] + [1] * 5 + [0] * n_ordinary
    flag = [1] * 101 + [0] * (n_ordinary + 5)
    baseline = math.log(5 / n_ordinary)
    fit = make_regression(target, flag=flag).logit(["flag"])
    assert fit.coefficients == pytest.approx([baseline, math.log(100) - baseline])


@pytest.mark.parametrize("outlier", [1e10, 1e15, 1e40])
def test_correctly_classified_outlier_does_not_change_logit_estimate(outlier):
    rng = np.random.default_rng(0)
    x, z = rng.normal(size=(2, 1000))
    target = x + z + rng.logistic(size=1000) > 0
    baseline_fit = make_regression(target, x=x, z=z).logit(["x", "z"])
    fit = make_regression([*target, 1], x=[*x, outlier], z=[*z, 0]).auto(["x", "z"])
    assert fit.model == "logit"
    assert [*fit.coefficients, *fit.std_errors] == pytest.approx(
        [*baseline_fit.coefficients, *baseline_fit.std_errors]
    )
    assert (
        make_regression([*target, 0], x=[*x, outlier], z=[*z, 0])
        .logit(["x", "z"])
        .converged
    )
    assert (
        not make_regression([*(x > 0.5), 1], x=[*x, outlier], z=[*z, 0])
        .logit(["x", "z"])
        .converged
    )


def test_logit_convergence_matches_exact_separation_check():
    for seed in range(600):
        rng = np.random.default_rng(seed)
        shape = n_rows, n_features = rng.integers(5, 18), rng.integers(1, 4)
        x = (
            rng.integers(-3, 4, shape)
            * (rng.random(shape) < 0.6)
            * rng.choice([1, 1, 1, 1, 30], shape)
        )
        target = (x @ rng.normal(size=n_features) + rng.logistic(size=n_rows) > 0) * 1
        rescaled = (x + rng.choice([0, 0, 1000], n_features)) * rng.choice(
            [2.0**-23, 1, 2.0**23], n_features
        )
        features = dict(zip("abc", rescaled.T, strict=False))
        has_overlap = brute_force.classes_overlap(
            np.column_stack([np.ones(n_rows), x]), target
        )
        regression = make_regression(target, **features)
        assert regression.logit(list(features)).converged == has_overlap
        if regression.ols(list(features)).converged:
            assert (
                run_solver(
                    check_class_overlap(
                        regression.summary, [*range(n_features + 1)], n_features + 1
                    ),
                    regression.measure_rows,
                )
                == has_overlap
            )


@pytest.mark.parametrize("outlier", [1e10, 1e40])
@pytest.mark.parametrize(
    ("cut", "label", "exists"), [(None, 1, True), (None, 0, True), (0.5, 1, False)]
)
def test_logit_with_outlier_needs_few_data_passes(outlier, cut, label, exists):
    rng, passes = np.random.default_rng(0), []
    x, z = rng.normal(size=(2, 20_000))
    target = x + z + rng.logistic(size=len(x)) > 0 if cut is None else x > cut
    fit = make_regression([*target, label], passes, x=[*x, outlier], z=[*z, 0]).logit(
        ["x", "z"]
    )
    assert fit.converged == exists and len(passes) <= 20


@pytest.mark.parametrize(("stray_rows", "overlap"), [(0, False), (1, True)])
def test_separation_check_collects_boundary_rows_from_spark(spark, stray_rows, overlap):
    pdf = pd.DataFrame(
        np.random.default_rng(6).integers(-40, 40, (30_000, 4)), columns=list("abcd")
    )
    pdf["y"] = (pdf.a + 2 * pdf.b - pdf.c > 3) * 1
    pdf.loc[
        (pdf.a + 2 * pdf.b - pdf.c)
        .sub(9)
        .abs()
        .add(pdf.d.abs())
        .nsmallest(stray_rows)
        .index,
        "y",
    ] = 0
    df = spark.createDataFrame(
        pdf.assign(a=pdf.a + 1e9, b=pdf.b * 2.0**-30)
    ).repartition(4)
    regression = prepare_regressions(
        FeatureMatrix.from_columns(df, list("abcd"), keep=["y"]), ["y"]
    )["y"]
    assert (
        run_solver(
            check_class_overlap(regression.summary, [0, 1, 2, 3, 4], 5),
            regression.measure_rows,
        )
        == overlap
    )


def test_exceeding_max_passes_raises_solver_error(monkeypatch):
    monkeypatch.setattr(logistic, "_MAX_PASSES", 1)
    with pytest.raises(logistic.SolverError):
        make_regression([0, 1, 0, 1, 1], x=[1, 2, 3, 4, 5]).auto(["x"])


def test_undefined_statistics_are_null_and_their_terms_are_eliminated_first():
    regression = make_regression([2, 4, 6, 8], b=[1, 2, 3, 4], a=A * C)
    assert [row[4:7] for row in regression.ols(["b"]).coefficient_rows()] == [
        (0, None, None)
    ] * 2
    assert [
        (candidate.term, candidate.p_value)
        for candidate in run_backward_elimination(regression).candidates
    ] == [("a", None), ("b", None)]
    assert not make_regression([2, 4], a=[1, 2], b=[5, 3]).ols(["a", "b"]).converged


def test_backward_elimination_matches_hand_computed_values():
    result = run_backward_elimination(
        make_regression(
            [1, 3, 1, 3, 7, 9, 7, 9], x1=[-1] * 4 + [1] * 4, x2=[-1, -1, 1, 1] * 2
        )
    )
    assert [(candidate.term, candidate.dropped) for candidate in result.candidates] == [
        ("x2", True),
        ("x1", False),
    ]
    assert result.fit.coefficients == pytest.approx([5, 3])
    assert run_backward_elimination(
        make_regression([2, 4, 5, 4, 5], x=[1, 2, 3, 4, 5])
    ).fit.coefficients == pytest.approx([4])


def test_incremental_refits_of_wide_model_match_full_refits():
    rng = np.random.default_rng(4)
    features = pd.DataFrame(rng.normal(size=(400, 140))).add_prefix("x")
    target = features.iloc[:, :120].sum(axis=1) + rng.normal(size=400)
    actual = run_backward_elimination(make_regression(target, **features)).candidates
    _, trace = brute_force.eliminate(features, target)
    assert [candidate.term for candidate in actual] == [step[3] for step in trace]
    assert [candidate.p_value for candidate in actual] == pytest.approx(
        [step[4] for step in trace]
    )


def test_logistic_refits_share_data_passes():
    rng, passes = np.random.default_rng(0), []
    features = {f"x{i:02d}": rng.normal(size=3000) for i in range(20)}
    result = run_backward_elimination(
        make_regression(
            features["x00"] + rng.logistic(size=3000) > 0, passes, **features
        )
    )
    assert len(result.candidates) > 15 >= len(passes)


@deterministic_settings
@given(st.integers(0, 10**6), st.integers(1, 9), st.integers(0, 1))
def test_reduce_to_full_rank_matches_brute_force(seed, n_rows, n_protected):
    rng = np.random.default_rng(seed)
    mixing_matrix = rng.integers(-1, 2, (5, 7)) * (rng.random((5, 7)) < 0.4)
    matrix = (
        rng.normal(size=(n_rows, 5))
        @ mixing_matrix
        * rng.choice([0.03, 0.1, 1, 1e6], 7)
    )
    reduction = reduce_to_full_rank(np.linalg.qr(matrix, mode="r"), 0.1, n_protected)
    actual = {
        index: (
            reduction.redundant[index],
            reduction.examined[index],
            reduction.dropped[index],
        )
        for index in range(n_protected, 7)
    }
    assert actual == brute_force.trace_rank_pruning(pd.DataFrame(matrix), n_protected)


def test_prune_design_drops_correlated_and_dependent_features():
    def get_drop_reasons(**features):
        return prune_design(
            list(features),
            make_regression(A, **features).summary,
            cutoff=0.4,
            tolerance=0.1,
        )

    assert get_drop_reasons(c=C, b=A + C, a=A) == {"b": "correlated", "c": "correlated"}
    assert get_drop_reasons(a=A, b=-A) == {"b": "correlated"}
    assert get_drop_reasons(a=A, b=A + 5) == {"b": "dependent"}
    assert get_drop_reasons(a=A, b=[0.1] * 4, c=0.01 * C) == {
        "b": "dependent",
        "c": "dependent",
    }


def test_pruning_preserves_non_feature_columns(spark):
    df = spark.createDataFrame(
        pd.DataFrame({"key": list("wxyz"), "a": A, "b": 2 * A, "c": C, "d": 2 * C})
    )
    pruned = remove_dependent(df, list("abcd"))
    assert (pruned.table.columns, pruned.rank) == (["key", "a"], 1)
    assert (
        decorrelate(df.withColumn("b", df.a + 5), ["a", "b"]).table.columns
        == df.columns
    )


def test_correlations_are_invariant_to_offset_scale_and_partitioning(spark):
    rng = np.random.default_rng(1)
    x, noise = rng.integers(0, 50, (2, 400)).astype(float)
    with_nans = np.where(x > 25, np.nan, noise)
    pdf = pd.DataFrame(
        {
            "x": x,
            "y": x + noise,
            "gappy": with_nans,
            "flat_there": np.where(x > 25, x, 0.125),
        }
    )
    rescaled_pdf = pdf.assign(
        x=x + 1e9, y=pdf.y * 1e-200, flat_there=pdf.flat_there * 0.8
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 2):
        actual = correlation_array(
            spark.createDataFrame(rescaled_pdf).repartition(7), list(pdf)
        )
    np.testing.assert_allclose(actual, pdf.corr(), atol=1e-8)
    assert np.isnan(actual[2, 3])


def test_summary_is_independent_of_partitioning(spark):
    pdf = pd.DataFrame(
        np.random.default_rng(2).normal(size=(300, 3)) * [1e-7, 1, 1e7],
        columns=list("abc"),
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 2):
        summary = summarize(
            FeatureMatrix.from_columns(
                spark.createDataFrame(pdf).repartition(9), list("abc")
            )
        )
    expected_factor = np.linalg.qr(np.column_stack([np.ones(300), pdf]), mode="r")
    np.testing.assert_allclose(
        np.abs(summary.factor), np.abs(expected_factor), rtol=1e-9
    )


def test_fit_is_undefined_without_labeled_rows(spark):
    matrix = FeatureMatrix.from_columns(
        local_table(spark, [(1.0, None)], "x double, y int"), ["x"], keep=["y"]
    )
    assert run_backward_elimination(
        prepare_regressions(matrix, ["y"])["y"]
    ).fit.coefficient_rows() == [("const", "ols", 0, *[None] * 6)]


def test_group_models_match_across_summary_single_task_and_distributed_fits(spark):
    rng = np.random.default_rng(3)
    groups = np.repeat(["counts", "small", None, "tiny"], [120, 90, 400, 5])
    pdf = pd.DataFrame(rng.normal(size=(len(groups), 3)), columns=list("abc")).assign(
        team=groups
    )
    signal = 2 * pdf.a + rng.logistic(size=len(groups))
    pdf["y"] = np.where(groups == "counts", signal.round(), signal > 0)
    expected = []
    for team in ("counts", "small", None):
        fit, _ = brute_force.eliminate(
            pdf.loc[groups == team, list("abc")], pdf.y[groups == team]
        )
        expected += [
            (team, *row)
            for row in fit.rows("model", "n_cases", "coefficient", "std_error")
        ]
    assert {row[2] for row in expected} == {"ols", "logit"}

    matrix = FeatureMatrix.from_columns(
        spark.createDataFrame(pdf), list("abc"), keep=["team", "y"]
    )
    for max_task_cells in (1_000, 10_000):
        actual_df = eliminate_per_group(
            matrix, "y", "team", min_rows=20, max_task_cells=max_task_cells
        )
        assert_rows_equal(actual_df.select(actual_df.columns[:6]), expected, 1e-6)


def test_large_binary_groups_share_data_passes(spark, monkeypatch):
    measure_spy = Mock(wraps=logistic.measure_on_spark)
    monkeypatch.setattr(grouped, "measure_on_spark", measure_spy)
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(rng.normal(size=(6000, 2)), columns=list("ab")).assign(
        team=np.arange(6000) % 20
    )
    pdf["y"] = (2 * pdf.a + rng.logistic(size=6000) > 0) * 1
    matrix = FeatureMatrix.from_columns(
        spark.createDataFrame(pdf), list("ab"), keep=["team", "y"]
    )
    actual_df = eliminate_per_group(
        matrix, "y", "team", min_rows=20, max_task_cells=100
    )
    fits = {
        team: brute_force.eliminate(team_pdf[list("ab")], team_pdf.y)[0]
        for team, team_pdf in pdf.groupby("team")
    }
    expected = [
        (team, *row) for team, fit in fits.items() for row in fit.rows("coefficient")
    ]
    assert_rows_equal(actual_df.select("team", "term", "coefficient"), expected, 1e-6)
    assert measure_spy.call_count < 20


def test_screening_detects_constant_columns_across_partitions(spark):
    df = spark.range(1003, numPartitions=7).selectExpr(
        "0.7D AS y", "array(0, 1) AS indices", "array(0.7D, id + 1) AS values"
    )
    screened_df = screen_features(
        DesignMatrix.of(FeatureMatrix(df, ("same", "rising"))), "y"
    )
    assert_rows_equal(screened_df, [("rising", 1003, 0.0, 0.7, None, None)])


def test_model_scores_are_unchanged_after_save_and_load(spark, store):
    encoding = Encoding(
        (
            AttributeEncoding("x", "numeric"),
            AttributeEncoding("team", "category", ("a", "b")),
        )
    )
    fit = make_regression(
        [0.1, 2.1, 10.1, 14.1], x=[0, 1, 0, 2], team_oh_a=[0, 0, 1, 1]
    ).ols(encoding.features)
    model = ScoringModel.of_fit(fit, encoding.features, encoding.catalogue(spark))
    model.save(store)
    loaded = ScoringModel.load(store)
    cases_df = local_table(
        spark, [("1.2", "a"), ("junk", "b"), (None, "c")], "x string, team string"
    )
    assert to_sorted_tuples(loaded.score(cases_df)) == to_sorted_tuples(
        model.score(cases_df)
    )
    expected = [("a", 12.1, []), ("b", 0.1, []), ("c", 0.1, ["team"])]
    assert_rows_equal(
        loaded.score(cases_df).select("team", "prediction", "unseen"), expected
    )


def test_auc_counts_ties_as_half_and_is_null_for_single_class(spark):
    rows = [("a", 1, 0.5), ("a", 0, 0.5), ("a", 0, 0.0), ("b", 1, 1.0)]
    scored_df = local_table(spark, rows, "team string, y int, prediction double")
    expected = [("a", 3, 1 / 3, 1 / 3, 1 / 6, 0.75), ("b", 1, 1.0, 1.0, 0.0, None)]
    assert_rows_equal(evaluate_scores(scored_df, "y", "team"), expected)
