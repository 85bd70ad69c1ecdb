"""Tests that label weights of a high-cardinality attribute are joined to the rows, so no task holds all of them."""

import numpy as np
from pyspark import cloudpickle

from caseflow.features.matrix import FeatureMatrix
from caseflow.models.regression import prepare_regressions
from caseflow.models.wide.design import summarize_wide
from caseflow.models.wide.label_graph import Budget
from caseflow.models.wide.rank import RankTest
from tests import brute_force
from tests.support import as_if_huge
from tests.test_crossing import one_hot_encode
from tests.test_wide_models import make_sparse_matrix

ZERO_LINK_BUDGET = Budget(spare_links=0, crossing_links=0)


def test_task_closures_do_not_capture_all_label_weights(spark, monkeypatch):
    n_leaves, n_amounts, closure_sizes = 60_000, 9, []
    amounts_sql = ", ".join(
        f"pmod(xxhash64(id, {seed}), 1000) + 0.5D" for seed in range(n_amounts)
    )
    features_df = spark.range(2 * n_leaves).selectExpr(
        f"concat(sequence(0, {n_amounts - 1}), array(int(9 + id % 3), int(12 + id div 2))) AS indices",
        f"array({amounts_sql}, 1D, 1D) AS `values`",
    )
    original_map_in_arrow = type(features_df).mapInArrow

    def map_in_arrow_spy(df, func, *args):
        closure_sizes.append(len(cloudpickle.dumps(func)))
        return original_map_in_arrow(df, func, *args)

    monkeypatch.setattr(type(features_df), "mapInArrow", map_in_arrow_spy)
    n_features = 12 + n_leaves
    factor = summarize_wide(
        FeatureMatrix(features_df, tuple(map(str, range(n_features)))),
        budget=ZERO_LINK_BUDGET,
    ).factor
    assert RankTest(factor, range(1, 1 + n_features), 0.1).rank == n_features - 1
    assert max(closure_sizes) < factor.explained.nbytes / 5


def test_joined_weights_match_reference_ols_for_skewed_missing_and_count_labels(
    spark, monkeypatch
):
    monkeypatch.setattr("caseflow.models.wide.vectors._SHIPPED_CELLS", 0)
    monkeypatch.setattr("caseflow.models.wide.vectors._PACKET_CELLS", 100)
    rng = np.random.default_rng(3)
    skewed_labels = np.where(rng.random(3000) < 0.4, 7, rng.integers(300, size=3000))
    features = one_hot_encode(fine=skewed_labels).mul(
        rng.integers(1, 3, size=3000), axis=0
    )
    features.insert(100, "amount", rng.normal(1e6, 1e3, size=3000))
    features = one_hot_encode(early=rng.integers(4, size=3000)).join(
        [features, one_hot_encode(late=rng.integers(5, size=3000))]
    )
    target = features.iloc[:, ::7].sum(axis=1) + rng.normal(size=3000)
    with as_if_huge(spark, slice_rows=200):
        regression = prepare_regressions(
            make_sparse_matrix(spark, features, y=target), ["y"], ZERO_LINK_BUDGET
        )["y"]
    fit = regression.ols(regression.names)
    expected = brute_force.ols(features, target)
    np.testing.assert_allclose(fit.coefficients, expected.terms.coefficient, rtol=1e-6)
    np.testing.assert_allclose(fit.std_errors, expected.terms.std_error, rtol=1e-7)
