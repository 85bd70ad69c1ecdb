"""Tests that a wide analysis scans its rows and label graph edges only a few times, regardless of label cardinality."""

from unittest.mock import Mock

import numpy as np
import pytest

from caseflow.features.encoding import DesignMatrix, build_design_matrix
from caseflow.features.kinds import CATEGORY, NUMERIC
from caseflow.models import sparse_correlation
from caseflow.models.wide.design import summarize_wide
from caseflow.models.wide.label_graph import Budget
from caseflow.models.wide.spectrum import condition_number
from tests.support import assert_rows_equal, get_physical_plan, to_sorted_tuples
from tests.test_crossing import one_hot_encode
from tests.test_wide_models import make_sparse_matrix


def test_correlated_pairs_joins_do_not_recompute_exploded_pairs(spark, monkeypatch):
    features = one_hot_encode(side=np.arange(60) % 3)
    join_spy = Mock(wraps=sparse_correlation.lookup_join)
    monkeypatch.setattr(sparse_correlation, "lookup_join", join_spy)
    pairs_df = sparse_correlation.correlated_pairs(
        DesignMatrix.of(make_sparse_matrix(spark, features))
    )
    assert_rows_equal(pairs_df, [("side_0", "side_1", -0.5)])
    assert [
        "Generate" in get_physical_plan(call.args[0])
        for call in join_spy.call_args_list
    ] == [False, False]


def test_join_encoding_matches_collected_encoding_and_avoids_interpreted_lambdas(spark):
    cases_df = spark.range(40).selectExpr(
        "id", "nullif(concat('l', id % 7), 'l3') AS code", "-double(id % 4) AS amount"
    )
    kinds = {"code": CATEGORY, "amount": NUMERIC}
    join_encoded_df = build_design_matrix(cases_df, "id", kinds, max_collected=0).rows
    assert_rows_equal(
        join_encoded_df,
        to_sorted_tuples(build_design_matrix(cases_df, "id", kinds).rows),
    )
    assert "lambdafunction" not in get_physical_plan(join_encoded_df)


def test_condition_number_of_small_column_subset_avoids_scan_per_matrix_product(
    spark, monkeypatch
):
    fine_labels, other_labels = np.random.default_rng(2).integers(
        [[300], [6]], size=(2, 3000)
    )
    features = one_hot_encode(fine=fine_labels, other=other_labels)
    budget = Budget(spare_links=0, crossing_links=500)
    factor = summarize_wide(make_sparse_matrix(spark, features), budget=budget).factor
    edges_df = factor.graph.crossing.table
    monkeypatch.setattr(edges_df, "mapInArrow", Mock(wraps=edges_df.mapInArrow))
    dense_design = np.column_stack([np.ones(3000), features])
    columns = [*range(0, 300, 5), 300, 302]
    assert condition_number(factor, columns) == pytest.approx(
        np.linalg.cond(dense_design[:, columns])
    )
    assert edges_df.mapInArrow.call_count == 3
