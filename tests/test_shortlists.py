"""Tests that shortlist-based backward elimination drops terms in the same order as refitting, at far lower cost per round."""

from unittest.mock import Mock

import pytest

from caseflow.models.elimination import run_backward_elimination
from caseflow.models.regression import prepare_regressions
from caseflow.models.wide import least_squares, shortlists
from caseflow.models.wide.label_graph import Budget
from tests.test_wide_models import make_categorical_matrix


@pytest.mark.parametrize(
    "budget",
    [Budget(), Budget(hubs=0), Budget(spare_links=0)],
    ids=["hubs", "links", "crossing"],
)
def test_shortlist_elimination_reuses_initial_fit_and_matches_full_downdates(
    spark, monkeypatch, budget
):
    category_exprs = [
        "pow(pmod(xxhash64(id, 2), 1000) / 1000, 2) * 400 + id % 1101",
        "pmod(xxhash64(id), 4)",
    ]
    matrix = make_categorical_matrix(
        spark,
        6000,
        [1501, 4],
        category_exprs,
        "double(if(l0 < 200, 2, 0) + l1 + pmod(xxhash64(id, 1), 3))",
    )
    regression = prepare_regressions(
        matrix.restrict(matrix.names[:700] + matrix.names[701:-1]), ["y"], budget
    )["y"]
    monkeypatch.setattr(regression, "ols", Mock(wraps=regression.ols))
    monkeypatch.setattr(shortlists, "_FOLLOWED", 16)
    actual = run_backward_elimination(regression).candidates
    assert len(actual) > 1000 and regression.ols.call_count == 2
    monkeypatch.setattr(least_squares, "_LINKING_LABELS", -1)
    expected = run_backward_elimination(regression).candidates
    assert [candidate.term for candidate in actual] == [
        candidate.term for candidate in expected
    ]
    assert [candidate.p_value for candidate in actual] == pytest.approx(
        [candidate.p_value for candidate in expected]
    )
