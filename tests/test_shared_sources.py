"""Tests that queued analyses persist every snapshot and result without redundant shuffles or materialization."""

import json
import time
from dataclasses import replace
from datetime import date
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from caseflow.operators import cohorts
from caseflow.operators.cohorts import CaseConstraints, EmptyCohortError
from caseflow.operators.enrich import sequence_events
from caseflow.operators.quality import find_misaligned_keys
from caseflow.plans import analysis
from caseflow.plans.snapshots import bucket_log
from caseflow.queries.analyses import INTAKE_RISK, REWORK_AMOUNT
from caseflow.queries.enrichment import ENRICHED_CASES_SQL, ENRICHED_EVENTS_SQL
from caseflow.queries.invoices import IN_PERIOD_CONSTRAINTS, invoice_log, new_snapshot
from caseflow.runtime import local_table, materialize, once, run_concurrently
from caseflow.sources import store as stores
from caseflow.sources.bucketed import BucketSpec
from tests.support import (
    as_if_huge,
    assert_matches_sql,
    assert_rows_equal,
    get_data_dir,
    get_physical_plan,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def stored_log(spark):
    with as_if_huge(spark, slice_rows=300):
        return new_snapshot(spark).build(invoice_log(spark, get_data_dir("sf0.01")))


@pytest.mark.parametrize("least_file_rows", [0, 10**9], ids=["scanned", "shuffled"])
def test_bucketed_log_is_enriched_without_shuffle(
    spark, odd_dir, monkeypatch, least_file_rows
):
    monkeypatch.setattr(stores, "_LEAST_FILE_ROWS", least_file_rows)
    with as_if_huge(spark, slice_rows=24):
        bucketed_log = bucket_log(
            invoice_log(spark, odd_dir).with_both(
                lambda df: materialize(df.repartition(3))
            ),
            True,
        )
        assert bucketed_log.huge and "Exchange" not in get_physical_plan(
            sequence_events(bucketed_log.ordinary, has_hot=False)
        )
        log = new_snapshot(spark).build(bucketed_log)
    assert (len(bucketed_log.ordinary.events.inputFiles()) > bucketed_log.count) == (
        least_file_rows == 0
    )
    assert_matches_sql(log.events, odd_dir, ENRICHED_EVENTS_SQL)
    assert_matches_sql(log.cases, odd_dir, ENRICHED_CASES_SQL)


@pytest.mark.parametrize(
    ("spec", "n_copies"),
    [(replace(REWORK_AMOUNT, cases=IN_PERIOD_CONSTRAINTS), 0), (INTAKE_RISK, 1)],
    ids=["ols", "logit"],
)
def test_snapshot_is_materialized_only_for_iterative_fits(
    stored_log, monkeypatch, spec, n_copies
):
    expected = analysis.analyse(replace(stored_log, parts=()), spec)
    materialize_spy = Mock(wraps=materialize)
    monkeypatch.setattr(analysis, "materialize", materialize_spy)
    monkeypatch.setattr(cohorts, "materialize", materialize_spy)
    actual = analysis.analyse(stored_log, spec)
    assert materialize_spy.call_count == n_copies
    assert_rows_equal(actual.matrix.rows, to_sorted_tuples(expected.matrix.rows))
    fit = actual.results["rework"].fit
    expected_fit = expected.results["rework"].fit
    assert fit.features == expected_fit.features and fit.coefficients == pytest.approx(
        expected_fit.coefficients
    )


def test_empty_snapshot_cohort_raises_error(stored_log):
    with pytest.raises(EmptyCohortError):
        analysis.analyse(
            stored_log, replace(REWORK_AMOUNT, cases=CaseConstraints(steps_above=10**9))
        )


@pytest.mark.parametrize(
    ("n_features", "n_targets", "problem"),
    [(1, 1, None), (1, 0, "no_target"), (0, 1, "no_features"), (2, 1, "repeated")],
)
def test_bucketed_tables_shuffle_only_misaligned_keys(
    spark, n_features, n_targets, problem
):
    def make_bucketed_df(keys, n_nulls):
        return BucketSpec(3, "key").materialize(
            local_table(spark, zip([*keys, *[None] * n_nulls]), "key string")
        )

    misaligned_df = find_misaligned_keys(
        make_bucketed_df("abcc", n_features), make_bucketed_df("acd", n_targets), "key"
    )
    plan = get_physical_plan(misaligned_df)
    assert "Exchange" not in plan[plan.index("Join") :]
    expected = [
        ("b", 1, 0, "no_target"),
        ("c", 2, 1, "repeated"),
        ("d", 0, 1, "no_features"),
    ]
    assert_rows_equal(
        misaligned_df,
        expected + ([(None, n_features, n_targets, problem)] if problem else []),
    )


def test_once_caches_result_for_concurrent_callers_but_not_errors(spark):
    compute_mock = Mock(side_effect=[OSError, "first", "second"])

    @once
    def compute_with_delay():
        time.sleep(0.2)
        return compute_mock()

    with pytest.raises(OSError):
        compute_with_delay()
    assert run_concurrently(spark, compute_with_delay, compute_with_delay) == [
        "first",
        "first",
    ]
