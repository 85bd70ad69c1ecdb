"""Tests for binding, enriching and filtering an event log small enough to verify by hand."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from caseflow import LogSpec, bind_log
from caseflow.operators.cohorts import (
    ActivityConstraints,
    CaseConstraints,
    EmptyCohortError,
    run_sql,
    select_by_activity,
    select_cases,
)
from caseflow.operators.enrich import compute_case_extents, enrich_log, sequence_events
from caseflow.operators.quality import KeyAlignmentError, require_aligned
from caseflow.runtime import local_table
from tests.support import to_sorted_tuples

LOG_SPEC = LogSpec(case="case id", time="t.s", activity="activity", tiebreak=("id",))


@pytest.fixture
def cases(spark):
    rows = [("A", "x"), ("A", "x"), ("B", "y"), ("C", "x"), ("D", "z")]
    return local_table(spark, rows, "`case id` string, `a.b` string")


@pytest.fixture
def events(spark):
    rows = [
        (1, "A", "2024-01-31 23:00:00", "open"),
        (2, "A", "2024/01/31 23:24:59", "check"),
        (3, "A", "01/31/2024T23:49:59", "check"),
        (4, "A", "2024-02-01 01:00:00", "close"),
        (5, "B", "2024-02-02", "open"),
        (6, "C", "2024-02-03 09:00:00.900", "open"),
        (7, "C", "2024-02-03 09:25:00.100", "close"),
        (8, "C", "2024-02-03 09:25:00.100", "check"),
        (9, "Z", "2024-02-04", "open"),
        (10, "D", "never", "open"),
    ]
    return local_table(
        spark, rows, "id int, `case id` string, `t.s` string, activity string"
    )


@pytest.fixture
def log(cases, events):
    return enrich_log(bind_log(cases, events, LOG_SPEC))


def test_step_numbers_and_durations(log):
    assert to_sorted_tuples(
        log.events.select(
            "id", "step", "step_countdown", "dur_in", "dur_out", "duration"
        )
    ) == [
        (1, 1, 3, 0, 0, 0),
        (2, 2, 2, 0, 1500, 1500),
        (3, 3, 1, 1500, 3000, 4500),
        (4, 4, 0, 3000, 0, 3000),
        (5, 1, 0, 0, 0, 0),
        (6, 1, 2, 0, 0, 0),
        (7, 2, 1, 0, 0, 0),
        (8, 3, 0, 0, 0, 0),
    ]


def test_case_statistics(log):
    assert to_sorted_tuples(log.cases.drop("created_at", "last_at")) == [
        ("A", 4, 2250.0, 4500, 9000, "x"),
        ("B", 1, 0.0, 0, 0, "y"),
        ("C", 3, 0.0, 0, 0, "x"),
    ]


def test_case_span_uses_truncated_timestamps(cases, events):
    spans = compute_case_extents(bind_log(cases, events, LOG_SPEC)).select(
        "case id", "span"
    )
    assert to_sorted_tuples(spans) == [("A", 6000), ("B", 0), ("C", 1500)]


def test_ties_are_broken_by_activity_by_default(cases, events):
    sequenced_df = sequence_events(
        bind_log(cases, events, replace(LOG_SPEC, tiebreak=()))
    )
    assert to_sorted_tuples(
        sequenced_df.filter("id IN (7, 8)").select("id", "step")
    ) == [(7, 3), (8, 2)]


@pytest.mark.parametrize("missing", ["case id", "t.s", "activity", "id"])
def test_missing_required_column_is_named_in_error(cases, events, missing):
    with pytest.raises(ValueError, match=f"lacks the columns .'{missing}'"):
        bind_log(cases, events.drop(missing), LOG_SPEC)


def test_rejects_source_column_with_reserved_name(cases, events):
    with pytest.raises(ValueError, match="reserved"):
        sequence_events(
            bind_log(cases, events.withColumn("Duration", lit(1)), LOG_SPEC)
        )


def test_strict_times_rejects_unparseable_timestamps(cases, events):
    with pytest.raises(PySparkException, match="unreadable event time: never"):
        bind_log(cases, events, LOG_SPEC, strict_times=True).events.collect()


def test_constraints_filter_at_case_level(log):
    def select_case_keys(**constraints):
        return [
            key
            for (key,) in to_sorted_tuples(
                select_cases(log.cases, CaseConstraints(**constraints), ["case id"])
            )
        ]

    assert select_case_keys() == ["A", "B", "C"]
    assert select_case_keys(
        created_from=datetime(2024, 2, 2), finished_before=datetime(2024, 2, 3, 9, 25)
    ) == ["B"]
    assert select_case_keys(steps_above=1, where="`a.b` = 'x'") == ["A", "C"]
    assert select_case_keys(duration_above=0) == ["A"]


def test_empty_cohort_raises_for_case_and_activity_constraints(log):
    with pytest.raises(EmptyCohortError, match="case constraints"):
        select_cases(log.cases, CaseConstraints(steps_above=4), ["case id"])
    with pytest.raises(EmptyCohortError, match="activity constraints"):
        select_by_activity(
            log.cases, log, ActivityConstraints(("open",), count_above=1)
        )


def test_detects_key_mismatch_despite_equal_row_counts(spark):
    features, target = (
        local_table(spark, [[key] for key in keys], "key string")
        for keys in ("aab", "abc")
    )
    require_aligned(target, target, "key")
    with pytest.raises(KeyAlignmentError, match="no_features"):
        require_aligned(features, target, "key")


def test_run_sql_preserves_order_and_braces_and_leaves_no_temp_views(spark, log):
    statement = """
        WITH chosen AS (SELECT * FROM t WHERE activity = :label)
        SELECT id, '{p}' FROM chosen WHERE `case id` IN (SELECT `case id` FROM p) ORDER BY id DESC;"""
    assert run_sql(log, statement, {"label": "check"}).collect() == [
        (8, "{p}"),
        (3, "{p}"),
        (2, "{p}"),
    ]
    assert run_sql(log, statement, {"label": "' OR true --"}).isEmpty()
    with pytest.raises(PySparkException, match="TABLE_OR_VIEW_NOT_FOUND"):
        spark.table("p")
