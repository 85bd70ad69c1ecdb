"""Tests that the amount of data a task holds at once stays bounded as the table grows."""

import re

import pytest

from caseflow.models.correlation import compute_pair_moments, pool_moments
from caseflow.operators.skew import TASK_ROWS_SETTING
from caseflow.queries import mining
from tests.support import (
    as_if_huge,
    assert_matches_sql,
    get_data_dir,
    get_physical_plan,
    setting,
)


def assert_cases_partitioned_by_size(spark, query, sql):
    """Assert that the events and their per-case results use more shuffle partitions than the session's four."""
    with as_if_huge(spark, slice_rows=300), setting(spark, TASK_ROWS_SETTING, 2500):
        result = query(spark, get_data_dir("sf0.01"))
        partition_counts = re.findall(
            r"hashpartitioning\(case_key.*, (\d+)\), REPARTITION",
            get_physical_plan(result),
        )
        assert len(partition_counts) == 2 and min(map(int, partition_counts)) >= 8
        assert_matches_sql(result, get_data_dir("sf0.01"), sql)


def test_correlation_moments_are_computed_in_bounded_batches(spark):
    df = spark.range(200_000, numPartitions=1).selectExpr(
        *(f"id * {n} AS m{n}" for n in range(1, 13))
    )
    moments = compute_pair_moments(df, df.columns)
    assert moments.groupBy().max("n_rows").first()[0] <= 50_000
    assert [row.r for row in pool_moments(moments).collect()] == pytest.approx([1] * 78)


def test_rework_by_activity_scales_partitions_with_log_size(spark):
    assert_cases_partitioned_by_size(
        spark, mining.rework_by_activity, mining.REWORKED_ACTIVITIES_SQL
    )


def test_time_to_first_target_scales_partitions_with_log_size(spark):
    assert_cases_partitioned_by_size(
        spark, mining.time_to_first_target, mining.LEAD_UP_SQL
    )


def test_activity_transitions_scales_partitions_with_log_size(spark):
    assert_cases_partitioned_by_size(
        spark, mining.activity_transitions, mining.TRANSITIONS_SQL
    )
