"""Regression tests for the physical plans that are performance-critical at scale."""

import re
from datetime import date

import pytest

from caseflow.operators.cohorts import enrich_cases_with_measures, profile_activities
from caseflow.operators.enrich import sequence_events
from caseflow.plans.snapshots import Snapshot
from caseflow.queries import cohorts, enrichment, feeds
from caseflow.queries.invoices import CONFIG, REWORK, LOG_SPEC, invoice_log
from tests.support import as_if_huge, assert_matches_sql, get_data_dir, setting


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    with as_if_huge(spark, slice_rows=24):
        yield explain


def test_sequencing_shuffles_and_sorts_events_once(spark, plan_of):
    events_df = sequence_events(invoice_log(spark, get_data_dir("sf0.01")))
    assert_matches_sql(
        events_df, get_data_dir("sf0.01"), enrichment.ENRICHED_EVENTS_SQL
    )
    plan = plan_of(events_df.select("case_key", "step", "duration"))
    event_branch = plan[: plan.index("FileScan")]
    assert re.findall(r"Exchange hashpartitioning\((\w+)#\d+, (\w+)", event_branch) == [
        ("case_key", "_slice")
    ]
    assert [
        event_branch.count(node) for node in ("Exchange", "Sort [", "Window [")
    ] == [1, 1, 1]
    scanned_columns = re.search(r"FileScan parquet \[(.*?)\]", plan)[1]
    assert re.findall(r"(\w+)#", scanned_columns) == [
        "event_id",
        "case_key",
        "event_time",
    ]


def test_reused_snapshot_avoids_shuffle_and_keeps_skewed_case_split_across_files(
    spark, tmp_path, plan_of
):
    data_dir = get_data_dir("sf0.01")
    snapshot_date = date(2023, 4, 1)
    with as_if_huge(spark, slice_rows=300), setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", False
    ):
        Snapshot(spark, f"{tmp_path}/it's here", CONFIG, snapshot_date).build(
            invoice_log(spark, data_dir)
        )
    assert not spark.catalog.listTables()
    log = Snapshot(spark, f"{tmp_path}/it's here", CONFIG, snapshot_date).read()
    regular_log, skewed_log = log.parts
    for df in (
        profile_activities(regular_log.events, LOG_SPEC),
        enrich_cases_with_measures(regular_log, REWORK.measure(LOG_SPEC)),
    ):
        plan = plan_of(df)
        assert "Bucketed: true" in plan and "Exchange" not in plan
    assert skewed_log.cases.count() == 1 and len(skewed_log.events.inputFiles()) > 1
    assert len(regular_log.events.inputFiles()) == spark.sparkContext.defaultParallelism
    profile_df = log.case_by_case(
        lambda part: profile_activities(part.events, LOG_SPEC)
    )
    assert_matches_sql(profile_df, data_dir, cohorts.ACTIVITY_PROFILE_SQL)
    assert_matches_sql(log.events, data_dir, enrichment.ENRICHED_EVENTS_SQL)
    assert_matches_sql(log.cases, data_dir, enrichment.ENRICHED_CASES_SQL)


def test_refreshed_snapshot_shuffles_only_skewed_case_after_rebucketing(spark, plan_of):
    with as_if_huge(spark, slice_rows=300):
        profile_df = feeds.refreshed_activity_profile(spark, get_data_dir("sf0.01"))
    regular_plan, skewed_plan = plan_of(profile_df).split("Bucketed: true")
    assert "Exchange" not in regular_plan and skewed_plan.count("Exchange") == 1


def test_count_target_uses_partial_aggregation_without_window(spark, odd_dir, plan_of):
    plan = plan_of(cohorts.activity_count_target(spark, odd_dir))
    assert "partial_count" in plan and "Window" not in plan and "remark" not in plan
