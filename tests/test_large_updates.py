"""Tests that updates with too many keys to broadcast shuffle only the affected rows."""

from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest

from caseflow import LogSpec, bind_log
from caseflow.operators import skew
from caseflow.operators.enrich import sequence_events
from caseflow.plans import feeds as refreshing
from caseflow.queries import feeds
from caseflow.queries.invoices import LOG_SPEC, new_snapshot
from caseflow.runtime import local_table, materialize
from caseflow.sources import store as stores
from caseflow.sources.bucketed import BucketSpec
from caseflow.streaming import enrichment
from caseflow.streaming.micro_batches import run_available_now, read_parquet_stream
from tests.support import (
    as_if_huge,
    assert_matches_sql,
    sort_rows,
    get_physical_plan,
    to_sorted_tuples,
)


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(stores, "MAX_SLICES", 5)
    monkeypatch.setattr(stores, "_LEAST_FILE_ROWS", 1)
    # A key filter this small produces many false positives.
    monkeypatch.setattr(skew, "_FILTER_WORDS", 4)
    with as_if_huge(spark, slice_rows=1000):
        yield


def test_first_upsert_writes_bucketed_table_only_once(spark, store):
    initial_df = spark.range(600).selectExpr("nullif(id div 2, 0) AS key", "0 AS value")
    changes_df = materialize(
        spark.range(100).selectExpr("nullif(id, 0) AS key", "1 AS value")
    )
    with store.update() as update:
        update.replace_bucketed("t", initial_df, BucketSpec(3, "key"))
        bucketed_dirs = update.folders()
        update.upsert("t", changes_df, ["key"])
    expected = [(key or None, 1) for key in range(100)] + [
        (key, 0) for key in range(100, 300)
    ] * 2
    assert (
        to_sorted_tuples(store.read("t")) == sort_rows(expected)
        and store.unused_folders() == bucketed_dirs
    )
    assert to_sorted_tuples(
        store.current().lookup("t", changes_df)
    ) == to_sorted_tuples(changes_df)


def test_refresh_joins_only_potentially_updated_events(spark, odd_dir, monkeypatch):
    split_spy = Mock(wraps=skew.split_by_keys)
    monkeypatch.setattr(refreshing, "split_by_keys", split_spy)
    assert_matches_sql(
        feeds.incremental_enrich(spark, odd_dir), odd_dir, feeds.REBUILT_CASES_SQL
    )
    assert split_spy.call_count == 1


def test_first_refresh_writes_raw_events_once_despite_duplicates_and_nulls(spark):
    event_fields = "event_id bigint, case_key string, activity string, event_time"
    timestamp = datetime(2023, 4, 1)
    version_fields = "delivered_at timestamp_ntz, delivery_id bigint"
    event_keys = [
        (1, "A"),
        (1, "A"),
        (2, "A"),
        (2, "A"),
        (None, "A"),
        (3, "B"),
        (4, None),
        (5, "C"),
        (6, "Z"),
    ]
    rows = [*((*row, "ask", timestamp) for row in event_keys), (7, "A", "ask", None)]
    cases = local_table(
        spark, [("A",), ("A",), ("B",), ("C",), (None,)], "case_key string"
    )
    source = bind_log(
        cases, local_table(spark, rows, f"{event_fields} timestamp_ntz"), LOG_SPEC
    )
    snapshot = new_snapshot(spark)
    empty_case_feed = local_table(spark, [], f"case_key string, {version_fields}")
    snapshot.build(source)

    def refresh(*deliveries):
        rows = [
            (event_id, case_key, None, "2023-04-02", *version)
            for event_id, case_key, *version in deliveries
        ]
        event_feed = local_table(
            spark, rows, f"{event_fields} string, {version_fields}"
        )
        log = refreshing.refresh_snapshot(
            snapshot, lambda: source, empty_case_feed, event_feed, "event_id"
        )
        return to_sorted_tuples(log.events.select("case_key", "event_id"))

    # A delivery with a null version never supersedes a record, and one with a null event ID or case key is invalid.
    updates = [
        (1, "C", timestamp, 2),
        (1, "C", timestamp, 2),
        (3, "A", timestamp, 3),
        (4, "A", timestamp, 4),
        (7, "C", timestamp, 5),
    ]
    first_result = refresh(
        *updates,
        (5, "A", None, None),
        (None, "A", timestamp, 6),
        (2, None, timestamp, 7),
    )
    assert first_result == [
        ("A", None),
        ("A", 2),
        ("A", 2),
        ("A", 3),
        ("A", 4),
        ("C", 1),
        ("C", 5),
        ("C", 7),
    ]
    assert {Path(folder).parent.name for folder in snapshot.store.unused_folders()} <= {
        "cases",
        "events",
    }
    second_result = refresh(
        (1, "A", timestamp, 1), (3, "B", timestamp, 8), (6, "B", timestamp, 9)
    )
    assert second_result == sort_rows(
        [*(row for row in first_result if row != ("A", 3)), ("B", 3), ("B", 6)]
    )


def test_approximate_lookup_returns_all_rows_per_key_without_shuffle(spark, store):
    with store.update() as update:
        update.replace(
            "t", spark.range(900).selectExpr("id div 3 AS key"), lookup_key=["key"]
        )
    candidates_df = store.current().lookup_roughly(
        "t", materialize(spark.range(60).toDF("key"))
    )
    counts = dict(candidates_df.groupBy("key").count().collect())
    assert set(range(60)) < set(counts) < set(range(300)) and set(counts.values()) == {
        3
    }
    assert "hashpartitioning" not in get_physical_plan(candidates_df)


def test_stream_sequences_history_without_materializing_it(
    spark, store, tmp_path, monkeypatch
):
    materialize_spy = Mock(wraps=materialize)
    input_dir = f"{tmp_path}/inbox"
    spec = LogSpec("key", "time", "activity")
    monkeypatch.setattr(enrichment, "materialize", materialize_spy)
    events = spark.range(460).selectExpr(
        "id % 200 AS key", "timestamp_seconds(-id * 999) AS time", "id AS activity"
    )
    cases = spark.range(190).toDF("key")
    for batch_filter in ("activity < 400", "activity >= 400"):
        events.filter(batch_filter).write.parquet(input_dir, mode="append")
        log = bind_log(
            cases, read_parquet_stream(spark, input_dir, events.schema), spec
        )
        run_available_now(enrichment.maintain_enriched_events(log, store))
    assert to_sorted_tuples(store.read(enrichment.EVENTS_TABLE)) == to_sorted_tuples(
        sequence_events(bind_log(cases, events, spec))
    )
    assert all(
        call.args[0].columns == ["key"] for call in materialize_spy.call_args_list
    )
