"""Tests for the table store, scratch storage, and the jobs that write to them."""

from dataclasses import replace
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from caseflow import LogSpec, bind_log
from caseflow.operators.deliveries import screen_case_deliveries
from caseflow.plans.feeds import UpsertTable, refresh_snapshot
from caseflow.plans.snapshots import (
    INVALID_TIME_EVENTS_TABLE,
    Snapshot,
    InvalidEventTimesError,
    load_or_build,
)
from caseflow.queries import enrichment, feeds
from caseflow.queries.invoices import CONFIG, invoice_log
from caseflow.queries.shared_sql import ENRICHMENT_SQL
from caseflow.runtime import local_table, materialize, scratch_scope
from caseflow.sources.files import exists
from caseflow.sources.store import PARTITIONS_SETTING
from caseflow.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    run_duckdb,
    count_scanned_files,
    get_physical_plan,
    setting,
    to_sorted_tuples,
)

DAY = date(2023, 4, 1)


@pytest.fixture
def pairs(spark):
    return partial(local_table, spark, schema="key string, value int")


def stop(*_):
    raise InterruptedError


def test_scratch_tables_are_written_to_checkpoint_dir(spark, tmp_path):
    with setting(spark, "spark.sql.legacy.setCommandRejectsSparkCoreConfs", False):
        with setting(spark, "spark.checkpoint.dir", tmp_path):
            files = materialize(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in path for path in files)


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = materialize(outer_df).inputFiles()
    assert outer_df.count() == 3 and not any(
        exists(spark, path) for path in scoped_files
    )


def test_interrupted_update_preserves_previous_version(store, pairs):
    with store.update() as update:
        update.replace("a", pairs([("x", 1)]))
    with pytest.raises(InterruptedError), store.update() as update:
        update.replace("a", pairs([("x", 2)]))
        update.replace("b", pairs([]))
        stop()
    assert to_sorted_tuples(store.read("a")) == [("x", 1)]
    assert "b" not in store.current() and len(store.current().folders()) == 1


def test_second_concurrent_commit_fails(store):
    with pytest.raises(
        FileExistsError
    ), store.update(), store.update() as first_committer:
        first_committer.notes["winner"] = "quicker"
    assert store.current().notes == {"winner": "quicker"}


def test_update_starts_from_latest_version(store):
    for i in range(20):
        with store.update() as update:
            assert update.notes.get("count", 0) == i
            update.notes["count"] = i + 1


def test_upsert_replaces_rows_by_key_without_merge_on_read(store, pairs):
    for rows in (
        [("a", 1), (None, 1), ("b", 1)],
        [(None, 2)],
        [("a", 2)],
        [("a", 3)],
        [("c", 4), (None, 4)],
    ):
        with store.update() as update:
            update.upsert("t", pairs(rows), ["key"])
    assert to_sorted_tuples(store.read("t")) == [
        (None, 4),
        ("a", 3),
        ("b", 1),
        ("c", 4),
    ]
    assert to_sorted_tuples(
        store.spark.read.parquet(*store.current().folders())
    ) == to_sorted_tuples(store.read("t"))
    assert "Join" not in get_physical_plan(store.read("t"))


def test_upsert_can_delete_all_rows_for_a_key(store, pairs):
    with store.update() as update:
        update.replace("t", pairs([("a", 1), ("a", 2), ("b", 1), ("c", 1)]))
        update.upsert(
            "t",
            pairs([("a", 7), ("a", 7)]),
            ["key"],
            replacing=pairs([("a", 0), ("b", 0)]),
        )
    assert to_sorted_tuples(store.read("t")) == [("a", 7), ("a", 7), ("c", 1)]


def test_small_upserts_and_lookups_touch_only_matching_partitions(spark, store):
    def make_df(keys, value):
        return local_table(
            spark, [(key, value) for key in keys], "key bigint, value bigint"
        ).coalesce(1)

    expected = {key: key for key in range(50_000)}
    with setting(spark, PARTITIONS_SETTING, 32):
        with store.update() as update:
            update.replace(
                "t",
                spark.range(50_000).selectExpr("id AS key", "id AS value"),
                lookup_key=["key"],
            )
        initial_folders = store.current().folders()
        for i in range(6):
            with store.update() as update:
                update.upsert(
                    "t",
                    make_df([i, 100], -i),
                    ["key"],
                    replacing=make_df([i, 100, 10 + i], 0),
                )
            expected |= {i: -i, 100: -i}
            del expected[10 + i]
    version = store.current()
    matched_df = version.lookup("t", make_df([3, 12, 100, 777, -1], 0))
    assert to_sorted_tuples(matched_df) == [
        (3, -3),
        (100, -5),
        (777, 777),
    ] and to_sorted_tuples(version.read("t")) == sorted(expected.items())
    assert (
        "PartitionFilters: [store_partition" in get_physical_plan(matched_df)
        and count_scanned_files(matched_df) <= 5
    )
    assert (
        len(version.folders()) == 32
        and len(initial_folders - version.folders()) <= 1 + 2 * 6
    )


def test_store_lists_unused_folders_without_deleting_them(store, pairs):
    version_folders = []
    for i in range(3):
        with store.update() as update:
            update.replace("whole", pairs([("x", i)]))
            update.upsert("keyed", pairs([("x", i)]), ["key"])
        version_folders.append(store.current().folders())
    assert store.unused_folders() == version_folders[0] | version_folders[1] and all(
        map(Path.exists, map(Path, store.unused_folders()))
    )


def test_append_rejects_schema_mismatch(store, pairs):
    with pytest.raises(ValueError, match="holds"), store.update() as update:
        update.append("t", pairs([]))
        update.append("t", pairs([]).drop("value"))


def test_configured_folder_isolates_snapshots_by_day_and_config(
    spark, odd_dir, tmp_path
):
    read_source = partial(invoice_log, spark, odd_dir)
    base_config = replace(CONFIG, folder="../close")

    def run(config, day):
        return load_or_build(spark, config, f"{tmp_path}/store", day, read_source)

    daily_feeds = (
        read_table(spark, odd_dir, name) for name in ("case_feed", "event_feed")
    )
    refreshed_count = refresh_snapshot(
        run(base_config, DAY).snapshot, read_source, *daily_feeds, "event_id"
    ).events.count()
    other_runs = run(base_config, date(2023, 4, 2)), run(
        replace(base_config, case_table="heads"), DAY
    )
    rerun = run(base_config, DAY)
    assert [result.reused for result in (*other_runs, rerun)] == [False, False, True]
    assert (
        rerun.log.events.count() == refreshed_count != other_runs[0].log.events.count()
    )
    assert [path.name for path in tmp_path.iterdir()] == ["store"]


def test_invalid_timestamps_are_quarantined_or_fail_strict_build(spark, tmp_path):
    raw_times = ["26.03.2023 02:30", "2023-03-26T00:15-03:30", "2023-03-26"]
    raw_times += ["2261-12-31T23:00-02:00", "1677-12-31T23:00-02:00"]
    rows = [
        ("a", raw_time, "ask") for raw_time in [*raw_times, "31.02.2023 10:00", None]
    ]
    events = local_table(spark, rows, "key string, time string, activity string")
    spec = LogSpec(
        "key",
        "time",
        "activity",
        time_forms=("dd.MM.yyyy HH:mm", "yyyy-MM-dd'T'HH:mmXXX"),
    )
    log = bind_log(events.select("key"), events, spec)
    configs = (
        replace(CONFIG, spec=spec, strict_times=is_strict)
        for is_strict in (False, True)
    )
    lenient, strict = (
        Snapshot(spark, str(tmp_path), config, DAY) for config in configs
    )
    with setting(spark, "spark.sql.session.timeZone", "Europe/Berlin"):
        parsed_times = [
            time.isoformat()[:16]
            for (time,) in to_sorted_tuples(lenient.build(log).events.select("time"))
        ]
    assert parsed_times == [
        "2023-03-26T00:00",
        "2023-03-26T02:30",
        "2023-03-26T03:45",
        "2262-01-01T01:00",
    ]
    assert to_sorted_tuples(
        lenient.store.read(INVALID_TIME_EVENTS_TABLE).select("time")
    ) == [(None,), (raw_times[-1],), ("31.02.2023 10:00",)]
    with pytest.raises(InvalidEventTimesError, match="31.02.2023"):
        strict.build(log)
    assert (
        lenient.store.current().notes[INVALID_TIME_EVENTS_TABLE] == 3
        and not strict.is_complete()
    )


def test_snapshot_with_only_cases_is_incomplete(spark, odd_dir, tmp_path):
    snapshot = Snapshot(spark, str(tmp_path), CONFIG, DAY)
    snapshot.rebuild_cases(invoice_log(spark, odd_dir))
    assert not snapshot.is_complete()


def test_describe_log_profiles_every_snapshot_column(spark, odd_dir):
    column_profiles = {
        (row.table_name, row.column_name): row
        for row in enrichment.describe_log(spark, odd_dir).collect()
    }
    roles = {"case_key": "key", "event_time": "time", "activity": "activity"}
    for table_name, source_table, sql in [
        ("properties", "process_cases", enrichment.ENRICHED_CASES_SQL),
        ("timeseries", "process_events", enrichment.ENRICHED_EVENTS_SQL),
    ]:
        expected = run_duckdb(odd_dir, sql)
        source_columns = run_duckdb(odd_dir, f"FROM {source_table}").column_names
        for position, column in enumerate(expected.column_names, start=1):
            role = roles.get(
                column, "attribute" if column in source_columns else "derived"
            )
            row = column_profiles.pop((table_name, column))
            assert (row.source_table, row.position, row.role) == (
                source_table,
                position,
                role,
            )
            assert (row.n_rows, row.n_null) == (
                expected.num_rows,
                expected[column].null_count,
            )
    assert not column_profiles


def test_upsert_handles_replayed_and_out_of_order_daily_feeds(spark, store, pairs):
    def make_daily_feed(day, *rows):
        deliveries = [(datetime(2023, 4, day), *row) for row in rows]
        return local_table(
            spark,
            deliveries,
            "delivered_at timestamp_ntz, delivery_id bigint, key string, value int",
        )

    day1_df = make_daily_feed(1, (9, "a", 5), (3, None, 0), (4, "c", 6), (5, "c", 7))
    day2_df = make_daily_feed(2, (1, "a", None))
    table = UpsertTable(store, "key", partial(screen_case_deliveries, key="key"))
    table.load(pairs([("a", 1), ("a", 1), ("b", 2), ("b", 2)]))
    table.upsert(day2_df)
    table.upsert(day1_df)
    table.upsert(day1_df)
    assert to_sorted_tuples(table.read().drop("delivered_at")) == [
        ("a", None, 1),
        ("b", 2, None),
        ("b", 2, None),
        ("c", 7, 5),
    ]
    assert to_sorted_tuples(table.quarantine().select("delivery_id", "status")) == [
        (3, "no_key")
    ]


def test_incremental_refreshes_match_full_rebuild(spark, odd_dir, tmp_path):
    source = invoice_log(spark, odd_dir)
    snapshot = Snapshot(spark, str(tmp_path), CONFIG, DAY)
    snapshot.build(source)
    is_late = col("delivered_at") >= "2023-04-02"
    for feed_filter, read_source in (
        (is_late, lambda: source),
        (~is_late, stop),
        (is_late, stop),
    ):
        case_feed, event_feed = (
            read_table(spark, odd_dir, name).filter(feed_filter)
            for name in ("case_feed", "event_feed")
        )
        log = refresh_snapshot(snapshot, read_source, case_feed, event_feed, "event_id")

    with_clause = f"WITH cases AS ({feeds.MERGED_CASES_SQL}), raw_events AS ({feeds.MERGED_EVENTS_SQL}), {ENRICHMENT_SQL}"
    for df, cte_name, columns in [
        (
            log.events,
            "steps",
            ["case_key", "step", "step_countdown", "event_id", "duration"],
        ),
        (
            log.cases,
            "enriched",
            ["case_key", "step_count", "sum_step_duration", "note"],
        ),
    ]:
        assert_matches_sql(
            df.select(columns),
            odd_dir,
            f"{with_clause} SELECT {', '.join(columns)} FROM {cte_name}",
        )


def test_daily_upsert_does_not_rewrite_initial_load(spark, store):
    table = UpsertTable(store, "key", partial(screen_case_deliveries, key="key"))
    table.load(spark.range(1000).selectExpr("id AS key", "0 AS value"))
    initial_folders = store.current().folders()
    delivered_at_expr = (
        "make_timestamp_ntz(2023, 4, 1 + id % 2, 0, 0, 0) AS delivered_at"
    )
    table.upsert_by_day(
        spark.range(970, 1010).selectExpr(
            "id AS key", "1 AS value", "id AS delivery_id", delivered_at_expr
        )
    )
    assert to_sorted_tuples(table.read().select("key", "value")) == [
        (key, int(key >= 970)) for key in range(1010)
    ]
    new_folders = store.current().folders() - initial_folders
    assert spark.read.schema("key bigint").parquet(*new_folders).count() == 40
