"""Tests that streaming jobs update their tables per micro-batch and give the same results after a restart."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from caseflow import bind_log
from caseflow.operators.cohorts import Target
from caseflow.operators.enrich import sequence_events, summarize_cases
from caseflow.queries.invoices import LOG_SPEC
from caseflow.runtime import local_table
from caseflow.sources.store import PARTITIONS_SETTING
from caseflow.streaming import enrichment, ingest, monitors
from caseflow.streaming.micro_batches import (
    KnownCases,
    run_available_now,
    read_parquet_stream,
    update_per_batch,
)
from tests.support import (
    assert_rows_equal,
    count_scanned_files,
    setting,
    to_sorted_tuples,
)

EVENTS_SCHEMA = (
    "event_id bigint, case_key string, event_time timestamp_ntz, activity string"
)


class InputDirectory:
    """A Parquet streaming source directory that tests append rows to."""

    def __init__(self, spark, folder, schema):
        self.spark = spark
        self.folder = str(folder / "inbox")
        self.schema = schema
        Path(self.folder).mkdir()
        self.stream = read_parquet_stream(spark, self.folder, schema)

    def deliver(self, *rows):
        local_table(self.spark, rows, self.schema).coalesce(1).write.mode(
            "append"
        ).parquet(self.folder)

    def so_far(self):
        return self.spark.read.parquet(self.folder)


@pytest.fixture
def inbox(spark, tmp_path):
    return InputDirectory(spark, tmp_path, EVENTS_SCHEMA)


@pytest.fixture
def log(spark, inbox):
    cases = local_table(
        spark, [("A", "x"), ("A", "x"), ("B", None)], "case_key string, team string"
    )
    return bind_log(cases, inbox.stream, LOG_SPEC)


def make_timestamp(month, day):
    return datetime(2023, month, day, microsecond=999_999)


# The second batch adds an out-of-order event in the middle of case A, which shortens its longest gap between events.
BATCHES = [
    [
        (1, "A", make_timestamp(1, 5), "ask"),
        (2, "A", make_timestamp(4, 9), "ask"),
        (3, "B", make_timestamp(1, 1), None),
        (4, "Z", make_timestamp(1, 1), "ask"),
    ],
    [
        (5, "A", make_timestamp(2, 20), "ask"),
        (2, "A", make_timestamp(4, 9), "ask"),
        (6, "A", None, "ask"),
        (7, None, make_timestamp(1, 1), None),
    ],
    [(8, "A", make_timestamp(1, 2), "ask"), (9, "A", make_timestamp(4, 9), None)],
]


def test_batch_is_applied_exactly_once_across_failures(inbox, store):
    pending_failures = [True]

    def process_batch(batch_df, update):
        update.append("seen", batch_df)
        if pending_failures:
            raise InterruptedError(pending_failures.pop())

    job = update_per_batch(
        inbox.stream.dropDuplicates(["event_id"]), store, process_batch
    )
    inbox.deliver(*BATCHES[0])
    with pytest.raises(StreamingQueryException):
        run_available_now(job)
    assert "seen" not in store.current()
    run_available_now(job)

    # Delete the checkpoint's commit record to simulate a failure just after the store update, so Spark replays the batch.
    for name in ("0", ".0.crc"):
        Path(store.root, "_checkpoint", "commits", name).unlink(missing_ok=True)
    inbox.deliver(*BATCHES[1])
    run_available_now(job)
    assert to_sorted_tuples(store.read("seen").select("event_id")) == [
        (event_id,) for event_id in range(1, 8)
    ]


def test_enriched_events_match_batch_job_after_each_micro_batch(inbox, log, store):
    for batch in BATCHES:
        inbox.deliver(*batch)
        run_available_now(enrichment.maintain_enriched_events(log, store))
        expected = sequence_events(replace(log, events=inbox.so_far()))
        assert to_sorted_tuples(
            store.read(enrichment.EVENTS_TABLE)
        ) == to_sorted_tuples(expected)


def test_case_summaries_match_batch_job_after_each_micro_batch(inbox, log, store):
    target = Target(("ask",))
    for batch in BATCHES:
        inbox.deliver(*batch)
        run_available_now(enrichment.maintain_case_summary(log, target, store))
        expected = summarize_cases(
            replace(log, events=inbox.so_far()),
            target.measure(LOG_SPEC).alias("target"),
        )
        summary = store.read(enrichment.SUMMARY_TABLE)
        assert to_sorted_tuples(summary.drop("last_activity")) == to_sorted_tuples(
            expected.drop("team")
        )
    assert to_sorted_tuples(summary.select("case_key", "last_activity")) == [
        ("A", None),
        ("B", None),
    ]


def test_alert_is_raised_when_threshold_is_exceeded_and_then_updated(inbox, log, store):
    expected = [
        [],
        [("A", "ask", 4, datetime(2023, 1, 5), datetime(2023, 4, 9), "x")],
        [("A", "ask", 5, datetime(2023, 1, 2), datetime(2023, 2, 20), "x")],
    ]
    for batch, alerts in zip(BATCHES, expected, strict=True):
        inbox.deliver(*batch)
        run_available_now(
            monitors.maintain_repeat_alerts(log, ["ask"], 2, ["team"], store)
        )
        assert to_sorted_tuples(store.read(monitors.ALERTS_TABLE)) == alerts


def test_case_lookup_scans_only_partitions_of_batch_keys(spark, log, store):
    log = replace(
        log,
        cases=spark.range(5000).selectExpr("md5(string(id)) AS case_key", "id AS team"),
    )
    batch_keys = spark.range(4999, 5001).selectExpr("md5(string(id)) AS case_key")
    with setting(spark, PARTITIONS_SETTING, 16), store.update() as update:
        KnownCases(log, ["team"]).among(batch_keys, update)
    with store.update() as restart_update:
        matched_df = KnownCases(log, ["team"]).among(batch_keys, restart_update)
    assert restart_update.folders() == update.folders() and len(update.folders()) == 16
    assert to_sorted_tuples(matched_df.select("team")) == [(4999,)]
    assert count_scanned_files(matched_df) <= 2


def test_changed_cases_take_effect_after_restart(spark, inbox, log, store):
    for cases in ([("A", "x")], [("A", "y"), ("Z", None)]):
        inbox.deliver(*BATCHES[0])
        log = replace(
            log, cases=local_table(spark, cases, "case_key string, team string")
        )
        run_available_now(
            monitors.maintain_repeat_alerts(log, ["ask"], 0, ["team"], store)
        )
        assert (
            to_sorted_tuples(
                store.read(monitors.ALERTS_TABLE).select("case_key", "team")
            )
            == cases
        )


def test_daily_activity_counts_distinct_cases_across_batches(spark, tmp_path, store):
    inbox = InputDirectory(spark, tmp_path, f"{EVENTS_SCHEMA}, loaded_at timestamp_ntz")
    day = timedelta(days=1)
    for batch in (
        [("A", day), (None, 2 * day)],
        [("A", day + timedelta.resolution), ("B", -day)],
    ):
        inbox.deliver(
            *(
                (1, key, make_timestamp(1, 5), None, make_timestamp(1, 5) + delay)
                for key, delay in batch
            )
        )
        run_available_now(
            monitors.maintain_daily_activity(
                inbox.stream, LOG_SPEC, "loaded_at", day, store
            )
        )
    assert to_sorted_tuples(store.read(monitors.DAILY_TABLE)) == [
        (date(2023, 1, 5), None, 4, 2, 2)
    ]


def test_ingest_deduplicates_deliveries_across_batches(spark, tmp_path, store):
    inbox = InputDirectory(
        spark,
        tmp_path,
        "delivery_id bigint, event_id bigint, case_key string, event_time string",
    )
    first_batch = [(1, 7, "A", "2023-04-01"), (2, 7, "A", "2023-04-31")]
    for batch in (first_batch, [*first_batch, (3, 7, "A", "04/02/2023")]):
        inbox.deliver(*batch)
        run_available_now(
            ingest.ingest_deliveries(inbox.stream, LOG_SPEC, "event_id", store)
        )
    assert to_sorted_tuples(
        store.read(ingest.ACCEPTED_TABLE).select("delivery_id")
    ) == [(1,), (3,)]
    assert to_sorted_tuples(store.read(ingest.QUARANTINE_TABLE)) == [
        (2, 7, "A", None, "2023-04-31", "bad_time")
    ]


def test_pair_is_removed_when_no_longer_correlated(spark, tmp_path, store):
    inbox = InputDirectory(spark, tmp_path, "key int, a double, b double")
    first_batch = [(1, 0.0, 1.0), (2, 1.0, 0.0), (3, None, 5.0)]
    for batch, expected_pairs in [
        (first_batch, [("a", "b", 2, -1.0)]),
        ([*first_batch * 3, (4, 0.0, 0.0), (5, 1.0, 1.0)], []),
    ]:
        inbox.deliver(*batch)
        run_available_now(
            monitors.maintain_correlated_pairs(inbox.stream, "key", ["b", "a"], store)
        )
        assert_rows_equal(store.read(monitors.PAIRS_TABLE), expected_pairs)
