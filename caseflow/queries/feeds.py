"""Queries that ingest feeds of new and corrected cases and events."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from caseflow.config import RunConfig
from caseflow.functions.columns import order_columns
from caseflow.functions.times import (
    month_of,
    parse_time,
    time_parse_status,
    whole_second,
)
from caseflow.log import bind_log
from caseflow.operators.cohorts import profile_activities
from caseflow.operators.date_forms import detect_date_formats
from caseflow.operators.deliveries import (
    VERSION_COLUMNS,
    filter_accepted,
    apply_changes,
    to_change_records,
    classify_changes,
    filter_rejected,
    screen_case_deliveries,
    screen_event_deliveries,
    winning_deliveries,
)
from caseflow.operators.enrich import DERIVED_CASE_COLUMNS
from caseflow.plans.feeds import UpsertTable, refresh_snapshot
from caseflow.plans.snapshots import Snapshot
from caseflow.queries.invoices import (
    LOG_SPEC,
    distinct_cases,
    invoice_log,
    new_snapshot,
    new_store,
)
from caseflow.queries.shared_sql import (
    CASE_ATTRIBUTES_SQL,
    CASE_STATISTICS_SQL,
    ENRICHMENT_SQL,
    parsed_time_sql,
)
from caseflow.runtime import materialize
from caseflow.sources.tables import read_table

_LATEST_EVENTS_SQL = f"""
SELECT event_id, case_key, parsed AS event_time, activity, some_int, some_small_int, delivery_id
FROM (SELECT *, {parsed_time_sql("event_time")} AS parsed FROM event_feed)
WHERE event_id IS NOT NULL AND case_key IS NOT NULL AND parsed IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY delivered_at DESC, delivery_id DESC) = 1"""


def parse_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each delivery's mixed-format timestamp, truncate it to the second and derive its month."""
    raw_time = col("event_time")
    parsed_time = col("parsed_time")
    deliveries = (
        read_table(spark, data_dir, "event_feed")
        .select("delivery_id", raw_time)
        .distinct()
    )
    return deliveries.withColumn("parsed_time", parse_time(raw_time)).select(
        "delivery_id",
        time_parse_status(raw_time, parsed_time).alias("status"),
        parsed_time,
        whole_second(parsed_time).alias("whole_second"),
        month_of(parsed_time).alias("month"),
    )


PARSED_TIMES_SQL = f"""
SELECT delivery_id,
       CASE WHEN coalesce(trim(event_time, ' '), '') = '' THEN 'missing'
            WHEN parsed_time IS NULL THEN 'invalid' ELSE 'ok' END AS status,
       parsed_time, date_trunc('second', parsed_time) AS whole_second, strftime(parsed_time, '%Y-%m') AS month
FROM (SELECT DISTINCT delivery_id, event_time, {parsed_time_sql("event_time")} AS parsed_time FROM event_feed)"""


def event_time_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the timestamp formats in the event feed and count the rows with an ambiguous day/month order."""
    return (
        detect_date_formats(read_table(spark, data_dir, "event_feed"), ["event_time"])
        .report(spark)
        .drop("column_name")
    )


def enrich_text_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich and store the event feed as a standalone log, and quarantine invalid deliveries."""
    stored_cases = read_table(spark, data_dir, "process_cases")
    case_feed = screen_case_deliveries(
        read_table(spark, data_dir, "case_feed"), "case_key"
    )
    cases = apply_changes(
        stored_cases, to_change_records(case_feed, stored_cases), "case_key"
    ).drop(*VERSION_COLUMNS)
    screened_events = screen_event_deliveries(
        read_table(spark, data_dir, "event_feed"), LOG_SPEC, "event_id"
    )
    events = winning_deliveries(
        filter_accepted(screened_events).drop("status", "time_text"), "event_id"
    )

    snapshot = new_snapshot(spark, RunConfig("process_cases", "event_feed", LOG_SPEC))
    log = snapshot.build(bind_log(materialize(cases), materialize(events), LOG_SPEC))
    with snapshot.store.update() as update:
        update.replace(
            "quarantine",
            filter_rejected(screened_events).dropDuplicates(["delivery_id"]),
        )
    step_columns = ["step", "step_countdown", "dur_in", "dur_out", "duration"]
    return log.events.select(
        "event_id", "case_key", "event_time", "activity", *step_columns
    )


ENRICHED_FEED_SQL = f"""
WITH cases AS (SELECT case_key FROM process_cases UNION SELECT case_key FROM case_feed),
raw_events AS ({_LATEST_EVENTS_SQL}), {ENRICHMENT_SQL}
SELECT event_id, case_key, cut_time AS event_time, activity, step, step_countdown, dur_in, dur_out, duration
FROM steps"""


def merge_case_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the case feed into a stored case table in daily batches, and label each case with its change type."""
    table = UpsertTable(
        new_store(spark), "case_key", partial(screen_case_deliveries, key="case_key")
    )
    table.load(order_columns(distinct_cases(spark, data_dir), ["case_key"]))
    initial_cases = table.read()
    table.upsert_by_day(read_table(spark, data_dir, "case_feed"))
    changes = classify_changes(
        initial_cases.drop(*VERSION_COLUMNS), table.read(), "case_key"
    )
    return changes.drop("delivered_at")


MERGED_CASES_SQL = f"""
WITH stored AS (SELECT DISTINCT case_key, {CASE_ATTRIBUTES_SQL} FROM process_cases),
winners AS (
    SELECT case_key, {CASE_ATTRIBUTES_SQL}, delivery_id FROM case_feed WHERE case_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY case_key ORDER BY delivered_at DESC, delivery_id DESC) = 1
),
same AS (SELECT * EXCLUDE (delivery_id) FROM winners INTERSECT SELECT * FROM stored)
SELECT *, CASE WHEN case_key IN (SELECT case_key FROM same) THEN 'unchanged'
               WHEN case_key IN (SELECT case_key FROM stored) THEN 'updated' ELSE 'inserted' END AS change
FROM winners
UNION ALL SELECT *, NULL, 'unchanged' FROM stored ANTI JOIN winners USING (case_key)"""


def merge_event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the event feed's string timestamps and upsert it into the stored raw events in daily batches."""
    screen_events = partial(screen_event_deliveries, spec=LOG_SPEC, event_id="event_id")
    table = UpsertTable(new_store(spark), "event_id", screen_events)
    table.load(read_table(spark, data_dir, "process_events"))
    table.upsert_by_day(read_table(spark, data_dir, "event_feed"))
    payload_columns = ["activity", "some_int", "some_small_int"]
    return table.read().select(
        "event_id", "case_key", "event_time", *payload_columns, "delivery_id"
    )


MERGED_EVENTS_SQL = f"""
WITH winners AS ({_LATEST_EVENTS_SQL})
SELECT * FROM winners
UNION ALL
SELECT event_id, case_key, event_time, activity, some_int, some_small_int, NULL
FROM process_events ANTI JOIN winners USING (event_id)"""


def incremental_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a snapshot, then refresh it incrementally from both feeds, re-enriching only the affected cases."""
    refreshed_log = _build_refreshed_snapshot(spark, data_dir).read()
    return refreshed_log.cases.select(
        "case_key", *DERIVED_CASE_COLUMNS, "purchasing_group", "current_total"
    )


REBUILT_CASES_SQL = f"""
WITH cases AS ({MERGED_CASES_SQL}), raw_events AS ({MERGED_EVENTS_SQL}), {ENRICHMENT_SQL}
SELECT {CASE_STATISTICS_SQL}, purchasing_group, current_total FROM enriched"""


def refreshed_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a snapshot from both feeds, re-bucket it, and compute the activity profile from the bucketed tables."""
    log = _build_refreshed_snapshot(spark, data_dir).restore_buckets()
    return log.case_by_case(lambda sublog: profile_activities(sublog.events, LOG_SPEC))


REBUILT_PROFILE_SQL = f"""
WITH cases AS ({MERGED_CASES_SQL}), raw_events AS ({MERGED_EVENTS_SQL}), {ENRICHMENT_SQL}
SELECT * FROM profile"""


def _build_refreshed_snapshot(spark: SparkSession, data_dir: str) -> Snapshot:
    source_log = invoice_log(spark, data_dir)
    snapshot = new_snapshot(spark)
    snapshot.build(source_log)
    case_feed, event_feed = (
        read_table(spark, data_dir, name) for name in ("case_feed", "event_feed")
    )
    refresh_snapshot(snapshot, lambda: source_log, case_feed, event_feed, "event_id")
    return snapshot
