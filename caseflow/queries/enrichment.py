"""Queries that enrich, store, sort and export the log."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from caseflow.functions.numbers import int_log1p
from caseflow.functions.times import timestamp_ntz_literal
from caseflow.log import LogSpec, bind_log
from caseflow.operators.cohorts import Target
from caseflow.operators.enrich import (
    DERIVED_CASE_COLUMNS,
    compute_case_extents,
    sequence_events,
    summarize_cases,
)
from caseflow.operators.timeline import number_events
from caseflow.plans.export import export_cases, read_export
from caseflow.plans.snapshots import Snapshot, compare_snapshots
from caseflow.queries.invoices import CONFIG, LOG_SPEC, invoice_log, new_snapshot
from caseflow.queries.shared_sql import (
    CASE_ATTRIBUTES_SQL,
    CASE_STATISTICS_SQL,
    ENRICHMENT_SQL,
    WITH_LOG_SQL,
)
from caseflow.runtime import materialize, new_scratch_path
from caseflow.sources.tables import read_table


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every event with its step number, the previous and next timestamps, and the coarse-grained gaps to them."""
    return new_snapshot(spark).rebuild_events(invoice_log(spark, data_dir))


ENRICHED_EVENTS_SQL = f"""{WITH_LOG_SQL}
SELECT case_key, cut_time AS event_time, activity, step, step_countdown,
       date_trunc('second', prev_time) AS prev_ts, date_trunc('second', next_time) AS next_ts,
       duration, dur_in, dur_out, event_id, loaded_at, remark, some_int, some_small_int, summer_eur, winter_eur
FROM steps"""


def enrich_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every case that has events, with its first and last timestamps, step count and step durations."""
    return new_snapshot(spark).rebuild_cases(invoice_log(spark, data_dir))


ENRICHED_CASES_SQL = (
    f"{WITH_LOG_SQL} SELECT {CASE_STATISTICS_SQL}, {CASE_ATTRIBUTES_SQL} FROM enriched"
)


def describe_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a snapshot and list the columns of both tables with their types, roles and completeness."""
    snapshot = new_snapshot(spark)
    snapshot.build(invoice_log(spark, data_dir))
    return snapshot.describe()


def case_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each case's elapsed time, plus log-scale bins for the elapsed time and the step count."""
    return compute_case_extents(invoice_log(spark, data_dir)).select(
        "case_key",
        "created_at",
        "last_at",
        "span",
        "step_count",
        int_log1p(col("span")).alias("span_class"),
        int_log1p(col("step_count")).alias("count_class"),
    )


CASE_SPAN_SQL = f"""{WITH_LOG_SQL}
SELECT case_key, created_at, last_at, span, step_count,
       floor(ln(1 + span))::INT AS span_class, floor(ln(1 + step_count))::INT AS count_class
FROM enriched"""


def event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event a global row number in both ascending and descending time order."""
    events = sequence_events(invoice_log(spark, data_dir))
    return number_events(
        materialize(
            events.select("case_key", "step", "event_id", "event_time", "activity")
        ),
        LOG_SPEC,
    )


EVENT_TIMELINE_SQL = f"""{WITH_LOG_SQL}
SELECT case_key, step, event_id, cut_time AS event_time, activity,
       row_number() OVER (ORDER BY cut_time, case_key, step) AS position,
       row_number() OVER (ORDER BY cut_time DESC, case_key DESC, step DESC) AS position_desc
FROM steps"""


def export_cases_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the enriched cases as numbered CSV rows ordered by first event time, and read them back."""
    return read_export(
        spark,
        export_cases(
            enrich_cases(spark, data_dir), LOG_SPEC, new_scratch_path(spark, "export")
        ),
    )


NUMBERED_CASES_SQL = f"""
SELECT row_number() OVER (ORDER BY created_at, case_key) - 1 AS row_id, * FROM ({ENRICHED_CASES_SQL})"""


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build snapshots of the log as of 1 March 2023 and as of today, and list the cases that changed."""
    log = invoice_log(spark, data_dir)
    store_dir = new_scratch_path(spark, "store")
    cutoff_date = date(2023, 3, 1)
    loaded_before_cutoff = col("loaded_at") < timestamp_ntz_literal(cutoff_date)
    old_log = Snapshot(spark, store_dir, CONFIG, cutoff_date).build(
        replace(log, events=log.events.filter(loaded_before_cutoff))
    )
    new_log = Snapshot(spark, store_dir, CONFIG, date.today()).build(log)
    return compare_snapshots(old_log, new_log, loaded_before_cutoff)


SNAPSHOT_CHANGES_SQL = f"""{WITH_LOG_SQL},
old_snapshot AS (
    WITH raw_events AS (SELECT * FROM process_events WHERE loaded_at < '2023-03-01'), {ENRICHMENT_SQL}
    SELECT * FROM enriched
),
added AS (
    SELECT case_key, count(*) FILTER (old_ones_after > 0) AS n_backdated
    FROM (
        SELECT *, count(*) FILTER (loaded_at < '2023-03-01')
                  OVER (PARTITION BY case_key ORDER BY step DESC) AS old_ones_after
        FROM steps
    )
    WHERE loaded_at >= '2023-03-01' GROUP BY case_key
)
SELECT case_key,
       CASE WHEN o.step_count IS NULL THEN 'new' WHEN n_backdated > 0 THEN 'rewritten' ELSE 'extended' END
           AS change,
       n_backdated, o.step_count AS old_step_count, n.step_count AS new_step_count,
       o.sum_step_duration AS old_sum_step_duration, n.sum_step_duration AS new_sum_step_duration
FROM added JOIN enriched n USING (case_key) LEFT JOIN old_snapshot o USING (case_key)"""


def customer_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treat customers and their web events as a process log, and count each journey's purchases and sign-ups."""
    log_spec = LogSpec(case="c_custkey", time="ts", activity="event_type")
    customers, events = (
        read_table(spark, data_dir, name) for name in ("customer", "events")
    )
    log = bind_log(customers, events, log_spec, event_key="user_id")
    conversions = Target(("purchase", "signup")).measure(log_spec).alias("target")
    return summarize_cases(log, conversions).select(
        log_spec.case, *DERIVED_CASE_COLUMNS, "c_mktsegment", "target"
    )


CUSTOMER_JOURNEYS_SQL = f"""
WITH cases AS (SELECT c_custkey AS case_key, c_mktsegment FROM customer),
raw_events AS (SELECT event_id, user_id AS case_key, ts AS event_time, event_type AS activity FROM events),
{ENRICHMENT_SQL}
SELECT case_key AS c_custkey, created_at, last_at, step_count, avg_step_duration, max_step_duration,
       sum_step_duration, c_mktsegment,
       (SELECT count(*) FROM steps s WHERE s.case_key = e.case_key AND activity IN ('purchase', 'signup'))
           AS target
FROM enriched e"""
