"""Streaming jobs that incrementally update enriched events and case summaries from out-of-order events.

Events may arrive arbitrarily late, and a case can be far too large for one key of Spark's state store. These jobs
therefore persist history in tables, look up the keys in each micro-batch, and recompute them with the batch operators.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    max_by,
    min_by,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from caseflow.functions.columns import column, columns
from caseflow.functions.times import bucketed_duration, month_of, whole_second
from caseflow.log import LogSpec, ProcessLog
from caseflow.operators.cohorts import Target
from caseflow.operators.enrich import sequence_events
from caseflow.operators.ordering import OrderedGroups
from caseflow.runtime import materialize
from caseflow.sources.store import StoreUpdate, TableStore
from caseflow.streaming.micro_batches import KnownCases, update_per_batch

EVENTS_TABLE = "enriched_events"
SUMMARY_TABLE = "case_summary"


def maintain_enriched_events(log: ProcessLog, store: TableStore) -> DataStreamWriter:
    """Keep ``enriched_events`` in sync with ``sequence_events`` for a log with static cases and streaming events.

    A new event changes the countdown of every other event in its case, so affected cases are replaced in full.
    """
    case_key = [log.spec.case]
    known_cases = KnownCases(log)

    def process_batch(batch_df: DataFrame, update: StoreUpdate) -> None:
        new_events = update.append("history", batch_df, lookup_key=case_key)
        affected_keys = materialize(new_events.select(columns(case_key)).distinct())
        # The lookup may return extra cases; the join with the affected cases filters them out.
        history = update.lookup_roughly("history", affected_keys)
        enriched_df = sequence_events(
            ProcessLog(known_cases.among(affected_keys, update), history, log.spec)
        )
        update.upsert(EVENTS_TABLE, enriched_df, case_key, replacing=affected_keys)

    return update_per_batch(log.timed_events(), store, process_batch)


def maintain_case_summary(
    log: ProcessLog, target: Target, store: TableStore
) -> DataStreamWriter:
    """Maintain each case's timestamps, step durations, last activity and target count in ``case_summary``.

    Cases are pre-aggregated by month. Each micro-batch sequences only the affected months and then merges the
    case's monthly summaries, which avoids reprocessing the full history of a long-lived case.
    """
    spec, known_cases = log.spec, KnownCases(log)
    case_key = [spec.case]
    case_month_key = [spec.case, "_month"]

    def process_batch(batch_df: DataFrame, update: StoreUpdate) -> None:
        new_events = update.append("history", batch_df, lookup_key=case_month_key)
        affected_keys = materialize(
            new_events.select(columns(case_month_key)).distinct()
        )
        # Any extra months the lookup returns are complete, so recomputing them leaves their summaries unchanged.
        history = update.lookup_roughly("history", affected_keys)
        update.upsert(
            "months",
            _summarize_months(history, spec, target),
            case_month_key,
            lookup_key=case_key,
        )
        affected_cases = materialize(
            known_cases.among(
                affected_keys.select(columns(case_key)).distinct(), update
            )
        )
        # There are no hot keys: a case has only one row per month, regardless of its event count.
        months = update.lookup("months", affected_cases, has_hot=False)
        update.upsert(
            SUMMARY_TABLE, _merge_monthly_summaries(months, spec, target), case_key
        )

    events = log.timed_events().select(
        *columns(spec.role_columns), month_of(column(spec.time)).alias("_month")
    )
    return update_per_batch(events, store, process_batch)


def _summarize_months(events: DataFrame, spec: LogSpec, target: Target) -> DataFrame:
    """Aggregate events by case and month, ignoring the gaps to adjacent months."""
    time = column(spec.time)
    steps = OrderedGroups(events, [spec.case, "_month"], spec.order)
    gap_before = bucketed_duration(
        coalesce(steps.previous(spec.time), time), time, spec.bucket_seconds
    )
    gap_after = bucketed_duration(
        time, coalesce(steps.following(spec.time), time), spec.bucket_seconds
    )
    return (
        steps.with_columns(
            {"_step": steps.position(), "_duration": gap_before + gap_after}
        )
        .groupBy(column(spec.case), "_month")
        .agg(
            F.min(time).alias("first_time"),
            F.max(time).alias("last_time"),
            count("*").alias("n_steps"),
            F.sum("_duration").alias("sum_duration"),
            F.max("_duration").alias("max_duration"),
            min_by("_duration", "_step").alias("first_duration"),
            max_by("_duration", "_step").alias("last_duration"),
            max_by(column(spec.activity), "_step").alias("last_activity"),
            target.measure(spec).alias("target"),
        )
    )


def _merge_monthly_summaries(
    months: DataFrame, spec: LogSpec, target: Target
) -> DataFrame:
    """Aggregate monthly summaries by case, adding the gaps between months to each month's first and last step."""
    window = Window.partitionBy(column(spec.case)).orderBy("first_time")
    first = col("first_time")
    last = col("last_time")
    months_with_gaps = months.withColumns(
        {
            "gap_in": bucketed_duration(
                coalesce(lag(last).over(window), first), first, spec.bucket_seconds
            ),
            "gap_out": bucketed_duration(
                last, coalesce(lead(first).over(window), last), spec.bucket_seconds
            ),
        }
    )
    gap_before = col("gap_in")
    gap_after = col("gap_out")
    max_boundary_duration = when(col("n_steps") == 1, gap_before + gap_after).otherwise(
        greatest(gap_before + col("first_duration"), col("last_duration") + gap_after)
    )
    total_duration = F.sum(gap_before + col("sum_duration") + gap_after)
    return months_with_gaps.groupBy(column(spec.case)).agg(
        whole_second(F.min(first)).alias("created_at"),
        whole_second(F.max(last)).alias("last_at"),
        F.sum("n_steps").alias("step_count"),
        (total_duration / F.sum("n_steps")).alias("avg_step_duration"),
        F.max(greatest("max_duration", max_boundary_duration)).alias(
            "max_step_duration"
        ),
        total_duration.alias("sum_step_duration"),
        max_by("last_activity", last).alias("last_activity"),
        (F.max("target") if target.binary else F.sum("target")).alias("target"),
    )
