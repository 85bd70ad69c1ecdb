"""Log enrichment: order each case's events, compute the gaps between them and aggregate per case."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count

from caseflow.functions.columns import column, order_columns, reject_columns
from caseflow.functions.times import bucketed_duration, whole_second
from caseflow.log import EnrichedLog, LogSpec, ProcessLog
from caseflow.operators.ordering import OrderedGroups

LEADING_EVENT_COLUMNS = ("step", "step_countdown", "prev_ts", "next_ts", "duration")
DERIVED_EVENT_COLUMNS = (*LEADING_EVENT_COLUMNS, "dur_in", "dur_out")
DERIVED_CASE_COLUMNS = (
    "created_at",
    "last_at",
    "step_count",
    "avg_step_duration",
    "max_step_duration",
    "sum_step_duration",
)


def order_case_steps(log: ProcessLog, has_hot: bool = True) -> OrderedGroups:
    """Group timestamped events by case, in step order, for computing window columns."""
    return OrderedGroups(log.timed_events(), [log.spec.case], log.spec.order, has_hot)


def sequence_events(log: ProcessLog, has_hot: bool = True) -> DataFrame:
    """Add each event's position within its case and the durations to its adjacent events.

    ``step`` counts up from 1 and ``step_countdown`` down to 0. ``prev_ts`` and ``next_ts`` are the adjacent
    events' timestamps, or the event's own at the start or end of a case. ``dur_in`` and ``dur_out`` are the
    bucketed gaps to them, and ``duration`` is their sum, so every gap counts towards both its events. Gaps are
    computed at full precision before timestamps are truncated to whole seconds. Other columns pass through.
    ``has_hot=False`` skips hot key detection.
    """
    return _build_sequenced_events(log, log.case_lookup(), has_hot)


def summarize_cases(log: ProcessLog, *measures: Column) -> DataFrame:
    """Build only the enriched cases. The join in ``roll_up_cases`` also drops the events of unknown cases."""
    return roll_up_cases(log, _build_sequenced_events(log, known_cases=None), *measures)


def roll_up_cases(
    log: ProcessLog, sequenced_events: DataFrame, *measures: Column
) -> DataFrame:
    """Join the ``summarize_steps`` aggregates to the case table, dropping cases without events."""
    spec = log.spec
    summary = summarize_steps(sequenced_events, spec, *measures)
    reject_columns(log.cases, summary.columns[1:], "case table")
    return order_columns(summary.join(log.distinct_cases(), spec.case), summary.columns)


def summarize_steps(
    sequenced_events: DataFrame, spec: LogSpec, *measures: Column
) -> DataFrame:
    """Compute each case's first and last timestamp, step count, duration statistics and any extra ``measures``."""
    return sequenced_events.groupBy(column(spec.case)).agg(
        F.min(column(spec.time)).alias("created_at"),
        F.max(column(spec.time)).alias("last_at"),
        count("*").alias("step_count"),
        avg("duration").alias("avg_step_duration"),
        F.max("duration").alias("max_step_duration"),
        F.sum("duration").alias("sum_step_duration"),
        *measures,
    )


def enrich_log(log: ProcessLog) -> EnrichedLog:
    """Build the enriched cases and events without persisting them. Save a snapshot for repeated use."""
    events = sequence_events(log)
    return EnrichedLog(roll_up_cases(log, events), events, log.spec)


def compute_case_extents(
    log: ProcessLog, *measures: Column, attributes: Sequence[str] = ()
) -> DataFrame:
    """Compute ``created_at``, ``last_at``, ``step_count`` and the bucketed ``span`` for each case with events.

    None of these depend on step order, so events are partially aggregated before any shuffle. ``measures``
    are additional aggregates over a case's events, and ``attributes`` are joined from the case table.
    """
    spec = log.spec
    extents = (
        log.timed_events()
        .groupBy(column(spec.case))
        .agg(
            whole_second(F.min(column(spec.time))).alias("created_at"),
            whole_second(F.max(column(spec.time))).alias("last_at"),
            count("*").alias("step_count"),
            *measures,
        )
    )
    return extents.withColumn("span", elapsed_span(spec)).join(
        log.case_lookup(*attributes), spec.case
    )


def elapsed_span(spec: LogSpec) -> Column:
    """Return the bucketed duration from a case's ``created_at`` to its ``last_at``."""
    return bucketed_duration(col("created_at"), col("last_at"), spec.bucket_seconds)


def _build_sequenced_events(
    log: ProcessLog, known_cases: DataFrame | None, has_hot: bool = True
) -> DataFrame:
    spec = log.spec
    reject_columns(log.events, DERIVED_EVENT_COLUMNS, "event table")
    event_time = column(spec.time)
    steps = order_case_steps(log, has_hot)
    windowed_df = steps.with_columns(
        {
            "step": steps.position(),
            "_step_count": steps.size(),
            "prev_ts": coalesce(steps.previous(spec.time), event_time),
            "next_ts": coalesce(steps.following(spec.time), event_time),
        },
        lookup=known_cases,
    )
    sequenced_df = (
        windowed_df.withColumns(
            {
                "step_countdown": col("_step_count") - col("step"),
                "dur_in": bucketed_duration(
                    col("prev_ts"), event_time, spec.bucket_seconds
                ),
                "dur_out": bucketed_duration(
                    event_time, col("next_ts"), spec.bucket_seconds
                ),
            }
        )
        .withColumn("duration", col("dur_in") + col("dur_out"))
        .withColumns(
            {
                name: whole_second(column(name))
                for name in (spec.time, "prev_ts", "next_ts")
            }
        )
        .drop("_step_count")
    )
    return order_columns(
        sequenced_df, [spec.case, spec.time, spec.activity, *LEADING_EVENT_COLUMNS]
    )
