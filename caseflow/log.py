"""The process log data model: a case table, an event table and their column mapping."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, format_string, raise_error
from pyspark.sql.types import StringType

from caseflow.functions.columns import column, columns, require_columns
from caseflow.functions.times import BUCKET_SECONDS, to_timestamp_ntz
from caseflow.operators.date_forms import detect_date_formats


@dataclass(frozen=True)
class LogSpec:
    """Column mapping and timestamp settings for a process log.

    Attributes:
        case: The case key column, which joins the two tables.
        time: The event timestamp column.
        activity: The activity name column.
        tiebreak: Columns that order a case's events when timestamps are equal. Defaults to the activity.
        bucket_seconds: Durations are floored to multiples of this.
        time_forms: Spark datetime patterns to accept in addition to the standard formats.
        discover_times: Whether to infer more formats from the timestamp strings, at the cost of one extra scan.
    """

    case: str
    time: str
    activity: str
    tiebreak: tuple[str, ...] = ()
    bucket_seconds: int = BUCKET_SECONDS
    time_forms: tuple[str, ...] = ()
    discover_times: bool = False

    @property
    def order(self) -> tuple[str, ...]:
        """The sort columns for events within a case."""
        return (self.time, *(self.tiebreak or (self.activity,)))

    @property
    def role_columns(self) -> tuple[str, ...]:
        """The case key, activity and sort columns, without duplicates."""
        return tuple(dict.fromkeys([self.case, self.activity, *self.order]))


@dataclass(frozen=True)
class ProcessLog:
    """Raw cases and events, as returned by ``bind_log``.

    The *log events* are those that have a timestamp and belong to a known case. Duplicate event rows all count,
    whereas case rows with the same key are assumed identical and deduplicated. For string timestamps, ``unreadable``
    holds the raw events whose timestamp is null or unparseable, and ``found_forms`` holds any format detection report.
    """

    cases: DataFrame
    events: DataFrame
    spec: LogSpec
    unreadable: DataFrame | None = None
    found_forms: DataFrame | None = None

    def with_both(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply the same transform, such as a filter or repartition on the case key, to both cases and events."""
        return type(self)(transform(self.cases), transform(self.events), self.spec)

    def distinct_cases(self) -> DataFrame:
        """Return the cases deduplicated by key, with all their attributes."""
        return self.cases.dropDuplicates([self.spec.case])

    def case_lookup(self, *attributes: str) -> DataFrame:
        """Return one row per case with its key and the given attributes."""
        return self.distinct_cases().select(columns([self.spec.case, *attributes]))

    def timed_events(self) -> DataFrame:
        """Return events with a non-null case key and timestamp, including those with no matching case."""
        return self.events.filter(
            column(self.spec.case).isNotNull() & column(self.spec.time).isNotNull()
        )


@dataclass(frozen=True)
class EnrichedLog:
    """A log with step numbers and time gaps on its events, and event statistics on its cases.

    A stored log may be split into ``parts`` with disjoint cases: the regular cases, bucketed by key, and the few
    oversized cases, which are spread across many files.
    """

    cases: DataFrame
    events: DataFrame
    spec: LogSpec
    parts: tuple[Self, ...] = ()

    def case_by_case(self, job: Callable[[Self], DataFrame]) -> DataFrame:
        """Run a per-case job on each part and union the results, which avoids a shuffle for the bucketed cases."""
        return reduce(DataFrame.union, map(job, self.parts or [self]))


def bind_log(
    cases: DataFrame,
    events: DataFrame,
    spec: LogSpec,
    *,
    event_key: str | None = None,
    strict_times: bool = False,
) -> ProcessLog:
    """Check that two tables have the role columns, and bring the event times to ``timestamp_ntz``.

    Args:
        cases: One row per case, or several identical ones.
        events: One row per event; times may be timestamps, dates or text in mixed forms.
        spec: The role columns.
        event_key: The case key's name in ``events``, if it differs; it is renamed to ``spec.case``.
        strict_times: Make jobs fail on a missing or unreadable time instead of skipping the event.
    """
    event_key = event_key or spec.case
    require_columns(cases, [spec.case], "case table")
    require_columns(
        events, [event_key, spec.time, spec.activity, *spec.tiebreak], "event table"
    )
    events, source_type = (
        events.withColumnRenamed(event_key, spec.case),
        events.schema[spec.time].dataType,
    )
    formats, format_report = spec.time_forms, None
    if spec.discover_times and isinstance(source_type, StringType):
        detected = detect_date_formats(events, [spec.time])
        formats = (*formats, *detected.patterns.get(spec.time, ()))
        format_report = detected.report(events.sparkSession)
    event_time = to_timestamp_ntz(column(spec.time), source_type, formats)
    invalid_events = (
        events.filter(event_time.isNull())
        if isinstance(source_type, StringType)
        else None
    )
    if strict_times:
        error_message = format_string(
            "missing or unreadable event time: %s", column(spec.time).cast("string")
        )
        event_time = coalesce(event_time, raise_error(error_message))
    return ProcessLog(
        cases,
        events.withColumn(spec.time, event_time),
        spec,
        invalid_events,
        format_report,
    )
