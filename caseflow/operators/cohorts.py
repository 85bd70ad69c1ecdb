"""Cohort selection and target definitions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, least, lit

from caseflow.functions.columns import column, columns, require_columns
from caseflow.functions.times import timestamp_ntz_literal
from caseflow.log import EnrichedLog, LogSpec
from caseflow.runtime import materialize


class EmptyCohortError(ValueError):
    """Raised when no case meets the constraints."""


@dataclass(frozen=True)
class CaseConstraints:
    """Case-level filters on the enriched cases. A field left at its default applies no filter.

    Attributes:
        created_from: Inclusive lower bound on the first event's timestamp.
        finished_before: Exclusive upper bound on the last event's timestamp.
        steps_above: Exclusive lower bound on the number of events.
        duration_above: Exclusive lower bound, in seconds, on each of the mean, maximum and total step duration.
        where: An additional Spark SQL predicate on the case columns.
    """

    created_from: datetime | None = None
    finished_before: datetime | None = None
    steps_above: int | None = None
    duration_above: int | None = None
    where: str | None = None

    def condition(self) -> Column:
        """Combine all configured conditions into a single predicate."""
        conditions = []
        if self.created_from is not None:
            conditions.append(
                col("created_at") >= timestamp_ntz_literal(self.created_from)
            )
        if self.finished_before is not None:
            conditions.append(
                col("last_at") < timestamp_ntz_literal(self.finished_before)
            )
        if self.steps_above is not None:
            conditions.append(col("step_count") > self.steps_above)
        if self.duration_above is not None:
            conditions += [
                col(f"{stat}_step_duration") > self.duration_above
                for stat in ("avg", "max", "sum")
            ]
        if self.where is not None:
            conditions.append(expr(self.where))
        return reduce(and_, conditions, lit(True))


@dataclass(frozen=True)
class ActivityConstraints:
    """Activity-level filters. A case qualifies if at least one of its activities satisfies all of them.

    Attributes:
        activities: Activity labels to match exactly, or None for all.
        count_above: Exclusive lower bound on the activity's number of occurrences in the case.
        duration_above: Exclusive lower bound, in seconds, on the total duration of those occurrences.
    """

    activities: tuple[str, ...] | None = None
    count_above: int | None = None
    duration_above: int | None = None


@dataclass(frozen=True)
class Target:
    """A per-case target: the number of events with the given activities, or a flag for whether any exist.

    Attributes:
        activities: Activity labels to match exactly.
        binary: Return a 0/1 flag instead of the count.
    """

    activities: tuple[str, ...]
    binary: bool = False

    def matches(self, spec: LogSpec) -> Column:
        """Return a non-null predicate that is true for events with a target activity."""
        return coalesce(column(spec.activity).isin(*self.activities), lit(False))

    def measure(self, spec: LogSpec) -> Column:
        """Return the aggregate expression that computes the target from a case's events."""
        count = count_if(self.matches(spec))
        return least(count, lit(1)) if self.binary else count


@dataclass(frozen=True)
class CohortQueries:
    """Spark SQL queries that define a cohort and its targets over the enriched cases ``p`` and events ``t``.

    Attributes:
        cases: Selects the case key and the feature columns.
        keys: Selects the case keys that the cohort is restricted to.
        target: Selects each cohort case's key and one numeric column per target. The cohort is available as
            ``p_constrained``.
    """

    cases: str = "SELECT * FROM p"
    keys: str | None = None
    target: str | None = None

    def select(self, log: EnrichedLog) -> DataFrame:
        """Run the ``cases`` query, restrict it to ``keys`` if set, and deduplicate the rows."""
        key = log.spec.case
        cohort = run_sql(log, self.cases)
        require_columns(cohort, [key], "statement for cases")
        if self.keys is not None:
            keys_df = run_sql(log, self.keys)
            keys_df = (
                keys_df.select(column(key))
                if key in keys_df.columns
                else keys_df.toDF(key)
            )
            cohort = cohort.join(keys_df.distinct(), key, "left_semi")
        return cohort.distinct()

    def measure(self, log: EnrichedLog, cohort: DataFrame) -> DataFrame:
        """Run the ``target`` query and cast its non-key columns to double."""
        key = log.spec.case
        targets = run_sql(log, self.target, p_constrained=cohort)
        require_columns(targets, [key], "statement for targets")
        if len(targets.columns) < 2:
            raise ValueError("the statement for targets gives nothing but the key")
        return targets.withColumns(
            {
                name: column(name).cast("double")
                for name in targets.columns
                if name != key
            }
        )


def require_cases(cohort: DataFrame, constraints_label: str) -> DataFrame:
    """Return the cohort unchanged, or raise ``EmptyCohortError`` if it is empty."""
    if cohort.isEmpty():
        raise EmptyCohortError(f"no case with events meets the {constraints_label}")
    return cohort


def filter_activities(
    events: DataFrame, spec: LogSpec, activities: Sequence[str]
) -> DataFrame:
    """Filter events by exact activity label. Apply after sequencing so that gaps reflect the unfiltered log."""
    return events.filter(column(spec.activity).isin(*activities))


def profile_activities(sequenced_events: DataFrame, spec: LogSpec) -> DataFrame:
    """Compute the event count (``cnt``) and duration totals per case and activity."""
    return sequenced_events.groupBy(column(spec.case), column(spec.activity)).agg(
        F.count("*").alias("cnt"),
        F.sum("duration").alias("sum_dur"),
        F.sum("dur_in").alias("sum_dur_in"),
        F.sum("dur_out").alias("sum_dur_out"),
    )


def filter_activity_profile(
    sequenced_events: DataFrame, spec: LogSpec, constraints: ActivityConstraints
) -> DataFrame:
    """Return the activity profile rows that meet the constraints."""
    if constraints.activities is not None:
        sequenced_events = filter_activities(
            sequenced_events, spec, constraints.activities
        )
    profile = profile_activities(sequenced_events, spec)
    if constraints.count_above is not None:
        profile = profile.filter(col("cnt") > constraints.count_above)
    if constraints.duration_above is not None:
        profile = profile.filter(col("sum_dur") > constraints.duration_above)
    return profile


def find_qualifying_cases(
    sequenced_events: DataFrame, spec: LogSpec, constraints: ActivityConstraints
) -> DataFrame:
    """Return each qualifying case with its number of matching activities and their event count and total duration."""
    return (
        filter_activity_profile(sequenced_events, spec, constraints)
        .groupBy(column(spec.case))
        .agg(
            F.count("*").cast("int").alias("n_activities"),
            F.sum("cnt").alias("cnt"),
            F.sum("sum_dur").alias("sum_dur"),
        )
    )


def filter_cases(
    cases: DataFrame, constraints: CaseConstraints | None, keep: Sequence[str]
) -> DataFrame:
    """Filter the enriched cases by the constraints and select the ``keep`` columns."""
    return (cases.filter(constraints.condition()) if constraints else cases).select(
        columns(keep)
    )


def select_cases(
    cases: DataFrame,
    constraints: CaseConstraints | None,
    keep: Sequence[str],
    in_place: bool = False,
) -> DataFrame:
    """Materialize the ``keep`` columns of the enriched cases that meet the constraints; raise if there are none.

    ``in_place`` skips materialization, which is useful when the cases are cheap to re-read.
    """
    filtered_df = filter_cases(cases, constraints, keep)
    return require_cases(
        filtered_df if in_place else materialize(filtered_df), "case constraints"
    )


def select_by_activity(
    cohort: DataFrame, log: EnrichedLog, constraints: ActivityConstraints
) -> DataFrame:
    """Materialize the cohort cases that meet the activity constraints; raise if there are none."""
    qualifying_df = log.case_by_case(
        lambda log_part: find_qualifying_cases(log_part.events, log.spec, constraints)
    )
    return require_cases(
        materialize(cohort.join(qualifying_df, log.spec.case, "left_semi")),
        "activity constraints",
    )


def enrich_cases_with_measures(log: EnrichedLog, *measures: Column) -> DataFrame:
    """Join per-case event aggregates, such as a target, onto the enriched cases."""

    def join_measures(log_part: EnrichedLog) -> DataFrame:
        # Use a sort-merge join: both sides have one row per case, so neither is worth broadcasting,
        # however small its files are.
        per_case = (
            log_part.events.groupBy(column(log.spec.case)).agg(*measures).hint("merge")
        )
        return log_part.cases.join(per_case, log.spec.case, "left")

    return log.case_by_case(join_measures)


def run_sql(
    log: EnrichedLog,
    query: str,
    parameters: Mapping[str, object] | None = None,
    **tables: DataFrame,
) -> DataFrame:
    """Run a Spark SQL query over the enriched cases ``p``, the enriched events ``t`` and any additional ``tables``.

    Use ``:name`` to reference a named parameter. The table names are scoped to this query.
    """
    tables = {"p": log.cases, "t": log.events, **tables}
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    escaped_query = query.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return log.cases.sparkSession.sql(
        f"WITH {ctes} (\n{escaped_query}\n)", dict(parameters or {}), **tables
    )
