"""Queries for cohorts, activity profiles and regression targets."""

from pyspark.sql import DataFrame, SparkSession

from caseflow.log import EnrichedLog
from caseflow.operators.cohorts import (
    enrich_cases_with_measures,
    profile_activities,
    find_qualifying_cases,
    filter_activity_profile,
    run_sql,
    select_cases,
)
from caseflow.operators.enrich import (
    DERIVED_CASE_COLUMNS,
    compute_case_extents,
    enrich_log,
    sequence_events,
    summarize_cases,
)
from caseflow.queries.invoices import (
    ANSWER,
    IN_PERIOD_CONSTRAINTS,
    QUESTION,
    REPETITIVE_CONSTRAINTS,
    REWORK,
    LOG_SPEC,
    invoice_log,
    new_snapshot,
)
from caseflow.queries.shared_sql import (
    CASE_STATISTICS_SQL,
    IS_WATCHED_SQL,
    WITH_LOG_SQL,
)


def strict_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the cases within the analysis period that have a positive duration; raise if there are none."""
    cases = summarize_cases(invoice_log(spark, data_dir))
    return select_cases(
        cases,
        IN_PERIOD_CONSTRAINTS,
        ["case_key", *DERIVED_CASE_COLUMNS, "purchasing_group"],
    )


STRICT_COHORT_SQL = f"""{WITH_LOG_SQL}
SELECT {CASE_STATISTICS_SQL}, purchasing_group FROM enriched
WHERE created_at >= '2010-01-01' AND last_at < '2023-01-01' AND step_count > 1
  AND avg_step_duration > 0 AND max_step_duration > 0 AND sum_step_duration > 0"""


def activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate event counts and durations per case and activity."""
    return profile_activities(sequence_events(invoice_log(spark, data_dir)), LOG_SPEC)


ACTIVITY_PROFILE_SQL = f"{WITH_LOG_SQL} SELECT * FROM profile"


def snapshot_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the activity profile to each case's step and rework counts, using a stored snapshot to avoid a shuffle."""

    def build_profile(log: EnrichedLog) -> DataFrame:
        cases = enrich_cases_with_measures(
            log, REWORK.measure(LOG_SPEC).alias("target")
        ).select("case_key", "step_count", "target")
        return profile_activities(log.events, LOG_SPEC).join(cases, "case_key")

    return (
        new_snapshot(spark)
        .build(invoice_log(spark, data_dir))
        .case_by_case(build_profile)
    )


PROFILE_WITH_TARGET_SQL = f"""{WITH_LOG_SQL}
SELECT profile.*, step_count, target FROM profile JOIN enriched USING (case_key)"""


def filter_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the watched activities that make a case repetitive by exceeding the count and duration thresholds."""
    return filter_activity_profile(
        sequence_events(invoice_log(spark, data_dir)), LOG_SPEC, REPETITIVE_CONSTRAINTS
    )


REPEATED_ACTIVITIES_SQL = (
    f"{ACTIVITY_PROFILE_SQL} WHERE {IS_WATCHED_SQL} AND cnt > 2 AND sum_dur > 2"
)


def cohort_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the cases in which at least one watched activity exceeds the count and duration thresholds."""
    log = invoice_log(spark, data_dir)
    cases = compute_case_extents(log, attributes=["purchasing_group"]).select(
        "case_key", "step_count", "purchasing_group"
    )
    return find_qualifying_cases(
        sequence_events(log), LOG_SPEC, REPETITIVE_CONSTRAINTS
    ).join(cases, "case_key")


REPETITIVE_CASES_SQL = f"""{WITH_LOG_SQL}
SELECT case_key, count(*)::INT AS n_activities, sum(cnt)::BIGINT AS cnt, sum(sum_dur)::BIGINT AS sum_dur,
       step_count, purchasing_group
FROM profile JOIN enriched USING (case_key)
WHERE {IS_WATCHED_SQL} AND profile.cnt > 2 AND profile.sum_dur > 2 GROUP BY ALL"""


def activity_count_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rework events per case, for use as the regression target."""
    cases = compute_case_extents(
        invoice_log(spark, data_dir), REWORK.measure(LOG_SPEC).alias("target")
    )
    return cases.select("case_key", "target")


REWORK_COUNT_SQL = f"{WITH_LOG_SQL} SELECT case_key, target FROM enriched"

# Typical ad hoc Spark SQL. Integer division is safe for the mean: an integer exceeds it exactly when it exceeds its floor.
OPEN_QUESTIONS_STATEMENT = """
WITH labelled AS (SELECT case_key, step_count, coalesce(purchasing_group, 'None') AS group_label FROM p)
SELECT case_key, group_label, step_count,
       greatest(asked - answered, 0) AS unanswered,
       waited div 86400 AS wait_days,
       waited % 86400 AS wait_seconds,
       CAST(round(waited / 3600) AS BIGINT) AS wait_hours,
       CASE WHEN asked = 0 THEN 'not_asked' WHEN asked > answered THEN 'open' ELSE 'answered' END AS verdict
FROM (
    SELECT labelled.* FROM labelled
    JOIN (SELECT group_label, sum(step_count) div count(*) AS usual FROM labelled GROUP BY group_label)
        USING (group_label)
    WHERE step_count > usual
)
JOIN (
    SELECT case_key, count_if(activity = :question) AS asked, count_if(activity = :answer) AS answered,
           sum(if(activity = :question, dur_out, 0)) AS waited
    FROM t GROUP BY case_key
) USING (case_key)"""


def analyst_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ad hoc SQL query that counts unanswered questions in cases with more steps than their group's average."""
    log = enrich_log(invoice_log(spark, data_dir))
    return run_sql(
        log, OPEN_QUESTIONS_STATEMENT, {"question": QUESTION, "answer": ANSWER}
    )


OPEN_QUESTIONS_SQL = f"""{WITH_LOG_SQL},
long_cases AS (
    SELECT case_key, coalesce(purchasing_group, 'None') AS group_label, step_count FROM enriched
    QUALIFY step_count > avg(step_count) OVER (PARTITION BY group_label)
),
questions AS (
    SELECT case_key, count(*) FILTER (activity = 'act_qqrr_') AS asked,
           count(*) FILTER (activity = 'act_qrrs_') AS answered,
           coalesce(sum(dur_out) FILTER (activity = 'act_qqrr_'), 0)::BIGINT AS waited
    FROM steps GROUP BY case_key
)
SELECT case_key, group_label, step_count, greatest(asked - answered, 0) AS unanswered,
       waited // 86400 AS wait_days, waited % 86400 AS wait_seconds, (waited + 1800) // 3600 AS wait_hours,
       CASE WHEN asked = 0 THEN 'not_asked' WHEN unanswered > 0 THEN 'open' ELSE 'answered' END AS verdict
FROM long_cases JOIN questions USING (case_key)"""
