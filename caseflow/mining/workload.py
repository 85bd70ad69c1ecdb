"""Workload metrics by month, day, activity and business partner."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    stack,
    try_divide,
    unix_date,
    xxhash64,
)

from caseflow.functions.columns import column, columns
from caseflow.functions.times import month_of
from caseflow.log import ProcessLog
from caseflow.operators.cohorts import Target
from caseflow.operators.enrich import compute_case_extents
from caseflow.operators.ordering import OrderedGroups
from caseflow.operators.quantiles import percentile, ranked_histogram
from caseflow.runtime import materialize

# 2**14 HyperLogLog registers give a relative error of about 0.8% on distinct counts.
_SKETCH_BITS = 14


def compute_occurrence_quantiles(log: ProcessLog, percents: Sequence[int]) -> DataFrame:
    """Compute exact percentiles of each activity's occurrences per case, over the cases that contain it."""
    spec = log.spec
    counts = (
        log.timed_events()
        .groupBy(columns([spec.case, spec.activity]))
        .agg(count("*").alias("_count"))
        .join(log.case_lookup(), spec.case, "left_semi")
    )
    return (
        ranked_histogram(counts, [spec.activity], "_count")
        .groupBy(column(spec.activity))
        .agg(
            F.sum("frequency").alias("n_cases"),
            *(
                percentile("_count", percent).alias(f"p{percent}")
                for percent in percents
            ),
            F.max("_count").alias("max_count"),
        )
    )


def compute_monthly_throughput(
    log: ProcessLog, group: str, target: Target
) -> DataFrame:
    """Aggregate volume, elapsed time and target metrics by case start month and the case attribute ``group``."""
    cases = compute_case_extents(
        log, target.measure(log.spec).alias("_target"), attributes=[group]
    )
    group_cols = ["start_month", group]
    histogram = ranked_histogram(
        cases.withColumn("start_month", month_of(col("created_at"))),
        group_cols,
        "span",
        F.sum("step_count").alias("n_events"),
        F.sum("_target").alias("sum_target"),
        count_if(col("_target") > 0).alias("n_affected"),
    )
    n_cases = F.sum("frequency")
    return histogram.groupBy(columns(group_cols)).agg(
        n_cases.alias("n_cases"),
        F.sum("n_events").alias("n_events"),
        (F.sum(col("span").cast("double") * col("frequency")) / n_cases).alias(
            "avg_span"
        ),
        percentile("span", 50).alias("median_span"),
        F.sum("sum_target").alias("sum_target"),
        (F.sum("n_affected") / n_cases).alias("target_rate"),
    )


def count_daily_open_cases(log: ProcessLog) -> DataFrame:
    """Count started, finished and open cases per calendar day, with the mean age of the open cases.

    Each case emits rows only for its first and last day; running totals over the calendar cover the days between.
    """
    start_date = col("created_at").cast("date")
    end_date = col("last_at").cast("date")
    boundary_events = stack(lit(2), start_date, lit(1), end_date, lit(0)).alias(
        "day", "starts"
    )
    is_start = col("starts")
    start_epoch_day = col("start_number")
    daily_counts = materialize(
        compute_case_extents(log)
        .select(unix_date(start_date).alias("start_number"), boundary_events)
        .groupBy("day")
        .agg(
            F.sum(is_start).alias("n_started"),
            F.sum(1 - is_start).alias("n_finished"),
            F.sum(is_start * start_epoch_day).alias("starts_of_started"),
            F.sum((1 - is_start) * start_epoch_day).alias("starts_of_finished"),
        )
    )
    calendar = daily_counts.select(
        explode(sequence(F.min("day"), F.max("day"))).alias("day")
    )
    timeline = OrderedGroups(
        calendar.join(daily_counts, "day", "left").fillna(0), [], ["day"]
    )

    def sum_over_open_cases(started_col: str, finished_col: str) -> Column:
        return timeline.running_total(col(started_col) - col(finished_col)) + col(
            finished_col
        )

    totals = timeline.with_columns(
        {
            "n_open": sum_over_open_cases("n_started", "n_finished"),
            "starts_of_open": sum_over_open_cases(
                "starts_of_started", "starts_of_finished"
            ),
        }
    )
    avg_age = try_divide(
        unix_date("day") * col("n_open") - col("starts_of_open"), col("n_open")
    )
    return totals.select(
        "day", "n_started", "n_finished", "n_open", avg_age.alias("avg_age_days")
    )


def estimate_active_cases(log: ProcessLog, group: str, days: int) -> DataFrame:
    """Count events and approximate distinct cases over the trailing ``days`` days, per ``group`` and day with events.

    The window merges daily HyperLogLog sketches, which avoids processing each event ``days`` times.
    """
    spec = log.spec
    case = column(spec.case)
    daily = (
        log.timed_events()
        .groupBy(case, column(spec.time).cast("date").alias("day"))
        .agg(count("*").alias("_n"))
        .join(log.case_lookup(group), spec.case)
        .groupBy(column(group), "day")
        .agg(
            F.sum("_n").alias("_n"),
            hll_sketch_agg(xxhash64(case), _SKETCH_BITS).alias("_cases"),
        )
    )
    trailing_window = (
        Window.partitionBy(column(group))
        .orderBy(unix_date("day"))
        .rangeBetween(1 - days, 0)
    )
    return daily.select(
        column(group),
        "day",
        F.sum("_n").over(trailing_window).alias("n_events"),
        hll_sketch_estimate(hll_union_agg("_cases").over(trailing_window)).alias(
            "approx_cases"
        ),
    )


def roll_up_by_group(
    log: ProcessLog,
    group: str,
    target: Target,
    case_amounts: Sequence[str],
    event_amounts: Sequence[str],
) -> DataFrame:
    """Aggregate cases and their events by the case attribute ``group``, summing the given amount columns.

    Events are aggregated per case first, so case-level amounts count once regardless of the number of events.
    """
    cases = compute_case_extents(
        log,
        target.measure(log.spec).alias("_target"),
        *(F.sum(column(name)).alias(name) for name in event_amounts),
        attributes=[group, *case_amounts],
    )
    return cases.groupBy(column(group)).agg(
        count("*").alias("n_cases"),
        F.sum("step_count").alias("n_events"),
        F.sum("_target").alias("sum_target"),
        avg("span").alias("avg_span"),
        *(
            coalesce(F.sum(column(name)), lit(0)).alias(name)
            for name in (*case_amounts, *event_amounts)
        ),
    )
