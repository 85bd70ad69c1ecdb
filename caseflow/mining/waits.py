"""Waiting-time analysis: bottlenecks, slowest cases and case history before a target event."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    map_from_arrays,
    max_by,
    percentile_approx,
    row_number,
    struct,
    try_divide,
    when,
)

from caseflow.functions.columns import column, columns
from caseflow.functions.times import bucketed_duration
from caseflow.log import LogSpec, ProcessLog
from caseflow.operators.cohorts import Target
from caseflow.operators.enrich import (
    compute_case_extents,
    order_case_steps,
    sequence_events,
)
from caseflow.operators.quantiles import percentile, ranked_histogram
from caseflow.operators.skew import lookup_join
from caseflow.runtime import materialize

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def find_bottlenecks(sequenced: DataFrame, spec: LogSpec) -> DataFrame:
    """For each activity, count the cases it starts or ends and compute exact statistics of the wait after it."""
    is_last = col("step_countdown") == 0
    histogram = ranked_histogram(
        sequenced.withColumn("_wait", when(~is_last, col("dur_out"))),
        [spec.activity],
        "_wait",
        count_if(col("step") == 1).alias("n_starts"),
        count_if(is_last).alias("n_ends"),
    )
    per_activity = materialize(
        histogram.groupBy(column(spec.activity)).agg(
            F.sum("frequency").alias("n_events"),
            F.sum("n_starts").alias("n_starts"),
            F.sum("n_ends").alias("n_ends"),
            coalesce(F.sum(col("_wait") * col("frequency")), lit(0)).alias("sum_wait"),
            percentile("_wait", 50).alias("median_wait"),
            percentile("_wait", 90).alias("p90_wait"),
        )
    )
    total_wait = per_activity.agg(F.sum("sum_wait")).scalar()
    return per_activity.withColumn("wait_share", try_divide("sum_wait", total_wait))


def estimate_duration_quantiles(
    sequenced: DataFrame, spec: LogSpec, percents: Sequence[int]
) -> DataFrame:
    """Estimate step duration percentiles per activity using mergeable quantile sketches."""
    fractions = [percent / 100 for percent in percents]
    quantiles = sequenced.groupBy(column(spec.activity)).agg(
        count("*").alias("n_events"),
        percentile_approx("duration", fractions, QUANTILE_ACCURACY).alias("durations"),
    )
    per_percent = explode(map_from_arrays(lit(list(percents)), "durations"))
    return quantiles.select(
        "*", per_percent.alias("percent", "approx_duration")
    ).select(column(spec.activity), "percent", "n_events", "approx_duration")


def find_slowest_cases(log: ProcessLog, group: str, places: int) -> DataFrame:
    """Return the top ``places`` cases by duration per value of the case attribute ``group``, with their longest wait.

    Spark applies the top-N limit within each task before the window shuffle, and only the selected cases are
    sequenced.
    """
    spec = log.spec
    case = column(spec.case)
    rank_window = Window.partitionBy(column(group)).orderBy(desc("span"), case)
    slowest_cases = materialize(
        compute_case_extents(log, attributes=[group])
        .select(
            case, column(group), row_number().over(rank_window).alias("place"), "span"
        )
        .filter(col("place") <= places)
    )
    events = log.timed_events().select(columns(spec.role_columns))
    slowest_case_events = materialize(
        lookup_join(events, slowest_cases, [spec.case], "left_semi")
    )
    wait_details = struct(
        col("dur_out").alias("longest_gap"),
        col("step").alias("stuck_step"),
        column(spec.activity).alias("stuck_activity"),
    )
    longest_waits = (
        sequence_events(ProcessLog(slowest_cases, slowest_case_events, spec))
        .filter(col("step_countdown") > 0)
        .groupBy(case)
        .agg(max_by(wait_details, struct("dur_out", "step_countdown")).alias("stuck"))
        .select(case, "stuck.*")
    )
    return slowest_cases.join(longest_waits, spec.case, "left")


def summarize_before_target(log: ProcessLog, target: Target) -> DataFrame:
    """Summarize each case up to its first target event, to prevent target leakage into its features.

    Cases with no target event (``reached`` is false) are summarized in full. ``elapsed`` is measured from the
    first event to the first target event, or to the last event if there is none.
    """
    spec = log.spec
    case, time, activity = columns([spec.case, spec.time, spec.activity])
    steps = order_case_steps(log)
    target_count = steps.running_total(target.matches(spec).cast("long"))
    events = steps.with_columns(
        {
            "_part": steps.slice_number(),
            "_step": steps.position(),
            "_hits": target_count,
        },
        lookup=log.case_lookup(),
    )
    is_before = col("_hits") == 0
    # Pre-aggregate each slice ahead of the next shuffle: one row per pre-target activity, one for all later events.
    per_slice = events.groupBy(
        case, "_part", when(is_before, activity).alias("_earlier")
    ).agg(
        count_if(is_before).alias("_n_before"),
        F.max(when(is_before, col("_step"))).alias("_last_step"),
        F.min(time).alias("_first"),
        F.min(when(~is_before, time)).alias("_reached_at"),
        F.max(time).alias("_last"),
    )
    per_case = steps.spread(per_slice, case).groupBy(case)
    end_time = coalesce(F.min("_reached_at"), F.max("_last"))
    return per_case.agg(
        F.min("_reached_at").isNotNull().alias("reached"),
        F.sum("_n_before").alias("n_before"),
        count_distinct("_earlier").alias("n_activities_before"),
        max_by("_earlier", "_last_step").alias("last_before"),
        bucketed_duration(F.min("_first"), end_time, spec.bucket_seconds).alias(
            "elapsed"
        ),
    )
