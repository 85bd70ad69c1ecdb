"""Control-flow analysis: activity transitions, precedence and rework."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lag,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from caseflow.functions.columns import column, columns
from caseflow.functions.times import bucketed_duration
from caseflow.log import ProcessLog
from caseflow.operators.enrich import order_case_steps

# Maximum number of activities in an outline that a single row compares against the full outline.
_ACTIVITIES_PER_SHARE = 32


def compute_transitions(log: ProcessLog) -> DataFrame:
    """Build the directly-follows graph, with transition counts, case counts and bucketed gaps per activity pair."""
    spec = log.spec
    steps = order_case_steps(log)
    lead_cols = {
        "_to": steps.following(spec.activity),
        "_next_time": steps.following(spec.time),
    }
    pairs = steps.with_columns(
        {"_part": steps.slice_number(), **lead_cols}, lookup=log.case_lookup()
    )
    gap = bucketed_duration(column(spec.time), col("_next_time"), spec.bucket_seconds)
    keys = columns([spec.case, "_from", "_to"])
    aggs = (
        F.sum("_n").alias("_n"),
        F.sum("_gaps").alias("_gaps"),
        F.max("_longest").alias("_longest"),
    )
    input_cols = {
        "_from": column(spec.activity),
        "_n": lit(1),
        "_gaps": gap,
        "_longest": gap,
    }
    per_slice = (
        pairs.filter(col("_next_time").isNotNull())
        .withColumns(input_cols)
        .groupBy(*keys, "_part")
        .agg(*aggs)
    )
    per_case = steps.spread(per_slice, *keys).groupBy(*keys).agg(*aggs)
    return per_case.groupBy(
        col("_from").alias("from_activity"), col("_to").alias("to_activity")
    ).agg(
        F.sum("_n").alias("n_transitions"),
        count("*").alias("n_cases"),
        F.sum("_gaps").alias("sum_gap"),
        (F.sum("_gaps") / F.sum("_n")).alias("avg_gap"),
        F.max("_longest").alias("max_gap"),
    )


def compute_precedence(log: ProcessLog) -> DataFrame:
    """For each ordered activity pair (a, b), count cases with both, with some a before b, and with all a before b.

    Avoids a self-join on events. Only an activity's first and last step in a case matter, so each case is
    reduced to an ``outline`` array of those ranges, and cases with identical outlines are aggregated. This
    leaves one comparison per distinct outline and activity pair in it. Wide outlines are split into chunks.
    """
    n_activities = size("outline")
    chunks = (
        _build_activity_ranges(log)
        .filter(n_activities > 1)
        .withColumn(
            "start", explode(sequence(lit(1), n_activities, lit(_ACTIVITIES_PER_SHARE)))
        )
        .groupBy("outline", "start")
        .agg(count("*").alias("n_cases"))
    )

    def count_cases_if(condition: Column) -> Column:
        return F.sum(when(condition, col("n_cases")).otherwise(0))

    return (
        chunks.withColumn(
            "a", explode(F.slice("outline", "start", _ACTIVITIES_PER_SHARE))
        )
        .select("n_cases", "a", explode("outline").alias("b"))
        .filter(col("a.first") != col("b.first"))
        .groupBy(
            col("a.activity").alias("activity_a"), col("b.activity").alias("activity_b")
        )
        .agg(
            F.sum("n_cases").alias("n_both"),
            count_cases_if(col("a.first") < col("b.last")).alias("n_some_before"),
            count_cases_if(col("a.last") < col("b.first")).alias("n_all_before"),
        )
    )


def _build_activity_ranges(log: ProcessLog) -> DataFrame:
    """Return each case's ``outline``: its distinct non-null activities with the ranks of their first and last steps.

    Every pair of entries yields a precedence row, so the array length is bounded by about the square root of
    the precedence row count.
    """
    spec = log.spec
    case = column(spec.case)
    sort_key = struct(*columns(dict.fromkeys(spec.order)))
    activity_ranges = (
        log.timed_events()
        .filter(column(spec.activity).isNotNull())
        .groupBy(case, column(spec.activity).alias("activity"))
        .agg(array(F.min(sort_key), F.max(sort_key)).alias("ends"))
        .withColumn("place", explode("ends"))
        .withColumn(
            "rank",
            row_number().over(Window.partitionBy(case).orderBy("place", "activity")),
        )
        .groupBy(case, "activity")
        .agg(F.min("rank").alias("first"), F.max("rank").alias("last"))
    )
    sorted_ranges = sort_array(collect_list(struct("first", "last", "activity")))
    per_case = activity_ranges.groupBy(case).agg(sorted_ranges.alias("outline"))
    return per_case.join(log.case_lookup(), spec.case, "left_semi").select("outline")


def rework(log: ProcessLog, group: str) -> DataFrame:
    """Compute rework counts and loop time by the case attribute ``group`` and activity.

    Every occurrence of an activity after its first in a case is a redo. Its loop time is measured from the
    previous occurrence.
    """
    spec = log.spec
    case, time, activity = columns([spec.case, spec.time, spec.activity])
    steps = order_case_steps(log)
    flagged_events = steps.with_columns(
        {
            "_part": steps.slice_number(),
            "_immediate": (steps.position() > 1)
            & steps.previous(spec.activity).eqNullSafe(activity),
        },
        lookup=log.case_lookup(group),
    )

    def loop_time(start: Column, end: Column) -> Column:
        return coalesce(bucketed_duration(start, end, spec.bucket_seconds), lit(0))

    # Loops within a case slice need no extra shuffle; loops across slices need only one row per slice and activity.
    slice_window = Window.partitionBy(case, "_part", activity).orderBy(time)
    per_slice = (
        flagged_events.withColumn(
            "_loop", loop_time(lag(time).over(slice_window), time)
        )
        .groupBy(case, "_part", activity, column(group))
        .agg(
            count("*").alias("_n"),
            count_if("_immediate").alias("_n_immediate"),
            F.sum("_loop").alias("_loops"),
            F.min(time).alias("_first"),
            F.max(time).alias("_last"),
        )
    )
    case_window = Window.partitionBy(case, activity).orderBy("_part")
    per_case = (
        steps.spread(per_slice, case, activity)
        .withColumn(
            "_loop_in", loop_time(lag("_last").over(case_window), col("_first"))
        )
        .groupBy(case, activity, column(group))
        .agg(
            (F.sum("_n") - 1).alias("_redos"),
            F.sum("_n_immediate").alias("_n_immediate"),
            F.sum(col("_loops") + col("_loop_in")).alias("_loops"),
        )
    )
    n_rework_cases = count_if(col("_redos") > 0)
    return per_case.groupBy(column(group), activity).agg(
        count("*").alias("n_cases"),
        n_rework_cases.alias("n_rework_cases"),
        (n_rework_cases / count("*")).alias("rework_rate"),
        F.sum("_redos").alias("n_redos"),
        F.sum("_n_immediate").alias("n_immediate"),
        F.sum("_loops").alias("sum_loop_time"),
    )
