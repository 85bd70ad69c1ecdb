"""Point-in-time features as of each case's start, excluding the case's own events.

Avoids a self-join on cases. Starts, ends and target events are counted per key and second, and running totals
over each key's timeline give the counts strictly before each start.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, try_divide, when

from caseflow.functions.columns import column
from caseflow.functions.times import bucketed_duration, whole_second
from caseflow.log import ProcessLog
from caseflow.operators.cohorts import Target
from caseflow.operators.enrich import compute_case_extents
from caseflow.operators.ordering import OrderedGroups
from caseflow.operators.skew import lookup_join
from caseflow.runtime import materialize


def compute_intake_context(
    log: ProcessLog, group: str, partner: str, rework: Target
) -> DataFrame:
    """Return each case with its ``created_at`` and features derived from cases that started strictly earlier.

    ``group_open`` counts earlier cases in the same ``group`` that had not ended before this case started.
    ``partner_cases`` counts earlier cases with the same ``partner``, ``partner_rework`` counts their ``rework`` events
    strictly before this case started, and ``partner_rework_share`` is the fraction of them with such an event.
    ``since_partner_case`` is the bucketed time since the latest of them started. The last two are null for a
    partner's first cases. A null group or partner is treated as a separate key.
    """
    spec = log.spec
    time = whole_second(column(spec.time))
    is_rework = rework.matches(spec)
    first_rework = F.min(when(is_rework, time)).alias("_first_rework")
    cases = materialize(
        compute_case_extents(
            log, first_rework, attributes=list(dict.fromkeys([group, partner]))
        )
        .withColumns({"_group": column(group), "_partner": column(partner)})
        .select(
            column(spec.case),
            "created_at",
            "last_at",
            "_first_rework",
            "_group",
            "_partner",
        )
    )
    rework_events = (
        log.timed_events()
        .filter(is_rework)
        .select(column(spec.case), time.alias("_time"))
    )
    rework_events = lookup_join(
        rework_events, cases.select(column(spec.case), "_partner"), [spec.case]
    )

    group_counts = _count_before_starts(
        cases, "_group", "_started", {"_ended": cases.select("_group", "last_at")}
    )
    reworked_cases = cases.select("_partner", "_first_rework").dropna(
        subset="_first_rework"
    )
    partner_events = {
        "partner_rework": rework_events.select("_partner", "_time"),
        "_reworked": reworked_cases,
    }
    partner_counts = materialize(
        _count_before_starts(cases, "_partner", "partner_cases", partner_events)
    )
    partner_timeline = OrderedGroups(partner_counts, ["_partner"], ["created_at"])
    partner_counts = partner_timeline.with_columns(
        {"_latest": partner_timeline.previous("created_at")}
    )

    enriched_cases = materialize(
        lookup_join(cases, group_counts, ["_group", "created_at"], match_nulls=True)
    )
    return lookup_join(
        enriched_cases, partner_counts, ["_partner", "created_at"], match_nulls=True
    ).select(
        column(spec.case),
        "created_at",
        (col("_started") - col("_ended")).alias("group_open"),
        "partner_cases",
        "partner_rework",
        try_divide("_reworked", "partner_cases").alias("partner_rework_share"),
        bucketed_duration(col("_latest"), col("created_at"), spec.bucket_seconds).alias(
            "since_partner_case"
        ),
    )


def _count_before_starts(
    cases: DataFrame, key: str, count_col: str, event_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """For each ``key`` and case ``created_at``, count the case starts and other events that occurred strictly earlier.

    Case starts are counted in ``count_col``. ``event_dfs`` maps each other output column to a DataFrame of
    (key, timestamp) rows.
    """
    sources = {count_col: cases.select(key, "created_at"), **event_dfs}
    tagged_dfs = (
        df.toDF(key, "created_at").withColumn("_kind", lit(kind))
        for kind, df in sources.items()
    )
    count_aggs = (
        count_if(col("_kind") == kind).alias(f"_now{kind}") for kind in sources
    )
    per_second = materialize(
        reduce(DataFrame.union, tagged_dfs).groupBy(key, "created_at").agg(*count_aggs)
    )
    timeline = OrderedGroups(per_second, [key], ["created_at"])
    counts = {kind: col(f"_now{kind}") for kind in sources}
    totals = timeline.with_columns(
        {kind: timeline.running_total(count) - count for kind, count in counts.items()}
    )
    return totals.filter(counts[count_col] > 0).select(key, "created_at", *sources)
