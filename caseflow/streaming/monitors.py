"""Streaming monitors with small, mergeable state: repeat alerts, daily counts and correlations."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    get,
    lit,
    sort_array,
)
from pyspark.sql.streaming import DataStreamWriter

from caseflow.functions.columns import column, columns
from caseflow.functions.times import whole_second
from caseflow.log import LogSpec, ProcessLog
from caseflow.models.correlation import compute_pair_moments, pool_moments
from caseflow.models.pruning import CORRELATION_CUTOFF, exceeds_correlation_cutoff
from caseflow.operators.cohorts import filter_activities
from caseflow.runtime import materialize
from caseflow.sources.store import StoreUpdate, TableStore
from caseflow.streaming.micro_batches import KnownCases, update_per_batch

ALERTS_TABLE = "alerts"
DAILY_TABLE = "daily_activity"
PAIRS_TABLE = "correlated_pairs"


def maintain_repeat_alerts(
    log: ProcessLog,
    activities: Sequence[str],
    max_count: int,
    attributes: Sequence[str],
    store: TableStore,
) -> DataStreamWriter:
    """Maintain one row in ``alerts`` per case and monitored activity that occurs more than ``max_count`` times.

    Each alert has the count ``cnt``, ``first_at``, ``crossed_at`` (when the count first exceeded the limit) and
    the case's ``attributes``. Late events update it. The state holds only a count and the earliest timestamps.
    """
    spec = log.spec
    known_cases = KnownCases(log, attributes)
    key = [spec.case, spec.activity]
    time = column(spec.time)

    def merge_counts(partial_counts: DataFrame) -> DataFrame:
        earliest = F.slice(
            sort_array(flatten(collect_list("earliest"))), 1, max_count + 1
        )
        return partial_counts.groupBy(columns(key)).agg(
            F.sum("cnt").alias("cnt"), earliest.alias("earliest")
        )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        counts = batch_df.groupBy(columns(key)).agg(count("*").alias("cnt"))
        # Spark applies this window limit in each task before the shuffle, so a hot key shuffles few rows.
        row_number = F.row_number().over(
            Window.partitionBy(*columns(key)).orderBy(time)
        )
        earliest_events = batch_df.withColumn("_place", row_number).filter(
            col("_place") <= max_count + 1
        )
        timestamps = earliest_events.select(
            *columns(key), array(time).alias("earliest")
        )
        return merge_counts(counts.unionByName(timestamps, allowMissingColumns=True))

    def process_batch(batch_df: DataFrame, update: StoreUpdate) -> None:
        counts = aggregate_batch(batch_df)
        if "tallies" in update:
            batch_counts = materialize(counts)
            counts = merge_counts(
                update.lookup("tallies", batch_counts).unionByName(batch_counts)
            )
        counts = update.upsert("tallies", counts, key, lookup_key=key)
        alerts = counts.filter(col("cnt") > max_count).select(
            *columns(key),
            "cnt",
            whole_second(get("earliest", 0)).alias("first_at"),
            whole_second(get("earliest", max_count)).alias("crossed_at"),
        )
        alerted_cases = known_cases.among(
            alerts.select(column(spec.case)).distinct(), update
        )
        update.upsert(ALERTS_TABLE, alerts.join(alerted_cases, spec.case), key)

    monitored_events = filter_activities(log.timed_events(), spec, activities).select(
        *columns(key), time
    )
    return update_per_batch(monitored_events, store, process_batch)


def maintain_daily_activity(
    events: DataFrame,
    spec: LogSpec,
    arrival_col: str,
    grace_period: timedelta,
    store: TableStore,
) -> DataStreamWriter:
    """Maintain counts of events, late events and distinct cases per day and activity in ``daily_activity``.

    An event is late if ``arrival_col`` is more than ``grace_period`` after its event time. Late events still
    count towards the day they occurred, so the aggregation has no watermark.
    """
    time = column(spec.time)
    key = ["day", spec.activity]
    dated_events = events.filter(time.isNotNull()).withColumn("day", time.cast("date"))
    event_rows = dated_events.select(
        *columns(key), (column(arrival_col) - time > lit(grace_period)).alias("_late")
    )
    # Streaming aggregations don't support distinct counts, so deduplicate first and count the remaining rows.
    case_rows = dated_events.select(columns([*key, spec.case])).filter(
        column(spec.case).isNotNull()
    )
    counts = (
        event_rows.unionByName(case_rows.distinct(), allowMissingColumns=True)
        .groupBy(columns(key))
        .agg(
            count_if(column(spec.case).isNull()).alias("n_events"),
            count_if("_late").alias("n_late"),
            count(column(spec.case)).alias("n_cases"),
        )
    )

    def upsert_counts(updated_counts: DataFrame, update: StoreUpdate) -> None:
        update.upsert(DAILY_TABLE, updated_counts, key)

    return update_per_batch(counts, store, upsert_counts).outputMode("update")


def maintain_correlated_pairs(
    features: DataFrame,
    key: str,
    feature_cols: Sequence[str],
    store: TableStore,
    cutoff: float = CORRELATION_CUTOFF,
) -> DataStreamWriter:
    """Maintain the strongly correlated column pairs in ``correlated_pairs``, deduplicating rows by ``key``."""

    def process_batch(batch_df: DataFrame, update: StoreUpdate) -> None:
        moments = compute_pair_moments(batch_df, feature_cols)
        if "moments" in update:
            moments = moments.unionByName(update.read("moments"))
        pooled = update.replace("moments", pool_moments(moments))
        correlated = pooled.filter(
            (col("feature_a") != col("feature_b"))
            & exceeds_correlation_cutoff(col("r"), cutoff)
        )
        update.replace(
            PAIRS_TABLE, correlated.select("feature_a", "feature_b", "n_rows", "r")
        )

    return update_per_batch(
        features.select(columns([key, *feature_cols])).dropDuplicates([key]),
        store,
        process_batch,
    )
