"""Data quality checks and profiling reports for analysis inputs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from caseflow.functions.columns import column
from caseflow.log import ProcessLog

# Retaining 2**14 hashes gives about 0.8% error on distinct counts; smaller counts are exact.
_SKETCH_BITS = 14


class KeyAlignmentError(ValueError):
    """Raised when features and target don't match one-to-one on the case key."""


def integrity_report(log: ProcessLog, event_id: str) -> DataFrame:
    """Reconcile the raw rows: count those that enrichment keeps or drops (by reason), duplicates and timestamp ties.

    Returns nine findings, each with a row count and a distinct key count. Rows with the same
    ``event_id`` are treated as duplicates of one event.
    """
    per_event = log.events.groupBy(
        column(log.spec.case).alias("key"),
        column(log.spec.time).alias("time"),
        column(event_id).alias("id"),
    ).count()
    per_timestamp = per_event.groupBy("key", "time").agg(
        F.sum("count").alias("n"), count("*").alias("n_ids")
    )
    has_time = col("time").isNotNull()
    per_key = per_timestamp.groupBy("key").agg(
        F.sum("n").alias("events"),
        F.sum("n_ids").alias("ids"),
        F.sum(when(has_time, col("n"))).alias("timed"),
        count_if(has_time).alias("moments"),
    )
    case_counts = log.cases.groupBy(column(log.spec.case).alias("key")).agg(
        count("*").alias("case_rows")
    )
    count_cols = ["events", "ids", "timed", "moments", "case_rows"]
    key_counts = per_key.join(case_counts, "key", "full").fillna(0, count_cols)

    n_events, n_ids, n_timed_events, n_timestamps, n_case_rows = (
        col(name) for name in count_cols
    )
    has_key = col("key").isNotNull()
    has_case = n_case_rows > 0
    rows_per_key = {
        "event_no_key": when(~has_key, n_events),
        "event_unknown_key": when(has_key & ~has_case, n_events),
        "event_no_time": when(has_case, n_events - n_timed_events),
        "event_kept": when(has_case, n_timed_events),
        "event_repeat": n_events - n_ids,
        "event_tied": when(has_case, n_timed_events - n_timestamps),
        "case_repeat": when(has_case, n_case_rows - 1),
        "case_kept": when(has_case & (n_timed_events > 0), 1),
        "case_no_events": when(has_case & (n_timed_events == 0), 1),
    }
    findings = [
        struct(
            lit(finding).alias("finding"),
            coalesce(F.sum(n_rows), lit(0)).alias("n_rows"),
            count_if(has_key & (n_rows > 0)).alias("n_keys"),
        )
        for finding, n_rows in rows_per_key.items()
    ]
    return _aggregate_to_rows(key_counts, findings)


def find_misaligned_keys(features: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return the keys that don't have exactly one row on each side, with the reason in ``problem``.

    Each side is aggregated separately, so tables bucketed by the key shuffle only the misaligned keys.
    """
    sides = {"feature_rows": features, "target_rows": target}
    left, right = (
        df.groupBy(column(key)).agg(count("*").alias(name))
        for name, df in sides.items()
    )
    feature_rows, target_rows = map(col, sides)
    is_misaligned = (feature_rows != 1) | (target_rows != 1)
    candidates_df = (
        left.join(right, key, "full")
        .fillna(dict.fromkeys(sides, 0))
        .filter(is_misaligned)
    )
    # Null keys don't match in the join, so re-aggregate to combine their counts from both sides.
    counts_df = candidates_df.groupBy(column(key)).agg(
        *(F.sum(name).alias(name) for name in sides)
    )
    problem = (
        when(feature_rows == 0, "no_features")
        .when(target_rows == 0, "no_target")
        .otherwise("repeated")
    )
    return counts_df.filter(is_misaligned).withColumn("problem", problem)


def require_aligned(features: DataFrame, target: DataFrame, key: str) -> None:
    """Raise ``KeyAlignmentError`` with a few examples if ``find_misaligned_keys`` returns any rows."""
    examples = find_misaligned_keys(features, target, key).take(5)
    if examples:
        details = ", ".join(f"{row[key]!r} ({row.problem})" for row in examples)
        raise KeyAlignmentError(
            f"features and target don't cover the same cases once each: {details}"
        )


def describe_columns(df: DataFrame, roles: Mapping[str, str]) -> DataFrame:
    """Report each column's position, data type, role, row count and null count. The default role is ``attribute``."""
    descriptions = [
        struct(
            lit(field.name).alias("column_name"),
            lit(position).alias("position"),
            lit(field.dataType.simpleString()).alias("data_type"),
            lit(roles.get(field.name, "attribute")).alias("role"),
            *_row_and_null_counts(field.name),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    return _aggregate_to_rows(df, descriptions)


def estimate_label_counts(df: DataFrame) -> DataFrame:
    """Estimate the cardinality of every string column in one pass, to find those with too many labels to encode.

    A theta sketch keeps the smallest hashes, so duplicates and row order don't affect the estimate.
    """

    def estimate_distinct(col_name: str) -> Column:
        # Hash first: the sketch ignores empty strings, which are valid labels here.
        hashed = when(column(col_name).isNotNull(), xxhash64(column(col_name)))
        return theta_sketch_estimate(theta_sketch_agg(hashed, _SKETCH_BITS))

    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    if not string_cols:
        raise ValueError("the table has no text column")
    estimates = [
        struct(
            lit(name).alias("column_name"),
            *_row_and_null_counts(name),
            estimate_distinct(name).alias("approx_labels"),
        )
        for name in string_cols
    ]
    return _aggregate_to_rows(df, estimates)


def _row_and_null_counts(col_name: str) -> tuple[Column, Column]:
    return count("*").alias("n_rows"), count_if(column(col_name).isNull()).alias(
        "n_null"
    )


def _aggregate_to_rows(df: DataFrame, structs: list[Column]) -> DataFrame:
    """Evaluate structs of aggregates in one pass over ``df`` and return one row per struct."""
    return df.agg(array(*structs).alias("report")).select(inline("report"))
