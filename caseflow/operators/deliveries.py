"""Validation, deduplication and upserts for change feeds of new and corrected rows.

A feed has its target table's columns plus ``delivery_id`` and ``delivered_at``. The latest delivery per key is
kept, with ties broken by the highest id. Arrival order and duplicate deliveries don't affect the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct, when

from caseflow.functions.columns import column, columns
from caseflow.functions.times import parse_time, time_parse_status
from caseflow.log import LogSpec
from caseflow.operators.skew import lookup_join

ACCEPTED = "accepted"
VERSION_COLUMNS = {"delivered_at": "timestamp_ntz", "delivery_id": "bigint"}


def screen_event_deliveries(feed: DataFrame, spec: LogSpec, event_id: str) -> DataFrame:
    """Parse the timestamp strings of a batch or streaming event feed and add a validation ``status``.

    The status is ``accepted`` or the first failed check: ``no_id``, ``no_key``, ``no_time`` or ``bad_time``.
    The raw string is preserved in ``time_text``; the parsed timestamp is null for rejected rows.
    """
    raw_time = column(spec.time)
    parsed_df = feed.withColumns(
        {"time_text": raw_time, spec.time: parse_time(raw_time, spec.time_forms)}
    )
    parse_status = time_parse_status(col("time_text"), column(spec.time))
    status = (
        when(column(event_id).isNull(), "no_id")
        .when(column(spec.case).isNull(), "no_key")
        .when(parse_status == "ok", ACCEPTED)
        .when(parse_status == "missing", "no_time")
        .otherwise("bad_time")
    )
    return parsed_df.withColumn("status", status).withColumn(
        spec.time, when(col("status") == ACCEPTED, column(spec.time))
    )


def screen_case_deliveries(feed: DataFrame, key: str) -> DataFrame:
    """Add a validation ``status`` to each case delivery: ``accepted``, or ``no_key`` if the key is null."""
    return feed.withColumn(
        "status", when(column(key).isNull(), "no_key").otherwise(ACCEPTED)
    )


def filter_accepted(screened_df: DataFrame) -> DataFrame:
    """Return the deliveries that passed validation."""
    return screened_df.filter(col("status") == ACCEPTED)


def filter_rejected(screened_df: DataFrame) -> DataFrame:
    """Return the deliveries to quarantine; ``status`` holds the rejection reason."""
    return screened_df.filter(col("status") != ACCEPTED)


def to_change_records(
    screened_df: DataFrame, target_df: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Conform accepted deliveries to the schema of ``target_df``, plus the version columns and ``extra_cols``.

    Target columns missing from the feed are filled with null.
    """
    fields = [field for field in target_df.schema if field.name not in VERSION_COLUMNS]
    data_cols = [
        (column(field.name) if field.name in screened_df.columns else lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in fields
    ]
    return filter_accepted(screened_df).select(
        *data_cols, *VERSION_COLUMNS, *extra_cols
    )


def winning_deliveries(deliveries: DataFrame, key: str) -> DataFrame:
    """Return the latest delivery for each key. Partial aggregation drops older versions before the shuffle."""
    latest_row = max_by(struct(*columns(deliveries.columns)), struct(*VERSION_COLUMNS))
    return (
        deliveries.groupBy(column(key).alias("_key"))
        .agg(latest_row.alias("winner"))
        .select("winner.*")
    )


def apply_changes(target_df: DataFrame, changes_df: DataFrame, key: str) -> DataFrame:
    """Upsert the latest change per key, replacing all rows with that key. Other rows are kept with a null version."""
    unchanged_df = lookup_join(
        target_df, changes_df.select(column(key)).distinct(), [key], "left_anti"
    )
    return winning_deliveries(changes_df, key).unionByName(
        unchanged_df, allowMissingColumns=True
    )


def classify_changes(before_df: DataFrame, after_df: DataFrame, key: str) -> DataFrame:
    """Label each row of ``after_df`` as ``inserted``, ``updated`` or ``unchanged`` relative to ``before_df``."""
    row_struct = struct(*columns(before_df.columns))
    joined_df = after_df.join(
        before_df.select(column(key), row_struct.alias("_before")), key, "left"
    )
    change_type = (
        when(col("_before").isNull(), "inserted")
        .when(col("_before") == row_struct, "unchanged")
        .otherwise("updated")
    )
    return joined_df.withColumn("change", change_type).drop("_before")
