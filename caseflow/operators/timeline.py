"""Global chronological row numbering for enriched tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from caseflow.functions.columns import columns
from caseflow.log import LogSpec
from caseflow.operators.ordering import OrderedGroups, add_row_number


def number_events(sequenced_df: DataFrame, spec: LogSpec) -> DataFrame:
    """Number materialized events by time, case and step: ``position`` ascending, ``position_desc`` descending."""
    timeline = OrderedGroups(sequenced_df, [], [spec.time, spec.case, "step"])
    numbered_df = timeline.with_columns(
        {"position": timeline.position(), "_n_events": timeline.size()}
    )
    return numbered_df.withColumn(
        "position_desc", col("_n_events") + 1 - col("position")
    ).drop("_n_events")


def number_cases(cases: DataFrame, spec: LogSpec) -> DataFrame:
    """Prepend a zero-based ``row_id`` column to materialized cases, ordered by first event time and then case key."""
    numbered_df = add_row_number(cases, ["created_at", spec.case], "_position")
    return numbered_df.select(
        (col("_position") - 1).alias("row_id"), *columns(cases.columns)
    )
