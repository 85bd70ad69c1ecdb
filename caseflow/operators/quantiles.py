"""Exact quantiles for low-cardinality values, such as counts and bucketed durations.

Rows are first aggregated into a histogram, so a task only processes a group's distinct values. The number of
distinct values is bounded by the calendar range for durations, and by ``sqrt(2 * total)`` for counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from caseflow.functions.columns import column, columns


def ranked_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str, *measures: Column
) -> DataFrame:
    """Return one row per group and value, with its ``frequency`` and any additional aggregate ``measures``.

    Group the result by ``group_cols`` again and aggregate with ``percentile``. Null values are not ranked.
    """
    histogram = df.groupBy(columns([*group_cols, value_col])).agg(
        count("*").alias("frequency"), *measures
    )
    window = Window.partitionBy(*columns(group_cols)).orderBy(column(value_col))
    non_null_count = F.sum(when(column(value_col).isNotNull(), col("frequency")))
    return histogram.withColumns(
        {
            "_last_rank": non_null_count.over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "_n_ranked": non_null_count.over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate a ranked histogram to its nearest-rank percentile, the value at rank ``ceil(percent * n / 100)``."""
    return F.min(
        when(col("_last_rank") * 100 >= col("_n_ranked") * percent, column(value_col))
    )
