"""Conversion of flat activity records that have no case key into cases and events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from caseflow.functions.columns import column
from caseflow.operators.skew import lookup_join

# Constants for the two synthetic case attributes: an ordinal below 97, and a total of prices ending in 95 cents.
_ORDINAL_MODULUS = 97
_PRICE_MODULUS = 100
_PRICE_CENTS = 95


def payload_aggregates() -> list[Column]:
    """Return aggregates that derive ``some_ord1`` and ``current_total`` from the numeric payload columns.

    The total is summed in integer cents, so it doesn't depend on row order.
    """
    cents = col("some_small_int") % _PRICE_MODULUS * 100 + _PRICE_CENTS
    return [
        F.round(avg(col("some_int") % _ORDINAL_MODULUS)).alias("some_ord1"),
        (F.sum(cents) / 100).alias("current_total"),
    ]


def build_cases_from_records(
    records: DataFrame,
    group: str,
    record_key: str,
    case_key: str,
    attributes: Sequence[Column] = (),
) -> DataFrame:
    """Build one case per group, keyed by its maximum record key. ``attributes`` are aggregate expressions."""
    return records.groupBy(column(group)).agg(
        F.max(column(record_key)).alias(case_key), *attributes
    )


def attach_cases(
    records: DataFrame, cases: DataFrame, group: str, max_cases: int | None = None
) -> DataFrame:
    """Join each record to its case on ``group`` to produce an event log.

    If given, ``max_cases`` must be a guaranteed upper bound on the number of cases.
    """
    return lookup_join(records, cases, [group], lookup_rows=max_cases)
