"""Edge-case tests for scalar column functions."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, expr, timestamp_micros
from pyspark.sql.types import TimestampType

from caseflow.functions.draws import seeded_randint
from caseflow.functions.numbers import finite_or_zero, parse_number, snap_to_integer
from caseflow.functions.text import activity_label
from caseflow.functions.times import (
    to_timestamp_ntz,
    bucketed_duration,
    month_of,
    parse_time,
    whole_second,
)
from caseflow.runtime import local_table
from tests.support import setting, to_sorted_tuples


def apply_column_function(spark, function, data_type, values):
    df = local_table(spark, enumerate(values), f"place int, value {data_type}")
    return [
        result
        for _, result in to_sorted_tuples(df.select("place", function(col("value"))))
    ]


@pytest.fixture(params=["UTC", "Europe/Berlin"])
def any_zone(request, spark):
    with setting(spark, "spark.sql.session.timeZone", request.param):
        yield


def test_parse_time_accepts_supported_formats(spark, any_zone):
    expected = {
        "2024-02-29": datetime(2024, 2, 29),
        "  2023/03/26T02:30:00.5 ": datetime(2023, 3, 26, 2, 30, 0, 500_000),
        "12/31/2261 23:59:59.999999": datetime(2261, 12, 31, 23, 59, 59, 999_999),
        "01/02/1678": datetime(1678, 1, 2),
    }
    assert apply_column_function(spark, parse_time, "string", expected) == list(
        expected.values()
    )


def test_parse_time_returns_null_for_invalid_input(spark):
    # Synthetic, deliberately malformed inputs.
    dates = [
        None,
        "",
        "2021",
        "2023-02-29",
        "2023-00-10",
        "13/01/2023",
        "1677-12-31",
        "2262-01-01",
        "2023-1-01",
    ]
    dates += [
        "2023-01/01",
        "01-01-2023",
        "2023-01-01\n",
        "\t2023-01-01",
        "２０２３-01-01",
    ]
    time_suffixes = [
        " 24:00:00",
        " 10:00:60",
        " 10:00",
        "  10:00:00",
        "t10:00:00",
        " 10:00:00.",
        " 10:00:00Z",
    ]
    invalid_inputs = dates + [
        f"2023-01-01{suffix}" for suffix in [*time_suffixes, " 10:00:00.1234567"]
    ]
    assert set(apply_column_function(spark, parse_time, "string", invalid_inputs)) == {
        None
    }


def test_fractional_seconds_are_truncated_not_rounded(spark, any_zone):
    timestamps = [
        datetime(2023, 3, 26, 2, 30, 1, 999_999),
        datetime(1699, 12, 31, 23, 59, 59, 999_999),
    ]
    assert apply_column_function(spark, whole_second, "timestamp_ntz", timestamps) == [
        t.replace(microsecond=0) for t in timestamps
    ]
    assert apply_column_function(spark, month_of, "timestamp_ntz", timestamps) == [
        "2023-03",
        "1699-12",
    ]


def test_durations_are_floored_at_full_precision(spark, any_zone):
    start = expr("TIMESTAMP_NTZ '2023-03-26 01:50:00.9'")
    ends = [
        datetime(2023, 3, 26, 2, 15, 0, micros) for micros in (899_999, 900_000)
    ] + [datetime(2023, 3, 26, 4)]
    assert apply_column_function(
        spark, lambda end: bucketed_duration(start, end), "timestamp_ntz", ends
    ) == [0, 1500, 7500]


def test_to_timestamp_ntz_converts_instants_in_utc(spark, any_zone):
    def micros_to_ntz(micros):
        return to_timestamp_ntz(timestamp_micros(micros), TimestampType())

    assert apply_column_function(
        spark, micros_to_ntz, "bigint", [1_679_797_800_000_001]
    ) == [datetime(2023, 3, 26, 2, 30, 0, 1)]


def test_parse_number_accepts_only_plain_decimals(spark):
    valid = {"007": 7.0, " -2.5 ": -2.5, "+2021": 2021.0}
    invalid = ["1d", "nan", "inf", "", "1e3", "1.", ".5", "1\n", "\t1", "١", None]
    assert apply_column_function(spark, parse_number, "string", [*valid, *invalid]) == [
        *valid.values(),
        *[None] * 11,
    ]


def test_snap_to_integer_only_rounds_toward_zero(spark):
    expected = {
        2.2: 2.0,
        -2.2: -2.0,
        2.3: 2.0,
        2.9: 2.9,
        1.3: 1.3,
        1e300: 1e300,
        None: None,
    }
    assert apply_column_function(spark, snap_to_integer, "double", expected) == list(
        expected.values()
    )


def test_null_and_non_finite_values_become_zero(spark):
    values = [None, float("nan"), float("inf"), float("-inf"), -1.5]
    assert apply_column_function(spark, finite_or_zero, "double", values) == [
        0,
        0,
        0,
        0,
        -1.5,
    ]


def test_activity_label_slices_sorted_code_points(spark):
    expected = {
        None: None,
        "Z": "act__",
        "q" * 27 + "R" * 13: "act_qqrr_",
        "q" * 7 + "-" + "q" * 28 + "📎￮Äz": "act__qzä￮📎",
        "a" * 45 + "b" * 23 + "c" * 12: "act_bbbb_bccc",
    }
    assert apply_column_function(spark, activity_label, "string", expected) == list(
        expected.values()
    )


def test_seeded_randint_is_uniform_and_independent_across_seeds(spark):
    first, second = (seeded_randint(5, seed, "test", col("id")) for seed in (1, 2))
    counts = [
        row["count"]
        for row in spark.range(25_000).groupBy(first, second).count().collect()
    ]
    assert len(counts) == 25 and all(850 < count < 1150 for count in counts)
