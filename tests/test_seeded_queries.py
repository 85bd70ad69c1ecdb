"""Tests for invariants of seeded queries that hold regardless of the random values generated."""

import math
from datetime import datetime, timedelta

import pytest
from caseflow.queries.analyses import driver_analysis_mock
from caseflow.sources.line_files import skip_headers
from caseflow.sources.mock import Seeds, generate_mock_records
from caseflow.sources.tables import read_table
from tests.support import to_sorted_tuples


def expected_hour(line, shift):
    epoch_seconds = (
        int(line["base_time"])
        + 10_000 * shift
        - 30_000_000
        - 5_000 * line["time_offset"]
    ) * 10**-0.001
    return (
        datetime(1970, 1, 1) + timedelta(hours=epoch_seconds // 3600)
        if abs(epoch_seconds) < 9e9
        else None
    )


def test_mock_log_depends_on_seeds_but_not_partitioning(spark, odd_dir):
    lines_df = skip_headers(read_table(spark, odd_dir, "source_lines"))
    records = to_sorted_tuples(generate_mock_records(lines_df))
    assert records == to_sorted_tuples(generate_mock_records(lines_df.repartition(5)))
    assert records != to_sorted_tuples(generate_mock_records(lines_df, Seeds(agents=1)))
