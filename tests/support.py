"""Shared test helpers for running DuckDB reference queries and comparing tables."""

import math
import os
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from caseflow.operators.skew import MIN_SLICE_ROWS_SETTING


def get_data_dir(scale: str) -> str:
    """Return the shared test data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as sorted tuples, ordering nulls first and comparing float columns last."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sort_rows(
        list(zip(*(values.to_pylist() for values in table.columns), strict=True))
    )


def sort_rows(rows: Sequence[Sequence]) -> list[tuple]:
    """Sort rows in the same order as ``to_sorted_tuples``."""
    float_indices = {
        index
        for row in rows
        for index, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row: tuple) -> list:
        cells = sorted(enumerate(row), key=lambda cell: cell[0] in float_indices)
        return [(value is not None, value) for _, value in cells]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Sequence[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, comparing floats with a relative tolerance."""

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-13)
        return left == right

    actual_rows = to_sorted_tuples(actual)
    expected_rows = sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows, strict=True):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} instead of {right}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_duckdb(data_dir, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows_equal(actual, to_sorted_tuples(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_files(df: DataFrame) -> int:
    """Count the files selected by the plan's first scan after partition pruning."""
    scan = df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    return scan.selectedPartitions().totalNumberOfFiles()


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a Spark session config value."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def as_if_huge(spark: SparkSession, slice_rows: int) -> Iterator[None]:
    """Force large-table plans on small data by splitting groups into tiny slices and disabling auto-broadcast."""
    with (
        setting(spark, MIN_SLICE_ROWS_SETTING, slice_rows),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
    ):
        yield
