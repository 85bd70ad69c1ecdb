"""Tests that large per-feature lists are not embedded in Spark query plans."""

from caseflow.runtime import local_table
from tests.support import get_physical_plan, to_sorted_tuples
from tests.test_wide_models import make_categorical_matrix


def test_large_local_table_is_backed_by_files(spark):
    rows = [(number, None if number % 9 else f"é{number}") for number in range(140_000)]
    df = local_table(spark, iter(rows), "number bigint, name string")
    assert df.inputFiles() and to_sorted_tuples(df) == rows


def test_wide_matrix_restrict_and_dot_avoid_large_plan_literals(spark):
    matrix = make_categorical_matrix(spark, 3, [70_000], ["id * 30000"])
    restricted_df = matrix.restrict(matrix.names[1:]).rows.select("indices", "values")
    weighted_df = matrix.rows.select(
        matrix.dot({name: index / 2 for index, name in enumerate(matrix.names)}).alias(
            "sum"
        )
    )
    assert (
        max(len(get_physical_plan(restricted_df)), len(get_physical_plan(weighted_df)))
        < 10_000
    )
    assert to_sorted_tuples(restricted_df) == [
        ([], []),
        ([29_999], [1.0]),
        ([59_999], [1.0]),
    ]
    assert to_sorted_tuples(weighted_df) == [(0.0,), (15_000.0,), (30_000.0,)]
