"""Tests that sliced windows and lookup joins match native Spark results and spread hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, row_number, spark_partition_id

from caseflow.operators.ordering import (
    OrderedGroups,
    number_duplicates,
    add_row_number,
    add_random_row_number,
)
from caseflow.operators.skew import find_hot_groups, lookup_join
from caseflow.runtime import materialize
from tests.support import as_if_huge, setting, to_sorted_tuples

N_ROWS = 6000


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame in which a third of the rows have key 0 and a third have a null key."""
    with as_if_huge(spark, slice_rows=100):
        yield spark.range(N_ROWS).selectExpr(
            "id",
            "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 + 1 END AS `the.key`",
            "if(id % 11 = 0, NULL, pmod(hash(id), 700)) AS time",
            "nullif(pmod(hash(id, 1), 4), 0) AS value",
        )


@pytest.mark.parametrize("keys", [["the.key"], []])
def test_sliced_windows_match_native_windows(skewed, keys):
    groups = OrderedGroups(skewed, keys, ["time", "id"])
    actual = groups.with_columns(
        {
            "position": groups.position(),
            "size": groups.size(),
            "before": groups.previous("value"),
            "after": groups.following("value"),
            "earlier": groups.previous("time"),
            "later": groups.following("time"),
            "total": groups.running_total(col("id")),
        }
    )
    partition_window = Window.partitionBy(*(f"`{key}`" for key in keys))
    ordered_window = partition_window.orderBy("time", "id")
    functions = [lag("value"), lead("value"), lag("time"), lead("time"), F.sum("id")]
    window_cols = [function.over(ordered_window) for function in functions]
    expected = skewed.select(
        "*",
        row_number().over(ordered_window),
        count("*").over(partition_window),
        *window_cols,
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_hot_groups_stay_split_across_tasks_after_lookup_join(spark, skewed):
    lookup_df = spark.range(400).selectExpr(
        "CAST(id AS INT) AS `the.key`", "id * 2 AS twice"
    )
    with setting(spark, "spark.sql.shuffle.partitions", 16), setting(
        spark, "spark.sql.adaptive.enabled", False
    ):
        groups = OrderedGroups(
            skewed.repartition("`the.key`"), ["the.key"], ["time", "id"]
        )
        numbered_df = groups.with_columns(
            {"position": groups.position()}, lookup=lookup_df
        )
        result_pdf = numbered_df.select(
            spark_partition_id().alias("task"), "position", "twice"
        ).toPandas()
    assert len(result_pdf) == skewed.where("`the.key` < 400").count()
    assert result_pdf.task.value_counts().max() < N_ROWS / 3 / 3


def test_hot_group_of_exact_duplicates_is_split(spark):
    duplicates_df = spark.range(3000).selectExpr("if(id < 2000, 0, id) AS id")
    with as_if_huge(spark, slice_rows=100):
        groups = OrderedGroups(duplicates_df, ["id"], ["id"])
        slice_counts = (
            groups.with_columns({"part": groups.slice_number()})
            .groupBy("id", "part")
            .count()
        )
        assert max(row["count"] for row in slice_counts.collect()) < 300
        expected = [(0, number) for number in range(1, 2001)] + [
            (key, 1) for key in range(2000, 3000)
        ]
        assert to_sorted_tuples(number_duplicates(duplicates_df, ["id"])) == expected


def test_slice_assignment_is_independent_of_input_splits(spark, skewed):
    """A retried stage may see its input split and ordered differently from when the slice offsets were computed."""
    materialized_df = materialize(skewed.select("value"))
    numbered_df = add_row_number(materialized_df, ["value"])
    with setting(spark, "spark.sql.files.maxPartitionNum", 1), setting(
        spark, "spark.sql.shuffle.partitions", 7
    ):
        actual = to_sorted_tuples(numbered_df.select("position", "value"))
    assert actual == [
        (position, value)
        for position, (value,) in enumerate(to_sorted_tuples(materialized_df), start=1)
    ]


def test_add_row_number_handles_empty_input(spark):
    assert (
        to_sorted_tuples(add_row_number(spark.range(5).where("id < 0"), ["id"])) == []
    )


def test_only_large_groups_are_hot(skewed):
    hot_groups = find_hot_groups(skewed, ["the.key"])
    assert to_sorted_tuples(
        skewed.where(hot_groups.holds_row()).select("`the.key`").distinct()
    ) == [(None,), (0,)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(spark, skewed, how):
    df = skewed.withColumnRenamed("the.key", "key")
    lookup_df = spark.range(-1, 300).selectExpr(
        "CAST(nullif(id, -1) AS INT) AS key", "id * 2 AS twice"
    )
    assert to_sorted_tuples(
        lookup_join(df, lookup_df, ["key"], how)
    ) == to_sorted_tuples(df.join(lookup_df, "key", how))


def test_lookup_join_can_match_nulls(spark, skewed):
    lookup_df = spark.sql("SELECT CAST(NULL AS BIGINT) AS `the.key`")
    assert (
        lookup_join(skewed, lookup_df, ["the.key"], match_nulls=True).count()
        == N_ROWS / 3
    )


def test_random_row_number_depends_only_on_seed(skewed):
    baseline = to_sorted_tuples(add_random_row_number(skewed, ["id"], seed=0))
    assert baseline == to_sorted_tuples(
        add_random_row_number(skewed.repartition(7, "time"), ["id"], seed=0)
    )
    assert baseline != to_sorted_tuples(add_random_row_number(skewed, ["id"], seed=1))
