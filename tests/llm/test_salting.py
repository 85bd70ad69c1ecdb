"""Test salted joins against their unsalted equivalents."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, spark_partition_id

from caseflow.llm import salting
from caseflow.llm.components import connected_components
from caseflow.llm.salting import SaltingPlan
from caseflow.runtime import local_table
from tests.support import setting, to_sorted_tuples


def _make_skewed_data(spark, n_rows: int) -> tuple[DataFrame, SaltingPlan]:
    """Return a skewed DataFrame and its salting plan. A third of the rows have key 0 and a sixth have a null key."""
    skewed_df = spark.range(n_rows).select(
        expr("CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 > 1 THEN id END AS key"), "id"
    )
    return skewed_df, SaltingPlan.of(skewed_df.groupBy("key").count(), ["key"], "count")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df, salting_plan = _make_skewed_data(spark, 1200)
    lookup_df = local_table(
        spark,
        [(0, "a"), (0, "b"), (2, "c"), (None, "d"), (-1, "e")],
        "key long, value string",
    )
    assert to_sorted_tuples(salting_plan.hot) == [(None, 2), (0, 4)]
    assert to_sorted_tuples(
        salting_plan.join(skewed_df, lookup_df, ["key"], how)
    ) == to_sorted_tuples(skewed_df.join(lookup_df, "key", how))


def test_hot_key_is_spread_across_partitions(spark):
    skewed_df, salting_plan = _make_skewed_data(spark, 90_000)
    joined_df = salting_plan.join(skewed_df, spark.range(90_000).toDF("key"), ["key"])
    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.shuffle.partitions", "20"),
    ):
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert (
        len(partition_sizes) == 20
        and sum(partition_sizes) == 75_000
        and max(partition_sizes) < 6000
    )


def test_hot_key_broadcast_size_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(salting, "MAX_HOT_KEYS", 50)
    key_counts_df = spark.range(1, 5000).select(
        "id", (10**9 / col("id")).cast("long").alias("size")
    )
    assert 0 < SaltingPlan.of(key_counts_df, ["id"]).hot.count() < 50
    assert SaltingPlan.of(key_counts_df.filter("id < 0"), ["id"]).hot is None


def test_connected_components_with_hubs_at_min_and_max_id(spark):
    edges = [
        *((0, leaf) for leaf in range(1, 400)),
        *((999, leaf) for leaf in range(500, 999)),
    ]
    components_df = connected_components(
        local_table(spark, edges, "doc_id long, linked_id long")
    )
    assert to_sorted_tuples(components_df) == [
        *((leaf, 0) for leaf in range(1, 400)),
        *((node, 500) for node in range(501, 1000)),
    ]
