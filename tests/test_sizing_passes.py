"""Tests that stored tables are not rescanned to compute sizes that are already known."""

from datetime import datetime
from unittest.mock import Mock, patch

from caseflow import bind_log
from caseflow.operators import skew
from caseflow.operators.cohorts import Target
from caseflow.operators.enrich import summarize_cases
from caseflow.queries.invoices import LOG_SPEC
from caseflow.runtime import local_table
from caseflow.sources import store as storage
from caseflow.streaming.enrichment import SUMMARY_TABLE, maintain_case_summary
from caseflow.streaming.micro_batches import run_available_now, read_parquet_stream
from tests.support import setting, to_sorted_tuples

EVENTS_SCHEMA = (
    "event_id bigint, case_key string, event_time timestamp_ntz, activity string"
)


def test_large_batch_skips_hot_key_detection_for_cases_and_months(
    spark, store, tmp_path, monkeypatch
):
    find_hot_groups_spy = Mock(wraps=skew.find_hot_groups)
    monkeypatch.setattr(skew, "find_hot_groups", find_hot_groups_spy)
    for module in (skew, storage):
        monkeypatch.setattr(module, "MAX_SLICES", 1)
    early, middle, late = (datetime(2023, month, 5) for month in (1, 2, 4))
    batches = [
        [
            (1, "A", early, "ask"),
            (2, "A", late, "ask"),
            (3, "B", early, None),
            (4, "C", late, "ask"),
        ],
        [
            (2, "A", late, "ask"),
            (None, "A", middle, None),
            (5, "B", late, "ask"),
            (6, "Z", late, "ask"),
        ],
        [(7, None, early, "ask"), (8, "A", None, "ask")],
    ]
    cases = local_table(
        spark, [("A",), ("A",), ("B",), ("C",), (None,)], "case_key string"
    )
    input_dir = f"{tmp_path}/inbox"
    target = Target(("ask",))
    for batch in batches:
        local_table(spark, batch, EVENTS_SCHEMA).write.parquet(input_dir, mode="append")
        run_available_now(
            maintain_case_summary(
                bind_log(
                    cases,
                    read_parquet_stream(spark, input_dir, EVENTS_SCHEMA),
                    LOG_SPEC,
                ),
                target,
                store,
            )
        )
    find_hot_groups_spy.assert_not_called()
    expected = summarize_cases(
        bind_log(cases, spark.read.parquet(input_dir), LOG_SPEC),
        target.measure(LOG_SPEC).alias("target"),
    )
    assert to_sorted_tuples(
        store.read(SUMMARY_TABLE).drop("last_activity")
    ) == to_sorted_tuples(expected)


def test_large_upsert_does_not_recount_rows(spark, store):
    with setting(spark, storage.PARTITIONS_SETTING, 1), store.update() as update:
        existing_df = local_table(
            spark, [(None, 0), (None, 0), (-1, 0), (1, 0)], "key bigint, version int"
        )
        update.replace("t", existing_df, lookup_key=["key"])
        updates_df = spark.range(20_000).selectExpr(
            "nullif(id, 0) AS key", "1 AS version"
        )
        with patch.object(
            type(updates_df), "count", side_effect=AssertionError("counted again")
        ):
            update.upsert("t", updates_df, ["key"])
    assert to_sorted_tuples(store.read("t")) == [
        (None, 1),
        (-1, 0),
        *((key, 1) for key in range(1, 20_000)),
    ]
