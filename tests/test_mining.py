"""Tests that process mining results do not depend on how event sequences are split into blocks."""

from collections import Counter, deque
from itertools import pairwise

from pyspark.sql.functions import col, expr

from caseflow import bind_log
from caseflow.mining.conformance import discover_reference_process
from caseflow.mining.variants import find_frequent_paths, rank_variants
from caseflow.operators.enrich import sequence_events
from caseflow.queries import mining
from caseflow.queries.invoices import LOG_SPEC, invoice_log
from caseflow.queries.shared_sql import WITH_LOG_SQL
from caseflow.runtime import local_table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    run_duckdb,
    to_sorted_tuples,
)


def test_variants_are_independent_of_block_size(spark, odd_dir):
    variants_df = rank_variants(
        sequence_events(invoice_log(spark, odd_dir)), LOG_SPEC, block_steps=2
    )
    assert_matches_sql(variants_df, odd_dir, mining.VARIANTS_SQL)


def test_paths_spanning_blocks_are_counted_once(spark, odd_dir):
    paths_df = find_frequent_paths(
        sequence_events(invoice_log(spark, odd_dir)),
        LOG_SPEC,
        5,
        one_in=10**9,
        block_steps=6,
    )
    flattened_df = paths_df.select(
        *(col("path")[index] for index in range(5)), "n_runs", "n_total"
    )
    assert to_sorted_tuples(flattened_df) == to_sorted_tuples(
        run_duckdb(odd_dir, mining.FREQUENT_PATHS_SQL.replace("* 500", "* 1000000000"))
    )


def test_nulls_and_delimiters_do_not_cause_variant_collisions(spark):
    subsequences = [
        [None, ""],
        ["", None],
        ["null", ""],
        ["a,b", "c"],
        ["a", "b,c"],
        ['a","b', "c"],
        ["a", "b,c"],
    ]
    rows = [
        (str(case), step, activity)
        for case, subsequence in enumerate(subsequences)
        for step, activity in enumerate(["open", *subsequence, "close"], start=1)
    ]
    steps = local_table(spark, rows, "case_key string, step bigint, activity string")
    variants_df = rank_variants(
        steps.withColumn("event_time", expr("TIMESTAMP_NTZ '2024-01-01'")), LOG_SPEC
    )
    assert to_sorted_tuples(variants_df.select("variant_no", "example_case")) == list(
        enumerate("401235", start=1)
    )


def min_edit_distance(path: list, transitions: set[tuple]) -> int | None:
    """Find the fewest deletions and insertions that make ``path`` conform, using BFS; 0 marks the start and 1 the end."""
    queue, visited = deque([(0, 0, 0)]), set()
    while queue:
        cost, position, state = queue.popleft()
        if position == len(path) and (state, 1) in transitions:
            return cost
        if (position, state) not in visited:
            visited.add((position, state))
            queue.extend(
                (cost + 1, position, target)
                for source, target in transitions
                if source == state and target != 1
            )
            if position < len(path):
                queue.append((cost + 1, position + 1, state))
                queue.extendleft(
                    [(cost, position + 1, path[position])]
                    * ((state, path[position]) in transitions)
                )
    return None


def reference_conformance(data_dir: str) -> list[tuple]:
    sql = f"{WITH_LOG_SQL} SELECT case_key, list(activity ORDER BY step) FROM steps GROUP BY case_key"
    paths = dict(to_sorted_tuples(run_duckdb(data_dir, sql)))
    counts = Counter(
        transition
        for path in paths.values()
        for transition in set(pairwise([0, *path, 1]))
    )
    allowed = {
        transition for transition, count in counts.items() if 20 * count >= len(paths)
    }
    rows = []
    for key, path in paths.items():
        cost = min_edit_distance(path, allowed)
        n_deviations = sum(
            transition not in allowed for transition in pairwise([0, *path, 1])
        )
        rows.append(
            (
                key,
                len(path),
                n_deviations,
                cost,
                1 - cost / (len(path) + min_edit_distance([], allowed)),
            )
        )
    return rows


def test_conformance_matches_edit_distance_reference(spark, data_dir):
    assert_rows_equal(
        mining.case_conformance(spark, data_dir), reference_conformance(data_dir)
    )


def test_conformance_is_independent_of_segment_size(spark, odd_dir):
    process = discover_reference_process(invoice_log(spark, odd_dir))
    assert_rows_equal(
        process.conformance(stretch_steps=3), reference_conformance(odd_dir)
    )


def test_cost_is_null_when_process_has_no_valid_path(spark):
    rows = [("a", 1, "open"), ("a", 2, "end"), ("b", 1, "open"), ("b", 2, None)]
    events = local_table(spark, rows, "case_key string, event_id int, activity string")
    events = events.withColumn("event_time", expr("TIMESTAMP_NTZ '2024-01-01'"))
    process = discover_reference_process(
        bind_log(events.select("case_key"), events, LOG_SPEC), min_share=1
    )
    assert to_sorted_tuples(process.moves()) == [(True, None, "open", False, 2)]
    assert to_sorted_tuples(process.conformance()) == [
        ("a", 2, 2, None, None),
        ("b", 2, 2, None, None),
    ]
