"""Tests that sketch-based approximate queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

from caseflow.operators.quality import estimate_label_counts
from caseflow.queries import mining, quality
from caseflow.queries.shared_sql import WITH_LOG_SQL
from tests.support import run_duckdb, to_sorted_tuples


def test_approx_duration_quantiles_within_rank_error(spark, data_dir):
    sql = f"{WITH_LOG_SQL} SELECT activity, list(duration ORDER BY duration) FROM steps GROUP BY activity"
    durations = dict(to_sorted_tuples(run_duckdb(data_dir, sql)))
    estimates = to_sorted_tuples(mining.approx_duration_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == [
        (name, percentile) for name in durations for percentile in (50, 90, 99)
    ]
    for activity, percentile, n, value in estimates:
        min_rank = bisect_left(durations[activity], value) + 1
        max_rank = bisect_right(durations[activity], value)
        assert n == len(durations[activity]) and min_rank <= max_rank
        assert (
            min_rank - n / 1000 - 1 <= percentile * n / 100 <= max_rank + n / 1000 + 1
        )


def test_approx_label_counts_within_tolerance(spark, data_dir):
    estimates = to_sorted_tuples(quality.approx_label_counts(spark, data_dir))
    assert len(estimates) == 12
    for table, column, n_rows, n_null, n_distinct in estimates:
        [exact] = to_sorted_tuples(
            run_duckdb(
                data_dir,
                f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}",
            )
        )
        assert (n_rows, n_rows - n_null) == exact[:2] and abs(
            n_distinct - exact[2]
        ) <= 0.05 * exact[2]


def test_duplicate_rows_do_not_change_approx_label_count(spark):
    labels = spark.range(100_000).selectExpr("CAST(id AS STRING) AS label")
    base_count, duplicated_count = (
        estimate_label_counts(df).first().approx_labels
        for df in (labels.coalesce(1), labels.union(labels))
    )
    assert base_count == duplicated_count and abs(base_count - 100_000) < 5_000


def test_approx_active_cases_within_tolerance(spark, data_dir):
    sql = f"""{WITH_LOG_SQL},
        dated AS (SELECT purchasing_group, event_time::DATE AS day, case_key FROM steps JOIN cases USING (case_key))
        SELECT a.purchasing_group, a.day, count(*), count(DISTINCT case_key)
        FROM (SELECT DISTINCT purchasing_group, day FROM dated) a
        JOIN dated b ON a.purchasing_group IS NOT DISTINCT FROM b.purchasing_group AND a.day - b.day BETWEEN 0 AND 29
        GROUP BY ALL"""
    estimates = to_sorted_tuples(mining.approx_active_cases(spark, data_dir))
    for estimate, exact in zip(
        estimates, to_sorted_tuples(run_duckdb(data_dir, sql)), strict=True
    ):
        assert estimate[:3] == exact[:3] and abs(estimate[3] - exact[3]) <= max(
            3, 0.05 * exact[3]
        )
