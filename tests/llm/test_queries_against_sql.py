"""Check that corpus queries with a SQL equivalent match DuckDB's columns, types and rows."""

import pytest

from caseflow.llm import queries, queries_sql
from tests.support import assert_matches_sql, get_data_dir

SQL_BY_QUERY = {
    queries.quality_rule_report: queries_sql.QUALITY_VERDICTS_SQL,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS_SQL,
    queries.contamination_report: queries_sql.BENCHMARK_OVERLAP_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, query):
    assert_matches_sql(
        query(spark, get_data_dir("sf0.01")),
        get_data_dir("sf0.01"),
        SQL_BY_QUERY[query],
    )
