"""Tests for config parsing, the run audit log, CSV import and export, and JDBC sources."""

import csv
import json
from dataclasses import replace
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql.functions import spark_partition_id

from caseflow.config import ConfigError, RunConfig
from caseflow.plans.export import export_cases, read_export
from caseflow.queries.enrichment import enrich_cases
from caseflow.queries.invoices import CONFIG, LOG_SPEC
from caseflow.queries.quality import run_audit_log
from caseflow.runtime import local_table
from caseflow.sources.configured import open_source
from caseflow.sources.database import Database, import_source, read_source
from caseflow.sources.flat_csv import FIELDS, import_lines
from caseflow.sources.line_files import (
    read_lines_without_headers,
    skip_headers,
    write_line_files,
)
from caseflow.sources.tables import read_table
from tests.support import get_data_dir, run_duckdb, setting, to_sorted_tuples

SOURCE_CONFIG = {
    "p_Table": "heads",
    "p_index_col": "key",
    "t_Table": "steps",
    "t_datetime_col": "time",
}

# Synthetic edge-case strings for these tests.
EDGE_CASE_STRINGS = [
    "",
    " a ",
    '"',
    '""',
    "\\",
    '\\"',
    "a,b\tc",
    "a\r\nb",
    "\n",
    "#",
    "﻿ä📎",
    "a\x00b",
    "x" * 50_000,
]


def make_config_json(**overrides):
    return json.dumps({"raw_data_config": SOURCE_CONFIG | overrides})


# Synthetic configs that are deliberately malformed.
@pytest.mark.parametrize(
    "text",
    [None, "", "[]", "{", "{'a': 1}", '{"a": NaN}', "{} {}", "[" * 100_000],
    ids=range(8),
)
def test_malformed_json_is_rejected(text):
    with pytest.raises(ConfigError, match="bad_json"):
        RunConfig.parse(text)


@pytest.mark.parametrize(
    "text",
    [
        "{}",
        json.dumps(SOURCE_CONFIG),
        make_config_json(p_Table=""),
        make_config_json(t_Table=7),
    ],
)
def test_incomplete_configurations_are_rejected(text):
    with pytest.raises(ConfigError, match="incomplete"):
        RunConfig.parse(text)


def test_flags_are_enabled_by_presence_and_last_duplicate_key_wins():
    config = RunConfig.parse(
        '{"DEBUG": null, "raw_data_config": 1, ' + make_config_json(MOCKUP=False)[1:]
    )
    assert config.mockup and config.debug and config.source_cases == "heads"
    assert not RunConfig.parse(make_config_json(mockup=True)).mockup


def test_every_requested_run_is_audited(spark):
    data_dir = get_data_dir("sf0.001")
    field_exprs = [f"config ->> '$.raw_data_config.{key}'" for key in SOURCE_CONFIG]
    sql = f"""
        SELECT run_id, CASE WHEN config IS NULL THEN 'bad_json'
                            WHEN {" AND ".join(f"({expr}) <> ''" for expr in field_exprs)} THEN 'ok'
                            ELSE 'incomplete' END AS status, if(status = 'ok', {field_exprs[0]}, NULL)
        FROM (SELECT run_id, if(json_valid(config) AND config[1] = '{{', config, NULL) AS config FROM run_configs)"""
    assert to_sorted_tuples(
        run_audit_log(spark, data_dir).select("run_id", "status", "p_table")
    ) == to_sorted_tuples(run_duckdb(data_dir, sql))


def test_export_is_sorted_across_files_and_overwrites_previous_export(
    spark, odd_dir, tmp_path
):
    cases = enrich_cases(spark, odd_dir)
    export_cases(cases.filter("step_count = 5"), LOG_SPEC, str(tmp_path))
    with setting(spark, "spark.sql.adaptive.enabled", False):
        files = sorted(Path(export_cases(cases, LOG_SPEC, str(tmp_path))).glob("*.csv"))
    row_ids = []
    for path in files:
        with path.open(newline="", encoding="utf-8") as csv_file:
            row_ids += [int(row["row_id"]) for row in csv.DictReader(csv_file)]
    assert len(files) > 1 and row_ids == list(range(cases.count()))
    assert read_export(spark, f"{tmp_path}/cases").count() == cases.count()
    assert len(
        spark.read.option("recursiveFileLookup", True).text(str(tmp_path)).inputFiles()
    ) == len(files)


def test_line_numbers_are_preserved_when_uncompressed_file_is_split(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "".join(f"{'x' * (line_no % 7)}\n" for line_no in range(1, 400))
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", 200):
        lines = read_lines_without_headers(spark, str(tmp_path))
        assert to_sorted_tuples(lines) == [
            ("a.csv", line_no, "x" * (line_no % 7)) for line_no in range(2, 400)
        ]


def test_lines_round_trip_through_chunked_files(spark, tmp_path):
    rows = [
        (name, line_no, f"{name} {line_no}")
        for name in ("", "007", "ü/=%.csv")
        for line_no in range(1, 25)
    ]
    lines = local_table(
        spark, rows, "file_name string, line_no bigint, line_text string"
    )
    write_line_files(lines, f"{tmp_path}/files", lines_per_piece=2)
    assert to_sorted_tuples(
        read_lines_without_headers(spark, f"{tmp_path}/files")
    ) == to_sorted_tuples(skip_headers(lines))


def test_import_preserves_wide_integers_and_quarantines_raw_malformed_lines(
    spark, odd_dir, store
):
    records, quarantine = import_lines(
        skip_headers(read_table(spark, odd_dir, "source_lines")), store
    )
    assert len(FIELDS) == 58 and set(FIELDS) < set(records.columns)
    assert to_sorted_tuples(records.select("wide_integer_3").distinct()) == [
        ("9" * 45,)
    ]
    assert ("1,2,3", "bad_shape") in to_sorted_tuples(
        quarantine.select("line_text", "status")
    )


@pytest.fixture(scope="module")
def database_url(spark, odd_dir):
    """Return the JDBC URL of an in-process Derby database with the cases and events of the edge-case dataset."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid4().hex}"
    for name in (CONFIG.source_cases, CONFIG.source_events):
        read_table(spark, odd_dir, name).write.jdbc(f"{url};create=true", name)
    return url


def test_import_matches_source_regardless_of_session_time_zone(
    spark, odd_dir, database_url, store
):
    with setting(spark, "spark.sql.session.timeZone", "Europe/Berlin"):
        imported = import_source(replace(CONFIG, connection=database_url), store)
    for imported_df, name in zip(
        imported, (CONFIG.source_cases, CONFIG.source_events), strict=True
    ):
        source_df = read_table(spark, odd_dir, name)
        assert imported_df.dtypes == source_df.dtypes and to_sorted_tuples(
            imported_df
        ) == to_sorted_tuples(source_df)


@pytest.mark.parametrize(
    "split_by", ["some_int", "summer_eur", "winter_eur", "case_key", "remark"]
)
def test_nullable_partition_column_does_not_drop_or_duplicate_rows(
    spark, odd_dir, database_url, split_by
):
    events = Database(database_url, connections=5).read(
        spark, CONFIG.source_events, split_by
    )
    assert to_sorted_tuples(events) == to_sorted_tuples(
        read_table(spark, odd_dir, CONFIG.source_events)
    )


def _count_rows_per_partition(df):
    return [count for _, count in df.groupBy(spark_partition_id()).count().collect()]


def test_jdbc_partitions_are_balanced_for_skewed_numeric_and_string_columns(
    spark, database_url
):
    select_exprs = (
        "'same' AS flat",
        """concat("o'", md5(string(id))) AS key""",
        "exp(id / 10) AS amount",
    )
    spark.range(800).selectExpr(*select_exprs).write.jdbc(database_url, "skewed")
    for split_by in (None, "amount"):
        assert (
            _count_rows_per_partition(
                Database(database_url).read(spark, "skewed", split_by)
            )
            == [100] * 8
        )
    jdbc_options = {
        "SQL_CONNECTIONS": 4,
        "SQL_OPTIONS": {"fetchsize": 7},
        "t_split_col": "flat",
    }
    config = RunConfig.parse(
        make_config_json(
            p_Table="skewed", t_Table="skewed", SQL_URI=database_url, **jdbc_options
        )
    )
    assert [_count_rows_per_partition(df) for df in read_source(spark, config)] == [
        [200] * 4,
        [800],
    ]


def test_missing_table_fails_before_anything_is_stored(spark, database_url, store):
    config = replace(CONFIG, connection=database_url)
    assert not open_source(spark, config).timed_events().isEmpty()
    with pytest.raises(Exception, match="(?i)absent"):
        import_source(replace(config, source_events="absent"), store)
    assert CONFIG.source_cases not in store.current()
