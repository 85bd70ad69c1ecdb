"""End-to-end CLI tests, from a configuration file to stored results."""

import json

import pytest

from caseflow.cli import main
from caseflow.plans.analysis import AnalysisSpec
from caseflow.plans.snapshots import CASES, EVENTS
from caseflow.queries.invoices import REWORK
from caseflow.sources.store import TableStore
from tests.support import run_duckdb, to_sorted_tuples

SOURCE_CONFIG = {
    "p_Table": "process_cases",
    "p_index_col": "case_key",
    "t_Table": "process_events",
    "t_datetime_col": "event_time",
    "_DEFAULT_local_TMP_FOLDER_": "close",
}
ANALYSIS_CONFIG = {
    "targets": {"rework": {"activities": ["act_qqrr_"]}},
    "attributes": ["step_count", "some_ord1"],
}


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command, data_dir, *options, **overrides):
        config_path = tmp_path / "config.json"
        config_path.write_text(
            json.dumps(
                {"raw_data_config": SOURCE_CONFIG, "analysis": ANALYSIS_CONFIG}
                | overrides
            )
        )
        main(
            [
                command,
                str(config_path),
                *options,
                "--store",
                f"{tmp_path}/store",
                "--data",
                data_dir,
            ]
        )

    return run_command


def test_generated_files_can_be_analysed_in_mock_mode(spark, run, tmp_path, capsys):
    main(["mock-files", f"{tmp_path}/csv", "--rows", "3000"])
    run("analyse", f"{tmp_path}/csv", MOCKUP=True)
    assert "step_count" in capsys.readouterr().out

    store_dirs = (
        next(tmp_path.glob(f"store/close/{pattern}"))
        for pattern in ("*/*", "*/*/analysis-results/*")
    )
    snapshot, results = (TableStore(spark, str(store_dir)) for store_dir in store_dirs)
    assert snapshot.read(EVENTS).count() == 3000
    assert results.read("matrix").count() == snapshot.read(CASES).count()
    terms = results.read("coefficients").filter("term <> 'const'").select("term")
    assert to_sorted_tuples(
        results.read("features").select("feature")
    ) == to_sorted_tuples(terms)
    assert not results.read("trace").isEmpty()

    run(
        "matrix",
        f"{tmp_path}/csv",
        "rework",
        "--output",
        f"{tmp_path}/wide",
        MOCKUP=True,
    )
    assert sorted(spark.read.parquet(f"{tmp_path}/wide").columns) == [
        "case_key",
        *(term for (term,) in to_sorted_tuples(terms)),
    ]


def test_analysis_defaults_to_rework_target_and_all_attributes():
    spec = AnalysisSpec.from_settings({})
    assert (
        tuple(spec.targets["rework"].activities) == REWORK.activities
        and spec.attributes is None
    )


def test_sql_command_queries_snapshot(spark, run, odd_dir, tmp_path):
    statement = "SELECT step_count FROM p WHERE case_key = :key"
    run(
        "sql",
        odd_dir,
        statement,
        "--parameter",
        "key=hot-case",
        "--output",
        f"{tmp_path}/result",
    )
    expected = run_duckdb(
        odd_dir,
        "SELECT count(event_time) FROM process_events WHERE case_key = 'hot-case'",
    )
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/result")
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize(
    ("analysis", "complaint"),
    [
        (["targets"], "analysis section"),
        (ANALYSIS_CONFIG | {"targets": {}}, "target"),
        (
            ANALYSIS_CONFIG | {"targets": {"rework": {"activities": "act_qqrr_"}}},
            "list",
        ),
        (ANALYSIS_CONFIG | {"kinds": {"step_count": "number"}}, "kind"),
        (ANALYSIS_CONFIG | {"treshold": 1}, "treshold"),
        (ANALYSIS_CONFIG | {"cases": {"created_from": "2100-01-01"}}, "no case"),
        ({"sql": {"keys": "SELECT case_key FROM t WHERE step < 0"}}, "no case"),
        ({"sql": {"target": "SELECT case_key, dur_out FROM t"}}, "repeated"),
        (
            {
                "sql": {
                    "target": "SELECT case_key, 1 AS y FROM p_constrained WHERE case_key <> 'hot-case'"
                }
            },
            "no_target",
        ),
    ],
)
def test_invalid_config_exits_with_error_message(
    run, odd_dir, capsys, analysis, complaint
):
    with pytest.raises(SystemExit):
        run("analyse", odd_dir, analysis=analysis)
    assert complaint in capsys.readouterr().err


def test_builtin_query_runs_by_name(spark, odd_dir, capsys):
    main(["query", "quality.log_integrity_report", "--data", odd_dir])
    assert "event_kept" in capsys.readouterr().out
