"""Tests for detecting date formats from string values and applying them like configured formats."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, when

from caseflow import bind_log
from caseflow.config import RunConfig
from caseflow.features.kinds import infer_kinds, parse_date_columns
from caseflow.models.scoring import ScoringModel
from caseflow.operators.cohorts import Target
from caseflow.operators.date_forms import (
    COMMON_FORMATS,
    DateFormatCandidates,
    detect_date_formats,
)
from caseflow.plans.analysis import AnalysisSpec, analyse_cases
from caseflow.plans.dates import standardise_dates
from caseflow.plans.snapshots import TIME_FORMS, INVALID_TIME_EVENTS_TABLE, Snapshot
from caseflow.runtime import local_table
from tests.support import assert_rows_equal, setting, to_sorted_tuples

EXPECTED_TIMESTAMPS = {
    "01.04.2023": datetime(2023, 4, 1),
    " 26.03.2023 02:30:00 ": datetime(2023, 3, 26, 2, 30),
    "5.6.2023 7:05": datetime(2023, 6, 5, 7, 5),
    "1/2/2023 12:00:01 AM": datetime(2023, 1, 2, 0, 0, 1),
    "12/31/2023 1:15 pm": datetime(2023, 12, 31, 13, 15),
    "03-04-2023 10:00:00.25": datetime(2023, 3, 4, 10, 0, 0, 250_000),
    "13-04-2023": datetime(2023, 4, 13),
    "04-13-2023": datetime(2023, 4, 13),
    "1 aPR 2023": datetime(2023, 4, 1),
    "September 9, 2261 23:59:59": datetime(2261, 9, 9, 23, 59, 59),
    "20240229T010203": datetime(2024, 2, 29, 1, 2, 3),
    "2023-04-01T00:30:00+02:00": datetime(2023, 3, 31, 22, 30),
    **dict.fromkeys(
        [
            "29.02.2023",
            "13.13.2023",
            "1 Foo 2023",
            "04.30.1677",
            "2023-04-01 24:00:00",
            "n/a",
            "",
            None,
        ]
    ),
}


def test_day_month_order_is_inferred_per_separator(spark):
    df = local_table(
        spark,
        [(text, text) for text in EXPECTED_TIMESTAMPS],
        "`a.b` string, text string",
    )
    with setting(spark, "spark.sql.session.timeZone", "Europe/Berlin"):
        detected = detect_date_formats(df, ["a.b"])
        assert {
            text: time
            for time, text in to_sorted_tuples(
                parse_date_columns(df, detected.patterns)
            )
        } == EXPECTED_TIMESTAMPS
    flagged_df = (
        detected.report(spark)
        .filter("n_ambiguous > 0 OR form = 'other'")
        .select("form", "n_values", "n_guessed")
    )
    resolved_rows = [
        ("M/d/yyyy h:mm:ss a", 1, 0),
        ("d.M.yyyy H:mm", 1, 0),
        ("dd.MM.yyyy", 1, 0),
    ]
    assert_rows_equal(
        flagged_df,
        [*resolved_rows, ("MM-dd-yyyy HH:mm:ss.SSSSSS", 1, 1), ("other", 7, 0)],
    )


def test_standardise_dates_converts_to_months_and_reports_ambiguity(spark, store):
    rows = [
        (1, "01.04.2023", "01.04.2023", "1 Apr 2023", "20230401", "1/4/2023", None),
        (2, "30.05.2023", "01.01.2023", None, "20230501", "2023-05-01", None),
    ]
    schema = "key int, sure string, unsure string, words string, code string, odd string, no string"
    cases = local_table(spark, rows, schema)
    assert_rows_equal(
        standardise_dates(cases, "key", store, COMMON_FORMATS),
        [
            ("sure", "dd.MM.yyyy", "month", 2, 1, 0, "2023-04", "2023-05"),
            ("unsure", "MM.dd.yyyy", "month", 2, 2, 2, "2023-01", "2023-01"),
            ("words", "d MMM yyyy", "month", 1, 0, 0, "2023-04", "2023-04"),
            ("code", "other", "numeric", 2, 0, 0, None, None),
            ("odd", "other", "category", 1, 0, 0, None, None),
            ("odd", "yyyy-MM-dd", "category", 1, 0, 0, "2023-05", "2023-05"),
        ],
    )
    assert to_sorted_tuples(store.read("cases"))[0] == (
        1,
        "2023-04",
        "2023-01",
        "2023-04",
        *rows[0][4:],
    )
    assert infer_kinds(cases, ["sure", "words"]) == {
        "sure": "category",
        "words": "category",
    }
    assert standardise_dates(cases.limit(0), "key", store).isEmpty()


@pytest.mark.parametrize(
    "settings", [{"discover_dates": True}, {"date_forms": ["dd.MM.yyyy"]}], ids=str
)
def test_analysis_and_saved_model_use_detected_or_configured_formats(
    spark, store, settings
):
    due = format_string("%02d.%02d.2023", col("id") % 28 + 1, col("id") % 5 + 1).alias(
        "due"
    )
    target = (when(col("id") % 5 == 0, 50).otherwise(0) + col("id") % 2).alias(
        "_target_1"
    )
    cases = spark.range(200).select("id", due, target)
    analysis = analyse_cases(cases, "id", AnalysisSpec({"y": Target(())}, **settings))
    assert analysis.matrix.names == tuple(
        f"due_oh_2023-0{month}" for month in range(1, 5)
    )
    analysis.scoring_model("y").save(store)
    scored_df = ScoringModel.load(store).score(
        local_table(spark, [("02.01.2023",), ("01.02.2023",)], "due string")
    )
    assert_rows_equal(
        scored_df.select(F.month("due"), "prediction"), [(1, 50.5), (2, 0.5)]
    )


def test_snapshot_stores_detected_timestamp_formats(spark, tmp_path):
    source_config = {
        "p_Table": "p",
        "t_Table": "t",
        "p_index_col": "key",
        "t_datetime_col": "time",
    }
    config = RunConfig.parse(
        json.dumps({"raw_data_config": source_config | {"t_datetime_discover": True}})
    )
    rows = [("a", text, "ask") for text in ("02.01.2023", "2 Feb 2023 10:30", "soon")]
    events = local_table(spark, rows, "key string, time string, activity string")
    snapshot = Snapshot(spark, str(tmp_path), config, date(2023, 4, 1))
    log = snapshot.build(bind_log(events.select("key"), events, config.spec))
    assert to_sorted_tuples(log.events.select("time")) == [
        (datetime(2023, 2, 1),),
        (datetime(2023, 2, 2, 10, 30),),
    ]
    formats_df = snapshot.store.read(TIME_FORMS).select("form", "n_values", "n_guessed")
    assert to_sorted_tuples(formats_df) == [
        ("MM.dd.yyyy", 1, 1),
        ("d MMM yyyy HH:mm", 1, 0),
        ("other", 1, 0),
    ]
    assert to_sorted_tuples(
        snapshot.store.read(INVALID_TIME_EVENTS_TABLE).select("time")
    ) == [("soon",)]


def test_format_candidates_reject_unsupported_patterns():
    with pytest.raises(ValueError, match="EEE"):
        DateFormatCandidates(dates=("EEE yyyy",), clocks=("",))
