"""Tests that string timestamps are not parsed or scanned more often than needed."""

from dataclasses import replace
from datetime import datetime
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, format_string, lit

from caseflow import bind_log
from caseflow.functions.times import MIN_YEAR, MAX_YEAR, parse_time
from caseflow.operators.enrich import sequence_events
from caseflow.plans import snapshots
from caseflow.queries.invoices import CONFIG, LOG_SPEC, new_snapshot
from caseflow.runtime import local_table, materialize
from tests.support import as_if_huge, get_physical_plan, to_sorted_tuples


@pytest.mark.parametrize(
    ("form", "template"),
    [
        ("dd.MM.yyyy HH:mm:ss", "31.12.%04d 23:59:59"),
        ("yyyyMMdd'T'HHmmss", "%04d0101T000000"),
        ("M/d/yyyy'T'HH:mmXXX", "12/31/%04dT23:00-02:00"),
    ],
)
def test_parse_time_enforces_year_range_with_single_parse(spark, form, template):
    parsed_df = spark.range(10_000).select(
        "id", parse_time(format_string(template, "id"), [form])
    )
    assert [year for year, time in to_sorted_tuples(parsed_df) if time] == list(
        range(MIN_YEAR, MAX_YEAR + 1)
    )
    assert get_physical_plan(parsed_df).count("gettimestamp(") == 1


def test_year_check_falls_back_to_parser_when_regex_cannot_locate_year(spark):
    raw_df = local_table(
        spark,
        [("04202301",), ("04167701",), ("2023.05",), ("2262.05",), (None,)],
        "text string",
    )
    parsed_df = raw_df.select(parse_time(col("text"), ["MMyyyydd", "yyyy.MM[.dd]"]))
    assert to_sorted_tuples(parsed_df) == [
        (None,),
        (None,),
        (None,),
        (datetime(2023, 4, 1),),
        (datetime(2023, 5, 1),),
    ]


def test_hot_case_is_sliced_without_rescanning_raw_events(spark, monkeypatch):
    # The malformed timestamps are synthetic test data.
    rows = [
        (event_id, "A", f"{event_id % 28 + 1:02d}.04.2023") for event_id in range(100)
    ]
    rows += [
        rows[0],
        (None, "A", "13.05.2023"),
        (1, "A", None),
        (2, "A", ""),
        (3, "A", "13.04.1677"),
    ]
    rows += [
        (4, "B", "02.01.2023"),
        (4, "B", "31.02.2023"),
        (5, None, "02.01.2023"),
        (6, "Z", "02.01.2023"),
    ]
    raw_df = local_table(
        spark, rows, "event_id bigint, case_key string, event_time string"
    )
    events = materialize(raw_df.withColumn("activity", lit("ask")))
    config = replace(CONFIG, spec=replace(LOG_SPEC, discover_times=True))
    log = bind_log(
        local_table(spark, [("A",), ("A",), ("B",), (None,)], "case_key string"),
        events,
        config.spec,
    )
    snapshot = new_snapshot(spark, config)
    sequence_events_spy = Mock(wraps=sequence_events)
    monkeypatch.setattr(snapshots, "sequence_events", sequence_events_spy)
    with as_if_huge(spark, slice_rows=24):
        stored_events = to_sorted_tuples(snapshot.build(log).events)

    assert len(stored_events) == 103 and stored_events == to_sorted_tuples(
        sequence_events(log, has_hot=False)
    )
    invalid_times_df = snapshot.store.read(snapshots.INVALID_TIME_EVENTS_TABLE).select(
        "event_time"
    )
    assert to_sorted_tuples(invalid_times_df) == [
        (None,),
        ("",),
        ("13.04.1677",),
        ("31.02.2023",),
    ]
    _, hot_case_log = (call.args[0] for call in sequence_events_spy.call_args_list)
    assert set(hot_case_log.events.inputFiles()).isdisjoint(events.inputFiles())
