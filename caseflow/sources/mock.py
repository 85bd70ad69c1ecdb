"""Mock mode: generate a seeded event log from flat CSV files to test a run without the real source."""

import string
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    floor,
    lit,
    sequence,
    sort_array,
    substr,
    transform,
    when,
)

from caseflow.functions.columns import column
from caseflow.functions.draws import seeded_randint
from caseflow.functions.text import activity_label
from caseflow.functions.times import MIN_YEAR, MAX_YEAR, from_epoch_seconds
from caseflow.log import LogSpec, ProcessLog, bind_log
from caseflow.operators.ordering import add_row_number, add_random_row_number
from caseflow.operators.records import (
    attach_cases,
    build_cases_from_records,
    payload_aggregates,
)
from caseflow.runtime import materialize
from caseflow.sources.flat_csv import FIELDS, parse_lines

# A record's timestamp is derived in epoch seconds: add one of five shifts, subtract a fixed lookback and a
# further amount per unit of its offset, then scale the result down slightly.
_NUM_SHIFTS = 5
_SECONDS_PER_SHIFT = 10_000
_LOOKBACK_SECONDS = 30_000_000
_SECONDS_PER_OFFSET = 5_000
_EPOCH_SCALE_FACTOR = 10**-0.001

# An agent id is a weighted sum of random draws, each given as (number of outcomes, weight).
_AGENT_DRAWS = ((1000, 1), (15, 1), (2, 1000), (2, 1000))

# Alphabet and group lengths for record keys; alphabet and length for label text.
_KEY_CHARACTERS = string.ascii_letters + string.digits + "=-!?()+"
_KEY_GROUP_LENGTHS = (7, 4, 4, 4, 8)
_TEXT_CHARACTERS = string.ascii_lowercase + "-"
_TEXT_LENGTH = 40

_LINE_KEY_COLUMNS = ("file_name", "line_no")


@dataclass(frozen=True)
class Seeds:
    """Random seeds for the timestamp assignment order, the timestamps and the agent ids."""

    order: int = 0
    times: int = 80
    agents: int = 44


DEFAULT_SEEDS = Seeds()


def parse_valid_records(lines: DataFrame) -> DataFrame:
    """Parse lines and keep the valid records that have a key and the fields needed to derive a timestamp."""
    return parse_lines(lines).dropna(subset=["record_key", "base_time", "time_offset"])


def add_random_event_times(records: DataFrame, seed: int) -> DataFrame:
    """Spread records over time by adding a random ``shift`` and the resulting ``event_time``.

    The hour is derived from the base time, offset and shift; the minute and second are random. ``earliest_hour``
    is the hour with no shift applied. Timestamps outside the valid year range are null.
    """
    line_key = [col(name) for name in _LINE_KEY_COLUMNS]
    # Offsets have up to 18 digits, so the product can overflow 64 bits.
    lookback = (
        col("time_offset").cast("decimal(19,0)") * _SECONDS_PER_OFFSET
        + _LOOKBACK_SECONDS
    )
    unshifted = col("base_time").cast("long") - lookback
    shifted = unshifted + col("shift") * _SECONDS_PER_SHIFT
    return records.withColumn(
        "shift", seeded_randint(_NUM_SHIFTS, seed, "shift", *line_key).cast("int")
    ).withColumns(
        {
            "earliest_hour": from_epoch_seconds(_scale_and_floor_to_hour(unshifted)),
            "event_time": from_epoch_seconds(
                _scale_and_floor_to_hour(shifted)
                + seeded_randint(3600, seed, "clock", *line_key)
            ),
        }
    )


def add_random_agent_ids(records: DataFrame, seed: int) -> DataFrame:
    """Add a random ``agent_id`` from 0 to 3013; ids in the middle of the range are twice as likely."""
    line_key = [col(name) for name in _LINE_KEY_COLUMNS]
    draws = (
        seeded_randint(n_outcomes, seed, f"agent {index}", *line_key) * weight
        for index, (n_outcomes, weight) in enumerate(_AGENT_DRAWS)
    )
    return records.withColumn("agent_id", sum(draws))


def generate_mock_records(lines: DataFrame, seeds: Seeds = DEFAULT_SEEDS) -> DataFrame:
    """Convert CSV lines into events, each joined with the key and attributes of its case.

    The case key is the maximum record key per agent. A duplicate line can give two agents the same key, in which
    case their records form one case. The generated timestamps are sorted and assigned to the records in random
    order, and ``event_id`` numbers them chronologically.
    """
    randomized_df = add_random_agent_ids(
        add_random_event_times(parse_valid_records(lines), seeds.times), seeds.agents
    )
    activity = activity_label(col("label_text")).alias("activity")
    payload_columns = [
        "row_id",
        "record_key",
        activity,
        "some_int",
        "some_small_int",
        "agent_id",
        "event_time",
    ]
    records = materialize(randomized_df.select(*_LINE_KEY_COLUMNS, *payload_columns))

    event_times = add_row_number(
        records.select("event_time"), ["event_time"], "event_id"
    )
    events = add_random_row_number(
        records.drop("event_time"), _LINE_KEY_COLUMNS, seeds.order, "event_id"
    ).join(event_times, "event_id")
    n_agents = 1 + sum((n_outcomes - 1) * weight for n_outcomes, weight in _AGENT_DRAWS)
    case_keys = build_cases_from_records(records, "agent_id", "record_key", "case_key")
    case_attributes = (
        attach_cases(records, case_keys, "agent_id", n_agents)
        .groupBy("case_key")
        .agg(*payload_aggregates())
    )
    return materialize(
        attach_cases(
            events, case_keys.join(case_attributes, "case_key"), "agent_id", n_agents
        )
    )


def build_mock_log(records: DataFrame, spec: LogSpec) -> ProcessLog:
    """Split the output of ``generate_mock_records`` into cases and events with the configured column names."""
    events = records.select(
        col("case_key").alias(spec.case),
        col("event_time").alias(spec.time),
        col("activity").alias(spec.activity),
        *(col("event_id").alias(name) for name in spec.tiebreak),
        "some_int",
        "some_small_int",
    )
    return bind_log(
        events.groupBy(column(spec.case)).agg(*payload_aggregates()), events, spec
    )


def generate_seed_rows(ids: DataFrame, seed: int, base_time: float) -> DataFrame:
    """Generate one flat CSV row per ``id``, populating the fields that a mock log uses."""
    row_id = col("id")

    def random_string(alphabet: str, length: int, salt: str) -> Column:
        def random_char(position: Column) -> Column:
            char_index = seeded_randint(
                len(alphabet), seed, salt, row_id, position
            ).cast("int")
            return substr(lit(alphabet), char_index + 1, lit(1))

        return array_join(transform(sequence(lit(1), lit(length)), random_char), "")

    five_digit_fields = list(FIELDS)[7:23]
    sorted_values = sort_array(
        array(
            *(seeded_randint(100_000, seed, name, row_id) for name in five_digit_fields)
        )
    )
    key_groups = (
        random_string(_KEY_CHARACTERS, length, f"key {index}")
        for index, length in enumerate(_KEY_GROUP_LENGTHS)
    )
    field_exprs = {
        "row_id": row_id,
        "base_time": lit(base_time).cast("decimal(18,3)"),
        "record_key": concat_ws("-", *key_groups),
        "label_text": random_string(_TEXT_CHARACTERS, _TEXT_LENGTH, "label"),
        **{name: sorted_values[index] for index, name in enumerate(five_digit_fields)},
    }
    return ids.select(
        *(
            field_exprs.get(name, lit(None).cast(FIELDS[name])).alias(name)
            for name in FIELDS
        )
    )


def _scale_and_floor_to_hour(seconds: Column) -> Column:
    """Scale epoch seconds down and floor them to the hour; return null outside the valid year range."""
    scaled = seconds.cast("double") * _EPOCH_SCALE_FACTOR
    start, end = (
        (datetime(year, 1, 1) - datetime(1970, 1, 1)).total_seconds()
        for year in (MIN_YEAR, MAX_YEAR + 1)
    )
    return when((scaled >= start) & (scaled < end), floor(scaled / 3600) * 3600)
