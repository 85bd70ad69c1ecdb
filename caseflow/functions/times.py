"""Column functions for parsing and truncating wall-clock timestamps and computing durations.

All timestamps are ``timestamp_ntz``. Spark's ``date_trunc``, ``date_format`` and ``timestamp_diff``
convert such values through the session time zone, where daylight saving time can shift them, so these
functions use interval arithmetic instead.
"""

import re
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    expr,
    lit,
    replace,
    substr,
    trim,
    try_to_timestamp,
    unix_micros,
    when,
    year,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

BUCKET_SECONDS = 1500

# Inclusive range of valid years for event timestamps.
MIN_YEAR = 1678
MAX_YEAR = 2261
_VALID_YEAR_PATTERN = r"(?:167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01])"

# Default formats: yyyy-MM-dd, yyyy/MM/dd or MM/dd/yyyy, with optional time of day and fractional seconds.
_DATE_PATTERN = r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d/\d\d/\d{4}"
_TIME_OF_DAY_PATTERN = r"[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
_TIMESTAMP_PATTERN = rf"\A({_DATE_PATTERN})({_TIME_OF_DAY_PATTERN})?\z"

# Regex for each supported field of a Spark datetime pattern.
_FIELD_PATTERNS = {
    "yyyy": r"\d{4}",
    "M": r"\d\d?",
    "MM": r"\d\d",
    "MMM": "[A-Za-z]{3}",
    "MMMM": "[A-Za-z]{3,9}",
    "d": r"\d\d?",
    "dd": r"\d\d",
    "H": r"(?:[01]?\d|2[0-3])",
    "HH": r"(?:[01]\d|2[0-3])",
    "h": "(?:0?[1-9]|1[0-2])",
    "hh": "(?:0[1-9]|1[0-2])",
    "mm": r"[0-5]\d",
    "ss": r"[0-5]\d",
    **{"S" * digits: rf"\d{{1,{digits}}}" for digits in range(1, 10)},
    "a": "[AaPp][Mm]",
    "XXX": r"(?:[Zz]|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))",
}

_YEAR_ONE = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_time(text: Column, forms: Sequence[str] = ()) -> Column:
    """Parse timestamp strings whose format varies by row, returning null for invalid values.

    ``forms`` lists additional Spark datetime patterns to try before the default formats. Missing time fields default
    to 0, and values with a time zone or offset are converted to UTC.
    """
    text = trim(text)
    reordered = concat(
        text.substr(7, 4), lit("/"), text.substr(1, 5), substr(text, lit(11))
    )
    year_first = when(text.substr(3, 1) == "/", reordered).otherwise(text)
    is_valid = text.rlike(_TIMESTAMP_PATTERN) & year_first.substr(1, 4).between(
        str(MIN_YEAR), str(MAX_YEAR)
    )
    default_parsed = when(
        is_valid, replace(year_first, lit("/"), lit("-")).try_cast("timestamp_ntz")
    )
    return coalesce(*(_parse_with_format(text, form) for form in forms), default_parsed)


def shape_of(form: str, fields: Mapping[str, str] = _FIELD_PATTERNS) -> str | None:
    """Convert a Spark datetime pattern to a regex, or return None if it has unsupported or optional parts."""
    regex_parts = []
    for token in (
        match[0]
        for match in re.finditer(r"'[^']+'(?!')|([A-Za-z])\1*|.", form, re.DOTALL)
    ):
        is_literal = not (token.isalpha() or token in "'[]")
        regex_parts.append(
            re.escape(token.strip("'")) if is_literal else fields.get(token)
        )
    return None if None in regex_parts else "".join(regex_parts)


def time_parse_status(text: Column, parsed: Column) -> Column:
    """Return the status of a ``parse_time`` result: ``ok``, ``missing`` (null or blank input) or ``invalid``."""
    return (
        when(parsed.isNotNull(), "ok")
        .when(trim(text) != "", "invalid")
        .otherwise("missing")
    )


def to_timestamp_ntz(
    value: Column, data_type: DataType, forms: Sequence[str] = ()
) -> Column:
    """Bring text, dates and zoned timestamps to ``timestamp_ntz``; instants are read in UTC."""
    if isinstance(data_type, StringType):
        return parse_time(value, forms)
    if isinstance(data_type, TimestampType):
        return expr(_EPOCH) + unix_micros(value) * expr("INTERVAL 1 MICROSECOND")
    if isinstance(data_type, TimestampNTZType | DateType):
        return value.cast("timestamp_ntz")
    raise TypeError(f"{data_type.simpleString()} values are not times")


def timestamp_ntz_literal(value: date) -> Column:
    """Create a literal from a date or naive datetime, independent of the system and session time zones."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert integer seconds since the Unix epoch to ``timestamp_ntz``."""
    return expr(_EPOCH) + seconds.cast("interval second")


def whole_second(time: Column) -> Column:
    """Truncate a timestamp to the second, always rounding down."""
    origin = expr(_YEAR_ONE)
    return origin + (time - origin).cast("long").cast("interval second")


def month_of(time: Column) -> Column:
    """Format a timestamp or date as ``yyyy-MM``."""
    return time.cast("date").cast("string").substr(1, 7)


def bucketed_duration(
    start: Column, end: Column, bucket_seconds: int = BUCKET_SECONDS
) -> Column:
    """Return the elapsed seconds, floored to a multiple of ``bucket_seconds``. Requires ``start <= end``."""
    seconds = (end - start).cast("long")
    return call_function("div", seconds, lit(bucket_seconds)) * bucket_seconds


def _parse_with_format(text: Column, form: str) -> Column:
    valid_year_regex = _build_valid_year_pattern(form)
    regex = valid_year_regex or shape_of(form)
    # Pre-check with a regex: a failed parse throws an exception internally, which is much slower.
    matches_format = text.rlike(rf"\A{regex}\z") if regex else lit(True)
    if not re.search("[XxZOVz]", re.sub("'[^']*'", "", form)):
        # try_to_timestamp only returns zone-aware timestamps. Append a UTC offset to bypass the session time zone.
        text = concat(text, lit("|Z"))
        form = f"{form}|X"
    instant = try_to_timestamp(text, lit(form))
    if valid_year_regex:
        return when(matches_format, to_timestamp_ntz(instant, TimestampType()))
    local_year = year(
        F.to_timestamp_ntz(when(instant.isNotNull(), text), lit(form)).cast("date")
    )
    validated = when(
        local_year.between(MIN_YEAR, MAX_YEAR),
        to_timestamp_ntz(instant, TimestampType()),
    )
    return when(matches_format, validated)


def _build_valid_year_pattern(form: str) -> str | None:
    """Build a regex for ``form`` that only matches valid years, avoiding two extra parses to check the year.

    Returns None unless the year is adjacent to a separator or to either end of the string, since otherwise only the
    parser can determine which digits belong to it.
    """
    is_delimited = re.search(r"\byyyy|yyyy\b", re.sub("'[^']*'", "_", form))
    return (
        shape_of(form, _FIELD_PATTERNS | {"yyyy": _VALID_YEAR_PATTERN})
        if is_delimited
        else None
    )
