"""Date format detection for string columns that have no configured formats.

A single pass counts values by date string and time format, so each distinct date is parsed only once.
A numeric date that ends with the year can be *ambiguous*: valid both day-first and month-first. Its field order is
inferred from the column's unambiguous dates with the same separator. If there are none, or they conflict, it is
*guessed* to be month-first. The result is a list of Spark datetime patterns that can replace configured ones.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    isnull,
    length,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    substr,
    trim,
    try_to_timestamp,
    when,
)
from pyspark.sql.types import TimestampType

from caseflow.functions.columns import columns, require_columns
from caseflow.functions.times import (
    MIN_YEAR,
    MAX_YEAR,
    to_timestamp_ntz,
    month_of,
    shape_of,
)
from caseflow.runtime import local_table

# Format label for values that aren't dates.
OTHER_FORMAT = "other"

_MONTH_THEN_DAY = re.compile(r"\A(M{1,2})(\W)(d{1,2})")


@dataclass(frozen=True)
class DateFormatCandidates:
    """Candidate formats: any date pattern in ``dates`` followed by any time pattern in ``clocks``.

    Both hold Spark datetime patterns. A pattern that starts with a numeric month also covers its day-first variant.
    """

    dates: tuple[str, ...]
    clocks: tuple[str, ...]

    def __post_init__(self) -> None:
        if unsupported := [
            fmt for fmt in (*self.dates, *self.clocks) if shape_of(fmt) is None
        ]:
            raise ValueError(
                f"the patterns {unsupported} have parts that can't be told by their shape"
            )


# The standard formats, plus the most common others with fixed-width or named fields.
COMMON_FORMATS = DateFormatCandidates(
    dates=("yyyy-MM-dd", "yyyy/MM/dd", "MM/dd/yyyy", "MM.dd.yyyy", "d MMM yyyy"),
    clocks=("", " HH:mm:ss", "'T'HH:mm:ss", " HH:mm:ss.SSSSSS", "'T'HH:mm:ss.SSSSSS"),
)

# Adds unpadded and compact dates, English month names, shorter time formats, 12-hour times and UTC offsets.
ALL_FORMATS = DateFormatCandidates(
    dates=(
        *COMMON_FORMATS.dates,
        *(
            "MM-dd-yyyy",
            "M/d/yyyy",
            "M.d.yyyy",
            "M-d-yyyy",
            "yyyy.MM.dd",
            "yyyy-M-d",
            "yyyy/M/d",
            "yyyyMMdd",
        ),
        *(
            "d MMMM yyyy",
            "d-MMM-yyyy",
            "MMMM d, yyyy",
            "MMM d, yyyy",
            "MMMM d yyyy",
            "MMM d yyyy",
        ),
    ),
    clocks=(
        *COMMON_FORMATS.clocks,
        *(
            " HH:mm",
            "'T'HH:mm",
            " H:mm",
            " H:mm:ss",
            " h:mm a",
            " h:mm:ss a",
            "'T'HHmmss",
        ),
        *(
            "'T'HH:mm:ssXXX",
            " HH:mm:ssXXX",
            "'T'HH:mm:ss.SSSSSSXXX",
            " HH:mm:ss.SSSSSSXXX",
        ),
    ),
)


class _ParseRule(NamedTuple):
    """The format and statistics for a group of values in a column that parse the same way.

    ``is_exception`` marks values that contradict the column's day/month order.
    """

    column_name: str
    date: str
    clock: str
    is_exception: bool
    n_values: int
    n_ambiguous: int = 0
    n_guessed: int = 0
    first_month: str | None = None
    last_month: str | None = None


@dataclass(frozen=True)
class DetectedDateFormats:
    """The result of date format detection on a set of columns."""

    readings: tuple[_ParseRule, ...]

    @property
    def patterns(self) -> dict[str, tuple[str, ...]]:
        """The detected patterns for each column that contains dates, in the order they must be tried."""
        counts = defaultdict(Counter)
        for rule in self.readings:
            if rule.date != OTHER_FORMAT:
                counts[rule.column_name][
                    rule.is_exception, rule.date + rule.clock
                ] += rule.n_values
        return {
            name: tuple(
                fmt
                for _, fmt in sorted(
                    freqs, key=lambda key, freqs=freqs: (key[0], -freqs[key], key[1])
                )
            )
            for name, freqs in counts.items()
        }

    def report(self, spark: SparkSession, with_clocks: bool = True) -> DataFrame:
        """Report the total, ambiguous and guessed value counts and the month range per column and format (``form``)."""
        groups = defaultdict(list)
        for rule in self.readings:
            groups[rule.column_name, rule.date + rule.clock * with_clocks].append(rule)
        rows = []
        for key, rules in groups.items():
            *_, n_values, n_ambiguous, n_guessed, first_months, last_months = zip(
                *rules, strict=True
            )
            month_range = (
                (None, None)
                if key[1] == OTHER_FORMAT
                else (min(first_months), max(last_months))
            )
            rows.append(
                (*key, sum(n_values), sum(n_ambiguous), sum(n_guessed), *month_range)
            )
        return local_table(
            spark,
            rows,
            "column_name string, form string, n_values bigint, n_ambiguous bigint, n_guessed bigint, "
            "first_month string, last_month string",
        )


def detect_date_formats(
    df: DataFrame, col_names: Sequence[str], formats: DateFormatCandidates = ALL_FORMATS
) -> DetectedDateFormats:
    """Detect the date formats of string columns from all their non-null values, ignoring surrounding spaces."""
    require_columns(df, col_names, "table")
    match_counts = (
        _count_format_matches(df, col_names, formats).collect() if col_names else []
    )
    day_first_flags = defaultdict(set)
    for row in match_counts:
        if (row.as_written is None) != (row.swapped is None):
            day_first_flags[row.number, _get_separator(row.pattern)].add(
                row.as_written is None
            )

    rules = []
    for col_index, pattern, time_format, n_values, as_written, swapped in match_counts:
        if not as_written and not swapped:
            rules.append(
                _ParseRule(col_names[col_index], OTHER_FORMAT, "", False, n_values)
            )
            continue
        flags = day_first_flags[col_index, _get_separator(pattern)]
        is_ambiguous = bool(as_written and swapped)
        is_day_first = flags == {True} if is_ambiguous else not as_written
        date_format, months = (
            (_to_day_first(pattern), swapped) if is_day_first else (pattern, as_written)
        )
        counts = (
            n_values,
            n_values * is_ambiguous,
            n_values * (is_ambiguous and len(flags) != 1),
        )
        rules.append(
            _ParseRule(
                col_names[col_index],
                date_format,
                time_format,
                is_day_first and len(flags) > 1,
                *counts,
                *months,
            )
        )
    return DetectedDateFormats(tuple(rules))


def _count_format_matches(
    df: DataFrame, col_names: Sequence[str], formats: DateFormatCandidates
) -> DataFrame:
    """Count values by column, date pattern, time pattern and whether they parse as written and with day/month swapped.

    Returns at most four rows per column and pattern pair, each with the first and last month under both orders.
    """
    date_regex, time_regex = (
        "|".join(map(shape_of, patterns))
        for patterns in (formats.dates, formats.clocks)
    )
    values_df = df.select(
        posexplode(array(*map(trim, columns(col_names)))).alias("number", "text")
    ).dropna()
    dates_df = values_df.withColumn(
        "date", regexp_extract("text", rf"\A({date_regex})(?:{time_regex})\z", 1)
    )
    time_format = when(
        col("date") != "",
        _first_matching_format(substr("text", length("date") + 1), formats.clocks),
    )
    distinct_dates = dates_df.groupBy(
        "number", "date", time_format.alias("clock")
    ).count()

    matched_df = distinct_dates.withColumn(
        "pattern", _first_matching_format(col("date"), formats.dates)
    )
    day_first_pattern = nullif(
        regexp_replace("pattern", _MONTH_THEN_DAY.pattern, "$3$2$1"), col("pattern")
    )
    month_cols = {
        "as_written": _parse_month(col("pattern")),
        "swapped": _parse_month(day_first_pattern),
    }
    bounds = (
        when(count(name) > 0, array(F.min(name), F.max(name))).alias(name)
        for name in month_cols
    )
    grouped = matched_df.withColumns(month_cols).groupBy(
        "number", "pattern", "clock", *map(isnull, month_cols)
    )
    counts_df = grouped.agg(F.sum("count").alias("n_values"), *bounds)
    return counts_df.select("number", "pattern", "clock", "n_values", *month_cols)


def _first_matching_format(text: Column, formats: Sequence[str]) -> Column:
    return coalesce(
        *(when(text.rlike(rf"\A{shape_of(fmt)}\z"), fmt) for fmt in formats)
    )


def _parse_month(pattern: Column) -> Column:
    """Return the month of the ``date`` column, or null if the date is invalid or its year is out of range.

    The date is parsed as UTC so that the session time zone doesn't affect the result.
    """
    timestamp = try_to_timestamp(concat("date", lit("|Z")), concat(pattern, lit("|X")))
    month = month_of(to_timestamp_ntz(timestamp, TimestampType()))
    return when(month.substr(1, 4).between(str(MIN_YEAR), str(MAX_YEAR)), month)


def _get_separator(pattern: str) -> str | None:
    match = _MONTH_THEN_DAY.match(pattern)
    return match and match[2]


def _to_day_first(pattern: str) -> str:
    return _MONTH_THEN_DAY.sub(r"\3\2\1", pattern)
