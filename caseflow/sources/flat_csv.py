"""Parse the flat CSV input for mock mode, which has 58 positional fields per line.

Spark's CSV reader silently repairs malformed quoting and skips whitespace-only lines. Every line of these
files must be accounted for, so fields are split with regular expressions instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    explode,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

from caseflow.sources.store import TableStore

STATUS_OK = "ok"

# Field names and types, in file order. The three wide integers can overflow any numeric type, so they stay strings.
FIELDS = {
    "row_id": "bigint",
    "base_time": "double",
    "clock_1": "double",
    "clock_2": "double",
    "record_key": "string",
    "key_tail": "string",
    "label_text": "string",
    "five_digit_1": "bigint",
    "some_small_int": "bigint",
    "time_offset": "bigint",
    **{f"five_digit_{number}": "bigint" for number in range(4, 10)},
    "some_int": "bigint",
    **{f"five_digit_{number}": "bigint" for number in range(11, 17)},
    **{f"six_digit_{number}": "bigint" for number in range(1, 17)},
    **{f"wide_integer_{number}": "string" for number in range(1, 4)},
    **{f"word_{number}": "string" for number in range(1, 5)},
    **{f"checksum_{number}": "bigint" for number in range(1, 13)},
}

# Numeric formats that these fields must match for a line to be valid. Only ``row_id`` is required.
_INTEGER_PATTERN = r"-?\d{1,18}"
_FIELD_VALIDATION_PATTERNS = {
    "row_id": _INTEGER_PATTERN,
    "base_time": rf"({_INTEGER_PATTERN}(\.\d+)?)?",
    "some_small_int": f"({_INTEGER_PATTERN})?",
    "time_offset": f"({_INTEGER_PATTERN})?",
    "some_int": f"({_INTEGER_PATTERN})?",
}

# A quoted or unquoted field. Possessive quantifiers prevent a regex stack overflow on very long values.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_FIELD_LIST_PATTERN = rf"\A(?:(?:{_FIELD_PATTERN}),)*+\z"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines (headers already removed) into typed columns, skipping empty lines.

    ``status`` is ``bad_shape`` for malformed quoting or a wrong field count, ``bad_number`` for a missing
    row id or a field that fails validation, and ``ok`` otherwise. Fields are populated only for ``ok`` lines.
    Values are not trimmed, and empty fields become null.
    """
    line_text = col("line_text")
    # Exploding a single-element array stops downstream filters from re-evaluating the split for each field.
    split_df = lines.filter(line_text != "").withColumn(
        "fields", explode(array(_split_fields(line_text)))
    )
    fields = {
        name: get("fields", index)
        for index, name in enumerate(FIELDS)
        if name in _FIELD_VALIDATION_PATTERNS
    }

    status = when(~array_size("fields").eqNullSafe(len(FIELDS)), "bad_shape")
    for name, pattern in _FIELD_VALIDATION_PATTERNS.items():
        status = status.when(~fields[name].rlike(rf"\A{pattern}\z"), "bad_number")
    validated_df = split_df.withColumn("status", status.otherwise(STATUS_OK))

    masked_df = validated_df.withColumn(
        "fields", when(col("status") == STATUS_OK, col("fields"))
    )
    cast_exprs = (_cast_field_sql(index, name) for index, name in enumerate(FIELDS))
    return masked_df.selectExpr(
        "file_name", "line_no", "line_text", "status", *cast_exprs
    )


def import_lines(lines: DataFrame, store: TableStore) -> tuple[DataFrame, DataFrame]:
    """Write valid rows to ``records`` and invalid lines with their raw text to ``quarantine``; return both tables."""
    parsed_df = parse_lines(lines)
    is_valid = col("status") == STATUS_OK
    with store.update() as update:
        records = update.replace(
            "records", parsed_df.filter(is_valid).drop("line_text")
        )
        quarantine = update.replace(
            "quarantine", parsed_df.filter(~is_valid).drop(*FIELDS)
        )
    return records, quarantine


def _cast_field_sql(index: int, name: str) -> str:
    field = f"get(fields, {index})"
    value = (
        f"nullif({field}, '')"
        if FIELDS[name] == "string"
        else f"try_cast({field} AS {FIELDS[name]})"
    )
    return f"{value} AS {name}"


def _split_fields(line: Column) -> Column:
    """Split a line into an array of unquoted fields, or null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    terminated_line = concat(line, lit(","))
    parsed_fields = transform(
        regexp_extract_all(terminated_line, lit(f"({_FIELD_PATTERN}),")), unquote
    )
    return when(~line.contains('"'), split(line, ",")).when(
        terminated_line.rlike(_FIELD_LIST_PATTERN), parsed_fields
    )
