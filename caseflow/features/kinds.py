"""Infer whether an attribute holds numbers, dates or categories, and cast it accordingly."""

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, count, count_if, inline, lit, struct
from pyspark.sql.types import (
    AtomicType,
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from caseflow.functions.columns import column, require_columns
from caseflow.functions.numbers import is_numeric_string, parse_number, snap_to_integer
from caseflow.functions.times import to_timestamp_ntz, month_of, parse_time
from caseflow.runtime import local_table

NUMERIC = "numeric"
MONTH = "month"
CATEGORY = "category"
KINDS = (NUMERIC, MONTH, CATEGORY)

# Label used for nulls. The literal string "None" in the data maps to the same label.
MISSING_LABEL = "None"

# Maps each string column to the Spark datetime patterns to accept in addition to the standard formats.
DateFormats = Mapping[str, Sequence[str]]

_TEMPORAL_TYPES = DateType | TimestampType | TimestampNTZType


@dataclass(frozen=True)
class KindProfile:
    """A column's inferred kind and the non-null value counts it was inferred from."""

    name: str
    kind: str
    n_values: int
    n_numbers: int
    n_times: int


def build_kind_report(
    df: DataFrame, names: Sequence[str], forms: DateFormats | None = None
) -> DataFrame:
    """Report each column's kind, inferred in a single pass over all values.

    Numeric and temporal columns are classified by data type. A string column is ``numeric`` if all its non-null
    values parse as numbers and ``month`` if all parse as timestamps. Otherwise, or if it has no non-null values,
    it is a ``category``.
    """
    return local_table(
        df.sparkSession,
        map(astuple, _profile_columns(df, names, forms or {})),
        "column_name string, kind string, n_values bigint, n_numbers bigint, n_times bigint",
    )


def infer_kinds(
    df: DataFrame,
    names: Sequence[str],
    known: Mapping[str, str] | None = None,
    forms: DateFormats | None = None,
) -> dict[str, str]:
    """Infer each column's kind as in ``build_kind_report``, preserving order. Kinds in ``known`` take precedence."""
    require_columns(df, names, "case table")
    known = known or {}
    schema_kinds = {name: _infer_kind(df.schema[name]) for name in names}
    text_cols = [name for name in get_text_columns(df, names) if name not in known]
    kinds = schema_kinds | {
        profile.name: profile.kind
        for profile in _profile_columns(df, text_cols, forms or {})
    }
    return {name: known.get(name, kind) for name, kind in kinds.items()}


def get_text_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Return the string-typed columns in ``names``."""
    require_columns(df, names, "case table")
    return [name for name in names if isinstance(df.schema[name].dataType, StringType)]


def parse_date_columns(df: DataFrame, forms: DateFormats) -> DataFrame:
    """Parse string columns with their per-column formats, so they are cast and encoded like any timestamp column."""
    return df.withColumns(
        {
            name: parse_time(column(name), forms[name])
            for name in get_text_columns(df, list(forms))
        }
    )


def cast_number(field: StructField) -> Column:
    """Cast a numeric attribute to double, snapping near-integer values. Missing or unparseable values become null."""
    value = column(field.name)
    is_text = isinstance(field.dataType, StringType)
    return snap_to_integer(parse_number(value) if is_text else value.cast("double"))


def cast_label(field: StructField, kind: str) -> Column:
    """Cast a month or category attribute to a non-null string label."""
    value = column(field.name)
    label = (
        month_of(to_timestamp_ntz(value, field.dataType))
        if kind == MONTH
        else value.cast("string")
    )
    return coalesce(label, lit(MISSING_LABEL))


def unpivot_attributes(df: DataFrame, key: str, kinds: Mapping[str, str]) -> DataFrame:
    """Cast and unpivot the attributes into rows of ``key``, ``column_name``, ``kind``, and ``number`` or ``label``."""

    def build_struct(name: str, kind: str) -> Column:
        field = df.schema[name]
        number = cast_number(field) if kind == NUMERIC else lit(None).cast("double")
        label = lit(None).cast("string") if kind == NUMERIC else cast_label(field, kind)
        return struct(
            lit(name).alias("column_name"),
            lit(kind).alias("kind"),
            number.alias("number"),
            label.alias("label"),
        )

    return df.select(
        column(key),
        inline(array(*(build_struct(name, kind) for name, kind in kinds.items()))),
    )


def _profile_columns(
    df: DataFrame, names: Sequence[str], forms: DateFormats
) -> list[KindProfile]:
    require_columns(df, names, "case table")
    fields = [df.schema[name] for name in names]
    counts = (
        df.agg(
            *(
                _count_parseable_values(field, forms.get(field.name, ()))
                for field in fields
            )
        ).first()
        if fields
        else []
    )
    return [
        KindProfile(field.name, _infer_kind(field, *field_counts), *field_counts)
        for field, field_counts in zip(fields, counts, strict=True)
    ]


def _count_parseable_values(field: StructField, forms: Sequence[str]) -> Column:
    """Return an array of a column's non-null, numeric and temporal value counts."""
    value = column(field.name)
    if isinstance(field.dataType, StringType):
        return array(
            count(value),
            count_if(is_numeric_string(value)),
            count(parse_time(value, forms)),
        )
    n_numbers = count(value) if isinstance(field.dataType, NumericType) else lit(0)
    n_times = count(value) if isinstance(field.dataType, _TEMPORAL_TYPES) else lit(0)
    return array(count(value), n_numbers, n_times)


def _infer_kind(
    field: StructField, n_values: int = 0, n_numbers: int = 0, n_times: int = 0
) -> str:
    if not isinstance(field.dataType, AtomicType):
        raise TypeError(
            f"the column {field.name!r} is nested and can't become a feature"
        )
    if isinstance(field.dataType, NumericType) or 0 < n_values == n_numbers:
        return NUMERIC
    if isinstance(field.dataType, _TEMPORAL_TYPES) or 0 < n_values == n_times:
        return MONTH
    return CATEGORY
