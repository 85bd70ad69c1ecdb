"""Column functions for parsing and normalizing numeric values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import log1p, when

SNAP_DISTANCE = 0.3

# Matches a plain decimal number. Spark's cast is too lenient: it also accepts "1d", "nan" and "inf".
_NUMBER_PATTERN = r"\A *[+-]?\d+(\.\d+)? *\z"


def is_numeric_string(text: Column) -> Column:
    """Return whether ``text`` is a plain decimal number, ignoring leading and trailing spaces."""
    return text.rlike(_NUMBER_PATTERN)


def parse_number(text: Column) -> Column:
    """Parse a plain decimal string to the nearest double, returning null for any other input."""
    return when(is_numeric_string(text), text.try_cast("double"))


def snap_to_integer(value: Column, distance: float = SNAP_DISTANCE) -> Column:
    """Truncate toward zero if the fractional part is below ``distance``: 2.2 becomes 2, but 2.9 is unchanged."""
    fraction = value % 1.0
    return when(F.abs(fraction) < distance, value - fraction).otherwise(value)


def finite_or_zero(value: Column) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return when(F.abs(value) < float("inf"), value).otherwise(0.0)


def int_log1p(value: Column) -> Column:
    """Return the integer part of ln(1 + value), used as a log-scale bucket for counts and durations."""
    return log1p(value).cast("int")
