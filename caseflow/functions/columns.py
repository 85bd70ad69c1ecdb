"""Helpers for column names that come from users or from data."""

from collections.abc import Iterable, Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, split


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so it can safely contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a top-level column by its exact name."""
    return col(quoted(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Reference multiple top-level columns by their exact names."""
    return [column(name) for name in names]


def require_columns(df: DataFrame, names: Iterable[str], table_name: str) -> None:
    """Raise a ``ValueError`` naming the table if any required column is missing."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(
            f"the {table_name} lacks the columns {missing}; it has {df.columns}"
        )


def reject_columns(df: DataFrame, names: Iterable[str], table_name: str) -> None:
    """Raise a ``ValueError`` if a derived column in ``names`` would overwrite an existing one (case-insensitive)."""
    reserved = {name.lower() for name in names}
    conflicts = [name for name in df.columns if name.lower() in reserved]
    if conflicts:
        raise ValueError(
            f"the {table_name} has the columns {conflicts}, whose names are reserved; rename them"
        )


def order_columns(df: DataFrame, leading_cols: Sequence[str]) -> DataFrame:
    """Select ``leading_cols`` first, followed by the remaining columns sorted by name."""
    return df.select(
        columns([*leading_cols, *sorted(set(df.columns) - set(leading_cols))])
    )


def array_literal(values: Iterable[float], element_type: str) -> Column:
    """Build a constant array, sent to the JVM as one string because ``lit`` makes a call per element."""
    serialized = ",".join(map(str, values))
    return (split(lit(serialized), ",") if serialized else array()).cast(
        f"array<{element_type}>"
    )


def make_unique_names(names: Iterable[str]) -> list[str]:
    """Make column names unique by appending ``#2``, ``#3`` and so on to case-insensitive duplicates."""
    used_names: dict[str, str] = {}
    for name in names:
        candidates = chain([name], (f"{name}#{suffix}" for suffix in count(2)))
        unique_name = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names[unique_name.lower()] = unique_name
    return list(used_names.values())
