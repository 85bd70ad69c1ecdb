"""Hot key detection and skew-aware joins.

A *slice* is the target number of rows per task: ``spark.caseflow.minSliceRows``, increased if the
table would otherwise have more than ``MAX_SLICES`` slices. A group is *hot* if it spans at least two
slices. Any hot group data that is collected or broadcast is therefore bounded by roughly ``MAX_SLICES``
rows, regardless of table size.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    desc,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import IntegerType, LongType, StringType

from caseflow.functions.columns import column, columns
from caseflow.runtime import materialize

MIN_SLICE_ROWS_SETTING = "spark.caseflow.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 16_384
MAX_SLICES = 32_768

# Approximate maximum rows per task when sorting a large table, even if the session has few shuffle partitions.
TASK_ROWS_SETTING = "spark.caseflow.taskRows"
DEFAULT_TASK_ROWS = 400_000

_SAMPLES_PER_SLICE = 32

# Maximum number of 64-bit words in the Bloom filter, which bounds its broadcast size.
_FILTER_WORDS = 2**18


@dataclass(frozen=True)
class HotGroups:
    """The hot groups of a table. They are estimated from a sample and affect only the query plan, never the result.

    Attributes:
        group_id: An expression that hashes a row's key columns.
        ids: The ``group_id`` values of the hot groups.
        slice_rows: The number of rows per slice for this table.
        hint: A predicate on the first key column that all hot rows satisfy, for Parquet predicate pushdown.
        table_rows: The estimated row count of the table; 0 if it has fewer than two slices.
    """

    group_id: Column
    ids: tuple[int, ...]
    slice_rows: int
    hint: Column
    table_rows: float = 0

    def __bool__(self) -> bool:
        return bool(self.ids)

    def holds_row(self) -> Column:
        """Return a predicate that is true for rows in a hot group."""
        return self.group_id.isin(*self.ids)


def sampling_rate(slice_rows: int) -> float:
    """Return the sampling fraction needed to estimate row counts to a resolution of ``slice_rows``."""
    return min(1.0, _SAMPLES_PER_SLICE / slice_rows)


def get_min_slice_rows(df: DataFrame) -> int:
    """Return the minimum slice size configured for the DataFrame's session."""
    return int(
        df.sparkSession.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
    )


def compute_task_count(spark: SparkSession, n_rows: float) -> int:
    """Return the number of tasks needed for ``n_rows`` rows, rounded up to a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    task_rows = spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS))
    return cores * max(math.ceil(n_rows / int(task_rows) / cores), 1)


def sample_rows(df: DataFrame) -> DataFrame:
    """Sample rows at the rate required for the minimum slice size."""
    return df.sample(sampling_rate(get_min_slice_rows(df)), seed=1)


def find_hot_groups(df: DataFrame, keys: Sequence[str]) -> HotGroups:
    """Find hot groups by sampling the key columns once. Without keys, the whole table counts as one hot group."""
    return detect_hot_groups(sample_rows(df.select(columns(keys))), keys)


def detect_hot_groups(sample_df: DataFrame, keys: Sequence[str]) -> HotGroups:
    """Detect a table's hot groups from a sample produced by ``sample_rows``."""
    min_rows = get_min_slice_rows(sample_df)
    # Cast the keys so they hash the same in another table that stores them with a different type.
    schema = sample_df.schema.toNullable()
    group_id = xxhash64(
        lit(0), *(column(key).try_cast(schema[key].dataType) for key in keys)
    )
    can_push_down = keys and schema[keys[0]].dataType in (
        StringType(),
        IntegerType(),
        LongType(),
    )
    first_key = column(keys[0]) if can_push_down else lit(0)
    min_hot_slices = 2 if keys else 0
    largest_groups = (
        sample_df.select(group_id.alias("id"), first_key.alias("value"))
        .groupingSets([["id", "value"], []], "id", "value")
        .agg((count("*") / sampling_rate(min_rows)).alias("n_rows"))
        .filter(col("n_rows") >= min_hot_slices * min_rows)
        .orderBy(desc("n_rows"))
        .take(MAX_SLICES)
    )
    # The grand total row (null id) has the highest count, so it sorts first.
    table_rows = largest_groups[0].n_rows if largest_groups else 0
    slice_rows = max(min_rows, math.ceil(table_rows / MAX_SLICES))
    hot_groups = [
        row
        for row in largest_groups
        if row.id is not None and row.n_rows >= min_hot_slices * slice_rows
    ]
    pushdown_filter = first_key.isNull() | first_key.isin(
        *{row.value for row in hot_groups} - {None}
    )
    return HotGroups(
        group_id,
        tuple(row.id for row in hot_groups),
        slice_rows,
        pushdown_filter,
        table_rows,
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
    lookup_rows: int | None = None,
    has_hot: bool = True,
) -> DataFrame:
    """Join skewed ``rows`` with a ``lookup`` of any size that has at most one row per key.

    Hot keys use a broadcast join against their few lookup rows to avoid a shuffle. The remaining keys
    are not skewed and use a regular join.

    Args:
        rows: The skewed side of the join.
        lookup: The lookup table.
        keys: The join key columns.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        match_nulls: Use null-safe equality for the join keys.
        lookup_rows: A guaranteed upper bound on the lookup's row count. Up to ``MAX_SLICES``, it is broadcast in full.
        has_hot: Set to False if ``rows`` is known to have no hot keys, which skips the detection pass.
    """

    def join(left: DataFrame, right: DataFrame) -> DataFrame:
        return (
            null_safe_join(left, right, keys, how)
            if match_nulls
            else left.join(right, list(keys), how)
        )

    if lookup_rows is not None and lookup_rows <= MAX_SLICES:
        return join(rows, broadcast(lookup))
    hot_groups = find_hot_groups(rows, keys) if has_hot else None
    if not hot_groups:
        return join(rows, lookup)
    is_hot = hot_groups.holds_row()
    return join(rows.filter(~is_hot), lookup).union(
        join(rows.filter(is_hot), broadcast(lookup.filter(is_hot)))
    )


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches for ``keys``, without shuffling ``rows``.

    Rows with equal keys go to the same output, and matching is null-safe. The Bloom filter has a fixed size, so more
    keys only increase the false positive rate.
    """
    schema = rows.schema.toNullable()
    key_hash = xxhash64(
        lit(1), *(column(name).try_cast(schema[name].dataType) for name in keys.columns)
    )
    word_index = pmod(shiftright(key_hash, 18), lit(_FILTER_WORDS))
    bit_offsets = (
        pmod(shiftright(key_hash, shift), lit(64)).cast("int") for shift in (0, 6, 12)
    )
    bit1, bit2, bit3 = (
        call_function("shiftleft", lit(1).cast("long"), offset)
        for offset in bit_offsets
    )
    key_mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_df = materialize(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(key_mask).alias("_mask"))
    )
    probed_df = rows.join(broadcast(bloom_df), word_index == col("_word"), "left")
    may_match = coalesce("_mask", lit(0)).bitwiseAND(key_mask) == key_mask
    return probed_df.filter(may_match).drop(*bloom_df.columns), probed_df.filter(
        ~may_match
    ).drop(*bloom_df.columns)


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the given columns using null-safe equality."""
    aliases = {name: f"_right_{index}" for index, name in enumerate(on)}
    join_conditions = [
        column(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )
