"""Skew-resistant window functions that stay parallel when one group, or the whole table, is very large.

``Window.partitionBy(key)`` processes each group in a single task. Here, a hot (skewed) group is first
range-partitioned into slices along its sort order. Windows run per slice, and a small broadcast table of slice
metadata supplies the cross-slice values, such as the number of preceding rows or the previous slice's last
value. The rows are shuffled once, and the results match those of a plain window.
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    every,
    from_json,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    rand,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from caseflow.functions.columns import column, columns
from caseflow.functions.draws import seeded_hash
from caseflow.operators.skew import (
    HotGroups,
    detect_hot_groups,
    get_min_slice_rows,
    null_safe_join,
    sample_rows,
    sampling_rate,
    compute_task_count,
)
from caseflow.runtime import materialize

_SLICE = "_slice"
_SALT = "_salt"
_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class OrderedGroups:
    """Window column builder for a table grouped by keys and sorted ascending. With no keys, the table is one group.

    The methods build window expressions, and ``with_columns`` applies them::

        steps = OrderedGroups(events, ["case_key"], ["event_time", "event_id"])
        steps.with_columns({"step": steps.position(), "prev_ts": steps.previous("event_time")})

    The key and order columns are read up to three times, so the input must be deterministic and
    should be a plain scan; otherwise ``materialize`` it first. Pass ``has_hot=False`` when no group is
    very large to skip hot key detection and read the input only once.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        has_hot: bool = True,
    ) -> None:
        self._keys = list(keys)
        self._order = list(order)
        self._hot: HotGroups | None = None
        self._rows = self._slice_hot_groups(df) if has_hot else df
        self._per_slice: list[Column] = []
        self._carried: list[Column] = []
        partition_cols = [*self._keys, _SLICE] if self._hot else self._keys
        self._within = Window.partitionBy(*columns(partition_cols)).orderBy(
            *columns(self._order)
        )
        self._across = Window.partitionBy(*columns(self._keys)).orderBy(_SLICE)

    @property
    def is_sliced(self) -> bool:
        """Whether any group is large enough to be split into slices."""
        return bool(self._hot)

    def position(self) -> Column:
        """Return the 1-based row number within the group."""
        return row_number().over(self._within).cast("long") + self._in_earlier_slices(
            count("*")
        )

    def running_total(self, value: Column) -> Column:
        """Return the cumulative sum of a non-null ``value`` within the group, including the current row."""
        running_window = self._within.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(value).over(running_window) + self._in_earlier_slices(F.sum(value))

    def size(self) -> Column:
        """Return the number of rows in the group."""
        full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
        hot_group_size = self._carry(
            count("*"), lambda n: F.sum(n).over(self._across.rowsBetween(*full_frame))
        )
        return coalesce(
            hot_group_size, count("*").over(self._within.rowsBetween(*full_frame))
        )

    def previous(self, col_name: str) -> Column:
        """Return a column's value in the previous row (lag), or null for the group's first row."""
        _, last = self._edge_values(col_name)
        return self._neighbour(column(col_name), lag, last)

    def following(self, col_name: str) -> Column:
        """Return a column's value in the next row (lead), or null for the group's last row."""
        first, _ = self._edge_values(col_name)
        return self._neighbour(column(col_name), lead, first)

    def slice_number(self) -> Column:
        """Return the slice id, which increases with the sort order and covers a bounded number of a group's rows."""
        return col(_SLICE) if self._hot else lit(0)

    def spread(self, df: DataFrame, *keys: Column | str) -> DataFrame:
        """Repartition the input, or a DataFrame derived from it, by ``keys``; larger inputs get more partitions."""
        spark = df.sparkSession
        num_partitions = compute_task_count(
            spark, 0 if self._hot is None else self._hot.table_rows
        )
        is_large = num_partitions > spark.sparkContext.defaultParallelism
        return (
            df.repartition(num_partitions, *keys) if is_large else df.repartition(*keys)
        )

    def with_columns(
        self, window_cols: Mapping[str, Column], lookup: DataFrame | None = None
    ) -> DataFrame:
        """Add the window columns.

        If given, ``lookup`` must have one row per key and is inner-joined to the result. The join reuses
        the window shuffle, so it is equally well balanced.
        """
        if not self._hot:
            has_size_estimate = (
                self._keys and self._hot is not None and self._hot.table_rows
            )
            df = (
                self.spread(self._rows, *columns(self._keys))
                if has_size_estimate
                else self._rows
            )
            result = df.withColumns(dict(window_cols))
            return result if lookup is None else result.join(lookup, self._keys)

        partition_cols = [*self._keys, _SLICE]
        hot_df = self._rows.filter(self._is_hot)
        slice_stats = hot_df.groupBy(columns(partition_cols)).agg(
            count("*"), *self._per_slice
        )
        slice_meta = materialize(
            slice_stats.select(*columns(partition_cols), *self._carried)
        )
        # Repartition explicitly; if the input is already partitioned by key, a hot group would stay in one task.
        shuffled = self.spread(self._rows, *columns(partition_cols))
        result = null_safe_join(
            shuffled, broadcast(slice_meta), partition_cols, "left"
        ).withColumns(dict(window_cols))
        if lookup is not None:
            slices = broadcast(slice_meta.select(columns(partition_cols)))
            result = result.join(
                lookup.join(slices, self._keys, "left").fillna({_SLICE: 0}),
                partition_cols,
            )
        return result.drop(_SLICE, _SALT, *slice_meta.columns[len(partition_cols) :])

    def _slice_hot_groups(self, df: DataFrame) -> DataFrame:
        # One cached sample provides both the hot groups and their slice boundaries. Lost partitions are resampled.
        # The unique tag stops concurrent jobs from sharing, and then unpersisting, each other's cache.
        tagged_df = df.select(
            *columns(dict.fromkeys([*self._keys, *self._order])), lit(uuid.uuid4().hex)
        )
        sample = sample_rows(tagged_df).persist()
        try:
            self._hot = detect_hot_groups(sample, self._keys)
            self._is_hot = self._hot.hint & self._hot.holds_row()
            return self._cut_into_slices(df, sample) if self._hot else df
        finally:
            sample.unpersist()

    def _cut_into_slices(self, df: DataFrame, sample: DataFrame) -> DataFrame:
        boundaries = _compute_slice_boundaries(sample, self._hot, self._order)
        if any(lower == upper for lower, upper in pairwise(boundaries)):
            # Ties span entire slices. Break them with a random salt, materialized so it is stable across reads.
            salted_df = materialize(
                df.filter(self._is_hot).withColumn(_SALT, rand(seed=3))
            )
            df = salted_df.union(df.filter(~self._is_hot).withColumn(_SALT, lit(0.0)))
            self._order.append(_SALT)
            boundaries = _compute_slice_boundaries(
                sample_rows(salted_df), self._hot, self._order
            )
        return _assign_slice_ids(
            df,
            when(self._is_hot, _hot_group_sort_key(self._hot, self._order)),
            boundaries,
        )

    def _carry(
        self, slice_agg: Column, window_fn: Callable[[Column], Column]
    ) -> Column:
        """Register a slice metadata column that applies ``window_fn`` across the per-slice ``slice_agg`` values.

        The returned column is null for groups that aren't hot.
        """
        if not self._hot:
            return lit(None)
        name = f"_carried_{len(self._carried)}"
        self._per_slice.append(slice_agg.alias(name))
        self._carried.append(window_fn(col(name)).alias(name))
        return col(name)

    def _in_earlier_slices(self, slice_agg: Column) -> Column:
        preceding_window = self._across.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(
            self._carry(slice_agg, lambda total: F.sum(total).over(preceding_window)),
            lit(0),
        )

    def _edge_values(self, col_name: str) -> tuple[Column, Column]:
        """Return aggregates for a column's value in the first and last row of a slice."""
        value = column(col_name)
        sort_key = struct(*columns(self._order))
        if col_name == self._order[0]:
            # Plain min/max avoid the sort that aggregating over a struct requires. Nulls sort first.
            return when(every(value.isNotNull()), F.min(value)), F.max(value)
        return min_by(value, sort_key), max_by(value, sort_key)

    def _neighbour(
        self, value: Column, shift_fn: Callable[..., Column], edge_agg: Column
    ) -> Column:
        """Lag or lead ``value`` by one row, using the adjacent slice's ``edge_agg`` at a slice boundary."""
        in_slice = shift_fn(value).over(self._within)
        if not self._hot:
            return in_slice
        from_adjacent_slice = self._carry(
            edge_agg, lambda edge_value: shift_fn(edge_value).over(self._across)
        )
        return when(shift_fn(lit(True)).over(self._within), in_slice).otherwise(
            from_adjacent_slice
        )


def add_row_number(
    df: DataFrame, order: Sequence[str], output_col: str = "position"
) -> DataFrame:
    """Add a consecutive, 1-based row number over the whole table, in ascending ``order``."""
    ordered = OrderedGroups(df, [], order)
    return ordered.with_columns({output_col: ordered.position()})


def number_duplicates(
    df: DataFrame, id_cols: Sequence[str], output_col: str = "copy_no"
) -> DataFrame:
    """Add a 1-based number that distinguishes duplicate rows with the same ``id_cols``."""
    groups = OrderedGroups(df, id_cols, id_cols)
    return groups.with_columns({output_col: groups.position()})


def add_random_row_number(
    df: DataFrame, id_cols: Sequence[str], seed: int, output_col: str = "position"
) -> DataFrame:
    """Add a 1-based row number in a random order determined only by ``seed`` and the unique key ``id_cols``."""
    hashed_df = df.withColumn("_ticket", seeded_hash(seed, "order", *columns(id_cols)))
    return add_row_number(hashed_df, ["_ticket", *id_cols], output_col).drop("_ticket")


def _hot_group_sort_key(hot_groups: HotGroups, order: Sequence[str]) -> Column:
    """Build a struct that sorts rows across all hot groups, by group id and then by ``order``."""
    fields = [hot_groups.group_id, *columns(order)]
    return struct(*(field.alias(f"f{index}") for index, field in enumerate(fields)))


def _compute_slice_boundaries(
    sample: DataFrame, hot_groups: HotGroups, order: Sequence[str]
) -> list[dict]:
    """Return the sort keys at which slices start, after downsampling to at most about a million keys."""
    rate = sampling_rate(hot_groups.slice_rows)
    stride = round(rate * hot_groups.slice_rows)
    fraction = rate / sampling_rate(get_min_slice_rows(sample))
    sort_keys = (
        sample.filter(hot_groups.holds_row())
        .select(_hot_group_sort_key(hot_groups, order).alias("point"))
        .sample(fraction, seed=2)
    )
    boundaries = F.filter(
        sort_array(collect_list("point")), lambda _, index: (index + 1) % stride == 0
    )
    return json.loads(
        sort_keys.agg(to_json(boundaries, _JSON_TIMESTAMP_OPTIONS)).first()[0]
    )


def _assign_slice_ids(
    df: DataFrame, sort_key: Column, boundaries: list[dict]
) -> DataFrame:
    """Set each row's slice id to the number of boundaries at or below its sort key, or 0 if the key is null.

    Uses a binary search with one projection per bit of the slice id, so that it runs in generated code.
    """
    df = df.withColumns({"_point": sort_key, _SLICE: lit(0)})
    array_type = ArrayType(df.schema["_point"].dataType)
    for bit in reversed(range(max(len(boundaries).bit_length(), 1))):
        pivots = from_json(
            lit(json.dumps(boundaries[2**bit - 1 :: 2 ** (bit + 1)])),
            array_type,
            _JSON_TIMESTAMP_OPTIONS,
        )
        bit_value = when(get(pivots, _SLICE) <= col("_point"), 1).otherwise(0)
        df = df.withColumn(_SLICE, col(_SLICE) * 2 + bit_value)
    return df.drop("_point")
