"""A k-d tree over weighted points with leaves balanced by bytes, built level by level using only SQL functions.

Each point has integer ``coordinates`` below ``GRID_SIZE``, a 64-bit tiebreaker ``tie``, and a ``size``.
All nodes of a level are processed in the same passes: one finds their widest dimensions, and a few histogram passes
find their exact weighted medians. Points are never sorted or shuffled, and each pass collects only one row per node.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    min_by,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    struct,
)

from caseflow.functions.columns import array_literal

#: A point's sort key along a dimension is its coordinate, followed by this many bits of its tiebreaker.
TIEBREAK_BITS = 32
GRID_SIZE = 1 << 30

_MAX_KEY = (GRID_SIZE << TIEBREAK_BITS) - 1
_NUM_BINS = 4096


@dataclass(frozen=True)
class TreeLevel:
    """One level of the tree: each node's split dimension, maximum key for its first child, and that child's index."""

    dimensions: list[int]
    cuts: list[int]
    first_children: list[int]

    def descend(self, points: DataFrame) -> DataFrame:
        """Replace each point's ``node`` with the child that contains the point."""
        is_second = (_key(self.dimensions) > _lookup_by_node(self.cuts)).cast("int")
        return points.withColumn(
            "node", _lookup_by_node(self.first_children, "int") + is_second
        )


@dataclass(frozen=True)
class KdTree:
    """A k-d tree stored as levels, root first. Nodes are numbered from 0 within each level, as are the leaves."""

    levels: tuple[TreeLevel, ...] = ()

    @classmethod
    def grow(cls, points: DataFrame, n_leaves: int) -> Self:
        """Build a tree with ``n_leaves`` from materialized points, splitting bytes in proportion to leaf counts."""
        tree, leaf_counts = cls(), [n_leaves]
        while len(leaf_counts) < n_leaves:
            tree = cls((*tree.levels, _split(tree.route(points), leaf_counts)))
            leaf_counts = [
                half
                for count in leaf_counts
                for half in (count - count // 2, count // 2)
                if half
            ]
        return tree

    def route(self, points: DataFrame) -> DataFrame:
        """Add a ``node`` column with each point's leaf index."""
        points = points.withColumn("node", lit(0))
        for level in self.levels:
            points = level.descend(points)
        return points


@dataclass(frozen=True)
class _SplitRange:
    """The key range containing a node's split point, its size in bytes, and the first child's share (``due``)."""

    low: int
    high: int
    size: int
    due: int

    @property
    def cut(self) -> int:
        """The first child's maximum key, once a single key remains. That key goes to the child with the larger share."""
        return self.low if 2 * self.due >= self.size else self.low - 1


def _split(points: DataFrame, leaf_counts: list[int]) -> TreeLevel:
    dimensions = [0] * len(leaf_counts)
    ranges = [_SplitRange(_MAX_KEY, _MAX_KEY, 0, 0)] * len(leaf_counts)
    for node, size, (dimension, low, high) in _find_widest_dimensions(points).collect():
        if leaf_counts[node] > 1:
            target_size = (
                size * (leaf_counts[node] - leaf_counts[node] // 2) // leaf_counts[node]
            )
            dimensions[node] = dimension
            ranges[node] = _SplitRange(
                low << TIEBREAK_BITS,
                ((high + 1) << TIEBREAK_BITS) - 1,
                size,
                max(target_size, 1),
            )
    keyed_df = points.select("node", _key(dimensions).alias("key"), "size")
    while any(r.low < r.high for r in ranges):
        for node, *narrowed in _narrow_split_ranges(keyed_df, ranges).collect():
            ranges[node] = _SplitRange(*narrowed)
    first_children = [0]
    for count in leaf_counts[:-1]:
        first_children.append(first_children[-1] + min(count, 2))
    return TreeLevel(dimensions, [r.cut for r in ranges], first_children)


def _find_widest_dimensions(points: DataFrame) -> DataFrame:
    """Return each non-empty node's size and its widest dimension with bounds. Ties go to the lowest dimension."""
    extents_df = (
        points.select(
            "node", "size", posexplode("coordinates").alias("dimension", "coordinate")
        )
        .groupBy("node", "dimension")
        .agg(
            F.sum("size").alias("size"),
            F.min("coordinate").alias("low"),
            F.max("coordinate").alias("high"),
        )
    )
    widest = min_by(
        struct("dimension", "low", "high"),
        struct(col("low") - col("high"), "dimension"),
    )
    return extents_df.groupBy("node").agg(F.max("size"), widest)


def _narrow_split_ranges(keyed_df: DataFrame, ranges: list[_SplitRange]) -> DataFrame:
    """For each node with multiple keys left, return the histogram bin where the cumulative size reaches the target."""
    low = _lookup_by_node(r.low for r in ranges)
    high = _lookup_by_node(r.high for r in ranges)
    bin_width = _lookup_by_node((r.high - r.low) // _NUM_BINS + 1 for r in ranges)
    bins_df = (
        keyed_df.filter((low < high) & col("key").between(low, high))
        .groupBy("node", call_function("div", col("key") - low, bin_width).alias("bin"))
        .agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.sum("size").alias("size"),
        )
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("node").orderBy("bin")
    ) - col("size")
    candidates_df = bins_df.select(
        "node",
        "low",
        "high",
        "size",
        (_lookup_by_node(r.due for r in ranges) - preceding_size).alias("due"),
    )
    return candidates_df.filter(col("due").between(1, col("size")))


def _key(dimensions: list[int]) -> Column:
    coordinate = col("coordinates")[_lookup_by_node(dimensions, "int")]
    return shiftleft(coordinate, TIEBREAK_BITS) + shiftrightunsigned(
        "tie", 64 - TIEBREAK_BITS
    )


def _lookup_by_node(values: Iterable[int], value_type: str = "bigint") -> Column:
    return array_literal(values, value_type)[col("node")]
