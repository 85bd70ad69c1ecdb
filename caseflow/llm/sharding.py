"""Partition a corpus into shards of roughly equal byte size, clustered by metadata, without using Python workers.

Shards are the leaves of a k-d tree, so a job that filters on language, source or length reads only a few of them.
Within a shard, documents are assigned slots in a seeded random order.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    floor,
    lit,
    octet_length,
    pmod,
    row_number,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DateType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from caseflow.functions.columns import column, require_columns
from caseflow.functions.times import to_timestamp_ntz, from_epoch_seconds
from caseflow.llm.kd_tree import GRID_SIZE, KdTree
from caseflow.llm.salting import SaltingPlan
from caseflow.runtime import materialize

#: Bounds the number of tree nodes, and the number of buckets whose slot offsets are broadcast.
MAX_SHARDS = 1 << 19
#: Slots are assigned in parallel buckets within a shard. Target rows per bucket, until the bucket limit is reached.
_ROWS_PER_BUCKET = 64
_OUTPUT_COLUMNS = ("size", "shard", "slot")


def shard_documents(
    docs: DataFrame,
    dimensions: Sequence[str],
    *,
    n_shards: int | None = None,
    target_bytes: int | None = None,
    keep: Sequence[str] | None = None,
    max_duplicate_share: float = 1 / 16,
    seed: int = 0,
) -> DataFrame:
    """Assign each row a ``size``, a zero-based ``shard``, and a contiguous zero-based ``slot`` within that shard.

    A row's size is the UTF-8 byte length of its text plus 1, so null and empty texts have size 1. Texts are never
    split, so a shard deviates from the mean size by at most about the largest text or duplicate group. Ties on all
    dimensions are broken by a hash. Duplicate rows, including those with a null id, share a shard and get one slot
    each. Small inputs may leave some shards empty, and an empty input returns no rows. The result is independent of
    input row order.

    Args:
        docs: Documents with ``doc_id`` and ``text`` columns.
        dimensions: The metadata columns to cluster by. Numeric and temporal values keep their order, with null and
            non-finite values first; categorical values, including null, are hashed. Each dimension is normalized to
            its range over the whole corpus.
        n_shards: The number of shards, at most ``MAX_SHARDS``.
        target_bytes: The target shard size, as an alternative to ``n_shards``.
        keep: The input columns to pass through; all by default. Any named like an output column are replaced by it.
        max_duplicate_share: Identical texts are colocated in one shard, at their minimum coordinates, unless their
            total size exceeds this fraction of a shard.
        seed: The random seed for slot order.
    """
    if (n_shards is None) == (target_bytes is None) or not dimensions:
        raise ValueError(
            "give some dimensions, and either the number of shards or their size"
        )
    require_columns(docs, dimensions, "corpus")
    passthrough_cols = [
        name
        for name in (docs.columns if keep is None else keep)
        if name.lower() not in _OUTPUT_COLUMNS
    ]
    passthrough_aliases = [f"kept_{i}" for i in range(len(passthrough_cols))]
    position_cols = [f"place_{i}" for i in range(len(dimensions))]
    text = coalesce(col("text").cast("string"), lit(""))
    rows = materialize(
        docs.select(
            *(
                column(name).alias(alias)
                for name, alias in zip(
                    passthrough_cols, passthrough_aliases, strict=True
                )
            ),
            *(
                _dimension_position(docs.schema[name]).alias(position_col)
                for name, position_col in zip(dimensions, position_cols, strict=True)
            ),
            (octet_length(text).cast("long") + 1).alias("size"),
            xxhash64(text).alias("fingerprint"),
            xxhash64(lit(seed), "doc_id", xxhash64(text)).alias("ticket"),
        )
    )
    min_max_exprs = (
        array(F.min(position_col), F.max(position_col))
        for position_col in position_cols
    )
    n_rows, n_bytes, *bounds = rows.agg(
        count("*"), coalesce(F.sum("size"), lit(1)), *min_max_exprs
    ).first()
    n_shards = math.ceil(n_bytes / target_bytes) if n_shards is None else n_shards
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"there must be 1 to {MAX_SHARDS} shards, not {n_shards}")

    points = _colocate_duplicates(
        rows, position_cols, max_duplicate_share * n_bytes / n_shards
    )
    points = points.withColumn(
        "coordinates", array(*map(_to_grid_coordinate, position_cols, bounds))
    )
    projected_points = materialize(
        points.select("coordinates", "tie", "size", "ticket")
    )
    tree = KdTree.grow(projected_points, n_shards)
    buckets_per_shard = max(min(n_rows // _ROWS_PER_BUCKET, MAX_SHARDS) // n_shards, 1)
    with_slots = _assign_slots(
        tree.route(points), tree.route(projected_points), buckets_per_shard
    )
    return with_slots.select(*passthrough_aliases, "size", "node", "slot").toDF(
        *passthrough_cols, *_OUTPUT_COLUMNS
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write Parquet to a new directory, partitioned as ``shard=<shard>/part=<number>`` and sorted by slot."""
    with_parts = sharded.withColumn(
        "part", call_function("div", col("slot"), lit(rows_per_file))
    )
    sorted_rows = with_parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_rows.write.partitionBy("shard", "part").parquet(path)


def _dimension_position(field: StructField) -> Column:
    """Map a column's values to numeric positions along its dimension."""
    value = column(field.name)
    if isinstance(field.dataType, DateType | TimestampType | TimestampNTZType):
        value = (
            to_timestamp_ntz(value, field.dataType) - from_epoch_seconds(lit(0))
        ).cast("long")
    elif not isinstance(field.dataType, NumericType):
        value = xxhash64(value.cast("string"))
    # Halve the values so that the difference between any two doubles cannot overflow.
    return when(F.abs(value.cast("double")) < math.inf, value.cast("double") / 2)


def _to_grid_coordinate(place: str, bounds: list[float | None]) -> Column:
    low, high = bounds
    normalized = try_divide(col(place) - low, lit(high) - low)
    return coalesce(floor(normalized * (GRID_SIZE - 1)), lit(0))


def _colocate_duplicates(
    rows: DataFrame, position_cols: Sequence[str], max_bytes: float
) -> DataFrame:
    """Give duplicate texts the same position and tiebreaker (``tie``), unless they total more than ``max_bytes``."""
    totals = count("*").alias("copies"), F.sum("size").alias("bytes")
    groups = rows.groupBy("fingerprint").agg(
        *totals, array(*map(F.min, position_cols)).alias("least")
    )
    groups = materialize(groups.filter(col("copies") > 1))
    joined = SaltingPlan.of(groups, ["fingerprint"], "copies").join(
        rows, groups, ["fingerprint"], "left", by=["ticket"]
    )
    group_values = {
        position_col: col("least")[i] for i, position_col in enumerate(position_cols)
    } | {"tie": col("fingerprint")}
    should_colocate = col("bytes") <= max_bytes
    return joined.withColumn("tie", xxhash64("ticket")).withColumns(
        {
            name: when(should_colocate, value).otherwise(col(name))
            for name, value in group_values.items()
        }
    )


def _assign_slots(
    rows: DataFrame, projected_rows: DataFrame, buckets_per_shard: int
) -> DataFrame:
    """Number each leaf's rows by bucket. ``projected_rows`` has the same rows with fewer columns, for faster counts."""
    bucket = pmod("ticket", lit(buckets_per_shard)).alias("lane")
    first_slot = F.sum("count").over(Window.partitionBy("node").orderBy("lane")) - col(
        "count"
    )
    bucket_offsets = (
        projected_rows.groupBy("node", bucket)
        .count()
        .select("node", "lane", first_slot.alias("first_slot"))
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy("node", "lane").orderBy("ticket")) - 1
    )
    with_offsets = rows.select("*", bucket).join(
        broadcast(bucket_offsets), ["node", "lane"]
    )
    return with_offsets.withColumn("slot", col("first_slot") + index_in_bucket)
