"""Pearson correlations of nullable columns, using pairwise-complete observations.

Tasks reduce blocks of rows to partial *moments*, one row per column pair, which Spark then pools. Moments are
centred and scaled to preserve precision with very large offsets or very small scales, and so that a constant
column has a spread of exactly 0. Pooled moments can be pooled again, which allows incremental streaming updates.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    max_by,
    signum,
    sort_array,
    sqrt,
    try_divide,
    when,
)

from caseflow.functions.columns import column, require_columns

_PAIR_COLUMNS = ("feature_a", "feature_b")
_MOMENT_COLUMNS = ("mean_a", "mean_b", "spread_a", "spread_b", "r")
_MOMENTS_SCHEMA = "feature_a string, feature_b string, n_rows bigint, " + ", ".join(
    f"{m} double" for m in _MOMENT_COLUMNS
)
# Arrow batches are added to a block until it holds at least this many values (4 MB).
_BLOCK_CELLS = 2**19


def compute_pair_moments(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute partial moments for each column pair with ``feature_a <= feature_b``. NaN is treated as null."""
    require_columns(df, names, "feature table")
    names = sorted(names)

    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        labels = pa.array(names)
        a, b = np.triu_indices(len(names))
        while block_batches := _read_next_block(batches):
            block = np.array(
                [
                    values.to_numpy()
                    for values in pa.Table.from_batches(block_batches).columns
                ]
            )
            n_rows, mean, spread, r = _block_moments(block)
            moments = [
                n_rows[a, b],
                mean[a, b],
                mean[b, a],
                spread[a, b],
                spread[b, a],
                r[a, b],
            ]
            yield pa.record_batch(
                [labels.take(a), labels.take(b), *moments],
                [*_PAIR_COLUMNS, "n_rows", *_MOMENT_COLUMNS],
            )

    value_cols = (
        column(name).cast("double").alias(f"c{index}")
        for index, name in enumerate(names)
    )
    return df.select(*value_cols).mapInArrow(compute_partition_moments, _MOMENTS_SCHEMA)


def pool_moments(moments: DataFrame) -> DataFrame:
    """Merge partial moments into one row per column pair. ``r`` is null where the correlation is undefined."""
    pair_window = Window.partitionBy(*_PAIR_COLUMNS)
    n_rows = col("n_rows")
    scaled = moments.filter(n_rows > 0)
    for side in "ab":
        mean = col(f"mean_{side}")
        spread = col(f"spread_{side}")
        origin = col(f"origin_{side}")
        unit = col(f"unit_{side}")
        scale = greatest(
            F.max(spread).over(pair_window),
            F.max(mean).over(pair_window) - F.min(mean).over(pair_window),
        )
        scaled = scaled.withColumns(
            {
                f"origin_{side}": max_by(mean, n_rows).over(pair_window),
                f"unit_{side}": scale,
            }
        ).withColumns(
            {
                f"offset_{side}": _ratio_or_zero(mean - origin, unit),
                f"size_{side}": _ratio_or_zero(spread, unit),
            }
        )

    def mean_offset(side: str) -> Column:
        return F.sum(n_rows * col(f"offset_{side}")) / F.sum(n_rows)

    def comoment(left: str, right: str) -> Column:
        r = lit(1.0) if left == right else coalesce("r", lit(0.0))
        within = r * col(f"size_{left}") * col(f"size_{right}")
        between = n_rows * col(f"offset_{left}") * col(f"offset_{right}")
        return F.sum(within + between) - F.sum(n_rows) * mean_offset(
            left
        ) * mean_offset(right)

    r = try_divide(comoment("a", "b"), sqrt(comoment("a", "a") * comoment("b", "b")))
    return scaled.groupBy(*_PAIR_COLUMNS).agg(
        F.sum(n_rows).alias("n_rows"),
        *(
            (F.max(f"origin_{s}") + F.max(f"unit_{s}") * mean_offset(s)).alias(
                f"mean_{s}"
            )
            for s in "ab"
        ),
        *(
            (F.max(f"unit_{s}") * sqrt(comoment(s, s))).alias(f"spread_{s}")
            for s in "ab"
        ),
        when(F.abs(r) > 1, signum(r)).otherwise(r).alias("r"),
    )


def correlate(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` and ``r`` for every ordered column pair, including each column with itself."""
    exploded_names = explode(lit(list(names)))
    all_pairs = (
        df.sparkSession.range(1)
        .select(exploded_names.alias("feature_a"))
        .withColumn("feature_b", exploded_names)
    )
    pair_key = sort_array(array(*_PAIR_COLUMNS)).alias("pair")
    correlations = pool_moments(compute_pair_moments(df, names)).select(
        pair_key, "n_rows", "r"
    )
    return (
        all_pairs.select(*_PAIR_COLUMNS, pair_key)
        .join(correlations, "pair", "left")
        .drop("pair")
        .fillna({"n_rows": 0})
    )


def correlation_array(df: DataFrame, names: Sequence[str]) -> np.ndarray:
    """Return the correlation matrix in the order of ``names``, with NaN where undefined."""
    index = {name: position for position, name in enumerate(names)}
    r = np.full((len(names), len(names)), np.nan)
    for a, b, value in (
        pool_moments(compute_pair_moments(df, names))
        .select(*_PAIR_COLUMNS, "r")
        .dropna()
        .collect()
    ):
        r[index[a], index[b]] = r[index[b], index[a]] = value
    return r


def _read_next_block(batches: Iterator[pa.RecordBatch]) -> list[pa.RecordBatch]:
    block_batches, n_cells = [], 0
    while n_cells < _BLOCK_CELLS and (batch := next(batches, None)) is not None:
        block_batches.append(batch)
        n_cells += batch.num_rows * batch.num_columns
    return block_batches


def _ratio_or_zero(dividend: Column, divisor: Column) -> Column:
    return coalesce(try_divide(dividend, divisor), lit(0.0))


def _block_moments(block: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return count, mean, spread and r matrices; [i, j] covers ``block[i]`` where it and ``block[j]`` are both finite.

    Columns with the same missing-value pattern are processed together, so most pairs share one matrix product.
    """
    is_present = np.isfinite(block)
    columns_by_pattern = defaultdict(list)
    for index, pattern in enumerate(np.packbits(is_present, axis=1)):
        columns_by_pattern[pattern.tobytes()].append(index)

    n_rows = np.zeros((len(block), len(block)), dtype=np.int64)
    mean, spread, r = np.zeros((3, len(block), len(block)))
    for left, right in combinations_with_replacement(columns_by_pattern.values(), 2):
        both_present = is_present[left[0]] & is_present[right[0]]
        if not both_present.any():
            continue
        unit_vectors = []
        for current, other in ((left, right), (right, left)):
            cells = np.ix_(current, other)
            n_rows[cells] = both_present.sum()
            mean[cells], spread[cells], normalized = _standardize(
                block[current].compress(both_present, axis=1)
            )
            unit_vectors.append(normalized)
        r[np.ix_(left, right)] = unit_vectors[0] @ unit_vectors[1].T
        r[np.ix_(right, left)] = r[np.ix_(left, right)].T
    return n_rows, mean, spread, r


def _standardize(series: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row of ``series``, return its mean, the L2 norm of its deviations, and the deviations at unit norm."""
    deviations = series - series[:, :1]
    offset = deviations.mean(axis=1, keepdims=True)
    deviations -= offset
    max_abs = np.abs(deviations).max(axis=1, keepdims=True)
    deviations /= np.where(max_abs > 0, max_abs, 1)
    norm = np.linalg.norm(deviations, axis=1, keepdims=True)
    return (
        series[:, :1] + offset,
        max_abs * norm,
        deviations / np.where(norm > 0, norm, 1),
    )
