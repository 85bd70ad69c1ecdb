"""Reduce a tall matrix to a small R factor using tall-skinny QR (Demmel, Grigori, Hoemmen and Langou, 2012).

Any subset of columns has the same singular values, correlations and least-squares fits in the R factor as
in the full matrix, so one pass over the rows supports all pruning and every refit. The Gram matrix XᵀX would
square the condition number, and could not resolve a rank tolerance of 0.1 alongside values in the millions.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caseflow.features.matrix import FeatureMatrix, iter_dense_blocks
from caseflow.functions.columns import column
from caseflow.models.triangles import compute_r_factor, normalize_columns

_SUMMARY_SCHEMA = (
    "n_rows bigint, factor array<double>, low array<double>, high array<double>, "
    "n_nonzero array<bigint>, n_ones array<bigint>"
)

# A group's per-partition summaries are merged into _MERGE_BUCKETS buckets, then combined by a tree aggregation in
# which each node reads about _MERGE_CELLS values.
_MERGE_BUCKETS = 128
_MERGE_CELLS = 2**23


@dataclass(frozen=True)
class MatrixSummary:
    """Mergeable statistics of the matrix ``[1, features..., targets...]``; each array has one entry per column.

    Attributes:
        n_rows: The row count.
        factor: A factor R with RᵀR = XᵀX and at most as many rows as columns. The intercept column is non-zero
            only in the first row.
        low: The minimum values.
        high: The maximum values.
        n_nonzero: The number of non-zero values.
        n_ones: The number of values equal to 1.
    """

    n_rows: int
    factor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    n_nonzero: np.ndarray
    n_ones: np.ndarray

    @classmethod
    def of_block(cls, block: np.ndarray) -> Self:
        """Summarise an in-memory block of rows."""
        return cls(
            len(block),
            np.linalg.qr(block, mode="r"),
            block.min(axis=0, initial=np.inf),
            block.max(axis=0, initial=-np.inf),
            np.count_nonzero(block, axis=0),
            np.count_nonzero(block == 1, axis=0),
        )

    @classmethod
    def empty(cls, width: int) -> Self:
        """Return the summary of a matrix with no rows."""
        return cls.of_block(np.empty((0, width)))

    @classmethod
    def from_record(cls, record: pa.StructScalar) -> Self:
        """Deserialize from a ``summary`` struct."""
        arrays = {
            name: values.values.to_numpy()
            for name, values in record.items()
            if name != "n_rows"
        }
        arrays["factor"] = arrays["factor"].reshape(-1, len(arrays["low"]))
        return cls(record["n_rows"].as_py(), **arrays)

    def to_record(self) -> dict:
        """Serialize to a ``summary`` struct."""
        return {name: np.ravel(values) for name, values in vars(self).items()} | {
            "n_rows": self.n_rows
        }

    def merge(self, other: Self) -> Self:
        """Return a summary of the combined rows of both summaries."""
        return type(self)(
            self.n_rows + other.n_rows,
            np.linalg.qr(np.vstack([self.factor, other.factor]), mode="r"),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
            self.n_nonzero + other.n_nonzero,
            self.n_ones + other.n_ones,
        )

    def is_binary(self, index: int) -> bool:
        """Return whether a column contains only 0 and 1."""
        return bool(self.n_nonzero[index] == self.n_ones[index])

    def products_with(self, target: int) -> np.ndarray:
        """Return the dot product of each column with the target column."""
        return self.factor[:, target] @ self.factor

    def triangle(self, indices: Sequence[int]) -> np.ndarray:
        """Return the square R factor of the given columns."""
        return compute_r_factor(self.factor[:, indices])

    def correlations(self, indices: Sequence[int]) -> np.ndarray:
        """Return the Pearson correlation matrix of the given columns, with NaN for constant columns."""
        # The first row holds the projection onto the intercept, so the other rows represent the centred columns.
        normalized = normalize_columns(self.factor[1:, indices])
        is_nonconstant = self.low[indices] < self.high[indices]
        return np.where(
            np.outer(is_nonconstant, is_nonconstant),
            np.clip(normalized.T @ normalized, -1, 1),
            np.nan,
        )


def summarize(matrix: FeatureMatrix, targets: Sequence[str] = ()) -> MatrixSummary:
    """Summarise all rows in one pass; the target columns must not be null."""
    single_group_matrix = matrix.with_rows(matrix.rows.withColumn("_whole", lit(0)))
    records = summarize_groups(single_group_matrix, targets, "_whole").toArrow()[
        "summary"
    ]
    if len(records) == 0:
        return MatrixSummary.empty(1 + len(matrix.names) + len(targets))
    return MatrixSummary.from_record(records[0])


def summarize_groups(
    matrix: FeatureMatrix, targets: Sequence[str], group: str
) -> DataFrame:
    """Return one row per distinct value of the grouping column, with columns ``group`` and ``summary``.

    Each task pre-aggregates its partition by group, so only partial summaries are shuffled, never rows.
    """
    width = len(matrix.names)
    rows_df = matrix.rows.select(
        column(group).alias("group"), *matrix.numeric_columns(targets)
    )
    schema = (
        StructType([rows_df.schema["group"]])
        .add("summary", StructType.fromDDL(_SUMMARY_SCHEMA))
        .toNullable()
    )
    arrow_schema = to_arrow_schema(schema)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for group_value, group_batches in groupby(
            split_batches_by_group(batches), key=itemgetter(0)
        ):
            summaries = (
                MatrixSummary.of_block(block)
                for _, batch in group_batches
                for block in iter_dense_blocks(batch, width)
            )
            yield _merge_to_batch([group_value], summaries, arrow_schema)

    partial_summaries_df = rows_df.sortWithinPartitions("group").mapInArrow(
        summarize_partition, schema
    )
    merged_df = partial_summaries_df.withColumn("lane", spark_partition_id())
    n_buckets = _MERGE_BUCKETS
    while n_buckets > 1:
        merged_df = merge_summaries(
            merged_df.withColumn("lane", col("lane") % n_buckets), "lane"
        )
        n_buckets //= max(_MERGE_CELLS // (width + 1) ** 2, 4)
    return merge_summaries(merged_df)


def merge_summaries(summaries_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge the summaries that share the same ``group`` and ``extra_keys`` values."""
    schema = summaries_df.select("group", *extra_keys, "summary").schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def merge_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        summaries = (
            MatrixSummary.from_record(record)
            for batch in batches
            for record in batch["summary"]
        )
        yield _merge_to_batch([value.as_py() for value in key], summaries, arrow_schema)

    return summaries_df.groupBy("group", *extra_keys).applyInArrow(merge_group, schema)


def split_batches_by_group(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[object, pa.RecordBatch]]:
    """Split batches wherever ``group`` changes, yielding (group, slice) pairs. Sorted input needs few splits."""
    for batch in batches:
        codes = (
            batch["group"].dictionary_encode(null_encoding="encode").indices.to_numpy()
        )
        starts = np.flatnonzero(np.diff(codes, prepend=-1))
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch["group"][start].as_py(), batch.slice(start, end - start)


def _merge_to_batch(
    key: list, summaries: Iterable[MatrixSummary], schema: pa.Schema
) -> pa.RecordBatch:
    values = [*key, reduce(MatrixSummary.merge, summaries).to_record()]
    return pa.RecordBatch.from_pylist(
        [dict(zip(schema.names, values, strict=True))], schema
    )
