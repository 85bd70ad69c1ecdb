"""Distributed vector summation over all rows, used for each pass of an iterative numerical method."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Each partition's sum is shuffled in at most this many chunks, which are then reduced in parallel.
_NUM_CHUNKS = 64
_MIN_CHUNK_SIZE = 256
_SCHEMA = "start bigint, sums array<double>"


def add_up(
    rows: DataFrame,
    add_batch: Callable[[pa.RecordBatch, np.ndarray], None],
    *shape: int
) -> np.ndarray:
    """Accumulate batches with ``add_batch`` into a zeroed array of ``shape`` per partition, and return the overall sum.

    Only the final sum is collected to the driver, regardless of the number of partitions.
    """
    size = math.prod(shape)
    chunk_size = max(math.ceil(size / _NUM_CHUNKS), _MIN_CHUNK_SIZE)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_sum = np.zeros(shape)
        for batch in batches:
            add_batch(batch, partition_sum)
        if partition_sum.any():
            yield _build_chunk_batch(
                np.arange(0, size, chunk_size), partition_sum.ravel()
            )

    def sum_chunks(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        batch_sums = (
            batch["sums"].flatten().to_numpy().reshape(batch.num_rows, -1).sum(axis=0)
            for batch in batches
        )
        yield _build_chunk_batch(np.array([key[0].as_py()]), sum(batch_sums))

    chunks = (
        rows.mapInArrow(sum_partition, _SCHEMA)
        .groupBy("start")
        .applyInArrow(sum_chunks, _SCHEMA)
        .toArrow()
    )
    grand_total = np.zeros(size)
    for start, sums in zip(chunks["start"].to_pylist(), chunks["sums"], strict=True):
        grand_total[start : start + chunk_size] = sums.values.to_numpy()
    return grand_total.reshape(shape)


def _build_chunk_batch(starts: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    offsets = np.append(starts - starts[0], len(values)).astype(np.int32)
    return pa.record_batch(
        {"start": starts, "sums": pa.ListArray.from_arrays(offsets, values)}
    )
