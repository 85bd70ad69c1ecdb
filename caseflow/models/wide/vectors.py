"""Transfer tall-and-skinny matrices, with one row per label, between the driver and Spark tasks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

# Matrices with up to this many entries (4 MB) are sent to every task. Larger ones are joined to the rows that need them.
_SHIPPED_CELLS = 2**19
_PACKET_CELLS = 2**14


def fits_in_task_memory(matrix: np.ndarray) -> bool:
    """Return whether a matrix is small enough to send to every task."""
    return matrix.size <= _SHIPPED_CELLS


def build_vector_table(spark: SparkSession, matrix: np.ndarray, key: str) -> DataFrame:
    """Convert a matrix to a DataFrame with a 0-based row index in ``key`` and the row's values in ``vector``.

    Rows are sent in small chunks and exploded on the executors.
    """
    chunk_size = max(_PACKET_CELLS // matrix.shape[1], 1)

    def build_chunk(start: int) -> pa.RecordBatch:
        rows = to_list_array(matrix[start : start + chunk_size])
        return pa.record_batch(
            {"start": [start], "rows": pa.ListArray.from_arrays([0, len(rows)], rows)}
        )

    chunks_df = spark.createDataFrame(
        pa.Table.from_batches(map(build_chunk, range(0, len(matrix), chunk_size)))
    )
    exploded_df = chunks_df.select("start", posexplode("rows").alias("place", "vector"))
    return exploded_df.select(
        (col("start") + col("place")).cast("int").alias(key), "vector"
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def to_matrix(list_array: pa.ListArray, n_columns: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return list_array.flatten().to_numpy().reshape(len(list_array), n_columns)
