"""Run NumPy kernels over text columns in slices of bounded byte size."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from caseflow.llm.arrays import mark_key_changes

#: Kernels use tens of bytes of memory per byte of text, and are fastest when that working set fits in the CPU cache.
SLICE_BYTES = 1 << 19

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def make_text_udf(
    kernel: Callable[..., Sequence], fields: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns a struct with ``fields``, given as a DDL string.

    The kernel takes Arrow arrays, texts first, and returns one sequence per field with one value per text.
    """
    _limit_arrow_batch_size(SparkSession.active())
    return_type = StructType.fromDDL(fields)
    arrow_fields = list(to_arrow_type(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(arrow_fields))]
        for rows in _iter_slices(columns[0]):
            results = kernel(*(column[rows] for column in columns))
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(results, arrow_fields, strict=True)
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=arrow_fields))
        return pa.concat_arrays(chunks)

    # Kernels are deterministic, but this flag stops the optimiser from re-running the UDF for each filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()


def map_texts(
    docs: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Like ``mapInArrow``, but pass each partition to the kernel in slices of about ``SLICE_BYTES`` of ``text``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return kernel(
            batch[rows] for batch in batches for rows in _iter_slices(batch["text"])
        )

    _limit_arrow_batch_size(docs.sparkSession)
    return docs.mapInArrow(apply, schema)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flattened values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size together with its code. Each worker process deserializes it once."""
    return spark.sparkContext.broadcast(_PicklePayload(cloudpickle.dumps(model)))


def _iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into row slices of about ``SLICE_BYTES`` each, keeping every text whole."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    starts = np.flatnonzero(mark_key_changes(cumulative_bytes // SLICE_BYTES)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Use small Arrow batches unless a size is already configured. The JVM and the worker both buffer several."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


class _PicklePayload:
    """Unpickles to the object serialized in ``content``. Plain pickling would need this package on the workers."""

    def __init__(self, content: bytes) -> None:
        self.content = content

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.content,)
