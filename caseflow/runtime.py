"""Spark session setup and scratch storage utilities shared by all jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from itertools import chain, islice
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caseflow.sources.files import hadoop_path

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, so wide projections run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # An analysis compiles several hundred stages, many of which recur and can reuse cached code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Exact streaming deduplication retains every key, so keep the state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_COMPACT_PARQUET = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "6",
    # Parquet drops a column's dictionary encoding unless it saves space on the first page. Pages remain capped at 1 MB.
    "parquet.page.row.count.limit": str(2**17),
}

_MAX_CONCURRENT_ACTIONS = 6
# Smaller local tables are embedded in the query plan. Larger ones are sent to tasks in batches of this many rows.
_ARROW_BATCH_ROWS = 2**16

_Result = TypeVar("_Result")

_run_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; ``spark-submit`` supplies the master by default."""
    builder = SparkSession.builder.appName("caseflow").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name an unused folder below ``spark.checkpoint.dir`` that ends with its scope, or else with the process."""
    return f"{_scope_folder.get() or _get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the block on exit, so they don't accumulate in long-running jobs."""
    folder = new_scratch_path(spark, "scope")
    filesystem, path = hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        filesystem.delete(path, True)


def compact_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that trades write speed for smaller Parquet files."""
    return df.write.options(**_COMPACT_PARQUET)


def materialize(
    df: DataFrame, partition_by: Sequence[str] = (), compact: bool = False
) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed once and survives executor loss."""
    folder = new_scratch_path(df.sparkSession, "table")
    (compact_writer(df) if compact else df.write).partitionBy(*partition_by).parquet(
        folder
    )
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results, or raise the first error in argument order."""
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, make_inheritable(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def once(action: Callable[[], _Result]) -> Callable[[], _Result]:
    """Return a thread-safe memoized version of ``action``. Exceptions are not cached, so the next call retries."""
    lock, cached_action = Lock(), cache(action)

    def wrapper() -> _Result:
        with lock:
            return cached_action()

    return wrapper


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows and a DDL ``schema``, staging large inputs in a scratch table."""
    spark_schema, rows = StructType.fromDDL(schema), iter(rows)

    def to_arrow_table(batch_rows: Iterable[Sequence]) -> pa.Table:
        records = [
            dict(zip(spark_schema.names, row, strict=True)) for row in batch_rows
        ]
        return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))

    def deserialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload in batch["packet"].to_pylist():
                yield from pa.ipc.open_stream(payload)

    first_table = to_arrow_table(islice(rows, _ARROW_BATCH_ROWS))
    if first_table.num_rows < _ARROW_BATCH_ROWS:
        return spark.createDataFrame(first_table, spark_schema)
    tables = chain(
        [first_table],
        map(to_arrow_table, iter(lambda: list(islice(rows, _ARROW_BATCH_ROWS)), [])),
    )
    serialized_df = spark.createDataFrame(
        pa.table({"packet": list(map(_serialize_arrow_table, tables))})
    )
    return materialize(serialized_df.mapInArrow(deserialize_batches, spark_schema))


def _serialize_arrow_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that the whole cluster shares"
        )
    return f"file:{tempfile.gettempdir()}"


def _get_run_folder(spark: SparkSession) -> str:
    """Return this process's private scratch folder, which is created on first use and deleted on exit."""
    scratch_root = _get_scratch_root(spark)
    if scratch_root not in _run_folders:
        _run_folders[scratch_root] = f"{scratch_root}/caseflow-{uuid.uuid4().hex}"
        filesystem, path = hadoop_path(spark, _run_folders[scratch_root])
        filesystem.mkdirs(path)
        filesystem.deleteOnExit(path)
    return _run_folders[scratch_root]
