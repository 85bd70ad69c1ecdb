"""Shared streaming utilities: a file source and exactly-once store updates per micro-batch.

Each job returns a ``DataStreamWriter``. Set a trigger and start it, or pass it to ``run_available_now``.
"""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, to_json, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from caseflow.functions.columns import columns
from caseflow.log import ProcessLog
from caseflow.runtime import scratch_scope
from caseflow.sources.store import StoreUpdate, TableStore

_LAST_BATCH_KEY = "last_batch"
_KNOWN_CASES = "known_cases"


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Stream Parquet files from a directory, limiting the number of files per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(path)
    )


class KnownCases:
    """A lookup table of a job's static cases, partitioned in its store so a micro-batch reads only the cases it needs.

    The source is read on the job's first micro-batch, and the table is rewritten only if the content has changed
    since the last run. Cases added later take effect on the next restart.
    """

    def __init__(self, log: ProcessLog, attributes: Sequence[str] = ()) -> None:
        self._key = [log.spec.case]
        self._source = log.cases.select(columns([*self._key, *attributes]))

    def among(self, case_keys: DataFrame, update: StoreUpdate) -> DataFrame:
        """Return one row of key and attributes per known case in ``case_keys``, which must be distinct."""
        if update.notes.get(_KNOWN_CASES) != self._digest:
            update.replace(
                _KNOWN_CASES,
                self._source.dropDuplicates(self._key),
                lookup_key=self._key,
            )
            update.notes[_KNOWN_CASES] = self._digest
        return update.lookup(_KNOWN_CASES, case_keys, has_hot=False)

    @cached_property
    def _digest(self) -> str:
        row_hash = xxhash64(to_json(struct("*"))).cast("decimal(19,0)")
        return f"{self._source.schema.simpleString()} {self._source.agg(F.sum(row_hash)).first()[0]}"


def update_per_batch(
    stream: DataFrame,
    store: TableStore,
    process_batch: Callable[[DataFrame, StoreUpdate], None],
) -> DataStreamWriter:
    """Return a writer that updates the store exactly once per micro-batch by calling ``process_batch``.

    The batch ID is committed atomically with the batch's changes. A batch that Spark replays after a restart
    has therefore either committed nothing or is detected and skipped.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = store.current().notes.get(_LAST_BATCH_KEY, -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"the store {store.root} is at batch {last_batch_id}, but its checkpoint at {batch_id}"
            )
        if batch_id == last_batch_id:
            # Upstream stateful operators commit their state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(store.spark), store.update() as update:
            process_batch(batch_df, update)
            update.notes[_LAST_BATCH_KEY] = batch_id

    return stream.writeStream.option(
        "checkpointLocation", f"{store.root}/_checkpoint"
    ).foreachBatch(commit_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Start or resume a streaming query, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
