"""Streaming ingestion of event deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from caseflow.log import LogSpec
from caseflow.operators.deliveries import (
    filter_accepted,
    filter_rejected,
    screen_event_deliveries,
)
from caseflow.runtime import materialize
from caseflow.sources.store import StoreUpdate, TableStore
from caseflow.streaming.micro_batches import update_per_batch

ACCEPTED_TABLE = "accepted"
QUARANTINE_TABLE = "quarantine"


def ingest_deliveries(
    deliveries: DataFrame, spec: LogSpec, event_id: str, store: TableStore
) -> DataStreamWriter:
    """Deduplicate deliveries, parse their timestamps, and append each to ``accepted`` or ``quarantine``."""

    def process_batch(batch_df: DataFrame, update: StoreUpdate) -> None:
        validated_df = materialize(batch_df)
        update.append(ACCEPTED_TABLE, filter_accepted(validated_df))
        update.append(QUARANTINE_TABLE, filter_rejected(validated_df))

    deduplicated_df = deliveries.dropDuplicates(["delivery_id"])
    return update_per_batch(
        screen_event_deliveries(deduplicated_df, spec, event_id), store, process_batch
    )
