"""Incrementally update stored tables and snapshots from feeds of new and corrected rows."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from caseflow.functions.columns import column, columns
from caseflow.log import EnrichedLog, ProcessLog
from caseflow.operators.deliveries import (
    VERSION_COLUMNS,
    to_change_records,
    filter_rejected,
    screen_case_deliveries,
    screen_event_deliveries,
    winning_deliveries,
)
from caseflow.operators.enrich import roll_up_cases, sequence_events
from caseflow.operators.skew import lookup_join, split_by_keys
from caseflow.plans.snapshots import CASES, EVENTS, Snapshot
from caseflow.runtime import materialize
from caseflow.sources.store import StoreUpdate, TableStore

# Stored alongside a refreshed snapshot's enriched tables: the current raw rows and an event-to-case index.
_RAW_CASES = "raw_cases"
_RAW_EVENTS = "raw_events"
_EVENT_HOMES = "event_homes"

# The tables backing an UpsertTable: the initial load, the latest delivery per key, and rejected deliveries.
_LOADED = "loaded"
_ROWS = "rows"
_QUARANTINE = "quarantine"


class UpsertTable:
    """A stored raw table into which a feed is upserted.

    Each row is versioned by the delivery that wrote it, so daily batches can be replayed or arrive out of order.
    Upserted rows are stored separately and override the initial load (merge-on-read), so updates never rewrite it.

    Args:
        store: The store for the table and its quarantine.
        key: The primary key column.
        validate: Validates deliveries and adds a ``status`` column, e.g. ``screen_case_deliveries``.
    """

    def __init__(
        self, store: TableStore, key: str, validate: Callable[[DataFrame], DataFrame]
    ) -> None:
        self._store = store
        self._key = key
        self._screen = validate

    def load(self, rows: DataFrame) -> None:
        """Write the table's initial load."""
        with self._store.update() as update:
            loaded_df = update.replace(_LOADED, _add_null_version_columns(rows))
            update.replace(_ROWS, loaded_df.limit(0), lookup_key=[self._key])

    def upsert(self, deliveries: DataFrame) -> None:
        """Atomically upsert valid deliveries and quarantine invalid ones."""
        validated_df = materialize(self._screen(deliveries))
        with self._store.update() as update:
            self._apply(validated_df, update)
            update.append(_QUARANTINE, filter_rejected(validated_df))

    def upsert_by_day(self, feed: DataFrame) -> None:
        """Process a backlog: quarantine invalid deliveries, then commit one upsert per delivery day."""
        day = col("delivered_at").cast("date").cast("string")
        backlog_df = materialize(
            self._screen(feed).withColumn("_day", day), partition_by=["_day"]
        )
        with self._store.update() as update:
            update.append(_QUARANTINE, filter_rejected(backlog_df).drop("_day"))
        for (delivery_day,) in sorted(backlog_df.select("_day").distinct().collect()):
            with self._store.update() as update:
                self._apply(backlog_df.filter(col("_day") == delivery_day), update)

    def read(self) -> DataFrame:
        """Return the current rows, with the ``delivered_at`` and ``delivery_id`` of their source delivery, if any."""
        version = self._store.current()
        upserted_df = version.read(_ROWS)
        if _LOADED not in version:
            return upserted_df
        keys_df = upserted_df.select(column(self._key))
        return lookup_join(
            version.read(_LOADED), keys_df, [self._key], "left_anti", match_nulls=True
        ).union(upserted_df)

    def quarantine(self) -> DataFrame:
        """Return the rejected deliveries, deduplicated by ``delivery_id``, with the reason in ``status``."""
        return self._store.read(_QUARANTINE).dropDuplicates(["delivery_id"])

    def _apply(self, validated_df: DataFrame, update: StoreUpdate) -> None:
        update.merge(
            _ROWS,
            to_change_records(validated_df, update.read(_ROWS)),
            partial(winning_deliveries, key=self._key),
        )


def refresh_snapshot(
    snapshot: Snapshot,
    read_source: Callable[[], ProcessLog],
    case_feed: DataFrame,
    event_feed: DataFrame,
    event_id: str,
) -> EnrichedLog:
    """Apply both feeds to a snapshot and publish all tables atomically. The result matches a full rebuild.

    The first refresh copies the original source into the snapshot, applying the event feed during the copy, and
    partitions all tables by key. Later refreshes rewrite only the affected partitions and do not read the source
    again. Every refresh re-enriches only the affected cases.
    """
    spec = snapshot.config.spec
    key = [spec.case]
    validated_df = screen_event_deliveries(event_feed, spec, event_id)
    with snapshot.store.update() as update:
        is_first_refresh = _RAW_EVENTS not in update
        if is_first_refresh:
            new_events, old_index_entries = _copy_source(
                read_source(), validated_df, event_id, update
            )
        else:
            latest_df = _get_latest_deliveries(
                validated_df, update.read(_RAW_EVENTS), event_id
            )
            new_events, old_index_entries = _find_superseding_deliveries(
                latest_df, materialize(update.lookup(_EVENT_HOMES, latest_df)), event_id
            )
        latest_df = _get_latest_deliveries(
            screen_case_deliveries(case_feed, spec.case),
            update.read(_RAW_CASES),
            spec.case,
        )
        new_cases, _ = _find_superseding_deliveries(
            latest_df, materialize(update.lookup(_RAW_CASES, latest_df)), spec.case
        )
        # A correction that reassigns an event affects both its old case and its new case.
        case_key_dfs = (
            table.select(columns(key))
            for table in (new_cases, new_events, old_index_entries)
        )
        affected_keys = materialize(
            reduce(DataFrame.union, case_key_dfs).dropna().distinct()
        )

        events = materialize(update.lookup(_RAW_EVENTS, affected_keys))
        if not is_first_refresh:
            events = update.upsert(
                _RAW_EVENTS,
                _upsert_events(events, new_events, event_id),
                key,
                replacing=affected_keys,
            )
            update.upsert(
                _EVENT_HOMES,
                new_events.select(columns(update.read(_EVENT_HOMES).columns)),
                [event_id],
            )
        update.upsert(_RAW_CASES, new_cases, key)
        attributes = [
            name for name in new_cases.columns if name in update.read(CASES).columns
        ]
        log = ProcessLog(
            materialize(
                update.lookup(_RAW_CASES, affected_keys).select(columns(attributes))
            ),
            events,
            spec,
        )
        sequenced_df = update.upsert(
            EVENTS, sequence_events(log), key, replacing=affected_keys
        )
        update.upsert(
            CASES, roll_up_cases(log, sequenced_df), key, replacing=affected_keys
        )
    return snapshot.read()


def _copy_source(
    source: ProcessLog, validated_df: DataFrame, event_id: str, update: StoreUpdate
) -> tuple[DataFrame, DataFrame]:
    """Write the raw tables with the event feed applied; return the new events and the index entries they replace."""
    key = [source.spec.case]
    events = source.timed_events()
    index_cols = columns([event_id, *key])
    update.replace(
        _RAW_CASES,
        _add_null_version_columns(source.distinct_cases().drop(*VERSION_COLUMNS)),
        lookup_key=key,
    )

    latest_df = _get_latest_deliveries(validated_df, events, event_id)
    candidate_df, unmatched_df = split_by_keys(
        events, latest_df.select(column(event_id))
    )
    candidate_df = materialize(candidate_df)
    new_events, old_index_entries = _find_superseding_deliveries(
        latest_df, _add_null_version_columns(candidate_df.select(index_cols)), event_id
    )
    unchanged_df = update.replace(
        _RAW_EVENTS,
        _drop_replaced_events(candidate_df, unmatched_df, new_events, event_id),
        key,
        is_scan=True,
    )
    update.append(_RAW_EVENTS, new_events.select(columns(events.columns)))
    index_df = _add_null_version_columns(unchanged_df.select(index_cols).dropna())
    update.replace(
        _EVENT_HOMES,
        index_df.union(new_events.select(columns(index_df.columns))),
        [event_id],
        is_scan=True,
    )
    return new_events, old_index_entries


def _get_latest_deliveries(
    validated_df: DataFrame, table: DataFrame, key: str
) -> DataFrame:
    """Materialize the latest valid delivery for each key, with the columns of ``table``."""
    return materialize(winning_deliveries(to_change_records(validated_df, table), key))


def _find_superseding_deliveries(
    latest_df: DataFrame, existing_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return the deliveries that are newer than any existing row for their key, and the rows they supersede."""
    version = struct(*VERSION_COLUMNS)
    joined_df = latest_df.join(
        existing_df.groupBy(column(key)).agg(F.max(version).alias("_stored")),
        key,
        "left",
    )
    newer_df = joined_df.filter(coalesce(version > col("_stored"), lit(True))).select(
        columns(latest_df.columns)
    )
    newer_df = materialize(newer_df)
    return newer_df, existing_df.join(newer_df, key, "left_semi")


def _upsert_events(
    events: DataFrame, new_events: DataFrame, event_id: str
) -> DataFrame:
    """Upsert ``new_events`` into materialized ``events``, replacing all rows with the same event ID."""
    candidate_df, unmatched_df = split_by_keys(
        events, new_events.select(column(event_id))
    )
    return _drop_replaced_events(
        candidate_df, unmatched_df, new_events, event_id
    ).union(new_events.select(columns(events.columns)))


def _drop_replaced_events(
    candidate_df: DataFrame,
    unmatched_df: DataFrame,
    new_events: DataFrame,
    event_id: str,
) -> DataFrame:
    """Return the events not replaced by ``new_events``. Only ``candidate_df`` goes through the anti-join."""
    return unmatched_df.unionByName(
        lookup_join(
            candidate_df, new_events.select(column(event_id)), [event_id], "left_anti"
        )
    )


def _add_null_version_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: lit(None).cast(data_type) for name, data_type in VERSION_COLUMNS.items()}
    )
