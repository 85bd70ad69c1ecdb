"""Daily snapshots: enrich a log once a day, and serve every later run from the store."""

import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass, replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from caseflow.config import RunConfig, hash_settings
from caseflow.functions.columns import column, quoted
from caseflow.log import EnrichedLog, ProcessLog
from caseflow.operators.enrich import (
    DERIVED_CASE_COLUMNS,
    DERIVED_EVENT_COLUMNS,
    roll_up_cases,
    sequence_events,
    summarize_cases,
)
from caseflow.operators.quality import describe_columns
from caseflow.operators.skew import find_hot_groups
from caseflow.runtime import materialize
from caseflow.sources.bucketed import BucketSpec, compute_bucket_count
from caseflow.sources.run_log import record_run
from caseflow.sources.store import StoreUpdate, TableStore, has_enough_rows_per_task

RUN_LOG_FOLDER = "run_log"

# Tables are stored under fixed names. The configured names are only labels, so they can be arbitrary.
CASES = "cases"
EVENTS = "events"
TIME_FORMS = "time_forms"

# Names both the table of events with unparseable timestamps and the store note that holds their count.
INVALID_TIME_EVENTS_TABLE = "unreadable_events"

_logger = logging.getLogger(__name__)


class InvalidEventTimesError(ValueError):
    """Raised when ``strict_times`` is set and some events have no valid timestamp."""


@dataclass(frozen=True)
class BucketedLog:
    """A ``source`` log split into ``ordinary`` cases, hashed into ``count`` buckets, and any skewed (``huge``) cases."""

    source: ProcessLog
    count: int
    ordinary: ProcessLog
    huge: ProcessLog | None


def bucket_log(log: ProcessLog, persist: bool = False) -> BucketedLog:
    """Bucket a raw log by case key. With ``persist``, any number of snapshots can reuse the buckets without a shuffle."""
    key = log.spec.case
    hot_groups = find_hot_groups(
        log.events.dropna(subset=quoted(log.spec.case)), [log.spec.case]
    )
    buckets = BucketSpec(
        compute_bucket_count(log.events.sparkSession, hot_groups.table_rows), key
    )

    def bucket_table(df: DataFrame) -> DataFrame:
        unskewed = df.filter(column(key).isNotNull() & ~hot_groups.holds_row())
        if not persist:
            return buckets.deal(unskewed)
        return buckets.materialize(
            unskewed
            if has_enough_rows_per_task(df, buckets.count)
            else buckets.deal(unskewed)
        )

    skewed = ProcessLog(
        log.cases.filter(hot_groups.holds_row()),
        log.events.filter(hot_groups.hint & hot_groups.holds_row()),
        log.spec,
    )
    return BucketedLog(
        log, buckets.count, log.with_both(bucket_table), skewed if hot_groups else None
    )


class Snapshot:
    """The enriched tables for one day and configuration, stored in ``<store>/[<folder>/]<day>/<digest>``."""

    def __init__(
        self, spark: SparkSession, store_dir: str, config: RunConfig, day: date
    ) -> None:
        self.config = config
        self.store = TableStore(
            spark,
            "/".join([store_dir, *_snapshot_path_parts(config, day)]),
            compact=True,
        )

    def is_complete(self) -> bool:
        """Return whether both the case and event tables are published."""
        version = self.store.current()
        return CASES in version and EVENTS in version

    def read(self) -> EnrichedLog:
        """Read both tables from the same version, including their bucketed parts unless a refresh dropped the bucketing."""
        version = self.store.current()
        spec = self.config.spec
        if not (version.is_bucketed(CASES) and version.is_bucketed(EVENTS)):
            return EnrichedLog(version.read(CASES), version.read(EVENTS), spec)
        case_parts = version.read_apart(CASES)
        event_parts = version.read_apart(EVENTS)
        parts = tuple(map(partial(EnrichedLog, spec=spec), case_parts, event_parts))
        return EnrichedLog(
            reduce(DataFrame.union, case_parts),
            reduce(DataFrame.union, event_parts),
            spec,
            parts,
        )

    def build(
        self,
        log: ProcessLog | BucketedLog,
        on_stored: Callable[[str], None] | None = None,
    ) -> EnrichedLog:
        """Enrich a log and publish both tables atomically, overwriting the snapshot's previous contents.

        Non-skewed cases are shuffled once, directly into their buckets. Skewed cases are sequenced in slices and
        keep that file layout. Events with unparseable timestamps are stored unchanged in a separate table, or fail
        the build if ``strict_times`` is set. ``on_stored`` is called with each enriched table's name once it is written.
        """
        notify_stored = on_stored or (
            lambda name: _logger.debug("stored %s in %s", name, self.store.root)
        )
        bucketed = log if isinstance(log, BucketedLog) else bucket_log(log)
        key = bucketed.source.spec.case
        num_buckets = bucketed.count
        unskewed = bucketed.ordinary
        skewed = bucketed.huge
        with self.store.update() as update:
            update.clear()
            self._report_on_times(bucketed.source, update)
            events = sequence_events(unskewed, has_hot=False)
            events = update.replace_bucketed(
                EVENTS, events, BucketSpec(num_buckets, key, ["step"])
            )
            if skewed and bucketed.source.unreadable is not None:
                # The source timestamps are strings. Materialize so that each slicing pass doesn't rescan and reparse the log.
                skewed = replace(skewed, events=materialize(skewed.events))
            skewed_events = (
                update.append(EVENTS, sequence_events(skewed)) if skewed else None
            )
            notify_stored(self.config.event_table)
            update.replace_bucketed(
                CASES, roll_up_cases(unskewed, events), BucketSpec(num_buckets, key)
            )
            if skewed:
                update.append(CASES, roll_up_cases(skewed, skewed_events))
            notify_stored(self.config.case_table)
        return self.read()

    def restore_buckets(self) -> EnrichedLog:
        """Rebucket refreshed tables into the layout that ``build`` writes, without rerunning enrichment.

        This costs one shuffle and saves one in every later per-case job. The next refresh repartitions the tables,
        so call this only after the last refresh in a series. Skewed cases are detected again from the current data.
        """
        log, key = self.read(), self.config.spec.case
        if log.parts:
            return log
        hot_groups = find_hot_groups(log.events, [key])
        num_buckets = compute_bucket_count(self.store.spark, hot_groups.table_rows)
        with self.store.update() as update:
            for name, df, sort_cols in (
                (EVENTS, log.events, ["step"]),
                (CASES, log.cases, []),
            ):
                update.replace_bucketed(
                    name,
                    df.filter(~hot_groups.holds_row()),
                    BucketSpec(num_buckets, key, sort_cols),
                )
                if hot_groups:
                    update.append(
                        name,
                        df.filter(hot_groups.hint & hot_groups.holds_row()).repartition(
                            num_buckets, column(key), *sort_cols
                        ),
                    )
        return self.read()

    def rebuild_events(self, log: ProcessLog) -> DataFrame:
        """Overwrite only the enriched events and return the stored table."""
        with self.store.update() as update:
            return update.replace(EVENTS, sequence_events(log))

    def rebuild_cases(self, log: ProcessLog) -> DataFrame:
        """Overwrite only the enriched cases and return the stored table."""
        with self.store.update() as update:
            return update.replace(CASES, summarize_cases(log))

    def describe(self) -> DataFrame:
        """List the columns of both stored tables with their source, position, type, role and completeness."""
        config = self.config
        spec = self.config.spec
        log = self.read()

        def describe_table(
            df: DataFrame,
            table_names: tuple[str, str],
            derived_cols: Sequence[str],
            roles: dict,
        ) -> DataFrame:
            report = describe_columns(
                df, dict.fromkeys(derived_cols, "derived") | roles | {spec.case: "key"}
            )
            table_col = lit(table_names[0]).alias("table_name")
            source_col = lit(table_names[1]).alias("source_table")
            return report.select(
                table_col, "column_name", source_col, *report.columns[1:]
            )

        event_roles = {spec.time: "time", spec.activity: "activity"}
        return describe_table(
            log.cases,
            (config.case_table, config.source_cases),
            DERIVED_CASE_COLUMNS,
            {},
        ).union(
            describe_table(
                log.events,
                (config.event_table, config.source_events),
                DERIVED_EVENT_COLUMNS,
                event_roles,
            )
        )

    def _report_on_times(self, log: ProcessLog, update: StoreUpdate) -> None:
        time_col = column(log.spec.time)
        if log.found_forms is not None:
            for row in update.replace(
                TIME_FORMS, log.found_forms.coalesce(1)
            ).collect():
                log_fn = _logger.warning if row.n_guessed else _logger.info
                log_fn(
                    "%d times have the form %s, %d of them by a guess",
                    row.n_values,
                    row.form,
                    row.n_guessed,
                )
        if self.config.strict_times:
            invalid_events = (
                log.events.filter(time_col.isNull())
                if log.unreadable is None
                else log.unreadable
            )
            if examples := [
                text for (text,) in invalid_events.select(time_col).take(5)
            ]:
                raise InvalidEventTimesError(
                    f"some events have no readable time, such as {examples}"
                )
        elif log.unreadable is not None:
            update.notes[INVALID_TIME_EVENTS_TABLE] = count = update.replace(
                INVALID_TIME_EVENTS_TABLE, log.unreadable
            ).count()
            if count:
                _logger.warning(
                    "%d events have no readable time; see %s in %s",
                    count,
                    INVALID_TIME_EVENTS_TABLE,
                    self.store.root,
                )


def source_digest(config: RunConfig) -> str:
    """Return a hash shared by configurations that read the same log, regardless of snapshot location."""
    return hash_settings([_source(config), astuple(config.spec), config.strict_times])


def _source(config: RunConfig) -> list:
    return [
        config.source_cases,
        config.source_events,
        config.connection,
        config.connection_options,
        config.mockup,
    ]


def _snapshot_path_parts(config: RunConfig, day: date) -> list[str]:
    """Return a snapshot's path segments. The digest prevents collisions between folders with the same sanitized name."""
    settings = [
        astuple(config.spec),
        config.strict_times,
        config.folder_on(day),
        config.case_table,
        config.event_table,
    ]
    folders = (
        []
        if config.folder_on(day) == day.isoformat()
        else filter(None, config.folder.split("/"))
    )
    sanitized_folders = (
        re.sub("[^A-Za-z0-9-]", "_", folder)[:100] for folder in folders
    )
    return [
        *sanitized_folders,
        day.isoformat(),
        hash_settings([_source(config), settings]),
    ]


@dataclass(frozen=True)
class LoadedSnapshot:
    """A day's enriched log, its snapshot, and whether the snapshot was reused from the store."""

    log: EnrichedLog
    snapshot: Snapshot
    reused: bool


def load_or_build(
    spark: SparkSession,
    config: RunConfig,
    store_dir: str,
    day: date,
    read_source: Callable[[], ProcessLog],
    on_stored: Callable[[str], None] | None = None,
) -> LoadedSnapshot:
    """Record the run and return the day's snapshot. The source is read only if the snapshot is incomplete."""
    record_run(spark, f"{store_dir}/{RUN_LOG_FOLDER}", config, day)
    return load_or_build_snapshot(
        Snapshot(spark, store_dir, config, day), read_source, on_stored
    )


def load_or_build_snapshot(
    snapshot: Snapshot,
    read_source: Callable[[], ProcessLog | BucketedLog],
    on_stored: Callable[[str], None] | None = None,
) -> LoadedSnapshot:
    """Read a snapshot, building it first if it is incomplete."""
    if snapshot.is_complete():
        _logger.info("reusing the snapshot in %s", snapshot.store.root)
        return LoadedSnapshot(snapshot.read(), snapshot, reused=True)
    _logger.info("building the snapshot in %s", snapshot.store.root)
    return LoadedSnapshot(
        snapshot.build(read_source(), on_stored), snapshot, reused=False
    )


def compare_snapshots(
    old: EnrichedLog, new: EnrichedLog, in_old_snapshot: Column
) -> DataFrame:
    """List the cases that gained events between two snapshots of an append-only log.

    ``in_old_snapshot`` is true for the events of ``new`` that were already in ``old``. Each case is classified as ``new``,
    ``extended`` (events were only appended), or ``rewritten`` (``n_backdated`` added events precede an existing one).
    """
    key = new.spec.case

    def select_totals(log: EnrichedLog, prefix: str) -> DataFrame:
        prefixed_cols = (
            col(name).alias(f"{prefix}_{name}")
            for name in ("step_count", "sum_step_duration")
        )
        return log.cases.select(column(key), *prefixed_cols)

    last_known_steps = (
        new.events.filter(in_old_snapshot)
        .groupBy(column(key))
        .agg(F.max("step").alias("last_known_step"))
    )
    n_backdated = coalesce(col("last_known_step") - col("old_step_count"), lit(0))
    change_type = (
        when(col("old_step_count").isNull(), "new")
        .when(n_backdated > 0, "rewritten")
        .otherwise("extended")
    )
    return (
        select_totals(new, "new")
        .join(select_totals(old, "old"), key, "left")
        .filter(~col("new_step_count").eqNullSafe(col("old_step_count")))
        .join(last_known_steps, key, "left")
        .select(
            column(key),
            change_type.alias("change"),
            n_backdated.alias("n_backdated"),
            "old_step_count",
            "new_step_count",
            "old_sum_step_duration",
            "new_sum_step_duration",
        )
    )
