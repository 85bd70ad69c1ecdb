"""A versioned store of plain Parquet tables with atomic multi-table commits.

Every write goes to a new directory. A numbered commit marker, written last, lists each table's current directories and
holds job metadata (``notes``), such as the batch number. A job that fails midway leaves the previous version readable.

A keyed table is hash-partitioned by its lookup key. Lookups use partition pruning, and an upsert rewrites the affected
partitions with an anti-join and a union. In a large upsert, unchanged rows are copied without a shuffle.
Reading a table is always a plain scan.
"""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from caseflow.functions.columns import column, columns
from caseflow.operators.skew import (
    MAX_SLICES,
    lookup_join,
    null_safe_join,
    split_by_keys,
)
from caseflow.runtime import compact_writer, materialize
from caseflow.sources import files
from caseflow.sources.bucketed import BucketSpec

# Number of partitions for a new keyed table; defaults to one per core.
PARTITIONS_SETTING = "spark.caseflow.storePartitions"

# Partition columns, as in <table>/store_write=<id>/store_partition=<number>.
_WRITE = "store_write"
_PARTITION = "store_partition"

# Approximate maximum rows per scan task, and minimum rows per output file. Rows scanned from files are written without
# a shuffle if each task reaches that minimum for every partition. Otherwise they are rebalanced to avoid small files.
_SCANNED_ROWS, _LEAST_FILE_ROWS = 2**21, 2**12


@dataclass(frozen=True)
class _AffectedPartitions:
    """The ``rows`` of the partitions that ``keys`` hash to, with the key count per partition in ``n_keys``."""

    rows: DataFrame
    keys: DataFrame
    n_keys: dict[int, int]

    def matching(self, has_hot: bool = True) -> DataFrame:
        return self._join(self._split[0], "left_semi", has_hot)

    def likely(self) -> DataFrame:
        candidates, non_matches = self._split
        return self.matching() if non_matches is None else candidates

    def others(self) -> DataFrame:
        """Return the rows that do not match ``keys``. For rows that pass the key filter, only keys are shuffled."""
        candidates, non_matches = self._split
        if non_matches is None:
            return self._join(candidates, "left_anti")
        candidate_keys = candidates.select(columns(self.keys.columns)).distinct()
        false_positives = materialize(
            null_safe_join(candidate_keys, self.keys, self.keys.columns, "left_anti")
        )
        return non_matches.union(
            _AffectedPartitions(
                candidates, false_positives, {0: false_positives.count()}
            ).matching()
        )

    @cached_property
    def _split(self) -> tuple[DataFrame, DataFrame | None]:
        """Split rows into candidates and definite non-matches. A small key set is broadcast and needs no filter."""
        return (
            (self.rows, None)
            if sum(self.n_keys.values()) <= MAX_SLICES
            else split_by_keys(self.rows, self.keys)
        )

    def _join(self, rows: DataFrame, how: str, has_hot: bool = True) -> DataFrame:
        keys = self.keys
        key_count = sum(self.n_keys.values())
        return lookup_join(
            rows,
            keys,
            keys.columns,
            how,
            match_nulls=True,
            lookup_rows=key_count,
            has_hot=has_hot,
        )


class StoreVersion:
    """A consistent snapshot of a store's tables and the job metadata in ``notes``."""

    def __init__(self, spark: SparkSession, root: str, marker: dict) -> None:
        self._spark = spark
        self._root = root
        self._tables: dict[str, dict] = marker["tables"]
        self.notes: dict = marker["notes"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str) -> DataFrame:
        """Read a table."""
        return reduce(DataFrame.union, self.read_apart(name))

    def read_apart(self, name: str) -> list[DataFrame]:
        """Read a table's bucketed and unbucketed data separately, since a union would hide the bucketing from Spark."""
        table, parts = self._table(name), []
        if self.is_bucketed(name):
            path = f"{self._home(name)}/{table['bucketed']}"
            parts.append(
                BucketSpec(**table["bucketing"]).read(
                    self._spark, path, self._schema(name)
                )
            )
        if table["folders"] or not parts:
            parts.append(self._scan(name, table["folders"]).drop(_PARTITION))
        return parts

    def is_bucketed(self, name: str) -> bool:
        """Return whether a table is bucketed."""
        return "bucketed" in self._table(name)

    def lookup(self, name: str, keys: DataFrame, has_hot: bool = True) -> DataFrame:
        """Read the rows whose lookup key is in ``keys``, scanning only their partitions.

        ``keys`` must be materialized and distinct. With ``has_hot=False`` the caller guarantees that there are no hot
        keys, and the table is scanned only once.
        """
        return self._touch(name, keys, self._table(name)["lookup_key"]).matching(
            has_hot
        )

    def lookup_roughly(self, name: str, keys: DataFrame) -> DataFrame:
        """Like ``lookup``, but a shuffle-free scan that may also return all rows of some false-positive keys."""
        return self._touch(name, keys, self._table(name)["lookup_key"]).likely()

    def folders(self) -> set[str]:
        """Return the data directories referenced by this version."""
        folders_by_table = {
            name: [*table["folders"], table.get("bucketed")]
            for name, table in self._tables.items()
        }
        return {
            f"{self._home(name)}/{folder}"
            for name, table_folders in folders_by_table.items()
            for folder in table_folders
            if folder
        }

    def _table(self, name: str) -> dict:
        if name not in self:
            raise LookupError(f"the store {self._root} has no table {name!r}")
        return self._tables[name]

    def _home(self, name: str) -> str:
        return f"{self._root}/{re.sub('[^A-Za-z0-9]', '_', name)}"

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._tables[name]["schema"])

    def _partition(self, name: str) -> Column:
        table = self._tables[name]
        schema = self._schema(name)
        key_columns = (
            column(col_name).try_cast(schema[col_name].dataType)
            for col_name in table["lookup_key"]
        )
        return pmod(xxhash64(*key_columns), lit(table["partitions"])).cast("int")

    def _scan(self, name: str, folders: Sequence[str]) -> DataFrame:
        paths = [f"{self._home(name)}/{folder}" for folder in folders]
        reader = self._spark.read
        if not self._tables[name]["lookup_key"]:
            return reader.schema(self._schema(name)).parquet(*paths)
        reader = reader.schema(
            self._schema(name).add(_WRITE, "string").add(_PARTITION, "integer")
        )
        return (
            (reader.option("basePath", self._home(name)) if paths else reader)
            .parquet(*paths)
            .drop(_WRITE)
        )

    def _touch(
        self, name: str, keys: DataFrame, join_keys: Sequence[str]
    ) -> _AffectedPartitions:
        if not self._tables[name]["lookup_key"] or not set(
            self._tables[name]["lookup_key"]
        ) <= set(join_keys):
            raise ValueError(f"the table {name!r} can't be keyed by {list(join_keys)}")
        key_counts = dict(keys.groupBy(self._partition(name)).count().collect())
        rows = self._scan(name, self._tables[name]["folders"]).filter(
            col(_PARTITION).isin(list(key_counts))
        )
        return _AffectedPartitions(
            rows.drop(_PARTITION), keys.select(columns(join_keys)), key_counts
        )


class StoreUpdate(StoreVersion):
    """The uncommitted next version of a store, with read-your-writes semantics."""

    def __init__(
        self, spark: SparkSession, root: str, marker: dict, compact: bool = False
    ) -> None:
        super().__init__(spark, root, marker)
        self._writer = compact_writer if compact else lambda rows: rows.write

    def clear(self) -> None:
        """Remove all tables and job metadata from this version."""
        self._tables.clear()
        self.notes.clear()

    def replace(
        self,
        name: str,
        rows: DataFrame,
        lookup_key: Sequence[str] = (),
        is_scan: bool = False,
    ) -> DataFrame:
        """Overwrite a table. Like ``replace_bucketed``, ``append`` and ``upsert``, this returns the written rows.

        Set ``is_scan`` if the rows are cheap to count and evenly spread over tasks, so large inputs skip the shuffle.
        """
        self._create(name, rows, lookup_key)
        self._tables[name]["folders"] = self._write(name, rows, is_scan=is_scan)
        return self.read(name)

    def replace_bucketed(
        self, name: str, rows: DataFrame, bucketing: BucketSpec
    ) -> DataFrame:
        """Overwrite a table with bucketed data. Later appends are unbucketed, and an upsert drops the bucketing."""
        folder = _new_write_folder_name()
        bucketing.write(rows, f"{self._home(name)}/{folder}")
        self._create(name, rows, lookup_key=())
        self._tables[name] |= {"bucketed": folder, "bucketing": asdict(bucketing)}
        return self.read(name)

    def append(
        self, name: str, rows: DataFrame, lookup_key: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows to a table. If the table is new, ``lookup_key`` sets the key columns used by ``lookup``."""
        if name not in self:
            self._create(name, rows, lookup_key)
        new_folders = self._write(name, rows)
        self._tables[name]["folders"] += new_folders
        return self._scan(name, new_folders).drop(_PARTITION)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        replacing: DataFrame | None = None,
        lookup_key: Sequence[str] = (),
    ) -> DataFrame:
        """Insert rows, replacing all existing rows with the same key. Key matching is null-safe.

        If a key can have multiple rows or be deleted entirely, pass ``replacing``: a materialized DataFrame of the keys
        to delete, including those in ``rows``. A table without a lookup key is partitioned by ``lookup_key``, which
        must be a subset of ``key`` and defaults to it.
        """
        if name not in self:
            return self.append(name, rows, lookup_key or key)
        rows = materialize(self._checked(name, rows))
        keys = rows if replacing is None else replacing
        if self._tables[name]["lookup_key"]:
            affected = self._touch(name, keys, key)
            min_row_count = sum(affected.n_keys.values()) if replacing is None else 0
            self._rewrite(name, affected, rows, is_scan=True, at_least=min_row_count)
        else:
            existing_df = self.read(name)
            self._create(name, existing_df, lookup_key or key)
            affected = self._touch(name, keys, key)
            full_table = _AffectedPartitions(
                existing_df, affected.keys, affected.n_keys
            )
            self._tables[name]["folders"] = self._write(
                name, rows, is_scan=True, beside=full_table
            )
        return rows

    def merge(
        self, name: str, rows: DataFrame, resolve: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Merge materialized ``rows`` with existing rows of the same lookup keys; ``resolve`` selects those to keep."""
        affected = self._touch(
            name, self._checked(name, rows), self._table(name)["lookup_key"]
        )
        self._rewrite(name, affected, resolve(affected.matching().union(rows)))

    def _rewrite(
        self,
        name: str,
        affected: _AffectedPartitions,
        rows: DataFrame,
        is_scan: bool = False,
        at_least: int = 0,
    ) -> None:
        if affected.n_keys:
            table = self._tables[name]
            suffixes = tuple(
                f"/{_PARTITION}={partition_id}" for partition_id in affected.n_keys
            )
            new_folders = self._write(
                name, rows, is_scan, beside=affected, at_least=at_least
            )
            table["folders"] = [
                folder for folder in table["folders"] if not folder.endswith(suffixes)
            ] + new_folders

    def _create(self, name: str, rows: DataFrame, lookup_key: Sequence[str]) -> None:
        n_partitions = int(
            self._spark.conf.get(
                PARTITIONS_SETTING, str(self._spark.sparkContext.defaultParallelism)
            )
        )
        layout = {
            "lookup_key": list(lookup_key),
            "partitions": n_partitions,
            "folders": [],
        }
        self._tables[name] = {"schema": rows.schema.jsonValue(), **layout}

    def _checked(self, name: str, rows: DataFrame) -> DataFrame:
        expected_schema = self._schema(name).simpleString()
        actual_schema = rows.schema.simpleString()
        if actual_schema != expected_schema:
            raise ValueError(
                f"the table {name!r} holds {expected_schema}, not {actual_schema}"
            )
        return rows

    def _write(
        self,
        name: str,
        rows: DataFrame,
        is_scan: bool = False,
        beside: _AffectedPartitions | None = None,
        at_least: int = 0,
    ) -> list[str]:
        """Write ``rows`` and the unchanged rows of ``beside`` to new directories, one per non-empty partition."""
        folder = _new_write_folder_name()
        rows = self._checked(name, rows)
        path = f"{self._home(name)}/{folder}"
        if not self._tables[name]["lookup_key"]:
            self._writer(rows).parquet(path)
            return [folder]
        output_df = (beside.others().union(rows) if beside else rows).withColumn(
            _PARTITION, self._partition(name)
        )
        scanned_df = beside.rows.union(rows) if beside else rows
        if not (
            is_scan
            and has_enough_rows_per_task(
                scanned_df, self._tables[name]["partitions"], at_least
            )
        ):
            output_df = output_df.hint("rebalance", _PARTITION)
        self._writer(output_df).partitionBy(_PARTITION).parquet(path)
        return [
            f"{folder}/{partition}"
            for partition in files.list_subfolders(self._spark, path)
        ]


class TableStore:
    """A directory of named tables that supports one writer at a time and concurrent readers. It never deletes files.

    Use ``compact`` for long-lived tables: it trades slightly slower writes for less storage.
    """

    def __init__(self, spark: SparkSession, root: str, compact: bool = False) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._compact = compact

    def current(self) -> StoreVersion:
        """Return the latest committed version, which is empty for a new store."""
        return StoreVersion(self.spark, self.root, self._marker(self._version_count()))

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest version."""
        return self.current().read(name)

    @contextmanager
    def update(self) -> Iterator[StoreUpdate]:
        """Stage writes and commit them atomically if the block exits without an error."""
        latest_version = self._version_count()
        marker = self._marker(latest_version)
        yield StoreUpdate(self.spark, self.root, marker, self._compact)
        files.write_text_atomically(
            self.spark, self._marker_path(latest_version + 1), json.dumps(marker)
        )

    def unused_folders(self) -> set[str]:
        """Return the data directories that the latest version does not reference, for use by a retention job.

        Only call this while no write is in progress.
        """

        def list_subdirs(parent: str, prefix: str = "") -> list[str]:
            return [
                f"{parent}/{name}"
                for name in files.list_subfolders(self.spark, parent)
                if name.startswith(prefix)
            ]

        write_dirs = (
            write_dir
            for table_dir in list_subdirs(self.root)
            for write_dir in list_subdirs(table_dir, f"{_WRITE}=")
        )
        return {
            folder
            for write_dir in write_dirs
            for folder in list_subdirs(write_dir, _PARTITION) or [write_dir]
        } - self.current().folders()

    def _marker(self, version: int) -> dict:
        if version == 0:
            return {"tables": {}, "notes": {}}
        return json.loads(files.read_text(self.spark, self._marker_path(version)))

    def _marker_path(self, version: int) -> str:
        return f"{self.root}/_markers/{version:08d}.json"

    def _version_count(self) -> int:
        """Count the versions. Marker numbers are contiguous, so exponential search avoids listing a large directory."""

        def is_uncommitted(version: int) -> bool:
            return not files.exists(self.spark, self._marker_path(version))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_uncommitted
        )


def has_enough_rows_per_task(df: DataFrame, n_files: int, at_least: int = 0) -> bool:
    """Return whether each task scanning ``df`` has enough rows to write ``n_files`` files of the minimum size.

    ``at_least`` is a known lower bound on the row count; ``df`` is counted only if that bound is inconclusive.
    """
    min_rows_per_task = _LEAST_FILE_ROWS * n_files
    min_total_rows = min_rows_per_task * df.sparkSession.sparkContext.defaultParallelism
    return min_rows_per_task <= _SCANNED_ROWS and (
        at_least >= min_total_rows or df.count() >= min_total_rows
    )


def _new_write_folder_name() -> str:
    return f"{_WRITE}={uuid.uuid4().hex}"
